"""Rearranged texts against a plain version of the same cuts. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from pyspark.sql import functions as F
from quarry.llm.fill_in_middle import Units, fill_in_middle, original_text

PIECES = ["a", "Zz", "@", "[", "`", "{", "é", "ß", "日本", "🙂", " ", "\n", "7", "<", "P>", "\x00", "\x7f", "word"]


def expected(key: int | None, text: str, percent: int, suffix_first: int) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or h[2] % 100 >= percent or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(600)] + [None, "", "x" * 300_000, "é🙂 " * 90_000, "a<M>b"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "one two three", "clash"), (5, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    for percent, suffix_first in ((90, 20), (100, 50)):
        got = fill_in_middle(docs, percent=percent, suffix_first=suffix_first).withColumn("again", original_text("output", "form")).collect()
        wanted = {k: expected(k, t or "", percent, suffix_first) for k, t, _ in rows}
        assert len(got) == len(rows)
        assert all(tuple(r)[1:6] == wanted[r["doc_id"]] for r in got)
        assert all(r["again"] == (dict(x[:2] for x in rows)[r["doc_id"]] or "") for r in got)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where(F.lit(False))).count() == 0


def test_every_unit_end_is_found():
    texts = ["ab, é", "", "xy", "🙂🙂", "q"]
    raw = [t.encode() for t in texts]
    units = Units(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(r) for r in raw]))
    assert units.counts().tolist() == [4, 0, 1, 2, 1]
    assert units.after(np.array([4, 0, 1, 1, 0])).tolist() == [6, 6, 8, 12, 16]
