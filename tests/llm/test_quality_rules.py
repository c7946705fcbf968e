"""Quality measures, binomial bounds and cutoffs against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

from pyspark.sql import functions as F

from quarry.llm.quality_rules import LADDER, few_of_many, judge_documents, measure_texts, prove_cutoffs


def measures(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    passages = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(passages)
    repeated = {i + k for i, p in enumerate(passages) if often[p] > 1 for k in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    words = ["a", "bb", "é🙂", "#", "x*", "<b>", "\x00", "\xa0", "\\"]
    gaps = [" ", " ", " ", "\n", "\t", "\r\n", "  "]
    texts = ["".join(rng.choice(words[:rng.choice([2, 9])]) + rng.choice(gaps) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " \n\n", "\n", "one two three four five", "a b c d e " * 20_000, "x" * 200_000, "la " * 7]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    for r in measure_texts(spark.createDataFrame(rows, "id long, text string, clash int")).collect():
        assert {k: v for k, v in r.asDict().items() if k not in ("id", "clash")} == measures(texts[r["id"]]), texts[r["id"]]


def test_binomial_bound_is_exact(spark):
    cases = [(k, n, p) for n in (1, 5, 20, 21, 60, 400, 3000) for k in (0, 1, 2, 7, 40) if k <= n for p in (0.02, 0.3)]
    for share in (0.02, 0.3):
        rows = [(k, n) for k, n, p in cases if p == share and k < n * p]
        got = spark.createDataFrame(rows, "k long, n long").select("k", "n", few_of_many(F.col("k"), F.col("n"), share).alias("p")).collect()
        for r in got:
            exact = sum(comb(r["n"], i) * share**i * (1 - share) ** (r["n"] - i) for i in range(r["k"] + 1))
            assert abs(r["p"] - exact) <= 1e-9 * exact
    huge = spark.range(1).select(few_of_many(F.lit(19_900_000).cast("long"), F.lit(10**9).cast("long"), 0.02)).first()[0]
    assert 0 < huge < 1e-100


def test_few_good_documents_are_lost(spark):
    """At the chosen cutoffs the true loss may exceed the risk in 5 of 100 tables; here the true loss is known."""
    rng, over = random.Random(5), 0
    for _ in range(8):
        rows = [("a", rng.expovariate(2)) for _ in range(3000)] + [("b", rng.expovariate(8)) for _ in range(500)] + [(None, 0.0)] * 5
        got = {r["stratum"]: r["cutoff"] for r in prove_cutoffs(spark.createDataFrame(rows, "stratum string, severity double"), 0.02, 0.05).collect()}
        assert got[None] is None and got["a"] in LADDER and got["b"] in LADDER
        over += 2.718281828 ** (-2 * got["a"]) > 0.02 or 2.718281828 ** (-8 * got["b"]) > 0.02
        assert got["a"] < 4 and got["b"] < 2  # and the cutoffs are not idle
    assert over <= 1


def test_noisy_documents_are_dropped(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(5000)]
    good = [" ".join(rng.choices(words, k=60)) for _ in range(500)]
    noisy = ["### ".join(rng.choices(words, k=60)) for _ in range(50)]
    rows = [(i, t, "en", False) for i, t in enumerate(good + noisy)] + [(900, None, None, True), (901, "###" * 40 + " a" * 9, "xx", True), (0, good[0], "en", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean")
    labels = spark.createDataFrame([(i, int(i < 500)) for i in range(0, 550)] + [(None, 1), (7, None), (5000, 1)], "doc_id long, quality int")
    got = judge_documents(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] < 500) for r in got if r["doc_id"] < 900)
    assert not next(r for r in got if r["doc_id"] == 900)["kept"]
    assert next(r for r in judge_documents(docs, labels.limit(0)).collect() if r["doc_id"] == 520)["kept"]  # nothing proven
    assert judge_documents(docs.limit(0), labels).count() == 0
