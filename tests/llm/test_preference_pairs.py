"""Judged pairs against a plain version, over the stored table and odd turns. The added chat turns are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from quarry.llm.preferences import complete_preferences


def expected(rows: list) -> dict[int, tuple[str, str, str]]:
    sides = defaultdict(lambda: ({}, {}))
    for r in rows:
        sides[r["pair_id"]][not r["chosen"]][r["turn"]] = r["role"], r["text"]
    out = {}
    for pair, both in sides.items():
        a, b = ([side[t] for t in sorted(side)] for side in both)
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        if n < len(a) and n < len(b) and None not in sum(a + b, ()):
            show = lambda turns: "".join(f"<|im_start|>{r.replace('<|', '< |')}\n{t.replace('<|', '< |')}<|im_end|>\n" for r, t in turns)
            out[pair] = show(a[:n]), show(a[n:]), show(b[n:])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pairs_equal_a_plain_version(spark, folder):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "preference_pairs.parquet"))
    odd = [(-1, True, 0, "user", "<|"), (-1, False, 0, "user", "< |"), (-2, True, 0, "user", "x"), (-3, True, 1, "user", "x"), (-3, False, 0, "user", "y")]
    turns = turns.select("pair_id", "chosen", "turn", "role", "text").union(spark.createDataFrame(odd, turns.select("pair_id", "chosen", "turn", "role", "text").schema))
    got = complete_preferences(turns).collect()
    wanted = expected(turns.collect())
    assert {r["pair_id"]: (r["prompt"], r["chosen"], r["rejected"]) for r in got} == wanted and len(got) == len(wanted)
    assert wanted[-1][0] == "" and -2 not in wanted
