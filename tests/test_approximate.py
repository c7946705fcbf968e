"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from quarry.plans import bars, incidents, ngrams
from tests.conftest import duck
from quarry.sources.bars import TYPED_BARS_SQL
from quarry.sources.incidents import with_current
from quarry.sources.ngrams import PARSED_NGRAMS_SQL


def test_distinct_blocks_within_five_percent(spark, sf001):
    got = {r["district"]: r["distinct_blocks"] for r in incidents.approx_distinct_blocks_by_district_at(spark, sf001).collect()}
    exact = dict(duck(sf001, with_current(
        "SELECT district, count(DISTINCT block) FROM current WHERE district IS NOT NULL AND block IS NOT NULL "
        "GROUP BY district")).rows)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_words_within_five_percent(spark, sf001):
    got = {r["year"]: r["distinct_words"] for r in ngrams.approx_distinct_words_by_year_at(spark, sf001).collect()}
    exact = dict(duck(sf001, f"SELECT year, count(DISTINCT w) FROM (SELECT year, unnest(words) AS w FROM ({PARSED_NGRAMS_SQL})) "
                              "WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY year").rows)
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, v, p):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_daily_count_quantiles_within_rank_error(spark, sf001):
    rows = incidents.approx_daily_count_quantiles_at(spark, sf001).collect()
    daily = duck(sf001, with_current(
        "SELECT district, count(*) FROM current WHERE event_time IS NOT NULL AND district IS NOT NULL "
        "GROUP BY district, CAST(event_time AS DATE)")).rows
    by = {}
    for d, c in daily:
        by.setdefault(d, []).append(c)
    assert {r["district"] for r in rows} == set(by)
    for r in rows:
        assert r["days"] == len(by[r["district"]])
        assert _rank_ok(by[r["district"]], r["p50"], 0.5) and _rank_ok(by[r["district"]], r["p90"], 0.9)


def test_profit_quantiles_within_rank_error(spark, sf001):
    rows = bars.approx_profit_quantiles_by_year_at(spark, sf001).collect()
    vals = duck(sf001, f"SELECT year, profit FROM ({TYPED_BARS_SQL}) WHERE profit IS NOT NULL AND year IS NOT NULL").rows
    by = {}
    for y, p in vals:
        by.setdefault(y, []).append(p)
    for r in rows:
        assert r["n"] == len(by[r["year"]])
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(by[r["year"]], r[col], p)


def test_heavy_hitter_blocks(spark, sf001):
    got = {r["block"]: r["est_n"] for r in incidents.approx_top_blocks_at(spark, sf001).collect()}
    exact = dict(duck(sf001, with_current(
        "SELECT substr(block, 1, 5), count(*) FROM current WHERE year BETWEEN 2018 AND 2020 AND block IS NOT NULL "
        "GROUP BY 1")).rows)
    total = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
