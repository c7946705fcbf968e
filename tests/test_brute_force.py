"""Queries without a SQL statement, checked against brute force on the regular data."""

from __future__ import annotations

import math
import statistics

import pytest

from quarry.functions.stats import student_t_two_sided
from quarry.plans import incidents
from quarry.sources.incidents import with_current
from tests.conftest import duck
from tests.test_statistics import _union_find


def _t_test(pairs):
    d = [a - b for a, b in pairs]
    n = len(d)
    if n < 2 or statistics.stdev(d) == 0:
        return n, None, n - 1, None
    t = statistics.mean(d) / (statistics.stdev(d) / math.sqrt(n))
    return n, t, n - 1, student_t_two_sided(t, n - 1)


def test_district_period_ttest(spark, sf001):
    pairs = duck(sf001, incidents.DISTRICT_PERIOD_TOTALS_SQL).rows
    n, t, df, p = _t_test([(a, b) for _, a, b in pairs])
    r = incidents.district_period_ttest_at(spark, sf001).first()
    assert (r["n"], r["df"]) == (n, df)
    assert r["t"] == pytest.approx(t, rel=1e-9) and r["p"] == pytest.approx(p, rel=1e-9)


def test_period_ttest_by_type(spark, sf001):
    rows = duck(sf001, with_current("""
        SELECT primary_type, district, count_if(year BETWEEN 2008 AND 2010) AS a, count_if(year BETWEEN 2016 AND 2018) AS b
        FROM current WHERE primary_type IS NOT NULL GROUP BY ALL""")).rows
    by = {}
    for ptype, _, a, b in rows:
        if a > 0 and b > 0:
            by.setdefault(ptype, []).append((a, b))
    got = {r["primary_type"]: r for r in incidents.period_ttest_by_type_at(spark, sf001).collect()}
    assert set(got) == set(by)
    for ptype, pairs in by.items():
        n, t, df, p = _t_test(pairs)
        r = got[ptype]
        assert (r["n"], r["df"]) == (n, df)
        assert (r["t"] is None and t is None) or r["t"] == pytest.approx(t, rel=1e-9)
        assert (r["p"] is None and p is None) or r["p"] == pytest.approx(p, rel=1e-9)


def test_correlated_beat_groups(spark, sf001):
    pairs = duck(sf001, incidents.BEAT_PAIR_CORRELATION_SQL).rows
    corr = {(a, b): c for a, b, _, c in pairs}
    edges = duck(sf001, "SELECT beat_a, beat_b FROM beat_neighbors").rows
    nodes = sorted({x for e in edges for x in e})
    strong = [(min(a, b), max(a, b)) for a, b in edges
              if a != b and corr.get((min(a, b), max(a, b))) is not None and corr[(min(a, b), max(a, b))] >= 0.9]
    expected = _union_find(nodes, strong)
    got = {r["beat"]: r["group_id"] for r in incidents.correlated_beat_groups_at(spark, sf001).collect()}
    assert got == expected
    assert len(set(got.values())) < len(got)  # some beats do group together


def test_beat_year_matrix_matches_series(spark, sf001):
    matrix = incidents.beat_year_matrix_at(spark, sf001).collect()
    series = {r["beat"]: dict(zip(r["years"], r["counts"])) for r in incidents.beat_yearly_series_at(spark, sf001).collect()}
    assert [r["year"] for r in matrix] == sorted({y for s in series.values() for y in s})
    for row in matrix:
        for beat, counts in series.items():
            assert row[beat] == counts.get(row["year"], 0)
