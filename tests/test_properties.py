"""Randomized checks of the core merges against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.aggregates import align_periods, seasonal_profile
from quarry.operators.latest import first_by_key, latest_by_key

ROWS = st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_latest_by_key_matches_brute_force(spark, rows):
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, t long, v long, pos long")
    got = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], F.col("t"), [F.col("pos")], ["v"]).collect()}
    expected = {}
    for k in {r[0] for r in data}:
        group = [r for r in data if r[0] == k]
        # newest time first (NULL oldest), then earliest position
        best = min(group, key=lambda r: (r[1] is None, -(r[1] or 0), r[3]))
        expected[k] = best[2]
    assert got == expected


@SETTINGS
@given(rows=ROWS)
def test_first_by_key_matches_brute_force(spark, rows):
    data = [(k, v, i) for i, (k, _, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, v long, pos long")
    got = {r["k"]: r["v"] for r in first_by_key(df, ["k"], [F.col("pos")], ["v"]).collect()}
    expected = {}
    for k, v, i in data:
        expected.setdefault(k, v)
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(2000, 2004), st.integers(1, 3)), max_size=40))
def test_seasonal_profile_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "year int, slot int")
    got = {r["slot"]: r["avg_count"] for r in seasonal_profile(df, ["year"], ["slot"]).collect()}
    counts = {}
    for y, s in rows:
        counts[(y, s)] = counts.get((y, s), 0) + 1
    expected = {}
    for s in {s for _, s in rows}:
        vals = [c for (y, ss), c in counts.items() if ss == s]
        expected[s] = sum(vals) / len(vals)
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-12 for k in got)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.integers(2006, 2019)),
                     max_size=40))
def test_align_periods_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "d string, year int")
    got = {r["d"]: (r["a"], r["b"]) for r in align_periods(df, ["d"], "year", (2008, 2010), (2016, 2018)).collect()}
    expected = {}
    for d in {d for d, _ in rows}:
        a = sum(1 for dd, y in rows if dd == d and 2008 <= y <= 2010)
        b = sum(1 for dd, y in rows if dd == d and 2016 <= y <= 2018)
        if a > 0 and b > 0:
            expected[d] = (a, b)
    assert got == expected
