"""Small operators on rows built here, odd cases included."""

from __future__ import annotations

from quarry.operators import relational as R
from quarry.operators.aggregates import count_by, group_max_floor, group_mean, metric_summary, population_stddev
from quarry.operators.ranking import alphabet_bucket, top_k
from quarry.operators.windows import join_previous_block, lag_features


def test_projection_and_filters(spark):
    df = spark.createDataFrame([("2001", "a", 1), ("19x0", "b", 2), (None, "c", 3), ("2010", "A", 4)],
                               "year string, k string, v int")
    assert R.project(df, keep=["k", "v"], rename={"v": "value"}).columns == ["k", "value"]
    assert R.project(df, drop=["v"]).columns == ["year", "k"]
    assert sorted(r["v"] for r in R.filter_valid_year(df, "year").collect()) == [1, 4]
    assert [r["v"] for r in R.filter_range(df, "v", 2, 3).orderBy("v").collect()] == [2, 3]
    assert [r["v"] for r in R.filter_range(df, "v", hi=1).collect()] == [1]
    assert [r["v"] for r in R.filter_in(df, "year", ["2001", "2010"]).orderBy("v").collect()] == [1, 4]
    assert [r["v"] for r in R.filter_equals(df, "k", "a").collect()] == [1]  # case-sensitive


def test_flags_casts_and_keys(spark):
    df = spark.createDataFrame([("0110", "true", "12.7", "-3"), ("041A", "TRUE", "x", None), (None, None, "", "7")],
                               "iucr string, arrest string, a string, b string")
    out = (df.transform(R.flag_prefixes, "iucr", ["01", "02"], "violent")
           .transform(R.encode_flags, ["arrest"]).transform(R.cast_columns, ["a", "b"])
           .transform(R.compose_key, ["iucr", "b"], "/", "key").transform(R.prefix_key, "iucr", 2, "p2", True))
    got = [tuple(r) for r in out.select("violent", "arrest", "a", "b", "key", "p2").collect()]
    assert got == [(1, 1, 12, -3, "0110/-3", "01"), (0, 0, None, None, "041A", "04"), (0, 0, None, 7, "7", None)]


def test_blocks_and_rejects(spark):
    df = spark.createDataFrame([(i,) for i in (1, 9, 10, 11, 20, 21)], "bar_num int")
    assert [r["block"] for r in R.sequence_blocks(df, "bar_num").orderBy("bar_num").collect()] == [0, 0, 0, 1, 1, 2]
    assert sorted(r["bar_num"] for r in R.block_closers(df, "bar_num").collect()) == [10, 20]
    from pyspark.sql import functions as F
    tagged = R.tag_rejects(df, [("small", F.col("bar_num") < 5), ("odd", F.col("bar_num") % 2 == 1)])
    assert [r["reason"] for r in tagged.orderBy("bar_num").collect()] == ["small", "odd", None, "odd", None, "odd"]


def test_cells_and_keyed_scan(spark):
    df = spark.createDataFrame([("u/1.", "u", "Jan", "hi", "2021-01-01 00:00:00")],
                               "row_key string, user string, month string, body string, written_at string")
    cells = R.to_cells(df, "row_key", "written_at", ["body", "month", "user"]).collect()
    assert [(c["column"], c["value"]) for c in cells] == [("body:body", "hi"), ("month:month", "Jan"), ("user:user", "u")]
    assert R.scan_keyed(df, ["row_key"], {"user": "u", "month": "Jan"}).count() == 1
    assert R.scan_keyed(df, ["row_key"], {"user": "U"}).count() == 0


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", float("nan")), ("b", -2.0), ("c", None)],
                               "k string, v double")
    assert {r["k"]: r["m"] for r in group_mean(df, ["k"], "v", "m").collect()}["a"] == 2.0
    assert {r["k"]: r["x"] for r in group_max_floor(df, ["k"], "v", "x").collect()} == {"a": 3.0, "b": 0.0, "c": 0.0}
    assert {r["k"]: r["n"] for r in count_by(df, ["k"]).collect()} == {"a": 2, "b": 2, "c": 1}
    empty = spark.createDataFrame([], "v double")
    assert population_stddev(empty, "v").collect()[0]["stddev"] is None
    s = metric_summary(spark.createDataFrame([(1.0,), (None,), (3.0,)], "mape double"), "mape").first()
    assert (s["avg_mape"], s["min_mape"], s["max_mape"]) == (2.0, 1.0, 3.0)


def test_ranking(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", None)], "k string, n int")
    assert [r["k"] for r in top_k(df, "n", ["k"], 3).collect()] == ["c", "a", "b"]
    buckets = spark.createDataFrame([(s,) for s in ["", "3x", "apple", "Fig", "kiwi", "Plum", "umber", "zed", "Éa"]], "a string")
    got = [r["b"] for r in buckets.select(alphabet_bucket("a").alias("b")).collect()]
    assert got == [0, 0, 0, 1, 2, 3, 4, 4, 4]


def test_windows(spark):
    rows = spark.createDataFrame([("x", 1, 10), ("x", 2, 20), ("x", 4, 40), ("y", 1, 5)], "e string, t int, v int")
    lags = lag_features(rows, "e", ["t"], ["v"], (1, 2)).collect()
    assert [(r["t"], r["lag1_v"], r["lag2_v"]) for r in lags] == [(4, 20, 10)]
    kept = lag_features(rows, "e", ["t"], ["v"], (1,), drop_first=False).orderBy("e", "t").collect()
    assert [r["lag1_v"] for r in kept] == [None, 10, 20, None]
    bars = spark.createDataFrame([("t", 1, 0), ("t", 2, 1), ("t", 3, 5)], "trade string, block int, x int")
    summaries = spark.createDataFrame([("t", 0, 100), ("t", 1, 200)], "trade string, block int, s int")
    got = sorted((r["block"], r["s"]) for r in join_previous_block(bars, summaries, "trade", "block").collect())
    assert got == [(1, 100), (2, 200)]
