"""Forecasts and the backtest: their stated laws, and a planted signal."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.models import forest_pipeline, is_test_row, mape
from quarry.plans import bars, forecasts, incidents


@pytest.fixture(scope="module")
def lags_rows(spark, sf001):
    return incidents.weekly_beat_lags_at(spark, sf001).count()


def test_weekly_forecast_laws(spark, sf001, lags_rows):
    r = forecasts.weekly_incident_forecast_at(spark, sf001).first()
    assert r["n_train"] + r["n_test"] == lags_rows
    assert 0.18 * lags_rows <= r["n_test"] <= 0.22 * lags_rows
    assert lags_rows >= 5000 and r["rmse"] < r["baseline_rmse"]


def test_violent_forecast_laws(spark, sf001, lags_rows):
    r = forecasts.weekly_violent_forecast_at(spark, sf001).first()
    assert r["n_train"] + r["n_test"] == lags_rows
    assert 0.18 * lags_rows <= r["n_test"] <= 0.22 * lags_rows
    assert r["rmse"] < r["baseline_rmse"]


def test_error_by_beat_and_predictions_agree_with_report(spark, sf001):
    report = forecasts.weekly_incident_forecast_at(spark, sf001).first()
    per_beat = forecasts.weekly_forecast_error_by_beat_at(spark, sf001).collect()
    assert sum(r["n_test"] for r in per_beat) == report["n_test"]
    pooled = math.sqrt(sum(r["n_test"] * r["rmse"] ** 2 for r in per_beat) / report["n_test"])
    assert pooled == pytest.approx(report["rmse"], rel=1e-9)
    preds = forecasts.weekly_incident_predictions_at(spark, sf001)
    stats = preds.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse")).first()
    assert stats["n"] == report["n_test"] and stats["rmse"] == pytest.approx(report["rmse"], rel=1e-9)
    keys = incidents.weekly_beat_lags_at(spark, sf001).select("year", "week", "beat")
    assert preds.select("year", "week", "beat").subtract(keys).count() == 0


def test_backtest_folds_and_summary(spark, sf001):
    folds = bars.profit_backtest_at(spark, sf001).orderBy("fold").collect()
    assert [r["fold"] for r in folds] == list(range(1, 16))
    assert folds[0]["train_date"] == "2008-1 to 6" and folds[1]["train_date"] == "2008-7 to 12"
    assert folds[1]["test_date"] == "2009-1" and folds[14]["test_date"] == "2015-7"
    mapes = [r["mape"] for r in folds if r["mape"] is not None]
    assert all(m >= 0 for m in mapes)
    s = bars.backtest_summary(spark.createDataFrame(folds)).first()
    assert s["min_mape"] == min(mapes) and s["max_mape"] == max(mapes)
    assert s["avg_mape"] == pytest.approx(sum(mapes) / len(mapes))


def test_percentage_error_leaves_out_zero_labels(spark):
    scored = spark.createDataFrame([(10, 8.0), (-4, -5.0), (0, 3.0), (None, 1.0)], "label int, prediction double")
    assert scored.agg(mape("label")).first()[0] == pytest.approx((20 + 25) / 2)
    assert scored.where("label = 0").agg(mape("label")).first()[0] is None


def test_fold_rows_match_feature_months(spark, sf001):
    feats = bars.bar_block_features_at(spark, sf001)
    folds = bars.walk_forward_folds_at(spark, sf001)
    july = feats.where((F.col("month") == 7) & F.col("year").between(2008, 2014)).count()
    roles = {(r["role"]): r["count"] for r in folds.where(F.col("train_date").endswith("7 to 12"))
             .groupBy("role").count().collect()}
    assert roles.get("train", 0) >= july


def test_holdout_splits_by_trade(spark, sf001):
    r = bars.profit_forecast_holdout_at(spark, sf001).first()
    assert r["n_train"] + r["n_test"] == bars.bar_block_features_at(spark, sf001).count()
    feats = bars.bar_block_features_at(spark, sf001).withColumn("t", is_test_row(["trade_id"], 20, "trades"))
    assert feats.groupBy("trade_id").agg(F.countDistinct("t").alias("k")).where("k > 1").count() == 0


def test_forest_learns_a_planted_signal(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        x, z = rnd.uniform(0, 10), rnd.uniform(0, 10)
        rows.append((i, x, z, 3.0 * x + rnd.gauss(0, 0.5)))  # made up: label depends on x only
    df = spark.createDataFrame(rows, "id long, x double, z double, y double")
    test = is_test_row(["id"], 20)
    model = forest_pipeline("y", ["x", "z"]).fit(df.where(~test))
    scored = model.transform(df.where(test))
    mean = df.where(~test).agg(F.avg("y")).first()[0]
    r = scored.agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("prediction"), 2))),
                   F.sqrt(F.avg(F.pow(F.col("y") - F.lit(mean), 2)))).first()
    assert r[0] < 0.3 * r[1]


def test_split_is_stable_and_near_twenty_percent(spark):
    df = spark.range(20000).withColumn("k", F.col("id").cast("string"))
    a = df.where(is_test_row(["k"], 20)).count()
    b = df.where(is_test_row(["k"], 20)).count()
    assert a == b and 0.19 * 20000 <= a <= 0.21 * 20000


def test_models_without_training_rows(spark):
    from quarry.sources.bars import TRADE_BARS_SCHEMA
    from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, current_incidents
    # a feed holding nothing but copies of the header line
    header = ("ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description", "Arrest", "Domestic",
              "Beat", "District", "Year", "Updated On")
    feed = spark.createDataFrame([header, header], INCIDENT_FEED_SCHEMA)
    r = forecasts.weekly_incident_forecast(current_incidents(feed, incidents.PANEL_COLUMNS)).first()
    assert (r["n_train"], r["n_test"], r["rmse"]) == (0, 0, None)
    bars_df = spark.createDataFrame([], TRADE_BARS_SCHEMA)
    h = bars.profit_forecast_holdout(bars_df).first()
    assert (h["n_train"], h["n_test"], h["rmse"]) == (0, 0, None)
    folds = bars.profit_backtest(bars_df).collect()
    assert len(folds) == 15 and all(f["mape"] is None for f in folds)
