"""Forecast of the coming week's incidents for every beat, for planning patrols.

Model and features are those of the weekly forecast, over calendar weeks from Monday to Sunday: a week without incidents
counts 0. All weeks before the forecast one are used for training, and nothing after its beginning is read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import starts_with_any
from quarry.operators.models import DEFAULT_SEED, forest_pipeline
from quarry.operators.windows import lag_features
from quarry.plans.forecasts import CATEGORICAL, NUMERIC
from quarry.plans.incidents import PANEL_COLUMNS, PANEL_MEASURES, current_at
from quarry.session import ensure_checkpoint_dir
from quarry.sources.incidents import VIOLENT_PREFIXES

FORECAST_SCHEMA = "beat string, week_start date, prediction double"


def calendar_weeks(current: DataFrame) -> DataFrame:
    """(beat, week_start, last_day) and four counts, for the weeks of a beat with incidents."""
    day = F.to_date("event_time")
    return current.where("event_time is not null and beat is not null").groupBy("beat", F.date_sub(F.next_day(day, "Mon"), 7).alias("week_start")).agg(
        F.max(day).alias("last_day"), F.count("*").alias("n"), F.count_if("arrest").alias("arrests"), F.count_if("domestic").alias("domestic"),
        F.count_if(starts_with_any("iucr", VIOLENT_PREFIXES)).alias("violent"))


def next_week_forecast(current: DataFrame, monday: date | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """(beat, week_start, prediction) for every beat with an incident before ``monday``. By default that is the day after the last
    Sunday up to the latest incident, so only whole weeks are learnt from. With fewer than four weeks before it, the prediction is
    the beat's mean so far."""
    spark = current.sparkSession
    ensure_checkpoint_dir(spark)
    weeks = calendar_weeks(current).checkpoint()
    if monday is None:
        latest = weeks.agg(F.max("last_day")).first()[0]
        monday = latest and latest - timedelta(days=(latest.weekday() + 1) % 7) + timedelta(days=1)
    elif monday.weekday():
        raise ValueError("the forecast week must begin on a Monday")
    past = weeks.where(F.col("week_start") < F.lit(monday))
    first = past.agg(F.min("week_start")).first()[0] if monday else None
    if first is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    if (monday - first).days < 28:
        return past.groupBy("beat").agg(F.lit(monday).alias("week_start"), (F.sum("n") * 7 / (monday - first).days).alias("prediction"))
    calendar = past.select("beat").distinct().select("beat", F.explode(F.sequence(F.lit(first), F.lit(monday), F.expr("interval 7 days"))).alias("week_start"))
    filled = calendar.join(past, ["beat", "week_start"], "left").fillna(0, list(PANEL_MEASURES))
    thursday = F.date_add("week_start", 3)
    table = lag_features(filled, "beat", ["week_start"], PANEL_MEASURES).select(
        "beat", "week_start", F.col("n").cast("double").alias("label"), F.year(thursday).alias("year"),
        F.weekofyear(thursday).cast("string").alias("week_key"), *[c for c in NUMERIC if c != "year"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = forest_pipeline("label", NUMERIC, CATEGORICAL, seed=seed).fit(table.where(F.col("week_start") < F.lit(monday)))
        coming = model.transform(table.where(F.col("week_start") == F.lit(monday)))
        return coming.select("beat", "week_start", "prediction").checkpoint()
    finally:
        table.unpersist()


def next_week_beat_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_week_forecast(current_at(spark, data_dir, [c for c in PANEL_COLUMNS if c != "year"]))
