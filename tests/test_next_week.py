"""The forecast of the coming week."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quarry.plans.incidents import current_at
from quarry.plans.next_week import calendar_weeks, next_week_forecast

COLUMNS = ["event_time", "beat", "arrest", "domestic", "iucr"]


def test_later_incidents_change_nothing(spark, sf001):
    current = current_at(spark, sf001, COLUMNS)
    monday = date(2018, 3, 5)
    got = {r["beat"]: r["prediction"] for r in next_week_forecast(current, monday).collect()}
    known = current.where(F.col("event_time") < F.lit(monday).cast("timestamp_ntz"))
    assert got == {r["beat"]: r["prediction"] for r in next_week_forecast(known, monday).collect()}
    assert got.keys() == {r["beat"] for r in known.where("beat is not null").select("beat").distinct().collect()}
    past = calendar_weeks(known).where(F.col("week_start") >= F.lit(date(2017, 3, 6))).agg(F.sum("n") / 52).first()[0]
    assert min(got.values()) >= 0 and past / 2 < sum(got.values()) < 2 * past


def test_the_week_after_the_last_sunday(spark):
    def week_of(*days: int) -> set:
        rows = [(datetime(2019, 6, day, 12), "0111", True, False, "0110") for day in days]
        return {r["week_start"] for r in next_week_forecast(spark.createDataFrame(
            rows, "event_time timestamp_ntz, beat string, arrest boolean, domestic boolean, iucr string")).collect()}

    assert week_of(3, 12, 23) == {date(2019, 6, 24)} and week_of(3, 12, 29) == {date(2019, 6, 24)}
    assert week_of(3, 24, 30) == {date(2019, 7, 1)} and week_of(3) == set() and week_of() == set()
    with pytest.raises(ValueError):
        next_week_forecast(spark.range(0).selectExpr("cast(null as timestamp_ntz) event_time", "'' beat", "true arrest", "true domestic", "'' iucr"), date(2019, 6, 25))
