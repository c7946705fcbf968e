"""Stored message tables give back exactly what was written, and merge at any cutoff."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import pivot_series
from quarry.plans.snapshots import create_snapshot, read_messages, upsert_snapshot
from quarry.sources.mail import MAIL_FILES_SCHEMA, ingest_messages, read_mail_tree
from quarry.streaming.incident_stream import run_incident_current_stream, run_incident_hourly_stream
from quarry.sources.incidents import INCIDENT_FEED_SCHEMA
from tests.conftest import normalize

T = datetime.datetime


@pytest.fixture()
def odd_months(spark):
    """Made-up messages whose month token is empty, a number with a leading zero, or a name."""
    dates = ["Mon, 7  2002", "Mon, 7 07 2002", "Mon, 7 7 2002", "Mon, 7 Jan 2002"]
    rows = [(f"maildir/ab/{i}.", f"Date: {d}\n\nbody {i}", T(2020, 1, 1 + i)) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, MAIL_FILES_SCHEMA)


@pytest.mark.parametrize("before", [0, 1, 3, 4])
def test_merge_at_any_cutoff_equals_one_load(spark, odd_months, scratch, before):
    cut = F.col("modified_at") < F.lit(T(2020, 1, 1 + before)).cast("timestamp_ntz")
    create_snapshot(odd_months.where(cut), f"{scratch}/one")
    merged = upsert_snapshot(spark, f"{scratch}/one", odd_months.where(~cut), f"{scratch}/two")
    assert normalize(merged.collect()) == normalize(ingest_messages(odd_months).collect())
    assert {r["month"] for r in merged.collect()} == {"", "07", "7", "Jan"}
    assert [r["row_key"] for r in read_messages(spark, f"{scratch}/two", "07").collect()] == ["ab/1."]


def test_mail_paths_keep_plus_signs(spark, tmp_path):
    for name in ("a+b", "a b"):
        (tmp_path / "maildir" / name).mkdir(parents=True)
        (tmp_path / "maildir" / name / "1.").write_text("Date: Mon, 7 Jan 2002\n\nhello")
    assert {r["path"] for r in read_mail_tree(spark, f"{tmp_path}/maildir").collect()} == {"maildir/a+b/1.", "maildir/a b/1."}


def test_pivot_on_keys_with_dots(spark):
    rows = spark.createDataFrame([(2018, "a.b", 3), (2019, "c`d", 4)], "year int, beat string, n int")
    assert [tuple(r) for r in pivot_series(rows, "year", "beat", "n").collect()] == [(2018, 3, 0), (2019, 0, 4)]


def test_counted_incident_stays_when_a_later_file_sorts_first(spark, scratch):
    def row(hour):  # a made-up incident
        return ("1", "AB1234567", f"01/02/2019 {hour}:00:00 AM", "001XX N A ST", "0110", "THEFT", "X", "true", "false", "0111",
                "001", "2019", "01/03/2019 08:00:00 AM")

    def stream():
        return run_incident_hourly_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").first()["window_start"].hour

    spark.createDataFrame([row("09")], INCIDENT_FEED_SCHEMA).coalesce(1).toPandas().to_parquet(_made(scratch) + "/b.parquet")
    assert stream() == 9
    spark.createDataFrame([row("05")], INCIDENT_FEED_SCHEMA).coalesce(1).toPandas().to_parquet(f"{scratch}/in/a.parquet")
    assert stream() == 9


def test_empty_feed_gives_an_empty_table(spark, scratch):
    spark.createDataFrame([], INCIDENT_FEED_SCHEMA).toPandas().astype("string").to_parquet(_made(scratch) + "/a.parquet")
    assert run_incident_current_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").count() == 0


def _made(scratch: str) -> str:
    import os
    os.makedirs(f"{scratch}/in", exist_ok=True)
    return f"{scratch}/in"
