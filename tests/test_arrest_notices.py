"""The notice stream with late rows and a restart. The incidents are made up for the test."""

from __future__ import annotations

from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, RAW_COLUMNS
from quarry.streaming.arrest_notices import read_arrest_notices, start_arrest_notices


def row(id_: str, day: int, arrest: str) -> tuple:
    return tuple({"id": id_, "arrest": arrest, "updated_on": f"03/{day:02}/2019 10:00:00 AM"}.get(c) for c in RAW_COLUMNS)


def test_late_rows_correct_and_withdraw_notices(spark, tmp_path):
    feed, out, progress = f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/progress"
    arrive = lambda *rows: spark.createDataFrame(rows, INCIDENT_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    notices = lambda: sorted((r["id"], r["first_recorded_at"].day, r["arrest_recorded_at"].day) for r in read_arrest_notices(spark, out).collect())
    arrive(row("1", 5, "false"), row("1", 9, "true"), row("2", 5, "true"), row("3", 6, "false"), row("3", 8, "true"))
    running = start_arrest_notices(spark, feed, out, progress)
    try:
        running.processAllAvailable()
        assert notices() == [(1, 5, 9), (3, 6, 8)]
        arrive(row("1", 7, "true"), row("2", 1, "false"))  # taken up by the running stream
        running.processAllAvailable()
        assert notices() == [(1, 5, 7), (2, 1, 5), (3, 6, 8)]
    finally:
        running.stop()
    arrive(row("3", 2, "true"), row("1", 7, "true"))  # the arrest was known from the start
    again = start_arrest_notices(spark, feed, out, progress, keep_running=False)
    again.awaitTermination()
    assert notices() == [(1, 5, 7), (2, 1, 5)]
