"""Streams reach the batch result whatever the batch sizes, and resume after a stop."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import bars, mail
from quarry.sources.bars import read_trade_bars
from quarry.sources.incidents import current_incidents, read_incident_feed
from quarry.sources.mail import ingest_messages, read_mail_files
from quarry.sources.tables import table_path
from quarry.streaming.bar_stream import run_bar_summary_stream
from quarry.streaming.incident_stream import run_incident_current_stream, run_incident_hourly_stream
from quarry.streaming.mail_stream import run_mail_stream
from tests.conftest import normalize


def mail_rejects_count(files):
    from quarry.sources.mail import parse_mail
    return parse_mail(files).where(F.col("reason").isNotNull()).count()


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files whose names sort in row order."""
    rows = df.withColumn("_i", F.monotonically_increasing_id()).orderBy("_i").drop("_i").collect()
    size = -(-len(rows) // parts)
    spark = df.sparkSession
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def _stage(paths, target):
    """Expose written chunks as plain files of one folder, in order."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(paths):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(target, f"batch-{i:03d}.parquet"))


def test_incident_stream_in_small_batches_equals_batch(spark, odd, scratch):
    feed = read_incident_feed(spark, table_path(odd, "incident_feed"))
    chunks = _split_into_files(feed, f"{scratch}/chunks", 4)
    _stage(chunks, f"{scratch}/in")
    got = run_incident_current_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    staged = spark.read.parquet(f"{scratch}/in")
    assert normalize(got.collect()) == normalize(current_incidents(staged).collect())


def test_stream_resumes_after_stop(spark, odd, scratch):
    feed = read_incident_feed(spark, table_path(odd, "incident_feed"))
    chunks = _split_into_files(feed, f"{scratch}/chunks", 3)
    _stage(chunks[:2], f"{scratch}/in")
    first = run_incident_hourly_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    assert first.count() > 0
    _stage(chunks[2:], f"{scratch}/in2")
    os.link(os.path.join(f"{scratch}/in2", "batch-000.parquet"), os.path.join(f"{scratch}/in", "batch-002.parquet"))
    resumed = run_incident_hourly_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    fresh = run_incident_hourly_stream(spark, f"{scratch}/in", f"{scratch}/out-fresh", f"{scratch}/ck-fresh")
    assert normalize(resumed.collect()) == normalize(fresh.collect())


def test_bar_stream_with_late_repeats_equals_batch(spark, odd, scratch):
    raw = read_trade_bars(spark, table_path(odd, "trade_bars"))
    chunks = _split_into_files(raw, f"{scratch}/chunks", 3)
    _stage(chunks, f"{scratch}/in")
    got = run_bar_summary_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    expected = bars.bar_block_summaries(spark.read.parquet(f"{scratch}/in"))
    assert normalize(got.collect()) == normalize(expected.collect())


def test_mail_stream_equals_batch(spark, odd, scratch):
    files = read_mail_files(spark, table_path(odd, "mail_files"))
    chunks = _split_into_files(files, f"{scratch}/chunks", 3)
    _stage(chunks, f"{scratch}/in")
    got = run_mail_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    assert normalize(got.collect()) == normalize(ingest_messages(files).collect())
    rejects = spark.read.parquet(f"{scratch}/out/rejects")
    assert rejects.count() == mail_rejects_count(files)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    from quarry.streaming.core import ChangeLog
    schema = spark.createDataFrame([], "k long, v long").schema
    log = ChangeLog(spark, f"{scratch}/log", schema)
    assert log.read().count() == 0
    log.write(spark.createDataFrame([(1, 1)], schema), 0)
    log.write(spark.createDataFrame([(1, 2), (2, 5)], schema), 1)
    log.write(spark.createDataFrame([(1, 2), (2, 5)], schema), 1)  # the same batch again after a restart
    assert sorted(tuple(r) for r in log.read().select("batch", "k", "v").collect()) == [(0, 1, 1), (1, 1, 2), (1, 2, 5)]


def test_stream_state_is_per_key_not_per_table(spark, odd, scratch):
    """Each batch writes only the keys it touched."""
    feed = read_incident_feed(spark, table_path(odd, "incident_feed"))
    chunks = _split_into_files(feed, f"{scratch}/chunks", 4)
    _stage(chunks, f"{scratch}/in")
    run_incident_current_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    per_batch = {r["batch"]: r["count"] for r in spark.read.parquet(f"{scratch}/out/changes").groupBy("batch").count().collect()}
    ids = feed.where(F.col("id").rlike("^[0-9]+$")).select("id").distinct().count()
    assert len(per_batch) == 4 and max(per_batch.values()) < ids
