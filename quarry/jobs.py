"""Runnable jobs: read raw inputs from given locations and write result tables.

A job given an output folder writes named tables inside it (``history``,
``current``, ``rejects``, ...) and replaces only those, so running it again after a
stop gives the same tables and nothing else in the folder is touched. Jobs whose
result is one new table (a merged table, a new snapshot, a scan) write to a
location that must not exist yet. Streaming jobs keep their progress in the
checkpoint folder they are given and resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import bars as bar_plans
from quarry.plans import forecasts, incidents, mail, ngrams, songs
from quarry.plans.next_week import next_week_forecast
from quarry.plans.reports import incident_reports
from quarry.plans.snapshots import create_snapshot, upsert_snapshot, write_message_snapshot
from quarry.plans.versions import VERSION_SCHEMA, incident_versions, merge_versions
from quarry.plans.word_index import write_word_index
from quarry.sources.bars import bar_rejects, read_trade_bars, type_bars
from quarry.sources.incidents import (
    INCIDENT_TYPED_SCHEMA,
    current_incidents,
    incident_history,
    incident_rejects,
    read_incident_feed,
    upsert_current,
)
from quarry.sources.mail import ingest_messages, mail_rejects, read_mail_files, read_mail_tree
from quarry.sources.ngrams import ngram_rejects, parse_ngrams, read_ngram_lines
from quarry.sources.sinks import write_csv, write_delimited, write_report, write_sorted_buckets, write_table
from quarry.sources.songs import parse_songs, read_song_lines, song_rejects
from quarry.sources.text import read_numbered_lines
from quarry.streaming import arrest_notices, bar_stream, incident_stream, mail_stream


def ingest_incidents(spark: SparkSession, feed_path: str, output: str, fmt: str = "parquet") -> None:
    """Typed history (partitioned by year), current table and quarantine of the feed."""
    feed = read_incident_feed(spark, feed_path, fmt)
    write_table(incident_history(feed), f"{output}/history", partition_by=["year"], sort_by=["id"])
    write_table(current_incidents(feed), f"{output}/current", partition_by=["year"], sort_by=["id"])
    write_table(incident_rejects(feed), f"{output}/rejects")


def merge_incidents(spark: SparkSession, current_path: str, feed_path: str, output: str,
                    fmt: str = "parquet") -> None:
    """Upsert a feed batch into a stored current table, writing a new table at ``output``."""
    if current_path.rstrip("/") == output.rstrip("/"):
        raise ValueError("write the merged table to a new location")
    current = spark.read.schema(INCIDENT_TYPED_SCHEMA).parquet(current_path)  # a table without rows has no file to infer it from
    merged = upsert_current(current, read_incident_feed(spark, feed_path, fmt))
    write_table(merged, output, partition_by=["year"], sort_by=["id"], mode="errorifexists")


def write_incident_versions(spark: SparkSession, feed_path: str, output: str, fmt: str = "parquet") -> None:
    """Version history of the feed, partitioned by year."""
    write_table(incident_versions(read_incident_feed(spark, feed_path, fmt)), output, partition_by=["year"], sort_by=["id"])


def merge_incident_versions(spark: SparkSession, history_path: str, feed_path: str, output: str, fmt: str = "parquet") -> None:
    """Merge another feed, older or newer, into a stored version history, writing a new history at ``output``."""
    merged = merge_versions(spark.read.schema(VERSION_SCHEMA).parquet(history_path), read_incident_feed(spark, feed_path, fmt))
    write_table(merged, output, partition_by=["year"], sort_by=["id"], mode="errorifexists")


def ingest_bars(spark: SparkSession, bars_path: str, output: str, fmt: str = "parquet") -> None:
    """Typed bar table (one row per trade and bar number) and quarantine."""
    raw = read_trade_bars(spark, bars_path, fmt)
    write_table(type_bars(raw), f"{output}/bars")
    write_table(bar_rejects(raw), f"{output}/rejects")


def _lines(spark: SparkSession, path: str, fmt: str, reader) -> DataFrame:
    return read_numbered_lines(spark, path) if fmt == "text" else reader(spark, path)


def parse_ngram_file(spark: SparkSession, lines_path: str, output: str, fmt: str = "parquet") -> None:
    """Parsed n-gram lines and their quarantine; ``fmt`` 'text' reads raw line files."""
    raw = _lines(spark, lines_path, fmt, read_ngram_lines)
    write_table(parse_ngrams(raw), f"{output}/parsed")
    write_table(ngram_rejects(raw), f"{output}/rejects")


def parse_song_file(spark: SparkSession, lines_path: str, output: str, fmt: str = "parquet") -> None:
    """Parsed song lines and their quarantine; ``fmt`` 'text' reads raw line files."""
    raw = _lines(spark, lines_path, fmt, read_song_lines)
    write_table(parse_songs(raw), f"{output}/parsed")
    write_table(song_rejects(raw), f"{output}/rejects")


def _mail(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Mail files from a table, or from a folder tree (``<root>/<user>/<file>``) for 'tree'."""
    return read_mail_tree(spark, path) if fmt == "tree" else read_mail_files(spark, path)


def ingest_mail(spark: SparkSession, files_path: str, output: str, fmt: str = "parquet") -> None:
    """Keyed message table partitioned by month token, and quarantine of rejected files.
    ``fmt`` 'tree' reads a mail folder tree (``<root>/<user>/<file>``) instead of a table."""
    files = _mail(spark, files_path, fmt)
    write_message_snapshot(ingest_messages(files), f"{output}/messages")
    write_table(mail_rejects(files), f"{output}/rejects")


def index_mail(spark: SparkSession, files_path: str, output: str, fmt: str = "parquet") -> None:
    """Search index over the words of the latest accepted copy of each message."""
    write_word_index(ingest_messages(_mail(spark, files_path, fmt), ["body"]), output)


def scan_mail(spark: SparkSession, table: str, output: str, user: str | None = None,
              month: str | None = None) -> DataFrame:
    """Filtered scan of a stored message table (month prunes partitions, user is pushed
    to the reader), written as a Parquet table (bodies span lines) and returned."""
    rows = mail.scan_message_table(spark, table, user=user, month=month)
    write_table(rows, output, mode="errorifexists")
    return rows


def merge_mail(spark: SparkSession, snapshot: str, files_path: str, output: str, fmt: str = "parquet") -> None:
    """Merge newly arrived mail files into a snapshot, writing a new snapshot."""
    upsert_snapshot(spark, snapshot, _mail(spark, files_path, fmt), output)


def load_mail_snapshot(spark: SparkSession, files_path: str, output: str, fmt: str = "parquet") -> None:
    create_snapshot(_mail(spark, files_path, fmt), output)


def write_incident_reports(spark: SparkSession, data_dir: str, output: str, fmt: str = "parquet") -> None:
    """Every incident report as CSV with a header, in a folder of its own, from one load of ``incident_feed`` (a Parquet table, or for 'csv' an
    export with a header)."""
    feed = read_incident_feed(spark, f"{data_dir}/incident_feed.{fmt}", fmt)
    reports = incident_reports(feed, incidents.neighbors_at(spark, data_dir))
    in_order = {"monthly_incident_profile": "month", "arrests_by_hour": "hour", "arrests_by_weekday": "day_of_week", "arrests_by_month": "month"}
    write_report({name: table.coalesce(1).orderBy(in_order[name]) if name in in_order else table.coalesce(1)
                  for name, table in reports.items()}, output)


def write_ngram_reports(spark: SparkSession, data_dir: str, output: str) -> None:
    """Pattern means as ``year,pattern<TAB>mean`` lines and the volume deviation as
    ``<TAB>value`` (an empty key)."""
    lines = read_ngram_lines(spark, f"{data_dir}/ngram_lines.parquet")
    write_delimited(ngrams.ngram_pattern_means(lines), f"{output}/pattern_means", sep=",", key_sep="\t", key_cols=2)
    stddev = ngrams.ngram_volume_stddev(lines).select(F.lit("").alias("key"), "stddev")
    write_delimited(stddev, f"{output}/volume_stddev", sep=",", key_sep="\t", key_cols=1)


def write_song_reports(spark: SparkSession, data_dir: str, output: str) -> None:
    """Songs of the release-year range as headerless comma-separated lines, and the
    longest song per artist in one folder per alphabetical bucket, sorted by artist."""
    lines = read_song_lines(spark, f"{data_dir}/song_lines.parquet")
    write_delimited(songs.songs_in_years(lines), f"{output}/songs_in_years")
    write_sorted_buckets(songs.artist_longest_song(lines), f"{output}/artist_buckets", "bucket", "artist")


def write_backtest_report(spark: SparkSession, bars_path: str, output: str) -> DataFrame:
    """Fold table as CSV with a header in ``<output>/report``, then the summary appended
    to the same report folder."""
    folds = bar_plans.profit_backtest(read_trade_bars(spark, bars_path))
    write_csv(folds.coalesce(1).orderBy("fold"), f"{output}/report")
    write_csv(bar_plans.backtest_summary(folds).coalesce(1), f"{output}/report", mode="append")
    return folds


def write_weekly_predictions(spark: SparkSession, feed_path: str, output: str) -> None:
    """Fit the weekly forecast once on a persisted feature table, then save the model,
    the held-out predictions and the score report (CSV with a header)."""
    current = current_incidents(read_incident_feed(spark, feed_path), incidents.PANEL_COLUMNS)
    with forecasts.WeeklyForecast(incidents.weekly_beat_lags(current)) as fc:
        if fc.model is not None:
            fc.model.write().overwrite().save(f"{output}/model")
        write_table(fc.predictions(), f"{output}/predictions")
        write_csv(fc.report().coalesce(1), f"{output}/report")


def write_next_week(spark: SparkSession, feed_path: str, output: str, fmt: str = "parquet") -> None:
    """Forecast of the coming week for every beat."""
    write_table(next_week_forecast(current_incidents(read_incident_feed(spark, feed_path, fmt), incidents.PANEL_COLUMNS)), output)


def stream_incidents(spark: SparkSession, feed_path: str, output: str, checkpoint: str,
                     files_per_batch: int | None = None) -> None:
    """Run the three incident streams to the end of the available input."""
    incident_stream.run_incident_current_stream(spark, feed_path, f"{output}/current", f"{checkpoint}/current",
                                                files_per_batch)
    incident_stream.run_incident_hourly_stream(spark, feed_path, f"{output}/hourly", f"{checkpoint}/hourly",
                                               files_per_batch)
    incident_stream.run_incident_weekly_stream(spark, feed_path, f"{output}/weekly", f"{checkpoint}/weekly",
                                               files_per_batch)


def stream_arrest_notices(spark: SparkSession, feed_path: str, output: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep the arrest notices up to date with new feed files until the job is stopped; it then resumes where it stopped."""
    arrest_notices.start_arrest_notices(spark, feed_path, output, checkpoint, files_per_batch).awaitTermination()


def stream_bars(spark: SparkSession, bars_path: str, output: str, checkpoint: str,
                files_per_batch: int | None = None) -> None:
    bar_stream.run_bar_summary_stream(spark, bars_path, output, checkpoint, files_per_batch)


def stream_mail(spark: SparkSession, files_path: str, output: str, checkpoint: str,
                files_per_batch: int | None = None) -> None:
    mail_stream.run_mail_stream(spark, files_path, output, checkpoint, files_per_batch)
