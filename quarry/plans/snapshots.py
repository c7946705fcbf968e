"""Keyed message snapshots: merge a batch of mail files into a stored snapshot.

Parquet files cannot be updated in place, so a merge reads the current
snapshot and writes a complete new one to another location; readers of the old
snapshot are never disturbed, and a failed merge leaves it intact.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quarry.sources.mail import MESSAGE_COLUMNS, ingest_messages, upsert_messages
from quarry.sources.sinks import write_table

MONTH_FOLDER = "month_folder"  # the month token behind a mark, so that a folder name is never empty or a number
STORED_MESSAGES = StructType([StructField(c, TimestampNTZType() if c == "written_at" else StringType())
                              for c in (*MESSAGE_COLUMNS, MONTH_FOLDER)])


def month_folder(month: Column) -> Column:
    return F.concat(F.lit("m-"), month)


def _normalized(path: str) -> str:
    return os.path.normpath(path[len("file:"):] if path.startswith("file:") else path)


def _same_location(a: str, b: str) -> bool:
    return _normalized(a) == _normalized(b)


def write_message_snapshot(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a keyed message table in a folder per month token, sorted by user."""
    stored = messages.select(*MESSAGE_COLUMNS, month_folder(F.col("month")).alias(MONTH_FOLDER))
    write_table(stored, path, partition_by=[MONTH_FOLDER], mode=mode, sort_by=["user", "row_key"])


def read_messages(spark: SparkSession, path: str, month: str | None = None) -> DataFrame:
    """A stored message table as it was written, of one month token if given (other folders are not read)."""
    stored = spark.read.schema(STORED_MESSAGES).parquet(path)
    if month is not None:
        stored = stored.where(F.col(MONTH_FOLDER) == month_folder(F.lit(month)))
    return stored.select(*MESSAGE_COLUMNS)


def create_snapshot(files: DataFrame, path: str) -> None:
    """First load: the keyed table of ``files`` written to ``path`` (a new location)."""
    write_message_snapshot(ingest_messages(files), path, mode="errorifexists")


def upsert_snapshot(spark: SparkSession, snapshot: str, batch_files: DataFrame, output: str) -> DataFrame:
    """Merge ``batch_files`` into the snapshot at ``snapshot`` and write the result to
    ``output`` (a different location). Returns the new snapshot as read back."""
    if _same_location(snapshot, output):
        raise ValueError("the new snapshot must not overwrite the one being read")
    current = read_messages(spark, snapshot)
    write_message_snapshot(upsert_messages(current, batch_files), output, mode="errorifexists")
    return read_messages(spark, output)
