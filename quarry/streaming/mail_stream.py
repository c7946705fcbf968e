"""Streaming load of arriving mail files into the keyed message table.

Two queries read the same files. One appends rejected copies to a quarantine
table (Parquet file sink, exactly once through its own log). The other keeps a
running latest accepted copy per row_key in the state store (a later write time
replaces it; among equal times the first copy in input order stays) and appends
the row keys each batch touched to a change table, which folds into the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quarry.functions.time import ntz_epoch_micros
from quarry.sources.mail import MAIL_FILES_SCHEMA, MESSAGE_COLUMNS, parse_mail
from quarry.sources.sinks import write_table
from quarry.sources.tables import table_path
from quarry.streaming.core import ChangeLog, run_to_end, stream_files, stream_locations

VALUES = ["user", "month", "body", "written_at"]
CHANGE_SCHEMA = StructType([
    StructField("row_key", StringType()),
    StructField("r", StructType([StructField("_age", LongType()), StructField("_file", StringType()),
                                 StructField("_row", LongType()), StructField("user", StringType()),
                                 StructField("month", StringType()), StructField("body", StringType()),
                                 StructField("written_at", TimestampNTZType())]))])


def _parsed(spark: SparkSession, source: str, files_per_batch) -> DataFrame:
    raw = stream_files(spark, source, MAIL_FILES_SCHEMA, files_per_batch)
    return parse_mail(raw.select("path", "content", "modified_at", "_file", "_row"), extra=["_file", "_row"])


def run_mail_stream(spark: SparkSession, source: str, output: str | None = None,
                    checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream mail files at ``source`` into the keyed message table (``<output>/messages``)
    and the quarantine (``<output>/rejects``); returns the message table."""
    output, checkpoint = stream_locations(spark, "mail-stream", output, checkpoint)
    rejects = (_parsed(spark, source, files_per_batch).where(F.col("reason").isNotNull())
               .select("row_key", "user", "modified_at", "reason"))
    query = (rejects.writeStream.format("parquet").option("path", f"{output}/rejects")
             .option("checkpointLocation", f"{checkpoint}/rejects").trigger(availableNow=True).start())
    query.awaitTermination()

    accepted = _parsed(spark, source, files_per_batch).where(F.col("reason").isNull()) \
        .withColumn("written_at", F.col("modified_at"))
    t = ntz_epoch_micros("written_at")
    state = accepted.groupBy("row_key").agg(F.min(F.struct((-t).alias("_age"), "_file", "_row", *VALUES)).alias("r"))
    changes = ChangeLog(spark, f"{output}/changes", CHANGE_SCHEMA)
    run_to_end(state, lambda batch, epoch: changes.write(batch, epoch), f"{checkpoint}/messages")
    merged = changes.read().groupBy("row_key").agg(F.min("r").alias("r"))
    table = merged.select("row_key", *[F.col(f"r.{v}").alias(v) for v in VALUES]).select(*MESSAGE_COLUMNS)
    write_table(table, f"{output}/messages")
    return spark.read.parquet(f"{output}/messages").select(*MESSAGE_COLUMNS)


def mail_stream_ingest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_mail_stream(spark, table_path(data_dir, "mail_files"))
