"""Notices of arrests that were recorded only after the incident itself.

The stream keeps two times per incident in the state store: when it was first recorded, and when an arrest was. Both
can only move back, so batches may arrive in any order: an older row that comes late corrects a notice, or withdraws it
if the arrest turns out to have been known from the start. Each batch appends the incidents it touched to a change table;
``read_arrest_notices`` folds the changes so far at any time, also while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, TYPED_INCIDENTS_SQL, type_incidents
from quarry.sources.tables import table_path
from quarry.streaming.core import ChangeLog, start_stream, stream_files, stream_locations

TIMES = ["first_recorded_at", "arrest_recorded_at"]
CHANGE_SCHEMA = StructType([StructField("id", LongType()), *[StructField(t, TimestampNTZType()) for t in TIMES]])


def start_arrest_notices(spark: SparkSession, source: str, output: str, checkpoint: str, files_per_batch: int | None = None,
                         keep_running: bool = True) -> StreamingQuery:
    """Start the stream over the feed files at ``source``. It takes up new files until it is stopped, or ends with the files there are
    now. Started again with the same ``checkpoint`` and ``output``, it goes on where it stopped."""
    rows = type_incidents(stream_files(spark, source, INCIDENT_FEED_SCHEMA, files_per_batch), ["id", "updated_at", "arrest"])
    times = rows.where("updated_at is not null").groupBy("id").agg(
        F.min("updated_at").alias(TIMES[0]), F.min(F.when(F.col("arrest"), F.col("updated_at"))).alias(TIMES[1]))
    changes = ChangeLog(spark, f"{output}/changes", CHANGE_SCHEMA)
    return start_stream(times, changes.write, checkpoint, keep_running=keep_running)


def read_arrest_notices(spark: SparkSession, output: str) -> DataFrame:
    """(id, first_recorded_at, arrest_recorded_at) of the notices that stand after the batches so far."""
    changes = ChangeLog(spark, f"{output}/changes", CHANGE_SCHEMA).read()
    return changes.groupBy("id").agg(*[F.min(t).alias(t) for t in TIMES]).where("arrest_recorded_at > first_recorded_at")


def incident_stream_arrest_notices_at(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = stream_locations(spark, "arrest-notices", None, None)
    query = start_arrest_notices(spark, table_path(data_dir, "incident_feed"), output, checkpoint, keep_running=False)
    query.awaitTermination()
    return read_arrest_notices(spark, output)


ARREST_NOTICES_SQL = f"""
SELECT id, min(updated_at) AS first_recorded_at, min(updated_at) FILTER (arrest) AS arrest_recorded_at
FROM ({TYPED_INCIDENTS_SQL}) WHERE updated_at IS NOT NULL GROUP BY id HAVING arrest_recorded_at > first_recorded_at
"""
