"""Streaming jobs over the incident feed.

- ``current``: a running latest version per id (a later ``updated_at`` replaces the
  kept row; among equal times the first row in input order stays).
- ``hourly counts`` and ``weekly panel``: each incident id counts once, with the
  values of its first kept row in input order; rows arriving more than 90 days
  after the event are dropped before they reach the state.

The per-id state lives in the state store; each batch appends the ids it touched
to a change table, and the final tables fold those changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.time import ntz_epoch_micros
from quarry.plans.incidents import weekly_panel_from
from quarry.sources.incidents import (
    INCIDENT_COLUMNS,
    INCIDENT_FEED_SCHEMA,
    INCIDENT_TYPED_SCHEMA,
    POSITIONED_INCIDENTS_SQL,
    type_incidents,
)
from quarry.sources.sinks import write_table
from quarry.sources.tables import table_path
from quarry.streaming.core import ChangeLog, run_to_end, stream_files, stream_locations

LATE_AFTER_DAYS = 90


def _typed_stream(spark: SparkSession, source: str, columns: list[str], files_per_batch) -> DataFrame:
    raw = stream_files(spark, source, INCIDENT_FEED_SCHEMA, files_per_batch)
    return type_incidents(raw, columns, extra=["_file", "_row"])


def _change_schema(values: list[str], order: list[StructField]) -> StructType:
    typed = {f.name: f for f in INCIDENT_TYPED_SCHEMA.fields}
    packed = StructType(order + [typed[v] for v in values])
    return StructType([typed["id"], StructField("r", packed)])


def _folded(changes: DataFrame, values: list[str]) -> DataFrame:
    merged = changes.groupBy("id").agg(F.min("r").alias("r"))
    return merged.select("id", *[F.col(f"r.{v}").alias(v) for v in values])


def run_incident_current_stream(spark: SparkSession, source: str, output: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed at ``source`` into the current table (one latest version per id)."""
    output, checkpoint = stream_locations(spark, "incident-current", output, checkpoint)
    values = [c for c in INCIDENT_COLUMNS if c != "id"]
    order = [StructField("_stale", INCIDENT_TYPED_SCHEMA["arrest"].dataType), StructField("_age", LongType()),
             StructField("_file", StringType()), StructField("_row", LongType())]
    changes = ChangeLog(spark, f"{output}/changes", _change_schema(values, order))
    typed = _typed_stream(spark, source, INCIDENT_COLUMNS, files_per_batch)
    t = ntz_epoch_micros("updated_at")
    packed = F.struct(t.isNull().alias("_stale"), (-t).alias("_age"), "_file", "_row", *values)
    state = typed.groupBy("id").agg(F.min(packed).alias("r"))
    run_to_end(state, lambda batch, epoch: changes.write(batch, epoch), checkpoint)
    current = _folded(changes.read(), values)
    # Same layout as the batch current table, so year ranges prune partitions.
    write_table(current, f"{output}/current", partition_by=["year"], sort_by=["id"])
    return spark.read.schema(current.schema).parquet(f"{output}/current").select(*INCIDENT_COLUMNS)


def _kept(rows: DataFrame, required: list[str]) -> DataFrame:
    ok = F.col("updated_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    for c in ["event_time", "updated_at", *required]:
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok)


def _first_kept_rows(spark: SparkSession, source: str, name: str, values: list[str], required: list[str],
                     output, checkpoint, files_per_batch) -> tuple[str, DataFrame]:
    """Run the stream that keeps each id's first kept row; return the output folder and those rows."""
    output, checkpoint = stream_locations(spark, name, output, checkpoint)
    order = [StructField("_file", StringType()), StructField("_row", LongType())]
    changes = ChangeLog(spark, f"{output}/changes", _change_schema(values, order))
    kept = _kept(_typed_stream(spark, source, ["id", *values], files_per_batch), required)
    state = kept.groupBy("id").agg(F.min(F.struct("_file", "_row", *values)).alias("r"))
    run_to_end(state, lambda batch, epoch: changes.write(batch, epoch), checkpoint)
    # a file that arrives later but sorts first does not take over an id that is counted already
    first = changes.read().groupBy("id").agg(F.min_by("r", "batch").alias("r"))
    return output, first.select("id", *[F.col(f"r.{v}").alias(v) for v in values])


def hour_start(ts: str) -> F.Column:
    """The timestamp truncated to the hour, without a session time zone."""
    c = F.col(ts)
    return F.try_make_timestamp_ntz(years=F.year(c), months=F.month(c), days=F.dayofmonth(c), hours=F.hour(c),
                                    mins=F.lit(0), secs=F.lit(0).cast("decimal(16,6)"))


def run_incident_hourly_stream(spark: SparkSession, source: str, output: str | None = None,
                               checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed into counts of incidents per (district, event hour); the result
    table is written to ``<output>/result``."""
    output, first = _first_kept_rows(spark, source, "incident-hourly", ["event_time", "updated_at", "district"],
                                     ["district"], output, checkpoint, files_per_batch)
    result = first.groupBy("district", hour_start("event_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"))
    write_table(result, f"{output}/result")
    return spark.read.schema(result.schema).parquet(f"{output}/result")


PANEL_COLUMNS = ["event_time", "updated_at", "year", "beat", "arrest", "domestic", "iucr"]


def run_incident_weekly_stream(spark: SparkSession, source: str, output: str | None = None,
                               checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed into the weekly beat panel; the result table is written to ``<output>/result``."""
    output, first = _first_kept_rows(spark, source, "incident-weekly", PANEL_COLUMNS, ["year", "beat"],
                                     output, checkpoint, files_per_batch)
    result = weekly_panel_from(first)
    write_table(result, f"{output}/result")
    return spark.read.schema(result.schema).parquet(f"{output}/result")


def incident_stream_current_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_incident_current_stream(spark, table_path(data_dir, "incident_feed"))


def incident_stream_hourly_counts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_incident_hourly_stream(spark, table_path(data_dir, "incident_feed"))


def incident_stream_weekly_panel_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_incident_weekly_stream(spark, table_path(data_dir, "incident_feed"))


def _first_kept_sql(required: list[str]) -> str:
    cond = " AND ".join(f"{c} IS NOT NULL" for c in ["event_time", "updated_at", *required])
    return f"""first_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn FROM ({POSITIONED_INCIDENTS_SQL})
    WHERE {cond} AND updated_at <= event_time + INTERVAL {LATE_AFTER_DAYS} DAY)
  WHERE rn = 1)"""


INCIDENT_STREAM_HOURLY_COUNTS_SQL = f"""WITH {_first_kept_sql(["district"])}
SELECT district, date_trunc('hour', event_time) AS window_start, count(*) AS n
FROM first_kept GROUP BY ALL
"""

INCIDENT_STREAM_WEEKLY_PANEL_SQL = f"""WITH {_first_kept_sql(["year", "beat"])}
SELECT year, CAST(weekofyear(event_time) AS INTEGER) AS week, beat, count(*) AS n,
       count_if(arrest) AS arrests, count_if(domestic) AS domestic,
       count_if(coalesce(substr(iucr, 1, 2) IN ('01', '02', '03', '04', '05', '06'), false)) AS violent
FROM first_kept GROUP BY ALL
"""
