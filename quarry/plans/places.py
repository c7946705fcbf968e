"""Incidents that follow others at the same place.

A place's incidents are not compared in pairs. Each incident is an event that adds one to
the number of open incidents at its place, and a second event takes it away when the
period has passed; a running sum over the events gives every incident the number before it.

The events are dealt by place and period, so a block that holds much of the feed is spread
over as many tasks as it has periods. An incident matters in its own period and the next.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import ntz_epoch_micros
from quarry.plans.incidents import current_at
from quarry.sources.incidents import with_current

DAY = 86_400_000_000  # microseconds


def place_of(block: str) -> Column:
    """A block's text without regard to ASCII case or the number of spaces."""
    return F.translate(F.regexp_replace(block, " +", " "), ascii_lowercase, ascii_uppercase)


def repeat_incidents(current: DataFrame, days: int = 14) -> DataFrame:
    """One row per incident that follows others at its place within ``days`` days: ``prior_n``, how many; ``prior_same_type``,
    how many of the same type (NULL is no type); ``last_prior_at``, the time of the latest. Incidents at the same
    moment do not follow each other. Rows without a time or block are left out."""
    span = days * DAY
    rows = current.where("event_time is not null and block is not null").select(
        "id", "event_time", "block", "primary_type", place_of("block").alias("place"), ntz_epoch_micros("event_time").alias("at"))
    slot = F.floor(F.col("at") / span)
    event = lambda own, slot, at, change: F.struct(F.lit(own).alias("own"), slot.alias("slot"), at.alias("when"), F.lit(change).alias("change"))
    events = rows.select("*", F.inline(F.array(
        event(True, slot, F.col("at"), 1), event(False, slot + 1, F.col("at"), 1), event(False, slot + 1, F.col("at") + span, -1))))
    before = Window.partitionBy("place", "slot").orderBy("when").rangeBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy("place", "slot", "primary_type").orderBy("when").rangeBetween(Window.unboundedPreceding, -1)
    found = events.select(
        "id", "event_time", "block", "own", F.sum("change").over(before).alias("prior_n"),
        F.when(F.col("primary_type").isNull(), 0).otherwise(F.coalesce(F.sum("change").over(alike), F.lit(0))).cast("bigint").alias("prior_same_type"),
        F.max(F.when(F.col("change") > 0, F.col("event_time"))).over(before).alias("last_prior_at"))
    return found.where("own and prior_n > 0").drop("own")


def repeat_incidents_by_place_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_incidents(current_at(spark, data_dir, ["event_time", "block", "primary_type"]))


REPEAT_INCIDENTS_BY_PLACE_SQL = with_current("""
SELECT a.id, a.event_time, a.block, count(*) AS prior_n, count_if(coalesce(a.primary_type = b.primary_type, false)) AS prior_same_type,
       max(b.event_time) AS last_prior_at
FROM placed a JOIN placed b ON a.place = b.place AND b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 14 DAY
GROUP BY ALL
""", """placed AS (
  SELECT *, translate(regexp_replace(block, ' +', ' ', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS place
  FROM current WHERE event_time IS NOT NULL AND block IS NOT NULL)""")
