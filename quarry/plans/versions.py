"""Version history of incidents: every version with the time it was valid.

The table of any past moment is a filter on it (``incidents_as_of``). A period ends where
the next version of the incident begins, so periods depend only on which versions there are:
feeds can be merged in any order, in any parts and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from quarry.operators.latest import first_by_key
from quarry.plans.incidents import feed_at
from quarry.sources.incidents import INCIDENT_COLUMNS, INCIDENT_TYPED_SCHEMA, TYPED_INCIDENTS_SQL, type_incidents

VALUES = [c for c in INCIDENT_COLUMNS if c not in ("id", "updated_at")]
VERSION_COLUMNS = ["id", "valid_from", "valid_to", *VALUES]
VERSION_SCHEMA = StructType([INCIDENT_TYPED_SCHEMA["id"], StructField("valid_from", TimestampNTZType()),
                             StructField("valid_to", TimestampNTZType()), *[INCIDENT_TYPED_SCHEMA[c] for c in VALUES]])


def with_periods(versions: DataFrame) -> DataFrame:
    """Versions with ``valid_to``, the beginning of the next version of the same id (NULL for the latest)."""
    following = Window.partitionBy("id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(following)).select(*VERSION_COLUMNS)


def feed_versions(feed: DataFrame) -> DataFrame:
    """One row per (id, valid_from) of the feed, without rows that have no update time. Where rows differ but share both, the one
    with the smallest values stays."""
    typed = type_incidents(feed).where("updated_at is not null").withColumnRenamed("updated_at", "valid_from")
    return first_by_key(typed, ["id", "valid_from"], [], VALUES)


def incident_versions(feed: DataFrame) -> DataFrame:
    """The version history of a feed."""
    return with_periods(feed_versions(feed))


def merge_versions(history: DataFrame, feed: DataFrame) -> DataFrame:
    """A stored version history with the versions of another feed, older or newer. Of a version that both have, the stored row
    stays. Only the ids in the feed are worked on; if they are few, the other rows are not even exchanged."""
    new = feed_versions(feed)
    touched = new.select("id").distinct()
    both = history.join(touched, "id", "left_semi").select("id", "valid_from", F.lit(0).alias("_new"), *VALUES).unionByName(
        new.withColumn("_new", F.lit(1)))
    merged = with_periods(first_by_key(both, ["id", "valid_from"], [F.col("_new")], VALUES))
    return history.join(touched, "id", "left_anti").select(*VERSION_COLUMNS).unionByName(merged)


def incidents_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The incidents recorded by ``moment`` ('yyyy-MM-dd HH:mm:ss'), each as it stood then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "id", *VALUES, F.col("valid_from").alias("updated_at")).select(*INCIDENT_COLUMNS)


def incident_version_history_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_versions(feed_at(spark, data_dir))


INCIDENT_VERSION_HISTORY_SQL = f"""
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to, {", ".join(VALUES)}
FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY {", ".join(f"{c} NULLS FIRST" for c in VALUES)}) AS rn
      FROM ({TYPED_INCIDENTS_SQL}) WHERE updated_at IS NOT NULL)
WHERE rn = 1
"""
