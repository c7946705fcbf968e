"""Incident feed: typing, history, current versions and quarantine.

The feed is an append-only export: an incident id can arrive several times,
as exact repeats or as later versions with a later ``updated_on``. The history
table keeps every distinct version; the current table keeps the latest version
of each id and is what the analytic queries read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.functions.text import flag_true, is_ascii_digits
from quarry.functions.time import ntz_epoch_micros, parse_us_timestamp
from quarry.operators.latest import latest_by_key
from quarry.operators.relational import tag_rejects
from quarry.sources.tables import read_raw

RAW_COLUMNS = ["id", "case_number", "date", "block", "iucr", "primary_type", "description",
               "arrest", "domestic", "beat", "district", "year", "updated_on"]

INCIDENT_FEED_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Typed columns in table order.
INCIDENT_COLUMNS = ["id", "case_number", "event_time", "block", "iucr", "primary_type",
                    "description", "arrest", "domestic", "beat", "district", "year", "updated_at"]

INCIDENT_TYPED_SCHEMA = StructType([
    StructField("id", LongType()), StructField("case_number", StringType()),
    StructField("event_time", TimestampNTZType()), StructField("block", StringType()),
    StructField("iucr", StringType()), StructField("primary_type", StringType()),
    StructField("description", StringType()), StructField("arrest", BooleanType()),
    StructField("domestic", BooleanType()), StructField("beat", StringType()),
    StructField("district", StringType()), StructField("year", IntegerType()),
    StructField("updated_at", TimestampNTZType())])

# Offence codes starting with these two digits are violent crimes.
VIOLENT_PREFIXES = ("01", "02", "03", "04", "05", "06")

_TYPED = {
    "id": lambda: F.col("id").try_cast("bigint"),
    "case_number": lambda: F.col("case_number"),
    "event_time": lambda: parse_us_timestamp("date"),
    "block": lambda: F.col("block"),
    "iucr": lambda: F.col("iucr"),
    "primary_type": lambda: F.col("primary_type"),
    "description": lambda: F.col("description"),
    "arrest": lambda: flag_true("arrest"),
    "domestic": lambda: flag_true("domestic"),
    "beat": lambda: F.col("beat"),
    "district": lambda: F.col("district"),
    "year": lambda: F.when(is_ascii_digits("year", 4), F.col("year").try_cast("int")),
    "updated_at": lambda: parse_us_timestamp("updated_on"),
}


def read_incident_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed with its all-text schema."""
    return read_raw(spark, path, INCIDENT_FEED_SCHEMA, fmt)


def is_header_copy() -> F.Column:
    """Rows whose id is not all ASCII digits: copies of the CSV header line."""
    return ~F.coalesce(is_ascii_digits("id"), F.lit(False))


def type_incidents(feed: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Drop header copies and type the requested columns (``extra`` columns pass through).

    Dates parse as ``MM/dd/yyyy hh:mm:ss AM|PM`` (anything else is NULL), flags are
    true only for the text 'true', year is an int only when it is four digits;
    other columns keep the feed's text.
    """
    return feed.where(~is_header_copy()).select(*[_TYPED[c]().alias(c) for c in columns], *extra)


def incident_history(feed: DataFrame) -> DataFrame:
    """Every distinct version of every incident (exact repeats and header copies removed)."""
    return type_incidents(feed.where(~is_header_copy()).distinct())


def with_feed_position(feed: DataFrame) -> DataFrame:
    """Add the row's place in the feed (``_file``, ``_row``). For Parquet input it is
    the file and row index, which costs no column I/O; for other input it is the
    partition order."""
    try:
        return feed.select("*", F.col("_metadata.file_path").alias("_file"),
                           F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        pass
    return feed.select("*", F.lit(None).cast("string").alias("_file"),
                       F.monotonically_increasing_id().alias("_row"))


def current_incidents(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per id: the version with the latest ``updated_at`` (NULL is oldest).

    Among versions with the same update time the one that came first in the feed
    wins, as it would in an upsert that only replaces on a later time. The rule
    needs no extra columns, so ``columns`` limits the scan to what a query needs
    plus id, update time and the row position.
    """
    wanted = [c for c in (columns or INCIDENT_COLUMNS) if c != "id"]
    need = ["id", "updated_at"] + [c for c in wanted if c != "updated_at"]
    positioned = with_feed_position(feed)
    typed = positioned.where(~is_header_copy()).select(
        *[_TYPED[c]().alias(c) for c in need], "_file", "_row")
    carried = [c for c in wanted if c != "updated_at"] + (["updated_at"] if "updated_at" in wanted else [])
    latest = latest_by_key(typed, ["id"], ntz_epoch_micros("updated_at"),
                           [F.col("_file"), F.col("_row")], carried)
    return latest.select("id", *wanted)


def upsert_current(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a feed batch into an existing current table: a batch row replaces the
    stored row of its id only with a later ``updated_at``; within the batch, the
    first of equally recent versions wins."""
    stored = current.select(*INCIDENT_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"),
                            F.lit(None).cast("long").alias("_row"))
    batch = with_feed_position(feed).where(~is_header_copy()).select(
        *[_TYPED[c]().alias(c) for c in INCIDENT_COLUMNS], F.lit(1).alias("_src"), "_file", "_row")
    values = [c for c in INCIDENT_COLUMNS if c != "id"]
    merged = latest_by_key(stored.unionByName(batch), ["id"], ntz_epoch_micros("updated_at"),
                           [F.col("_src"), F.col("_file"), F.col("_row")], values)
    return merged.select(*INCIDENT_COLUMNS)


def incident_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be placed in time or on a beat, with the first failing reason:
    'header' (id not all digits), 'bad_date' (date does not parse) or 'no_beat'."""
    rules = [("header", is_header_copy()), ("bad_date", parse_us_timestamp("date").isNull()),
             ("no_beat", F.col("beat").isNull())]
    return tag_rejects(feed.select("id", "date", "beat"), rules).where(F.col("reason").isNotNull())


# --- DuckDB statements of the same rules, used by the tests ----------------------------

US_TIMESTAMP_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
    "THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p') END"
)

TYPED_INCIDENTS_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, case_number,
       {US_TIMESTAMP_SQL.format(c='date')} AS event_time,
       block, iucr, primary_type, description,
       coalesce(arrest = 'true', false) AS arrest,
       coalesce(domestic = 'true', false) AS domestic,
       beat, district,
       CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year,
       {US_TIMESTAMP_SQL.format(c='updated_on')} AS updated_at
FROM incident_feed
WHERE regexp_full_match(id, '[0-9]+')
"""

INCIDENT_HISTORY_SQL = f"""
SELECT CAST(id AS BIGINT) AS id, case_number,
       {US_TIMESTAMP_SQL.format(c='date')} AS event_time,
       block, iucr, primary_type, description,
       coalesce(arrest = 'true', false) AS arrest,
       coalesce(domestic = 'true', false) AS domestic,
       beat, district,
       CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END AS year,
       {US_TIMESTAMP_SQL.format(c='updated_on')} AS updated_at
FROM (SELECT DISTINCT * FROM incident_feed WHERE regexp_full_match(id, '[0-9]+'))
"""

# Typed rows with their place in the feed (``pos``), the order rows arrive in.
POSITIONED_INCIDENTS_SQL = (
    TYPED_INCIDENTS_SQL.replace("FROM incident_feed", "FROM (SELECT *, row_number() OVER () AS pos FROM incident_feed)")
    .replace("AS updated_at", "AS updated_at, pos"))

CURRENT_INCIDENTS_SQL = f"""
SELECT {", ".join(INCIDENT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, pos) AS rn
  FROM ({POSITIONED_INCIDENTS_SQL})
) WHERE rn = 1
"""

INCIDENT_REJECTS_SQL = f"""
SELECT id, date, beat, reason FROM (
  SELECT id, date, beat,
    CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9]+'), false) THEN 'header'
         WHEN ({US_TIMESTAMP_SQL.format(c='date')}) IS NULL THEN 'bad_date'
         WHEN beat IS NULL THEN 'no_beat' END AS reason
  FROM incident_feed
) WHERE reason IS NOT NULL
"""


def with_current(sql_body: str, ctes: str = "") -> str:
    """Prefix a DuckDB statement with a ``current`` CTE of the current incidents,
    followed by any further ``name AS (...)`` definitions in ``ctes``."""
    more = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH current AS ({CURRENT_INCIDENTS_SQL}){more}\n{sql_body}"
