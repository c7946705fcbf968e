"""Song metadata lines: 166 comma-separated fields, no header.

Fields are split at every comma (quotes are not interpreted) and trimmed of
characters with code 32 or below. Field 0 is the title, 2 the artist, 3 the
duration in seconds and 165 the release year. Lines with fewer than 166 fields
go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.text import lenient_double, trim_control
from quarry.sources.tables import read_raw

SONG_LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])
SONG_FIELDS = 166


def read_song_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, SONG_LINES_SCHEMA, fmt)


def field(line: str, index: int) -> F.Column:
    """Field ``index`` (0-based) of a comma-separated line, cut with ``substring_index``
    so no array of all fields is built."""
    return F.substring_index(F.substring_index(F.col(line), ",", index + 1), ",", -1)


def field_count(line: str) -> F.Column:
    """Number of comma-separated fields (commas + 1)."""
    return F.length(line) - F.length(F.replace(F.col(line), F.lit(","), F.lit(""))) + 1


def parse_songs(lines: DataFrame) -> DataFrame:
    """Accepted lines as (line_no, title, artist, duration, year); repeats are kept.
    Duration 'nan' (any case) is NaN, other non-numbers NULL; year stays text."""
    return lines.where(field_count("line") >= SONG_FIELDS).select(
        "line_no",
        trim_control(field("line", 0)).alias("title"),
        trim_control(field("line", 2)).alias("artist"),
        lenient_double(trim_control(field("line", 3)), nan_text=True).alias("duration"),
        trim_control(field("line", SONG_FIELDS - 1)).alias("year"))


def song_rejects(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 166 fields, with the field count."""
    return (lines.where(field_count("line") < SONG_FIELDS)
            .select("line_no", "line", field_count("line").alias("fields"), F.lit("short").alias("reason")))


_TRIM_SQL = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

PARSED_SONGS_SQL = f"""
SELECT line_no,
  {_TRIM_SQL.format(x='f[1]')} AS title,
  {_TRIM_SQL.format(x='f[3]')} AS artist,
  CASE WHEN lower({_TRIM_SQL.format(x='f[4]')}) = 'nan' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match({_TRIM_SQL.format(x='f[4]')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST({_TRIM_SQL.format(x='f[4]')} AS DOUBLE) END AS duration,
  {_TRIM_SQL.format(x='f[166]')} AS year
FROM (SELECT line_no, string_split(line, ',') AS f FROM song_lines) WHERE len(f) >= 166
"""

SONG_REJECTS_SQL = """
SELECT line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS fields, 'short' AS reason
FROM song_lines WHERE len(string_split(line, ',')) < 166
"""
