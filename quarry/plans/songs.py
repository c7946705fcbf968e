"""Song metadata queries: release-year ranges, longest song per artist in
alphabetical buckets, and songs and artists per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import group_max_floor
from quarry.operators.ranking import alphabet_bucket
from quarry.operators.relational import filter_range, filter_valid_year
from quarry.sources.songs import PARSED_SONGS_SQL, SONG_REJECTS_SQL, parse_songs, read_song_lines, song_rejects
from quarry.sources.tables import table_path

RELEASE_YEARS = (2000, 2010)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_song_lines(spark, table_path(data_dir, "song_lines"))


def song_parse_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_songs(_lines(spark, data_dir))


def song_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_rejects(_lines(spark, data_dir))


SONG_PARSE_SQL = PARSED_SONGS_SQL
SONG_REJECTS_SQL = SONG_REJECTS_SQL


def songs_in_years(lines: DataFrame, years: tuple[int, int] = RELEASE_YEARS) -> DataFrame:
    """Parsed songs whose year is four digits within ``years``; repeats stay.
    A filter over a scan: no shuffle."""
    valid = filter_valid_year(parse_songs(lines), "year")
    return filter_range(valid, F.col("year").try_cast("int"), years[0], years[1])


def songs_in_years_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_in_years(_lines(spark, data_dir))


SONGS_IN_YEARS_SQL = f"""
SELECT * FROM ({PARSED_SONGS_SQL})
WHERE regexp_full_match(year, '[0-9]{{4}}') AND CAST(year AS INTEGER) BETWEEN 2000 AND 2010
"""


def artist_longest_song(lines: DataFrame) -> DataFrame:
    """Per artist (exact text, empty included): the longest non-NaN duration, at least 0,
    and the alphabetical bucket 0..4 of the artist's lower-cased initial."""
    maxima = group_max_floor(parse_songs(lines), ["artist"], "duration", "max_duration")
    return maxima.select(alphabet_bucket("artist").alias("bucket"), "artist", "max_duration")


def artist_longest_song_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_longest_song(_lines(spark, data_dir))


ARTIST_LONGEST_SONG_SQL = f"""
SELECT CASE WHEN artist = '' OR lower(substr(artist, 1, 1)) < 'f' THEN 0
            WHEN lower(substr(artist, 1, 1)) < 'k' THEN 1
            WHEN lower(substr(artist, 1, 1)) < 'p' THEN 2
            WHEN lower(substr(artist, 1, 1)) < 'u' THEN 3 ELSE 4 END AS bucket,
       artist, greatest(coalesce(max(duration) FILTER (WHERE NOT isnan(duration)), 0.0), 0.0) AS max_duration
FROM ({PARSED_SONGS_SQL}) GROUP BY artist
"""


def songs_per_year(lines: DataFrame) -> DataFrame:
    """Songs (repeats counted) and distinct artists per four-digit release year."""
    songs = filter_valid_year(parse_songs(lines), "year")
    return songs.groupBy("year").agg(F.count(F.lit(1)).alias("songs"),
                                     F.countDistinct("artist").alias("artists"))


def songs_per_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_per_year(_lines(spark, data_dir))


SONGS_PER_YEAR_SQL = f"""
SELECT year, count(*) AS songs, count(DISTINCT artist) AS artists FROM ({PARSED_SONGS_SQL})
WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY year
"""
