"""N-gram statistics: pattern means, volume spread, word rankings and per-year counts.

All queries start from the parsed lines (``quarry.sources.ngrams``). Word-level
work explodes the one or two words of each line, so it stays a narrow
transformation before a single partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import group_mean, population_stddev
from quarry.operators.ranking import top_k
from quarry.operators.relational import filter_valid_year, tag_substrings
from quarry.sources.ngrams import (
    NGRAM_REJECTS_SQL,
    PARSED_NGRAMS_SQL,
    ngram_rejects,
    parse_ngrams,
    read_ngram_lines,
)
from quarry.sources.tables import table_path

# The substrings whose words are tracked.
PATTERNS = ("nu", "chi", "haw")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ngram_lines(spark, table_path(data_dir, "ngram_lines"))


def ngram_parse_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ngrams(_lines(spark, data_dir))


def ngram_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_rejects(_lines(spark, data_dir))


NGRAM_PARSE_SQL = PARSED_NGRAMS_SQL


def pattern_tags(parsed: DataFrame, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """One row per (line_no, word position, pattern) where the word contains the pattern
    (case-sensitive; several occurrences in one word give one row)."""
    tags = tag_substrings(parsed, "words", patterns, keep=["line_no", "year", "volumes"])
    return tags.select("line_no", "pos", "pattern", "word", "year", "volumes")


def ngram_pattern_tags(lines: DataFrame, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    return pattern_tags(parse_ngrams(lines), patterns)


def ngram_pattern_tags_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_pattern_tags(_lines(spark, data_dir))


def ngram_pattern_means(lines: DataFrame, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """Mean volumes per (year, pattern) over pattern-matching words of lines with a
    four-digit year; a bigram whose two words match contributes twice."""
    # a word can hold a pattern only if its line does, and few lines do: the others are not parsed
    lines = lines.where(reduce(or_, (F.contains("line", F.lit(p)) for p in patterns), F.lit(False)))
    parsed = filter_valid_year(parse_ngrams(lines), "year")
    tags = pattern_tags(parsed, patterns)
    return group_mean(tags, ["year", "pattern"], "volumes", "avg_volumes")


def ngram_pattern_means_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_pattern_means(_lines(spark, data_dir))


_PATTERN_ROWS_SQL = f"""
SELECT p.line_no, CAST(w.pos - 1 AS INTEGER) AS pos, pat.pattern, w.word, p.year, p.volumes
FROM ({PARSED_NGRAMS_SQL}) p,
     LATERAL (SELECT unnest(p.words) AS word, generate_subscripts(p.words, 1) AS pos) w,
     (VALUES ('nu'), ('chi'), ('haw')) pat(pattern)
WHERE contains(w.word, pat.pattern)
"""

NGRAM_PATTERN_TAGS_SQL = _PATTERN_ROWS_SQL

NGRAM_PATTERN_MEANS_SQL = f"""
SELECT year, pattern, avg(volumes) AS avg_volumes FROM ({_PATTERN_ROWS_SQL})
WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY year, pattern
"""


def ngram_volume_stddev(lines: DataFrame) -> DataFrame:
    """Population standard deviation of volumes over all parsed lines (one row)."""
    return population_stddev(parse_ngrams(lines), "volumes", "stddev")


def ngram_volume_stddev_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_volume_stddev(_lines(spark, data_dir))


NGRAM_VOLUME_STDDEV_SQL = f"SELECT stddev_pop(volumes) AS stddev FROM ({PARSED_NGRAMS_SQL})"


def ngram_year_means(lines: DataFrame) -> DataFrame:
    """Parsed lines and their mean volumes per four-digit year."""
    parsed = filter_valid_year(parse_ngrams(lines), "year")
    return parsed.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg("volumes").alias("avg_volumes"))


def ngram_year_means_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_year_means(_lines(spark, data_dir))


NGRAM_YEAR_MEANS_SQL = f"""
SELECT year, count(*) AS n, avg(volumes) AS avg_volumes FROM ({PARSED_NGRAMS_SQL})
WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY year
"""


def top_ngram_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words with the largest total volumes (each word of a line gets the
    line's volumes), ties by word."""
    words = parse_ngrams(lines).select(F.explode("words").alias("word"), "volumes")
    totals = words.groupBy("word").agg(F.sum("volumes").alias("total"))
    return top_k(totals, "total", ["word"], k)


def top_ngram_words_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_ngram_words(_lines(spark, data_dir))


TOP_NGRAM_WORDS_SQL = f"""
SELECT word, sum(volumes) AS total FROM (SELECT unnest(words) AS word, volumes FROM ({PARSED_NGRAMS_SQL}))
GROUP BY word ORDER BY total DESC, word LIMIT 20
"""


def approx_distinct_words_by_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct word texts per four-digit year."""
    parsed = filter_valid_year(parse_ngrams(lines), "year")
    words = parsed.select("year", F.explode("words").alias("word"))
    return words.groupBy("year").agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_distinct_words_by_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words_by_year(_lines(spark, data_dir))
