"""N-gram count lines: ``word[ word2]<TAB>year<TAB>match_count<TAB>volumes``.

A line is split at every single white-space character after trailing white
space is removed, so a doubled separator yields an empty token. Four tokens
make a unigram, five a bigram; other lines, and lines whose volumes token is not
a decimal number, go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.functions.text import DECIMAL_NUMBER
from quarry.sources.tables import read_raw

NGRAM_LINES_SCHEMA = StructType([StructField("line_no", LongType()), StructField("line", StringType())])

# The separators: space, tab, carriage return and line feed.
WHITE_SPACE = "[ \\t\\r\\n]"


def read_ngram_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, NGRAM_LINES_SCHEMA, fmt)


def _tab_separated(line: str) -> F.Column:
    """The line with every separator turned into a tab and trailing ones removed.
    Character mapping and trimming need no pattern matching, so the expression stays
    cheap even where the optimizer repeats it inside a filter."""
    return F.rtrim(F.translate(F.col(line), " \r\n", "\t\t\t"), F.lit("\t"))


def _classified(lines: DataFrame) -> DataFrame:
    text = _tab_separated("line")
    n = F.length(text) - F.length(F.replace(text, F.lit("\t"), F.lit(""))) + 1
    vol = F.substring_index(text, "\t", -1)  # the last token is the volumes field
    reason = (F.when(~n.isin(4, 5), F.lit("arity"))
              .when(~F.coalesce(vol.rlike(DECIMAL_NUMBER), F.lit(False)), F.lit("volumes")))
    tokens = F.split(text, "\t", -1)
    return lines.select(
        "line_no", "line",
        F.when(n == 4, F.slice(tokens, 1, 1)).when(n == 5, F.slice(tokens, 1, 2)).alias("words"),
        F.when(n == 4, F.get(tokens, 1)).when(n == 5, F.get(tokens, 2)).alias("year"),
        F.when(n.isin(4, 5), vol).try_cast("double").alias("volumes"),
        reason.alias("reason"))


def parse_ngrams(lines: DataFrame) -> DataFrame:
    """Accepted lines as (line_no, words, year, volumes); year stays text, unchecked."""
    return _classified(lines).where(F.col("reason").isNull()).select("line_no", "words", "year", "volumes")


def ngram_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with reason 'arity' (not 4 or 5 tokens) or 'volumes' (not a number)."""
    return _classified(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


_TOKENS_SQL = "regexp_split_to_array(regexp_replace(line, '[ \\t\\r\\n]+$', ''), '[ \\t\\r\\n]')"
_DECIMAL_SQL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

CLASSIFIED_NGRAMS_SQL = f"""
SELECT line_no, line,
  CASE len(t) WHEN 4 THEN t[1:1] WHEN 5 THEN t[1:2] END AS words,
  CASE len(t) WHEN 4 THEN t[2] WHEN 5 THEN t[3] END AS year,
  CASE len(t) WHEN 4 THEN t[4] WHEN 5 THEN t[5] END AS vol
FROM (SELECT line_no, line, {_TOKENS_SQL} AS t FROM ngram_lines)
"""

PARSED_NGRAMS_SQL = f"""
SELECT line_no, words, year, CAST(vol AS DOUBLE) AS volumes FROM ({CLASSIFIED_NGRAMS_SQL})
WHERE len(words) > 0 AND regexp_full_match(vol, {_DECIMAL_SQL})
"""

NGRAM_REJECTS_SQL = f"""
SELECT line_no, line,
  CASE WHEN words IS NULL THEN 'arity' ELSE 'volumes' END AS reason
FROM ({CLASSIFIED_NGRAMS_SQL})
WHERE words IS NULL OR NOT coalesce(regexp_full_match(vol, {_DECIMAL_SQL}), false)
"""
