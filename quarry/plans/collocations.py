"""Two-word phrases whose words stand together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.hot_keys import hot_limit, join_by_key
from quarry.session import ensure_checkpoint_dir
from quarry.sources.ngrams import PARSED_NGRAMS_SQL, parse_ngrams, read_ngram_lines
from quarry.sources.tables import table_path


def word_collocations(parsed: DataFrame) -> DataFrame:
    """(word1, word2, volumes, lift) from parsed n-gram lines of two words. ``lift`` is the phrase's volumes relative to what its words'
    own totals, in these places, would give if they were independent; 1 means chance.

    Very common words stand in many phrases; their totals are broadcast, so these phrases never meet in one task."""
    ensure_checkpoint_dir(parsed.sparkSession)
    first, second = F.get("words", F.lit(0)), F.get("words", F.lit(1))
    lines = parsed.where((F.size("words") == 2) & (first != "") & (second != "") & (F.col("volumes") > 0))
    pairs = lines.groupBy(first.alias("word1"), second.alias("word2")).agg(F.sum("volumes").alias("volumes")).checkpoint()
    rows, total = pairs.agg(F.count("*"), F.sum("volumes")).first()
    found = pairs
    for word in ("word1", "word2"):
        own = pairs.groupBy(word).agg(F.sum("volumes").alias(f"{word}_total"), F.count("*").alias("phrases"))
        found = join_by_key(found, own, [word], "phrases", hot_limit(rows))
    lift = F.col("volumes") * F.lit(total) / (F.col("word1_total") * F.col("word2_total"))
    return found.select("word1", "word2", "volumes", lift.alias("lift"))


def word_collocations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_collocations(parse_ngrams(read_ngram_lines(spark, table_path(data_dir, "ngram_lines"))))


WORD_COLLOCATIONS_SQL = f"""
WITH pairs AS (SELECT words[1] AS word1, words[2] AS word2, sum(volumes) AS volumes FROM ({PARSED_NGRAMS_SQL})
               WHERE len(words) = 2 AND words[1] != '' AND words[2] != '' AND volumes > 0 GROUP BY ALL)
SELECT word1, word2, volumes, volumes * sum(volumes) OVER () /
       (sum(volumes) OVER (PARTITION BY word1) * sum(volumes) OVER (PARTITION BY word2)) AS lift FROM pairs
"""
