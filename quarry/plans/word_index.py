"""Search index over stored messages: for every word, the messages that hold it and how often.

The index is stored in folders by a hash of the word, and within a folder in files sorted by word.
A search reads one folder, and there only the files and row groups whose range holds the word. A very
frequent word takes several files, each written by a task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.mail import MAIL_INGEST_SQL, ingest_messages, read_mail_files
from quarry.sources.sinks import write_table
from quarry.sources.tables import table_path

FOLDERS = 64
INDEX_SCHEMA = "word string, row_key string, n bigint, folder int"


def _word_counts(body: str) -> Column:
    """Array of (word, n) for the words of a text: they are sorted, and each run of equal ones is counted by its ends."""
    words = F.transform(F.regexp_extract_all(body, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)

    def runs(words: Column) -> Column:
        last = F.filter(F.transform(words, lambda w, i: F.when(~F.get(words, i + 1).eqNullSafe(w), i)), F.isnotnull)
        return F.transform(F.array(last), lambda last: F.transform(last, lambda at, k: F.struct(
            F.get(words, at).alias("word"), (at - F.coalesce(F.get(last, k - 1), F.lit(-1))).cast("bigint").alias("n"))))

    return F.flatten(F.flatten(F.transform(F.array(F.sort_array(words)), runs)))


def word_index(messages: DataFrame, keyed: bool = False) -> DataFrame:
    """(word, row_key, n) for the words of each ``body``: runs of letters, combining marks and decimal digits, in lower case.
    Each body is counted on its own. With ``keyed``, no two messages have the same ``row_key``, and no counts need to be added up."""
    counts = messages.select("row_key", F.inline(_word_counts("body"))).select("word", "row_key", "n")
    return counts if keyed else counts.groupBy("word", "row_key").agg(F.sum("n").alias("n"))


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def write_word_index(messages: DataFrame, path: str) -> None:
    index = word_index(messages).withColumn("folder", _folder(F.col("word")))
    write_table(index, path, partition_by=["folder"], sort_by=["word", "row_key"])


def search_index(spark: SparkSession, path: str, word: str) -> DataFrame:
    """(row_key, n) of the messages that hold ``word``, in any case."""
    wanted = F.lower(F.lit(word))
    found = spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("folder") == _folder(wanted)) & (F.col("word") == wanted))
    return found.select("row_key", "n")


def mail_word_index_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_index(ingest_messages(read_mail_files(spark, table_path(data_dir, "mail_files")), ["body"]), keyed=True)


MAIL_WORD_INDEX_SQL = rf"""
SELECT lower(w) AS word, row_key, count(*) AS n
FROM (SELECT row_key, unnest(regexp_extract_all(body, '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS w FROM ({MAIL_INGEST_SQL})) GROUP BY ALL
"""
