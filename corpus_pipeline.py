"""Prepare a table of documents for language-model training.

The stages, in order: drop documents in no recognisable language, keep one document of each
group of near duplicates, drop documents that hold benchmark items, blank out secrets, and pack the
rest into training sequences. Every stage takes (spark, documents, data folder) and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_items
from quarry.llm.language_id import UNKNOWN, fit_languages, language_of
from quarry.llm.ngram_join import link_documents
from quarry.llm.packing import pack_documents
from quarry.llm.secret_scan import redact_secrets
from quarry.operators.hot_keys import filter_by_key
from quarry.session import work_dir
from quarry.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised or, if that is ambiguous, stated in ``lang``; a missing ``lang`` is filled in.
    If no document has a ``lang`` to learn from, all with letters stay."""
    model = fit_languages(docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), language_of(spark, "text", model).alias("said"))
    if not model.langs:
        return rows.where("said.ambiguous").select("doc.*")
    clear = rows.where((F.col("said.lang") != UNKNOWN) & (~F.col("said.ambiguous") | F.col("doc.lang").isNotNull()))
    return clear.select(*[F.coalesce("doc.lang", "said.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by four fifths of their 5-word shingles."""
    copies = link_documents(docs.select("doc_id", "text"), n=5, similarity=Fraction(4, 5)).where("component_id != doc_id")
    return filter_by_key(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    leaks = find_items(docs.select("doc_id", "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
    return filter_by_key(docs, leaks, "doc_id", "left_anti").select(*docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written below the checkpoint folder and read by the next."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
