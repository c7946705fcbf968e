"""The corpus pipeline from documents to sequences. All documents, ids and the key in them are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from quarry.llm.packing import pack_documents
from pyspark.sql import functions as F


def test_documents_to_sequences(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    text = lambda n, words="stone river hill moon tree bird wind rain".split(): " ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(n))
    base, item = text(80), text(40)
    rows = [(i, text(60), "en", 1) for i in range(10, 30)] + [
        (1, base, "en", 1), (2, base, None, 1), (3, base + " more", "en", 1),  # copies of one text
        (4, f"{text(30)} {item} {text(30)}", "en", 1),  # holds a benchmark item
        (5, f"{text(30)} password = abcdefgh12345678 {text(30)}", "en", 1), (6, "12 34 !", None, 1), (7, None, "en", 1), (None, text(50), "en", 1)]
    schema = "doc_id long, text string, lang string, lang_pred int"  # the last name clashes with a working column
    docs = spark.createDataFrame(rows, schema).withColumn("source", F.lit("made up")).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = []
    monkeypatch.setattr(corpus_pipeline, "pack_documents", lambda docs, path: packed.extend(docs.collect()) or pack_documents(docs, path))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"]: r["text"] for r in packed}
    assert kept.keys() == {None, 1, 5, *range(10, 30)} and len(packed) == len(kept)
    assert "abcdefgh" not in kept[5] and "[secret]" in kept[5]
    assert {r["doc_id"] for r in out} == kept.keys()
    monkeypatch.undo()
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
