"""Searches in a stored word index read little of it. The messages are made up for the test."""

from __future__ import annotations

from quarry.operators import hot_keys
from quarry.plans.collocations import word_collocations
from quarry.plans.word_index import FOLDERS, search_index, word_index, write_word_index


def test_one_word_reads_one_folder(spark, tmp_path):
    rows = [(f"u/{i}", f"Hello w{i} w{i}, the Café-bar") for i in range(300)] + [("u/x", None), ("u/y", "!?")]
    messages = spark.createDataFrame(rows, "row_key string, body string")
    write_word_index(messages, f"{tmp_path}/index")
    found = search_index(spark, f"{tmp_path}/index", "W17")
    assert [tuple(r) for r in found.collect()] == [("u/17", 2)]
    assert search_index(spark, f"{tmp_path}/index", "CAFÉ").count() == 300
    everything = spark.read.parquet(f"{tmp_path}/index")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,w17)" in plan
    assert everything.where("word = 'w17'").select("folder").distinct().count() == 1 and everything.select("folder").distinct().count() > FOLDERS // 2


def test_words_of_a_body(spark):
    got = word_index(spark.createDataFrame([("u/1", "Café, café-bar 7x")], "row_key string, body string"))
    assert {r["word"]: r["n"] for r in got.collect()} == {"café": 2, "bar": 1, "7x": 1}


def test_words_are_counted_message_by_message(spark):
    rows = [("u/1", "b a B, a a"), ("u/2", "b"), ("u/3", None), ("u/4", "--"), (None, "a")]
    messages = spark.createDataFrame(rows, "row_key string, body string")
    got = word_index(messages, keyed=True)
    want = {("a", "u/1", 3), ("b", "u/1", 2), ("b", "u/2", 1), ("a", None, 1)}
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    assert set(map(tuple, word_index(messages.union(messages)).collect())) == {(word, key, 2 * n) for word, key, n in want}


def test_phrases_of_a_very_common_word(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "LEAST_HOT", 5)
    monkeypatch.setattr(hot_keys, "MOST_HOT", 10)
    rows = [(["the", f"w{i}"], 1.0) for i in range(50)] + [(["a", "w1"], 3.0), (["a", ""], 3.0), (["b"], 1.0), (["a", "w2"], 0.0)]
    got = {(r["word1"], r["word2"]): r["lift"] for r in word_collocations(spark.createDataFrame(rows, "words array<string>, volumes double")).collect()}
    assert len(got) == 51 and got["the", "w1"] == 53 / (50 * 4) and got["a", "w1"] == 3 * 53 / (3 * 4) and got["the", "w7"] == 53 / 50
