"""Format preference pairs of conversations for training.

A pair is two conversations, one chosen and one rejected, given as rows of turns. The turns
that both begin with (same role, same text) are rendered once, as the prompt. The rest of each is
rendered as a completion, with the character ranges that training should learn from: the
texts and end marks of the assistant's turns. All work is DataFrame expressions.

Turns are ordered by ``turn``, then role and text; NULL roles and texts are empty. Equal
rows of one side count once. A pair with one side only has an empty completion for the
other; two equal conversations give a prompt and two empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _render(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(CLOSE))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _learned(turns: Column, role: str) -> Column:
    """Ranges (start, end exclusive) of the assistant's texts, with their end marks, in the rendered ``turns``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def add(done: Column, turn: Column) -> Column:
        first = done["at"] + len(OPEN) + 1 + F.length(turn["role"])
        end = first + F.length(turn["text"]) + len(CLOSE)
        own = F.struct(first.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["ranges"], F.array(own)))
                        .otherwise(done["ranges"]).alias("ranges"))

    return F.aggregate(turns, start, add, lambda done: done["ranges"])


def _split_sides(turns: DataFrame) -> DataFrame:
    """(pair_id, shared_turns, prompt, a, b): the turns that both sides begin with, and the others of each."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda wanted: F.array_sort(F.collect_set(F.when(F.col("chosen") == wanted, turn)))
    pairs = turns.groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("shared_turns", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c) - F.col("shared_turns"), F.lit(0)))
    return pairs.select("pair_id", "shared_turns", F.slice("a", F.lit(1), F.col("shared_turns")).alias("prompt"),
                        rest("a").alias("a"), rest("b").alias("b"))


def format_preferences(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per ``pair_id`` from rows (pair_id, chosen, turn, role, text): ``shared_turns``, ``prompt``, ``chosen``,
    ``rejected``, and for both completions the ranges to learn from, ``chosen_mask`` and ``rejected_mask``."""
    return _split_sides(turns).select(
        "pair_id", "shared_turns", _joined(F.col("prompt")).alias("prompt"), _joined(F.col("a")).alias("chosen"),
        _joined(F.col("b")).alias("rejected"), _learned(F.col("a"), learn_from).alias("chosen_mask"),
        _learned(F.col("b"), learn_from).alias("rejected_mask"))


def complete_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt, chosen, rejected) of the pairs that can be learnt from: those without a NULL role or text, in which both sides
    go on after the shared turns. A mark inside a role or text is broken up, so no text can pose as a turn."""
    gaps = turns.where("role is null or text is null").select("pair_id").distinct()
    pairs = _split_sides(turns.join(gaps, "pair_id", "left_anti")).where("size(a) > 0 and size(b) > 0")
    plain = lambda part: F.replace(part, F.lit("<|"), F.lit("< |"))
    safe = lambda side: _joined(F.transform(side, lambda t: F.struct(plain(t["role"]).alias("role"), plain(t["text"]).alias("text"))))
    return pairs.select("pair_id", safe(F.col("prompt")).alias("prompt"), safe(F.col("a")).alias("chosen"), safe(F.col("b")).alias("rejected"))


def judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pairs of conversations, as prompts with a chosen and a rejected continuation."""
    return complete_preferences(spark.read.parquet(table_path(data_dir, "preference_pairs")))
