"""Operators on whole tables against brute force. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.decontamination import ItemIndex, find_items, weighted_similarity
from quarry.llm.ngram_join import TEXT_SLICE, _shared_blocks, link_documents
from quarry.llm.packing import _PartIds, pack_documents, plan_sequences
from quarry.llm.preferences import CLOSE, OPEN, format_preferences
from quarry.llm.sharding import copy_key, shard_rows
from quarry.llm.words import word_hashes
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, family long"  # the last name clashes with a working column


def near_copies(rng: random.Random) -> list[tuple[int, str | None, int]]:
    words = [f"w{i}" for i in range(400)]
    rows: list[tuple[int, str | None, int]] = [(0, None, 0), (1, "", 0), (2, "  ", 0), (3, "one", 0), (4, "ONE", 0)]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 12, 60, 300]))
        for _ in range(rng.randrange(1, 14)):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows), " ".join(own), 0))
    return rows + rows[-2:]


@pytest.mark.parametrize("n, least", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_links_equal_all_pairs(spark, n, least):
    rows = near_copies(random.Random(n))
    sets = {}
    for i, text, _ in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if j < i and both and both >= least * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = link_documents(spark.createDataFrame(rows, DOCS), n, least).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(got) == len(sets)


def test_common_phrases_do_not_chain_unlike_texts(spark):
    word = iter(range(10**6))
    fresh = lambda n: [f"w{next(word)}" for _ in range(n)]
    phrases = [fresh(24) for _ in range(121)]
    rows = [(i, " ".join(phrases[i] + fresh(60) + phrases[i + 1])) for i in range(120)]  # each shares a phrase with the next
    rows.append((500, rows[7][1] + " more"))
    docs = spark.createDataFrame(rows, "member long, text string").coalesce(1)
    met = _shared_blocks(docs.select("member", F.col("text").cast("binary")), 5, Fraction(4, 5)).groupBy("family").count()
    assert 1 < met.count() and met.agg(F.max("count")).first()[0] <= 4
    linked = link_documents(docs, key="member").where("component_id != member").collect()
    assert [(r["member"], r["component_id"]) for r in linked] == [(500, 7)]


def test_copies_in_any_order_keep_their_links(spark):
    base = [f"w{i}" for i in range(60)]
    text, near, long = " ".join(base), " ".join([*base[:-1], "other"]), "x" * (TEXT_SLICE + 1)  # the long one parts the two copies
    rows = [(9, text, 0), (8, long, 0), (5, text, 0), (7, near, 0)]
    got = link_documents(spark.createDataFrame(rows, DOCS).coalesce(1), 3, Fraction(9, 10)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {9: 5, 8: 8, 5: 5, 7: 5}


def test_documents_without_an_id_stay(spark):
    rows = [(None, "one two three four", 0), (None, None, 0), (3, "one two three four", 0), (2, "one two three four", 0)]
    got = link_documents(spark.createDataFrame(rows, DOCS), 3, Fraction(9, 10)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, 2, 2), (3, 2, 2), (None, 0, None), (None, 2, None)]
    assert link_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["stone", "River", "12", "é!"], k=rng.randrange(90))), 0) for i in range(150)] + [(500, None, 0), (501, "", 0)]
    got = pack_documents(spark.createDataFrame(rows, DOCS), path, capacity=64).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64
    assert set(pieces) == {i for i, *_ in rows} and pieces[500] == [(0, 0, 1)]
    assert len(places) <= 1.05 * sum(r["length"] for r in got) / 64 + 1


def test_encoded_parts_equal_the_tokenizer():
    encoder = _PartIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = ["a", "É", "ß", "'s", "'RE", "'", " ", "\n", "\t", "\xa0", "7", "!", "<|", "<|endoftext|>", "İ", "K", "é", "мир", "日本", "Stone"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)] + ["River stone, " * 200_000, "", None]
    wanted = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(np.frombuffer(ids, "<u4").tolist() == w.ids for ids, w in zip(encoder.encode_column(pa.array(texts)), wanted, strict=True))


def test_two_documents_replace_the_smallest():
    # greedy filling puts 6 and 3 together; 6 with 2 and 2 fills the sequence
    assert (sorted(plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0][0])) == [2, 2, 6]
    assert sum(n for _, n in plan_sequences({7: 10**9, 3: 10**9}, 10)) == 10**9 and plan_sequences({}, 10) == []


def test_shards_are_even_and_slots_gapless(spark):
    spark.sparkContext.getCheckpointDir()
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("text"))
    rows = rows.select("id", F.lit(10).cast("long").alias("size"), copy_key(F.col("text"), F.col("id")).alias("key"))
    got = shard_rows(rows, 7, slice_rows=100).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 3
    assert shard_rows(rows.limit(0), 7).count() == 0


def test_benchmark_items_in_documents(spark):
    rng = random.Random(9)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 150)))) for i in range(40)] + [(90, None), (91, "")]
    rows = [(i, " ".join(rng.choices(words, k=200)), 0) for i in range(60)] + [(400, None, 0), (401, "", 0)]
    held = {(i, i % 40) for i in range(0, 60, 2)}
    rows = [(i, f"{t[:300]} {items[i % 40][1].upper()} {t[300:]}" if (i, i % 40) in held else t, f) for i, t, f in rows]
    got = find_items(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert held <= {(r["doc_id"], r["item_id"]) for r in got}
    long = {i for i, t in items if len((t or "").split()) > 3}
    assert {(r["doc_id"], r["item_id"]) for r in got if r["item_id"] in long} == {x for x in held if x[1] in long}


def test_edited_items_equal_a_search_of_all_runs():
    """Words of made-up items are changed, dropped and added; every run of a text is compared with the item."""
    rng = random.Random(4)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(20, 70)))) for i in range(250)]
    index, found, near = ItemIndex(items, 5, 0.8, 3), 0, 0
    for i, item in items:
        own = item.split()
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(own))
            own[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
        text = " ".join(rng.choices(words, k=15) + own + rng.choices(words, k=15))
        run, goal = word_hashes([text.encode()])[0], word_hashes([item.encode()])[0]
        best = max(weighted_similarity(goal, run[a:b], 5) for a in range(12, 28) for b in range(len(run) - 27, len(run) - 11))
        got = index.search(run, np.array([len(run)]))
        assert set(got) <= {(0, i)} and (best >= 0.8 or not got)
        near, found = near + (best >= 0.8), found + bool(got)
    assert near > 60 and found >= 0.98 * near


def test_shared_turns_are_rendered_once(spark):
    rows = [(1, side, 0, "user", "hi") for side in (True, False)]
    rows += [(1, True, 1, "assistant", "good"), (1, False, 1, "assistant", "bad"), (1, False, 2, "user", None), (2, True, 0, "user", "x")]
    got = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(
        rows + rows[:1], "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    one = got[1]
    assert one["prompt"] == f"{OPEN}user\nhi{CLOSE}" and one["chosen"] == f"{OPEN}assistant\ngood{CLOSE}"
    (mask,) = one["rejected_mask"]
    assert one["rejected"][mask["start"]:mask["end"]] == f"bad{CLOSE}" and one["shared_turns"] == 1
    assert got[2]["rejected"] == "" and got[2]["chosen"] == f"{OPEN}user\nx{CLOSE}" and got[2]["chosen_mask"] == []
