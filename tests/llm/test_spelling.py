"""Spelling variants against all pairs. The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from quarry.llm.spelling import choose_pivots, count_words, spelling_variants

LETTERS = "abcdeéÿÉ"


def edits(word: str) -> set[str]:
    gone = {word[:i] + word[i + 1:] for i in range(len(word))}
    new = {word[:i] + c + word[i + k:] for i in range(len(word) + 1) for k in (0, 1) for c in LETTERS}
    return (gone | new) - {word}


def made_up_words(rng: random.Random) -> Counter:
    words = Counter()
    for _ in range(60):
        base = "".join(rng.choices(LETTERS[:rng.choice([2, 7])], k=rng.randrange(6, 14)))
        for step in range(4):  # a chain of rarer and rarer variants
            words[base] += 5 * 6 ** (3 - step) + rng.randrange(3)
            for variant in rng.sample(sorted(edits(base)), 3):
                words[variant] += rng.randrange(1, 12)
            base = rng.choice(sorted(edits(base)))
    return words


def test_forms_and_roots_equal_all_pairs(spark):
    rng = random.Random(11)
    runs = [w for w, n in made_up_words(rng).items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [rng.choice([" ", "7", "ł", "\n"]).join(runs[i:i + 50]) for i in range(0, len(runs), 50)] + [None, "", "ABCDEÉ abcdeé " * 5]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    n = Counter(w for t in texts for w in "".join(c.lower() if c.isascii() else c for c in t or "").replace("7", " ").replace("ł", " ").split())
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: edits(w) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}
    got = {r["word"]: r for r in spelling_variants(docs).collect()}
    assert got.keys() == n.keys() and sum(f is not None for f in form.values()) > 50
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) == (n[w], len(near[w]), form[w], n.get(form[w]), root), w


def test_long_texts_are_counted_whole(spark):
    docs = spark.createDataFrame([("Stone'river " * 500_000,), ("x" * 5_000_000,)], "text string")
    assert {r["word"][:9]: r["n"] for r in count_words(docs).collect()} == {"stone": 500_000, "river": 500_000, "xxxxxxxxx": 1}


def test_pivots_do_not_overlap():
    assert choose_pivots([(4, 1), (5, 2), (3, 9), (0, 8)]) == (0, 4)
    assert choose_pivots([(1, 5), (2, 1), (3, 5)]) == (1, 3)


def test_a_table_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0
