"""Group the spelling variants of words: every word is traced to the common word it is probably a slip of.

Two words are near if they differ by one inserted, deleted or replaced letter. Near words
are found without comparing all pairs, by pivotal grams:

1. Letter pairs (bigrams) are ordered from rare to common. A word's prefix is its three
   rarest bigrams (with all occurrences of the third). Its pivots are the two of them that
   do not overlap and are rarest together, chosen by dynamic programming.
2. One edit breaks at most one pivot. Of two near words, the one whose prefix ends with the
   rarer bigram has a pivot that is in the other's prefix. So pivots are looked up among
   prefixes, both ways.
3. The edit lies on one side of such a shared bigram. The other side is equal, which fixes
   the bigram's place, and so is one half of the side with the edit. Both are part of the
   looked-up key, so words that share little more than a frequent syllable do not meet.
4. Pairs that meet are verified by their edit distance.

Words are runs of ASCII and Latin-1 letters; only A-Z are put in lower case. NULL and
empty texts have no words; repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

#: A run of letters in lower-cased UTF-8: a-z and U+00C0 to U+00FF.
WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_NO_LETTER = re.compile(rb"[\x00-\x60\x7b-\x7f]")
TEXT_SLICE = 4 << 20
PREFIX = 3  # grams of a word that one edit cannot all break: two for every edit, and one


def text_slices(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end outside words."""
    at = 0
    while len(text) - at > TEXT_SLICE and (cut := _NO_LETTER.search(text, at + TEXT_SLICE)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) of all texts. Words are counted within each batch of texts before they are exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for item in batch.column(0):
                for part in text_slices((item.as_py() or b"").lower()):
                    found.update(WORD.findall(part))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two bigrams, given as (place, frequency), that do not overlap and are rarest together."""
    single, pair, waiting = None, None, []  # best of the bigrams that end before the next one, best pair so far
    for at, often in sorted(prefix):
        while waiting and waiting[0][1] <= at - 2:
            single = min(single or waiting[0], waiting[0])
            waiting.pop(0)
        if single:
            both = (single[0] + often, single[1], at)
            pair = min(pair or both, both)
        waiting.append((often, at))
    return pair[1:]


def _half_keys(word: str, same: int, length: int, side: int) -> Iterator[int]:
    """Keys under which ``word`` meets words of ``length`` letters that have its first ``same`` letters and, of the others,
    the first or the second half."""
    half = same + (length - same) // 2
    name = (side << 7 | min(length, 127)) << 7 | min(same, 127)
    if same <= length and half <= len(word):
        yield name << 33 | crc32(word[:half].encode())
    if same <= length and len(word) - (length - half) >= same:
        yield name << 33 | 1 << 32 | crc32(f"{word[:same]} {word[len(word) - (length - half):]}".encode())


def gram_keys(word: str, often: dict[str, int]) -> tuple[set[int], set[int]]:
    """(keys of the word's pivots, keys of its prefix). Near words share a key of one's pivots and the other's prefix."""
    grams = sorted((often[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    prefix = [(at, n) for n, gram, at in grams if (n, gram) <= grams[PREFIX - 1][:2]]
    back, pivots = word[::-1], choose_pivots(prefix)
    own, others = set(), set()
    for at, _ in prefix:
        for side, text, same in ((0, word, at + 2), (1, back, len(word) - at)):  # the edit is after, or before the bigram
            if at in pivots:
                own.update(_half_keys(text, same, len(word), side))
            for length in range(len(word) - 1, len(word) + 2):
                others.update(_half_keys(text, same, length, side))
    return own, others


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two near words of ``words`` (distinct word of four letters or more, n), both ways.
    ``words`` is read more than once, so it should be stored."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    often = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}  # at most 90 x 90

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lookup, row = [], [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                own, others = gram_keys(word, often)
                keys += [*own, *others]
                lookup += [True] * len(own) + [False] * len(others)
                row += [i] * (len(own) + len(others))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lookup, pa.bool_()), *(c.take(pa.array(row, pa.int64())) for c in batch.columns)],
                                             names=["key", "pivot", "word", "n"])

    found = words.select("word", "n").mapInArrow(keys_of, "key bigint, pivot boolean, word string, n bigint")
    own, others = found.where("pivot").drop("pivot"), found.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = own.join(others, "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")
    return pairs.union(pairs.select("near", "near_n", "word", "n")).distinct()


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """One row per word of at least ``letters`` letters (four or more) that occurs ``least`` times or more: ``word``, ``n``,
    ``n_near`` (near words), ``form`` and ``form_n`` (its most frequent near word, the first in code-point order among equals,
    if at least ``times`` as frequent as the word; else NULL) and ``root`` (where the forms of forms end; the word itself
    without a form)."""
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text).where((F.length("word") >= letters) & (F.col("n") >= least)).checkpoint()
    best = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    best = best.withColumn("form_n", F.when(-F.col("best.rank") >= times * F.col("n"), -F.col("best.rank")))
    best = best.select("word", "n_near", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n").checkpoint()

    roots = best.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(int(log(most, times)).bit_length()):  # every form is ``times`` as frequent, and each round doubles the way
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (words.join(best, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
