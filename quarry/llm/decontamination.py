"""Find benchmark items inside documents.

Every window of a document that is as long as an item gets a SimHash fingerprint of its
words. The window leaves out as many words at either end of the item as a similar passage
may lack there; an item so long that a similar passage may differ inside it gets several
windows, of which one is untouched. Lengths are rounded down to a few window widths. A fingerprint is cut into
blocks, one more than the Hamming radius, so a window within the radius agrees with the
item on at least one whole block; a table for each block lists the items with each value, so
the work follows the matches, not the number of items. Around each window found, the item is
compared exactly with runs of about its length: the similarity is the weighted Jaccard
similarity of word shingles, each weighted by how often it occurs.

Words are lower-cased. Items without words are never found, NULL texts hold none.
Items are searched for in blocks of bounded size, each in its own pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.simhash import window_fingerprints
from quarry.llm.words import mix, slices, word_hashes
from quarry.sources.tables import table_path

WIDEST = 120
ITEM_BLOCK = 20_000
TEXT_SLICE = 2 << 20
PAIRS = 1 << 20  # fingerprints compared at a time


def window_width(words: int) -> int:
    """The window width for an item of so many words: the largest of 1, 2, ... 5, 6, 7, 8, 10, 12, ... up to it,
    each about a fifth more than the last, and ``WIDEST`` at most."""
    width = 1
    while (wider := width + max(1, width // 5)) <= min(words, WIDEST):
        width = wider
    return width


def item_windows(words: int, n: int, similarity: float) -> tuple[int, list[int]]:
    """(width, places) of the windows that stand for an item of so many words."""
    # what a similar run may lack and have besides, counted in shingles: (s - lacking) / (s + besides) is the similarity
    spare = max(words - n + 1, 1) * (1 - similarity) + 1e-9
    margin = int(spare)  # words that may be cut off at an end
    # two changed words where windows meet break both; one added word breaks one
    twice, rest = divmod(spare, (n + 1) * (1 + similarity))
    parts = 2 * int(twice) + (rest >= n - 1 + similarity * n) + 1
    room = (words - 2 * margin) // parts
    width = window_width(room)
    return width, [margin + i * room + (room - width) // 2 for i in range(parts)]


def _weights(words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles (a shorter run is one) and how often each occurs."""
    k = min(n, len(words))
    h = np.full(len(words) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        h = mix(h + words[i:len(words) - k + 1 + i])
    return np.unique(h, return_counts=True)


def weighted_similarity(a: np.ndarray, b: np.ndarray, n: int) -> float:
    """Sum of the smaller weights over the sum of the larger ones, of all shingles of two runs of words."""
    (sa, wa), (sb, wb) = _weights(a, n), _weights(b, n)
    _, ia, ib = np.intersect1d(sa, sb, assume_unique=True, return_indices=True)
    both = int(np.minimum(wa[ia], wb[ib]).sum())
    return both / (int(wa.sum() + wb.sum()) - both)


class ItemIndex:
    """Fingerprints of items (id, text) by window width and block."""

    def __init__(self, items: list[tuple[int, str | None]], n: int, similarity: float, radius: int):
        self.n, self.similarity, self.radius = n, similarity, radius
        words, counts = word_hashes([t.encode() if t else None for _, t in items])
        ends = np.cumsum(counts)
        self.items = [(i, words[e - c:e]) for (i, _), e, c in zip(items, ends, counts) if c]
        by_width: dict[int, list[tuple[int, int, int]]] = {}
        for k, (_, own) in enumerate(self.items):
            width, places = item_windows(len(own), n, similarity)
            prints = window_fingerprints(own, width)
            for at in places:
                by_width.setdefault(width, []).append((int(prints[at]), k, at))
        self.cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.widths = []
        for width, rows in sorted(by_width.items()):
            prints = np.array([r[0] for r in rows], dtype=np.uint64)
            tables = []
            for low, high in zip(self.cuts, self.cuts[1:]):  # the fingerprints by their block, and where each block's begin
                own = self._block(prints, low, high)
                tables.append((np.argsort(own, kind="stable"), np.searchsorted(np.sort(own), np.arange((1 << (high - low)) + 1))))
            self.widths.append((width, prints, np.array([r[1:] for r in rows]), tables))

    @staticmethod
    def _block(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return ((prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)

    def _hits(self, windows: np.ndarray, prints: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Distinct (window, fingerprint) numbers within the radius. A window meets only fingerprints that share a block with it."""
        hits = [np.zeros((0, 2), dtype=np.int64)]
        for low, high, (order, begins) in zip(self.cuts, self.cuts[1:], tables):
            block = self._block(windows, low, high)
            many = begins[block + 1] - begins[block]
            met = np.flatnonzero(many)
            for some in np.split(met, np.flatnonzero(np.diff(np.cumsum(many[met]) // PAIRS)) + 1):
                n = many[some]
                w = np.repeat(some, n)
                p = order[np.arange(len(w)) + np.repeat(begins[block[some]] - np.cumsum(n) + n, n)]
                near = np.bitwise_count(windows[w] ^ prints[p]) <= self.radius
                hits.append(np.column_stack([w[near], p[near]]))
        return np.unique(np.concatenate(hits), axis=0)

    def _best_run(self, own: np.ndarray, text: np.ndarray, first: int) -> tuple[float, int]:
        """(similarity, first word) of the run most like the item ``own`` that begins near ``first``. Words may be missing or
        added, so the run's end is moved as far as the least similarity allows, then its beginning."""
        reach = int(len(own) * (1 / self.similarity - 1))
        begin, end = max(first, 0), min(first + len(own), len(text))
        best = weighted_similarity(own, text[begin:end], self.n) if begin < end else 0.0
        if best == 1:
            return best, begin
        for stop in range(max(first + len(own) - reach, begin + 1), min(first + len(own) + reach, len(text)) + 1):
            if (alike := weighted_similarity(own, text[begin:stop], self.n)) > best:
                best, end = alike, stop
        for start in range(max(first - reach, 0), min(first + reach + 1, end)):
            if (alike := weighted_similarity(own, text[start:end], self.n)) > best:
                best, begin = alike, start
        return best, begin

    def search(self, words: np.ndarray, counts: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """{(text number, item number): (similarity, first word)} over texts given by their words in a row."""
        found: dict[tuple[int, int], tuple[float, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        ends = np.cumsum(counts)
        for width, prints, owners, tables in self.widths:
            hits = self._hits(window_fingerprints(words, width), prints, tables)
            for at, (k, shift) in zip(hits[:, 0].tolist(), owners[hits[:, 1]].tolist()):
                text = int(np.searchsorted(ends, at, side="right"))
                begin = int(ends[text] - counts[text])
                place = (text, k, at - shift)
                if found.get((text, k), (0,))[0] < 1 and place not in tried:
                    tried.add(place)
                    alike, first = self._best_run(self.items[k][1], words[begin:ends[text]], at - shift - begin)
                    if alike >= self.similarity and alike > found.get((text, k), (0,))[0]:
                        found[text, k] = (alike, first)
        return found


def find_items(docs: DataFrame, items: DataFrame, n: int = 5, similarity: float = 0.8, radius: int = 3,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and item that it holds: ``key``, ``item_id``, ``similarity`` and ``first_word`` of the
    best place. ``items`` has ``item_id`` and ``text``."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id bigint, similarity double, first_word bigint"
    texts = docs.select(key, F.lower(text).cast("binary"))

    def matches(block: list[tuple[int, str | None]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, n, similarity, radius))  # ITEM_BLOCK items at most

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for part in slices(pc.binary_length(batch.column(1)).fill_null(0).to_pylist(), TEXT_SLICE):
                    found = index.value.search(*word_hashes(batch.column(1)[part].to_pylist()))
                    rows += [(part.start + t, index.value.items[k][0], alike, at) for (t, k), (alike, at) in sorted(found.items())]
                which, ids, alike, at = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which, pa.int64())), pa.array(ids, pa.int64()), pa.array(alike, pa.float64()),
                     pa.array(at, pa.int64())], names=[key, "item_id", "similarity", "first_word"])

        return texts.mapInArrow(search, schema)

    found, block = docs.sparkSession.createDataFrame([], schema), []
    for row in items.select(F.col("item_id").cast("bigint"), F.lower("text")).where("item_id is not null").toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEM_BLOCK:
            found, block = found.union(matches(block)), []
    return found.union(matches(block)) if block else found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return find_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
