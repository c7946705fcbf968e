"""Link documents whose sets of word shingles are nearly equal, and group the linked ones.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
No link between different texts is lost, and no group of copies is expanded into pairs:

1. Equal sets are one entry from here on.
2. A set is dealt over blocks by hash, and each block keeps the XOR of its shingles'
   hashes. A shingle that only one of two sets holds changes one block, so the number of
   differing blocks is at most the symmetric difference. Sets of similar size use more
   blocks than a linked pair can differ by, so linked sets agree on a whole block. Sizes
   are cut into bands; a set also joins the bands in which larger partners may be.
3. Sets that share a block are compared by their sketches. A parity sketch of a set has one
   bit flipped by each shingle, so the Hamming distance of two sketches is also at most the
   symmetric difference. Blocks shared by the same sets are compared once. Sets whose
   sketches are near enough form families (connected components). Blocks alone do not: unlike
   texts share some by a common phrase, and chains of those would join most of a large table.
4. The texts of a family meet and are compared exactly, unless already in one group.

Sets meet in tiles of bounded size: a large block or family is cut by set size and into parts,
and every two parts meet in a tile of their own. A tile gives fewer links than it has
documents, which join its groups as all its links would.

Sets hold 64-bit shingle hashes. NULL, empty and blank texts have no shingles and link
with nothing. Repeated rows of a document count once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache
from math import exp, inf, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import mix, shingle_sets, slices
from quarry.operators.graph import component_of
from quarry.operators.hot_keys import filter_by_key, hot_limit, join_by_key
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

TEXT_SLICE = 1 << 20
DEALS = 40  # times that a set is dealt anew if too many of its blocks stay empty

TILE = ["family", "size", "a", "b"]  # what names a tile
MIDDLING = 0.5  # size of a rather small set that meets others in a band, as a share of the band's largest

#: Largest size of each band: 1, 2, 3, 4, 6, 9, 14, 22, ... each about 1.6 times the last.
TOPS = [1]
while TOPS[-1] < 1 << 40:
    TOPS.append(max(TOPS[-1] + 1, TOPS[-1] * 8 // 5))


def most_different(total: int | np.ndarray, least: Fraction):
    """Largest symmetric difference of two linked sets whose sizes add up to ``total``."""
    # |A ^ B| = total - 2 |A & B| and |A & B| >= least * |A | B| give |A ^ B| <= total * (1 - least) / (1 + least)
    return total * (least.denominator - least.numerator) // (least.denominator + least.numerator)


@cache
def band_blocks(band: int, least: Fraction) -> tuple[int, int]:
    """(number of blocks, how many of them may stay empty) for the sets that meet in a band: what costs the fewest keys,
    given how often a rather small set of the band would have to be dealt anew."""
    differ, size, best = int(most_different(2 * TOPS[band], least)), MIDDLING * TOPS[band], (inf, 0, 0)
    for spare in range(differ // 2 + 2):
        blocks = differ + 1 + spare
        empty = blocks * exp(-size / blocks)  # expected number, about Poisson-distributed
        enough = sum(exp(k * log(empty) - empty - lgamma(k + 1)) for k in range(spare + 1)) if blocks > 1 else 1
        best = min(best, (blocks / max(enough, 1e-9), blocks, spare))
    return best[1:]


def block_keys(own: np.ndarray, least: Fraction) -> np.ndarray:
    """64-bit keys of a set's blocks; linked sets share at least one.

    Empty blocks have no key. Linked sets agree on more blocks than may stay empty; where more do, the set is dealt
    anew by other hashes. Both sets of a pair whose agreement is all in empty blocks are, so they meet in a later deal."""
    keys = []
    for band in range(bisect_left(TOPS, len(own)), bisect_left(TOPS, len(own) * least.denominator // least.numerator) + 1):
        blocks, spare = band_blocks(band, least)
        for deal in range(DEALS):
            dealt = mix(own + np.uint64(deal))
            place = ((dealt >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            order = np.argsort(place)
            place = place[order]
            at = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            name = place[at] + np.uint64((band * DEALS + deal) << 32)
            keys.append(mix(np.bitwise_xor.reduceat(mix(dealt[order]), at) + mix(name)))
            if blocks - len(at) <= spare:
                break
        else:
            keys.append(mix(np.array([band], dtype=np.uint64)))  # the few such sets of a band all meet
    return np.concatenate(keys)


def parity_sketch(own: np.ndarray) -> bytes:
    """One bit flipped by each shingle, in four to eight times as many bits as there are shingles."""
    bits = 1 << max(6, (4 * len(own)).bit_length())
    flips = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _parts(batch: pa.RecordBatch, n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A batch (key, text) in slices of bounded text, with the shingle set of each row."""
    for part in slices(pc.binary_length(batch.column(1)).fill_null(0).to_pylist(), TEXT_SLICE):
        rows = batch.slice(part.start, part.stop - part.start)
        yield rows, shingle_sets(rows.column(1).to_pylist(), n)


def _identity(own: np.ndarray) -> bytes | None:
    """128 bits that stand for a set; None for an empty one."""
    return np.array([np.bitwise_xor.reduce(mix(own)), own.sum(dtype=np.uint64)]).tobytes() if len(own) else None


def _sets_table(texts: DataFrame, n: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sets in _parts(batch, n):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_identity, sets), pa.binary()),
                     pa.array([int(np.frombuffer(_identity(s), np.int64)[0]) if len(s) else None for s in sets], pa.int64()),
                     pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())],
                    names=["doc", "n_shingles", "whole", "half", "sketch"])

    return texts.mapInArrow(build, "doc bigint, n_shingles bigint, whole binary, half bigint, sketch binary")


def _shared_blocks(texts: DataFrame, n: int, least: Fraction) -> DataFrame:
    """(family, half): the sets that share a block, by the first half of their identity. Blocks that the same sets share are one
    family. Texts are worked on in slices, so a task holds the keys of one slice."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _parts(batch, n):
                different = {_identity(own): own for own in sets if len(own)}
                if different:
                    keys = [block_keys(own, least).view(np.int64) for own in different.values()]
                    own = np.frombuffer(b"".join(different), np.int64)[::2]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.repeat(own, [len(k) for k in keys]))],
                                                     names=["block", "half"])

    block = Window.partitionBy("block")
    low, high = F.min("half").over(block), F.max("half").over(block)
    every = F.sum(F.shiftrightunsigned(F.xxhash64("half"), 33)).over(block)
    found = texts.mapInArrow(build, "block bigint, half bigint").select("half", low.alias("low"), high.alias("high"), every.alias("every"))
    return found.where("low != high").select(F.xxhash64("low", "high", "every").alias("family"), "half").distinct()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of the width of the shortest. A wider sketch is folded by XOR, which gives the narrower one."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])


def tile_links(tiles: pa.Table, least: Fraction, confirm: Callable[[int, int], bool] | None = None) -> pa.Table:
    """Links (src, dst) that join the documents of each tile into the same groups as all its links would. Pairs are tested by
    their sketches, then by ``confirm``, which takes row numbers. A tile of two parts compares documents of different parts
    alone, and documents that are only guests from a lower size are not compared with each other."""
    docs, parts, guests, sizes = (np.asarray(tiles[c]) for c in ("member", "part", "guest", "n_shingles"))
    names, sketches, links = [np.asarray(tiles[c]) for c in TILE], tiles["sketch"].to_pylist(), []
    order = np.lexsort((sizes, *names))
    cuts = np.flatnonzero(np.any([name[order][1:] != name[order][:-1] for name in names], axis=0)) + 1
    for rows in np.split(order, cuts):
        size, part, guest, sketch = sizes[rows], parts[rows], guests[rows], _folded([sketches[i] for i in rows])
        ends = np.searchsorted(size, size * least.denominator // least.numerator, side="right")
        group, two = np.arange(len(rows)), part.min() != part.max()
        for i, end in enumerate(ends):
            rest = np.arange(i + 1, end)
            rest = rest[(group[rest] != group[i]) & ~(guest[rest] & guest[i]) & ((part[rest] != part[i]) | (not two))]
            if len(rest):
                apart = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype=np.int64)
                for j in rest[apart <= most_different(size[rest] + size[i], least)]:
                    if group[j] != group[i] and (confirm is None or confirm(rows[i], rows[j])):
                        links.append((int(docs[rows[i]]), int(docs[rows[j]])))
                        group[group == group[j]] = group[i]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def _families(edges: DataFrame) -> DataFrame:
    """(member, family) for all documents that ``edges`` join."""
    found = component_of(edges)
    return found.union(found.select("component", "component")).distinct().toDF("member", "family")


def _tiles(family: DataFrame, sets: DataFrame, least: Fraction, shingles: int, documents: int) -> DataFrame:
    """A row for each tile that a document of a family (member, family) is in: member, n_shingles, sketch, part, guest, and the
    tile's name (family, size, a, b). A part has about so many shingles or documents at most. The tiles of small families are
    worked on together: those of one ``bundle`` have about as many as a part."""
    family = family.join(sets.select(F.col("doc").alias("member"), "n_shingles"), "member")
    weight = F.greatest(F.col("n_shingles") / shingles, F.lit(1 / documents))
    bundles = int(family.agg(F.sum(weight)).first()[0] or 0) + 1
    whole = family.groupBy("family").agg((F.sum(weight) <= 1).alias("small"))
    # in a large family, a document meets those of its own size class and is a guest in the next
    own = F.floor(F.log("n_shingles") / log(1 / least) + 1e-9).cast("int")
    seat = lambda size, guest: F.struct(size.alias("size"), F.lit(guest).alias("guest"))
    seats = F.when(F.col("small"), F.array(seat(F.lit(-1), False))).otherwise(F.array(seat(own, False), seat(own + 1, True)))
    family = family.join(whole, "family").select("member", "family", "n_shingles", F.inline(seats))
    parts = family.groupBy("family", "size").agg(F.ceil(F.sum(weight)).cast("int").alias("parts"))
    family = family.join(parts, ["family", "size"]).withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = family.select("*", other).select("member", "n_shingles", "part", "guest", "family", "size",
                                             F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    bundle = F.when(F.col("size") < 0, F.pmod(F.xxhash64("family"), F.lit(bundles))).otherwise(F.xxhash64(*TILE))
    return tiles.withColumn("bundle", bundle).join(sets.select(F.col("doc").alias("member"), "sketch"), "member")


def link_documents(docs: DataFrame, n: int = 5, similarity: Fraction = Fraction(4, 5), key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per distinct ``key`` (a whole number): ``n_shingles`` (size of its set of ``n``-word shingles) and
    ``component_id``, the smallest key reachable by links of at least ``similarity``, itself included. Rows without a key
    stay as they are, linked with nothing. If rows of one key differ in their text, the one with most shingles counts."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("bigint").alias("member"), F.col(text).cast("binary").alias("text"))
    sets = _sets_table(texts, n).checkpoint()
    texts, plain = texts.where("member is not null"), sets.where("doc is not null and whole is not null").select("doc", "n_shingles", "whole", "half")
    classes = plain.groupBy("whole", "n_shingles").agg(F.min("doc").alias("doc"), F.min("half").alias("half"), F.count("*").alias("copies"))
    firsts = sets.join(classes, ["whole", "n_shingles", "doc"], "left_semi").dropDuplicates(["doc"])
    shared = _shared_blocks(texts, n, similarity).join(classes.select("half", F.col("doc").alias("member")), "half")
    shared = shared.select("member", "family").distinct().checkpoint()

    links = "src bigint, dst bigint"
    near = _tiles(shared, firsts, similarity, 1 << 24, 4_000).groupBy("bundle").applyInArrow(lambda tile: tile_links(tile, similarity), links)
    tiles = _tiles(_families(near), firsts, similarity, 1 << 20, 2_000).checkpoint()

    def compare(tile: pa.Table) -> pa.Table:
        own = shingle_sets(tile["text"].to_pylist(), n)

        def alike(i: int, j: int) -> bool:
            both = len(np.intersect1d(own[i], own[j], assume_unique=True))
            return both * similarity.denominator >= (len(own[i]) + len(own[j]) - both) * similarity.numerator

        return tile_links(tile, similarity, alike)

    exact = filter_by_key(texts, tiles, "member", "left_semi").join(tiles, "member").groupBy("bundle").applyInArrow(compare, links)
    component = component_of(exact)
    groups = classes.join(component, classes["doc"] == component["node"], "left").select(
        "whole", "n_shingles", "copies", F.coalesce("component", "doc").alias("component_id"))
    found = join_by_key(plain, groups, ["whole", "n_shingles"], "copies", hot_limit(sets.count())).select("doc", "n_shingles", "component_id")
    alone = sets.where("whole is null or doc is null").select("doc", "n_shingles", F.col("doc").alias("component_id"))
    once = found.union(alone.where("doc is not null")).groupBy("doc").agg(F.max(F.struct("n_shingles", "component_id")).alias("best"))
    return once.select("doc", "best.*").union(alone.where("doc is null")).withColumnRenamed("doc", key)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to at least nine tenths."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return link_documents(docs, n=3, similarity=Fraction(9, 10))
