"""SimHash fingerprints of whole documents, and the search for near ones.

The terms of a text are its distinct words and word pairs, weighted by one plus the
logarithm of how often they occur. Each term's hash votes with its weight on every bit,
and the fingerprint holds the signs of the votes. Texts with the same words in the same
order have the same fingerprint; the likeness of two fingerprints is the share of equal
bits. NULL, empty and blank texts have the fingerprint without any bit set.

``near_fingerprints`` finds all fingerprints within a Hamming radius: one more block of
bits than the radius is cut, a table is kept for each block, and two fingerprints within
the radius agree on a whole block. Equal fingerprints are one entry there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.simhash import bit_rows
from quarry.llm.words import mix, word_hashes
from quarry.sources.tables import table_path

BITS = 128
VOTES = 1 << 16  # terms that vote at a time


def fingerprint(words: np.ndarray) -> np.ndarray:
    """The 128 signs (as two 64-bit numbers) of a text given by its word hashes."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    terms, counts = np.unique(np.concatenate([words, pairs]), return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS, dtype=np.float64)
    for at in range(0, len(terms), VOTES):
        some, weight = terms[at:at + VOTES], weights[at:at + VOTES]
        votes[:64] += weight @ bit_rows(some).astype(np.float32)
        votes[64:] += weight @ bit_rows(mix(some + np.uint64(1))).astype(np.float32)
    return np.packbits(votes > weights.sum(dtype=np.float64) / 2).view(np.uint64)


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of two 64-bit numbers for each text."""
    words, counts = word_hashes([t.encode() if t else None for t in texts])
    ends = np.cumsum(counts)
    return np.array([fingerprint(words[e - c:e]) for e, c in zip(ends, counts)], dtype=np.uint64).reshape(-1, 2)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of the fingerprints in two tables of the same length."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) / BITS


def near_fingerprints(prints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """(a, b, distance) for all pairs of different fingerprints (32 hexadecimal digits) that differ in at most
    ``radius`` bits, with a < b."""
    half = lambda c, at: F.conv(F.substring(c, at, 16), 16, -10).cast("bigint")
    own = prints.select(F.col(column).alias("print")).where("print is not null").distinct()
    own = own.withColumn("bits", F.concat(*[F.lpad(F.conv(F.substring("print", at, 16), 16, 2), 64, "0") for at in (1, 17)]))
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.substring("bits", low + 1, high - low) for low, high in zip(cuts, cuts[1:])])
    tables = own.select("print", F.posexplode(blocks).alias("table", "block"))
    pairs = tables.select("table", "block", F.col("print").alias("a")).join(
        tables.select("table", "block", F.col("print").alias("b")), ["table", "block"]).where("a < b")
    apart = sum((F.bit_count(half("a", at).bitwiseXOR(half("b", at))) for at in (1, 17)), F.lit(0))
    return pairs.withColumn("distance", apart).where(F.col("distance") <= radius).select("a", "b", "distance").distinct()


def in_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` by descending ``key``, cut into runs (``_run``, ascending) of which each is in one partition, in order.
    The row that follows a run also stands at its end, marked ``_extra``; the very first row follows the last.

    There are as many runs as shuffle partitions; the driver holds the first key of each."""
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / runs for i in range(1, runs)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx(key, shares, 10_000)).first()[0] or []), reverse=True)

    def run_of(low: int, high: int) -> Column:  # binary search in nested conditions
        middle = (low + high) // 2
        return F.lit(low) if low == high else F.when(F.col(key) > F.lit(cuts[middle]), run_of(low, middle)).otherwise(
            run_of(middle + 1, high))

    placed = docs.withColumn("_run", run_of(0, len(cuts)))
    heads = placed.groupBy("_run").agg(F.max(key)).orderBy("_run").collect()
    follows = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    seat = lambda run, extra: F.struct(run.alias("_run"), F.lit(extra).alias("_extra"))
    seats = F.array(seat(F.col("_run"), False))
    if follows:
        ends = F.try_element_at(F.create_map(*[F.lit(x) for pair in follows.items() for x in pair]), F.col(key))
        seats = F.when(ends.isNull(), seats).otherwise(F.array(seat(F.col("_run"), False), seat(ends, True)))
    return (placed.select(*docs.columns, F.inline(seats)).repartitionById(len(cuts) + 1, F.col("_run"))
            .sortWithinPartitions("_run", "_extra", F.col(key).desc(), *[c for c in docs.columns if c != key]))


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every document beside that of an edited copy, whose last third is replaced by the beginning of the
    document with the next smaller ``key`` (after the smallest comes the largest)."""
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    digits = lambda prints: pa.array([f"{a:016x}{b:016x}" for a, b in prints.tolist()], pa.string())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None  # the last row so far, whose next is yet to come
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                rows = rows if held is None else pa.concat_batches([held, rows])
                held = rows.slice(rows.num_rows - 1)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
                prints, changed = fingerprints(texts), fingerprints(edited)
                done = pa.RecordBatch.from_arrays(
                    [rows.column(0)[:-1], pa.array([len(t) for t in texts[:-1]], pa.int64()),
                     pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()), digits(prints[:-1]), digits(changed),
                     pa.array(likeness(prints[:-1], changed)), pa.array(likeness(prints[:-1], prints[1:]))],
                    names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
                yield done.filter(pc.invert(rows.column(2)[:-1]))

    return in_runs(docs.select(key, text), key).select(key, text, "_extra").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each against an edited copy and against its neighbour."""
    return compare_with_next(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
