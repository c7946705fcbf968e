"""Cut a table into shards of nearly equal size with a histogram sort.

Rows are ordered by a 64-bit key. For every boundary between two shards, an interval of
keys is known to hold it. Each round splits the open intervals evenly into candidate
boundaries and counts, over all partitions, the exact bytes below each; the interval
that holds the wanted size is kept. When every boundary is within the tolerance, each
row knows its shard and is exchanged once.

The key puts equal texts next to each other and orders them by a hash of the row's id,
so a text that makes up much of the table spreads over as many shards as it fills.
NULL texts count as empty. All work is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path

PROBE_BITS = 10


def copy_key(text: Column, row_id: Column) -> Column:
    """Sort key that keeps equal texts together: 32 bits of the text's hash, then 32 of the row's."""
    return F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFFFFFF)))


def find_splitters(rows: DataFrame, shards: int, tolerance: float, key: str = "key", size: str = "size") -> list[int]:
    """The smallest key of every shard but the first. The bytes below each differ from an equal share by at most
    ``tolerance`` of a shard, or else by less than the rows of a single key.

    The driver holds one interval for each splitter and receives at most 2^PROBE_BITS sums for each."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    # open boundaries by the interval that holds them: keys whose upper bits equal ``prefix``
    held = {i: (0, 0) for i in wanted}  # (prefix, bytes below the interval)
    bits = 64
    shifted = F.col(key).bitwiseXOR(F.lit(-1 << 63))  # order of signed keys as order of their bits
    while held:
        step = min(PROBE_BITS, bits)
        bits -= step
        probe = F.shiftrightunsigned(shifted, bits)
        inside = rows if bits + step == 64 else rows.where(
            F.shiftrightunsigned(shifted, bits + step).isin(sorted({p for p, _ in held.values()})))
        sums: dict[int, list[tuple[int, int]]] = {}
        for p, n in inside.groupBy(probe.alias("p")).agg(F.sum(size)).collect():
            p &= (1 << 64) - 1
            sums.setdefault(p >> step, []).append((p, n))
        for i, (prefix, below) in list(held.items()):
            for p, n in sorted(sums.get(prefix, [])):
                if below + n > wanted[i]:
                    break
                below += n
            edges = ((below, p), (below + n, p + 1)) if sums.get(prefix) else ((below, prefix << step),) * 2
            error, edge = min((abs(b - wanted[i]), e) for b, e in edges)
            if error <= tolerance * total / shards or not bits:
                found[i] = edge << bits
                del held[i]
            else:
                held[i] = (p, below)
    return [min(found[i] - (1 << 63), (1 << 63) - 1) for i in sorted(found)]


def shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Number of splitters up to ``key``, by binary search in nested conditions."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < F.lit(splitters[middle]), shard_of(key, splitters[:middle], first)).otherwise(
        shard_of(key, splitters[middle + 1:], first + middle + 1))


def shard_rows(rows: DataFrame, shards: int, tolerance: float = 0.001, key: str = "key", size: str = "size",
               slice_rows: int = 200_000) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place within it. ``rows`` is read more
    than once, so it should be stored. Places are counted in slices of a shard, so a shard may outgrow a task."""
    placed = rows.withColumn("shard", shard_of(F.col(key), find_splitters(rows, shards, tolerance, key, size)))
    slices = max(1, -(-rows.count() // (shards * slice_rows)))
    placed = placed.withColumn("_slice", F.pmod(F.xxhash64(key, size), F.lit(slices))).checkpoint()
    sizes = placed.groupBy("shard", "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    own = Window.partitionBy("shard", "_slice").orderBy(key, *[c for c in rows.columns if c != key])
    return (placed.withColumn("_own", F.row_number().over(own) - 1).join(sizes, ["shard", "_slice"])
            .withColumn("slot", F.col("_own") + F.col("_before")).select(*rows.columns, "shard", "slot"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes (the text's UTF-8 bytes and 16 for each row)."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       copy_key(text, F.col("doc_id")).alias("key")).checkpoint()
    return shard_rows(rows, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
