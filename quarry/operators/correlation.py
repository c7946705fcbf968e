"""Series per entity and Pearson correlation between entities.

Counts are first reduced to one short series per entity (periods ascending and
their values). A pair's correlation is then computed from the two series with
higher-order array functions, over the periods both series share. Sums are kept
in exact integer arithmetic, so a constant series is recognised exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def collect_series(counts: DataFrame, key: str, period: str, value: str,
                   periods_name: str = "periods", values_name: str = "values") -> DataFrame:
    """One row per ``key`` with its periods in ascending order and the matching values.

    The groups hold one element per period, so their size is bounded by the
    number of periods, not by the number of input rows.
    """
    packed = F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"), F.col(value).alias("v"))))
    return (counts.groupBy(key).agg(packed.alias("_s"))
            .select(key, F.col("_s.p").alias(periods_name), F.col("_s.v").alias(values_name)))


def series_correlation(a_periods: Column, a_values: Column, b_periods: Column,
                       b_values: Column) -> tuple[Column, Column]:
    """(shared period count, Pearson r) of two series over their shared periods.

    r is NULL for fewer than two shared periods or when either side is constant.
    Values must be integral (counts).
    """
    bmap = F.map_from_arrays(b_periods, b_values)
    zipped = F.arrays_zip(a_periods.alias("p"), a_values.alias("v"))
    shared = F.filter(zipped, lambda z: F.map_contains_key(bmap, z["p"]))
    pairs = F.transform(shared, lambda z: F.struct(
        z["v"].cast("long").alias("x"), F.try_element_at(bmap, z["p"]).cast("long").alias("y")))
    zero = F.lit(0).cast("long")
    init = F.struct(zero.alias("n"), zero.alias("sx"), zero.alias("sy"), zero.alias("sxx"),
                    zero.alias("syy"), zero.alias("sxy"))
    acc = F.aggregate(pairs, init, lambda s, q: F.struct(
        (s["n"] + 1).alias("n"), (s["sx"] + q["x"]).alias("sx"), (s["sy"] + q["y"]).alias("sy"),
        (s["sxx"] + q["x"] * q["x"]).alias("sxx"), (s["syy"] + q["y"] * q["y"]).alias("syy"),
        (s["sxy"] + q["x"] * q["y"]).alias("sxy")))
    n = acc["n"]
    num = n * acc["sxy"] - acc["sx"] * acc["sy"]
    dx = n * acc["sxx"] - acc["sx"] * acc["sx"]
    dy = n * acc["syy"] - acc["sy"] * acc["sy"]
    r = F.when((n >= 2) & (dx > 0) & (dy > 0),
               num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double"))))
    return n.cast("int"), r


def entity_pairs(entities: DataFrame, key: str, blocks: int | None = None) -> DataFrame:
    """Every unordered pair of distinct entities once, as ``a_<col>``/``b_<col>`` with a.key < b.key.

    Entities are hashed into ``blocks`` groups (by default as many as keep a group at about 64 entities); each pair of groups (i <= j) is one
    join key, so the pair work is spread over blocks*(blocks+1)/2 tasks by an
    equi-join instead of a cartesian product. The output is quadratic in the
    number of entities by definition; entities are one row each (pre-aggregated).
    """
    cols = entities.columns
    if blocks is None:
        ensure_checkpoint_dir(entities.sparkSession)
        entities = entities.checkpoint()
        blocks = max(4, entities.count() // 64)
    blk = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    base = entities.withColumn("_blk", blk)
    left = base.withColumn("_j", F.explode(F.sequence(F.col("_blk"), F.lit(blocks - 1)))) \
        .select(F.col("_blk").alias("_i"), "_j", *[F.col(c).alias(f"a_{c}") for c in cols])
    right = base.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_blk")))) \
        .select("_i", F.col("_blk").alias("_j"), *[F.col(c).alias(f"b_{c}") for c in cols])
    joined = left.join(right, ["_i", "_j"])
    ordered = joined.where((F.col("_i") != F.col("_j")) | (F.col(f"a_{key}") < F.col(f"b_{key}")))
    # Cross-block pairs come in either order; put the smaller key on side a.
    swap = F.col(f"a_{key}") > F.col(f"b_{key}")
    out = ordered.select(*[F.when(swap, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(f"a_{c}") for c in cols],
                         *[F.when(swap, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}")).alias(f"b_{c}") for c in cols])
    return out


def normalized_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edge list: each listed pair once as (smaller, larger), self-pairs dropped."""
    return (edges.select(F.least(a, b).alias("beat_a"), F.greatest(a, b).alias("beat_b"))
            .where(F.col("beat_a") != F.col("beat_b")).distinct())


def pair_correlation(series: DataFrame, key: str, pairs: DataFrame | None = None,
                     blocks: int | None = None) -> DataFrame:
    """Correlation for pairs of entities from their series (``periods``, ``values``).

    Without ``pairs`` every pair of entities is scored (see ``entity_pairs``);
    with ``pairs`` (columns beat_a, beat_b) only those pairs are, by two
    equi-joins with the series table.
    """
    if pairs is None:
        p = entity_pairs(series, key, blocks)
    else:
        sa = series.select(*[F.col(c).alias(f"a_{c}") for c in series.columns])
        sb = series.select(*[F.col(c).alias(f"b_{c}") for c in series.columns])
        p = (pairs.join(sa, pairs["beat_a"] == sa[f"a_{key}"])
             .join(sb, pairs["beat_b"] == sb[f"b_{key}"])
             .drop("beat_a", "beat_b"))
    n, r = series_correlation(F.col("a_periods"), F.col("a_values"), F.col("b_periods"), F.col("b_values"))
    return p.select(F.col(f"a_{key}").alias("beat_a"), F.col(f"b_{key}").alias("beat_b"),
                    n.alias("n_years"), r.alias("corr"))


def keep_adjacent(pairs: DataFrame, edges: DataFrame, a: str = "beat_a", b: str = "beat_b") -> DataFrame:
    """Pairs (a < b) that are listed as neighbours in ``edges`` in either order; a
    left-semi join on the normalised edge list, which is read once."""
    return pairs.join(normalized_edges(edges, a, b), [a, b], "left_semi")
