"""Connected components by alternating star contractions.

Every round links each node's neighbours to the smallest node among them, first the
larger neighbours, then the smaller ones. Chains shrink by a constant factor, so the
number of rounds follows the logarithm of the longest path, not its length. A round is
three exchanges of the edge table, checkpointed so that the plan stays short and a lost
executor costs no earlier round. The edges of a hub, a node with a large share of them,
are not brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.hot_keys import hot_limit
from quarry.session import ensure_checkpoint_dir

ROWS_PER_PARTITION = 200_000


def _with_least(edges: DataFrame, hubs: int | None) -> DataFrame:
    """``edges`` with ``_m``, the smallest ``v`` of their ``u``. Nodes with more than ``hubs`` edges, if there are any, are so few
    that their ``_m`` is broadcast."""
    rest = edges
    if hubs is not None:
        least = edges.groupBy("u").agg(F.min("v").alias("_m"), F.count("*").alias("_n"))
        least = F.broadcast(least.where(F.col("_n") > hubs).drop("_n"))
        rest = edges.join(least.select("u"), "u", "left_anti")
    rest = rest.withColumn("_m", F.min("v").over(Window.partitionBy("u")))
    return rest if hubs is None else rest.union(edges.join(least, "u"))


def _contract(edges: DataFrame, hubs: int | None) -> DataFrame:
    """One round over edges (u, v) with u > v: afterwards they are again u > v."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_least(both, hubs).where("v > u").select(F.col("v").alias("u"), F.least("u", "_m").alias("v"))
    least = F.col("_m")  # a node's other smaller neighbours are linked to the smallest, and so is the node
    return _with_least(large, hubs).select(F.when(F.col("v") != least, F.col("v")).otherwise(F.col("u")).alias("u"), least.alias("v")).distinct()


def component_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node that ``edges`` joins to a smaller one; component is the
    smallest node it can reach. Nodes missing here are the smallest of their component."""
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    while True:
        # done when every larger node has one edge, to a node that has no smaller neighbour itself
        ends = now.select(F.col("u").alias("n"), F.lit(1).alias("up")).union(now.select("v", F.lit(0)))
        ends = ends.groupBy("n").agg(F.sum("up").alias("up"), F.min("up").alias("low"), F.count("*").alias("edges"))
        rows, most, open_nodes = ends.agg(F.sum("up"), F.max("edges"), F.count_if(F.expr("up > 1 or (up = 1 and low = 0)"))).first()
        if not open_nodes:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        hubs = hot_limit(2 * rows)
        now = _contract(now, hubs if most > hubs else None).coalesce(rows // ROWS_PER_PARTITION + 1).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every distinct node, where component is the smallest node id in the node's
    component. ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (undirected)."""
    found = component_of(edges, src, dst).withColumnRenamed("node", "_n")
    every = nodes.select(F.col(node)).distinct()
    return every.join(found, F.col(node) == F.col("_n"), "left").select(
        node, F.coalesce("component", F.col(node)).alias("component"))
