"""Latest version per key.

``groupBy(key).agg(min(struct(order..., values...)))`` is an ordinary aggregate,
so Spark combines map-side before the shuffle: a key that holds a large share of
the rows is reduced to one row per input partition instead of landing in one
task, which a ``row_number`` window would do. Struct comparison is field by
field, so the order fields decide and ties are broken the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], newest: Column,
                  tie_break: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``newest`` (a long; NULL is
    oldest), and among equal ones the smallest ``tie_break`` tuple, then the smallest
    values. ``values`` are the carried columns (key columns excluded)."""
    staged = df.withColumn("_newest", newest)  # computed once, read twice below
    order = [F.col("_newest").isNull().alias("_o_null"), (-F.col("_newest")).alias("_o_newest")]
    order += [c.alias(f"_o_tie{i}") for i, c in enumerate(tie_break)]
    packed = F.struct(*order, *[F.col(v) for v in values])
    out = staged.groupBy(*keys).agg(F.min(packed).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])
