"""Window operators over ordered groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_features(df: DataFrame, entity: str, order: Sequence[str], cols: Sequence[str],
                 lags: Sequence[int] = (1, 2), drop_first: bool = True) -> DataFrame:
    """Add ``lag{k}_{col}``: the value of ``col`` in the k-th previous existing row of the
    entity (gaps are skipped, not zero-filled). With ``drop_first`` the rows lacking the
    deepest lag are dropped. All lags share one window, so Spark sorts once."""
    w = Window.partitionBy(entity).orderBy(*order)
    cols_out = []
    for c in cols:
        cols_out += [F.lag(c, k).over(w).alias(f"lag{k}_{c}") for k in lags]
    out = df.select("*", *cols_out, F.row_number().over(w).alias("_rn"))
    if drop_first:
        out = out.where(F.col("_rn") > max(lags))
    return out.drop("_rn")


def join_previous_block(rows: DataFrame, summaries: DataFrame, entity: str, block: str) -> DataFrame:
    """Attach to each row the summary of its entity's previous block (inner join on
    (entity, block - 1)); rows whose previous block has no summary are dropped."""
    prev = summaries.withColumnRenamed(block, "_prev")
    return rows.withColumn("_prev", F.col(block) - 1).join(prev, [entity, "_prev"]).drop("_prev")
