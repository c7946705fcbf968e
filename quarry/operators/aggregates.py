"""Grouped statistics.

All of these are declarative aggregates, so Spark computes partial results per
partition and shuffles only one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Row count per key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def seasonal_profile(df: DataFrame, period: Sequence[str], slot: Sequence[str],
                     name: str = "avg_count", days_name: str | None = None) -> DataFrame:
    """Counts per (period, slot), then the mean of those counts per slot.

    A period with no rows in a slot is absent from that slot's mean, not a zero.
    With ``days_name`` the number of periods behind each mean is returned too.
    """
    per = df.groupBy(*slot, *period).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.avg("_n").alias(name)]
    if days_name:
        aggs.insert(0, F.count(F.lit(1)).alias(days_name))
    return per.groupBy(*slot).agg(*aggs)


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Arithmetic mean of ``value`` per key (NULL values ignored)."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def population_stddev(df: DataFrame, value: str, name: str = "stddev") -> DataFrame:
    """Population standard deviation over all rows: one row, NULL when there are none."""
    return df.agg(F.stddev_pop(value).alias(name))


def group_max_floor(df: DataFrame, keys: Sequence[str], value: str, name: str,
                    floor: float = 0.0) -> DataFrame:
    """Largest non-NULL, non-NaN value per key, never below ``floor``.

    NaN sorts above every number in Spark, so it is masked before ``max``.
    """
    v = F.col(value)
    masked = F.when(~F.isnan(v), v)
    return df.groupBy(*keys).agg(
        F.greatest(F.coalesce(F.max(masked), F.lit(floor)), F.lit(floor)).alias(name))


def metric_summary(df: DataFrame, metric: str, prefix: str | None = None) -> DataFrame:
    """Unweighted mean, minimum and maximum of a metric column (NULLs skipped)."""
    p = prefix or metric
    return df.agg(F.avg(metric).alias(f"avg_{p}"), F.min(metric).alias(f"min_{p}"),
                  F.max(metric).alias(f"max_{p}"))


def align_periods(df: DataFrame, key: Sequence[str], period: str, first: tuple, second: tuple,
                  names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Per key, row counts in two inclusive ranges of ``period``, keeping keys present in
    both. One scan and one aggregate pair the periods by key (a NULL key is a key of
    its own), so no join is needed."""
    in_first = F.col(period).between(first[0], first[1])
    in_second = F.col(period).between(second[0], second[1])
    totals = df.groupBy(*key).agg(F.count_if(in_first).alias(names[0]), F.count_if(in_second).alias(names[1]))
    return totals.where((F.col(names[0]) > 0) & (F.col(names[1]) > 0))


def pivot_series(df: DataFrame, period: str, key: str, value: str, fill=0) -> DataFrame:
    """Period x key matrix of ``value``: one row per period, one column per key value.
    Run it on pre-aggregated rows; the number of columns is the number of keys."""
    wide = df.groupBy(period).pivot(key).agg(F.first(value))
    if fill is not None:  # quoted, since keys may hold dots
        quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in wide.columns}
        wide = wide.select(*[q if c == period else F.coalesce(q, F.lit(fill)).alias(c) for c, q in quoted.items()])
    return wide.orderBy(period)
