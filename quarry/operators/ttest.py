"""Paired t-test as a grouped aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.stats import t_test_p_value


def paired_t_test(pairs: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided paired t-test of ``a`` against ``b`` (per ``by`` group, or overall).

    d = a - b; t = mean(d) / (s / sqrt(n)) with s the sample deviation; df = n - 1.
    t and p are NULL when n < 2 or s = 0. Without ``by`` the result is one row even
    for empty input.
    """
    d = (F.col(a) - F.col(b)).cast("double")
    stats = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(d).alias("_mean"),
                                   F.stddev_samp(d).alias("_s"))
    valid = (F.col("n") >= 2) & F.col("_s").isNotNull() & (F.col("_s") > 0)
    t = F.when(valid, F.col("_mean") / (F.col("_s") / F.sqrt(F.col("n").cast("double"))))
    out = stats.select(*by, "n", t.alias("t"), (F.col("n") - 1).alias("df"))
    return out.select(*by, "n", "t", "df", t_test_p_value(F.col("t"), F.col("df")).alias("p"))
