"""Distribution functions that Spark does not ship.

The two-sided Student-t probability is evaluated through the regularized
incomplete beta function, I_x(df/2, 1/2) with x = df / (df + t^2), by a
continued fraction (modified Lentz method). It runs as an Arrow-batched pandas
UDF; it is only ever applied to the few rows that summarise a test.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-16


def _beta_continued_fraction(x: float, a: float, b: float, max_iter: int = 10000) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_incomplete_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1 and a, b > 0."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(x, a, b) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(1.0 - x, b, a) / b


def student_t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for a Student t variable with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return regularized_incomplete_beta(x, df / 2.0, 0.5)


@F.pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [student_t_two_sided(None if pd.isna(tv) else float(tv), None if pd.isna(dv) else float(dv))
           for tv, dv in zip(t, df)]
    return pd.Series(out, dtype="float64")


def t_test_p_value(t: Column, df: Column) -> Column:
    """Column of two-sided Student-t p-values; NULL where t or df is NULL."""
    return F.when(t.isNotNull() & df.isNotNull(), _t_two_sided_udf(t.cast("double"), df.cast("double")))
