"""Top-k rankings and alphabetical bucketing.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every partition
keeps its own k best rows and only those reach the final merge, so no full sort
of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, score: str | Column, tie_keys: Sequence[str], k: int,
          round_to: int | None = None) -> DataFrame:
    """The ``k`` rows with the largest score (NULLs last), ties by ``tie_keys`` ascending.

    With ``round_to`` the comparison uses the score rounded to that many places,
    so values that differ only by floating-point noise tie.
    """
    s = F.col(score) if isinstance(score, str) else score
    cmp = F.round(s, round_to) if round_to is not None else s
    return df.orderBy(cmp.desc_nulls_last(), *[F.col(t).asc() for t in tie_keys]).limit(k)


def alphabet_bucket(name: str | Column, bounds: Sequence[str] = ("f", "k", "p", "u")) -> Column:
    """Bucket index from the lower-cased first character of ``name``: 0 if the text
    is empty or the character sorts before bounds[0], 1 before bounds[1], and so on;
    the last bucket takes the rest (accented letters included)."""
    col = F.col(name) if isinstance(name, str) else name
    first = F.lower(F.substring(col, 1, 1))
    expr = F.when((col == F.lit("")) | (first < F.lit(bounds[0])), F.lit(0))
    for i, b in enumerate(bounds[1:], start=1):
        expr = expr.when(first < F.lit(b), F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))
