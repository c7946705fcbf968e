"""Joins that keep the rows of a very frequent key apart.

A shuffle join brings all rows of a key into one task. Where the other side has one row
per key and knows how many rows will meet it, the few keys above a limit are broadcast
instead, and only the others are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT = 500  # keys above the limit, at most
MOST_SENT = 1 << 20  # keys of a filter that are sent to all executors, at most (about 40 MB)
LEAST_HOT = 10_000  # rows of a key that one task may hold in any case


def hot_limit(rows: int) -> int:
    """Number of rows above which a key of a table of ``rows`` rows is hot. At most MOST_HOT keys are."""
    return max(rows // MOST_HOT, LEAST_HOT)


def join_by_key(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: str, limit: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``keys`` and in ``count`` (dropped) at least as many rows
    as ``rows`` has for them."""
    keys = list(keys)
    hot = F.broadcast(lookup.where(F.col(count) > limit).drop(count))
    others = rows.join(hot.select(*keys), keys, "left_anti").join(lookup.drop(count), keys)
    return rows.join(hot, keys).unionByName(others)


def filter_by_key(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``keys`` (``how``: left_semi) or is not (left_anti). Up to MOST_SENT distinct keys are broadcast,
    so that wide rows stay where they are; more are met in an exchange."""
    keys = keys.select(key).distinct().checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= MOST_SENT else keys, key, how)
