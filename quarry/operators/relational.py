"""Projections, filters and key derivations used across the jobs.

Each operator takes and returns a DataFrame (``df.transform(op, ...)`` chains
them) and uses only built-in expressions, so filters reach the Parquet reader
and everything stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import flag_true, is_ascii_digits, lenient_int, starts_with_any


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns in one projection."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_valid_year(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is exactly four ASCII digits."""
    return df.where(is_ascii_digits(col, 4))


def filter_range(df: DataFrame, col: str | Column, lo=None, hi=None) -> DataFrame:
    """Rows with lo <= col <= hi (either bound may be omitted)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case-sensitive for text)."""
    return df.where(F.col(col) == F.lit(value))


def flag_prefixes(df: DataFrame, col: str, prefixes: Iterable[str], name: str) -> DataFrame:
    """Add ``name`` = 1 when ``col`` starts with one of ``prefixes``, else 0 (NULL gives 0)."""
    return df.withColumn(name, starts_with_any(col, prefixes).cast("int"))


def encode_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text flag by 1 for exactly 'true' and 0 otherwise (NULL included)."""
    return df.withColumns({c: flag_true(c).cast("int") for c in cols})


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str = "int") -> DataFrame:
    """Lenient integer casts in one projection: fractions truncate toward zero,
    anything else becomes NULL."""
    return df.withColumns({c: lenient_int(c, dtype) for c in cols})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or floating NaN) in any of ``subset`` (default: every column)."""
    cols = list(subset or df.columns)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return df.where(cond)


def block_closers(df: DataFrame, seq: str, size: int = 10) -> DataFrame:
    """Rows whose sequence number closes a block (a multiple of ``size``)."""
    return df.where(F.col(seq) % size == 0)


def sequence_blocks(df: DataFrame, seq: str, size: int = 10, name: str = "block") -> DataFrame:
    """Add the block index (seq - 1) div size: 1..size is block 0."""
    return df.withColumn(name, F.floor((F.col(seq) - 1) / size).cast("int"))


def prefix_key(df: DataFrame, col: str, n: int, name: str, lower: bool = False) -> DataFrame:
    """Add the first ``n`` characters of ``col`` (optionally lower-cased)."""
    key = F.substring(col, 1, n)
    return df.withColumn(name, F.lower(key) if lower else key)


def compose_key(df: DataFrame, cols: Sequence[str], sep: str, name: str) -> DataFrame:
    """Add a text key joining ``cols`` with ``sep``."""
    return df.withColumn(name, F.concat_ws(sep, *cols))


def split_fields(df: DataFrame, col: str, sep: str, fields: Mapping[str, int]) -> DataFrame:
    """Add named fields picked by position from ``col`` split at the regular expression
    ``sep`` (every separator counts; a missing position gives NULL)."""
    parts = F.split(F.col(col), sep, -1)
    return df.withColumns({name: F.get(parts, idx) for name, idx in fields.items()})


def tag_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]], name: str = "reason") -> DataFrame:
    """Add the first failing rule's reason (``rules`` are (reason, failure condition)),
    NULL when every rule passes."""
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return df.withColumn(name, expr if expr is not None else F.lit(None).cast("string"))


def scan_keyed(df: DataFrame, columns: Sequence[str], equals: Mapping[str, object]) -> DataFrame:
    """Projection with ANDed column = value tests; on a Parquet table the tests are
    pushed to the reader (and prune partitions on partition columns)."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond).select(*columns)


def to_cells(df: DataFrame, key: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per (key, column): ``family:qualifier`` column name, write time and value."""
    cells = F.array(*[F.struct(F.lit(f"{c}:{c}").alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(key, time_col, F.explode(cells).alias("_c"))
            .select(key, F.col("_c.column").alias("column"), time_col, F.col("_c.value").alias("value")))


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort (range-partitioned), for ordered outputs."""
    return df.orderBy(*keys)


def tag_substrings(df: DataFrame, words: str, patterns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per (word position, pattern) where the word at 0-based ``pos`` of the
    array ``words`` contains the pattern (case-sensitive; several occurrences in one
    word give one row), with ``keep`` columns carried along."""
    exploded = df.select(*keep, F.posexplode(words).alias("pos", "word"))
    hits = F.array(*[F.when(F.col("word").contains(p), F.lit(p)) for p in patterns])
    tagged = exploded.select(*keep, F.col("pos").cast("int").alias("pos"), F.explode(hits).alias("pattern"), "word")
    return tagged.where(F.col("pattern").isNotNull())
