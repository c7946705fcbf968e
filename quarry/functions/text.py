"""Text predicates and lenient casts.

Spark 4 runs with ANSI mode on, where a bad cast raises. These helpers test the
text first (or use ``try_`` functions) so malformed values become NULL instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer with an optional fractional part, which is truncated toward zero.
_INTEGER_WITH_FRACTION = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii_digits(c: str | Column, length: int | None = None) -> Column:
    """True when the whole value is ASCII digits (exactly ``length`` of them if given).
    NULL input gives NULL, which filters treat as false."""
    quant = "+" if length is None else "{%d}" % length
    return _col(c).rlike(r"\A[0-9]" + quant + r"\z")


def trim_control(c: str | Column) -> Column:
    """Strip leading and trailing characters with code 32 or below (as Java's String.trim)."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def flag_true(c: str | Column) -> Column:
    """Exactly the text 'true' gives true; anything else, NULL included, gives false."""
    return F.coalesce(_col(c) == F.lit("true"), F.lit(False))


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the value starts with one of the prefixes; NULL gives false."""
    col = _col(c)
    cond = F.lit(False)
    for prefix in prefixes:
        cond = cond | F.coalesce(col.startswith(prefix), F.lit(False))
    return cond


def lenient_int(c: str | Column, dtype: str = "int") -> Column:
    """Integer text (optional sign, digits, optional fraction truncated toward zero)
    to ``dtype``; anything else, or a value out of range, gives NULL."""
    col = _col(c)
    whole = F.regexp_extract(col, r"\A([+-]?[0-9]+)", 1)
    return F.when(col.rlike(_INTEGER_WITH_FRACTION), whole.try_cast(dtype))


def lenient_double(c: str | Column, nan_text: bool = False) -> Column:
    """Decimal text to double; other text gives NULL. With ``nan_text`` the text
    'nan' in any case gives NaN."""
    col = _col(c)
    value = F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))
    if nan_text:
        value = F.when(F.lower(col) == F.lit("nan"), F.lit(float("nan"))).otherwise(value)
    return value
