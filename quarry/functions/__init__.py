"""Column expressions shared by the jobs. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from quarry.functions.text import (
    DECIMAL_NUMBER,
    flag_true,
    is_ascii_digits,
    lenient_double,
    lenient_int,
    starts_with_any,
    trim_control,
)
from quarry.functions.time import (
    calendar_parts,
    parse_iso_timestamp,
    parse_us_timestamp,
)

__all__ = [
    "DECIMAL_NUMBER",
    "calendar_parts",
    "flag_true",
    "is_ascii_digits",
    "lenient_double",
    "lenient_int",
    "parse_iso_timestamp",
    "parse_us_timestamp",
    "starts_with_any",
    "trim_control",
]
