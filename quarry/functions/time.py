"""Timestamp parsing without a session time zone.

The raw tables hold wall-clock times with no zone. Parsing through
``try_to_timestamp`` would interpret them in the session zone and shift times
that fall in a daylight-saving gap, and ``to_timestamp_ntz`` raises on bad text
under ANSI mode. Instead the fields are matched by a strict pattern and built
with ``try_make_timestamp_ntz``, which yields NULL for impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MM/dd/yyyy hh:mm:ss AM|PM -- the incident export's 12-hour clock.
US_TIMESTAMP = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"
# yyyy-MM-dd HH:mm:ss -- the trade bars' 24-hour clock.
ISO_TIMESTAMP = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(col: Column, pos: int, length: int) -> Column:
    return F.substring(col, pos, length).try_cast("int")


def parse_us_timestamp(c: str | Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` to timestamp_ntz; any other text or NULL gives NULL.

    The fixed-width text is checked once against the pattern and then cut by
    position, which is much cheaper than one pattern match per field.
    """
    col = _col(c)
    hour12 = _digits(col, 12, 2)
    pm = F.substring(col, 21, 2) == F.lit("PM")
    hour = F.when((hour12 >= 1) & (hour12 <= 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    ts = F.try_make_timestamp_ntz(
        years=_digits(col, 7, 4), months=_digits(col, 1, 2), days=_digits(col, 4, 2),
        hours=hour, mins=_digits(col, 15, 2), secs=_digits(col, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(col.rlike(US_TIMESTAMP), ts)


def parse_iso_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to timestamp_ntz; any other text or NULL gives NULL."""
    col = _col(c)
    ts = F.try_make_timestamp_ntz(
        years=_digits(col, 1, 4), months=_digits(col, 6, 2), days=_digits(col, 9, 2),
        hours=_digits(col, 12, 2), mins=_digits(col, 15, 2), secs=_digits(col, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(col.rlike(ISO_TIMESTAMP), ts)


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Calendar fields of a timestamp: date, year, month, hour, ISO week and
    weekday (1 = Sunday ... 7 = Saturday)."""
    col = _col(ts)
    return {
        "date": F.to_date(col),
        "cal_year": F.year(col),
        "month": F.month(col),
        "hour": F.hour(col),
        "week": F.weekofyear(col),
        "day_of_week": F.dayofweek(col),
    }


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, without any
    session time zone (so wall-clock order is kept even across daylight-saving changes)."""
    col = _col(ts)
    days = F.date_diff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    secs = days * 86400 + F.hour(col).cast("long") * 3600 + F.minute(col).cast("long") * 60
    frac = F.extract(F.lit("SECOND"), col).cast("decimal(18,6)")
    return secs * 1000000 + (frac * 1000000).cast("long")
