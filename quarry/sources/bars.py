"""Five-minute trade bars: typing, validation and de-duplication.

Every column after ``time_stamp`` is integer text; a fractional part is
truncated toward zero and anything else is NULL. Rows without a trade id or
bar number, or with a bar number below 1, are quarantined. Repeated deliveries
of a bar collapse to one row per (trade_id, bar_num).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.text import lenient_int
from quarry.functions.time import parse_iso_timestamp
from quarry.operators.latest import first_by_key
from quarry.sources.tables import read_raw

# One measure per pair i < j of the eight series 1..8: var12, var13, ..., var78.
VAR_COLUMNS = [f"var{i}{j}" for i in range(1, 9) for j in range(i + 1, 9)]
RAW_BAR_COLUMNS = ["time_stamp", "trade_id", "bar_num", "profit", *VAR_COLUMNS]
TRADE_BARS_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_BAR_COLUMNS])
BAR_COLUMNS = ["time_stamp", "trade_id", "bar_num", "profit", *VAR_COLUMNS, "year", "month"]


def read_trade_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, TRADE_BARS_SCHEMA, fmt)


def _typed(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    ts = parse_iso_timestamp("time_stamp")
    reason = (F.when(F.col("trade_id").isNull(), F.lit("no_trade_id"))
              .when(F.col("bar_num").isNull(), F.lit("no_bar_num"))
              .when(F.col("bar_num") < 1, F.lit("bad_bar_num")))
    typed = bars.select(
        ts.alias("time_stamp"),
        lenient_int("trade_id", "bigint").alias("trade_id"),
        lenient_int("bar_num").alias("bar_num"),
        lenient_int("profit").alias("profit"),
        *[lenient_int(v).alias(v) for v in VAR_COLUMNS],
        F.col("trade_id").alias("_raw_trade_id"), F.col("bar_num").alias("_raw_bar_num"), *extra)
    return typed.withColumns({"year": F.year("time_stamp"), "month": F.month("time_stamp"),
                              "_reason": reason})


def type_bars(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed, valid bars, one row per (trade_id, bar_num).

    Copies of a bar are identical, so any one may stand for them; the smallest
    value tuple is taken to keep the choice fixed. ``columns`` limits the carried
    columns to what a query needs, so the scan reads only those.
    """
    ok = _typed(bars).where(F.col("_reason").isNull())
    wanted = [c for c in BAR_COLUMNS if columns is None or c in columns or c in ("trade_id", "bar_num")]
    values = [c for c in wanted if c not in ("trade_id", "bar_num")]
    out = first_by_key(ok, ["trade_id", "bar_num"], [F.col(c) for c in values], values)
    return out.select(*wanted)


def bar_rejects(bars: DataFrame) -> DataFrame:
    """Rows that cannot be keyed, with the raw trade id and bar number and the reason."""
    return (_typed(bars).where(F.col("_reason").isNotNull())
            .select(F.col("_raw_trade_id").alias("trade_id"), F.col("_raw_bar_num").alias("bar_num"),
                    F.col("_reason").alias("reason")))


def _int_sql(c: str, t: str = "INTEGER") -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^[+-]?[0-9]+') AS {t}) END")


_TS_SQL = ("CASE WHEN regexp_full_match(time_stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
           "THEN try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') END")

_TYPED_BARS_SQL = f"""
SELECT ts AS time_stamp, trade_id, bar_num, profit, {", ".join(VAR_COLUMNS)},
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month FROM (
  SELECT {_TS_SQL} AS ts, {_int_sql("trade_id", "BIGINT")} AS trade_id, {_int_sql("bar_num")} AS bar_num,
         {_int_sql("profit")} AS profit, {", ".join(_int_sql(v) + " AS " + v for v in VAR_COLUMNS)}
  FROM trade_bars)
WHERE trade_id IS NOT NULL AND bar_num IS NOT NULL AND bar_num >= 1
"""

_VALUE_ORDER = [c for c in BAR_COLUMNS if c not in ("trade_id", "bar_num")]

TYPED_BARS_SQL = f"""
SELECT {", ".join(BAR_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id, bar_num
                               ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _VALUE_ORDER)}) AS rn
  FROM ({_TYPED_BARS_SQL})) WHERE rn = 1
"""

BAR_REJECTS_SQL = f"""
SELECT trade_id, bar_num, reason FROM (
  SELECT trade_id, bar_num,
         CASE WHEN t IS NULL THEN 'no_trade_id' WHEN b IS NULL THEN 'no_bar_num' WHEN b < 1 THEN 'bad_bar_num' END AS reason
  FROM (SELECT trade_id, bar_num, {_int_sql("trade_id", "BIGINT")} AS t, {_int_sql("bar_num")} AS b FROM trade_bars))
WHERE reason IS NOT NULL
"""
