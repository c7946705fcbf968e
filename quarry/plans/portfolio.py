"""Daily result of all trades taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.bars import TYPED_BARS_SQL, read_trade_bars, type_bars
from quarry.sources.tables import table_path


def daily_equity(bars: DataFrame) -> DataFrame:
    """(day, trades, result, equity, drawdown) from typed bars, whose profit runs through a trade.

    A trade's result on a day is its profit at the day's last bar less that of its last day with bars. ``equity`` is the sum of results so
    far; ``drawdown`` is how far it lies below its highest value, or below 0. Only the running sums are worked on in
    one task, over one row a day."""
    known = bars.where("time_stamp is not null and profit is not null")
    closes = known.groupBy("trade_id", F.to_date("time_stamp").alias("day")).agg(F.max_by("profit", "bar_num").cast("bigint").alias("close"))
    before = F.lag("close", 1, 0).over(Window.partitionBy("trade_id").orderBy("day"))
    days = closes.withColumn("result", F.col("close") - before).groupBy("day").agg(F.count("*").alias("trades"), F.sum("result").alias("result"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = days.withColumn("equity", F.sum("result").over(so_far))
    return run.withColumn("drawdown", F.greatest(F.lit(0), F.max("equity").over(so_far)) - F.col("equity"))


def portfolio_daily_equity_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_equity(type_bars(read_trade_bars(spark, table_path(data_dir, "trade_bars")), ["time_stamp", "profit"]))


PORTFOLIO_DAILY_EQUITY_SQL = f"""
WITH closes AS (SELECT trade_id, CAST(time_stamp AS DATE) AS day, arg_max(profit, bar_num) AS close
                FROM ({TYPED_BARS_SQL}) WHERE time_stamp IS NOT NULL AND profit IS NOT NULL GROUP BY ALL),
days AS (SELECT day, count(*) AS trades, CAST(sum(result) AS BIGINT) AS result FROM (
           SELECT day, close - lag(close, 1, 0) OVER (PARTITION BY trade_id ORDER BY day) AS result FROM closes) GROUP BY day),
run AS (SELECT *, CAST(sum(result) OVER (ORDER BY day) AS BIGINT) AS equity FROM days)
SELECT *, greatest(0, max(equity) OVER (ORDER BY day)) - equity AS drawdown FROM run
"""
