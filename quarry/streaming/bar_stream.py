"""Streaming block summaries of trade bars.

The state store keeps, per (trade, block), the set of its bars as (bar number,
profit); copies of a bar are identical, so a repeated bar adds nothing to the
set. A block holds at most ten bars, so the state per key is bounded. Each
micro-batch recomputes the summaries of the blocks it touched from their bar
sets and appends them to a change table; the result is each block's latest
change, for blocks whose closing bar has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.bars import BLOCK_SIZE, block_of, block_summaries
from quarry.sources.bars import TRADE_BARS_SCHEMA, _typed
from quarry.sources.sinks import write_table
from quarry.sources.tables import table_path
from quarry.streaming.core import ChangeLog, run_to_end, stream_files, stream_locations

SUMMARY_COLUMNS = ["trade_id", "block", "lag1", "lag2", "lag3", "mean_profit", "std_profit", "min_profit",
                   "max_profit"]


def _summaries_of_sets(blocks: DataFrame) -> DataFrame:
    """Summaries of blocks given as (trade_id, block, bars: array of (bar_num, profit))."""
    rows = blocks.select("trade_id", F.explode("bars").alias("b")).select(
        "trade_id", F.col("b.bar_num").alias("bar_num"), F.col("b.profit").alias("profit"))
    return block_summaries(rows, BLOCK_SIZE)


def run_bar_summary_stream(spark: SparkSession, source: str, output: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the bars at ``source`` into block summaries; the result is written to
    ``<output>/summaries`` and returned."""
    output, checkpoint = stream_locations(spark, "bar-summaries", output, checkpoint)
    raw = stream_files(spark, source, TRADE_BARS_SCHEMA, files_per_batch)
    bars = _typed(raw).where(F.col("_reason").isNull())
    state = (bars.groupBy("trade_id", block_of("bar_num", BLOCK_SIZE).alias("block"))
             .agg(F.collect_set(F.struct("bar_num", "profit")).alias("bars")))
    probe = _summaries_of_sets(spark.createDataFrame([], "trade_id long, block int, bars array<struct<bar_num:int,profit:int>>"))
    changes = ChangeLog(spark, f"{output}/changes", probe.schema)

    def process(batch: DataFrame, epoch: int) -> None:
        changes.write(_summaries_of_sets(batch), epoch)

    run_to_end(state, process, checkpoint)
    log = changes.read()
    latest = Window.partitionBy("trade_id", "block").orderBy(F.col("batch").desc())
    result = log.withColumn("_k", F.row_number().over(latest)).where("_k = 1").select(*SUMMARY_COLUMNS)
    write_table(result, f"{output}/summaries")
    return spark.read.parquet(f"{output}/summaries")


def bar_stream_block_summaries_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_bar_summary_stream(spark, table_path(data_dir, "trade_bars"))
