"""Trade-bar queries: block summaries, the previous-block feature table,
walk-forward folds, the profit backtest and per-period profiles.

A trade's bars form blocks of ten (bars 1-10 are block 0). Each bar after the
first block is described by its own measures plus a summary of the trade's
previous block, so no feature looks at the bar's own block.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.operators.aggregates import metric_summary
from quarry.operators.relational import drop_incomplete, sequence_blocks
from quarry.operators.windows import join_previous_block
from quarry.operators.models import DEFAULT_SEED, forest_pipeline, is_test_row, mape
from quarry.sources.bars import (
    BAR_COLUMNS,
    BAR_REJECTS_SQL,
    TYPED_BARS_SQL,
    VAR_COLUMNS,
    bar_rejects,
    read_trade_bars,
    type_bars,
)
from quarry.sources.tables import table_path

BLOCK_SIZE = 10
SUMMARY_COLUMNS = ["lag1", "lag2", "lag3", "mean_profit", "std_profit", "min_profit", "max_profit"]
FEATURE_COLUMNS = ["trade_id", "bar_num", "year", "month", "profit", *VAR_COLUMNS, *SUMMARY_COLUMNS]
MODEL_INPUTS = ["bar_num", *VAR_COLUMNS, *SUMMARY_COLUMNS]

FIRST_FOLD_YEAR = 2008
FOLDS = 15
TRAIN_MONTHS = 6


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trade_bars(spark, table_path(data_dir, "trade_bars"))


def bar_ingest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_bars(_bars(spark, data_dir))


def bar_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_rejects(_bars(spark, data_dir))


BAR_INGEST_SQL = TYPED_BARS_SQL
BAR_REJECTS_SQL = BAR_REJECTS_SQL


def block_of(bar_num: str = "bar_num", size: int = BLOCK_SIZE) -> F.Column:
    """Block index of a bar number: (bar_num - 1) div size."""
    return F.floor((F.col(bar_num) - 1) / size).cast("int")


def block_summaries(typed: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Per (trade_id, block) whose closing bar exists: profits of the three bars before
    the closing bar and mean, sample deviation, minimum and maximum profit of the block.

    Grouping is by (trade_id, block), so a group holds at most ``size`` bars however
    long the trade; the few bars are sorted inside the group to read the lags.
    """
    b = typed.select("trade_id", "bar_num", "profit", block_of("bar_num", size).alias("block"))
    g = b.groupBy("trade_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("bar_num", "profit")), asc=False).alias("_bars"),
        F.max("bar_num").alias("_last"),
        F.avg("profit").alias("mean_profit"),
        F.stddev_samp("profit").alias("std_profit"),
        F.min("profit").alias("min_profit"),
        F.max("profit").alias("max_profit"))
    closed = g.where(F.col("_last") == F.col("block") * size + size)
    lags = [F.get(F.col("_bars"), k)["profit"].alias(f"lag{k}") for k in (1, 2, 3)]
    return closed.select("trade_id", "block", *lags, "mean_profit", "std_profit", "min_profit", "max_profit")


def bar_block_summaries(bars: DataFrame) -> DataFrame:
    return block_summaries(type_bars(bars, ["profit"]))


def bar_block_summaries_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_block_summaries(_bars(spark, data_dir))


_BLOCK_CTES = """
b AS (SELECT trade_id, bar_num, profit, CAST((bar_num - 1) // 10 AS INTEGER) AS block FROM bars),
g AS (SELECT trade_id, block, list(profit ORDER BY bar_num DESC) AS ps, max(bar_num) AS last,
             avg(profit) AS mean_profit, stddev_samp(profit) AS std_profit,
             min(profit) AS min_profit, max(profit) AS max_profit
      FROM b GROUP BY trade_id, block)"""

_BLOCK_SELECT = """
SELECT trade_id, block, ps[2] AS lag1, ps[3] AS lag2, ps[4] AS lag3,
       mean_profit, std_profit, min_profit, max_profit
FROM g WHERE last = block * 10 + 10"""

BAR_BLOCK_SUMMARIES_SQL = f"WITH bars AS ({TYPED_BARS_SQL}),{_BLOCK_CTES}\n{_BLOCK_SELECT}"


def block_features(typed: DataFrame, size: int = BLOCK_SIZE) -> DataFrame:
    """Bars after the first block joined to their trade's previous-block summary;
    rows with a NULL in any output column are dropped."""
    later = sequence_blocks(typed.where(F.col("bar_num") > size), "bar_num", size)
    joined = join_previous_block(later, block_summaries(typed, size), "trade_id", "block")
    return drop_incomplete(joined.select(*FEATURE_COLUMNS))


def bar_block_features(bars: DataFrame) -> DataFrame:
    return block_features(type_bars(bars))


def bar_block_features_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_block_features(_bars(spark, data_dir))


BAR_BLOCK_FEATURES_SQL = f"""
WITH bars AS ({TYPED_BARS_SQL}),{_BLOCK_CTES},
s AS ({_BLOCK_SELECT})
SELECT {", ".join(("b." if c in BAR_COLUMNS else "s.") + c for c in FEATURE_COLUMNS)}
FROM bars b JOIN s ON b.trade_id = s.trade_id AND s.block = CAST((b.bar_num - 1) // 10 AS INTEGER) - 1
WHERE b.bar_num > 10 AND {" AND ".join(("b." if c in BAR_COLUMNS else "s.") + c + " IS NOT NULL" for c in FEATURE_COLUMNS)}
"""


# --- walk-forward folds ----------------------------------------------------------------

def fold_calendar(spark: SparkSession, first_year: int = FIRST_FOLD_YEAR, folds: int = FOLDS,
                  train_months: int = TRAIN_MONTHS) -> DataFrame:
    """(fold, role, year, month, train_date, test_date) for sliding windows: fold k trains
    on ``train_months`` months starting ``train_months`` * (k - 1) months after January
    of ``first_year`` and tests on the month after them. Its size is folds x (train_months + 1)."""
    k = F.col("id") + 1
    start = F.lit(first_year * 12) + (k - 1) * train_months
    test = start + train_months
    end = test - 1

    def ym(idx: F.Column) -> tuple[F.Column, F.Column]:
        return F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int")

    sy, sm = ym(start)
    ey, em = ym(end)
    ty, tm = ym(test)
    train_label = F.when(sy == ey, F.format_string("%d-%d to %d", sy, sm, em)) \
        .otherwise(F.format_string("%d-%d to %d-%d", sy, sm, ey, em))
    test_label = F.format_string("%d-%d", ty, tm)
    base = spark.range(folds).select(k.cast("int").alias("fold"), start.alias("_start"),
                                     train_label.alias("train_date"), test_label.alias("test_date"))
    offs = F.explode(F.sequence(F.lit(0), F.lit(train_months)))
    cal = base.select("fold", "train_date", "test_date", "_start", offs.alias("_off"))
    idx = F.col("_start") + F.col("_off")
    y, m = ym(idx)
    role = F.when(F.col("_off") == train_months, F.lit("test")).otherwise(F.lit("train"))
    return cal.select("fold", role.alias("role"), y.alias("year"), m.alias("month"), "train_date", "test_date")


def assign_folds(features: DataFrame, calendar: DataFrame) -> DataFrame:
    """(trade_id, bar_num, fold, role, train_date, test_date) for every fold whose months hold the row.
    The calendar is bounded by its parameters, so it is broadcast."""
    return (features.select("trade_id", "bar_num", "year", "month")
            .join(F.broadcast(calendar), ["year", "month"])
            .select("trade_id", "bar_num", "fold", "role", "train_date", "test_date"))


def walk_forward_folds(bars: DataFrame) -> DataFrame:
    spark = bars.sparkSession
    return assign_folds(bar_block_features(bars), fold_calendar(spark))


def walk_forward_folds_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return walk_forward_folds(_bars(spark, data_dir))


def _fold_calendar_sql() -> str:
    rows = []
    for k in range(1, FOLDS + 1):
        start = FIRST_FOLD_YEAR * 12 + (k - 1) * TRAIN_MONTHS
        sy, sm = divmod(start, 12)
        ey, em = divmod(start + TRAIN_MONTHS - 1, 12)
        ty, tm = divmod(start + TRAIN_MONTHS, 12)
        train = f"{sy}-{sm + 1} to {em + 1}" if sy == ey else f"{sy}-{sm + 1} to {ey}-{em + 1}"
        test = f"{ty}-{tm + 1}"
        for off in range(TRAIN_MONTHS + 1):
            y, m = divmod(start + off, 12)
            role = "test" if off == TRAIN_MONTHS else "train"
            rows.append(f"({k}, '{role}', {y}, {m + 1}, '{train}', '{test}')")
    return "(VALUES " + ", ".join(rows) + ") AS cal(fold, role, year, month, train_date, test_date)"


WALK_FORWARD_FOLDS_SQL = f"""
WITH f AS ({BAR_BLOCK_FEATURES_SQL})
SELECT f.trade_id, f.bar_num, CAST(cal.fold AS INTEGER) AS fold, cal.role, cal.train_date, cal.test_date
FROM f JOIN {_fold_calendar_sql()} ON f.year = cal.year AND f.month = cal.month
"""


# --- backtest ----------------------------------------------------------------------------

BACKTEST_SCHEMA = StructType([
    StructField("fold", IntegerType()), StructField("train_date", StringType()),
    StructField("test_date", StringType()), StructField("n_train", LongType()),
    StructField("n_test", LongType()), StructField("mape", DoubleType())])


def backtest(features: DataFrame, calendar: DataFrame, seed: int = DEFAULT_SEED,
             parallelism: int = 8) -> DataFrame:
    """Refit a seeded forest per fold on its train months and score its test month.

    ``features`` should be persisted by the caller. Row counts of every fold and role
    come from one aggregate over the broadcast calendar; fold membership for fitting
    is a filter on (year, month), so no join is needed per fold. Fits run concurrently
    as separate Spark jobs. Returns one row per fold with row counts and the MAPE
    (NULL when the fold has no train rows or no test rows with non-zero profit).
    """
    spark = features.sparkSession
    cal = calendar.collect()  # folds x months rows, bounded by the parameters
    folds: dict[int, dict] = {}
    for r in cal:
        f = folds.setdefault(r["fold"], {"train": [], "test": [], "train_date": r["train_date"],
                                         "test_date": r["test_date"]})
        f[r["role"]].append((r["year"], r["month"]))
    counts = {(r["fold"], r["role"]): r["n"] for r in
              features.select("year", "month").join(F.broadcast(calendar), ["year", "month"])
              .groupBy("fold", "role").agg(F.count(F.lit(1)).alias("n")).collect()}

    def months_filter(months: list[tuple[int, int]]) -> F.Column:
        cond = F.lit(False)
        for y, m in months:
            cond = cond | ((F.col("year") == y) & (F.col("month") == m))
        return cond

    labelled = features.withColumn("label", F.col("profit").cast("double"))
    pipeline = forest_pipeline("label", MODEL_INPUTS, seed=seed)

    def run(fold: int) -> tuple:
        spec = folds[fold]
        n_train, n_test = counts.get((fold, "train"), 0), counts.get((fold, "test"), 0)
        score = None
        if n_train > 0 and n_test > 0:
            model = pipeline.fit(labelled.where(months_filter(spec["train"])))
            score = model.transform(labelled.where(months_filter(spec["test"]))).agg(mape("label")).first()[0]
        return (fold, spec["train_date"], spec["test_date"], n_train, n_test, score)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, sorted(folds)))
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


def profit_backtest(bars: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Walk-forward backtest: one row per fold (fold, labels, n_train, n_test, mape)."""
    spark = bars.sparkSession
    features = bar_block_features(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = backtest(features, fold_calendar(spark), seed)
    finally:
        features.unpersist()
    return result


def profit_backtest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_backtest(_bars(spark, data_dir))


def backtest_summary(folds: DataFrame) -> DataFrame:
    """Unweighted mean, minimum and maximum of the fold MAPEs."""
    return metric_summary(folds, "mape")


def profit_backtest_summary(bars: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return backtest_summary(profit_backtest(bars, seed))


def profit_backtest_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_backtest_summary(_bars(spark, data_dir))


def profit_forecast_holdout(bars: DataFrame, seed: int = DEFAULT_SEED, test_percent: int = 20) -> DataFrame:
    """Forest scored on held-out trades (about ``test_percent`` % of trades, all their rows):
    n_train, n_test, rmse, baseline_rmse (predicting the mean training profit) and mape."""
    spark = bars.sparkSession
    features = (bar_block_features(bars).withColumn("label", F.col("profit").cast("double"))
                .withColumn("_test", is_test_row(["trade_id"], test_percent, "trades"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train = features.where(~F.col("_test"))
        test = features.where(F.col("_test"))
        n_train, n_test = train.count(), test.count()
        row = (None, None, None)
        if n_train:
            mean_label = train.agg(F.avg("label")).first()[0]
            model = forest_pipeline("label", MODEL_INPUTS, seed=seed).fit(train)
            scored = model.transform(test)
            err = F.pow(F.col("label") - F.col("prediction"), 2)
            base = F.pow(F.col("label") - F.lit(mean_label), 2)
            row = scored.agg(F.sqrt(F.avg(err)), F.sqrt(F.avg(base)), mape("label")).first()
    finally:
        features.unpersist()
    schema = StructType([StructField("n_train", LongType()), StructField("n_test", LongType()),
                         StructField("rmse", DoubleType()), StructField("baseline_rmse", DoubleType()),
                         StructField("mape", DoubleType())])
    return spark.createDataFrame([(n_train, n_test, row[0], row[1], row[2])], schema)


def profit_forecast_holdout_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_forecast_holdout(_bars(spark, data_dir))


# --- profiles ----------------------------------------------------------------------------

def approx_profit_quantiles_by_year(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: bar count and approximate 10th, 50th and 90th profit percentiles."""
    typed = type_bars(bars, ["profit", "year"]).where(F.col("profit").isNotNull() & F.col("year").isNotNull())
    q = F.percentile_approx("profit", [0.1, 0.5, 0.9], accuracy)
    return (typed.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("year", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p10", "p50", "p90"))]))


def approx_profit_quantiles_by_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_profit_quantiles_by_year(_bars(spark, data_dir))


def bar_monthly_profile(bars: DataFrame) -> DataFrame:
    """Per (year, month): bars, distinct trades, mean profit and zero-profit bars."""
    typed = type_bars(bars, ["year", "month", "profit"]).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return typed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("bars"), F.countDistinct("trade_id").alias("trades"),
        F.avg("profit").alias("avg_profit"), F.count_if(F.col("profit") == 0).alias("zero_profit"))


def bar_monthly_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_monthly_profile(_bars(spark, data_dir))


BAR_MONTHLY_PROFILE_SQL = f"""
SELECT year, month, count(*) AS bars, count(DISTINCT trade_id) AS trades, avg(profit) AS avg_profit,
       count_if(profit = 0) AS zero_profit
FROM ({TYPED_BARS_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""
