"""Weekly beat forecasts: a random forest predicts a beat's weekly count from the
beat, the week, the year and the previous two observed weeks' measures.

The feature table is ``weekly_beat_lags`` of the current incidents. Rows are split by a hash of
(beat, year, week), so the split is fixed across runs; about 20 % go to test.
The feature table is persisted once and released after fitting and scoring.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.operators.models import DEFAULT_SEED, forest_pipeline, is_test_row, rmse
from quarry.plans.incidents import PANEL_COLUMNS, current_at, weekly_beat_lags
from quarry.session import ensure_checkpoint_dir

LAG_COLUMNS = ["lag1_n", "lag2_n", "lag1_arrests", "lag2_arrests", "lag1_violent", "lag2_violent",
               "lag1_domestic", "lag2_domestic"]
CATEGORICAL = ["beat", "week_key"]
NUMERIC = ["year", *LAG_COLUMNS]
TEST_PERCENT = 20

REPORT_SCHEMA = StructType([StructField("n_train", LongType()), StructField("n_test", LongType()),
                            StructField("rmse", DoubleType()), StructField("baseline_rmse", DoubleType())])


def _model_table(lags: DataFrame, label: str, salt: str) -> DataFrame:
    return (lags.withColumn("label", F.col(label).cast("double"))
            .withColumn("week_key", F.col("week").cast("string"))
            .withColumn("_test", is_test_row(["beat", "year", "week"], TEST_PERCENT, salt)))


class WeeklyForecast:
    """A fitted weekly forecast: the persisted model table, the model and its test scores.

    Use as a context manager so the persisted table is released.
    """

    def __init__(self, lags: DataFrame, label: str = "n", salt: str = "weekly", seed: int = DEFAULT_SEED):
        self.label = label
        self.table = _model_table(lags, label, salt).persist(StorageLevel.MEMORY_AND_DISK)
        self.train = self.table.where(~F.col("_test"))
        self.test = self.table.where(F.col("_test"))
        self.model: PipelineModel | None = None
        if self.train.limit(1).count():
            self.model = forest_pipeline("label", NUMERIC, CATEGORICAL, seed=seed).fit(self.train)
            self.scored = self.model.transform(self.test)
        else:  # nothing to learn from: every score is NULL
            self.scored = self.test.withColumn("prediction", F.lit(None).cast("double"))

    def __enter__(self) -> "WeeklyForecast":
        return self

    def __exit__(self, *exc) -> None:
        self.table.unpersist()

    def report(self) -> DataFrame:
        """One row: n_train, n_test, rmse on test rows, and the rmse of predicting the
        mean training label."""
        spark = self.table.sparkSession
        stats = self.table.groupBy("_test").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m"))
        by_side = {r["_test"]: (r["n"], r["m"]) for r in stats.collect()}
        n_train, mean_train = by_side.get(False, (0, None))
        n_test = by_side.get(True, (0, None))[0]
        err = F.pow(F.col("label") - F.col("prediction"), 2)
        base = F.pow(F.col("label") - F.lit(mean_train), 2)
        row = self.scored.agg(F.sqrt(F.avg(err)), F.sqrt(F.avg(base))).first()
        return spark.createDataFrame([(n_train, n_test, row[0], row[1])], REPORT_SCHEMA)

    def errors_by_beat(self) -> DataFrame:
        """Per beat with test rows: n_test, rmse and mean label on its test rows."""
        return rmse(self.scored, "label", by=["beat"]).withColumnRenamed("n", "n_test")

    def predictions(self) -> DataFrame:
        """One row per test row: key, label and prediction."""
        return self.scored.select("year", "week", "beat", F.col(self.label).alias("label"), "prediction")


def _materialize(df: DataFrame) -> DataFrame:
    """Write a result to the session's checkpoint folder, so it no longer depends on
    the persisted inputs that are about to be released."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def weekly_incident_forecast(current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score report of the weekly incident-count forecast."""
    with WeeklyForecast(weekly_beat_lags(current), "n", "weekly", seed) as fc:
        return fc.report()


def weekly_violent_forecast(current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score report of the weekly violent-incident forecast (its own split)."""
    with WeeklyForecast(weekly_beat_lags(current), "violent", "weekly-violent", seed) as fc:
        return fc.report()


def weekly_forecast_error_by_beat(current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-beat test error of the weekly incident forecast."""
    with WeeklyForecast(weekly_beat_lags(current), "n", "weekly", seed) as fc:
        return _materialize(fc.errors_by_beat())


def weekly_incident_predictions(current: DataFrame, seed: int = DEFAULT_SEED, model_path: str | None = None) -> DataFrame:
    """Predictions for every held-out beat week; with ``model_path`` the fitted model is saved there."""
    with WeeklyForecast(weekly_beat_lags(current), "n", "weekly", seed) as fc:
        if model_path and fc.model is not None:
            fc.model.write().overwrite().save(model_path)
        return _materialize(fc.predictions())


def weekly_incident_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_incident_forecast(current_at(spark, data_dir, PANEL_COLUMNS))


def weekly_violent_forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_violent_forecast(current_at(spark, data_dir, PANEL_COLUMNS))


def weekly_forecast_error_by_beat_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_forecast_error_by_beat(current_at(spark, data_dir, PANEL_COLUMNS))


def weekly_incident_predictions_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_incident_predictions(current_at(spark, data_dir, PANEL_COLUMNS))
