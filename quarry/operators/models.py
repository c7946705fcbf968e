"""Model fitting and scoring on Spark ML.

Splits are deterministic hashes of key columns, so a rerun (or a restarted
task) puts every row on the same side. Forests are MLlib random-forest
regressors: training is distributed over the executors and the feature table
is persisted once by the caller for all fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOREST_SETTINGS = {"numTrees": 20, "maxDepth": 5, "maxBins": 32}
DEFAULT_SEED = 42


def hash_bucket(cols: Sequence[str | Column], salt: str = "", buckets: int = 100) -> Column:
    """A stable bucket 0..buckets-1 from the hash of the key columns (and a salt)."""
    parts = [F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")


def is_test_row(cols: Sequence[str | Column], test_percent: int = 20, salt: str = "") -> Column:
    """True for about ``test_percent`` % of keys, the same keys on every run."""
    return hash_bucket(cols, salt) < test_percent


def forest_pipeline(label: str, numeric: Sequence[str], categorical: Sequence[str] = (),
                    seed: int = DEFAULT_SEED, skip_invalid: bool = False) -> Pipeline:
    """Index and one-hot encode ``categorical`` (unseen values allowed), assemble them
    with ``numeric`` and fit a random-forest regressor of ``label``."""
    stages = []
    vec_cols = [f"{c}__vec" for c in categorical]
    if categorical:
        # One indexer and one encoder for all categorical columns: a single pass over the data.
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=[f"{c}__idx" for c in categorical],
                                    handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=vec_cols,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=vec_cols + list(numeric), outputCol="features",
                                  handleInvalid="skip" if skip_invalid else "error"))
    stages.append(RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                                        seed=seed, **FOREST_SETTINGS))
    return Pipeline(stages=stages)


def rmse(scored: DataFrame, label: str, prediction: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """Root mean squared error (per ``by`` group) with the row count and mean label."""
    err = F.pow(F.col(label).cast("double") - F.col(prediction), 2)
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"),
                                   F.avg(F.col(label).cast("double")).alias("mean_label"))


def mape(label: str, prediction: str = "prediction") -> Column:
    """Aggregate: mean of 100 |y - p| / |y| over rows with y != 0 (NULL when there are none)."""
    y = F.col(label).cast("double")
    return F.avg(F.when(y != 0, F.lit(100.0) * F.abs(y - F.col(prediction)) / F.abs(y)))
