"""Locating and reading raw tables.

Raw tables are read with an explicit schema, never inferred, so a malformed
file cannot change column types. Parquet is the default; a header CSV export
can be read with the same schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
             multiline: bool = False) -> DataFrame:
    """Read a raw table with ``schema``. ``fmt`` is 'parquet' or 'csv' (header row, quoted
    fields may hold commas). ``multiline`` allows line breaks inside quoted fields; it
    makes every CSV file a single task, so it is off unless the export needs it."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", "true").option("quote", '"').option("escape", '"')
                .option("multiLine", str(multiline).lower()).option("mode", "PERMISSIVE").csv(path))
    return reader.format(fmt).load(path)
