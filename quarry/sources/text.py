"""Generic text sources: line files, positional delimited text and header CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.text import trim_control


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (line_no, line): ``line_no`` is unique and increases with
    the position in the input, without gathering the lines in one task."""
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("line_no"), "line")


def read_positional(spark: SparkSession, path: str, fields: Mapping[str, int], sep: str = ",") -> DataFrame:
    """Headerless delimited text: split at every ``sep`` (quotes are not interpreted),
    pick fields by position and trim characters with code 32 or below; a line too
    short for a field gives NULL there."""
    lines = read_lines(spark, path)
    parts = F.split(F.col("line"), sep, -1)
    return lines.select(F.size(parts).alias("fields"),
                        *[trim_control(F.get(parts, i)).alias(n) for n, i in fields.items()])


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False) -> DataFrame:
    """Header CSV with every column read as text (no inference), quoted fields kept whole.
    ``multiline`` allows line breaks inside quotes at the cost of one task per file."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", str(multiline).lower()).csv(path))


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str], header: Sequence[str],
                    multiline: bool = False) -> DataFrame:
    """As ``read_csv``, also dropping rows that repeat the header line anywhere in the file."""
    df = read_csv(spark, path, columns, multiline)
    same = F.lit(True)
    for c, h in zip(columns, header):
        same = same & F.col(c).eqNullSafe(F.lit(h))
    return df.where(~same)
