"""Building blocks of the streaming jobs.

A stream keeps one running row per key in Structured Streaming's state store: a
streaming ``groupBy(key).agg(...)`` in update mode. Each micro-batch emits only
the keys it touched; ``foreachBatch`` appends them to a change table under
``batch=<id>``, overwriting that folder if the batch is replayed after a restart,
so nothing is lost or written twice. The current table is the change table
folded with the same associative merge (the aggregate only ever moves one way,
so the last change of a key is also the merge of all its changes). Work per
batch grows with the batch, not with the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.session import work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class ChangeLog:
    """Append-only table of per-batch changes, one folder per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch: int) -> None:
        """Write one batch's changes; a replayed batch replaces its own folder."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self) -> DataFrame:
        """Every change with its ``batch`` id; empty when nothing was written yet."""
        fs, hpath = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(None).cast("int"))
        return self.spark.read.parquet(self.path)


def stream_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file of a folder) with an
    explicit schema, adding each row's place in the input (``_file``, ``_row``)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hpath = _fs(spark, path)
    if fs.isFile(hpath):
        # A streaming source watches a folder: watch the file's folder for that name.
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    df = reader.parquet(path)
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def start_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "update",
                 keep_running: bool = False) -> StreamingQuery:
    """Start a streaming query, which takes up new input until it is stopped, or ends with what is available now.

    ``checkpoint`` holds the consumed offsets and the state store; starting again
    with the same folder resumes after the last committed batch.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer if keep_running else writer.trigger(availableNow=True)).start()


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Run a streaming query over everything available now, then stop."""
    query = start_stream(stream, process, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; a fresh run folder under the checkpoint root when not given."""
    if output and checkpoint:
        return output, checkpoint
    base = work_dir(spark, name)
    return output or f"{base}/tables", checkpoint or f"{base}/offsets"
