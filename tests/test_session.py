"""Session helpers and the stream command."""

from __future__ import annotations

import os
import shutil

from quarry.session import ensure_checkpoint_dir, work_dir
from quarry.sources.tables import table_path


def test_checkpoint_folder_comes_from_the_session(spark):
    root = ensure_checkpoint_dir(spark)
    assert root and spark.sparkContext.getCheckpointDir() == root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and "job-" in os.path.basename(a)


def test_stream_command_runs_and_resumes(spark, sf0001, scratch):
    from quarry.__main__ import main
    os.makedirs(f"{scratch}/in")
    shutil.copyfile(table_path(sf0001, "incident_feed"), f"{scratch}/in/part-000.parquet")
    args = ["incident-stream", "--input", f"{scratch}/in", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck"]
    main(args)
    first = spark.read.parquet(f"{scratch}/out/current/current").count()
    hourly = spark.read.parquet(f"{scratch}/out/hourly/result").count()
    main(args)  # nothing new arrived: the same tables
    assert spark.read.parquet(f"{scratch}/out/current/current").count() == first
    assert spark.read.parquet(f"{scratch}/out/hourly/result").count() == hourly
    assert first > 0 and spark.read.parquet(f"{scratch}/out/weekly/result").count() > 0
