"""Merging a version history in any order, and rebuilding past tables. The incidents are made up for the test."""

from __future__ import annotations

import itertools

from quarry import jobs
from quarry.plans.versions import VERSION_SCHEMA, incident_versions, incidents_as_of
from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, RAW_COLUMNS


def version(id_: str, day: int | None, block: str = "001XX N A ST") -> tuple:
    updated = None if day is None else f"03/{day:02}/2019 10:00:00 AM"
    own = {"id": id_, "case_number": "HA000001", "date": "02/01/2019 01:00:00 PM", "block": block, "year": "2019", "updated_on": updated}
    return tuple(own.get(c) for c in RAW_COLUMNS)


def periods(history) -> list[tuple]:
    return sorted((r["id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history.collect())


def test_parts_merge_in_any_order(spark, tmp_path):
    parts = [[version("1", 1), version("1", 9), version("2", 4), version("ID", 3)], [version("1", 5), version("1", 5), version("3", None)],
             [version("1", 1), version("2", 2), version("4", 7)], []]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, INCIDENT_FEED_SCHEMA).write.parquet(f"{tmp_path}/feed{i}")
    spark.read.parquet(f"{tmp_path}/feed1").write.option("header", True).csv(f"{tmp_path}/feed1.csv")
    whole = spark.createDataFrame(sum(parts, []), INCIDENT_FEED_SCHEMA)
    wanted = [(1, 1, 5), (1, 5, 9), (1, 9, None), (2, 2, 4), (2, 4, None), (4, 7, None)]
    assert periods(incident_versions(whole)) == wanted
    for n, order in enumerate(itertools.islice(itertools.permutations(range(4)), 3, 24, 7)):
        at = f"{tmp_path}/history{n}"
        jobs.write_incident_versions(spark, f"{tmp_path}/feed{order[0]}", f"{at}-0")
        for step, i in enumerate(order[1:], 1):
            feed, fmt = (f"{tmp_path}/feed1.csv", "csv") if i == 1 else (f"{tmp_path}/feed{i}", "parquet")
            jobs.merge_incident_versions(spark, f"{at}-{step - 1}", feed, f"{at}-{step}", fmt)
        assert periods(spark.read.schema(VERSION_SCHEMA).parquet(f"{at}-3")) == wanted


def test_past_tables(spark):
    history = incident_versions(spark.createDataFrame(
        [version("1", 1, "old"), version("1", 5, "new"), version("2", 5)], INCIDENT_FEED_SCHEMA))
    at = lambda moment: sorted((r["id"], r["block"]) for r in incidents_as_of(history, moment).collect())
    assert at("2019-03-01 09:59:59") == [] and at("2019-03-01 10:00:00") == [(1, "old")]
    assert at("2019-03-05 10:00:00") == [(1, "new"), (2, "001XX N A ST")]


def test_feed_merges_into_an_empty_current_table(spark, tmp_path):
    spark.createDataFrame([], INCIDENT_FEED_SCHEMA).write.parquet(f"{tmp_path}/empty")
    spark.createDataFrame([version("1", 1)], INCIDENT_FEED_SCHEMA).write.parquet(f"{tmp_path}/feed")
    jobs.ingest_incidents(spark, f"{tmp_path}/empty", f"{tmp_path}/out")
    jobs.merge_incidents(spark, f"{tmp_path}/out/current", f"{tmp_path}/feed", f"{tmp_path}/merged")
    assert [r["id"] for r in spark.read.parquet(f"{tmp_path}/merged").collect()] == [1]
