"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from quarry.plans import incidents, mail, songs
from quarry.plans.snapshots import write_message_snapshot
from quarry.sources.mail import ingest_messages, read_mail_files
from quarry.sources.tables import table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incident_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(incidents.top_blocks_at(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "description" not in scan and "primary_type" not in scan and "case_number" not in scan
    assert "block" in scan and "year" in scan


def test_no_python_in_query_plans(spark, sf001):
    for df in (incidents.weekly_beat_lags_at(spark, sf001), incidents.beat_pair_correlation_at(spark, sf001),
               incidents.monthly_incident_profile_at(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_year_filter_is_a_plain_scan_filter(spark, sf001):
    plan = _plan(songs.songs_in_years_at(spark, sf001))
    assert "Exchange" not in plan


def test_stored_message_scan_prunes_partitions_and_pushes_filters(spark, sf001, scratch):
    path = f"{scratch}/messages"
    write_message_snapshot(ingest_messages(read_mail_files(spark, table_path(sf001, "mail_files"))), path)
    df = mail.scan_message_table(spark, path, user="someone", month="Jan")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_folder" in plan and "Jan" in plan
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,someone)]" in plan


def test_latest_version_is_combined_before_the_shuffle(spark, sf001):
    plan = _plan(incidents.incident_current_at(spark, sf001))
    # a partial aggregate sits below the exchange, so a hot id shrinks before it moves
    assert plan.count("SortAggregate") >= 2 or plan.count("HashAggregate") >= 2


def test_no_cartesian_products_in_incident_plans(spark, sf001):
    for fn in (incidents.beat_pair_correlation_at, incidents.correlated_adjacent_beats_at,
               incidents.district_period_totals_at, incidents.weekly_beat_lags_at, incidents.approx_top_blocks_at):
        plan = _plan(fn(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__


def test_stored_current_table_prunes_years(spark, sf001, scratch):
    from quarry import jobs
    jobs.ingest_incidents(spark, table_path(sf001, "incident_feed"), f"{scratch}/inc")
    current = spark.read.parquet(f"{scratch}/inc/current")
    plan = _plan(incidents.top_blocks(current))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<block:string>" in scan
    live = incidents.top_blocks_at(spark, sf001).collect()
    assert [tuple(r) for r in incidents.top_blocks(current).collect()] == [tuple(r) for r in live]


def test_busiest_user_scan_broadcasts_the_single_user(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = mail.messages_by_user_at(spark, sf001)
        df.collect()
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_bar_profile_scan_reads_only_needed_columns(spark, sf001):
    from quarry.plans import bars
    plan = _plan(bars.bar_monthly_profile_at(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "var12" not in scan and "var78" not in scan and "profit" in scan and "time_stamp" in scan


def test_message_counts_do_not_shuffle_bodies(spark, sf001):
    plan = _plan(mail.messages_per_user_month_at(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]
    assert not any("body" in line for line in exchanges)
