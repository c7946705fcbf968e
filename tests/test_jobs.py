"""The runnable jobs write their tables and give the same tables when rerun."""

from __future__ import annotations

import glob
import os

import pytest

from pyspark.sql import functions as F

from quarry import jobs
from quarry.plans import incidents
from quarry.sources.incidents import incident_rejects
from quarry.sources.tables import table_path
from tests.conftest import normalize


def test_incident_ingest_writes_partitioned_history_and_reruns(spark, sf0001, scratch):
    out = f"{scratch}/incidents"
    jobs.ingest_incidents(spark, table_path(sf0001, "incident_feed"), out)
    first = normalize(spark.read.parquet(f"{out}/history").collect())
    assert any(d.startswith("year=") for d in os.listdir(f"{out}/history"))
    jobs.ingest_incidents(spark, table_path(sf0001, "incident_feed"), out)
    assert normalize(spark.read.parquet(f"{out}/history").collect()) == first
    raw = spark.read.parquet(table_path(sf0001, "incident_feed"))
    assert spark.read.parquet(f"{out}/rejects").count() == incident_rejects(raw).count() > 0
    files = sum(f.endswith(".parquet") for _, _, names in os.walk(f"{out}/current") for f in names)
    years = sum(d.startswith("year=") for d in os.listdir(f"{out}/current"))
    assert files <= years + int(spark.conf.get("spark.sql.shuffle.partitions"))  # not one for each task and year


def test_incident_merge_in_two_batches_equals_one_load(spark, sf0001, scratch):
    feed = spark.read.parquet(table_path(sf0001, "incident_feed"))
    early = F.col("_metadata.row_index") < feed.count() // 2  # of equally recent versions, the first in the feed stays
    feed.where(early).write.parquet(f"{scratch}/a.parquet")
    feed.where(~early).write.parquet(f"{scratch}/b.parquet")
    jobs.ingest_incidents(spark, f"{scratch}/a.parquet", f"{scratch}/one")
    jobs.merge_incidents(spark, f"{scratch}/one/current", f"{scratch}/b.parquet", f"{scratch}/merged")
    jobs.ingest_incidents(spark, table_path(sf0001, "incident_feed"), f"{scratch}/all")
    merged = normalize(spark.read.parquet(f"{scratch}/merged").collect())
    assert merged == normalize(spark.read.parquet(f"{scratch}/all/current").collect())


def test_mail_ingest_partitions_by_month(spark, sf0001, scratch):
    jobs.ingest_mail(spark, table_path(sf0001, "mail_files"), f"{scratch}/mail")
    assert any(d.startswith("month_folder=m-") for d in os.listdir(f"{scratch}/mail/messages"))


def test_text_reports(spark, sf0001, scratch):
    jobs.write_ngram_reports(spark, sf0001, f"{scratch}/ng")
    lines = [l for f in glob.glob(f"{scratch}/ng/volume_stddev/part-*") for l in open(f).read().splitlines()]
    assert len(lines) == 1 and lines[0].startswith("\t")
    means = [l for f in glob.glob(f"{scratch}/ng/pattern_means/part-*") for l in open(f).read().splitlines()]
    assert means and all("\t" in l and l.split("\t")[0].count(",") == 1 for l in means)
    jobs.write_song_reports(spark, sf0001, f"{scratch}/songs")
    for folder in glob.glob(f"{scratch}/songs/artist_buckets/bucket=*"):
        artists = []
        for f in sorted(glob.glob(f"{folder}/part-*")):
            artists += [l.split(",")[0] for l in open(f).read().splitlines()[1:]]
        assert artists == sorted(artists, key=lambda s: s.encode("utf-8"))


def test_backtest_report_has_folds_and_summary(spark, sf0001, scratch):
    jobs.write_backtest_report(spark, table_path(sf0001, "trade_bars"), f"{scratch}/backtest")
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{scratch}/backtest/report/part-*")))
    assert "fold,train_date,test_date,n_train,n_test,mape" in text and "avg_mape,min_mape,max_mape" in text


def test_command_line_ingests_a_csv_export(spark, scratch):
    from quarry.__main__ import main
    # made-up export rows; the second header line and the quoted comma are deliberate
    header = "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Arrest,Domestic,Beat,District,Year,Updated On"
    rows = [
        '11,AB1,01/01/2018 10:00:00 AM,"001XX W ELM ST, REAR",0110,HOMICIDE,FIRST DEGREE,true,false,0111,001,2018,01/02/2018 10:00:00 AM',
        header,
        '12,AB2,,002XX N OAK ST,0820,THEFT,SIMPLE,false,false,,001,2018,01/02/2018 10:00:00 AM',
    ]
    os.makedirs(f"{scratch}/export")
    with open(f"{scratch}/export/feed.csv", "w") as f:
        f.write("\n".join([header, *rows]) + "\n")
    main(["incident-ingest", "--input", f"{scratch}/export", "--output", f"{scratch}/out", "--format", "csv"])
    current = {r["id"]: r for r in spark.read.parquet(f"{scratch}/out/current").collect()}
    assert set(current) == {11, 12} and current[11]["block"] == "001XX W ELM ST, REAR" and current[11]["arrest"]
    reasons = sorted((r["id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/out/rejects").collect())
    assert reasons == [("12", "bad_date"), ("ID", "header")]


def test_weekly_job_saves_model_predictions_and_report(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel
    jobs.write_weekly_predictions(spark, table_path(sf0001, "incident_feed"), f"{scratch}/weekly")
    model = PipelineModel.load(f"{scratch}/weekly/model")
    assert [type(st).__name__ for st in model.stages][-1] == "RandomForestRegressionModel"
    preds = spark.read.parquet(f"{scratch}/weekly/predictions")
    report = spark.read.option("header", "true").csv(f"{scratch}/weekly/report").first()
    assert preds.count() == int(report["n_test"])


def test_command_line_reads_raw_text_and_mail_trees(spark, scratch):
    from quarry.__main__ import main
    os.makedirs(f"{scratch}/ngrams")
    with open(f"{scratch}/ngrams/part.txt", "w") as f:  # made-up count lines
        f.write("nut nutmeg\t1900\t9\t5\nbad line\nmenu\t1900\t9\t2\n")
    main(["ngram-parse", "--input", f"{scratch}/ngrams", "--output", f"{scratch}/ng", "--format", "text"])
    parsed = spark.read.parquet(f"{scratch}/ng/parsed")
    assert parsed.count() == 2 and parsed.select("line_no").distinct().count() == 2
    assert [r["reason"] for r in spark.read.parquet(f"{scratch}/ng/rejects").collect()] == ["arity"]
    os.makedirs(f"{scratch}/maildir/ab-c")
    with open(f"{scratch}/maildir/ab-c/1.", "w") as f:  # made-up message
        f.write("Date: Mon, 7 Jan 2002 10:00:00 -0800\nSubject: x\n\nhello\n")
    main(["mail-ingest", "--input", f"{scratch}/maildir", "--output", f"{scratch}/mail", "--format", "tree"])
    rows = spark.read.parquet(f"{scratch}/mail/messages").collect()
    assert [(r["row_key"], r["month"], r["body"]) for r in rows] == [("ab-c/1.", "Jan", "hello\n")]


def test_mail_scan_job(spark, sf0001, scratch):
    from quarry.__main__ import main
    jobs.ingest_mail(spark, table_path(sf0001, "mail_files"), f"{scratch}/mail")
    stored = spark.read.parquet(f"{scratch}/mail/messages")
    user = stored.groupBy("user").count().orderBy("count", ascending=False).first()["user"]
    main(["mail-scan", "--input", f"{scratch}/mail/messages", "--output", f"{scratch}/scan", "--user", user])
    got = spark.read.parquet(f"{scratch}/scan")
    assert got.count() == stored.where(stored.user == user).count() and got.columns == ["row_key", "user", "month", "body"]


def test_single_table_jobs_never_replace_an_existing_location(spark, sf0001, scratch):
    import pytest
    jobs.ingest_mail(spark, table_path(sf0001, "mail_files"), f"{scratch}/mail")
    os.makedirs(f"{scratch}/taken")
    with open(f"{scratch}/taken/keep.txt", "w") as f:
        f.write("not ours")
    with pytest.raises(Exception):
        jobs.scan_mail(spark, f"{scratch}/mail/messages", f"{scratch}/taken", month="Jan")
    assert open(f"{scratch}/taken/keep.txt").read() == "not ours"


def test_incident_reports(spark, sf0001, scratch):
    jobs.write_incident_reports(spark, sf0001, f"{scratch}/reports")
    top = spark.read.option("header", "true").csv(f"{scratch}/reports/top_blocks")
    assert top.columns == ["block", "n"] and 0 < top.count() <= 10
    months = [r["month"] for r in spark.read.option("header", "true").csv(f"{scratch}/reports/monthly_incident_profile").collect()]
    assert months == sorted(months) and len(os.listdir(f"{scratch}/reports")) == 8


def test_text_sink_round_trip(spark, sf001, scratch):
    from quarry.plans import songs
    from quarry.sources.text import read_positional
    jobs.write_song_reports(spark, sf001, f"{scratch}/songs")
    back = read_positional(spark, f"{scratch}/songs/songs_in_years",
                           {"line_no": 0, "title": 1, "artist": 2, "duration": 3, "year": 4})
    expected = songs.songs_in_years_at(spark, sf001)
    got = sorted((int(r["line_no"]), r["title"], r["artist"], float(r["duration"]) if r["duration"] else None, r["year"])
                 for r in back.collect())
    want = sorted((r["line_no"], r["title"], r["artist"], r["duration"], r["year"]) for r in expected.collect())
    assert got == want and len(got) > 0


def test_table_sinks_round_trip(spark, sf001, scratch):
    from quarry.sources.bars import type_bars, read_trade_bars
    jobs.ingest_bars(spark, table_path(sf001, "trade_bars"), f"{scratch}/bars")
    stored = spark.read.parquet(f"{scratch}/bars/bars")
    live = type_bars(read_trade_bars(spark, table_path(sf001, "trade_bars")))
    assert normalize(stored.select(*live.columns).collect()) == normalize(live.collect())
