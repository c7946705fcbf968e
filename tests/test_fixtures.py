"""Hand-checked cases. All rows are invented for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import incidents, ngrams, songs
from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, current_incidents, incident_history, incident_rejects
from quarry.sources.ngrams import NGRAM_LINES_SCHEMA, ngram_rejects, parse_ngrams
from quarry.sources.songs import SONG_LINES_SCHEMA


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def ngram_lines(spark):
    lines = ["menu\t1900\t9\t2", "nut nutmeg\t1900\t9\t5", "nunu\t1900\t9\t4", "chinu\t1901\t9\t6",
             "Nut\t1900\t9\t8", "hawk\t19x0\t9\t5", "a b c\t1900\t9\t100",
             "word\t1900\t9\tNA", "dbl\t\t1900\t9\t3", "trail\t1902\t9\t7 \r"]
    return spark.createDataFrame(list(enumerate(lines)), NGRAM_LINES_SCHEMA)


def test_ngram_parse_and_rejects(spark, ngram_lines):
    parsed = {r["line_no"]: r for r in parse_ngrams(ngram_lines).collect()}
    assert parsed[1]["words"] == ["nut", "nutmeg"] and parsed[1]["volumes"] == 5.0
    assert parsed[9]["year"] == "1902" and parsed[9]["volumes"] == 7.0  # trailing white space removed
    rejects = {r["line_no"]: r["reason"] for r in ngram_rejects(ngram_lines).collect()}
    # 6 tokens; a non-number volume; a doubled tab makes an empty token, so 5 tokens but 'volumes' is 3
    assert rejects[6] == "arity" and rejects[7] == "volumes"
    assert 8 not in rejects and parsed[8]["words"] == ["dbl", ""] and parsed[8]["year"] == "1900"


def test_ngram_pattern_means(spark):
    lines = ["menu\t1900\t9\t2", "nut nutmeg\t1900\t9\t5", "nunu\t1900\t9\t4", "chinu\t1901\t9\t6",
             "Nut\t1900\t9\t8", "hawk\t19x0\t9\t5", "a b c\t1900\t9\t100"]
    df = spark.createDataFrame(list(enumerate(lines)), NGRAM_LINES_SCHEMA)
    got = _rows(ngrams.ngram_pattern_means(df), "year", "pattern", "avg_volumes")
    assert got == [("1900", "nu", 4.0), ("1901", "chi", 6.0), ("1901", "nu", 6.0)]
    sd = ngrams.ngram_volume_stddev(df).first()["stddev"]
    assert sd == pytest.approx(1.825742, abs=1e-6)


def _song_line(title, artist, duration, year, fields=166):
    vals = ["x"] * fields
    vals[0], vals[2], vals[3] = title, artist, duration
    if fields > 165:
        vals[165] = year
    return ",".join(vals)


def test_songs(spark):
    data = [("t1", "Echo", "200.5", "2000"), ("t2", "Echo", "310.0", "2010"), ("t3", "alto", "90.0", "2011"),
            ("t4", "3 Owls", "120.0", "0"), ("t5", "Fern", "-1.0", "1999"), ("t6", "Kite", "60.0", "2005"),
            ("t7", "Pine", "70.0", "1980"), ("t8", "Umber", "80.0", "1980"), ("t9", "", "nan", ""),
            ("t10", "Émile", "NaN", "2003")]
    lines = [(i, _song_line(*d)) for i, d in enumerate(data)] + [(99, "short,line,only")]
    df = spark.createDataFrame(lines, SONG_LINES_SCHEMA)
    assert [r["title"] for r in songs.songs_in_years(df).orderBy("line_no").collect()] == ["t1", "t2", "t6", "t10"]
    got = _rows(songs.artist_longest_song(df), "bucket", "artist", "max_duration")
    assert got == [(0, "", 0.0), (0, "3 Owls", 120.0), (0, "Echo", 310.0), (0, "alto", 90.0), (1, "Fern", 0.0),
                   (2, "Kite", 60.0), (3, "Pine", 70.0), (4, "Umber", 80.0), (4, "Émile", 0.0)]
    per_year = _rows(songs.songs_per_year(df), "year", "songs", "artists")
    assert ("1980", 2, 2) in per_year and ("2000", 1, 1) in per_year and all(y != "0" for y, *_ in per_year)


INCIDENTS = [
    ("1", "AA1", "01/01/2018 12:05:00 AM", "001XX N OAK ST", "0110", "T", "d", "true", "false", "0111", "001", "2018", "01/02/2018 01:00:00 AM"),
    ("2", "AA2", "01/01/2018 12:40:00 AM", "001XX W ELM ST, REAR", "0820", "T", "d", "true", "true", "0111", "001", "2018", "01/02/2018 01:00:00 AM"),
    ("3", "AA3", "12/31/2018 12:10:00 PM", "002XX N OAK ST", "041A", "T", "d", "true", "false", "0111", "001", "2018", "01/02/2019 01:00:00 AM"),
    ("4", "AA4", "01/07/2019 12:30:00 AM", "001XX N OAK ST", "0610", "T", "d", "true", "false", "0111", "001", "2019", "01/08/2019 01:00:00 AM"),
    ("5", "AA5", "01/08/2019 01:00:00 PM", "003XX S ASH ST", "0710", "T", "d", "TRUE", None, "0111", "001", "2019", "01/09/2019 01:00:00 AM"),
    ("ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description", "Arrest", "Domestic", "Beat", "District", "Year", "Updated On"),
]


@pytest.fixture()
def feed(spark):
    return current_incidents(spark.createDataFrame(INCIDENTS, INCIDENT_FEED_SCHEMA))


def test_incident_profiles(feed):
    assert _rows(incidents.monthly_incident_profile(feed), "month", "avg_count") == [("01", 2.0), ("12", 1.0)]
    assert _rows(incidents.top_blocks(feed), "block", "n") == [("001XX", 3), ("002XX", 1), ("003XX", 1)]
    assert _rows(incidents.arrests_by_hour(feed), "hour", "avg_count") == [(0, 1.5), (12, 1.0)]
    assert _rows(incidents.arrests_by_weekday(feed), "day_of_week", "avg_count") == [(2, 2.0)]
    iso = _rows(incidents.arrests_by_weekday(feed, iso_year=True), "day_of_week", "avg_count")
    assert [(d, round(a, 6)) for d, a in iso] == [(2, 1.333333)]
    assert _rows(incidents.arrests_by_month(feed), "month", "avg_count") == [(1, 1.5), (12, 1.0)]


def test_weekly_panel(feed):
    got = _rows(incidents.weekly_beat_panel(feed), "year", "week", "n", "arrests", "domestic", "violent")
    assert got == [(2018, 1, 3, 3, 1, 2), (2019, 2, 2, 1, 0, 1)]


def test_latest_version_wins_and_header_is_dropped(spark):
    rows = [
        ("7", "AB7", "01/01/2018 10:00:00 AM", "B", "0110", "T", "d", "false", "false", "0111", "001", "2018", "01/02/2018 10:00:00 AM"),
        ("7", "AB7", "01/01/2018 10:00:00 AM", "B", "0110", "T", "d", "true", "false", "0111", "001", "2018", "02/02/2018 10:00:00 AM"),
        ("7", "AB7", "01/01/2018 10:00:00 AM", "B", "0110", "T", "d", "false", "false", "0999", "001", "2018", "02/02/2018 10:00:00 AM"),
        ("8", "AB8", "", "B", None, "T", "d", "false", "false", None, None, "n.d.", "bad"),
        ("ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description", "Arrest", "Domestic", "Beat", "District", "Year", "Updated On"),
    ]
    feed = spark.createDataFrame(rows, INCIDENT_FEED_SCHEMA)
    cur = {r["id"]: r for r in current_incidents(feed).collect()}
    # the later update wins; of the two equally recent versions the first one in the feed wins
    assert cur[7]["arrest"] is True and cur[7]["beat"] == "0111"
    assert cur[8]["event_time"] is None and cur[8]["year"] is None and cur[8]["updated_at"] is None
    assert incident_history(feed).count() == 4
    reasons = sorted((r["id"], r["reason"]) for r in incident_rejects(feed).collect())
    assert reasons == [("8", "bad_date"), ("ID", "header")]


def test_timestamps_ignore_session_zone(spark):
    from quarry.functions.time import parse_iso_timestamp, parse_us_timestamp
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([("03/10/2019 02:30:00 AM", "2019-03-10 02:30:00"),
                                    ("02/30/2019 01:00:00 PM", "2019/03/10 02:30"),
                                    ("12/01/2019 12:00:00 PM", "2019-12-01 12:00:00")], "a string, b string")
        got = df.select(parse_us_timestamp("a").cast("string").alias("a"),
                        parse_iso_timestamp("b").cast("string").alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [("2019-03-10 02:30:00", "2019-03-10 02:30:00"), (None, None),
                                       ("2019-12-01 12:00:00", "2019-12-01 12:00:00")]


def test_lenient_integers(spark):
    from quarry.functions.text import lenient_int
    df = spark.createDataFrame([("12",), ("-12.5",), ("12.",), ("NA",), ("",), (None,), ("+7",), ("99999999999",)], "v string")
    assert [r[0] for r in df.select(lenient_int("v").alias("v")).collect()] == [12, -12, 12, None, None, None, 7, None]
