"""Generic text sources, the mail tree reader and mail parsing edge cases.
All file contents are made up for these tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.relational import split_fields
from quarry.sources.mail import ingest_messages, mail_rejects, parse_mail, read_mail_tree
from quarry.sources.text import read_csv, read_lines, read_positional, read_quoted_csv


def _write(path: str, text: str, newline: str = "\n") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline=newline) as f:
        f.write(text)


def test_lines_and_positional(spark, scratch):
    _write(f"{scratch}/lines/a.txt", "t1,x,Echo, 200.5 ,2000\nshort,only\n")
    assert read_lines(spark, f"{scratch}/lines").count() == 2
    df = read_positional(spark, f"{scratch}/lines", {"title": 0, "artist": 2, "duration": 3, "year": 4})
    rows = sorted((r["title"], r["artist"], r["duration"], r["year"], r["fields"]) for r in df.collect())
    assert rows == [("short", None, None, None, 2), ("t1", "Echo", "200.5", "2000", 5)]


def test_quoted_csv_keeps_commas_and_drops_header_copies(spark, scratch):
    cols = ["id", "block", "beat"]
    _write(f"{scratch}/csv/a.csv",
           'ID,Block,Beat\n1,"001XX W ELM ST, REAR",0111\nID,Block,Beat\n2,002XX N OAK ST,0823\n')
    plain = read_csv(spark, f"{scratch}/csv", cols)
    assert plain.count() == 3
    clean = read_quoted_csv(spark, f"{scratch}/csv", cols, ["ID", "Block", "Beat"])
    got = sorted(tuple(r) for r in clean.collect())
    assert got == [("1", "001XX W ELM ST, REAR", "0111"), ("2", "002XX N OAK ST", "0823")]


def test_split_fields_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a\t\tb",)], "line string")
    r = split_fields(df, "line", "\t", {"x": 0, "y": 1, "z": 2, "w": 5}).first()
    assert (r["x"], r["y"], r["z"], r["w"]) == ("a", "", "b", None)


MESSAGE = "Message-ID: <1.x>\nDate: Mon, 7 Jan 2002 10:00:00 -0800 (PST)\nFrom: a@x\nSubject: hi\n\nbody line\n"


def test_mail_tree_to_keyed_table(spark, scratch):
    root = f"{scratch}/maildir"
    _write(f"{root}/abc-d/1.", MESSAGE)
    _write(f"{root}/abc-d/2.", MESSAGE.replace("Mon, 7 Jan", "Tue, 5 Feb"), newline="\r\n")
    _write(f"{root}/efg-h/1.", "From: b@x\nSubject: no date\n\nhello\n")
    files = read_mail_tree(spark, root)
    assert sorted(r["path"] for r in files.collect()) == ["maildir/abc-d/1.", "maildir/abc-d/2.", "maildir/efg-h/1."]
    table = {r["row_key"]: r for r in ingest_messages(files).collect()}
    assert set(table) == {"abc-d/1.", "abc-d/2."}
    assert table["abc-d/1."]["month"] == "Jan" and table["abc-d/1."]["body"] == "body line\n"
    assert table["abc-d/2."]["month"] == "Feb" and table["abc-d/2."]["body"] == "body line\r\n"
    assert [(r["row_key"], r["reason"]) for r in mail_rejects(files).collect()] == [("efg-h/1.", "no_date")]


def test_mail_header_rules(spark):
    rows = [
        ("maildir/u/1.", "date: Wed, 3 Mar 2001 1:00:00\n\nb", "lower-case header name"),
        ("maildir/u/2.", "Date: Mon,\n\nb", "truncated date"),
        ("maildir/u/3.", "Date:  7 Jan 2002 10:00\n\nb", "no weekday, surrounding spaces"),
        ("maildir/u/4.", "\nDate: Mon, 7 Jan 2002\n", "empty first line: no headers"),
        ("maildir/u/5.", "Subject: x\nDate: Thu, 1 Jun 2000 15:25\n", "no blank line at all"),
    ]
    df = spark.createDataFrame([(p, c) for p, c, _ in rows], "path string, content string") \
        .withColumn("modified_at", F.lit("2021-01-01 00:00:00").cast("timestamp_ntz"))
    got = {r["row_key"]: (r["month"], r["reason"], r["body"]) for r in parse_mail(df).collect()}
    assert got["u/1."][:2] == ("Mar", None)
    assert got["u/2."][1] == "short_date"
    assert got["u/3."][:2] == ("2002", None)
    assert got["u/4."][1] == "no_date" and got["u/4."][2] == "Date: Mon, 7 Jan 2002\n"
    assert got["u/5."][:3] == ("Jun", None, "")
