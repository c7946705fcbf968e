"""Parsers against plain-Python statements of the same rules, on generated text.
All generated lines and messages are made up for these tests."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.sources.mail import parse_mail
from quarry.sources.ngrams import NGRAM_LINES_SCHEMA, ngram_rejects, parse_ngrams

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def ngram_rule(line: str):
    """(words, year, volumes) or the reject reason, as the format defines them."""
    tokens = re.split(r"[ \t\r\n]", re.sub(r"[ \t\r\n]+$", "", line))
    if len(tokens) not in (4, 5):
        return "arity"
    vol = tokens[-1]
    if not _DECIMAL.fullmatch(vol):
        return "volumes"
    words = tokens[:1] if len(tokens) == 4 else tokens[:2]
    return (words, tokens[len(words)], float(vol))


TOKEN = st.sampled_from(["nu", "chi", "haw", "Wörd", "", "1900", "19x0", "12", "-3.5e2", ".5", "NA", "1e", "+7"])
SEP = st.sampled_from([" ", "\t", "\t\t", "\r", " \r", "\n"])


@st.composite
def lines(draw):
    n = draw(st.integers(2, 7))
    parts = [draw(TOKEN) for _ in range(n)]
    seps = [draw(SEP) for _ in range(n - 1)]
    text = "".join(p + s for p, s in zip(parts, seps + [""]))
    return text + draw(st.sampled_from(["", " ", "\t", " \r", "\r\n"]))


@SETTINGS
@given(sample=st.lists(lines(), min_size=1, max_size=30))
def test_ngram_lines_follow_the_rule(spark, sample):
    df = spark.createDataFrame(list(enumerate(sample)), NGRAM_LINES_SCHEMA)
    parsed = {r["line_no"]: (list(r["words"]), r["year"], r["volumes"]) for r in parse_ngrams(df).collect()}
    rejects = {r["line_no"]: r["reason"] for r in ngram_rejects(df).collect()}
    for i, line in enumerate(sample):
        expected = ngram_rule(line)
        got = parsed.get(i, rejects.get(i))
        assert got == expected, (repr(line), got, expected)


def mail_rule(content: str):
    """(month, reason, body) as the archive format defines them."""
    m = re.match(r"(?s)(|.*?\r?\n)\r?\n(.*)\Z", content)
    headers, body = (m.group(1), m.group(2)) if m else (content, "")
    date = re.search(r"(?im)^date:([^\r\n]*)", headers)
    if not date:
        return None, "no_date", body
    tokens = re.sub(r"^\s+|\s+$", "", date.group(1)).split(" ")
    return (tokens[2] if len(tokens) >= 3 else None), (None if len(tokens) >= 3 else "short_date"), body


HEADER = st.sampled_from(["Date: Mon, 7 Jan 2002 10:00:00 -0800", "date: 7 Jan 2002", "Date: Mon,", "DATE:  a  b c",
                          "Subject: x", "From: a@x", "X-Date: Tue, 1 Feb 2000"])
EOL = st.sampled_from(["\n", "\r\n"])


@st.composite
def messages(draw):
    eol = draw(EOL)
    headers = draw(st.lists(HEADER, max_size=4))
    lead = draw(st.sampled_from(["", eol]))
    body = draw(st.sampled_from(["", "hello", f"a{eol}{eol}b", "Date: Fri, 1 Mar 2002 inside body"]))
    blank = draw(st.booleans())
    text = lead + "".join(h + eol for h in headers) + (eol if blank else "") + body
    return text


@SETTINGS
@given(sample=st.lists(messages(), min_size=1, max_size=20))
def test_mail_parsing_follows_the_rule(spark, sample):
    rows = [(f"maildir/u/{i}.", c) for i, c in enumerate(sample)]
    df = spark.createDataFrame(rows, "path string, content string").selectExpr(
        "path", "content", "CAST('2021-01-01 00:00:00' AS TIMESTAMP_NTZ) AS modified_at")
    got = {r["row_key"]: (r["month"], r["reason"], r["body"]) for r in parse_mail(df).collect()}
    for i, content in enumerate(sample):
        month, reason, body = mail_rule(content)
        g = got[f"u/{i}."]
        assert g[1] == reason and g[2] == body, (repr(content), g)
        if reason is None:
            assert g[0] == month, (repr(content), g)
