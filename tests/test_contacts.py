"""Mail contacts from odd headers, and ranks against an exact solution. The mail is made up for the test."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from quarry.plans.contacts import mail_contacts, rank_addresses
from quarry.plans.places import repeat_incidents
from quarry.sources.mail import MAIL_FILES_SCHEMA

CONTACTS = "sender string, recipient string, n long"
DATE = "Date: Mon, 7 Jan 2002 10:00:00 -0800"


def contacts_of(spark, *messages: str) -> dict[tuple[str, str], int]:
    files = [(f"maildir/u/{i}.", m, datetime.datetime(2002, 1, 1)) for i, m in enumerate(messages)]
    return {(r["sender"], r["recipient"]): r["n"] for r in mail_contacts(spark.createDataFrame(files, MAIL_FILES_SCHEMA)).collect()}


def test_folded_and_repeated_headers(spark):
    assert contacts_of(spark, f"{DATE}\nFrom: Ann <A@x.org>\nTo: b@x.org, B@X.org\n\nTo: c@x.org") == {("a@x.org", "b@x.org"): 1}
    folded = f"{DATE}\r\nFROM: a@x.org\r\nto: b@x.org,\r\n\tC <c@x.org>,\r\n d@x.org\r\nX-To: no@x.org\r\nBcc: a@x.org\r\nTo: e@x.org\r\n\r\nhi"
    assert contacts_of(spark, folded, folded) == {("a@x.org", f"{r}@x.org"): 2 for r in "bcdea"}
    no_rows = [f"{DATE}\nTo: b@x.org\n\n", f"{DATE}\nFrom: nobody\nTo: b@x.org\n\n", f"{DATE}\nFrom: a@x.org\nTo: list, <>\n\n", "From: a@x.org\nTo: b@x.org\n\n"]
    assert contacts_of(spark, *no_rows) == {}


def exact_ranks(rows: list[tuple[str, str, int]]) -> dict[str, float]:
    names = sorted({x for a, b, _ in rows for x in (a, b)})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    sent = np.zeros((n, n))
    for a, b, k in rows:
        if a != b:
            sent[at[b], at[a]] += k
    total = sent.sum(axis=0)
    passed = np.where(total > 0, sent / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def made_up_graph(seed: int) -> list[tuple[str, str, int]]:
    rng = random.Random(seed)
    edges = {(f"p{int(rng.paretovariate(1)) % 60}", f"p{int(rng.paretovariate(0.5)) % 90}") for _ in range(300)}
    return [(a, b, rng.randrange(1, 50)) for a, b in sorted(edges)]


@pytest.mark.parametrize("rows", [
    [("a", "b", 7)], [("a", "a", 3)], [("a", "b", 1), ("b", "a", 9)], [(f"n{i}", f"n{(i + 1) % 7}", 1) for i in range(7)],
    [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("x", "x", 2)], made_up_graph(1), made_up_graph(2)])
def test_ranks_equal_the_exact_solution(spark, rows):
    got = {r["address"]: r["rank"] for r in rank_addresses(spark.createDataFrame(rows, CONTACTS)).collect()}
    wanted = exact_ranks(rows)
    assert got.keys() == wanted.keys() and all(abs(got[x] - wanted[x]) <= 1e-4 * wanted[x] for x in wanted)


def test_no_contacts_no_ranks(spark):
    assert rank_addresses(spark.createDataFrame([], CONTACTS)).count() == 0


def test_incidents_follow_others_for_two_weeks(spark):
    at = lambda day, hour, minute=0: datetime.datetime(2019, 5, day, hour, minute)
    rows = [(1, at(1, 10), "001XX N A ST", "THEFT"), (2, at(15, 10), "001xx N  A ST", None), (3, at(15, 10, 1), "001XX N A ST", "THEFT"),
            (4, at(15, 10, 1), "001XX N A ST", "THEFT"), (5, None, "001XX N A ST", "THEFT"), (6, at(2, 1), None, "THEFT")]
    got = repeat_incidents(spark.createDataFrame(rows, "id long, event_time timestamp_ntz, block string, primary_type string")).collect()
    assert {r["id"]: (r["prior_n"], r["prior_same_type"], r["last_prior_at"]) for r in got} == {
        2: (1, 0, at(1, 10)), 3: (1, 0, at(15, 10)), 4: (1, 0, at(15, 10))}
