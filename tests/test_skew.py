"""Hot keys: one incident id holds a third of the rows, one beat half of them.
The rows are made up for this test."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from quarry.operators import hot_keys
from quarry.plans import incidents
from quarry.sources.incidents import INCIDENT_FEED_SCHEMA, current_incidents


def _row(i, inc_id, beat, updated):
    ts = datetime.datetime(2018, 1, 1) + datetime.timedelta(minutes=updated)
    u = ts.strftime("%m/%d/%Y %I:%M:%S %p")
    return (str(inc_id), f"AB{i}", "01/01/2018 10:00:00 AM", "001XX N OAK ST", "0110", "T", "d",
            "true" if updated % 2 else "false", "false", beat, "001", "2018", u)


def test_hot_id_and_hot_beat(spark):
    n = 3000
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(_row(i, 42, "0823", i))  # 1000 versions of one incident
        else:
            rows.append(_row(i, 1000 + i, "0823" if i % 2 else f"{i % 50:04d}", 5))
    feed = spark.createDataFrame(rows, INCIDENT_FEED_SCHEMA).repartition(8)
    cur = current_incidents(feed, ["beat", "arrest", "updated_at"])
    hot = cur.where(F.col("id") == 42).collect()
    assert len(hot) == 1 and hot[0]["updated_at"] == datetime.datetime(2018, 1, 1) + datetime.timedelta(minutes=2997)
    assert cur.count() == 1 + (n - n // 3)
    plan = cur._jdf.queryExecution().executedPlan().toString()
    # versions of the hot id are combined in every input partition before the exchange
    assert "partial_min" in plan
    top = incidents.top_beats(current_incidents(feed, ["beat"]), k=1).first()
    assert top["beat"] == "0823" and top["n"] == 1 + sum(1 for i in range(n) if i % 3 and i % 2)


def test_wide_rows_stay_in_place_when_few_keys_filter_them(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 50 or None, "x" * i) for i in range(200)], "id long, text string")
    keys = spark.createDataFrame([(i,) for i in (3, 3, 7, None, 99)], "id long")
    for how, n in (("left_semi", 8), ("left_anti", 192)):
        few = hot_keys.filter_by_key(rows, keys, "id", how)
        assert "Exchange hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(hot_keys, "MOST_SENT", 0)
        many = hot_keys.filter_by_key(rows, keys, "id", how)
        monkeypatch.undo()
        assert few.count() == many.count() == n and few.exceptAll(many).isEmpty()
