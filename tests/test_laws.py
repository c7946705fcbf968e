"""Laws of the results: independence of partitioning and no look-ahead in features."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import bars, incidents
from quarry.sources.bars import read_trade_bars, type_bars
from quarry.sources.incidents import current_incidents, read_incident_feed
from quarry.sources.tables import table_path
from tests.conftest import normalize


def test_results_do_not_depend_on_partitioning(spark, sf001):
    cur = current_incidents(read_incident_feed(spark, table_path(sf001, "incident_feed")))
    cur = cur.persist()
    shuffled = cur.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    for query in (incidents.monthly_incident_profile, incidents.arrests_by_weekday, incidents.top_blocks,
                  incidents.beat_pair_correlation, incidents.weekly_beat_lags, incidents.district_period_totals):
        assert normalize(query(cur).collect()) == normalize(query(shuffled).collect()), query.__name__
    cur.unpersist()


def test_later_blocks_never_change_earlier_features(spark, sf001):
    raw = read_trade_bars(spark, table_path(sf001, "trade_bars"))
    typed = type_bars(raw).persist()
    # Change every bar of block 3 and later (bar 31 on): rows of blocks 1 and 2 must keep their features.
    changed = typed.withColumn("profit", F.when(F.col("bar_num") > 30, F.col("profit") * 7 + 1).otherwise(F.col("profit")))
    before = bars.block_features(typed).where(F.col("bar_num") <= 30)
    after = bars.block_features(changed).where(F.col("bar_num") <= 30)
    assert before.count() > 0
    assert normalize(before.collect()) == normalize(after.collect())
    typed.unpersist()
