"""Incident analytics: seasonal profiles, rankings, beat correlations, period
tests and the weekly beat panel.

Every query works on the current incidents (latest version per id, see
``quarry.sources.incidents``): each query function takes a DataFrame of current
incidents -- a stored current table, or ``current_incidents(feed, columns)`` --
and returns a DataFrame. The ``*_at`` functions read the raw feed (and the beat
adjacency list) from a data folder holding ``incident_feed.parquet`` and
``beat_neighbors.parquet`` and derive the current rows with only the columns the
query reads.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables
and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.functions.text import starts_with_any
from quarry.functions.time import calendar_parts
from quarry.operators.aggregates import align_periods, count_by, pivot_series, seasonal_profile
from quarry.operators.correlation import collect_series, normalized_edges, pair_correlation
from quarry.operators.graph import connected_components
from quarry.operators.ranking import top_k
from quarry.operators.relational import prefix_key, sort_rows
from quarry.operators.windows import lag_features
from quarry.operators.ttest import paired_t_test
from quarry.sources.incidents import (
    CURRENT_INCIDENTS_SQL,
    INCIDENT_HISTORY_SQL,
    INCIDENT_REJECTS_SQL,
    VIOLENT_PREFIXES,
    current_incidents,
    incident_history,
    incident_rejects,
    read_incident_feed,
    with_current,
)
from quarry.sources.tables import read_raw, table_path

NEIGHBOR_SCHEMA = StructType([StructField("beat_a", StringType()), StructField("beat_b", StringType())])

CORRELATION_YEARS = (2016, 2020)
SERIES_COLUMNS = ["beat", "year"]
PANEL_COLUMNS = ["event_time", "year", "beat", "arrest", "domestic", "iucr"]
FIRST_PERIOD = (2008, 2010)
SECOND_PERIOD = (2016, 2018)
TOP_BLOCK_YEARS = (2018, 2020)


def feed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident feed of ``data_dir``."""
    return read_incident_feed(spark, table_path(data_dir, "incident_feed"))


def current_at(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current incidents of the feed in ``data_dir``, carrying only ``columns``."""
    return current_incidents(feed_at(spark, data_dir), columns)


def neighbors_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beat adjacency list of ``data_dir``."""
    return read_raw(spark, table_path(data_dir, "beat_neighbors"), NEIGHBOR_SCHEMA)


def _in_years(col: str, years: tuple[int, int]) -> F.Column:
    return F.col(col).between(years[0], years[1])


def _violent() -> F.Column:
    return starts_with_any("iucr", VIOLENT_PREFIXES)


# --- ingest ---------------------------------------------------------------------------

def incident_ingest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history: every distinct version of every incident."""
    return incident_history(feed_at(spark, data_dir))


def incident_current_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current table: the latest version of each incident id."""
    return current_incidents(feed_at(spark, data_dir))


def incident_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rows without a usable date or beat, with the reason."""
    return incident_rejects(feed_at(spark, data_dir))


INCIDENT_INGEST_SQL = INCIDENT_HISTORY_SQL
INCIDENT_CURRENT_SQL = CURRENT_INCIDENTS_SQL


# --- seasonal profiles ----------------------------------------------------------------

def monthly_incident_profile(current: DataFrame) -> DataFrame:
    """Mean incidents per calendar month ('01'..'12') over the years with any in that month."""
    rows = (current.where(F.col("event_time").isNotNull() & F.col("year").isNotNull())
            .select("year", F.lpad(F.month("event_time").cast("string"), 2, "0").alias("month")))
    return sort_rows(seasonal_profile(rows, ["year"], ["month"]), ["month"])


def monthly_incident_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_incident_profile(current_at(spark, data_dir, ["event_time", "year"]))


MONTHLY_INCIDENT_PROFILE_SQL = with_current("""
SELECT month, avg(c) AS avg_count FROM (
  SELECT strftime(event_time, '%m') AS month, year, count(*) AS c
  FROM current WHERE event_time IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
GROUP BY month ORDER BY month
""")


def arrests_by_hour(current: DataFrame) -> DataFrame:
    """Mean arrests per hour of day over the dates that had arrests in that hour."""
    rows = (current.where(F.col("arrest") & F.col("event_time").isNotNull())
            .select(F.to_date("event_time").alias("date"), F.hour("event_time").alias("hour")))
    return seasonal_profile(rows, ["date"], ["hour"])


def arrests_by_hour_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrests_by_hour(current_at(spark, data_dir, ["arrest", "event_time"]))


ARRESTS_BY_HOUR_SQL = with_current("""
SELECT hour, avg(c) AS avg_count FROM (
  SELECT CAST(event_time AS DATE) AS d, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS c
  FROM current WHERE arrest AND event_time IS NOT NULL GROUP BY ALL)
GROUP BY hour
""")


def arrests_by_weekday(current: DataFrame, iso_year: bool = False) -> DataFrame:
    """Mean arrests per weekday (1 = Sunday) over (year, ISO week) periods.

    The period's year is the year column, so late-December days in ISO week 1 share
    (year, 1) with early January; ``iso_year`` uses the ISO week-year instead.
    """
    rows = current.where(F.col("arrest") & F.col("event_time").isNotNull() & F.col("year").isNotNull())
    year = F.extract(F.lit("YEAROFWEEK"), F.col("event_time")) if iso_year else F.col("year")
    rows = rows.select(year.alias("period_year"), F.weekofyear("event_time").alias("week"),
                       F.dayofweek("event_time").alias("day_of_week"))
    return seasonal_profile(rows, ["period_year", "week"], ["day_of_week"])


def arrests_by_weekday_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrests_by_weekday(current_at(spark, data_dir, ["arrest", "event_time", "year"]))


ARRESTS_BY_WEEKDAY_SQL = with_current("""
SELECT day_of_week, avg(c) AS avg_count FROM (
  SELECT year, weekofyear(event_time) AS week, CAST(dayofweek(event_time) + 1 AS INTEGER) AS day_of_week,
         count(*) AS c
  FROM current WHERE arrest AND event_time IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
GROUP BY day_of_week
""")


def arrests_by_month(current: DataFrame) -> DataFrame:
    """Mean arrests per calendar month (1..12) over the years with arrests in that month."""
    rows = (current.where(F.col("arrest") & F.col("event_time").isNotNull() & F.col("year").isNotNull())
            .select("year", F.month("event_time").alias("month")))
    return seasonal_profile(rows, ["year"], ["month"])


def arrests_by_month_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrests_by_month(current_at(spark, data_dir, ["arrest", "event_time", "year"]))


ARRESTS_BY_MONTH_SQL = with_current("""
SELECT month, avg(c) AS avg_count FROM (
  SELECT year, CAST(month(event_time) AS INTEGER) AS month, count(*) AS c
  FROM current WHERE arrest AND event_time IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
GROUP BY month
""")


def hourly_profile_by_district(current: DataFrame) -> DataFrame:
    """Mean incidents per (district, hour) over the dates with incidents there, and the date count."""
    rows = (current.where(F.col("event_time").isNotNull() & F.col("district").isNotNull())
            .select("district", F.to_date("event_time").alias("date"), F.hour("event_time").alias("hour")))
    return seasonal_profile(rows, ["date"], ["district", "hour"], days_name="days")


def hourly_profile_by_district_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_profile_by_district(current_at(spark, data_dir, ["district", "event_time"]))


HOURLY_PROFILE_BY_DISTRICT_SQL = with_current("""
SELECT district, hour, count(*) AS days, avg(c) AS avg_count FROM (
  SELECT district, CAST(event_time AS DATE) AS d, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS c
  FROM current WHERE event_time IS NOT NULL AND district IS NOT NULL GROUP BY ALL)
GROUP BY district, hour
""")


# --- counts and rates -----------------------------------------------------------------

def incidents_by_district_year(current: DataFrame) -> DataFrame:
    """Incidents per (district, year); NULL district or year is a group of its own."""
    return count_by(current, ["district", "year"])


def incidents_by_district_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_by_district_year(current_at(spark, data_dir, ["district", "year"]))


INCIDENTS_BY_DISTRICT_YEAR_SQL = with_current(
    "SELECT district, year, count(*) AS n FROM current GROUP BY district, year")


def arrest_rate_by_district_year(current: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest share per (district, year)."""
    return (current.where(F.col("district").isNotNull() & F.col("year").isNotNull())
            .groupBy("district", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"))
            .withColumn("arrest_rate", F.col("arrests") / F.col("n")))


def arrest_rate_by_district_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_rate_by_district_year(current_at(spark, data_dir, ["district", "year", "arrest"]))


ARREST_RATE_BY_DISTRICT_YEAR_SQL = with_current("""
SELECT district, year, count(*) AS n, count_if(arrest) AS arrests, count_if(arrest) / count(*) AS arrest_rate
FROM current WHERE district IS NOT NULL AND year IS NOT NULL GROUP BY district, year
""")


def violent_incidents_by_beat_year(current: DataFrame) -> DataFrame:
    """Incidents, violent incidents and the violent share per (beat, year)."""
    return (current.where(F.col("beat").isNotNull() & F.col("year").isNotNull())
            .groupBy("beat", "year")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(_violent()).alias("violent"))
            .withColumn("violent_share", F.col("violent") / F.col("n")))


def violent_incidents_by_beat_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return violent_incidents_by_beat_year(current_at(spark, data_dir, ["beat", "year", "iucr"]))


_VIOLENT_SQL = "coalesce(substr(iucr, 1, 2) IN ('01', '02', '03', '04', '05', '06'), false)"

VIOLENT_INCIDENTS_BY_BEAT_YEAR_SQL = with_current(f"""
SELECT beat, year, count(*) AS n, count_if({_VIOLENT_SQL}) AS violent,
       count_if({_VIOLENT_SQL}) / count(*) AS violent_share
FROM current WHERE beat IS NOT NULL AND year IS NOT NULL GROUP BY beat, year
""")


def arrest_rate_by_offence(current: DataFrame) -> DataFrame:
    """Incidents, arrests and arrest share per offence code (exact text, NULL a group)."""
    return (current.groupBy("iucr")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"))
            .withColumn("arrest_rate", F.col("arrests") / F.col("n")))


def arrest_rate_by_offence_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrest_rate_by_offence(current_at(spark, data_dir, ["iucr", "arrest"]))


ARREST_RATE_BY_OFFENCE_SQL = with_current("""
SELECT iucr, count(*) AS n, count_if(arrest) AS arrests, count_if(arrest) / count(*) AS arrest_rate
FROM current GROUP BY iucr
""")


def block_prefix_counts_by_year(current: DataFrame) -> DataFrame:
    """Incidents per (year, hundred-block prefix = first five characters of block)."""
    rows = prefix_key(current.where(F.col("year").isNotNull() & F.col("block").isNotNull()), "block", 5, "prefix")
    return count_by(rows, ["year", "prefix"])


def block_prefix_counts_by_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_prefix_counts_by_year(current_at(spark, data_dir, ["block", "year"]))


BLOCK_PREFIX_COUNTS_BY_YEAR_SQL = with_current("""
SELECT year, substr(block, 1, 5) AS prefix, count(*) AS n
FROM current WHERE year IS NOT NULL AND block IS NOT NULL GROUP BY ALL
""")


# --- rankings -------------------------------------------------------------------------

def top_blocks(current: DataFrame, years: tuple[int, int] = TOP_BLOCK_YEARS, k: int = 10) -> DataFrame:
    """The ``k`` hundred-block prefixes with most incidents in ``years``, ties by prefix."""
    rows = (current.where(_in_years("year", years) & F.col("block").isNotNull())
            .select(F.substring("block", 1, 5).alias("block")))
    return top_k(count_by(rows, ["block"]), "n", ["block"], k)


def top_blocks_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_blocks(current_at(spark, data_dir, ["block", "year"]))


TOP_BLOCKS_SQL = with_current("""
SELECT substr(block, 1, 5) AS block, count(*) AS n
FROM current WHERE year BETWEEN 2018 AND 2020 AND block IS NOT NULL
GROUP BY 1 ORDER BY n DESC, block LIMIT 10
""")


def top_beats(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` beats with most incidents over all years, ties by beat."""
    return top_k(count_by(current.where(F.col("beat").isNotNull()), ["beat"]), "n", ["beat"], k)


def top_beats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_beats(current_at(spark, data_dir, ["beat"]))


TOP_BEATS_SQL = with_current("""
SELECT beat, count(*) AS n FROM current WHERE beat IS NOT NULL
GROUP BY beat ORDER BY n DESC, beat LIMIT 10
""")


def approx_top_blocks(current: DataFrame, years: tuple[int, int] = TOP_BLOCK_YEARS,
                      support: float = 0.01) -> DataFrame:
    """Heavy-hitter block prefixes: every prefix holding at least ``support`` of the rows.

    The prefix counts are an ordinary partial aggregate: each input partition
    sends one (prefix, count) per prefix it saw, so the shuffle is bounded by the
    number of distinct prefixes, and the estimate is exact. The row total is a
    scalar subquery over those counts.
    """
    rows = (current.where(_in_years("year", years) & F.col("block").isNotNull())
            .select(F.substring("block", 1, 5).alias("block")))
    counts = count_by(rows, ["block"])
    total = counts.agg(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("block", F.col("n").cast("double").alias("est_n")))


def approx_top_blocks_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_blocks(current_at(spark, data_dir, ["block", "year"]))


# --- sketches ----------------------------------------------------------------------------

def approx_distinct_blocks_by_district(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct block texts per district (relative sd ``rsd``)."""
    return (current.where(F.col("district").isNotNull() & F.col("block").isNotNull())
            .groupBy("district")
            .agg(F.approx_count_distinct("block", rsd).cast("double").alias("distinct_blocks")))


def approx_distinct_blocks_by_district_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_blocks_by_district(current_at(spark, data_dir, ["district", "block"]))


def approx_daily_count_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per district: number of dates with incidents, and approximate median and
    90th percentile of the daily counts (Greenwald-Khanna summary, partial per partition)."""
    daily = (current.where(F.col("event_time").isNotNull() & F.col("district").isNotNull())
             .groupBy("district", F.to_date("event_time").alias("date")).agg(F.count(F.lit(1)).alias("c")))
    q = F.percentile_approx("c", [0.5, 0.9], accuracy)
    return (daily.groupBy("district").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("district", "days", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_daily_count_quantiles_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_count_quantiles(current_at(spark, data_dir, ["district", "event_time"]))


# --- beat series and correlation ---------------------------------------------------------

def beat_year_counts(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Incidents per (beat, year) in ``years`` for non-NULL beats."""
    return count_by(current.where(_in_years("year", years) & F.col("beat").isNotNull()), ["beat", "year"])


def beat_series(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """(beat, periods, values): each beat's years with incidents and their counts."""
    return collect_series(beat_year_counts(current, years), "beat", "year", "n")


def beat_yearly_series(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Per beat, ascending years with incidents and the counts for those years."""
    return beat_series(current, years).select("beat", F.col("periods").alias("years"),
                                           F.col("values").alias("counts"))


def beat_yearly_series_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return beat_yearly_series(current_at(spark, data_dir, SERIES_COLUMNS))


def beat_year_matrix(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Year x beat matrix of incident counts: one row per year, one column per beat,
    0 where a beat had none that year. The pivot runs on the (beat, year) counts,
    whose size is bounded by beats x years."""
    return pivot_series(beat_year_counts(current, years), "year", "beat", "n", fill=0)


def beat_year_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return beat_year_matrix(current_at(spark, data_dir, SERIES_COLUMNS))


def beat_pair_correlation(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS,
                          blocks: int | None = None) -> DataFrame:
    """Pearson r of yearly counts for every pair of beats (beat_a < beat_b), over shared years."""
    return pair_correlation(beat_series(current, years), "beat", blocks=blocks)


def beat_pair_correlation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return beat_pair_correlation(current_at(spark, data_dir, SERIES_COLUMNS))


_BEAT_COUNTS_SQL = """
counts AS (SELECT beat, year, count(*) AS n FROM current
           WHERE year BETWEEN 2016 AND 2020 AND beat IS NOT NULL GROUP BY beat, year),
beats AS (SELECT DISTINCT beat FROM counts),
shared AS (
  SELECT a.beat AS beat_a, b.beat AS beat_b, count(*) AS n_years,
         CASE WHEN count(*) >= 2 AND var_pop(a.n) > 0 AND var_pop(b.n) > 0 THEN corr(a.n, b.n) END AS corr
  FROM counts a JOIN counts b ON a.year = b.year AND a.beat < b.beat GROUP BY a.beat, b.beat),
pairs AS (
  SELECT x.beat AS beat_a, y.beat AS beat_b, CAST(coalesce(s.n_years, 0) AS INTEGER) AS n_years, s.corr
  FROM beats x JOIN beats y ON x.beat < y.beat
  LEFT JOIN shared s ON s.beat_a = x.beat AND s.beat_b = y.beat)
"""

BEAT_PAIR_CORRELATION_SQL = with_current("SELECT * FROM pairs", _BEAT_COUNTS_SQL)

CORRELATED_BEATS_SQL = with_current("""
SELECT beat_a, beat_b, corr FROM pairs
ORDER BY round(corr, 9) DESC NULLS LAST, beat_a, beat_b LIMIT 20
""", _BEAT_COUNTS_SQL)

CORRELATED_ADJACENT_BEATS_SQL = with_current("""
SELECT p.beat_a, p.beat_b, p.corr FROM pairs p JOIN edges e USING (beat_a, beat_b)
ORDER BY round(p.corr, 9) DESC NULLS LAST, p.beat_a, p.beat_b LIMIT 20
""", _BEAT_COUNTS_SQL + """,
edges AS (SELECT DISTINCT least(beat_a, beat_b) AS beat_a, greatest(beat_a, beat_b) AS beat_b
          FROM beat_neighbors WHERE beat_a <> beat_b)""")

BEAT_YEARLY_SERIES_SQL = with_current("""
SELECT beat, list(year ORDER BY year) AS years, list(n ORDER BY year) AS counts FROM (
  SELECT beat, year, count(*) AS n FROM current
  WHERE year BETWEEN 2016 AND 2020 AND beat IS NOT NULL GROUP BY beat, year)
GROUP BY beat
""")


def correlated_beats(current: DataFrame, years: tuple[int, int] = CORRELATION_YEARS, k: int = 20) -> DataFrame:
    """The ``k`` beat pairs with the highest (signed) correlation, compared at 9 places."""
    pairs = beat_pair_correlation(current, years)
    return top_k(pairs, "corr", ["beat_a", "beat_b"], k, round_to=9).select("beat_a", "beat_b", "corr")


def correlated_beats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_beats(current_at(spark, data_dir, SERIES_COLUMNS))


def adjacent_beat_correlation(current: DataFrame, neighbors: DataFrame,
                              years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Correlation of every listed neighbouring pair whose beats both have counts."""
    edges = normalized_edges(neighbors, "beat_a", "beat_b")
    return pair_correlation(beat_series(current, years), "beat", pairs=edges)


def correlated_adjacent_beats(current: DataFrame, neighbors: DataFrame,
                              years: tuple[int, int] = CORRELATION_YEARS, k: int = 20) -> DataFrame:
    """The ``k`` neighbouring beat pairs with the highest correlation."""
    pairs = adjacent_beat_correlation(current, neighbors, years)
    return top_k(pairs, "corr", ["beat_a", "beat_b"], k, round_to=9).select("beat_a", "beat_b", "corr")


def correlated_adjacent_beats_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_adjacent_beats(current_at(spark, data_dir, SERIES_COLUMNS), neighbors_at(spark, data_dir))


def correlated_beat_groups(current: DataFrame, neighbors: DataFrame, threshold: float = 0.9,
                           years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Connected groups of neighbouring beats joined by correlation >= ``threshold``.

    Nodes are all beats listed as neighbours; group_id is the smallest beat code
    in the group.
    """
    nodes = (neighbors.select(F.col("beat_a").alias("node"))
             .union(neighbors.select(F.col("beat_b").alias("node"))).distinct())
    strong = (adjacent_beat_correlation(current, neighbors, years)
              .where(F.col("corr") >= threshold)
              .select(F.col("beat_a").alias("src"), F.col("beat_b").alias("dst")))
    comps = connected_components(nodes, strong)
    return comps.select(F.col("node").alias("beat"), F.col("component").alias("group_id"))


def correlated_beat_groups_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_beat_groups(current_at(spark, data_dir, SERIES_COLUMNS), neighbors_at(spark, data_dir))


def neighbour_weekly_correlation(current: DataFrame, neighbors: DataFrame,
                                 years: tuple[int, int] = CORRELATION_YEARS) -> DataFrame:
    """Pearson r of weekly incident counts (year column and ISO week) for every listed
    neighbouring pair, over the weeks in which both beats have incidents; NULL for
    fewer than two shared weeks or a constant side. Each beat's series holds one
    value per week, so it is bounded by the calendar."""
    panel = weekly_panel_from(current).where(_in_years("year", years))
    weekly = panel.select("beat", (F.col("year") * 100 + F.col("week")).alias("period"), "n")
    series = collect_series(weekly, "beat", "period", "n")
    pairs = pair_correlation(series, "beat", pairs=normalized_edges(neighbors, "beat_a", "beat_b"))
    return pairs.select("beat_a", "beat_b", F.col("n_years").alias("n_weeks"), "corr")


def neighbour_weekly_correlation_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_weekly_correlation(current_at(spark, data_dir, PANEL_COLUMNS), neighbors_at(spark, data_dir))


NEIGHBOUR_WEEKLY_CORRELATION_SQL = with_current("""
SELECT s.beat_a, s.beat_b, CAST(s.n_weeks AS INTEGER) AS n_weeks, s.corr FROM (
  SELECT a.beat AS beat_a, b.beat AS beat_b, count(*) AS n_weeks,
         CASE WHEN count(*) >= 2 AND var_pop(a.n) > 0 AND var_pop(b.n) > 0 THEN corr(a.n, b.n) END AS corr
  FROM weekly a JOIN weekly b ON a.year = b.year AND a.week = b.week AND a.beat < b.beat
  GROUP BY a.beat, b.beat) s
JOIN edges e USING (beat_a, beat_b)
UNION ALL
SELECT e.beat_a, e.beat_b, 0, NULL FROM edges e
WHERE e.beat_a IN (SELECT beat FROM weekly) AND e.beat_b IN (SELECT beat FROM weekly)
  AND NOT EXISTS (SELECT 1 FROM weekly a JOIN weekly b ON a.year = b.year AND a.week = b.week
                  WHERE a.beat = e.beat_a AND b.beat = e.beat_b)
""", """weekly AS (
  SELECT year, CAST(weekofyear(event_time) AS INTEGER) AS week, beat, count(*) AS n FROM current
  WHERE event_time IS NOT NULL AND year BETWEEN 2016 AND 2020 AND beat IS NOT NULL GROUP BY ALL),
edges AS (SELECT DISTINCT least(beat_a, beat_b) AS beat_a, greatest(beat_a, beat_b) AS beat_b
          FROM beat_neighbors WHERE beat_a <> beat_b)""")


def offence_share_by_district_year(current: DataFrame) -> DataFrame:
    """Per (district, year, offence category): incidents and their share of the
    district's incidents that year (NULL category is a group of its own). The share's
    denominator is a window over the pre-aggregated counts of one district-year,
    whose size is bounded by the number of categories."""
    counts = count_by(current.where(F.col("district").isNotNull() & F.col("year").isNotNull()),
                      ["district", "year", "primary_type"])
    total = F.sum("n").over(Window.partitionBy("district", "year"))
    return counts.withColumn("share", F.col("n") / total)


def offence_share_by_district_year_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return offence_share_by_district_year(current_at(spark, data_dir, ["district", "year", "primary_type"]))


OFFENCE_SHARE_BY_DISTRICT_YEAR_SQL = with_current("""
SELECT district, year, primary_type, n, n / sum(n) OVER (PARTITION BY district, year) AS share FROM (
  SELECT district, year, primary_type, count(*) AS n FROM current
  WHERE district IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
""")


# --- period comparison -------------------------------------------------------------------

def district_period_totals(current: DataFrame, first: tuple[int, int] = FIRST_PERIOD,
                           second: tuple[int, int] = SECOND_PERIOD, by: tuple[str, ...] = ()) -> DataFrame:
    """Per district (and ``by``), incidents in each period, for districts present in both.

    Both totals come from one scan and one aggregate, so no join is needed to pair
    the periods; a NULL district is a key of its own.
    """
    return align_periods(current, [*by, "district"], "year", first, second)


def district_period_totals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_period_totals(current_at(spark, data_dir, ["district", "year"]))


DISTRICT_PERIOD_TOTALS_SQL = with_current("""
SELECT district, a, b FROM (
  SELECT district, count_if(year BETWEEN 2008 AND 2010) AS a, count_if(year BETWEEN 2016 AND 2018) AS b
  FROM current GROUP BY district) WHERE a > 0 AND b > 0
""")


def district_period_ttest(current: DataFrame, first: tuple[int, int] = FIRST_PERIOD,
                          second: tuple[int, int] = SECOND_PERIOD) -> DataFrame:
    """Paired t-test of district totals, first period minus second: n, t, df, p."""
    return paired_t_test(district_period_totals(current, first, second), "a", "b")


def district_period_ttest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_period_ttest(current_at(spark, data_dir, ["district", "year"]))


def period_ttest_by_type(current: DataFrame, first: tuple[int, int] = FIRST_PERIOD,
                         second: tuple[int, int] = SECOND_PERIOD) -> DataFrame:
    """The district-period t-test computed separately for each offence category."""
    totals = district_period_totals(current, first, second, by=("primary_type",))
    return paired_t_test(totals.where(F.col("primary_type").isNotNull()), "a", "b", by=["primary_type"])


def period_ttest_by_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_ttest_by_type(current_at(spark, data_dir, ["district", "year", "primary_type"]))


# --- weekly beat panel -------------------------------------------------------------------

PANEL_MEASURES = ("n", "arrests", "violent", "domestic")


def weekly_panel_from(rows: DataFrame) -> DataFrame:
    """Weekly totals per beat from typed incident rows (event_time, year, beat, arrest,
    domestic, iucr): ISO week of event_time, the year column, and four counts."""
    rows = rows.where(F.col("event_time").isNotNull() & F.col("year").isNotNull() & F.col("beat").isNotNull())
    return (rows.groupBy("year", calendar_parts("event_time")["week"].alias("week"), "beat")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("arrest").alias("arrests"),
                 F.count_if("domestic").alias("domestic"), F.count_if(_violent()).alias("violent")))


def weekly_beat_panel(current: DataFrame) -> DataFrame:
    """Per (year, ISO week, beat): incidents, arrests, domestic and violent incidents."""
    return weekly_panel_from(current)


def weekly_beat_panel_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_beat_panel(current_at(spark, data_dir, PANEL_COLUMNS))


WEEKLY_BEAT_PANEL_SQL = with_current(f"""
SELECT year, CAST(weekofyear(event_time) AS INTEGER) AS week, beat, count(*) AS n,
       count_if(arrest) AS arrests, count_if(domestic) AS domestic, count_if({_VIOLENT_SQL}) AS violent
FROM current WHERE event_time IS NOT NULL AND year IS NOT NULL AND beat IS NOT NULL GROUP BY ALL
""")


def weekly_beat_lags(current: DataFrame) -> DataFrame:
    """The weekly panel with each measure's values in the previous two observed weeks of the beat.

    The window is partitioned by beat over the pre-aggregated panel, so a
    partition holds one row per observed week of one beat: its size is bounded
    by the calendar, not by the number of incidents.
    """
    panel = weekly_beat_panel(current).select("year", "week", "beat", "n", "arrests", "domestic", "violent")
    return lag_features(panel, "beat", ["year", "week"], PANEL_MEASURES, (1, 2))


def weekly_beat_lags_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_beat_lags(current_at(spark, data_dir, PANEL_COLUMNS))


WEEKLY_BEAT_LAGS_SQL = with_current("""
SELECT year, week, beat, n, arrests, domestic, violent,
  lag1_n, lag2_n, lag1_arrests, lag2_arrests, lag1_violent, lag2_violent, lag1_domestic, lag2_domestic FROM (
  SELECT *,
    lag(n, 1) OVER w AS lag1_n, lag(n, 2) OVER w AS lag2_n,
    lag(arrests, 1) OVER w AS lag1_arrests, lag(arrests, 2) OVER w AS lag2_arrests,
    lag(violent, 1) OVER w AS lag1_violent, lag(violent, 2) OVER w AS lag2_violent,
    lag(domestic, 1) OVER w AS lag1_domestic, lag(domestic, 2) OVER w AS lag2_domestic,
    row_number() OVER w AS rn
  FROM panel WINDOW w AS (PARTITION BY beat ORDER BY year, week))
WHERE rn > 2
""", f"""panel AS (
  SELECT year, CAST(weekofyear(event_time) AS INTEGER) AS week, beat, count(*) AS n,
         count_if(arrest) AS arrests, count_if(domestic) AS domestic, count_if({_VIOLENT_SQL}) AS violent
  FROM current WHERE event_time IS NOT NULL AND year IS NOT NULL AND beat IS NOT NULL GROUP BY ALL)""")
