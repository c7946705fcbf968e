"""Who writes to whom in the mail archive, and whom that makes important."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.time import ntz_epoch_micros
from quarry.operators.latest import latest_by_key
from quarry.session import ensure_checkpoint_dir
from quarry.sources.mail import PARSED_MAIL_SQL, header_addresses, parse_mail, read_mail_files
from quarry.sources.tables import table_path

FOLLOW = 0.85  # share of a rank that goes on to the addresses written to
STEPS = 3  # steps of the ranking between two tests


def mail_contacts(files: DataFrame) -> DataFrame:
    """(sender, recipient, n): messages from one address to another, over the stored copy of each message. Only addresses are
    exchanged, not texts."""
    read = files.select("path", "content", "modified_at", F.get(header_addresses("content", ["from"]), F.lit(0)).alias("sender"),
                        F.array_distinct(header_addresses("content", ["to", "cc", "bcc"])).alias("recipients"))
    kept = parse_mail(read, extra=["sender", "recipients"]).where("reason is null")
    kept = latest_by_key(kept, ["row_key"], ntz_epoch_micros("modified_at"), [], ["sender", "recipients"])
    pairs = kept.where("sender is not null").select("sender", F.explode("recipients").alias("recipient"))
    return pairs.groupBy("sender", "recipient").agg(F.count("*").alias("n"))


def rank_addresses(contacts: DataFrame, precision: float = 2e-5) -> DataFrame:
    """(address, rank) for every address in (sender, recipient, n). The ranks sum to 1. An address passes most of its rank on to those it
    writes to, by number of messages, and the rest, or all if it writes to none, evenly to everyone. Mail to oneself does not count.

    The rank is proportional to a sum over walks of 0, 1, 2, ... messages that end at the address. Each step adds the walks that
    are one message longer. Once every address gets between a and b times as much from a step as from the one before, the same holds for all
    later steps, which bounds what is still to come. The walk ends when the bounds are closer than ``precision``, relative to every rank."""
    ensure_checkpoint_dir(contacts.sparkSession)
    nodes = contacts.select(F.explode(F.array("sender", "recipient")).alias("address")).distinct()
    edges = contacts.where("sender != recipient").select("sender", "recipient", F.col("n").cast("double").alias("n"))
    out = edges.groupBy("sender").agg(F.sum("n").alias("total"))
    edges = edges.join(out, "sender").select("sender", "recipient", (FOLLOW * F.col("n") / F.col("total")).alias("share")).checkpoint()
    ranks = nodes.select("address", F.lit(1.0).alias("total"), F.lit(1.0).alias("step"), F.lit(1.0).alias("last")).checkpoint()
    while True:
        for _ in range(STEPS):
            sent = edges.join(ranks, edges["sender"] == ranks["address"]).select(
                F.col("recipient").alias("address"), (F.col("step") * F.col("share")).alias("step"), F.lit(0.0).alias("total"), F.lit(0.0).alias("last"))
            own = ranks.select("address", F.lit(0.0).alias("step"), "total", F.col("step").alias("last"))
            ranks = sent.union(own).groupBy("address").agg(*[F.sum(c).alias(c) for c in ("step", "total", "last")]).select(
                "address", (F.col("total") + F.col("step")).alias("total"), "step", "last")
        ranks = ranks.checkpoint()
        growth = F.try_divide("step", "last")
        low, high, left = ranks.agg(F.min(growth), F.max(growth), F.max(F.col("step") / F.col("total"))).first()
        if not left:
            rest = 0.0
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)  # all later steps together, as a multiple of this one
            rest = (least + most) / 2
            if (most - least) / 2 * left <= precision:
                break
    found = ranks.select("address", (F.col("total") + rest * F.col("step")).alias("rank"))
    whole = found.agg(F.sum("rank")).first()[0]
    return found.select("address", (F.col("rank") / F.lit(whole)).alias("rank"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail_files(spark, table_path(data_dir, "mail_files"))


def mail_contacts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return mail_contacts(_files(spark, data_dir))


def mail_key_people_at(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return rank_addresses(mail_contacts(_files(spark, data_dir)).checkpoint())


def _addresses_sql(names: str) -> str:
    """DuckDB expression for the addresses in the headers ``names`` of the unfolded header text ``u``."""
    pieces = rf"string_split(array_to_string(regexp_extract_all(u, '(?im)^({names}):([^\n]*)', 2), ','), ',')"
    inner = "CASE WHEN regexp_matches(x, '<[^>]*>') THEN regexp_extract(x, '<([^>]*)>', 1) ELSE x END"
    small = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    trimmed = small.format(rf"regexp_replace({inner}, '^\s+|\s+$', '', 'g')")
    return f"list_filter(list_transform({pieces}, lambda x: {trimmed}), lambda x: contains(x, '@'))"


MAIL_CONTACTS_SQL = rf"""
SELECT sender, recipient, count(*) AS n FROM (
  SELECT ({_addresses_sql('from')})[1] AS sender, unnest(list_distinct({_addresses_sql('to|cc|bcc')})) AS recipient FROM (
    SELECT regexp_replace(h, '\r?\n([ \t])', '\1', 'g') AS u,
           row_number() OVER (PARTITION BY row_key ORDER BY modified_at DESC) AS rn
    FROM ({PARSED_MAIL_SQL}) WHERE has_date AND len(tokens) >= 3)
  WHERE rn = 1)
WHERE sender IS NOT NULL GROUP BY ALL
"""
