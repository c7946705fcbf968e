"""Mail archive queries: the keyed message table, its quarantine, filtered scans
by user and month, the cell view of the table and per-user monthly counts.

The scan functions work on any message table. Over a stored table written by
``quarry.jobs.ingest_mail`` (Parquet partitioned by month), a month
filter prunes partitions and a user filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import scan_keyed, to_cells
from quarry.sources import mail as mail_source
from quarry.plans.snapshots import read_messages
from quarry.sources.mail import ingest_messages, mail_rejects, read_mail_files
from quarry.sources.tables import table_path

DEFAULT_MONTH = "Jan"

MAIL_INGEST_SQL = mail_source.MAIL_INGEST_SQL
MAIL_REJECTS_SQL = mail_source.MAIL_REJECTS_SQL
SCAN_COLUMNS = ["row_key", "user", "month", "body"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mail_files(spark, table_path(data_dir, "mail_files"))


def mail_ingest_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_messages(_files(spark, data_dir))


def mail_rejects_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return mail_rejects(_files(spark, data_dir))


def busiest_user(messages: DataFrame) -> DataFrame:
    """One row: the user with the most messages, ties by user ascending."""
    counts = messages.groupBy("user").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("user").asc()).limit(1).select("user")


def messages_by_user(messages: DataFrame, user: str | None = None) -> DataFrame:
    """Messages of one user (exact, case-sensitive); by default the busiest user."""
    if user is not None:
        return messages.where(F.col("user") == F.lit(user)).select(*SCAN_COLUMNS)
    # One row by construction, so it is broadcast: the busiest user's rows never meet in one task.
    return messages.join(F.broadcast(busiest_user(messages)), "user", "left_semi").select(*SCAN_COLUMNS)


def messages_by_month(messages: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Messages whose stored month token equals ``month`` exactly, in any year."""
    return messages.where(F.col("month") == F.lit(month)).select(*SCAN_COLUMNS)


def messages_by_user_month(messages: DataFrame, user: str | None = None,
                           month: str = DEFAULT_MONTH) -> DataFrame:
    """Messages of one user in one month: the intersection of the two scans
    (the default user is chosen over the whole table, as in ``messages_by_user``)."""
    in_month = messages.where(F.col("month") == F.lit(month))
    if user is not None:
        return in_month.where(F.col("user") == F.lit(user)).select(*SCAN_COLUMNS)
    return in_month.join(F.broadcast(busiest_user(messages)), "user", "left_semi").select(*SCAN_COLUMNS)


def messages_by_user_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_by_user(ingest_messages(_files(spark, data_dir)))


def messages_by_month_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_by_month(ingest_messages(_files(spark, data_dir)))


def messages_by_user_month_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_by_user_month(ingest_messages(_files(spark, data_dir)))


def message_cells(messages: DataFrame) -> DataFrame:
    """The table as keyed cells: three rows per message ('body:body', 'month:month',
    'user:user') with the message's write time and the cell value."""
    return to_cells(messages, "row_key", "written_at", ["body", "month", "user"])


def message_cells_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_cells(ingest_messages(_files(spark, data_dir)))


def messages_per_user_month(messages: DataFrame) -> DataFrame:
    """Stored messages per (user, month token)."""
    return messages.groupBy("user", "month").agg(F.count(F.lit(1)).alias("n"))


def messages_per_user_month_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages_per_user_month(ingest_messages(_files(spark, data_dir), ["user", "month"]))


def scan_message_table(spark: SparkSession, table: str, user: str | None = None,
                       month: str | None = None) -> DataFrame:
    """Filtered scan of a stored message table: the month filter prunes partitions,
    the user filter is pushed into the Parquet reader."""
    return scan_keyed(read_messages(spark, table, month), SCAN_COLUMNS, {} if user is None else {"user": user})


_MESSAGES_CTE = f"messages AS ({MAIL_INGEST_SQL})"
_TOP_USER = "(SELECT user FROM messages GROUP BY user ORDER BY count(*) DESC, user LIMIT 1)"

MESSAGES_BY_USER_SQL = (f"WITH {_MESSAGES_CTE}\nSELECT row_key, user, month, body FROM messages "
                        f"WHERE user = {_TOP_USER}")
MESSAGES_BY_MONTH_SQL = (f"WITH {_MESSAGES_CTE}\nSELECT row_key, user, month, body FROM messages "
                         "WHERE month = 'Jan'")
MESSAGES_BY_USER_MONTH_SQL = (f"WITH {_MESSAGES_CTE}\nSELECT row_key, user, month, body FROM messages "
                              f"WHERE month = 'Jan' AND user = {_TOP_USER}")
MESSAGE_CELLS_SQL = f"""WITH {_MESSAGES_CTE}
SELECT row_key, 'body:body' AS "column", written_at, body AS value FROM messages
UNION ALL SELECT row_key, 'month:month', written_at, month FROM messages
UNION ALL SELECT row_key, 'user:user', written_at, user FROM messages
"""
MESSAGES_PER_USER_MONTH_SQL = (f"WITH {_MESSAGES_CTE}\nSELECT user, month, count(*) AS n FROM messages "
                               "GROUP BY user, month")
