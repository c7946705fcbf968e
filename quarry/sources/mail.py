"""Mail archive files: parsing into a keyed message table.

Each file is ``maildir/<user>/<name>``: headers, an empty line, the body. The
row key is ``<user>/<name>``. The month token is the third space-separated
token of the Date header value (found by case-insensitive name). Files without
a Date header, or with fewer than three tokens in it, go to quarantine. The
archive may hold several copies of a file: the latest accepted copy wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quarry.functions.time import ntz_epoch_micros
from quarry.operators.latest import latest_by_key
from quarry.sources.tables import read_raw

MAIL_FILES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("content", StringType()),
    StructField("modified_at", TimestampNTZType()),
])

MESSAGE_COLUMNS = ["row_key", "user", "month", "body", "written_at"]

# A header line named Date, any case; its value up to the line end.
_DATE = r"(?im)^date:([^\r\n]*)"


def read_mail_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_raw(spark, path, MAIL_FILES_SCHEMA, fmt)


def read_mail_tree(spark: SparkSession, root: str) -> DataFrame:
    """A mail folder tree (``<root>/<user>/<file>``) as (path, content, modified_at):
    one row per file, read whole and in parallel; the path is made relative to the
    tree's parent so the last two segments are user and file name. Spark skips
    files whose names start with '_' or '.'."""
    files = spark.read.text(f"{root}/*/*", wholetext=True)
    full = F.col("_metadata.file_path")
    rel = F.regexp_extract(F.url_decode(F.replace(full, F.lit("+"), F.lit("%2B"))), r"([^/]+/[^/]+/[^/]+)\z", 1)
    return files.select(rel.alias("path"), F.col("value").alias("content"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"))


def split_headers(content: str) -> tuple[F.Column, F.Column]:
    """(headers, body) of a message: headers end at the first empty line (LF or CRLF
    line ends) and keep their last line end; the body is everything after the empty
    line, unchanged. An empty first line means no headers; a message without an
    empty line is all headers. Only the text up to the first empty line is searched."""
    c = F.col(content)
    lf, crlf = F.instr(c, "\n\n"), F.instr(c, "\n\r\n")
    # the earlier of the two blank-line markers; 0 when neither occurs
    at = F.when((lf > 0) & ((crlf == 0) | (lf < crlf)), lf).otherwise(crlf)
    width = F.when(at == lf, F.lit(2)).otherwise(F.lit(3))
    starts_lf, starts_crlf = c.startswith("\n"), c.startswith("\r\n")
    headers = (F.when(starts_lf | starts_crlf, F.lit(""))
               .when(at > 0, F.substring(c, F.lit(1), at))
               .otherwise(c))
    body = (F.when(starts_lf, F.substring(c, F.lit(2), F.length(c)))
            .when(starts_crlf, F.substring(c, F.lit(3), F.length(c)))
            .when(at > 0, F.substring(c, at + width, F.length(c)))
            .otherwise(F.lit("")))
    return headers, body


def header_addresses(content: str, names: Sequence[str]) -> F.Column:
    """Mail addresses in the headers ``names`` (any case, repeated headers in order) of a message, in lower case (A-Z).

    Lines that begin with a space or tab continue the header before them. A list is cut at commas; the address of a piece is
    what stands in its first <...>, else the whole piece. Pieces without an @ are skipped."""
    headers = F.regexp_replace(split_headers(content)[0], r"\r?\n([ \t])", "$1")
    lists = F.regexp_extract_all(headers, F.lit(rf"(?imd)^(?:{'|'.join(names)}):([^\n]*)"), F.lit(1))

    def address(piece: F.Column) -> F.Column:
        inner = F.when(piece.rlike("<[^>]*>"), F.regexp_extract(piece, "<([^>]*)>", 1)).otherwise(piece)
        return F.translate(F.regexp_replace(inner, r"\A\s+|\s+\z", ""), ascii_uppercase, ascii_lowercase)

    return F.filter(F.transform(F.split(F.array_join(lists, ","), ","), address), lambda a: a.contains("@"))


def parse_mail(files: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every copy with row_key, user, month, body, modified_at and a reject reason
    ('no_date' or 'short_date', NULL when accepted)."""
    user = F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1)
    name = F.regexp_extract("path", r"([^/]*)\z", 1)
    headers, body = split_headers("content")
    df = files.select(F.concat_ws("/", user, name).alias("row_key"), user.alias("user"),
                      "modified_at", headers.alias("_h"), body.alias("body"), *extra)
    has_date = F.col("_h").rlike(_DATE)
    value = F.regexp_replace(F.regexp_extract("_h", _DATE, 1), r"\A\s+|\s+\z", "")
    tokens = F.split(value, " ", -1)
    reason = F.when(~has_date, F.lit("no_date")).when(F.size(tokens) < 3, F.lit("short_date"))
    return df.select("row_key", "user", F.when(has_date, F.get(tokens, 2)).alias("month"), "body", "modified_at",
                     reason.alias("reason"), *extra)


def accepted_messages(files: DataFrame) -> DataFrame:
    """Accepted copies as (row_key, user, month, body, written_at), all copies kept."""
    return (parse_mail(files).where(F.col("reason").isNull())
            .select("row_key", "user", "month", "body", F.col("modified_at").alias("written_at")))


def keep_latest_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per row_key: the copy with the latest written_at (exact repeats collapse).
    ``columns`` limits the carried columns (a body need not cross the shuffle when a
    query only counts)."""
    wanted = [c for c in MESSAGE_COLUMNS if columns is None or c in columns or c == "row_key"]
    values = ["written_at"] + [c for c in ("user", "month", "body") if c in wanted]
    return latest_by_key(messages, ["row_key"], ntz_epoch_micros("written_at"), [], values).select(*wanted)


def ingest_messages(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The keyed message table: latest accepted copy per row_key (optionally only ``columns``)."""
    return keep_latest_messages(accepted_messages(files), columns)


def mail_rejects(files: DataFrame) -> DataFrame:
    """Distinct rejected copies (row_key, user, modified_at, reason)."""
    return (parse_mail(files).where(F.col("reason").isNotNull())
            .select("row_key", "user", "modified_at", "reason").distinct())


def upsert_messages(current: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Merge a batch of mail files into a keyed message table.

    Per row_key the accepted copy with the latest written_at wins; on equal times
    the batch copy wins. The caller writes the result to a new location, never over
    the table it read.
    """
    incoming = accepted_messages(batch_files).withColumn("_src", F.lit(0))
    stored = current.select(*MESSAGE_COLUMNS).withColumn("_src", F.lit(1))
    both = stored.unionByName(incoming)
    return latest_by_key(both, ["row_key"], ntz_epoch_micros("written_at"), [F.col("_src")],
                         ["written_at", "user", "month", "body"]).select(*MESSAGE_COLUMNS)


PARSED_MAIL_SQL = r"""
SELECT row_key, user, modified_at, body, h,
       regexp_matches(h, '(?im)^date:') AS has_date,
       string_split(trim(regexp_extract(h, '(?im)^date:([^\r\n]*)', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), ' ') AS tokens
FROM (
  SELECT regexp_extract(path, '([^/]*)/[^/]*$', 1) || '/' || regexp_extract(path, '([^/]*)$', 1) AS row_key,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS user, modified_at,
         CASE WHEN regexp_matches(content, '(?s)^(|.*?\r?\n)\r?\n(.*)$')
              THEN regexp_extract(content, '(?s)^(|.*?\r?\n)\r?\n(.*)$', 1) ELSE content END AS h,
         CASE WHEN regexp_matches(content, '(?s)^(|.*?\r?\n)\r?\n(.*)$')
              THEN regexp_extract(content, '(?s)^(|.*?\r?\n)\r?\n(.*)$', 2) ELSE '' END AS body
  FROM mail_files)
"""

MAIL_INGEST_SQL = f"""
SELECT row_key, user, month, body, written_at FROM (
  SELECT row_key, user, tokens[3] AS month, body, modified_at AS written_at,
         row_number() OVER (PARTITION BY row_key ORDER BY modified_at DESC, user, tokens[3], body) AS rn
  FROM ({PARSED_MAIL_SQL}) WHERE has_date AND len(tokens) >= 3)
WHERE rn = 1
"""

MAIL_REJECTS_SQL = f"""
SELECT DISTINCT row_key, user, modified_at,
       CASE WHEN NOT has_date THEN 'no_date' ELSE 'short_date' END AS reason
FROM ({PARSED_MAIL_SQL}) WHERE NOT has_date OR len(tokens) < 3
"""
