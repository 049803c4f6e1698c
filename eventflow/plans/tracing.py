"""Following accepted posts to the log, to find records lost on the way.

A message carries a post if both hold the same record: their bodies pass the
same validation and all typed fields are equal.  Records are compared by a
digest of those fields, so only digests and positions are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.json import payload_text
from eventflow.operators.asof import first_at_or_after
from eventflow.operators.validate import validate_posts
from eventflow.plans import common
from eventflow.plans.ingest import VALIDATED_POSTS_SQL
from eventflow.schemas import CONTRACT_FIELDS


def record_digest(record: str = "record") -> Column:
    """Equal for records whose typed fields are all equal."""
    return F.sha2(F.to_json(F.col(record)), 256)


def accepted_records(posts: DataFrame) -> DataFrame:
    """post_id, received_at, unique_id and ``record`` (digest) of the accepted posts."""
    accepted = validate_posts(posts.select("post_id", "received_at", "body")).filter("accepted")
    return accepted.select("post_id", "received_at", F.col("record.unique_id").alias("unique_id"), record_digest().alias("record"))


def logged_records(messages: DataFrame) -> DataFrame:
    """``record`` (digest), logged_at, partition and offset of the messages that
    could carry a post."""
    texts = messages.select("partition", "offset", F.col("timestamp").alias("logged_at"), payload_text("value").alias("body"))
    return validate_posts(texts).filter("accepted").select(record_digest().alias("record"), "logged_at", "partition", "offset")


def trace_posts(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Every accepted post with the place and time of the first message at or
    after its arrival that carries it; all null if the record was lost.  Ties in
    time go to the smaller partition, then the smaller offset.  One message may
    answer for several posts with the same record, such as retries."""
    found = first_at_or_after(
        accepted_records(posts), logged_records(messages), "record", "received_at", ["logged_at", "partition", "offset"]
    )
    return found.select("post_id", "received_at", "partition", "offset", "logged_at")


def trace_posts_to_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each accepted post reached the log."""
    return trace_posts(common.posts(spark, tables_dir), common.log_messages(spark, tables_dir))


# SQL (DuckDB, tables as views under their names) stating where accepted posts
# reached the log: the validation statement over posts and over messages.
_FIELDS_SQL = ", ".join(f'"{f}"' for f in CONTRACT_FIELDS)
_MESSAGES_AS_POSTS_SQL = """FROM (SELECT struct_pack("timestamp", "partition", "offset") AS post_id,
  "timestamp" AS received_at, decode(value) AS body FROM pin_messages WHERE topic = 'Pins' AND value IS NOT NULL)"""

POSTS_AND_MESSAGES_SQL = f"""
WITH posts AS ({VALIDATED_POSTS_SQL} SELECT post_id, received_at, {_FIELDS_SQL} FROM validated WHERE len(reasons) = 0),
messages AS ({VALIDATED_POSTS_SQL.replace("FROM pin_posts", _MESSAGES_AS_POSTS_SQL)}
  SELECT post_id AS place, {_FIELDS_SQL} FROM validated WHERE len(reasons) = 0)"""

SAME_RECORD_SQL = " AND ".join(f'p."{f}" = m."{f}"' for f in CONTRACT_FIELDS)

TRACE_POSTS_TO_LOG_SQL = f"""{POSTS_AND_MESSAGES_SQL}
SELECT post_id, received_at, first."partition" AS "partition", first."offset" AS "offset", first."timestamp" AS logged_at
FROM (SELECT p.post_id, p.received_at, min(m.place) AS first
      FROM posts p LEFT JOIN messages m ON {SAME_RECORD_SQL} AND m.place."timestamp" >= p.received_at
      GROUP BY ALL)
"""
