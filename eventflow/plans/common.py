"""Shared building blocks of the jobs: the log and its decoded and clean
forms, read from a deployment's tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import decode_messages
from eventflow.schemas import CLEAN_FIELDS, TOPIC
from eventflow.sources.tables import read_table, spread, stream_path
from eventflow.sources.topic import Topic, read_topic

MESSAGES = "pin_messages"
POSTS = "pin_posts"
LANDED = "pin_landed"
SERVING = "pin_serving"
COMMITS = "offset_commits"

# Envelope columns carried by decoded records: the message's identity and time.
MESSAGE_ID = ("partition", "offset", "timestamp")


def log_topic(tables_dir: str) -> Topic:
    """The message log of a deployment, stored with the other tables."""
    return Topic.files(stream_path(tables_dir, MESSAGES), name=TOPIC)


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All messages of the log (bounded read from the earliest offset)."""
    return spread(read_topic(spark, log_topic(tables_dir)))


def decoded_log(
    spark: SparkSession, tables_dir: str, keep=MESSAGE_ID, pos_col: str | None = None
) -> DataFrame:
    """Every record of every message, typed by the wire schema."""
    return decode_messages(log_messages(spark, tables_dir), keep=keep, pos_col=pos_col)


def clean_log(
    spark: SparkSession, tables_dir: str, keep=MESSAGE_ID, pos_col: str | None = None
) -> DataFrame:
    """Clean pin rows of the whole log, with the ``keep`` envelope columns
    (and ``pos_col``) in front."""
    carry = [*keep, pos_col] if pos_col else list(keep)
    return clean_pins(decoded_log(spark, tables_dir, keep=keep, pos_col=pos_col), carry=carry)


def clean_only(df: DataFrame) -> DataFrame:
    """Just the eleven clean columns."""
    return df.select(*CLEAN_FIELDS)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received request bodies."""
    return spread(read_table(spark, tables_dir, POSTS))


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the landing bucket (listing table)."""
    return spread(read_table(spark, tables_dir, LANDED))


def serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table as loaded so far."""
    return read_table(spark, tables_dir, SERVING)


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer progress on the log."""
    return read_table(spark, tables_dir, COMMITS)


def messages_from(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset; partitions
    without a position start at their first message.

    ``positions`` has one row per log partition, a size bounded by the
    topic's partition count, so it is broadcast instead of shuffling the
    log."""
    joined = messages.join(F.broadcast(positions), "partition", "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.filter(keep).drop("start_offset")
