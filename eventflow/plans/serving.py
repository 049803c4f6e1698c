"""Jobs that maintain the serving table of clean pins: append, upsert of
each pin's latest record, removal of replay duplicates and a partitioned
export for readers that prune folders.

The serving table is a versioned table (see
:mod:`eventflow.sources.versioned`): rewrites become visible in one step and
never overwrite the files they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import utc_day
from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import decode_messages
from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL, latest_snapshot
from eventflow.plans.landing import bounded_read
from eventflow.schemas import CLEAN_FIELDS, CLEAN_SCHEMA, STREAM_GROUP
from eventflow.session import run_folder
from eventflow.sources.commits import commit_offsets, own_commits, positions_of
from eventflow.sources.topic import Topic
from eventflow.sources.versioned import append_version, read_versioned, write_version


def append_rows(rows: DataFrame, table_root: str) -> DataFrame:
    """Append clean rows to the serving table; existing rows are untouched.
    Returns the table's full contents after the append."""
    append_version(rows.select(*CLEAN_FIELDS), table_root)
    return read_versioned(rows.sparkSession, table_root)


def merge_latest(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Every row of ``latest`` (one per pin) plus every ``current`` row whose
    pin id is NULL or has no row in ``latest``.

    The anti join on pin id lets adaptive execution split a pin with very
    many serving rows across tasks (skew join handling)."""
    keep = current.join(latest.select("unique_id"), "unique_id", "left_anti")
    return latest.select(*CLEAN_FIELDS).unionByName(keep.select(*CLEAN_FIELDS))


def upsert_latest(current: DataFrame, latest: DataFrame, table_root: str) -> DataFrame:
    """Merge the latest records into the serving table as a new version
    (atomic for readers; rerunning with the same input gives the same
    table)."""
    write_version(merge_latest(current, latest), table_root)
    return read_versioned(current.sparkSession, table_root)


def upsert_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each pin's latest clean record of the log into the serving
    table, written as a new version in a fresh table folder."""
    root = run_folder(spark, "serving_upsert")
    # The snapshot is both the new rows and the anti-join keys; it is
    # materialised once so the log is decoded once.
    latest = latest_snapshot(spark, tables_dir).checkpoint()
    return upsert_latest(common.serving(spark, tables_dir), latest, root)


def dedupe_rows(current: DataFrame, table_root: str) -> DataFrame:
    """Rewrite the table with one row per distinct row (all columns, NULLs
    equal, text compared exactly).  Duplicates are collapsed map-side
    before the shuffle, so a row replayed very often costs little."""
    write_version(current.select(*CLEAN_FIELDS).distinct(), table_root)
    return read_versioned(current.sparkSession, table_root)


def dedupe_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove exact duplicate rows left by at-least-once appends."""
    return dedupe_rows(common.serving(spark, tables_dir), run_folder(spark, "serving_dedupe"))


EXPORT_SCHEMA = T.StructType(
    [*CLEAN_SCHEMA.fields, T.StructField("event_date", T.DateType()), T.StructField("category_text", T.StringType())]
)


def export_partitioned(rows: DataFrame, path: str) -> DataFrame:
    """Write clean rows with ``event_date`` as Parquet partitioned by
    category and event date, replacing only the partitions present in this
    write.  A rebalance before the write keeps files few per partition while
    adaptive execution splits a partition that is too large.

    Folder names can't tell an empty category from a missing one, so the
    files hold the exact text as ``category_text``; the rows returned have it
    as ``category``.  Readers that prune folders filter on ``category`` of
    the files."""
    (
        rows.withColumn("category_text", F.col("category")).hint("rebalance", "category", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("category", "event_date")
        .parquet(path)
    )
    spark = rows.sparkSession
    table = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    exact = table.withColumn("category", F.col("category_text"))
    return exact.select(*CLEAN_FIELDS, "event_date")


def export_clean_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the log's clean rows partitioned by category and UTC day of
    the message, and read the table back."""
    rows = common.clean_log(spark, tables_dir, keep=("timestamp",))
    dated = rows.select(*CLEAN_FIELDS, utc_day("timestamp").alias("event_date"))
    return export_partitioned(dated, f"{run_folder(spark, 'export')}/pins")


def resume_from_commits(
    spark: SparkSession,
    topic: Topic,
    commit_history: DataFrame,
    table_root: str,
    commit_root: str,
    group_id: str = STREAM_GROUP,
) -> DataFrame:
    """Restart the stream job from ``group_id``'s committed positions: clean
    the messages at or after each partition's position (partitions without a
    commit start at their first message), append them to the serving table,
    then commit the new end offsets.  Messages before a position give
    nothing, however late their timestamps.  A second restart with no new
    messages appends nothing.  Returns the appended rows."""
    history = commit_history.unionByName(own_commits(spark, commit_root))
    messages, ends = bounded_read(spark, topic, positions_of(history, group_id, topic.name))
    rows = clean_pins(decode_messages(messages, keep=())).checkpoint()
    append_version(rows, table_root)
    commit_offsets(spark, commit_root, group_id, topic.name, ends)
    return rows


def resume_stream_after_stop(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Restart the stream job after a stop, resuming from the stream
    group's commits.

    With ``state_dir`` the serving table and commits are kept there, so the
    next run appends only what came since; without it each run starts anew."""
    run = state_dir or run_folder(spark, "resume_stream")
    return resume_from_commits(
        spark, common.log_topic(tables_dir), common.commits(spark, tables_dir), f"{run}/serving", f"{run}/commits"
    )


# SQL (DuckDB, tables as views under their names) stating what dedupe_serving_table returns.
DEDUPE_SERVING_TABLE_SQL = """
SELECT DISTINCT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video,
       image_src, save_location, category, downloaded
FROM pin_serving
"""

UPSERT_SERVING_TABLE_SQL = LOG_RECORDS_SQL + """
SELECT * FROM snapshot
UNION ALL
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded
FROM pin_serving s
WHERE s.unique_id IS NULL OR s.unique_id NOT IN (SELECT unique_id FROM snapshot)
"""

EXPORT_CLEAN_PARTITIONED_SQL = LOG_RECORDS_SQL + """
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM clean
"""
