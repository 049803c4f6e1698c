"""Streaming jobs run to completion over the deployment's tables.

Each function starts its streaming query with an ``availableNow`` trigger
(process everything present, then stop), waits for it and returns the sink's
final contents, so the result can be checked like a batch job's.  State and
output live in a fresh run folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL
from eventflow.plans.tracing import POSTS_AND_MESSAGES_SQL, SAME_RECORD_SQL
from eventflow.schemas import CLEAN_FIELDS, CLEAN_SCHEMA, CONTRACT_FIELDS, ENVELOPE_SCHEMA
from eventflow.session import run_folder
from eventflow.sources.tables import read_parquet_or_empty, stream_path
from eventflow.sources.topic import Topic
from eventflow.streaming import alarms, jobs

ONCE = {"availableNow": True}

# Result schemas, for streams that received no input.
WINDOW_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
WINDOW_BATCHES = T.StructType([*WINDOW_COUNTS.fields, T.StructField("batch_id", T.LongType())])
PEAK_BATCHES = T.StructType(
    [
        T.StructField("unique_id", T.StringType()),
        T.StructField("peak_follower_count", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
TAG_USE_BATCHES = "tag string, day long, uses long, daily double, weekly double, latest timestamp, batch_id long"
ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("post_id", T.LongType())]
    + [T.StructField(f, T.LongType() if f in ("index", "downloaded") else T.StringType()) for f in CONTRACT_FIELDS]
)


def _stream_run(spark: SparkSession, job: str) -> tuple[str, str]:
    run = run_folder(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


def stream_pins_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the log into the serving table and return the appended rows."""
    out, ck = _stream_run(spark, "stream_to_table")
    jobs.run_to_end(jobs.stream_to_table(spark, common.log_topic(tables_dir), out, ck, ONCE))
    return read_parquet_or_empty(spark, out, CLEAN_SCHEMA).select(*CLEAN_FIELDS)


def deliver_clean_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream clean rows to a folder tagged with their micro-batch id."""
    out, ck = _stream_run(spark, "deliver")
    jobs.run_to_end(jobs.deliver_tagged(spark, common.log_topic(tables_dir), out, ck, ONCE))
    tagged = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return read_parquet_or_empty(spark, out, tagged).select(*CLEAN_FIELDS, F.col("batch_id").cast("bigint"))


def scan_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the log as a stream from the earliest offset and return every
    message once, envelope unchanged."""
    out, ck = _stream_run(spark, "scan_topic")
    jobs.run_to_end(jobs.mirror_messages(spark, common.log_topic(tables_dir), out, ck, ONCE))
    return read_parquet_or_empty(spark, out, ENVELOPE_SCHEMA)


def windowed_category_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hourly counts per category after the stream caught up."""
    out, ck = _stream_run(spark, "windowed_counts")
    jobs.run_to_end(jobs.windowed_category_counts(spark, common.log_topic(tables_dir), out, ck, ONCE))
    latest = jobs.latest_by_key(read_parquet_or_empty(spark, out, WINDOW_BATCHES), ["window_start", "category"])
    return latest.select("window_start", "window_end", "category", F.col("rows").cast("bigint").alias("rows"))


def watermarked_category_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts per category emitted once the two-hour watermark
    passed their window (windows still open at the end are not emitted)."""
    out, ck = _stream_run(spark, "watermarked_counts")
    jobs.run_to_end(jobs.watermarked_category_counts(spark, common.log_topic(tables_dir), out, ck, ONCE))
    return read_parquet_or_empty(spark, out, WINDOW_COUNTS).select("window_start", "window_end", "category", "rows")


def stream_dedup_pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per pin: the first one the stream saw."""
    out, ck = _stream_run(spark, "dedup")
    jobs.run_to_end(jobs.first_record_per_pin(spark, common.log_topic(tables_dir), out, ck, ONCE))
    return read_parquet_or_empty(spark, out, CLEAN_SCHEMA).select(*CLEAN_FIELDS)


def pin_peak_followers_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pin, the highest follower count and the clean rows seen."""
    out, ck = _stream_run(spark, "peak_followers")
    jobs.run_to_end(jobs.peak_followers(spark, common.log_topic(tables_dir), out, ck, ONCE))
    latest = jobs.latest_by_key(read_parquet_or_empty(spark, out, PEAK_BATCHES), ["unique_id"])
    return latest.select("unique_id", "peak_follower_count", F.col("rows").cast("bigint").alias("rows"))


def trending_tags_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tags are rising, after the stream caught up."""
    out, ck = _stream_run(spark, "trending_tags")
    jobs.run_to_end(jobs.tag_use(spark, common.log_topic(tables_dir), out, ck, ONCE))
    use = jobs.latest_by_key(read_parquet_or_empty(spark, out, TAG_USE_BATCHES), ["tag", "day"])
    return jobs.trending_tags(use)


def ingest_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job on the bodies as a stream and return the accepted
    records."""
    run = run_folder(spark, "ingest_stream")
    posts = jobs.read_posts_stream(spark, stream_path(tables_dir, common.POSTS))
    query = jobs.ingest_stream(
        spark, posts, Topic.files(f"{run}/log"), f"{run}/accepted", f"{run}/rejects", f"{run}/checkpoint", ONCE
    )
    jobs.run_to_end(query)
    return read_parquet_or_empty(spark, f"{run}/accepted", ACCEPTED_SCHEMA).drop("batch_id")


def lost_post_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted posts that didn't reach the log within a day, after watching
    posts and log as streams to their ends."""
    out, ck = _stream_run(spark, "lost_posts")
    posts = jobs.read_posts_stream(spark, stream_path(tables_dir, common.POSTS))
    jobs.run_to_end(alarms.watch_posts(spark, posts, common.log_topic(tables_dir), out, ck, ONCE))
    return alarms.valid_alarms(spark, out)


# SQL (DuckDB, tables as views under their names) stating the final results
# of the streams whose result does not depend on how input was batched.
STREAM_PINS_TO_TABLE_SQL = LOG_RECORDS_SQL + """
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded
FROM clean
"""

SCAN_TOPIC_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM pin_messages WHERE topic = 'Pins'
"""

WINDOWED_CATEGORY_COUNTS_STREAM_SQL = LOG_RECORDS_SQL + """
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       category, count(*) AS "rows"
FROM clean GROUP BY 1, 2, 3
"""

PIN_PEAK_FOLLOWERS_STREAM_SQL = LOG_RECORDS_SQL + """
SELECT unique_id, max(follower_count) AS peak_follower_count, count(*) AS "rows"
FROM clean WHERE unique_id IS NOT NULL GROUP BY unique_id
"""

LOST_POST_ALARM_SQL = f"""{POSTS_AND_MESSAGES_SQL}
SELECT post_id, received_at, received_at + INTERVAL 24 HOURS AS deadline, unique_id FROM posts p
WHERE received_at + INTERVAL 24 HOURS < (SELECT max("timestamp") FROM pin_messages WHERE topic = 'Pins')
  AND NOT EXISTS (FROM messages m WHERE {SAME_RECORD_SQL}
                  AND m.place."timestamp" BETWEEN p.received_at AND p.received_at + INTERVAL 24 HOURS)
"""

TRENDING_TAGS_STREAM_SQL = LOG_RECORDS_SQL + """
, ages AS (
  SELECT (epoch_us(max("timestamp") OVER ()) - epoch_us("timestamp")) / 86400000000.0 AS d,
         list_distinct(list_transform(string_split(coalesce(tag_list, ''), ','), lambda t: lower(trim(t)))) AS tags
  FROM clean
)
SELECT tag, count(*) AS uses, sum(pow(0.5, d)) AS recent, sum(pow(0.5, d / 7)) AS usual,
       7 * sum(pow(0.5, d)) / nullif(sum(pow(0.5, d / 7)), 0) AS trend
FROM (SELECT d, unnest(tags) AS tag FROM ages) WHERE tag NOT IN ('', 'no tags available') GROUP BY tag
"""
