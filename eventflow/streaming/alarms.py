"""Alarms for accepted posts that don't reach the log in time.

Posts and log are read as one stream.  A post waits until a message with its
record arrives between its receipt and its deadline.  Once the log has moved past
the deadline, the post raises one alarm; it goes on waiting, since its message may
still be read late, and then the alarm is withdrawn.

Neither side can be dropped by a watermark, as the other may be read at any later
time.  So the waiting posts and the records seen are kept as tables beside the
query's checkpoint, one folder per micro-batch.  A batch reads what the one before
it left and replaces what an earlier attempt at it wrote, so a restart neither
repeats nor loses an alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.json import payload_text
from eventflow.operators.asof import first_at_or_after
from eventflow.operators.validate import validate_posts
from eventflow.plans.tracing import accepted_records, record_digest
from eventflow.sources.tables import read_parquet_or_empty
from eventflow.sources.topic import Topic, read_topic_stream
from eventflow.streaming.jobs import deliver, latest_by_key

HOURS = 24
POST_SCHEMA = "post_id long, received_at timestamp, deadline timestamp, unique_id string, record string, raised boolean"
MARK_SCHEMA = "record string, logged_at timestamp"
EVENT_SCHEMA = "post_id long, received_at timestamp, deadline timestamp, unique_id string, valid boolean, batch_id long"


def posts_and_log(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted posts and all messages as one stream; ``record`` is null for a
    message that can't carry a post."""
    texts = messages.select(F.col("timestamp").alias("logged_at"), payload_text("value").alias("body"))
    carried = F.when(F.col("accepted"), record_digest()).alias("record")
    return accepted_records(posts).unionByName(validate_posts(texts).select("logged_at", carried), allowMissingColumns=True)


def watch_posts(
    spark: SparkSession, posts: DataFrame, topic: Topic, folder: str, checkpoint: str,
    trigger: dict | None = None, hours: int = HOURS, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write to ``folder`` when the alarm for a post becomes valid or is
    withdrawn (see :func:`valid_alarms`)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        kept = lambda kind, n, schema: read_parquet_or_empty(session, f"{checkpoint}/{kind}/batch_id={n}", schema)
        keep = lambda df, kind: df.write.mode("overwrite").parquet(f"{checkpoint}/{kind}/batch_id={batch_id}")
        batch = batch.checkpoint()
        arrived = batch.filter("logged_at is not null and record is not null").select("record", "logged_at").distinct()
        keep(arrived, "records")
        clock = batch.select("logged_at").union(kept("clock", batch_id - 1, "logged_at timestamp")).agg(F.max("logged_at").alias("logged_at"))
        keep(clock, "clock")
        now = kept("clock", batch_id, "logged_at timestamp").first()["logged_at"]

        deadline = F.timestamp_seconds(F.unix_micros("received_at") / 1_000_000 + 3600 * hours)
        fresh = batch.filter("post_id is not null").withColumn("deadline", deadline).withColumn("raised", F.lit(False))
        fresh = fresh.select("post_id", "received_at", "deadline", "unique_id", "record", "raised")
        # New posts may have been logged in any batch so far, waiting ones only in this.
        since = fresh.agg(F.min("received_at")).first()[0]
        seen = read_parquet_or_empty(session, f"{checkpoint}/records", MARK_SCHEMA).filter(F.col("logged_at") >= F.lit(since))
        looked_up = [
            first_at_or_after(waiting, records.select("record", "logged_at"), "record", "received_at", ["logged_at"])
            for waiting, records in ((fresh, seen), (kept("waiting", batch_id - 1, POST_SCHEMA), arrived))
        ]
        found = looked_up[0].unionByName(looked_up[1]).withColumn("_in_time", F.coalesce(F.col("logged_at") <= F.col("deadline"), F.lit(False)))
        found = found.withColumn("_due", F.coalesce(F.col("deadline") < F.lit(now), F.lit(False))).checkpoint()
        keep(found.filter("not _in_time").withColumn("raised", F.col("_due")).select(*fresh.columns), "waiting")
        changed = found.filter("(_in_time and raised) or (not _in_time and _due and not raised)")
        changed = changed.select("post_id", "received_at", "deadline", "unique_id", (~F.col("_in_time")).alias("valid"))
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    messages = read_topic_stream(spark, topic, max_per_trigger)
    return deliver(posts_and_log(posts, messages), write, checkpoint, trigger)


def valid_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The posts that are lost as far as the log has been read."""
    latest = latest_by_key(read_parquet_or_empty(spark, folder, EVENT_SCHEMA).drop("batch"), ["post_id"])
    return latest.filter("valid").select("post_id", "received_at", "deadline", "unique_id")
