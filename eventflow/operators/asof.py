"""As-of joins: the first mark at or after each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import adaptive_time_bucket

BUCKET_SECONDS = 86_400


def first_at_or_after(
    events: DataFrame, marks: DataFrame, key: str, at: str, mark: list[str], bucket_rows: int = 1_000_000
) -> DataFrame:
    """Every event with the ``mark`` columns of the first mark of its key whose
    time is at or after the event's (null if there is none).

    ``at`` names the time of an event, the first of ``mark`` that of a mark; the
    other ``mark`` columns decide ties, smaller first.  An event without a key or
    a time has no mark.

    Events and marks meet in time buckets.  Within one, a running minimum from
    the latest row back gives the next mark; where none is left, it is the first
    of the buckets that follow, which have one summary row each.  A key with very
    many rows gets narrower buckets, so it is spread over tasks."""
    event = F.struct(*[F.col(c) for c in events.columns])
    time, *_ = mark
    both = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), event.alias("_event")).unionByName(
        marks.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            F.col(key).alias("_key"), F.col(time).alias("_at"), F.struct(*mark).alias("_mark")
        ),
        allowMissingColumns=True,
    )
    rows = adaptive_time_bucket(both.checkpoint(), "_key", "_at", "_bucket", BUCKET_SECONDS, bucket_rows)
    later = Window.partitionBy("_key").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("_key", "_bucket").agg(F.min("_mark").alias("_first"))
    buckets = buckets.select("_key", "_bucket", F.min("_first").over(later).alias("_later"))
    # Rows with the event's own time are part of the range.
    onward = Window.partitionBy("_key", "_bucket").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, 0)
    found = (
        rows.withColumn("_next", F.min("_mark").over(onward))
        .filter(F.col("_event").isNotNull())
        .join(buckets, ["_key", "_bucket"], "left")
        .withColumn("_next", F.coalesce("_next", "_later"))
    )
    return found.select("_event.*", *[F.col("_next")[c].alias(c) for c in mark])
