"""Ordered scans per key that stay balanced when one key is huge.

A window partitioned by key alone sends every row of a key to one task, so a
pin holding a third of the log, or a log partition with billions of
messages, would run in a single task.  Here rows are cut into buckets (time
or offset ranges) within each key.  Windows run per (key, bucket), and a
per-bucket summary, reduced map-side by partial aggregation, carries what a
bucket needs from its neighbours.  The summary has one row per occupied
bucket, so its own per-key window stays small however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_neighbors(
    df: DataFrame,
    keys: list[str],
    bucket: str,
    order: list[str],
    value: str,
    with_prev: bool = True,
    with_next: bool = False,
    with_ordinal: bool = False,
) -> DataFrame:
    """Add the neighbours of each row in ``order`` within its key.

    Adds ``prev_<value>`` and/or ``next_<value>`` (NULL at the ends) and,
    with ``with_ordinal``, ``ordinal`` (1-based position of the row within
    its key) and ``key_rows`` (rows of the key).  ``order`` must be unique
    within a key and ``bucket`` must not decrease along ``order``.
    """
    w_in = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = df.withColumn("_rn", F.row_number().over(w_in))
    if with_prev:
        rows = rows.withColumn("_prev_in", F.lag(value).over(w_in))
    if with_next:
        rows = rows.withColumn("_next_in", F.lead(value).over(w_in))

    ordered = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    # A partial aggregate of the input: each map task sends one summary row
    # per (key, bucket).  Callers whose input is expensive to compute pass a
    # materialised frame.
    summary = df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
    )
    w_b = Window.partitionBy(*keys).orderBy(bucket)
    cols = [*keys, bucket, "_n"]
    summary = summary.select(
        *cols,
        F.lag("_last").over(w_b)["_v"].alias("_prev_b"),
        F.lead("_first").over(w_b)["_v"].alias("_next_b"),
        F.coalesce(
            F.sum("_n").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_key_rows"),
    )
    out = rows.join(summary, [*keys, bucket])
    extra: list[Column] = []
    if with_prev:
        extra.append(
            F.when(F.col("_rn") == 1, F.col("_prev_b")).otherwise(F.col("_prev_in")).alias(f"prev_{value}")
        )
    if with_next:
        extra.append(
            F.when(F.col("_rn") == F.col("_n"), F.col("_next_b"))
            .otherwise(F.col("_next_in"))
            .alias(f"next_{value}")
        )
    if with_ordinal:
        extra.append((F.col("_before") + F.col("_rn")).alias("ordinal"))
        extra.append(F.col("_key_rows").alias("key_rows"))
    return out.select(*df.columns, *extra)


def running_max_before(
    df: DataFrame, keys: list[str], bucket: str, order: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key with a
    smaller ``order`` (NULL for the first row)."""
    w_in = (
        Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = df.withColumn("_in", F.max(value).over(w_in))
    summary = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, F.max("_bmax").over(w_b).alias("_before"))
    joined = rows.join(summary, [*keys, bucket])
    return joined.select(*df.columns, F.greatest("_in", "_before").alias(out))


def gap_sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int) -> DataFrame:
    """Split each key's timestamps into sessions separated by gaps of at
    least ``gap_seconds``.

    Rows are first summarised per (key, gap-wide time bucket): two times in
    one bucket are less than a gap apart, so a bucket never splits and only
    the summaries need ordering.  Returns keys, ``session_start`` (first
    time), ``last_ts`` and ``records``.
    """
    gap_us = gap_seconds * 1_000_000
    b = F.floor(F.unix_micros(F.col(ts)) / F.lit(gap_us))
    summary = (
        df.withColumn("_b", b)
        .groupBy(*keys, "_b")
        .agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts = F.when(
        prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) >= F.lit(gap_us)), 1
    ).otherwise(0)
    marked = summary.withColumn("_start", starts)
    marked = marked.withColumn(
        "_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy(*keys, "_sid").agg(
        F.min("_lo").alias("session_start"),
        F.max("_hi").alias("last_ts"),
        F.sum("_n").alias("records"),
    ).drop("_sid")


# Largest number of hot keys whose bucket widths are broadcast; above it the
# widths are joined by a shuffle instead.
BROADCAST_HOT_KEYS = 1_000_000


def adaptive_time_bucket(
    df: DataFrame,
    key: str,
    ts: str,
    out: str,
    default_seconds: int,
    target_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: a time bucket index per row whose width adapts to the key.

    Keys with at most ``target_rows`` rows use ``default_seconds``-wide
    buckets.  A hotter key gets buckets narrow enough to hold about
    ``target_rows`` rows each (its time span divided by its rows over the
    target), so an ordered scan per (key, bucket) stays bounded however many
    rows one key holds.  There are at most total_rows / target_rows hot
    keys; their widths are broadcast when that count is under
    ``BROADCAST_HOT_KEYS`` and shuffled otherwise."""
    us = F.unix_micros(F.col(ts))
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(us).alias("_lo"), F.max(us).alias("_hi")
    )
    hot = stats.filter(F.col("_n") > target_rows).select(
        key,
        F.greatest(
            F.lit(1),
            F.floor((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(target_rows))),
        ).alias("_width"),
    )
    hot = hot.checkpoint()
    ship = F.broadcast if hot.count() <= BROADCAST_HOT_KEYS else (lambda d: d)
    joined = df.join(ship(hot), key, "left")
    width = F.coalesce(F.col("_width"), F.lit(default_seconds * 1_000_000))
    return joined.withColumn(out, F.floor(us / width)).drop("_width")
