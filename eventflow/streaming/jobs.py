"""Structured Streaming jobs over the message log and the ingest stream.

Every query keeps its progress in a checkpoint folder, so a restarted query
resumes after its last committed micro-batch.  Sinks written through
``foreachBatch`` store each micro-batch under its batch id and overwrite it
when a batch is replayed after a failure, which makes delivery idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.tags import normalized_tags
from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import LANDED_KIND, decode_messages, explode_records, landing_lines
from eventflow.operators.encode import encode_records
from eventflow.operators.validate import accepted_posts, rejected_posts, validate_posts
from eventflow.schemas import POST_SCHEMA
from eventflow.sources.topic import Topic, read_topic_stream, write_topic

BatchWriter = Callable[[DataFrame, int], None]


def clean_stream(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode and clean a stream of messages (stateless, per micro-batch)."""
    return clean_pins(decode_messages(messages, keep=keep), carry=list(keep))


def batch_folder_writer(path: str, fmt: str = "parquet", with_batch_id: bool = False) -> BatchWriter:
    """A micro-batch writer that stores batch ``n`` under ``path/batch_id=n``,
    replacing what a replay of the same batch wrote before."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint")) if with_batch_id else df
        out.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def jdbc_writer(options: dict[str, str], batch_size: int = 10_000, partitions: int | None = None) -> BatchWriter:
    """A micro-batch writer appending to a JDBC table (url, dbtable, user,
    password, driver in ``options``).  A replayed batch is appended again:
    delivery is at least once."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.coalesce(partitions) if partitions else df
        out.write.format("jdbc").options(**options).option("batchsize", str(batch_size)).mode("append").save()

    return write


def deliver(
    df: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that hands each micro-batch to ``writer``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "30 seconds"}`` or ``{"availableNow": True}``); the
    default processes batches as fast as data arrives.  A writer error fails
    the query; on restart the failed batch is run again."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long it takes;
    its error is raised here."""
    query.awaitTermination()


def stream_to_table(
    spark: SparkSession, topic: Topic, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The streaming job: read the log from the earliest offset, decode and
    clean each micro-batch and append its rows to the serving table (one
    folder per batch id, so replays overwrite instead of duplicating)."""
    rows = clean_stream(read_topic_stream(spark, topic))
    return deliver(rows, batch_folder_writer(table_path), checkpoint, trigger)


def deliver_tagged(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stream clean rows to a folder, each row tagged with the id of the
    micro-batch that delivered it."""
    rows = clean_stream(read_topic_stream(spark, topic))
    return deliver(rows, batch_folder_writer(folder, with_batch_id=True), checkpoint, trigger)


def mirror_messages(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Copy the raw message stream, envelope unchanged, to a Parquet folder
    (the file sink is exactly-once through its own commit log)."""
    msgs = read_topic_stream(spark, topic)
    w = msgs.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def windowed_counts(rows: DataFrame, window: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Clean rows per category and tumbling window of message time.  With a
    ``watermark``, windows older than it are closed and late rows dropped;
    without one, every window stays open and late rows update it."""
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    counts = rows.groupBy(F.window("timestamp", window).alias("w"), "category").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "rows"
    )


def latest_by_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Current value per key of an update-mode result stored as batch
    folders: the row from the highest batch id."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    packed = F.max(F.struct("batch_id", *values)).alias("_last")
    latest = batches.groupBy(*keys).agg(packed)
    return latest.select(*keys, *[F.col("_last")[c].alias(c) for c in values])


def windowed_category_counts(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly counts per category, emitted as updates every micro-batch;
    window state lives in the checkpoint and late messages still count."""
    rows = clean_stream(read_topic_stream(spark, topic, max_per_trigger), keep=("timestamp",))
    return deliver(
        windowed_counts(rows), batch_folder_writer(folder, with_batch_id=True), checkpoint, trigger, "update"
    )


def watermarked_category_counts(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str = "2 hours",
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly counts per category emitted once, when the watermark passes
    the end of the window; messages later than the watermark are dropped."""
    rows = clean_stream(read_topic_stream(spark, topic, max_per_trigger), keep=("timestamp",))
    return deliver(windowed_counts(rows, watermark=watermark), batch_folder_writer(folder), checkpoint, trigger)


def first_record_per_pin(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pass on only the first clean record seen for each pin; the ids seen
    are kept in checkpointed state."""
    rows = clean_stream(read_topic_stream(spark, topic)).filter(F.col("unique_id").isNotNull())
    return deliver(rows.dropDuplicates(["unique_id"]), batch_folder_writer(folder), checkpoint, trigger)


def peak_followers(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Each pin's highest follower count seen so far and its clean rows,
    updated every micro-batch from checkpointed per-pin state."""
    rows = clean_stream(read_topic_stream(spark, topic)).filter(F.col("unique_id").isNotNull())
    peaks = rows.groupBy("unique_id").agg(
        F.max("follower_count").alias("peak_follower_count"), F.count(F.lit(1)).alias("rows")
    )
    return deliver(peaks, batch_folder_writer(folder, with_batch_id=True), checkpoint, trigger, "update")


def tag_use(
    spark: SparkSession, topic: Topic, folder: str, checkpoint: str, trigger: dict | None = None, max_per_trigger: int | None = None
) -> StreamingQuery:
    """The use of each tag per UTC day, updated every micro-batch from
    checkpointed state; see :func:`trending_tags`.

    ``daily`` and ``weekly`` add up the rows weighted by their time within the
    day, doubling per day and per week.  Rows without tags count under a null
    tag, for the latest time."""
    rows = clean_stream(read_topic_stream(spark, topic, max_per_trigger), keep=("timestamp",))
    days = F.unix_micros("timestamp") / F.lit(86_400_000_000)
    used = rows.select("timestamp", F.explode_outer(normalized_tags("tag_list")).alias("tag"))
    part = days - F.floor(days)
    use = used.groupBy("tag", F.floor(days).alias("day")).agg(
        F.count(F.lit(1)).alias("uses"), F.sum(F.pow(F.lit(2.0), part)).alias("daily"),
        F.sum(F.pow(F.lit(2.0), part / 7)).alias("weekly"), F.max("timestamp").alias("latest"),
    )
    return deliver(use, batch_folder_writer(folder, with_batch_id=True), checkpoint, trigger, "update")


def trending_tags(use: DataFrame) -> DataFrame:
    """How often each tag is used, and whether it is rising, from the current
    :func:`tag_use`.

    ``recent`` counts every use by half for each day before the latest row,
    ``usual`` for each week.  ``trend`` compares them: about 1 for steady use,
    more for a tag that rises."""
    latest = use.agg(F.max(F.unix_micros("latest")) / F.lit(86_400_000_000)).first()[0]
    age = F.col("day") - F.lit(latest or 0.0)
    sums = use.filter(F.col("tag").isNotNull()).groupBy("tag").agg(
        F.sum("uses").alias("uses"),
        F.sum(F.col("daily") * F.pow(F.lit(2.0), age)).alias("recent"),
        F.sum(F.col("weekly") * F.pow(F.lit(2.0), age / 7)).alias("usual"),
    )
    return sums.withColumn("trend", F.when(F.col("usual") > 0, 7 * F.col("recent") / F.col("usual")))


def read_posts_stream(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Received request bodies as a stream of new files."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def ingest_stream(
    spark: SparkSession,
    posts: DataFrame,
    topic: Topic,
    accepted_folder: str,
    rejects_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The ingest job on a stream of bodies: each micro-batch is validated
    once; accepted records are published to the topic (as JSON messages
    under the batch id, so a replayed batch replaces its own output) and
    kept, rejects are written with their reasons."""

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate_posts(batch).persist()
        try:
            accepted = accepted_posts(validated)
            accepted.write.mode("overwrite").parquet(f"{accepted_folder}/batch_id={batch_id}")
            rejected_posts(validated).write.mode("overwrite").parquet(f"{rejects_folder}/batch_id={batch_id}")
            messages = encode_records(accepted, keep=())
            if topic.format == "kafka":
                write_topic(messages, topic)
            else:
                write_topic(messages, topic, mode="overwrite", path=f"{topic.path}/batch_id={batch_id}")
        finally:
            validated.unpersist()

    return deliver(posts, write, checkpoint, trigger)


def landing_writer(landing: str) -> BatchWriter:
    """A micro-batch writer that lands messages in one pass under
    ``landing/batch_id=n``: payloads that are exactly one JSON value as
    single-line records in ``kind=landed``, the others with their partition,
    offset and text in ``kind=quarantine``.  A replayed batch replaces its
    own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        landing_lines(batch).write.mode("overwrite").partitionBy("kind").text(f"{landing}/batch_id={batch_id}")

    return write


def scheduled_daily_batch(
    spark: SparkSession,
    topic: Topic,
    landing: str,
    sink: str,
    checkpoint_root: str,
    schedule: str | None = "1 day",
) -> tuple[StreamingQuery, StreamingQuery]:
    """The daily batch job as two scheduled streaming queries.

    The first lands new log messages in the landing folder (offsets kept in
    its checkpoint); the second reads landing files no earlier run consumed,
    cleans their records and appends them to the sink.  ``schedule`` is the
    processing-time interval ('1 day' by default); None runs each query once
    over what is available and stops.  Start the second after the first
    finishes its run so a run cleans what it landed."""
    trigger = {"processingTime": schedule} if schedule else {"availableNow": True}
    messages = read_topic_stream(spark, topic)
    land = deliver(messages, landing_writer(landing), f"{checkpoint_root}/land", trigger)
    if not schedule:
        run_to_end(land)
    records = spark.readStream.format("text").load(f"{landing}/batch_id=*/kind={LANDED_KIND}")
    rows = clean_pins(explode_landed_records(records))
    clean = deliver(rows, batch_folder_writer(sink), f"{checkpoint_root}/clean", trigger)
    return land, clean


def explode_landed_records(lines: DataFrame) -> DataFrame:
    """Decode landed JSON-lines records (one JSON document per line)."""
    return explode_records(lines, "value")


def stream_to_jdbc(
    spark: SparkSession,
    topic: Topic,
    options: dict[str, str],
    checkpoint: str,
    trigger: dict | None = None,
    batch_size: int = 10_000,
) -> StreamingQuery:
    """The streaming job with a relational serving table: decode and clean
    each micro-batch of the log and append it over JDBC (``options`` as
    built by :func:`eventflow.sources.jdbc.jdbc_options`).  A failed insert
    fails the query; after a restart the batch is appended again, so
    delivery is at least once."""
    rows = clean_stream(read_topic_stream(spark, topic))
    return deliver(rows, jdbc_writer(options, batch_size), checkpoint, trigger)
