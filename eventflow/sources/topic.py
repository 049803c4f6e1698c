"""The message log: read it as a bounded table or an unbounded stream, and
publish to it.

A ``Topic`` names either a Kafka topic (``kafka.bootstrap.servers`` and other
``kafka.*`` options) or a folder of Parquet files holding the same envelope
columns (``key, value, topic, partition, offset, timestamp, timestampType``),
which stands in for the broker where no Kafka connector is deployed.  The
Kafka path needs ``org.apache.spark:spark-sql-kafka-0-10`` on the classpath.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.schemas import ENVELOPE_SCHEMA, TOPIC

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)


@dataclass(frozen=True)
class Topic:
    name: str = TOPIC
    format: str = "kafka"
    path: str | None = None
    glob: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, name: str = TOPIC, **options: str) -> Topic:
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        return Topic(name=name, format="kafka", options=opts)

    @staticmethod
    def files(path: str, name: str = TOPIC, glob: str | None = None) -> Topic:
        """A Parquet folder with envelope columns; ``glob`` selects files."""
        return Topic(name=name, format="parquet", path=path.rstrip("/"), glob=glob)


# Kafka's mark for the first message a partition still holds.
EARLIEST = -2


def _kafka_offsets(topic: str, offsets: dict[int, int]) -> str:
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def kafka_read_options(
    topic: Topic,
    starting: dict[int, int] | None = None,
    ending: dict[int, int] | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options of a bounded Kafka read of ``topic`` between offsets.

    Kafka wants every partition named, so ``ending`` has them all (see
    :func:`topic_ends`), and those without a start begin at their first message."""
    if starting and ending:
        starting = {p: starting.get(p, EARLIEST) for p in ending}
    opts = {
        **topic.options,
        "subscribe": topic.name,
        "startingOffsets": _kafka_offsets(topic.name, starting) if starting else "earliest",
        "endingOffsets": _kafka_offsets(topic.name, ending) if ending else "latest",
    }
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_stream_options(
    topic: Topic, max_per_trigger: int | None = None, min_partitions: int | None = None
) -> dict[str, str]:
    """Options of a Kafka stream of ``topic`` from the earliest offset."""
    opts = {**topic.options, "subscribe": topic.name, "startingOffsets": "earliest"}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def _start_filter(starts: dict[int, int]) -> Column:
    """Messages at or after their partition's start; partitions without a
    start (and messages a file log wrote without a partition) are read from
    their first message."""
    cond = F.col("partition").isNull() | ~F.col("partition").isin(list(starts))
    for p, o in starts.items():
        cond = cond | ((F.col("partition") == p) & (F.col("offset") >= o))
    return cond


def topic_ends(spark: SparkSession, topic: Topic, starting: dict[int, int] | None = None) -> dict[int, int]:
    """One past the last offset of each partition, as it is now.

    Kafka's own client, which comes with the Spark connector, is asked for the
    partitions and their ends.  A file log is read for its offsets alone; there,
    partitions without a message from ``starting`` on are left out."""
    if topic.format == "kafka":
        return broker_ends(spark.sparkContext._jvm, topic)
    rows = (
        read_topic(spark, topic, starting=starting)
        .filter(F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("end"))
    )
    return {r["partition"]: r["end"] for r in rows.collect()}


def broker_ends(jvm, topic: Topic) -> dict[int, int]:
    """End offset of every partition of a Kafka topic, empty ones included."""
    settings = jvm.java.util.HashMap()
    for name, value in topic.options.items():
        if name.startswith("kafka."):
            settings.put(name.removeprefix("kafka."), value)
    for part in ("key", "value"):
        settings.put(f"{part}.deserializer", "org.apache.kafka.common.serialization.ByteArrayDeserializer")
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings)
    try:
        partitions = jvm.java.util.ArrayList()
        for info in consumer.partitionsFor(topic.name):
            partitions.add(jvm.org.apache.kafka.common.TopicPartition(topic.name, info.partition()))
        ends = consumer.endOffsets(partitions)
        return {p.partition(): int(ends.get(p)) for p in partitions}
    finally:
        consumer.close()


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting: dict[int, int] | None = None,
    ending: dict[int, int] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The messages of a topic as a bounded DataFrame.

    ``starting`` maps partitions to the first offset to read (partitions not
    named start at their first message); ``ending`` maps partitions to the first
    offset not read (default: the log end when the job starts).  ``min_partitions``
    splits large log partitions over more Spark tasks."""
    if topic.format == "kafka":
        if starting and not ending:
            ending = topic_ends(spark, topic)
        opts = kafka_read_options(topic, starting, ending, min_partitions)
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    df = reader.parquet(topic.path).filter(F.col("topic") == topic.name)
    if starting:
        df = df.filter(_start_filter(starting))
    if ending:
        for p, o in ending.items():
            df = df.filter(F.col("partition").isNull() | (F.col("partition") != p) | (F.col("offset") < o))
    return df


def read_topic_stream(
    spark: SparkSession,
    topic: Topic,
    max_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The messages of a topic as an unbounded stream from the earliest
    offset; progress is kept by the query's checkpoint, so a restarted query
    resumes after its last committed batch.  ``max_per_trigger`` bounds a
    micro-batch; ``min_partitions`` splits log partitions over more tasks."""
    if topic.format == "kafka":
        opts = kafka_stream_options(topic, max_per_trigger, min_partitions)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(topic.path).filter(F.col("topic") == topic.name)


def _as_messages(df: DataFrame, topic: Topic) -> DataFrame:
    key = F.col("key") if "key" in df.columns else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"), F.lit(topic.name).alias("topic"))


def file_envelope(df: DataFrame, topic: Topic) -> DataFrame:
    """Messages in the full envelope of the file stand-in: null partition and
    offset (a file log assigns none) and the write time as create time."""
    return _as_messages(df, topic).select(
        "key",
        "value",
        "topic",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(df: DataFrame, topic: Topic, mode: str = "append", path: str | None = None) -> None:
    """Publish ``value`` (and ``key``, when present) to the topic.

    Kafka assigns partitions and offsets; a failed send fails the job.  The
    file stand-in writes the messages in the envelope of
    :func:`file_envelope` (appended by default, or to ``path`` under the log
    folder with another ``mode``)."""
    if topic.format == "kafka":
        _as_messages(df, topic).write.format("kafka").options(**topic.options).save()
        return
    file_envelope(df, topic).write.mode(mode).parquet(path or topic.path)


def topic_stream_writer(df: DataFrame, topic: Topic):
    """A ``DataStreamWriter`` that publishes a streaming frame to the topic."""
    if topic.format == "kafka":
        return _as_messages(df, topic).writeStream.format("kafka").options(**topic.options)
    return file_envelope(df, topic).writeStream.format("parquet").option("path", topic.path)
