"""Sources and sinks: round trips through files written by the test."""

from __future__ import annotations

import json
import os

from eventflow.schemas import WIRE_SCHEMA
from eventflow.sources.jdbc import jdbc_options
from eventflow.sources.landing import read_landed, read_landing_folder, read_new_landed_stream
from eventflow.sources.topic import Topic, read_topic, write_topic
from eventflow.streaming.jobs import run_to_end

# Pin records made up for the test, one pretty-printed.
RECORDS = [
    {"index": 1, "unique_id": "a", "title": "T1", "category": "art"},
    {"index": 2, "unique_id": "b", "title": "T2", "category": "diy", "extra": True},
]


def _write_objects(folder):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "one.json"), "w") as f:
        f.write(json.dumps(RECORDS[0]))
    with open(os.path.join(folder, "two.json"), "w") as f:
        f.write(json.dumps(RECORDS[1], indent=2))
    with open(os.path.join(folder, "note.txt"), "w") as f:
        f.write("not json")


def test_read_landed_with_schema(spark, scratch):
    _write_objects(scratch)
    rows = read_landed(spark, scratch, WIRE_SCHEMA, glob="*.json").collect()
    assert sorted(r["unique_id"] for r in rows) == ["a", "b"]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert read_landed(spark, empty, WIRE_SCHEMA).count() == 0


def test_read_landing_folder(spark, scratch):
    _write_objects(scratch)
    got = {r["object_name"]: r for r in read_landing_folder(spark, scratch).collect()}
    assert set(got) == {"one.json", "two.json", "note.txt"}
    assert json.loads(got["two.json"]["data"]) == RECORDS[1]
    assert got["note.txt"]["content_type"] == "text/plain"


def test_new_landed_stream_reads_each_file_once(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_objects(src)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        q = (read_new_landed_stream(spark, src, WIRE_SCHEMA).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start())
        run_to_end(q)

    run()
    assert spark.read.parquet(out).count() == 2
    run()
    assert spark.read.parquet(out).count() == 2
    with open(os.path.join(src, "three.json"), "w") as f:
        f.write(json.dumps({"unique_id": "c"}))
    run()
    assert sorted(r["unique_id"] for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_topic_stand_in_round_trip(spark, scratch):
    topic = Topic.files(os.path.join(scratch, "log"))
    # Payloads made up for the test.
    msgs = spark.createDataFrame([(b'{"a": 1}',), (b"[]",)], "value binary")
    write_topic(msgs, topic)
    got = read_topic(spark, topic).collect()
    assert sorted(bytes(r["value"]) for r in got) == sorted([b'{"a": 1}', b"[]"])
    assert all(r["topic"] == "Pins" and r["key"] is None for r in got)


def test_read_topic_offsets(spark, scratch):
    topic = Topic.files(os.path.join(scratch, "log"))
    # Messages made up for the test: five offsets in each of two partitions.
    rows = [(None, b"x", "Pins", p, o, None, 0) for p in (0, 1) for o in range(5)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    df.write.parquet(topic.path)
    got = read_topic(spark, topic, starting={0: 3}, ending={1: 2}).select("partition", "offset").collect()
    assert sorted(tuple(r) for r in got) == [(0, 3), (0, 4), (1, 0), (1, 1)]


def test_kafka_options():
    # Broker address, database URL and credentials are made up for the test.
    t = Topic.kafka("broker:9092", **{"kafka.security.protocol": "SSL"})
    assert t.options == {"kafka.bootstrap.servers": "broker:9092", "kafka.security.protocol": "SSL"}
    assert t.format == "kafka" and t.name == "Pins"
    opts = jdbc_options("jdbc:postgresql://db/pins", "pins", user="u", password="p", driver="org.postgresql.Driver")
    assert opts["dbtable"] == "pins" and opts["driver"] == "org.postgresql.Driver"


def test_kafka_read_and_stream_options():
    import json as _json

    from eventflow.sources.topic import kafka_read_options, kafka_stream_options

    # Broker address made up for the test.
    t = Topic.kafka("broker:9092")
    opts = kafka_read_options(t, starting={0: 5, 1: -2}, ending={0: 9, 1: 7}, min_partitions=64)
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["subscribe"] == "Pins"
    assert _json.loads(opts["startingOffsets"]) == {"Pins": {"0": 5, "1": -2}}
    assert _json.loads(opts["endingOffsets"]) == {"Pins": {"0": 9, "1": 7}}
    assert opts["minPartitions"] == "64"
    assert kafka_read_options(t)["startingOffsets"] == "earliest"
    assert kafka_read_options(t)["endingOffsets"] == "latest"
    stream = kafka_stream_options(t, max_per_trigger=1000)
    assert stream["startingOffsets"] == "earliest" and stream["maxOffsetsPerTrigger"] == "1000"


def test_console_preview_prints_rows(spark, capsys):
    from eventflow.sources.console import preview

    # Rows made up for the test.
    df = spark.createDataFrame([("pin-a", 3), ("pin-b", 5)], "unique_id string, follower_count int")
    preview(df, n=1)
    out = capsys.readouterr().out
    assert "unique_id" in out and "pin-a" in out and "pin-b" not in out


def test_start_filter_keeps_messages_without_partition(spark, scratch):
    topic = Topic.files(os.path.join(scratch, "log"))
    # Payloads made up for the test, written without partition or offset.
    write_topic(spark.createDataFrame([(b'{"a": 1}',)], "value binary"), topic)
    assert read_topic(spark, topic, starting={0: 10}).count() == 1
