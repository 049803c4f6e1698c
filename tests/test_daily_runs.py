"""Daily runs that are killed between their steps, and Kafka positions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from eventflow.plans import daily
from eventflow.schemas import ENVELOPE_SCHEMA, LANDED_SCHEMA
from eventflow.sources.topic import Topic, kafka_read_options, read_topic, topic_ends
from eventflow.sources.tables import path_exists

NOON = dt.datetime(2026, 2, 3, 12, tzinfo=dt.timezone.utc)


def _log(spark, path, offsets):
    """Messages made up for the test: one pin each, named by its place."""
    rows = [(None, b'{"unique_id": "%d-%d", "title": "t"}' % (p, o), "Pins", p, o, NOON, 0) for p, o in offsets]
    rows += [(None, b"not json", "Pins", p, o - 1, NOON, 0) for p, o in offsets[:1]]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(path)
    return Topic.files(path)


def _pins(rows):
    return Counter((r["unique_id"], r["run"]) for r in rows.collect())


class Killed(Exception):
    pass


@pytest.mark.parametrize("step", ["jsonl_objects", "unread_objects", "clean_objects", "write_version", "remove_folder"])
def test_killed_run_loses_and_repeats_nothing(spark, scratch, monkeypatch, step):
    log, state = f"{scratch}/log", f"{scratch}/state"
    bucket = [("a.json", "application/json", NOON, '{"unique_id": "bucket", "title": "t"}')]
    run = lambda topic: daily.daily_run(
        spark, topic, state, bucket=spark.createDataFrame(bucket, LANDED_SCHEMA), remove_landed=True
    )
    run(_log(spark, log, [(0, 1), (1, 5)]))
    topic = _log(spark, log, [(0, 2), (2, 0)])
    bucket.append(("b.json", "application/json", NOON, '{"unique_id": "later", "title": "t"}'))

    def killed(*args):
        raise Killed

    with monkeypatch.context() as patch:
        patch.setattr(daily, step, killed)
        with pytest.raises(Killed):
            run(topic)
    first = {("0-1", 1): 1, ("1-5", 1): 1, ("bucket", 1): 1}
    second = {("0-2", 2): 1, ("2-0", 2): 1, ("later", 2): 1}
    committed = step == "remove_folder"
    assert _pins(daily.sink_rows(spark, state)) == (first | second if committed else first)
    run(topic)
    assert _pins(daily.sink_rows(spark, state)) == first | second
    assert run(topic).count() == 0


def test_landed_records_go_only_when_asked(spark, scratch):
    topic = _log(spark, f"{scratch}/log", [(0, 1)])
    for remove in (False, True):
        state = f"{scratch}/state{remove}"
        daily.daily_run(spark, topic, state, remove_landed=remove)
        landing = daily.committed_runs(spark, state).first()["landing"]
        assert path_exists(spark, daily.landed_folder(landing)) != remove
        assert json.loads(spark.read.text(daily.quarantine_folder(landing)).first()[0])["value_text"] == "not json"


def test_run_of_an_empty_log(spark, scratch):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/log")
    topic = Topic.files(f"{scratch}/log")
    assert daily.daily_run(spark, topic, f"{scratch}/state").count() == 0
    assert daily.sink_rows(spark, f"{scratch}/state").count() == 0


class FakeBroker:
    """Stands in for the JVM with a Kafka client; partition 2 is empty."""

    ends = {0: 9, 1: 7, 2: 0}
    settings: dict = {}
    closed = False

    class _Settings(dict):
        put = dict.__setitem__

    class _List(list):
        add = list.append

    class _Partition:
        def __init__(self, topic, number):
            self.topic, self.number = topic, number

        def partition(self):
            return self.number

    def __getattr__(self, name):
        return {"HashMap": self._Settings, "ArrayList": self._List, "KafkaConsumer": self._consumer,
                "TopicPartition": self._Partition}.get(name, self)

    def _consumer(self, settings):
        FakeBroker.settings = settings
        return self

    def partitionsFor(self, topic):
        return [self._Partition(topic, p) for p in self.ends]

    def endOffsets(self, partitions):
        return {p: self.ends[p.number] for p in partitions}

    def close(self):
        FakeBroker.closed = True


class FakeSpark:
    """A session that only notes the options of a Kafka read."""

    def __init__(self):
        self.sparkContext, self.read, self._jvm, self.given = self, self, FakeBroker(), None

    def format(self, name):
        return self

    def options(self, **given):
        self.given = given
        return self

    def load(self):
        return self


def test_kafka_reads_name_every_partition():
    # Broker address made up for the test.
    spark, topic = FakeSpark(), Topic.kafka("broker:9092", **{"kafka.security.protocol": "SSL"})
    assert topic_ends(spark, topic) == {0: 9, 1: 7, 2: 0}
    assert FakeBroker.closed and FakeBroker.settings["security.protocol"] == "SSL"
    options = read_topic(spark, topic, starting={0: 5}).given
    assert json.loads(options["startingOffsets"]) == {"Pins": {"0": 5, "1": -2, "2": -2}}
    assert json.loads(options["endingOffsets"]) == {"Pins": {"0": 9, "1": 7, "2": 0}}
    assert kafka_read_options(topic)["startingOffsets"] == "earliest"
