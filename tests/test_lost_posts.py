"""Alarms for lost posts over several micro-batches and a restart.  Posts and
messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from eventflow.schemas import ENVELOPE_SCHEMA, POST_SCHEMA
from eventflow.sources.topic import Topic
from eventflow.streaming import alarms
from eventflow.streaming.jobs import read_posts_stream, run_to_end
from tests.model import CONTRACT, INT_FIELDS

START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _body(pin):
    return json.dumps({f: 1 if f in INT_FIELDS else f"{pin}-{f}" if f == "title" else pin for f in CONTRACT})


@pytest.mark.parametrize("posts_first", [True, False])
def test_alarms_are_raised_once_and_withdrawn(spark, scratch, posts_first):
    at = lambda hours: START + dt.timedelta(hours=hours)
    offset = iter(range(100))

    def posts(*rows):
        spark.createDataFrame([(i, at(h), _body(pin)) for i, h, pin in rows], POST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/posts")

    def messages(*rows):
        rows = [(None, _body(pin).encode() if pin else b"{", "Pins", 0, next(offset), at(h), 0) for h, pin in rows]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")

    def run():
        query = alarms.watch_posts(
            spark, read_posts_stream(spark, f"{scratch}/posts"), Topic.files(f"{scratch}/log"),
            f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True}, max_per_trigger=1,
        )
        run_to_end(query)
        return sorted(r["post_id"] for r in alarms.valid_alarms(spark, f"{scratch}/out").collect())

    early = [(1, 0, "kept"), (2, 0, "late"), (3, 0, "lost"), (4, 0, "edge"), (5, 30, "open"), (6, 1, "kept")]
    posts(*(early if posts_first else early[2:3]))
    messages((0, "kept"), (2, "kept"), (24, "edge"))
    time.sleep(1.1)
    messages((25, None), (26, "lost"))
    assert run() == ([2, 3] if posts_first else [3])
    if not posts_first:
        posts(*early[:2], *early[3:])
    messages((23, "late"))
    assert run() == [3]
    assert run() == [3]
    messages((60, None))
    assert run() == [3, 5]
    raised = spark.read.parquet(f"{scratch}/out").filter("valid").groupBy("post_id").count().collect()
    assert all(r["count"] == 1 for r in raised)
