"""Restart and failure behaviour of the streaming jobs on a log folder the
test builds from the sf0.01 messages."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from eventflow.plans import common
from eventflow.schemas import CLEAN_FIELDS
from eventflow.sources.topic import Topic
from eventflow.streaming import jobs
from tests import model
from tests.conftest import read_rows

ONCE = {"availableNow": True}


@pytest.fixture()
def split_log(spark, data_root, scratch):
    """The sf0.01 log split into two files of a fresh log folder: the first
    holds partition 0, the second (added later by the test) partition 1."""
    tables = os.path.join(data_root, "sf0.01")
    msgs = common.log_messages(spark, tables)
    log = os.path.join(scratch, "log")
    msgs.filter("partition = 0").coalesce(1).write.parquet(log)
    later = os.path.join(scratch, "later")
    msgs.filter("partition = 1").coalesce(1).write.parquet(later)
    messages = read_rows(tables, "pin_messages")
    return Topic.files(log), later, messages


def _clean_bag(messages):
    return Counter(tuple(c[f] for f in model.CLEAN) for _, _, c in model.clean_rows(messages))


def _bag(df):
    return Counter(tuple(r[f] for f in CLEAN_FIELDS) for r in df.collect())


def _add_files(spark, src, dest):
    spark.read.parquet(src).write.mode("append").parquet(dest)


def test_stream_to_table_restarts_without_duplicates(spark, split_log, scratch):
    topic, later, messages = split_log
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    jobs.run_to_end(jobs.stream_to_table(spark, topic, out, ck, ONCE))
    first = _clean_bag([m for m in messages if m["partition"] == 0])
    assert _bag(spark.read.parquet(out)) == first
    jobs.run_to_end(jobs.stream_to_table(spark, topic, out, ck, ONCE))
    assert _bag(spark.read.parquet(out)) == first
    _add_files(spark, later, topic.path)
    jobs.run_to_end(jobs.stream_to_table(spark, topic, out, ck, ONCE))
    assert _bag(spark.read.parquet(out)) == _clean_bag(messages)


def test_failed_append_is_retried_on_restart(spark, split_log, scratch):
    topic, _, messages = split_log
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    good = jobs.batch_folder_writer(out)

    def failing(df, batch_id):
        raise RuntimeError("sink unavailable")

    rows = jobs.clean_stream(jobs.read_topic_stream(spark, topic))
    query = jobs.deliver(rows, failing, ck, ONCE)
    with pytest.raises(Exception):
        jobs.run_to_end(query)
    rows = jobs.clean_stream(jobs.read_topic_stream(spark, topic))
    jobs.run_to_end(jobs.deliver(rows, good, ck, ONCE))
    assert _bag(spark.read.parquet(out)) == _clean_bag([m for m in messages if m["partition"] == 0])


def test_scheduled_daily_batch_once(spark, split_log, scratch):
    topic, later, messages = split_log
    landing, sink, ck = (os.path.join(scratch, n) for n in ("landing", "sink", "ck"))
    land, clean = jobs.scheduled_daily_batch(spark, topic, landing, sink, ck, schedule=None)
    jobs.run_to_end(clean)
    first = _clean_bag([m for m in messages if m["partition"] == 0])
    assert _bag(spark.read.parquet(sink)) == first
    _add_files(spark, later, topic.path)
    land, clean = jobs.scheduled_daily_batch(spark, topic, landing, sink, ck, schedule=None)
    jobs.run_to_end(clean)
    assert _bag(spark.read.parquet(sink)) == _clean_bag(messages)
    land, clean = jobs.scheduled_daily_batch(spark, topic, landing, sink, ck, schedule=None)
    jobs.run_to_end(clean)
    assert _bag(spark.read.parquet(sink)) == _clean_bag(messages)



def _late_log(spark, scratch):
    """A log folder of three files, made up for the test and read in three
    micro-batches: 10:00 and 14:00, then 14:30, then 10:30, which arrives
    after the stream has moved four hours past it."""
    import datetime as dt
    import time

    def msg(offset, hour, minute):
        ts = dt.datetime(2026, 2, 1, hour, minute, tzinfo=dt.timezone.utc)
        value = b'{"title": "t", "description": "d", "category": "art"}'
        return (None, bytearray(value), "Pins", 0, offset, ts, 0)

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    log = os.path.join(scratch, "late_log")
    for rows in ([msg(0, 10, 0), msg(1, 14, 0)], [msg(2, 14, 30)], [msg(3, 10, 30)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(log)
        time.sleep(1.1)
    return Topic.files(log)


def _hour_counts(rows):
    import datetime as dt

    return {(r["window_start"].replace(tzinfo=dt.timezone.utc).hour, r["category"]): r["rows"] for r in rows}


def test_window_counts_take_late_messages(spark, scratch):
    topic = _late_log(spark, scratch)
    out, ck = os.path.join(scratch, "w"), os.path.join(scratch, "wck")
    jobs.run_to_end(jobs.windowed_category_counts(spark, topic, out, ck, ONCE, max_per_trigger=1))
    batches = spark.read.parquet(out)
    assert batches.select("batch_id").distinct().count() == 3
    latest = jobs.latest_by_key(batches, ["window_start", "category"]).collect()
    assert _hour_counts(latest) == {(10, "art"): 2, (14, "art"): 2}


def test_watermark_drops_too_late_messages(spark, scratch):
    topic = _late_log(spark, scratch)
    out, ck = os.path.join(scratch, "wm"), os.path.join(scratch, "wmck")
    jobs.run_to_end(jobs.watermarked_category_counts(spark, topic, out, ck, ONCE, max_per_trigger=1))
    # The 10:00 window is emitted once the watermark (two hours behind the
    # latest message) passes 11:00; the 10:30 message arrives after that and
    # is dropped.  The 14:00 window is still open when the input ends.
    got = _hour_counts(spark.read.parquet(out).collect())
    assert got == {(10, "art"): 1}


def test_batch_and_stream_paths_agree(spark, data_root, scratch):
    """The daily batch (drain, land, scan, clean) and the stream job (decode
    and clean per micro-batch) give the same clean rows for one log."""
    from eventflow.plans import landing
    from eventflow.schemas import COMMIT_SCHEMA, LANDED_SCHEMA

    tables = os.path.join(data_root, "sf0.01")
    topic = common.log_topic(tables)
    no_commits = spark.createDataFrame([], COMMIT_SCHEMA)
    empty_bucket = spark.createDataFrame([], LANDED_SCHEMA)
    batch = landing.run_daily_batch(spark, topic, no_commits, empty_bucket, f"{scratch}/state", f"{scratch}/sink")
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    jobs.run_to_end(jobs.stream_to_table(spark, topic, out, ck, ONCE))
    assert _bag(batch) == _bag(spark.read.parquet(out))
