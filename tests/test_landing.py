"""Landing jobs compared with the brute-force model, including reruns."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from eventflow.operators.decode import json_objects
from eventflow.plans import common
from eventflow.plans import landing as ld
from eventflow.plans.daily import landed_folder, quarantine_folder
from eventflow.sources.commits import own_commits, positions_of
from tests import model
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def messages(tables):
    return read_rows(tables, "pin_messages")


@pytest.fixture(scope="module")
def objects(tables):
    return read_rows(tables, "pin_landed")


def _valid(v):
    return model.parse_json(v) is not model._NO


def _drain_positions(tables):
    pos = {}
    for c in read_rows(tables, "offset_commits"):
        if c["group_id"] == "pins-batch-drain" and c["topic"] == "Pins":
            pos[c["partition"]] = max(pos.get(c["partition"], c["committed_offset"]), c["committed_offset"])
    return pos


def _check_landed(got_rows, msgs):
    want = {(m["partition"], m["offset"]): model.parse_json(m["value"]) for m in msgs if _valid(m["value"])}
    got = {}
    for r in got_rows:
        assert "\n" not in r["record"]
        got[(r["partition"], r["offset"])] = json.loads(r["record"])
    assert got == want


def test_land_all_messages(spark, tables, messages):
    _check_landed(ld.land_all_messages(spark, tables).collect(), messages)


def test_land_topic_messages(spark, tables, messages):
    pos = _drain_positions(tables)
    todo = [m for m in messages if m["partition"] not in pos or m["offset"] >= pos[m["partition"]]]
    _check_landed(ld.land_topic_messages(spark, tables).collect(), todo)


def test_drain_rerun_lands_nothing(spark, tables, messages, scratch):
    topic = common.log_topic(tables)
    commit_root = f"{scratch}/commits"
    landing = f"{scratch}/landing"

    def run():
        history = common.commits(spark, tables).unionByName(own_commits(spark, commit_root))
        return ld.drain_topic(
            spark, topic, landing, starting=positions_of(history, "pins-batch-drain"), commit_root=commit_root,
        ).collect()

    first = run()
    assert len(first) > 0
    assert run() == []
    lines = spark.read.text(landed_folder(landing)).collect()
    assert Counter(json.dumps(json.loads(r["value"]), sort_keys=True) for r in lines) == Counter(
        json.dumps(json.loads(r["record"]), sort_keys=True) for r in first
    )
    quarantined = spark.read.json(quarantine_folder(landing)).collect()
    pos = _drain_positions(tables)
    bad = [m for m in messages if (m["partition"] not in pos or m["offset"] >= pos[m["partition"]]) and not _valid(m["value"])]
    assert sorted((r["partition"], r["offset"]) for r in quarantined) == sorted((m["partition"], m["offset"]) for m in bad)


def _clean_of_objects(objs):
    out = Counter()
    for o in objs:
        for r in model.decode_text(o["data"]):
            c = model.clean_record(r)
            if c is not None:
                out[tuple(c[f] for f in model.CLEAN)] += 1
    return out


def _bag(rows):
    return Counter(tuple(r[f] for f in model.CLEAN) for r in rows)


def test_clean_landed_pins(spark, tables, objects):
    want = _clean_of_objects(o for o in objects if o["object_name"].endswith(".json"))
    assert _bag(ld.clean_landed_pins(spark, tables).collect()) == want


def test_consume_new_landed_files(spark, tables, objects, scratch):
    t = dt.datetime(2026, 2, 10, 0, 30, tzinfo=dt.timezone.utc)
    want = _clean_of_objects(o for o in objects if o["object_name"].endswith(".json") and o["created_at"] > t)
    assert _bag(ld.consume_new_landed_files(spark, tables).collect()) == want
    objs = json_objects(common.landed(spark, tables))
    first = ld.consume_new(spark, objs, f"{scratch}/state", f"{scratch}/sink", since=t)
    assert _bag(first.collect()) == want
    again = ld.consume_new(spark, objs, f"{scratch}/state", f"{scratch}/sink", since=t)
    assert again.count() == 0
    assert spark.read.parquet(f"{scratch}/sink").count() == sum(want.values())


def test_daily_batch_clean(spark, tables, messages, objects, scratch):
    pos = _drain_positions(tables)
    drained = [m for m in messages if (m["partition"] not in pos or m["offset"] >= pos[m["partition"]]) and _valid(m["value"])]
    want = _clean_of_objects(o for o in objects if o["object_name"].endswith(".json"))
    want += _clean_of_objects({"data": m["value"].decode("utf-8")} for m in drained)
    assert _bag(ld.daily_batch_clean(spark, tables).collect()) == want
    args = (spark, common.log_topic(tables), common.commits(spark, tables), common.landed(spark, tables),
            f"{scratch}/state", f"{scratch}/sink")
    assert _bag(ld.run_daily_batch(*args).collect()) == want
    assert ld.run_daily_batch(*args).count() == 0


def test_purge_landed_json(spark, tables, objects):
    s = dt.datetime(2026, 2, 15, 12, tzinfo=dt.timezone.utc)
    want = {(o["object_name"], o["created_at"]) for o in objects
            if o["content_type"] == "application/json" and o["created_at"] <= s}
    got = {(r["object_name"], r["created_at"].replace(tzinfo=dt.timezone.utc))
           for r in ld.purge_landed_json(spark, tables).collect()}
    assert got == want


def test_compact_landing_zone(spark, tables, objects, scratch):
    want = {o["object_name"]: model.parse_json(o["data"]) for o in objects
            if o["object_name"].endswith(".json") and _valid(o["data"])}
    got = ld.compact_landing_zone(spark, tables).collect()
    assert {r["source_object"]: json.loads(r["record"]) for r in got} == want
    manifest = ld.compact_objects(ld.compactable(common.landed(spark, tables)), scratch, target_file_bytes=64 << 10)
    assert manifest.count() == len(want)
    files = [f for f in os.listdir(f"{scratch}/data") if f.startswith("part-")]
    lines = spark.read.text(f"{scratch}/data").collect()
    assert len(lines) == len(want)
    assert Counter(json.dumps(json.loads(r["value"]), sort_keys=True) for r in lines) == Counter(
        json.dumps(v, sort_keys=True) for v in want.values()
    )
    assert 1 <= len(files) < len(want)


def _redacted(value):
    if isinstance(value, dict) and "poster_name" in value:
        return {k: v for k, v in value.items() if k != "poster_name"}
    if isinstance(value, list) and any(isinstance(e, dict) and "poster_name" in e for e in value):
        return [{k: v for k, v in e.items() if k != "poster_name"} if isinstance(e, dict) else e for e in value]
    return None


def test_redact_landed_personal_data(spark, tables, objects):
    want = {}
    for o in objects:
        if o["object_name"].endswith(".json") and _valid(o["data"]):
            r = _redacted(model.parse_json(o["data"]))
            if r is not None:
                want[o["object_name"]] = r
    got = {r["source_object"]: json.loads(r["record"]) for r in ld.redact_landed_personal_data(spark, tables).collect()}
    assert got == want


def test_reconcile_topic_landing(spark, tables, messages, objects):
    pos = _drain_positions(tables)
    topic, bucket = Counter(), Counter()
    for m in messages:
        if m["partition"] in pos and m["offset"] < pos[m["partition"]]:
            for r in model.decode_text(m["value"]):
                topic[r["unique_id"]] += 1
    for o in objects:
        if o["object_name"].endswith(".json"):
            for r in model.decode_text(o["data"]):
                bucket[r["unique_id"]] += 1
    want = {u: (topic[u], bucket[u]) for u in set(topic) | set(bucket) if topic[u] != bucket[u]}
    got = {r["unique_id"]: (r["topic_rows"], r["landed_rows"]) for r in ld.reconcile_topic_landing(spark, tables).collect()}
    assert got == want


def test_backfill_topic_from_landing(spark, tables, objects):
    want = Counter(o["object_name"] for o in objects if o["object_name"].endswith(".json") and _valid(o["data"]))
    data = {o["object_name"]: o["data"] for o in objects}
    got = ld.backfill_topic_from_landing(spark, tables).collect()
    assert Counter(r["source_object"] for r in got) == want
    for r in got:
        text = bytes(r["value"]).decode("ascii")
        assert json.loads(text) == model.parse_json(data[r["source_object"]])
        assert r["key"] is None and r["topic"] == "Pins"


def test_ascii_json_escapes(spark):
    from pyspark.sql import functions as F

    from eventflow.functions.json import ascii_json

    texts = ['{"a": "café \U0001f33f"}', '["ü", 1]', '"plain"', '{"k": "中文"}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for (t,), r in zip([(t,) for t in texts], df.select(ascii_json(F.col("t")).alias("a")).collect()):
        assert r["a"].isascii()
        assert json.loads(r["a"]) == json.loads(t)


def test_late_listed_object_is_read_once(spark, scratch):
    # Objects made up for the test: the second run's new one is older than
    # all that were read before.
    row = lambda name, day: (name, "application/json", dt.datetime(2026, 2, day), '{"unique_id": "%s", "title": "t"}' % name)
    schema = "object_name string, content_type string, created_at timestamp, data string"
    run = lambda rows: ld.consume_new(spark, spark.createDataFrame(rows, schema), f"{scratch}/state", f"{scratch}/sink").count()
    seen = [row("a.json", 10), row("b.json", 20)]
    assert run(seen) == 2
    assert run([*seen, row("c.json", 1)]) == 1
    assert run([*seen, row("c.json", 1)]) == 0


def test_state_folder_makes_runs_resume(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for job in (ld.land_topic_messages, ld.daily_batch_clean):
        state = f"{scratch}/{job.__name__}"
        assert job(spark, tables, state_dir=state).count() > 0
        assert job(spark, tables, state_dir=state).count() == 0


def test_inferred_scan_keeps_keys_that_differ_in_case(spark, scratch):
    # Records made up for the test.
    lines = ['{"title": "a", "Title": 1, "x": {"B": 1, "b": 2}}', '{"TITLE": [2], "title": "b", "Title_2": true}', "{broken"]
    spark.createDataFrame([(t,) for t in lines], "value string").write.text(f"{scratch}/in")
    got = ld.read_landed_inferred(spark, f"{scratch}/in")
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    assert got.columns == ["TITLE_4", "Title_3", "Title_2", "_corrupt_record", "title", "x"]
    rows = {r["title"]: r for r in got.collect()}
    assert (rows["a"]["Title_3"], rows["b"]["TITLE_4"], rows["b"]["Title_2"]) == (1, [2], True)
    assert rows["a"]["x"].asDict() == {"B": 1, "b": 2} and rows[None]["_corrupt_record"] == "{broken"
    assert got.filter("Title_3 = 1").select("title").first()[0] == "a"
