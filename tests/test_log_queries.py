"""Log jobs compared with the brute-force model on the sf0.01 and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventflow.plans import log_queries as lq
from tests import model
from tests.conftest import read_rows


def _bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def messages(tables):
    return read_rows(tables, "pin_messages")


def test_decode_topic_records(spark, tables, messages):
    got = _bag(lq.decode_topic_records(spark, tables))
    want = Counter(
        (m["partition"], m["offset"], *[r[f] for f in model.WIRE]) for m, _, r in model.decoded_messages(messages)
    )
    assert got == want


def test_clean_topic_pins(spark, tables, messages):
    df = lq.clean_topic_pins(spark, tables)
    assert df.columns == model.CLEAN
    want = Counter(tuple(c[f] for f in model.CLEAN) for _, _, c in model.clean_rows(messages))
    assert _bag(df) == want


def test_latest_pin_snapshot(spark, tables, messages):
    got = _bag(lq.latest_pin_snapshot(spark, tables))
    want = Counter(tuple(c[f] for f in model.CLEAN) for c in model.snapshot(messages))
    assert got == want


def test_dedup_replayed_messages(spark, tables, messages):
    first = {}
    for m in messages:
        if m["value"] is None:
            continue
        k = (m["timestamp"], m["partition"], m["offset"])
        if m["value"] not in first or k < first[m["value"]][0]:
            first[m["value"]] = (k, m)
    kept = [v[1] for v in first.values()]
    want = Counter(tuple(c[f] for f in model.CLEAN) for _, _, c in model.clean_rows(kept))
    assert _bag(lq.dedup_replayed_messages(spark, tables)) == want


def test_replayed_payloads(spark, tables, messages):
    groups = defaultdict(list)
    for m in messages:
        if m["value"] is not None:
            groups[m["value"]].append(m)
    want = Counter()
    for v, ms in groups.items():
        if len(ms) >= 2:
            f = min(ms, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
            want[(f["partition"], f["offset"], v.decode("utf-8", "replace"), len(ms))] += 1
    assert _bag(lq.replayed_payloads(spark, tables)) == want


def test_hourly_message_volume(spark, tables, messages):
    want = defaultdict(lambda: [0, 0])
    for m in messages:
        h = m["timestamp"].replace(minute=0, second=0, microsecond=0)
        want[(m["partition"], h)][0] += 1
        want[(m["partition"], h)][1] += len(m["value"] or b"")
    got = {(r["partition"], r["hour"].replace(tzinfo=dt.timezone.utc)): [r["messages"], r["value_bytes"]]
           for r in lq.hourly_message_volume(spark, tables).collect()}
    assert got == dict(want)


def _shape(v):
    if v is None:
        return "null"
    if len(v) == 0:
        return "empty"
    o = model.parse_json(v)
    if o is model._NO:
        return "invalid"
    if isinstance(o, dict):
        return "object"
    if isinstance(o, list):
        return "array"
    return "other"


def test_payload_shape_counts(spark, tables, messages):
    want = Counter((m["partition"], _shape(m["value"])) for m in messages)
    got = {(r["partition"], r["shape"]): r["messages"] for r in lq.payload_shape_counts(spark, tables).collect()}
    assert got == dict(want)


def test_payload_quarantine(spark, tables, messages):
    want = Counter(
        (m["partition"], m["offset"], None if m["value"] is None else m["value"].decode("utf-8", "replace"))
        for m in messages
        if _shape(m["value"]) in ("null", "empty", "invalid")
    )
    assert _bag(lq.payload_quarantine(spark, tables)) == want


def test_offset_gaps(spark, tables, messages):
    per = defaultdict(set)
    for m in messages:
        per[m["partition"]].add(m["offset"])
    want = Counter()
    for p, offs in per.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want[(p, a + 1, b - 1, b - a - 1)] += 1
    assert _bag(lq.offset_gaps(spark, tables)) == want


def test_late_messages(spark, tables, messages):
    per = defaultdict(list)
    for m in messages:
        per[m["partition"]].append(m)
    want = {}
    for p, ms in per.items():
        ms.sort(key=lambda m: m["offset"])
        latest = None
        for m in ms:
            if latest is not None and (latest - m["timestamp"]).total_seconds() > 3600:
                want[(p, m["offset"])] = (latest - m["timestamp"]).total_seconds()
            latest = m["timestamp"] if latest is None else max(latest, m["timestamp"])
    got = {(r["partition"], r["offset"]): r["lateness_seconds"] for r in lq.late_messages(spark, tables).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_consumer_lag(spark, tables, messages):
    commits = read_rows(tables, "offset_commits")
    pos = {}
    for c in commits:
        if c["topic"] == "Pins":
            k = (c["group_id"], c["partition"])
            pos[k] = max(pos.get(k, c["committed_offset"]), c["committed_offset"])
    want = {}
    for (g, p), off in pos.items():
        offs = [m["offset"] for m in messages if m["partition"] == p and m["topic"] == "Pins"]
        want[(g, p)] = (off, max(offs) + 1 if offs else None, sum(1 for o in offs if o >= off))
    got = {(r["group_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["pending"])
           for r in lq.consumer_lag(spark, tables).collect()}
    assert got == want


def test_schema_drift_report(spark, tables, messages):
    objs = Counter()
    msgs = defaultdict(set)
    for m in messages:
        o = model.parse_json(m["value"])
        if o is model._NO:
            continue
        elems = [o] if isinstance(o, dict) else (o if isinstance(o, list) else [])
        for e in elems:
            if isinstance(e, dict):
                for k in e:
                    if k not in model.WIRE:
                        objs[k] += 1
                        msgs[k].add((m["partition"], m["offset"]))
    want = {k: (n, len(msgs[k])) for k, n in objs.items()}
    got = {r["key_name"]: (r["objects"], r["messages"]) for r in lq.schema_drift_report(spark, tables).collect()}
    assert got == want


def test_personal_data_audit(spark, tables, messages):
    recs, msgs = Counter(), defaultdict(set)
    for m, _, r in model.decoded_messages(messages):
        if r["poster_name"] is not None and r["poster_name"].strip() != "":
            d = model.utc_day(m["timestamp"])
            recs[d] += 1
            msgs[d].add((m["partition"], m["offset"]))
    want = {d: (len(msgs[d]), n) for d, n in recs.items()}
    got = {r["day"]: (r["messages"], r["records"]) for r in lq.personal_data_audit(spark, tables).collect()}
    assert got == want


def test_pin_repost_counts(spark, tables, messages):
    acc = {}
    for m, _, r in model.decoded_messages(messages):
        u = r["unique_id"]
        if u is None:
            continue
        a = acc.setdefault(u, [0, set(), m["timestamp"], m["timestamp"]])
        a[0] += 1
        a[1].add((m["partition"], m["offset"]))
        a[2] = min(a[2], m["timestamp"])
        a[3] = max(a[3], m["timestamp"])
    want = {u: (a[0], len(a[1]), a[2], a[3]) for u, a in acc.items()}
    got = {r["unique_id"]: (r["records"], r["messages"], r["first_seen"].replace(tzinfo=dt.timezone.utc),
                            r["last_seen"].replace(tzinfo=dt.timezone.utc))
           for r in lq.pin_repost_counts(spark, tables).collect()}
    assert got == want


def test_pin_activity_sessions(spark, tables, messages):
    per = defaultdict(list)
    for m, _, r in model.decoded_messages(messages):
        if r["unique_id"] is not None:
            per[r["unique_id"]].append(m["timestamp"])
    gap = dt.timedelta(minutes=30)
    want = Counter()
    for u, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last >= gap:
                want[(u, start, last + gap, n)] += 1
                start, n = t, 0
            last = t
            n += 1
        want[(u, start, last + gap, n)] += 1
    got = Counter(
        (r["unique_id"], r["session_start"].replace(tzinfo=dt.timezone.utc),
         r["session_end"].replace(tzinfo=dt.timezone.utc), r["records"])
        for r in lq.pin_activity_sessions(spark, tables).collect()
    )
    assert got == want


def test_pin_history_versions(spark, tables, messages):
    per = defaultdict(list)
    for m, pos, c in model.clean_rows(messages):
        if c["unique_id"] is not None:
            per[c["unique_id"]].append(((m["timestamp"], m["partition"], m["offset"], pos), c))
    want = Counter()
    for u, rows in per.items():
        rows.sort(key=lambda x: x[0])
        versions = []
        for k, c in rows:
            content = tuple(c[f] for f in model.CLEAN)
            if versions and versions[-1][0] == content:
                versions[-1][2] += 1
            else:
                versions.append([content, k[0], 1])
        for i, (content, start, n) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want[(*content, start, end, n)] += 1

    def _ts(t):
        return None if t is None else t.replace(tzinfo=dt.timezone.utc)

    got = Counter(
        (*[r[f] for f in model.CLEAN], _ts(r["valid_from"]), _ts(r["valid_to"]), r["records"])
        for r in lq.pin_history_versions(spark, tables).collect()
    )
    assert got == want


def test_unparsed_follower_values(spark, tables, messages):
    want = Counter()
    for _, _, r in model.decoded_messages(messages):
        if model.informative(r) and model.clean_follower(r["follower_count"]) is None:
            want[r["follower_count"]] += 1
    got = {r["raw_follower_count"]: r["rows"] for r in lq.unparsed_follower_values(spark, tables).collect()}
    assert got == dict(want)


def test_clean_drop_report(spark, tables, messages):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for _, _, r in model.decoded_messages(messages):
        a = want[r["category"]]
        a[0] += 1
        c = model.clean_record(r)
        if c is not None:
            a[1] += 1
            a[2] += c["follower_count"] is None
            a[3] += c["tag_list"] is not None and "No Tags Available" in c["tag_list"]
    got = {r["category"]: [r["decoded_rows"], r["kept_rows"], r["null_followers"], r["no_tags"]]
           for r in lq.clean_drop_report(spark, tables).collect()}
    assert got == dict(want)


def test_preview_messages(spark, tables, messages):
    all_rows = {tuple(r[f] for f in model.WIRE) for _, _, r in model.decoded_messages(messages)}
    got = lq.preview_messages(spark, tables).collect()
    assert len(got) == min(20, sum(1 for _ in model.decoded_messages(messages)))
    assert all(tuple(r[f] for f in model.WIRE) in all_rows for r in got)


def test_resume_clean_rows(spark, tables, messages):
    commits = read_rows(tables, "offset_commits")
    pos = {}
    for c in commits:
        if c["group_id"] == "pins-stream-sink" and c["topic"] == "Pins":
            pos[c["partition"]] = max(pos.get(c["partition"], c["committed_offset"]), c["committed_offset"])
    kept = [m for m in messages if m["partition"] not in pos or m["offset"] >= pos[m["partition"]]]
    want = Counter(tuple(c[f] for f in model.CLEAN) for _, _, c in model.clean_rows(kept))
    assert _bag(lq.resume_clean_rows(spark, tables)) == want


def test_history_versions_split_hot_pins(spark, tables, messages):
    """With a tiny bucket target the hottest pins are cut into many narrow
    time buckets; the versions must not change."""
    from eventflow.plans import common

    rows = common.clean_log(spark, tables, keep=common.MESSAGE_ID, pos_col="pos")
    split = Counter(tuple(r) for r in lq.history_versions(rows, target_rows=50).collect())
    whole = Counter(tuple(r) for r in lq.history_versions(rows, target_rows=10**9).collect())
    assert split == whole
    per_pin = Counter(c["unique_id"] for _, _, c in model.clean_rows(messages))
    assert max(per_pin.values()) > 50
