"""Analytics jobs compared with the brute-force model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from eventflow.plans import pin_analytics as pa
from tests import model
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def messages(tables):
    return read_rows(tables, "pin_messages")


@pytest.fixture(scope="module")
def snap(messages):
    return model.snapshot(messages)


def _daily(messages):
    rows, pins = Counter(), defaultdict(set)
    for m, _, c in model.clean_rows(messages):
        k = (model.utc_day(m["timestamp"]), c["category"])
        rows[k] += 1
        if c["unique_id"] is not None:
            pins[k].add(c["unique_id"])
    return rows, pins


def test_daily_category_counts(spark, tables, messages):
    rows, pins = _daily(messages)
    want = {k: (n, len(pins[k])) for k, n in rows.items()}
    got = {(r["day"], r["category"]): (r["rows"], r["distinct_pins"])
           for r in pa.daily_category_counts(spark, tables).collect()}
    assert got == want


def test_category_share_trend(spark, tables, messages):
    rows, _ = _daily(messages)
    totals = Counter()
    for (d, _), n in rows.items():
        totals[d] += n
    got = {(r["day"], r["category"]): r["share"] for r in pa.category_share_trend(spark, tables).collect()}
    assert got.keys() == rows.keys()
    for k, n in rows.items():
        assert got[k] == pytest.approx(n / totals[k[0]])


def test_category_media_mix(spark, tables, snap):
    want = Counter((c["category"], c["is_image_or_video"]) for c in snap)
    got = {(r["category"], r["is_image_or_video"]): r["pins"] for r in pa.category_media_mix(spark, tables).collect()}
    assert got == dict(want)


def test_download_rate_by_category(spark, tables, snap):
    pins, dl = Counter(), Counter()
    for c in snap:
        pins[c["category"]] += 1
        dl[c["category"]] += c["downloaded"]
    got = {r["category"]: (r["pins"], r["downloaded_pins"], r["share"])
           for r in pa.download_rate_by_category(spark, tables).collect()}
    assert got.keys() == pins.keys()
    for k in pins:
        assert got[k][:2] == (pins[k], dl[k])
        assert got[k][2] == pytest.approx(dl[k] / pins[k])


def test_follower_count_stats(spark, tables, snap):
    per = defaultdict(list)
    for c in snap:
        per[c["category"]].append(c["follower_count"])
    got = {r["category"]: r for r in pa.follower_count_stats(spark, tables).collect()}
    assert got.keys() == per.keys()
    for k, vals in per.items():
        nn = [v for v in vals if v is not None]
        r = got[k]
        assert (r["pins"], r["counted"]) == (len(vals), len(nn))
        assert r["min_count"] == (min(nn) if nn else None)
        assert r["max_count"] == (max(nn) if nn else None)
        if nn:
            assert r["mean_count"] == pytest.approx(sum(nn) / len(nn))
        else:
            assert r["mean_count"] is None


def test_follower_bucket_histogram(spark, tables, snap):
    want = Counter(None if c["follower_count"] is None else len(str(abs(c["follower_count"]))) for c in snap)
    got = {r["digits"]: r["pins"] for r in pa.follower_bucket_histogram(spark, tables).collect()}
    assert got == dict(want)


def test_top_pins_by_followers(spark, tables, snap):
    ranked = sorted((c for c in snap if c["follower_count"] is not None),
                    key=lambda c: (-c["follower_count"], c["unique_id"]))[:100]
    want = [(i + 1, c["unique_id"], c["follower_count"], c["category"], c["title"]) for i, c in enumerate(ranked)]
    got = sorted(tuple(r) for r in pa.top_pins_by_followers(spark, tables).collect())
    assert got == want


def _cat_tags(snap):
    per = defaultdict(Counter)
    for c in snap:
        for t in model.tags_of(c["tag_list"]):
            per[c["category"]][t] += 1
    return per


def test_top_tags_per_category(spark, tables, snap):
    want = set()
    for cat, counts in _cat_tags(snap).items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(cat, i + 1, t, n) for i, (t, n) in enumerate(ranked)}
    got = {tuple(r) for r in pa.top_tags_per_category(spark, tables).collect()}
    assert got == want


def test_tag_pair_counts(spark, tables, snap):
    pairs = Counter()
    for c in snap:
        tags = sorted(model.tags_of(c["tag_list"]))
        for i, a in enumerate(tags):
            for b in tags[i + 1:]:
                pairs[(a, b)] += 1
    want = {k: n for k, n in pairs.items() if n >= 5}
    got = {(r["tag_a"], r["tag_b"]): r["pins"] for r in pa.tag_pair_counts(spark, tables).collect()}
    assert got == want


def test_approx_distinct_pins_daily(spark, tables, messages):
    pins = defaultdict(set)
    for m, _, c in model.clean_rows(messages):
        if c["unique_id"] is not None:
            pins[model.utc_day(m["timestamp"])].add(c["unique_id"])
    got = {r["day"]: r["distinct_pins"] for r in pa.approx_distinct_pins_daily(spark, tables).collect()}
    assert got.keys() == pins.keys()
    for d, s in pins.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)


def test_approx_distinct_tags_per_category(spark, tables, snap):
    cats = {c["category"] for c in snap}
    per = _cat_tags(snap)
    got = {r["category"]: r["distinct_tags"] for r in pa.approx_distinct_tags_per_category(spark, tables).collect()}
    assert got.keys() == cats
    for cat in cats:
        exact = len(per.get(cat, {}))
        assert abs(got[cat] - exact) <= 0.05 * exact


def test_approx_follower_quantiles(spark, tables, snap):
    per = defaultdict(list)
    for c in snap:
        if c["follower_count"] is not None:
            per[c["category"]].append(c["follower_count"])
    got = {r["category"]: r for r in pa.approx_follower_quantiles(spark, tables).collect()}
    assert got.keys() == per.keys()
    for cat, vals in per.items():
        vals.sort()
        n = len(vals)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[cat][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (cat, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_pins(spark, tables, messages):
    counts = Counter()
    n = 0
    for _, _, c in model.clean_rows(messages):
        n += 1
        counts[c["unique_id"]] += 1
    got = {r["unique_id"]: r["approx_rows"] for r in pa.heavy_hitter_pins(spark, tables).collect()}
    for u, k in counts.items():
        if u is not None and k >= 0.01 * n:
            assert u in got
    for u, v in got.items():
        assert u is not None and counts[u] >= 0.005 * n
        assert abs(v - counts[u]) <= 0.001 * n


def test_stratified_sample_pins(spark, tables, snap):
    got = pa.stratified_sample_pins(spark, tables).collect()
    ids = [r["unique_id"] for r in got]
    assert len(ids) == len(set(ids))
    by_id = {c["unique_id"]: tuple(c[f] for f in model.CLEAN) for c in snap}
    assert all(tuple(r[f] for f in model.CLEAN) == by_id[r["unique_id"]] for r in got)
    per_cat = Counter(c["category"] for c in snap)
    kept = Counter(r["category"] for r in got)
    for cat, n in per_cat.items():
        assert abs(kept[cat] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    again = {r["unique_id"] for r in pa.stratified_sample_pins(spark, tables).collect()}
    assert again == set(ids)


def test_category_spelling_report(spark, tables, snap):
    per = {}
    for c in snap:
        if c["category"] is None:
            continue
        per.setdefault(c["category"].strip().lower(), Counter())[c["category"]] += 1
    want = {(n, s): k for n, sp in per.items() if len(sp) > 1 for s, k in sp.items()}
    got = {(r["normalized"], r["spelling"]): r["pins"] for r in pa.category_spelling_report(spark, tables).collect()}
    assert got == want
