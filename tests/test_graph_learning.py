"""Graph and learning jobs against brute-force versions and held-out accuracy."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from eventflow.operators.graph import connected_components, pagerank
from eventflow.plans import graph_jobs, learning
from tests import model
from tests.conftest import read_rows


@pytest.fixture(scope="module")
def snap(tables):
    return model.snapshot(read_rows(tables, "pin_messages"))


def _norm_title(t):
    if t is None:
        return None
    return re.sub(r"\s+", " ", t.strip().lower())


def test_repost_clusters(spark, tables, snap):
    parent = {c["unique_id"]: c["unique_id"] for c in snap}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for c in snap:
        keys = []
        if c["image_src"] is not None and c["image_src"].startswith("http"):
            keys.append(("img", c["image_src"]))
        t = _norm_title(c["title"])
        if t and len(t.split(" ")) >= 3 and t != "no title data available":
            keys.append(("title", t))
        for k in keys:
            if k in owners:
                union(owners[k], c["unique_id"])
            else:
                owners[k] = c["unique_id"]
    members = Counter(find(u) for u in parent)
    want = {u: (find(u), members[find(u)]) for u in parent}
    got = {r["unique_id"]: (r["cluster_id"], r["cluster_size"]) for r in graph_jobs.repost_clusters(spark, tables).collect()}
    assert got == want


def test_connected_components_of_a_long_chain(spark):
    # Links made up for the test: a shuffled chain of 1,000 nodes, a star and
    # a node linked to itself.
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:]), *((5000 + i, 5003) for i in range(6)), (7000, 7000), (None, 1)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in order} | {5000 + i: 5000 for i in range(6)}


def _pagerank_dense(tags, weights, d=0.85):
    idx = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    w = np.zeros((n, n))
    for (a, b), v in weights.items():
        w[idx[a], idx[b]] = v
        w[idx[b], idx[a]] = v
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (w.T @ spread) + d * r[out == 0].sum() / n
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {t: r[idx[t]] for t in tags}


def test_tag_graph_rank(spark, tables, snap):
    tags, weights = set(), Counter()
    for c in snap:
        ts = sorted(model.tags_of(c["tag_list"]))
        tags.update(ts)
        for i, a in enumerate(ts):
            for b in ts[i + 1:]:
                weights[(a, b)] += 1
    want = _pagerank_dense(sorted(tags), weights)
    got = {r["tag"]: r["rank"] for r in graph_jobs.tag_graph_rank(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0)
    for t in want:
        assert got[t] == pytest.approx(want[t], rel=1e-7, abs=1e-12)


def test_pagerank_with_dangling_node(spark):
    # A graph made up for the test; d has no links at all.
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 2.0)], "src string, dst string, weight double")
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    n, d = 4, 0.85
    w = np.array([[0, 1, 0, 0], [1, 0, 2, 0], [0, 0, 0, 0], [0, 0, 0, 0]], dtype=float)
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - d) / n + d * (w.T @ spread) + d * r[out == 0].sum() / n
    for limit in (1_000, 1):
        got = {row["node"]: row["rank"] for row in pagerank(edges, nodes, broadcast_nodes=limit).collect()}
        for i, t in enumerate("abcd"):
            assert got[t] == pytest.approx(r[i], rel=1e-7)


def test_category_classifier(spark, tables, snap):
    labels = {}
    for c in snap:
        cat = c["category"]
        if cat is not None and cat.strip().lower():
            labels[c["unique_id"]] = cat.strip().lower()
    test_ids = {u for u in labels if u[-1] in "012"}
    train_labels = {labels[u] for u in labels if u not in test_ids}
    got = {r["unique_id"]: r["predicted_category"] for r in learning.category_classifier(spark, tables).collect()}
    assert set(got) == test_ids
    assert all(p in train_labels for p in got.values())
    accuracy = sum(got[u] == labels[u] for u in test_ids) / len(test_ids)
    assert accuracy >= 0.75


def test_pagerank_partitioned_path_matches(spark, tables, snap):
    from pyspark.sql import functions as F

    from eventflow.plans.pin_analytics import pin_tags, tag_pairs
    from eventflow.plans.log_queries import latest_snapshot

    s = latest_snapshot(spark, tables).select("unique_id", "category", "tag_list").checkpoint()
    pairs = tag_pairs(s).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "weight")
    )
    nodes = pin_tags(s).select(F.col("tag").alias("node")).distinct()
    small = {r["node"]: r["rank"] for r in pagerank(edges, nodes).collect()}
    large = {r["node"]: r["rank"] for r in pagerank(edges, nodes, broadcast_nodes=1).collect()}
    assert small.keys() == large.keys()
    for k in small:
        assert large[k] == pytest.approx(small[k], rel=1e-8)
