"""Near-duplicate documents by MinHash, confirmed on their full word sets.

1. Each document's set of word shingles is hashed once.  One permutation fills
   all signature bins; an empty bin copies from a random filled one (optimal
   densification).  Documents with equal sets form one node from here on.
2. Signatures are cut into bands; nodes with an equal band share a bucket.
   Each bucket is a star: its members are compared with its centre only, the
   node that shares most buckets with others.  So a bucket gives as many
   candidate pairs as it has members, not their square.
3. Candidate pairs are confirmed by exact Jaccard similarity.
4. Two members may be alike though neither is like the centre.  Such links are
   found exactly among the bucketed nodes that the stars left apart: two sets
   this similar must share one of their rarest shingles, and those of a copy
   with many changes are its own.
5. Connected components of the links give the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import documents, keep_table, map_batches, mix64, shingle_hashes, text_blocks
from eventflow.operators.graph import connected_components

# A pair at similarity 0.8 misses all buckets with probability (1 - 0.8^5)^32,
# about 3 in a million.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
PERCENT = 80
RARITY_SLOTS = 1 << 20
# Sets whose sizes differ by less than this factor share a size class.
SIZE_STEP = 1.1
# Rows a task holds before it passes them on.
ROWS_AT_A_TIME = 100_000
_LOW_ID = -(2**63)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes of a text in ascending order; a text of fewer
    words than ``size`` has one shingle, all its words."""
    return np.unique(shingle_hashes(words, min(size, max(len(words), 1))))


def densify(values: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin of a random sequence that
    depends on the empty bin alone, so equal sets stay equal."""
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    out, attempt = values.copy(), 0
    while len(rows):
        attempt += 1
        source = (mix64(bins.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, source]
        out[rows[found], bins[found]] = values[rows[found], source[found]]
        rows, bins = rows[~found], bins[~found]
    return out


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, ``node`` (hash of the shingle set, null without words),
    ``n_shingles`` and ``bands`` of every document."""

    def run(batch: pa.RecordBatch):
        for row, block in text_blocks(batch.column(1)):
            words, n = block.word_hashes(), len(block)
            values, filled = np.zeros((n, BINS), np.uint64), np.zeros((n, BINS), bool)
            sizes, nodes = np.zeros(n, np.int64), np.zeros(n, np.uint64)
            for i in range(n):
                own = shingle_set(words[block.word_bounds[i] : block.word_bounds[i + 1]], shingle)
                sizes[i], nodes[i] = len(own), mix64(own + np.uint64(shingle)).sum(dtype=np.uint64)
                bins, first = np.unique(own % np.uint64(BINS), return_index=True)
                values[i, bins], filled[i, bins] = own[first], True
            rows = densify(values, filled).reshape(n, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(ROWS):
                bands = mix64(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
            yield {
                "doc_id": batch.column(0).slice(row, n),
                "node": pa.array(nodes.view(np.int64), mask=sizes == 0),
                "n_shingles": sizes,
                "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bands[sizes > 0].ravel().view(np.int64))),
            }

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, node long, n_shingles long, bands array<long>")


def shingle_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """``node``, size ``n`` and ``shingles`` of every document with words."""

    def run(batch: pa.RecordBatch):
        for _, block in text_blocks(batch.column(0)):
            words = block.word_hashes()
            sets = [shingle_set(words[a:b], shingle) for a, b in zip(block.word_bounds, block.word_bounds[1:]) if b > a]
            if sets:
                yield {
                    "node": np.array([mix64(s + np.uint64(shingle)).sum(dtype=np.uint64) for s in sets]).view(np.int64),
                    "n": np.array([len(s) for s in sets], np.int64),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                }

    return map_batches(docs.select("text"), run, "node long, n long, shingles array<long>")


def _alike(shared, n_a, n_b):
    return 100 * shared >= PERCENT * (n_a + n_b - shared)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(first, "a").join(second, "b").filter(_alike(shared, F.col("n_a"), F.col("n_b"))).select("a", "b")


def star_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's centre, once per pair.
    ``members`` has ``bucket, node, n, crowd`` (members of the bucket)."""
    shared = members.groupBy("node").agg(F.sum("crowd").alias("_met"))
    rank = F.struct("_met", F.col("node").alias("b"), F.col("n").alias("n_b"))
    centres = members.join(shared, "node").groupBy("bucket").agg(F.max(rank).alias("c"))
    centres = centres.select("bucket", "c.b", "c.n_b")
    alike = 100 * F.least("n", "n_b") >= PERCENT * F.greatest("n", "n_b")
    return members.join(centres, "bucket").filter((F.col("node") != F.col("b")) & alike).select(F.col("node").alias("a"), "b").distinct()


def remaining_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs in different groups that can still be similar enough.

    Shingles are ranked by how many sets hold them, rarest first.  The smaller
    set of a similar pair has a shared shingle among its first 1/9 and the
    larger among its first 1/5, at a place that leaves enough shingles after
    it; so a shingle only meets sets of the sizes for which that holds.
    ``groups`` has ``node, component`` for nodes that have a group."""

    def count(batch: pa.RecordBatch):
        tokens = batch.column(0).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        slots, n = np.unique(tokens % np.uint64(RARITY_SLOTS), return_counts=True)
        yield {"slot": slots.astype(np.int64), "n": n.astype(np.int64)}

    counted = map_batches(sets.select("shingles"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_SLOTS, np.int64)
    rarity[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(rarity)
    share = PERCENT / 100
    step = np.log(SIZE_STEP)
    names = ("token", "size", "node", "component", "n", "place", "small")

    def first_shingles(batch: pa.RecordBatch):
        out: list[tuple] = []
        for node, group, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            tokens = tokens.values.to_numpy(zero_copy_only=False).view(np.uint64)
            n = len(tokens)
            held = shared.value[(tokens % np.uint64(RARITY_SLOTS)).astype(np.int64)]
            order = np.lexsort((tokens, held))[: n - int(np.ceil(share * n - 1e-9)) + 1]
            size = int(np.log(n) / step)
            for place in np.flatnonzero(held[order] > 1).tolist():
                token = int(tokens[order[place]].view(np.int64))
                # What the pair must share, from the union's share of both sizes.
                if n - place >= 2 * share / (1 + share) * n - 1e-9:
                    out.append((token, size, node, group, n, place, True))
                largest = min(n, (n - place) * (1 + share) / share - n)
                if largest >= share * n - 1e-9:
                    for other in range(int(np.log(max(share * n - 1e-9, 1)) / step), int(np.log(max(largest, 1)) / step + 1e-9) + 1):
                        out.append((token, other, node, group, n, place, False))
            if len(out) >= ROWS_AT_A_TIME:
                yield dict(zip(names, map(list, zip(*out))))
                out = []
        if out:
            yield dict(zip(names, map(list, zip(*out))))

    apart = sets.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "shingles")
    schema = "token long, size long, node long, component long, n long, place long, small boolean"
    firsts = keep_table(map_batches(apart, first_shingles, schema), "near_duplicates", "first_shingles")
    # Shingles that only one group holds can't link two.
    per_group = firsts.groupBy("token", "size", "component").agg(
        F.count("*").alias("rows"), F.max("small").alias("s"), F.min("small").alias("t")
    )
    met = per_group.groupBy("token", "size").agg(
        F.count("*").alias("groups"), F.max("s").alias("s"), F.min("t").alias("t"), F.max_by("component", "rows").alias("_largest")
    )
    met = met.filter("groups > 1 and s and not t").select("token", "size", "_largest")
    firsts = firsts.join(met, ["token", "size"]).withColumn("_in_largest", F.col("component") == F.col("_largest"))
    # The members of a shingle's largest group only meet those outside it, so
    # a group of many copies is never paired with itself.
    meets = F.when(F.col("_in_largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = firsts.filter("small").select("token", "size", F.col("node").alias("a"), F.col("component").alias("_ca"), F.col("n").alias("_na"), F.col("place").alias("_pa"), F.explode(meets).alias("_in_largest"))
    large = firsts.filter("not small").select("token", "size", "_in_largest", F.col("node").alias("b"), F.col("component").alias("_cb"), F.col("n").alias("_nb"), F.col("place").alias("_pb"))
    possible = F.least(F.col("_na") - F.col("_pa"), F.col("_nb") - F.col("_pb"))
    rule = (F.col("_ca") != F.col("_cb")) & (F.col("_na") <= F.col("_nb")) & _alike(possible, F.col("_na"), F.col("_nb"))
    return small.join(large, ["token", "size", "_in_largest"]).filter(rule).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, job: str = "near_duplicates") -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (whether the document is that one) of every document.

    Documents without words are groups of their own and kept.  Rows with equal
    text are one group.  A null id is the smallest only among null ids; its
    component is then null."""
    signed = keep_table(signatures(docs, shingle), job, "signatures")
    nodes = signed.filter("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    nodes = keep_table(nodes, job, "nodes")
    banded = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    members = keep_table(banded.join(crowded, "bucket"), job, "members")
    met = members.select("node").distinct()
    chosen = nodes.join(met, "node", "left_semi").select(F.coalesce("first_id", F.lit(_LOW_ID)).alias("_id"))
    texts = docs.select("text", F.coalesce("doc_id", F.lit(_LOW_ID)).alias("_id")).join(chosen, "_id", "left_semi")
    sets = shingle_sets(texts, shingle).groupBy("node").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    sets = keep_table(sets, job, "sets")
    links = keep_table(confirmed(star_pairs(members), sets), job, "star_links")
    groups = keep_table(connected_components(links), job, "star_groups")
    more = keep_table(confirmed(remaining_pairs(sets, groups), sets), job, "more_links")
    if more.limit(1).count():
        groups = connected_components(links.union(more))
    named = groups.join(nodes.select("node", "first_id"), "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = groups.join(smallest, "component").select("node", "component_id")
    of_node = nodes.select("node", "first_id").join(grouped, "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id")
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(of_node, "node", "left").select("doc_id", "n_shingles", alone.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of words."""
    return near_duplicate_groups(documents(spark, tables_dir), shingle=2)
