"""The trie of conversation prefixes, for sharing work between conversations.

Conversations that start with the same turns share a node for each of these
turns.  What a whole subtree holds is found by the Euler-tour technique:

1. Every node gets two arcs, one entering and one leaving it.  Each arc knows
   the arc after it on a walk around the trie.
2. The walk is a linked list over all partitions.  Pointer doubling ranks it:
   in every round an arc learns how far the arc it points to has seen and points
   where that one does, so a list of n arcs takes log2(n) joins, whatever the
   trie's depth.
3. Running sums along the walk give each subtree's total as the difference
   between its leaving and its entering arc.

A node is named by its smallest conversation and its depth.  Running sums are
taken in slices, and children are linked in groups, so neither a conversation
with very many turns nor a node with very many children ends up in one task.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventflow.llm.common import keep_table

# Turn numbers, positions and places on the walk that share a slice.
SLICE = 50_000
# Groups in which the children of a node are linked.
CHILD_GROUPS = 1024

_LANES = [f"_lane{i}" for i in range(4)]


def running_sums(df: DataFrame, keys: list[str], order: list[str], by: Column, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` replaced by their running sums within ``keys``.

    ``by`` cuts the order into slices.  Each slice is summed on its own and
    starts from the totals of those before it."""
    sliced = df.withColumn("_slice", by)
    totals = sliced.groupBy(*keys, "_slice").agg(*[F.sum(c).alias(c) for c in columns])
    so_far = W.partitionBy(*keys).orderBy("_slice")
    starts = totals.select(*keys, "_slice", *[(F.sum(c).over(so_far) - F.col(c)).alias(f"_start_{c}") for c in columns])
    within = W.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    local = sliced.select(*[c for c in sliced.columns if c not in columns], *[F.sum(c).over(within).alias(c) for c in columns])
    summed = local.join(starts, [*keys, "_slice"])
    return summed.select(*[F.col(c) + F.col(f"_start_{c}") if c in columns else F.col(c) for c in df.columns]).toDF(*df.columns)


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, ``position`` (from 1), role and text of every turn, by turn
    number (null first); equal numbers are ordered by content.  A null role or
    text becomes empty; turns without a conversation are left out."""
    kept = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1).cast("long").alias("position"),
    )
    by = F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**62)))
    numbered = running_sums(kept, ["conv_id"], [F.asc_nulls_first("turn"), "role", "text"], by, ["position"])
    return numbered.select("conv_id", "position", "role", "text")


def prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn of a conversation leads to: conv_id, ``depth``,
    ``node`` (digest of all turns up to it), ``parent`` (digest of those before
    it) and ``bytes`` of its text."""
    turn = F.md5(F.concat_ws("\0", "position", F.length("role"), "role", "text"))
    lanes = [F.conv(F.substring(turn, 8 * i + 1, 8), 16, 10).cast("long").alias(c) for i, c in enumerate(_LANES)]
    own = turns.select("conv_id", F.col("position").alias("depth"), F.octet_length("text").cast("long").alias("bytes"), *lanes)
    own = own.select("*", *[F.col(c).alias(f"{c}_of_turn") for c in _LANES])
    summed = running_sums(own, ["conv_id"], ["depth"], F.floor(F.col("depth") / SLICE), _LANES)
    before = [F.col(c) - F.col(f"{c}_of_turn") for c in _LANES]
    return summed.select(
        "conv_id", "depth", "bytes", _digest("depth", *_LANES).alias("node"), _digest(F.col("depth") - 1, *before).alias("parent")
    )


def _digest(*columns) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *columns)))


def _ends(last: DataFrame) -> DataFrame:
    """``node`` and the digest of the ids that end there (``ends_sha256``).
    Ids arrive in order and are hashed as they come, so none are gathered."""

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b",%d" % conv)
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(b"%d" % conv)
            yield _rows(done)
        if node is not None:
            yield _rows([(node, digest.hexdigest())])

    def _rows(done):
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"]
        )

    ordered = last.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame, job: str) -> DataFrame:
    """Every node with ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``bytes`` and ``ends_sha256``."""
    root = _digest(F.lit(0), *[F.lit(0)] * len(_LANES))
    steps = keep_table(prefixes(turns), job, "prefixes")
    start = conversations.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), root.alias("node"), F.lit(None).cast("binary").alias("parent")
    )
    members = steps.unionByName(start)
    last = members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "bytes", "parent")],
    )
    nodes = keep_table(nodes, job, "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(parents, "parent", "left")
        .join(_ends(last), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "bytes", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    )


def tour(nodes: DataFrame) -> DataFrame:
    """The arcs of a walk around the trie: ``conv_id`` and ``side`` (twice the
    node's depth, one more for the leaving arc) name an arc, ``next_conv`` and
    ``next_side`` the one after it (null at the end).

    Children are visited in the order of a hash.  They are linked within groups
    of that order first, then each group's last child to the next group's first."""
    place = F.xxhash64("conv_id")
    child = nodes.filter("depth > 0").select(
        "conv_id", "depth", "parent_conv_id", place.alias("_hash"), F.shiftright(place, 64 - int(math.log2(CHILD_GROUPS))).alias("_group")
    )
    parent = ["parent_conv_id", "depth"]
    groups = child.groupBy(*parent, "_group").agg(F.min(F.struct("_hash", "conv_id")).alias("_first"))
    in_order = W.partitionBy(*parent).orderBy("_group")
    groups = groups.select(*parent, "_group", F.lead("_first.conv_id").over(in_order).alias("_after"), "_first")
    sibling = F.lead("conv_id").over(W.partitionBy(*parent, "_group").orderBy("_hash", "conv_id"))
    child = child.withColumn("_sibling", sibling).join(groups.drop("_first"), [*parent, "_group"])
    follower = F.coalesce("_sibling", "_after")
    leave = child.select(
        "conv_id", (2 * F.col("depth") + 1).alias("side"),
        F.coalesce(follower, "parent_conv_id").alias("next_conv"),
        F.when(follower.isNotNull(), 2 * F.col("depth")).otherwise(2 * F.col("depth") - 1).alias("next_side"),
    )
    end = nodes.filter("depth = 0").select("conv_id", F.lit(1).cast("long").alias("side"), *[F.lit(None).cast("long").alias(c) for c in ("next_conv", "next_side")])
    firsts = groups.groupBy(*parent).agg(F.min(F.struct("_group", "_first.conv_id")).alias("_f"))
    firsts = firsts.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.col("_f.conv_id").alias("_child"))
    enter = nodes.select("conv_id", "depth").join(firsts, ["conv_id", "depth"], "left").select(
        "conv_id", (2 * F.col("depth")).alias("side"),
        F.coalesce("_child", "conv_id").alias("next_conv"),
        (2 * F.col("depth") + F.when(F.col("_child").isNull(), 1).otherwise(2)).alias("next_side"),
    )
    return enter.unionByName(leave).unionByName(end)


def ranked(arcs: DataFrame, job: str) -> DataFrame:
    """``conv_id``, ``side`` and ``rank`` (arcs after it) of every arc."""
    last = F.col("next_conv").isNull()
    arcs = keep_table(arcs.withColumn("rank", F.when(last, 0).otherwise(1).cast("long")), job, "tour")
    for turn in range(max(arcs.count() - 1, 0).bit_length()):
        ahead = arcs.select(
            F.col("conv_id").alias("next_conv"), F.col("side").alias("next_side"),
            F.col("next_conv").alias("_conv"), F.col("next_side").alias("_side"), F.col("rank").alias("_rank"),
        )
        arcs = arcs.join(ahead, ["next_conv", "next_side"], "left").select(
            "conv_id", "side", F.col("_conv").alias("next_conv"), F.col("_side").alias("next_side"),
            (F.col("rank") + F.coalesce("_rank", F.lit(0))).alias("rank"),
        )
        arcs = keep_table(arcs, job, f"round{turn}")
    return arcs.select("conv_id", "side", "rank")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, job: str = "prefix_trie") -> DataFrame:
    """One row per distinct sequence of first turns (role and text), from the
    empty one at depth 0 on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists the
    conv_id of all conversations where some have no turns.  Returned are
    ``conv_id`` (smallest conversation that starts so), ``depth``,
    ``parent_conv_id`` (conv_id of the node above), ``n_convs`` (conversations
    that start so), ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (bytes of text in the subtree that need no second
    pass when each node is processed once) and ``ends_sha256`` (digest of the
    ids of the conversations that end here, in order, joined by commas).

    Nulls and ties are treated as in :func:`number_turns`; other columns are
    ignored; no conversations give no rows."""
    numbered = keep_table(number_turns(turns), job, "turns")
    conversations = numbered if conversations is None else conversations.filter(F.col("conv_id").isNotNull())
    nodes = keep_table(trie_nodes(numbered, conversations.select("conv_id").distinct(), job), job, "trie")
    arcs = ranked(tour(nodes), job)
    children = nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    entering = nodes.select(
        "conv_id", (2 * F.col("depth")).alias("side"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    values = arcs.join(entering, ["conv_id", "side"], "left").fillna(0, ["leaves", "saved"])
    # Summed from the end of the walk: an entering arc has seen its subtree and
    # all that comes later, the leaving arc only what comes later.
    walk = keep_table(values, job, "walk")
    summed = running_sums(walk, [], ["rank"], F.floor(F.col("rank") / SLICE), ["leaves", "saved"])
    sign = F.when(F.col("side") % 2 == 0, 1).otherwise(-1)
    subtrees = summed.groupBy("conv_id", F.floor(F.col("side") / 2).alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens")
    )
    return nodes.join(subtrees, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
