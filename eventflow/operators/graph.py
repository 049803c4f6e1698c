"""Graph algorithms as iterated joins and aggregations.

Both algorithms keep their state in DataFrames, cut the lineage with
reliable checkpoints (written to the cluster's checkpoint folder) every few
rounds, and only bring single numbers (a change count, a residual) back to
the driver to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of the linked nodes.

    ``links`` has columns ``a`` and ``b``; rows with a null are ignored.
    Returns ``node, component`` for every node of a link, where the component
    is its smallest node.

    Each round hangs the neighbours of every node on the smallest of them,
    first those above the node, then those below it.  Paths halve in length,
    so a chain of a thousand nodes takes about ten rounds, and there is no
    limit on their number.  A node's smallest neighbour is a partial aggregate
    and the joins are plain equi-joins, so a node with very many links is
    split like any skewed join key."""
    links = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    state = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        links = _hang(both, F.col("b") > F.col("a"))
        downward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = _hang(downward, F.lit(True)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _hang(links: DataFrame, moved) -> DataFrame:
    """Link every node a's neighbours b for which ``moved`` holds, and a, to
    the smallest of a and its neighbours; larger node first."""
    lowest = links.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
    neighbours = links.filter(moved).join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return neighbours.union(lowest.select("a", F.col("_low").alias("b"))).filter("a <> b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number and checksum of the links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


# Largest rank vector (one row per node) shipped to every task instead of
# shuffled; the node count is checked against it before each run.
BROADCAST_NODES = 2_000_000


def pagerank(
    weighted_edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
    check_every: int = 5,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """PageRank of a weighted directed graph with uniform teleport; nodes
    without out-links spread their rank uniformly.  Ranks sum to 1.

    ``weighted_edges`` has ``src, dst, weight``; ``nodes`` has ``node``.
    With dangling mass sent uniformly (like the teleport), the ranks are
    proportional to the fixed point of x = (1 - d) / N + d * P^T x, which
    needs no global sum per round; the ranks are normalised once at the end.
    Iteration stops when the largest relative change over ``check_every``
    rounds is below ``tolerance``; RuntimeError if ``max_rounds`` don't suffice.

    Up to ``broadcast_nodes`` nodes the rank vector is broadcast and, with
    the transitions partitioned by target, a round needs no shuffle.  Above
    it, nodes and transitions are hash-partitioned by node once, so a round
    joins them without a shuffle and moves only the contributions."""
    nodes = nodes.select("node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))
    out_w = weighted_edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = weighted_edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")
    )
    base = (1.0 - damping) / n
    if n <= broadcast_nodes:
        step, nodes, ranks = _broadcast_rounds(trans, nodes, n, base, damping)
        ship = F.broadcast
    else:
        step, nodes, ranks = _partitioned_rounds(trans, nodes, n, base, damping)
        ship = _same
    previous = ranks
    for round_no in range(1, max_rounds + 1):
        ranks = step(ranks)
        if round_no % check_every == 0 or round_no == max_rounds:
            ranks = ranks.checkpoint()
            delta = (
                ranks.join(ship(previous.withColumnRenamed("x", "_prev")), "node")
                .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x")).alias("d"))
                .first()["d"]
            )
            previous = ranks
            if delta is not None and delta < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def _same(df: DataFrame) -> DataFrame:
    return df


def _broadcast_rounds(trans: DataFrame, nodes: DataFrame, n: int, base: float, damping: float):
    # Transitions partitioned by target once: with the rank vector broadcast,
    # each round's sum per target runs without any shuffle.
    trans = trans.repartition("dst").checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()

    def step(current: DataFrame) -> DataFrame:
        contrib = (
            trans.join(F.broadcast(current.withColumnRenamed("node", "src")), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
            .withColumnRenamed("dst", "node")
        )
        return nodes.join(F.broadcast(contrib), "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    return step, nodes, ranks


def _partitioned_rounds(trans: DataFrame, nodes: DataFrame, n: int, base: float, damping: float):
    # Nodes and transitions (by source) share one hash partitioning, fixed
    # in number so adaptive execution keeps them aligned; each round moves
    # only the contributions to their targets.
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = nodes.repartition(parts, "node").checkpoint()
    trans = trans.withColumnRenamed("src", "node").repartition(parts, "node").checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()

    def step(current: DataFrame) -> DataFrame:
        contrib = (
            trans.join(current, "node")
            .select(F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c"))
            .repartition(parts, "node")
            .groupBy("node")
            .agg(F.sum("c").alias("_in"))
        )
        return nodes.join(contrib, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    return step, nodes, ranks
