"""Graph jobs over the latest record of each pin: repost clusters and tag
importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.graph import connected_components, pagerank
from eventflow.plans.log_queries import LOG_RECORDS_SQL, latest_snapshot
from eventflow.plans.pin_analytics import tag_pairs, pin_tags


def normalized_title(title) -> F.Column:
    """Title trimmed, lower-cased, with runs of white space as one space."""
    return F.lower(F.regexp_replace(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def repost_links(snap: DataFrame) -> DataFrame:
    """(node, key) memberships linking likely reposts: pins sharing an
    image_src that starts with 'http', or sharing a normalised title of at
    least three words other than the no-title placeholder."""
    title = normalized_title(F.col("title"))
    words = F.size(F.split(title, " "))
    by_image = snap.filter(F.col("image_src").startswith("http")).select(
        F.col("unique_id").alias("node"), F.concat(F.lit("image:"), "image_src").alias("key")
    )
    by_title = snap.filter(
        title.isNotNull() & (title != "") & (words >= 3) & (title != F.lit("no title data available"))
    ).select(F.col("unique_id").alias("node"), F.concat(F.lit("title:"), F.sha2(title, 256)).alias("key"))
    return by_image.unionByName(by_title)


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of pins linked by a shared image or title (connected
    components); each pin with its cluster id (the smallest pin id in it)
    and the cluster's size."""
    snap = latest_snapshot(spark, tables_dir, "unique_id", "image_src", "title").checkpoint()
    shared = repost_links(snap)
    # A star per key: its pins are linked to the smallest of them, not to each other.
    centres = shared.groupBy("key").agg(F.min("node").alias("b"))
    links = shared.join(centres, "key").select(F.col("node").alias("a"), "b")
    groups = connected_components(links).withColumnRenamed("node", "unique_id")
    named = snap.select("unique_id").join(groups, "unique_id", "left").select(
        "unique_id", F.coalesce("component", "unique_id").alias("cluster_id")
    )
    sizes = named.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return named.join(sizes, "cluster_id").select("unique_id", "cluster_id", "cluster_size")


def tag_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of tags in the co-occurrence graph of the latest pin
    records (damping 0.85; edge weight = pins carrying both tags)."""
    snap = latest_snapshot(spark, tables_dir, "unique_id", "category", "tag_list").checkpoint()
    pairs = tag_pairs(snap).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "weight")
    )
    nodes = pin_tags(snap).select(F.col("tag").alias("node")).distinct()
    ranks = pagerank(edges, nodes)
    return ranks.select(F.col("node").alias("tag"), "rank")


# SQL (DuckDB, tables as views under their names) stating the clusters: pins
# linked through shared keys, components by recursive reachability (fine for
# checking, quadratic in a component's size).
REPOST_CLUSTERS_SQL = LOG_RECORDS_SQL + r"""
, titled AS (
  SELECT unique_id, image_src, lower(regexp_replace(trim(title), '\s+', ' ', 'g')) AS nt FROM snapshot
), links AS (
  SELECT unique_id AS node, 'image:' || image_src AS k FROM titled WHERE starts_with(image_src, 'http')
  UNION ALL
  SELECT unique_id, 'title:' || nt FROM titled
  WHERE nt IS NOT NULL AND nt <> '' AND len(string_split(nt, ' ')) >= 3 AND nt <> 'no title data available'
), edges AS (
  SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.k = b.k
), reach(node, comp) AS (
  SELECT unique_id, unique_id FROM snapshot
  UNION
  SELECT e.b, r.comp FROM reach r JOIN edges e ON r.node = e.a
), comps AS (
  SELECT node, min(comp) AS cluster_id FROM reach GROUP BY node
)
SELECT node AS unique_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comps
"""
