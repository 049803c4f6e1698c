"""Daily analysis of clean pins: category trends, per-pin summaries, tag
statistics and sketches.  Per-pin questions read the latest record of each
pin; volume questions read every clean row.

Each per-pin report is a function of a snapshot frame (one row per pin), so
a deployment can materialise the snapshot once and run every report from
it; the ``(spark, tables_dir)`` functions build the snapshot from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.tags import normalized_tags
from eventflow.functions.time import utc_day
from eventflow.operators.generate import computed_once, explode_computed
from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL, latest_snapshot

# Relative standard deviation of the distinct-count sketches (1%: a 5% error
# bound is five standard deviations).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows and distinct pins per UTC day of the message and category
    (exact text; NULL is its own group)."""
    rows = common.clean_log(spark, tables_dir, keep=("timestamp",))
    return rows.groupBy(utc_day("timestamp").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("distinct_pins"),
    )


def category_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of a day's clean rows.  The per-day window runs
    over the small daily summary, not over the rows."""
    daily = daily_category_counts(spark, tables_dir)
    total = F.sum("rows").over(Window.partitionBy("day"))
    return daily.select("day", "category", (F.col("rows") / total).cast("double").alias("share"))


def media_mix(snap: DataFrame) -> DataFrame:
    """Pins per category and media type of a snapshot (one row per pin)."""
    return snap.groupBy("category", "is_image_or_video").agg(F.count(F.lit(1)).alias("pins"))


def category_media_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pins per category and media type, from each pin's latest record."""
    return media_mix(latest_snapshot(spark, tables_dir, "category", "is_image_or_video"))


def download_rate(snap: DataFrame) -> DataFrame:
    """Pins, downloaded pins and their share per category of a snapshot."""
    agg = snap.groupBy("category").agg(
        F.count(F.lit(1)).alias("pins"),
        F.count(F.when(F.col("downloaded"), 1)).alias("downloaded_pins"),
    )
    return agg.withColumn("share", (F.col("downloaded_pins") / F.col("pins")).cast("double"))


def download_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of pins marked downloaded per category, from latest records."""
    return download_rate(latest_snapshot(spark, tables_dir, "category", "downloaded"))


def follower_stats(snap: DataFrame) -> DataFrame:
    """Per category of a snapshot: pins, pins with a follower count, and the
    minimum, maximum and exact mean of those counts."""
    return snap.groupBy("category").agg(
        F.count(F.lit(1)).alias("pins"),
        F.count("follower_count").alias("counted"),
        F.min("follower_count").alias("min_count"),
        F.max("follower_count").alias("max_count"),
        F.avg("follower_count").cast("double").alias("mean_count"),
    )


def follower_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: pins, pins with a follower count, and the minimum,
    maximum and exact mean of those counts, from latest records."""
    return follower_stats(latest_snapshot(spark, tables_dir, "category", "follower_count"))


def follower_digits(snap: DataFrame) -> DataFrame:
    """Pins of a snapshot by the number of decimal digits of their follower
    count (absolute value; NULL counts form the NULL bucket)."""
    digits = F.length(F.abs(F.col("follower_count").cast("bigint")).cast("string")).cast("int")
    return snap.groupBy(digits.alias("digits")).agg(F.count(F.lit(1)).alias("pins"))


def follower_bucket_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of pins by follower-count digits, from latest records."""
    return follower_digits(latest_snapshot(spark, tables_dir, "follower_count"))


def top_followed(snap: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pins of a snapshot with the most followers (ties by pin
    id), ranked.  ``orderBy().limit()`` plans as a per-partition top-k
    merged once, so no task sorts the whole snapshot."""
    counted = snap.filter(F.col("follower_count").isNotNull())
    top = counted.orderBy(F.col("follower_count").desc(), F.col("unique_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("follower_count").desc(), F.col("unique_id").asc()))
    return top.select(rank.alias("rank"), "unique_id", "follower_count", "category", "title")


def top_pins_by_followers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pins with the most followers, from latest records."""
    return top_followed(latest_snapshot(spark, tables_dir, "unique_id", "follower_count", "category", "title"), k)


def pin_tags(snap: DataFrame) -> DataFrame:
    """One row per (pin, tag) of the snapshot, tags normalised."""
    return explode_computed(snap, normalized_tags("tag_list"), "tag", keep=["unique_id", "category"])


# Sub-groups a category's tags are split into before ranking, so a category
# with a huge vocabulary is ranked by many tasks.
TOP_K_SALT = 64


def top_k_per_group(counts: DataFrame, group: str, item: str, score: str, k: int) -> DataFrame:
    """The ``k`` best items per group by ``score`` desc, then ``item`` asc,
    with ``rank``.  Each group is first cut into ``TOP_K_SALT`` sub-groups
    by a hash of the item; only each sub-group's own top ``k`` survive to
    the final per-group ranking, so no group is ranked whole in one task."""
    order = [F.col(score).desc(), F.col(item).asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(item), F.lit(TOP_K_SALT)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
    survivors = local.filter(F.col("_r") <= k).drop("_salt", "_r")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def top_tags(snap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags carried by most pins of a snapshot in each category
    (ties by tag)."""
    counts = pin_tags(snap).groupBy("category", "tag").agg(F.count(F.lit(1)).alias("pins"))
    return top_k_per_group(counts, "category", "tag", "pins", k).select("category", "rank", "tag", "pins")


def top_tags_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most used tags per category, from latest records."""
    return top_tags(latest_snapshot(spark, tables_dir, "unique_id", "category", "tag_list"), k)


def tag_pairs(snap: DataFrame) -> DataFrame:
    """One row per unordered pair of distinct tags on a pin (smaller tag
    first); a pin with t tags gives t(t-1)/2 rows, made one after another."""
    tags = F.array_sort(normalized_tags("tag_list")).alias("_tags")
    tagged = computed_once(snap.select("unique_id", tags))
    firsts = tagged.select("unique_id", "_tags", F.posexplode("_tags").alias("_at", "tag_a"))
    later = F.slice("_tags", F.col("_at") + 2, F.size("_tags"))
    return firsts.select("unique_id", "tag_a", F.explode(later).alias("tag_b"))


def frequent_tag_pairs(snap: DataFrame, min_pins: int = 5) -> DataFrame:
    """Pins of a snapshot carrying each pair of tags together, pairs with at
    least ``min_pins`` pins."""
    counts = tag_pairs(snap).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("pins"))
    return counts.filter(F.col("pins") >= min_pins)


def tag_pair_counts(spark: SparkSession, tables_dir: str, min_pins: int = 5) -> DataFrame:
    """Frequent tag pairs for related-tag suggestions, from latest records."""
    return frequent_tag_pairs(latest_snapshot(spark, tables_dir, "unique_id", "tag_list"), min_pins)


def approx_distinct_pins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pins per UTC day from a HyperLogLog++ sketch."""
    rows = common.clean_log(spark, tables_dir, keep=("timestamp",)).filter(F.col("unique_id").isNotNull())
    return rows.groupBy(utc_day("timestamp").alias("day")).agg(
        F.approx_count_distinct("unique_id", DISTINCT_RSD).alias("distinct_pins")
    )


def approx_distinct_tags(snap: DataFrame) -> DataFrame:
    """Estimated number of different tags per category of a snapshot."""
    tags = snap.select("category", F.explode_outer(normalized_tags("tag_list")).alias("tag"))
    return tags.groupBy("category").agg(
        F.approx_count_distinct("tag", DISTINCT_RSD).cast("bigint").alias("distinct_tags")
    )


def approx_distinct_tags_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different tags used in each category."""
    return approx_distinct_tags(latest_snapshot(spark, tables_dir, "category", "tag_list"))


def follower_quantiles(snap: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile follower count per category of a
    snapshot, from a mergeable quantile sketch (values returned are observed
    counts)."""
    counted = snap.filter(F.col("follower_count").isNotNull())
    q = F.percentile_approx("follower_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = counted.groupBy("category").agg(q.alias("q"))
    return agg.select(
        "category",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower-count percentiles per category, from latest records."""
    return follower_quantiles(latest_snapshot(spark, tables_dir, "category", "follower_count"))


def heavy_hitter_pins(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Pins holding at least ``share`` of all clean rows, with their counts.

    Counts per pin are partial aggregates (a hot pin costs one row per map
    task); the table of counts is checkpointed so the total and the filter
    do not decode the log twice."""
    rows = common.clean_log(spark, tables_dir, keep=())
    counts = rows.groupBy("unique_id").agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint()
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.filter(
        F.col("unique_id").isNotNull() & (F.col("approx_rows") >= F.lit(share * total))
    ).select("unique_id", F.col("approx_rows").cast("bigint").alias("approx_rows"))


def sample_pins(snap: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each pin of a snapshot kept independently with probability
    ``fraction``.  The draw is a seeded hash of the pin id, so it does not
    depend on partitioning and a recomputed task draws the same pins."""
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("unique_id")), F.lit(scale))
    return snap.filter(draw < F.lit(int(fraction * scale)))


def stratified_sample_pins(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A one-percent random sample of pins within each category, for review."""
    return sample_pins(latest_snapshot(spark, tables_dir), fraction, seed)


def category_spellings(snap: DataFrame) -> DataFrame:
    """Category spellings of a snapshot that share a normalised form
    (trimmed, lower-case) with another spelling: the normalised category,
    the raw spelling and its pins.  Spellings alone in their form are not
    listed."""
    norm = F.lower(F.regexp_replace(F.col("category"), r"(?U)^\s+|\s+$", ""))
    counts = snap.filter(F.col("category").isNotNull()).groupBy(norm.alias("normalized"), "category").agg(
        F.count(F.lit(1)).alias("pins")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    listed = counts.withColumn("_spellings", spellings).filter(F.col("_spellings") > 1)
    return listed.select("normalized", F.col("category").alias("spelling"), "pins")


def category_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories written several ways (case, surrounding white space), from
    each pin's latest record, so producers can be fixed before reports split
    one category in two."""
    return category_spellings(latest_snapshot(spark, tables_dir, "category"))


# SQL (DuckDB, tables as views under their names) stating what the reports
# return, built on the decoded-log statement beside the log jobs.
DAILY_CATEGORY_COUNTS_SQL = LOG_RECORDS_SQL + """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, category, count(*) AS "rows",
       count(DISTINCT unique_id) AS distinct_pins
FROM clean GROUP BY 1, 2
"""

CATEGORY_SHARE_TREND_SQL = LOG_RECORDS_SQL + """
SELECT day, category, "rows" / sum("rows") OVER (PARTITION BY day) AS share
FROM (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, category, count(*) AS "rows" FROM clean GROUP BY 1, 2)
"""

CATEGORY_MEDIA_MIX_SQL = LOG_RECORDS_SQL + """
SELECT category, is_image_or_video, count(*) AS pins FROM snapshot GROUP BY 1, 2
"""

DOWNLOAD_RATE_BY_CATEGORY_SQL = LOG_RECORDS_SQL + """
SELECT category, count(*) AS pins, count(*) FILTER (WHERE downloaded) AS downloaded_pins,
       count(*) FILTER (WHERE downloaded) / count(*) AS share
FROM snapshot GROUP BY category
"""

FOLLOWER_COUNT_STATS_SQL = LOG_RECORDS_SQL + """
SELECT category, count(*) AS pins, count(follower_count) AS counted, min(follower_count) AS min_count,
       max(follower_count) AS max_count, avg(follower_count) AS mean_count
FROM snapshot GROUP BY category
"""

FOLLOWER_BUCKET_HISTOGRAM_SQL = LOG_RECORDS_SQL + """
SELECT CAST(length(CAST(abs(CAST(follower_count AS BIGINT)) AS VARCHAR)) AS INTEGER) AS digits, count(*) AS pins
FROM snapshot GROUP BY 1
"""

TOP_PINS_BY_FOLLOWERS_SQL = LOG_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY follower_count DESC, unique_id) AS INTEGER) AS "rank",
       unique_id, follower_count, category, title
FROM snapshot WHERE follower_count IS NOT NULL
ORDER BY follower_count DESC, unique_id LIMIT 100
"""

TOP_TAGS_PER_CATEGORY_SQL = LOG_RECORDS_SQL + """
, tags AS (
  SELECT DISTINCT unique_id, category, lower(trim(tag)) AS tag
  FROM (SELECT unique_id, category, unnest(string_split(coalesce(tag_list, ''), ',')) AS tag FROM snapshot)
  WHERE lower(trim(tag)) NOT IN ('', 'no tags available')
), counts AS (SELECT category, tag, count(*) AS pins FROM tags GROUP BY 1, 2)
SELECT category, CAST("rank" AS INTEGER) AS "rank", tag, pins FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY pins DESC, tag) AS "rank" FROM counts
) WHERE "rank" <= 10
"""

TAG_PAIR_COUNTS_SQL = LOG_RECORDS_SQL + """
, tags AS (
  SELECT DISTINCT unique_id, lower(trim(tag)) AS tag
  FROM (SELECT unique_id, unnest(string_split(coalesce(tag_list, ''), ',')) AS tag FROM snapshot)
  WHERE lower(trim(tag)) NOT IN ('', 'no tags available')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pins
FROM tags a JOIN tags b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 5
"""

HEAVY_HITTER_PINS_SQL = LOG_RECORDS_SQL + """
SELECT unique_id, count(*) AS approx_rows FROM clean
WHERE unique_id IS NOT NULL GROUP BY unique_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)
"""

CATEGORY_SPELLING_REPORT_SQL = LOG_RECORDS_SQL + """
, spellings AS (
  SELECT lower(trim(category)) AS normalized, category AS spelling, count(*) AS pins
  FROM snapshot WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT normalized, spelling, pins FROM spellings
WHERE normalized IN (SELECT normalized FROM spellings GROUP BY normalized HAVING count(*) > 1)
"""
