"""Published daily figures, corrected when messages arrive late.

Two tables are kept per day: the figures, and the pins counted in them with
their rows.  Late rows then change a figure without reading the day's messages
again, distinct counts included.

Both tables only grow.  A corrected figure is appended with the next version and
replaces the older one for readers; unchanged figures are never written again.
Figures are written before the pins behind them and follow from those pins alone,
so a correction that is killed in between ends the same when it is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import utc_day
from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL
from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import decode_messages
from eventflow.schemas import DRAIN_GROUP
from eventflow.session import run_folder
from eventflow.sources.commits import group_positions
from eventflow.sources.tables import read_parquet_or_empty

FIGURE_SCHEMA = "day date, category string, rows long, pins long, version int"
PIN_SCHEMA = "category string, unique_id string, rows long, day date"


def daily_pins(rows: DataFrame) -> DataFrame:
    """Clean rows per UTC day, category and pin (null is a group of its own)."""
    return rows.groupBy(utc_day("timestamp").alias("day"), "category", "unique_id").agg(F.count(F.lit(1)).alias("rows"))


def published_figures(spark: SparkSession, root: str) -> DataFrame:
    """The valid figure of each day and category."""
    figures = read_parquet_or_empty(spark, f"{root}/figures", FIGURE_SCHEMA)
    newest = figures.groupBy("day", "category").agg(F.max(F.struct("version", "rows", "pins")).alias("_f"))
    return newest.select("day", "category", "_f.rows", "_f.pins", "_f.version")


def _keep(pins: DataFrame, figures: DataFrame, root: str) -> None:
    figures.select("day", "category", "rows", "pins", "version").write.mode("append").parquet(f"{root}/figures")
    pins.select("day", "category", "unique_id", "rows").write.mode("append").partitionBy("day").parquet(f"{root}/pins")


def publish_days(pins: DataFrame, root: str) -> None:
    """Publish the figures of days that have none yet, from all their
    :func:`daily_pins`."""
    figures = pins.groupBy("day", "category").agg(F.sum("rows").alias("rows"), F.count("unique_id").alias("pins"))
    _keep(pins, figures.withColumn("version", F.lit(1)), root)


def correct_days(late: DataFrame, root: str) -> DataFrame:
    """Add the :func:`daily_pins` of late rows to the published figures.

    Returns the changed figures with their values before and after.  Rows of
    days that aren't published are left to the run that publishes them."""
    spark = late.sparkSession
    figures = published_figures(spark, root)
    days = figures.select("day").distinct()
    late = late.join(days, "day", "left_semi").checkpoint()
    touched = late.select("day", "category").distinct()
    counted = read_parquet_or_empty(spark, f"{root}/pins", PIN_SCHEMA).join(days, "day", "left_semi")
    totals = (
        _of_groups(counted.unionByName(late), touched)
        .groupBy("day", "category")
        .agg(F.sum("rows").alias("corrected_rows"), F.count_distinct("unique_id").alias("corrected_pins"))
    )
    old = figures.withColumnsRenamed({"day": "_day", "category": "_category", "rows": "published_rows", "pins": "published_pins"})
    same = (F.col("day") == F.col("_day")) & F.col("category").eqNullSafe(F.col("_category"))
    columns = ["published_rows", "corrected_rows", "published_pins", "corrected_pins"]
    changed = totals.join(old, same, "left").fillna(0, [*columns, "version"])
    changed = changed.filter("published_rows <> corrected_rows or published_pins <> corrected_pins")
    changed = changed.select("day", "category", *columns, (F.col("version") + 1).alias("version")).checkpoint()
    _keep(late, changed.withColumnsRenamed({"corrected_rows": "rows", "corrected_pins": "pins"}), root)
    return changed.drop("version")


def _of_groups(pins: DataFrame, groups: DataFrame) -> DataFrame:
    """The pins of the given days and categories."""
    named = groups.select(F.col("day").alias("_day"), F.col("category").alias("_category"))
    same = (F.col("day") == F.col("_day")) & F.col("category").eqNullSafe(F.col("_category"))
    return pins.join(named, same, "left_semi")


def restate_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily figures of the messages drained so far, correct them by
    all others and return what changed."""
    root = run_folder(spark, "daily_metrics")
    # One position per log partition.
    drained = F.broadcast(group_positions(common.commits(spark, tables_dir), DRAIN_GROUP))
    messages = common.log_messages(spark, tables_dir).join(drained, "partition", "left")
    on_time = F.coalesce(F.col("offset") < F.col("start_offset"), F.lit(False)).alias("on_time")
    keep = ["timestamp", "on_time"]
    rows = clean_pins(decode_messages(messages.select("*", on_time), keep=keep), carry=keep)
    pins = rows.groupBy("on_time", utc_day("timestamp").alias("day"), "category", "unique_id").agg(F.count(F.lit(1)).alias("rows"))
    pins = pins.checkpoint()
    publish_days(pins.filter("on_time"), root)
    return correct_days(pins.filter("not on_time").drop("on_time"), root)


# SQL (DuckDB, tables as views under their names) stating the changed figures.
RESTATE_DAILY_COUNTS_SQL = LOG_RECORDS_SQL + """
, placed AS (
  SELECT CAST(r."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, category, unique_id,
         coalesce(r."offset" < c.drained, false) AS on_time
  FROM clean r LEFT JOIN (
    SELECT "partition", max(committed_offset) AS drained FROM offset_commits
    WHERE group_id = 'pins-batch-drain' AND topic = 'Pins' GROUP BY "partition") c USING ("partition")
), figures AS (
  SELECT day, category, count(*) FILTER (WHERE on_time) AS published_rows, count(*) AS corrected_rows,
         count(DISTINCT unique_id) FILTER (WHERE on_time) AS published_pins, count(DISTINCT unique_id) AS corrected_pins
  FROM placed GROUP BY 1, 2
)
SELECT * FROM figures
WHERE corrected_rows <> published_rows AND day IN (SELECT day FROM placed WHERE on_time)
"""
