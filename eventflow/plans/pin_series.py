"""Pins over time: a gap-free daily follower series and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import utc_day
from eventflow.operators.sequence import sequence_neighbors
from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL

# Days of a pin's history that are filled together.
PERIOD_DAYS = 366


def daily_readings(rows: DataFrame) -> DataFrame:
    """The latest follower count of each pin and UTC day.  ``rows`` are clean
    rows with their message's place and time and ``pos``, their place in it."""
    counted = rows.filter(F.col("unique_id").isNotNull() & F.col("follower_count").isNotNull())
    last = F.max(F.struct("timestamp", "partition", "offset", "pos", "follower_count"))
    latest = counted.groupBy("unique_id", utc_day("timestamp").alias("day")).agg(last.alias("_last"))
    return latest.select("unique_id", "day", F.col("_last.follower_count").alias("follower_count"))


def fill_days(readings: DataFrame, last_day) -> DataFrame:
    """One row per pin and day from its first reading to ``last_day``, each with
    the latest count up to then; ``observed`` marks the days with a reading.

    A reading stands until the day before the next one.  The next one is looked
    up in periods of a year, so a pin with a very long history is spread over
    tasks."""
    readings = readings.withColumn("_period", F.floor(F.unix_date("day") / PERIOD_DAYS)).checkpoint()
    ahead = sequence_neighbors(readings, ["unique_id"], "_period", ["day"], "day", with_prev=False, with_next=True)
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(last_day))
    days = ahead.select("unique_id", "follower_count", F.col("day").alias("_read"), F.explode(F.sequence("day", until)).alias("day"))
    return days.select("unique_id", "day", "follower_count", (F.col("day") == F.col("_read")).alias("observed"))


def daily_follower_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pin's follower count on every day up to the log's last one."""
    last = common.log_messages(spark, tables_dir).agg(utc_day(F.max("timestamp")).alias("day")).first()["day"]
    rows = common.clean_log(spark, tables_dir, keep=common.MESSAGE_ID, pos_col="pos")
    return fill_days(daily_readings(rows), last)


def weekly_retention(rows: DataFrame) -> DataFrame:
    """Of the pins first seen in a week (UTC, from Monday), how many and what
    share appear again in each later week.

    One pass over the rows merges each pin's set of active weeks, map-side
    first, so repeats cost nothing."""
    # Day 0 of the calendar, 1970-01-01, is a Thursday.
    week = F.floor((F.unix_date(utc_day("timestamp")) + 3) / 7)
    weeks = rows.filter(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(F.collect_set(week).alias("_weeks"))
    active = weeks.select(F.array_min("_weeks").alias("_cohort"), F.explode("_weeks").alias("_week"))
    counts = active.groupBy("_cohort", (F.col("_week") - F.col("_cohort")).cast("int").alias("weeks_since")).agg(
        F.count(F.lit(1)).alias("pins")
    )
    # Every pin of a cohort is active in its first week.
    cohort = F.max("pins").over(Window.partitionBy("_cohort"))
    monday = F.date_from_unix_date((F.col("_cohort") * 7 - 3).cast("int"))
    return counts.select(monday.alias("cohort_week"), "weeks_since", "pins", (F.col("pins") / cohort).alias("share"))


def pin_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long pins stay in circulation, by the week they were first seen."""
    return weekly_retention(common.clean_log(spark, tables_dir, keep=("timestamp",)))


# SQL (DuckDB, tables as views under their names) stating both results.
DAILY_FOLLOWER_SERIES_SQL = LOG_RECORDS_SQL + """
, readings AS (
  SELECT unique_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
         arg_max(follower_count, struct_pack("timestamp", "partition", "offset", pos)) AS follower_count
  FROM clean WHERE unique_id IS NOT NULL AND follower_count IS NOT NULL GROUP BY 1, 2
), days AS (
  SELECT unique_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT unique_id, min(day) AS first FROM readings GROUP BY 1),
       (SELECT CAST(max("timestamp") AT TIME ZONE 'UTC' AS DATE) AS last FROM pin_messages WHERE topic = 'Pins')
)
SELECT d.unique_id, d.day, r.follower_count, r.day = d.day AS observed
FROM days d ASOF JOIN readings r ON d.unique_id = r.unique_id AND d.day >= r.day
"""

PIN_COHORT_RETENTION_SQL = LOG_RECORDS_SQL + """
, weeks AS (
  SELECT DISTINCT unique_id, CAST(date_trunc('week', "timestamp" AT TIME ZONE 'UTC') AS DATE) AS week
  FROM clean WHERE unique_id IS NOT NULL
), cohorts AS (SELECT *, min(week) OVER (PARTITION BY unique_id) AS cohort_week FROM weeks)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS pins,
       count(*) / max(count(*)) OVER (PARTITION BY cohort_week) AS share
FROM cohorts GROUP BY 1, 2
"""
