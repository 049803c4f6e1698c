"""Consumer progress on the log, kept as a table of commits.

A commit row says that ``group_id`` will next read ``committed_offset`` in a
partition.  Offsets never decrease per group and partition, so a group's
position is the largest committed offset.  Jobs read the deployment's
commit history together with the commits they wrote themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.schemas import COMMIT_SCHEMA, TOPIC
from eventflow.sources.versioned import append_version, read_versioned


def group_positions(commit_table: DataFrame, group_id: str, topic: str = TOPIC) -> DataFrame:
    """Per partition, the largest offset committed by ``group_id``: the next
    offset the group will read.  One row per log partition."""
    return (
        commit_table.filter((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("committed_offset").alias("start_offset"))
    )


def positions_of(commit_table: DataFrame, group_id: str, topic: str = TOPIC) -> dict[int, int]:
    """Committed position of ``group_id`` per log partition.  The result has
    one entry per partition of the topic, so it is small by construction."""
    rows = group_positions(commit_table, group_id, topic).collect()
    return {r["partition"]: r["start_offset"] for r in rows}


def own_commits(spark: SparkSession, commit_root: str) -> DataFrame:
    """Commits a job wrote to its own commit table (empty if none)."""
    return read_versioned(spark, commit_root, COMMIT_SCHEMA)


def commit_offsets(
    spark: SparkSession, commit_root: str, group_id: str, topic: str, ends: dict[int, int]
) -> None:
    """Record ``ends`` (next offset per partition) as commits of ``group_id``."""
    if not ends:
        return
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(group_id, topic, int(p), int(o), now) for p, o in sorted(ends.items())]
    append_version(spark.createDataFrame(rows, COMMIT_SCHEMA), commit_root)
