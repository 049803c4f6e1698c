"""Latest record per key, reduced map-side.

The newest row of a key is the maximum of a struct whose leading fields are
the ordering columns.  ``max`` is a partial aggregate: each map task keeps
only its own newest row per key before the shuffle, so a key holding a third
of all rows costs one row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per non-null ``key``: the ``values`` of the row that is
    largest by ``order`` (compared left to right)."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in values])
    latest = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_latest"))
    return latest.select(*[F.col("_latest")[c].alias(c) for c in values])
