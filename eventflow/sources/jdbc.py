"""Relational sink for the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None) -> dict[str, str]:
    """Connection options for Spark's JDBC source and sink."""
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def append_jdbc(df: DataFrame, options: dict[str, str], batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Append rows to a JDBC table.  Each task inserts its rows in batches of
    ``batch_size``; ``num_partitions`` caps concurrent connections.  A failed
    insert fails the job."""
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.format("jdbc").options(**options).option("batchsize", str(batch_size)).mode("append").save()
