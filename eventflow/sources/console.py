"""Console sink for a quick look at records."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, truncate: bool = True) -> None:
    """Print up to ``n`` rows (batch frames) as a table."""
    df.show(n, truncate=truncate)


def console_stream_writer(df: DataFrame, n: int = 20):
    """A ``DataStreamWriter`` printing up to ``n`` rows of each micro-batch."""
    return df.writeStream.format("console").option("numRows", str(n)).option("truncate", "true")
