"""Access to the input tables of a deployment, stored as Parquet by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Parquet path of the table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path as a pattern: a file stream takes a single file only
    by pattern, and a folder of part files either way."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``; filters and projections
    applied afterwards reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over at least the cluster's default parallelism.

    Large inputs already scan as many more splits than there are cores, and
    are returned as they are.  A small input stored as one file or one row
    group scans as a single task; it is redistributed round-robin so that the
    decoding after it uses every core.  Filters and column pruning still
    reach the scan below the redistribution."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the underlying RDD plan keep the scan as is.
        return df
    return df.repartition(target) if splits < target else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet data at ``path``, or no rows of ``schema`` when nothing was
    written there (a stream that received no input)."""
    if path_exists(spark, path):
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            # The folder exists but holds no data files (only sink metadata).
            pass
    return spark.createDataFrame([], schema)
