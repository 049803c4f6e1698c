"""The landing bucket: objects holding raw JSON, one document per object.

A landing zone is handled as a DataFrame of objects with the columns
``object_name, content_type, created_at, data``.  It can come from a listing
table (Parquet) or straight from a folder of objects on any Hadoop file
system (``gs://``, ``s3a://``, ``hdfs://`` or local), read with Spark's
binary-file source so that each object is one row, however many lines it
spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Objects of a landing folder (searched recursively) as a landing frame.

    The content type is taken from the name: '.json' objects are
    'application/json', '.txt' ones 'text/plain', others
    'application/octet-stream'.  ``created_at`` is the modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    ctype = (
        F.when(name.endswith(".json"), F.lit("application/json"))
        .when(name.endswith(".txt"), F.lit("text/plain"))
        .otherwise(F.lit("application/octet-stream"))
    )
    return raw.select(
        name.alias("object_name"),
        ctype.alias("content_type"),
        F.col("modificationTime").alias("created_at"),
        F.col("content").cast("string").alias("data"),
    )


def write_json_lines(
    df: DataFrame, record_col: str, path: str, max_records_per_file: int = 1_000_000, mode: str = "append"
) -> None:
    """Write single-line JSON records as JSON-lines files, many records per
    file.  Spark's output committer makes the files visible only when the
    job commits."""
    (
        df.select(F.col(record_col).alias("value"))
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .text(path)
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON-lines files written by :func:`write_json_lines`."""
    return spark.read.text(path).withColumnRenamed("value", "record")


def read_landed(spark: SparkSession, path: str, schema=None, glob: str | None = None) -> DataFrame:
    """Scan JSON files of a landing folder (searched recursively).

    With ``schema`` (for example the wire schema) no inference pass runs and
    an empty folder gives zero rows; without it the schema is inferred from
    the data.  ``multiLine`` is on, so each file is one JSON document (an
    object or an array of objects), pretty-printed or not."""
    reader = spark.read.option("recursiveFileLookup", "true").option("multiLine", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_new_landed_stream(
    spark: SparkSession,
    path: str,
    schema,
    glob: str = "*.json",
    clean_source: str = "off",
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed JSON files as a stream: each file is read once, the query's
    checkpoint remembering which files were consumed (run it with an
    ``availableNow`` trigger for a consume-once batch).

    ``clean_source`` is Spark's own post-commit clean-up of consumed files:
    'off' (default), 'archive' (moved to ``archive_dir``) or 'delete'."""
    reader = (
        spark.readStream.schema(schema)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("cleanSource", clean_source)
    )
    if archive_dir:
        reader = reader.option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)
