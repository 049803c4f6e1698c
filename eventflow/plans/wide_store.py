"""Loading clean pins into a wide-column store, one cell per pin and field.

The store's table only grows: a load appends the cells that are newer than the
stored ones, and a reader takes the newest version of each cell.  So a load
that is repeated, or one that brings old messages late, changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans import common
from eventflow.plans.log_queries import LOG_RECORDS_SQL
from eventflow.schemas import CLEAN_FIELDS
from eventflow.session import run_folder
from eventflow.sources.tables import read_parquet_or_empty

CELL_FIELDS = [f for f in CLEAN_FIELDS if f != "unique_id"]
# What decides between several writes to one cell, the first column first.
WRITE_ORDER = ["timestamp", "partition", "offset", "pos"]
STORE_SCHEMA = "row_key string, column_name string, cell_value string, timestamp timestamp, partition int, offset long, pos int"


def newest_cells(rows: DataFrame) -> DataFrame:
    """The last non-null value of every field of every pin.  ``rows`` are clean
    rows with their message's place and time and ``pos``, their place in it.

    All fields of a pin are reduced in one partial aggregate, so a pin with very
    many rows sends one row per task."""
    written = {f: F.when(F.col(f).isNotNull(), F.struct(*WRITE_ORDER, F.col(f).cast("string").alias("cell_value"))) for f in CELL_FIELDS}
    last = rows.filter(F.col("unique_id").isNotNull()).groupBy(F.col("unique_id").alias("row_key")).agg(
        *[F.max(cell).alias(f) for f, cell in written.items()]
    )
    cells = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("_cell")) for f in CELL_FIELDS])
    each = last.select("row_key", F.explode(cells).alias("_c")).filter("_c._cell is not null")
    return each.select("row_key", "_c.column_name", "_c._cell.cell_value", *[f"_c._cell.{c}" for c in WRITE_ORDER])


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every stored cell."""
    last = F.max(F.struct(*WRITE_ORDER, "cell_value")).alias("_last")
    cells = read_parquet_or_empty(spark, store, STORE_SCHEMA).groupBy("row_key", "column_name").agg(last)
    return cells.select("row_key", "column_name", "_last.cell_value", *[f"_last.{c}" for c in WRITE_ORDER])


def load_cells(cells: DataFrame, store: str) -> None:
    """Append the cells that are newer than what the store holds."""
    held = stored_cells(cells.sparkSession, store).select("row_key", "column_name", F.struct(*WRITE_ORDER).alias("_held"))
    newer = F.col("_held").isNull() | (F.struct(*WRITE_ORDER) > F.col("_held"))
    fresh = cells.join(held, ["row_key", "column_name"], "left").filter(newer)
    fresh.select("row_key", "column_name", "cell_value", *WRITE_ORDER).write.mode("append").parquet(store)


def load_wide_column_store(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the log's clean pins and return the store's content, one row per
    cell.  With ``state_dir`` the store is kept there between runs."""
    store = f"{state_dir or run_folder(spark, 'wide_store')}/cells"
    load_cells(newest_cells(common.clean_log(spark, tables_dir, keep=common.MESSAGE_ID, pos_col="pos")), store)
    return stored_cells(spark, store).select("row_key", "column_name", "cell_value", F.col("timestamp").alias("version"))


# SQL (DuckDB, tables as views under their names) stating the store's content.
LOAD_WIDE_COLUMN_STORE_SQL = LOG_RECORDS_SQL + ", cells AS (" + " UNION ALL ".join(
    f"""
  SELECT unique_id AS row_key, '{f}' AS column_name, CAST("{f}" AS VARCHAR) AS cell_value,
         struct_pack("timestamp", "partition", "offset", pos) AS place
  FROM clean WHERE unique_id IS NOT NULL AND "{f}" IS NOT NULL"""
    for f in CELL_FIELDS
) + """)
SELECT row_key, column_name, arg_max(cell_value, place) AS cell_value, max(place)."timestamp" AS version
FROM cells GROUP BY 1, 2
"""
