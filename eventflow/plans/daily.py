"""The daily batch as a series of runs, each of which counts wholly or not at all.

A run drains the log into landing files, cleans what it landed and writes the
clean rows.  All of that goes to folders of its own, which nobody reads yet.
Then one commit record names them together with the offsets up to which the log
is drained.  So positions, landed files and clean rows become valid in the same
instant: a run that is killed before it has changed nothing, and the next one
starts where the last recorded run ended.  Folders of killed runs stay behind
unused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import LANDED_KIND, QUARANTINE_KIND, decode_landed, landing_lines
from eventflow.plans import common
from eventflow.plans.log_queries import records_sql
from eventflow.schemas import CLEAN_SCHEMA, DRAIN_GROUP, LANDED_SCHEMA
from eventflow.session import run_folder
from eventflow.sources.commits import positions_of
from eventflow.sources.tables import path_exists, remove_folder
from eventflow.sources.topic import Topic, read_topic, topic_ends
from eventflow.sources.versioned import read_versioned, write_version

# Records per landed JSON-lines file.
RECORDS_PER_FILE = 1_000_000

SINK_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("run", T.IntegerType())])
# One row per run: where the log is drained to, and the folders it wrote
# (null where it wrote none).
RUN_SCHEMA = "run int, ends map<int,bigint>, landing string, consumed string, sink string, committed_at timestamp"
CONSUMED_SCHEMA = "object_name string, created_at timestamp"


def landed_folder(landing_root: str) -> str:
    """Where a drain puts the landed JSON-lines records."""
    return f"{landing_root.rstrip('/')}/kind={LANDED_KIND}"


def quarantine_folder(landing_root: str) -> str:
    """Where a drain puts payloads that are not JSON, with their text."""
    return f"{landing_root.rstrip('/')}/kind={QUARANTINE_KIND}"


def jsonl_objects(spark: SparkSession, path: str) -> DataFrame:
    """Records of landed JSON-lines files as a landing frame: one object per
    line, named by its file (the unit a scan consumes).  A folder no drain
    has written yet holds no objects."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDED_SCHEMA)
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("object_name"),
        F.lit("application/json").alias("content_type"),
        F.col("_metadata.file_modification_time").alias("created_at"),
        F.col("value").alias("data"),
    )


def clean_objects(objects: DataFrame) -> DataFrame:
    """Clean pin rows of landed objects: each object's whole content is one
    JSON document decoded like a message payload, then cleaned."""
    return clean_pins(decode_landed(objects))


def committed_runs(spark: SparkSession, state_root: str) -> DataFrame:
    """The commit records of all runs that count."""
    return read_versioned(spark, f"{state_root}/runs", RUN_SCHEMA)


def _written(spark: SparkSession, runs: list[Row], kind: str, schema) -> DataFrame:
    """What the recorded runs wrote of one kind, as one table."""
    folders = [r[kind] for r in runs if r[kind] is not None]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def sink_rows(spark: SparkSession, state_root: str) -> DataFrame:
    """The sink table: the clean rows of all committed runs, with their run."""
    return _written(spark, committed_runs(spark, state_root).collect(), "sink", SINK_SCHEMA)


def unread_objects(objects: DataFrame, consumed: DataFrame) -> DataFrame:
    """Name and upload time of the objects that are not among the consumed
    ones.  An object uploaded anew under an old name counts as new."""
    return objects.select("object_name", "created_at").subtract(consumed.select("object_name", "created_at"))


def named_objects(objects: DataFrame, names: DataFrame) -> DataFrame:
    """The objects with one of the given names and upload times."""
    named = names.select(F.col("object_name").alias("_name"), F.col("created_at").alias("_at"))
    same = F.col("object_name").eqNullSafe(F.col("_name")) & F.col("created_at").eqNullSafe(F.col("_at"))
    return objects.join(named, same, "left_semi")


def daily_run(
    spark: SparkSession,
    topic: Topic,
    state_root: str,
    starting: dict[int, int] | None = None,
    ends: dict[int, int] | None = None,
    bucket: DataFrame | None = None,
    sink_root: str | None = None,
    remove_landed: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Run the daily batch once and return the rows it added to the sink.

    It lands the messages that no earlier run has drained, up to ``ends`` (by
    default the log's end as the run starts), and cleans them, and with them the
    objects of ``bucket`` that no earlier run has read.  The first run begins at
    ``starting``; a partition without a position begins at its first message.
    Payloads that are not JSON are quarantined beside the landed ones.

    With ``remove_landed`` the run's own landed records are removed once its
    clean rows are committed; the quarantine and the bucket stay.  One run at a
    time: of two at once only the one that commits last counts, and neither
    loses nor repeats a message."""
    runs = committed_runs(spark, state_root).collect()
    last = max(runs, key=lambda r: r["run"], default=None)
    number = last["run"] + 1 if last else 1
    begin = (starting or {}) | (last["ends"] if last else {})
    ends = topic_ends(spark, topic) if ends is None else ends
    new = any(end > begin.get(p, 0) for p, end in ends.items())
    name = f"run={number}-{uuid.uuid4().hex}"
    landing, consumed, sink = (f"{root}/{name}" for root in (f"{state_root}/landing", f"{state_root}/consumed", sink_root or f"{state_root}/sink"))

    objects = spark.createDataFrame([], LANDED_SCHEMA)
    if new:
        messages = read_topic(spark, topic, starting=begin, ending=ends).filter(F.col("partition").isin(list(ends)))
        lines = landing_lines(messages).write.option("maxRecordsPerFile", records_per_file)
        lines.partitionBy("kind").text(landing)
        objects = jsonl_objects(spark, landed_folder(landing))
    if bucket is not None:
        unread_objects(bucket, _written(spark, runs, "consumed", CONSUMED_SCHEMA)).write.parquet(consumed)
        fresh = named_objects(bucket, spark.read.schema(CONSUMED_SCHEMA).parquet(consumed))
        objects = objects.unionByName(fresh.select(*objects.columns))
    wrote = new or bucket is not None
    if wrote:
        clean_objects(objects).withColumn("run", F.lit(number)).write.parquet(sink)

    reached = begin | {p: max(end, begin.get(p, 0)) for p, end in ends.items()}
    now = dt.datetime.now(dt.timezone.utc)
    record = (number, reached, landing if new else None, consumed if bucket is not None else None, sink if wrote else None, now)
    write_version(spark.createDataFrame([*map(tuple, runs), record], RUN_SCHEMA).coalesce(1), f"{state_root}/runs")
    if remove_landed and new:
        remove_folder(spark, landed_folder(landing))
    return spark.read.schema(SINK_SCHEMA).parquet(sink) if wrote else spark.createDataFrame([], SINK_SCHEMA)


def consecutive_daily_runs(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Three daily runs in a row and the sink table after them, with the run
    that added each row.

    The first run finds the log as the drain group had left it, the second finds
    all of it and the third nothing new.  With ``state_dir`` the runs continue
    those kept there."""
    topic, state = common.log_topic(tables_dir), state_dir or run_folder(spark, "daily_runs")
    drained = positions_of(common.commits(spark, tables_dir), DRAIN_GROUP)
    for ends in (drained, None, None):
        daily_run(spark, topic, state, ends=ends)
    return sink_rows(spark, state)


# SQL (DuckDB, tables as views under their names) stating the sink table
# after the three runs.
_LOG_BY_RUN_SQL = """SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS t
FROM pin_messages m LEFT JOIN (
  SELECT "partition", max(committed_offset) AS drained FROM offset_commits
  WHERE group_id = 'pins-batch-drain' AND topic = 'Pins' GROUP BY "partition") c USING ("partition")
WHERE m.topic = 'Pins' AND coalesce(m."offset" < c.drained, false) = {first}"""

CONSECUTIVE_DAILY_RUNS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM ({records_sql(_LOG_BY_RUN_SQL.format(first=first))}
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded, {run} AS run FROM clean)"""
    for run, first in ((1, "true"), (2, "false"))
)
