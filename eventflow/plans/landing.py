"""Jobs around the landing bucket: draining the log into JSON-lines files,
scanning and cleaning landed objects (all, or only new ones), compaction,
redaction, reconciliation and republishing.

The landing zone is handled as a frame of objects (``object_name,
content_type, created_at, data``), read from a listing table or from a
folder (see :mod:`eventflow.sources.landing`).  Objects are never deleted
by these jobs: a job that supersedes objects (purge, compaction, redaction)
writes what replaces them and lists what may go, and the bucket's lifecycle
tooling removes originals once the replacement has committed.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.json import ascii_json, is_json_value, single_line_json
from eventflow.functions.redact import without_key
from eventflow.operators.decode import (
    LANDED_KIND,
    decode_landed,
    decode_messages,
    json_objects,
    landing_lines,
)
from eventflow.operators.generate import computed_once
from eventflow.plans import common
from eventflow.plans.daily import (
    CONSUMED_SCHEMA,
    RECORDS_PER_FILE,
    clean_objects,
    daily_run,
    named_objects,
    unread_objects,
)
from eventflow.plans.log_queries import records_sql
from eventflow.schemas import DRAIN_GROUP, LANDED_SCHEMA, TOPIC
from eventflow.sources.commits import commit_offsets, group_positions, own_commits, positions_of
from eventflow.session import run_folder, ship_package
from eventflow.sources.landing import write_json_lines
from eventflow.sources.topic import Topic, read_topic, topic_ends, write_topic
from eventflow.sources.versioned import append_version, read_versioned, write_version

# ---------------------------------------------------------------- draining


def bounded_read(
    spark: SparkSession, topic: Topic, starting: dict[int, int] | None
) -> tuple[DataFrame, dict[int, int]]:
    """The messages from ``starting`` to the current log end, and that end
    per partition.  The end is fixed once, before the read, so both agree."""
    ends = topic_ends(spark, topic, starting)
    return read_topic(spark, topic, starting=starting, ending=ends), ends


def drain_topic(
    spark: SparkSession,
    topic: Topic,
    landing_root: str,
    starting: dict[int, int] | None = None,
    commit_root: str | None = None,
    group_id: str = DRAIN_GROUP,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Land the messages from ``starting`` (earliest when None) to the
    current log end as single-line JSON records.

    One pass over the messages gives all lines; they are kept in a checkpoint that
    the files and the result are made from.  They become JSON-lines files under
    ``landing_root``: payloads that are exactly one JSON value go to
    ``kind=landed`` (the value on one line, many records per file), the
    others to ``kind=quarantine`` (partition, offset and original text).
    With ``commit_root`` the new end offsets are then committed for
    ``group_id``, so the next run starts after them.  Returns the landed
    records with their partition and offset (fixed to this run's range)."""
    messages, ends = bounded_read(spark, topic, starting)
    lines = landing_lines(messages, keep=("partition", "offset")).checkpoint()
    (
        lines.select("kind", "value")
        .write.mode("append")
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy("kind")
        .text(landing_root)
    )
    if commit_root is not None:
        commit_offsets(spark, commit_root, group_id, topic.name, ends)
    return lines.filter(F.col("kind") == LANDED_KIND).select("partition", "offset", F.col("value").alias("record"))


def land_topic_messages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drain the log into a landing folder, resuming after the drain group's
    commits (from the deployment's commit table and this job's own commit
    table), and return the landed records.

    With ``state_dir`` the landing folder and commits are kept there, so the
    next run lands only what came since; without it each run starts anew."""
    run = state_dir or run_folder(spark, "drain")
    commit_root = f"{run}/commits"
    history = common.commits(spark, tables_dir).unionByName(own_commits(spark, commit_root))
    return drain_topic(
        spark,
        common.log_topic(tables_dir),
        f"{run}/landing",
        starting=positions_of(history, DRAIN_GROUP),
        commit_root=commit_root,
    )


def land_all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message of the log from the earliest offset into a fresh
    raw landing folder, without reading or writing commits."""
    run = run_folder(spark, "land_all")
    return drain_topic(spark, common.log_topic(tables_dir), f"{run}/landing")


# ---------------------------------------------------------------- scanning


def clean_landed_pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pin rows of every '.json' object of the landing bucket."""
    return clean_objects(json_objects(common.landed(spark, tables_dir)))


def consume_new(
    spark: SparkSession,
    objects: DataFrame,
    state_root: str,
    sink_root: str,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Clean the objects no earlier run has read and append them to the sink
    (one ``run=<id>`` folder per run; the sink reads as one table).

    The names and upload times of consumed objects are kept in the
    checkpoint table at ``state_root``, and an object counts as read only if
    both are there: one that is listed late is read whatever its upload time,
    and one uploaded anew under an old name is read again.  ``since`` says
    that every object uploaded at or before it was read before the first run.
    The comparison moves names and times, not contents.  The sink commits
    before the consumed names are recorded, so a failure in between repeats
    the batch rather than losing it.  Returns the rows this run wrote."""
    consumed = read_versioned(spark, state_root, CONSUMED_SCHEMA)
    fresh = objects if since is None else objects.filter(F.col("created_at") > F.lit(since))
    unread = unread_objects(fresh, consumed).checkpoint()
    fresh = named_objects(fresh, unread)
    written = f"{sink_root.rstrip('/')}/run={uuid.uuid4().hex}"
    clean_objects(fresh).write.mode("errorifexists").parquet(written)
    append_version(unread, state_root)
    return spark.read.parquet(written)


# Objects created at or before this instant were read by an earlier run.
CONSUMED_THROUGH = dt.datetime(2026, 2, 10, 0, 30, tzinfo=dt.timezone.utc)


def consume_new_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean only the '.json' objects created after the last consumed upload
    time, remembering them so that a rerun adds nothing."""
    run = run_folder(spark, "consume_new")
    objects = json_objects(common.landed(spark, tables_dir))
    return consume_new(spark, objects, f"{run}/consumed", f"{run}/sink", since=CONSUMED_THROUGH)


def run_daily_batch(
    spark: SparkSession,
    topic: Topic,
    commit_history: DataFrame,
    bucket: DataFrame,
    work_root: str,
    sink_root: str,
) -> DataFrame:
    """The daily batch job: one run of :func:`eventflow.plans.daily.daily_run`
    that starts after the drain group's commits and also cleans the bucket's
    '.json' objects.

    A rerun with nothing new lands and writes nothing.  Returns the rows this
    run wrote.  Scheduling (daily, by default) belongs to the caller."""
    starting = positions_of(commit_history, DRAIN_GROUP)
    return daily_run(spark, topic, work_root, starting, bucket=json_objects(bucket), sink_root=sink_root).drop("run")


def daily_batch_clean(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the daily batch job once over the deployment's log, commits and
    landing bucket.

    With ``state_dir`` the job's state and sink are kept there, so the next
    run cleans only what came since; without it each run starts anew."""
    run = state_dir or run_folder(spark, "daily_batch")
    return run_daily_batch(
        spark,
        common.log_topic(tables_dir),
        common.commits(spark, tables_dir),
        common.landed(spark, tables_dir),
        f"{run}/state",
        f"{run}/sink",
    )


# Scan start of the daily job whose output committed: objects uploaded at or
# before it were read.
SCAN_START = dt.datetime(2026, 2, 15, 12, 0, tzinfo=dt.timezone.utc)


def purge_candidates(objects: DataFrame, scan_start: dt.datetime) -> DataFrame:
    """Objects a committed daily run has read and that may be deleted: JSON
    content type (exactly 'application/json') and uploaded at or before the
    scan start.  Other objects stay."""
    return objects.filter(
        (F.col("content_type") == "application/json") & (F.col("created_at") <= F.lit(scan_start))
    ).select("object_name", "created_at")


def purge_landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed objects the daily job may delete once its output commits."""
    return purge_candidates(common.landed(spark, tables_dir), SCAN_START)


# ---------------------------------------------------------------- upkeep


def compactable(objects: DataFrame) -> DataFrame:
    """'.json' objects holding exactly one JSON value, as single-line
    records keyed by their source object."""
    ok = json_objects(objects).filter(is_json_value("data"))
    return ok.select(F.col("object_name").alias("source_object"), single_line_json("data").alias("record"))


def compact_objects(records: DataFrame, out_root: str, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite single-record objects as JSON-lines files of about
    ``target_file_bytes`` and write a manifest (``source_object``,
    ``record``) of what they hold.  Unparsable objects are not part of it
    and stay where they are; originals are superseded only once both writes
    commit.  Returns the manifest."""
    spark = records.sparkSession
    write_version(records, f"{out_root}/manifest")
    manifest = read_versioned(spark, f"{out_root}/manifest")
    size = manifest.agg(F.sum(F.octet_length("record") + 1).alias("b"), F.count(F.lit(1)).alias("n")).first()
    total, count = (size["b"] or 0), (size["n"] or 0)
    files = max(1, math.ceil(total / target_file_bytes))
    per_file = max(1, math.ceil(count / files))
    write_json_lines(manifest.repartition(files), "record", f"{out_root}/data", per_file, mode="errorifexists")
    return manifest


def compact_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the landing bucket's '.json' objects into large JSON-lines
    files; return which record each source object became."""
    run = run_folder(spark, "compact")
    return compact_objects(compactable(common.landed(spark, tables_dir)), run)


def redacted(objects: DataFrame, key: str) -> Column:
    """For a '.json' object holding one JSON value in which the value itself
    or an element of a top-level array is an object with ``key``: its text
    with every such key removed; NULL for other objects.

    Only contents that may name the key, plainly or with an escape, reach
    the Python function."""
    ship_package(objects.sparkSession)

    @F.pandas_udf("string")
    def remove(data: pd.Series) -> pd.Series:
        return data.map(lambda text: without_key(text, key))

    data = F.col("data")
    named = data.contains(key) | data.contains("\\u")
    return remove(F.when(F.col("object_name").endswith(".json") & named & is_json_value(data), data))


def redact_landing(objects: DataFrame, table_root: str, key: str = "poster_name") -> DataFrame:
    """Replace each object holding ``key`` by its redacted content in a new
    version of the landing table at ``table_root``; other objects are kept
    unchanged.  ``redacted`` tells them apart there.  Returns the replaced
    objects' new records, as written."""
    kept = [c for c in LANDED_SCHEMA.fieldNames() if c != "data"]
    rewritten = computed_once(objects.select(*kept, "data", redacted(objects, key).alias("_new")))
    data = F.coalesce("_new", "data").alias("data")
    write_version(rewritten.select(*kept, data, F.col("_new").isNotNull().alias("redacted")), table_root)
    changed = read_versioned(objects.sparkSession, table_root).filter("redacted")
    return changed.select(F.col("object_name").alias("source_object"), F.col("data").alias("record"))


def redact_landed_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite landed objects that still hold poster names without them."""
    run = run_folder(spark, "redact")
    return redact_landing(common.landed(spark, tables_dir), f"{run}/landing")


def reconcile_topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pin id, records the drain consumed from the log against records
    found in the landing bucket; only ids whose counts differ."""
    positions = group_positions(common.commits(spark, tables_dir), DRAIN_GROUP)
    msgs = common.log_messages(spark, tables_dir).join(F.broadcast(positions), "partition")
    drained = msgs.filter(F.col("offset") < F.col("start_offset"))
    from_topic = decode_messages(drained, keep=()).select("unique_id", F.lit(1).alias("t"), F.lit(0).alias("l"))
    from_bucket = decode_landed(json_objects(common.landed(spark, tables_dir))).select(
        "unique_id", F.lit(0).alias("t"), F.lit(1).alias("l")
    )
    counts = from_topic.unionByName(from_bucket).groupBy("unique_id").agg(
        F.sum("t").cast("bigint").alias("topic_rows"), F.sum("l").cast("bigint").alias("landed_rows")
    )
    return counts.filter(F.col("topic_rows") != F.col("landed_rows"))


def republish_messages(objects: DataFrame) -> DataFrame:
    """One log message per '.json' object holding one JSON value: the value
    as ASCII JSON text, a null key and the topic name."""
    docs = json_objects(objects).filter(is_json_value("data"))
    return docs.select(
        F.col("object_name").alias("source_object"),
        F.lit(None).cast("binary").alias("key"),
        ascii_json(single_line_json("data")).cast("binary").alias("value"),
        F.lit(TOPIC).alias("topic"),
    )


def backfill_topic_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish landed JSON objects to a log (here a fresh log folder) so
    the streaming job can reprocess them; returns the published messages."""
    messages = republish_messages(common.landed(spark, tables_dir))
    write_topic(messages, Topic.files(f"{run_folder(spark, 'backfill')}/log"))
    return messages


def read_landed_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Load JSON files of a landing folder with a schema inferred from the
    data (columns sorted by name, integers as BIGINT, ``_corrupt_record``
    for unreadable lines), as a schema-less batch reader does.

    Keys that differ only in case (``Title`` beside ``title``) are columns of
    their own.  Names must differ in more than case outside this scan, so the
    spelling that sorts last, lower case if there is one, keeps its name and the
    others get a number: ``Title_2``.  Spark can only run such a scan while it
    tells names apart by case, so its rows are then checkpointed here."""
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        found = spark.read.option("recursiveFileLookup", "true").json(path)
        names = distinct_names(found.columns)
        return found if names == found.columns else found.toDF(*names).checkpoint()
    finally:
        spark.conf.set(key, before)


def distinct_names(names: list[str]) -> list[str]:
    """The names, numbered where another one differs only in case."""
    given: dict[str, str] = {}
    taken: set[str] = set()
    for name in sorted(names, reverse=True):
        new, number = name, 1
        while new.lower() in taken or (number > 1 and new.lower() in map(str.lower, names)):
            number += 1
            new = f"{name}_{number}"
        taken.add(new.lower())
        given[name] = new
    return [given[name] for name in names]


# SQL (DuckDB, tables as views under their names) stating what purge_landed_json returns.
PURGE_LANDED_JSON_SQL = """
SELECT object_name, created_at FROM pin_landed
WHERE content_type = 'application/json' AND created_at <= TIMESTAMPTZ '2026-02-15 12:00:00+00'
"""

# SQL (DuckDB) stating the clean rows of landed '.json' objects, with the
# decoding and cleaning statement beside the log jobs.
_LANDED_DOCS_SQL = """SELECT 0 AS "partition", 0 AS "offset", created_at AS "timestamp", data AS t
FROM pin_landed WHERE object_name LIKE '%.json'"""

CLEAN_LANDED_PINS_SQL = records_sql(_LANDED_DOCS_SQL) + """
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded
FROM clean
"""

CONSUME_NEW_LANDED_FILES_SQL = records_sql(
    _LANDED_DOCS_SQL + " AND created_at > TIMESTAMPTZ '2026-02-10 00:30:00+00'"
) + """
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded
FROM clean
"""


_DRAINED_DOCS_SQL = """SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS t
FROM pin_messages m JOIN (
  SELECT "partition", max(committed_offset) AS start_offset FROM offset_commits
  WHERE group_id = 'pins-batch-drain' AND topic = 'Pins' GROUP BY "partition") c USING ("partition")
WHERE m.topic = 'Pins' AND m."offset" < c.start_offset"""

# Records per pin id drained from the log and found in the bucket, computed
# by the shared decoding statement over each source, then compared.
RECONCILE_TOPIC_LANDING_SQL = """
SELECT unique_id, sum(t) AS topic_rows, sum(l) AS landed_rows FROM (
  SELECT unique_id, 1 AS t, 0 AS l FROM (""" + records_sql(_DRAINED_DOCS_SQL) + """ SELECT unique_id FROM recs)
  UNION ALL
  SELECT unique_id, 0 AS t, 1 AS l FROM (""" + records_sql(_LANDED_DOCS_SQL) + """ SELECT unique_id FROM recs)
) GROUP BY unique_id HAVING sum(t) <> sum(l)
"""

_UNDRAINED_DOCS_SQL = """SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS t
FROM pin_messages m LEFT JOIN (
  SELECT "partition", max(committed_offset) AS start_offset FROM offset_commits
  WHERE group_id = 'pins-batch-drain' AND topic = 'Pins' GROUP BY "partition") c USING ("partition")
WHERE m.topic = 'Pins' AND (c.start_offset IS NULL OR m."offset" >= c.start_offset)"""

# The daily batch's output: clean rows of the bucket's '.json' objects and of
# the messages it drains (each drained record decodes as its payload does).
DAILY_BATCH_CLEAN_SQL = (
    "SELECT * FROM ("
    + records_sql(_LANDED_DOCS_SQL)
    + """ SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video,
                 image_src, save_location, category, downloaded FROM clean)
UNION ALL
SELECT * FROM ("""
    + records_sql(_UNDRAINED_DOCS_SQL)
    + """ SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video,
                 image_src, save_location, category, downloaded FROM clean)"""
)
