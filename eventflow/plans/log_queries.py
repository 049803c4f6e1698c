"""Jobs over the message log: decoding, cleaning, per-pin history and log
health.  Each job takes the Spark session and the folder holding the
deployment's tables and returns a DataFrame; jobs with side effects say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.cleaning import follower_count_value, is_informative, repair_split_text
from eventflow.functions.json import json_shape, mark_strings, payload_text
from eventflow.functions.time import utc_day, utc_hour
from eventflow.operators.clean import clean_pins
from eventflow.operators.decode import decode_messages
from eventflow.operators.generate import explode_computed
from eventflow.operators.sequence import adaptive_time_bucket, gap_sessions, running_max_before, sequence_neighbors
from eventflow.operators.snapshot import latest_per_key
from eventflow.plans import common
from eventflow.schemas import CLEAN_FIELDS, NO_TAGS_TEXT, STREAM_GROUP, TOPIC, WIRE_FIELDS
from eventflow.session import run_folder
from eventflow.sources.commits import group_positions
from eventflow.sources.versioned import read_versioned, write_version

# Offsets per block when scanning a log partition in order.
OFFSET_BLOCK = 1 << 20
# Width of the time buckets that split a pin's history for ordered scans, and
# the rows a bucket of a very active pin is sized for.
HISTORY_BUCKET_SECONDS = 3600
HISTORY_BUCKET_ROWS = 1_000_000


def decode_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every message payload, typed by the wire schema, with
    its message's partition and offset; nothing is cleaned."""
    return common.decoded_log(spark, tables_dir, keep=("partition", "offset"))


def clean_topic_pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pin rows of every message in the log (a bag: repeats stay)."""
    return common.clean_only(common.clean_log(spark, tables_dir, keep=()))


def latest_snapshot(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Most recent clean row per pin: latest message timestamp, then larger
    partition, larger offset, later array element.  Rows without a pin id
    are left out.  With ``columns`` only those are shuffled and returned."""
    rows = common.clean_log(spark, tables_dir, keep=common.MESSAGE_ID, pos_col="pos")
    return latest_per_key(rows, "unique_id", ["timestamp", "partition", "offset", "pos"], list(columns or CLEAN_FIELDS))


def latest_pin_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent clean record of each pin, the source of upserts."""
    return latest_snapshot(spark, tables_dir)


def _payload_digest(value) -> F.Column:
    # SHA-256 plus length identifies a payload; only these few bytes are
    # shuffled, never the payloads themselves.
    return F.concat(F.sha2(value, 256), F.lit(":"), F.length(value).cast("string"))


def payload_digests(messages: DataFrame) -> DataFrame:
    """Digest, time and position of every message with a payload."""
    return messages.filter(F.col("value").isNotNull()).select(
        _payload_digest(F.col("value")).alias("digest"), "timestamp", "partition", "offset"
    )


def first_copies_of(keyed: DataFrame) -> DataFrame:
    """Per digest: copies and the (partition, offset) of the copy with the
    earliest timestamp (ties: partition, then offset)."""
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return keyed.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first")).select(
        "digest",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct non-null payload: copies and the (partition, offset) of
    the copy with the earliest timestamp (ties: partition, then offset)."""
    return first_copies_of(payload_digests(messages))


def later_copies(messages: DataFrame) -> DataFrame:
    """(partition, offset) of every message whose payload bytes an earlier
    message already carried (earliest by timestamp, then partition, then
    offset).  Payloads are hashed once: the digest rows are checkpointed and
    both the groups and the join read them; only digests and positions are
    shuffled."""
    keyed = payload_digests(messages).checkpoint()
    groups = first_copies_of(keyed).filter(F.col("copies") >= 2)
    repeated = keyed.join(groups.select("digest", "first_partition", "first_offset"), "digest")
    is_first = (F.col("partition") == F.col("first_partition")) & (F.col("offset") == F.col("first_offset"))
    return repeated.filter(~is_first).select("partition", "offset")


def dedup_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the log counting byte-identical replays once: of the messages
    with equal payload bytes only the earliest is decoded and cleaned.

    The later copies are a small set (replays are rare), removed with an
    anti join that adaptive execution can turn into a broadcast once it has
    measured them; the log itself is not shuffled for it then."""
    messages = common.log_messages(spark, tables_dir)
    kept = messages.join(later_copies(messages), ["partition", "offset"], "left_anti")
    return clean_pins(decode_messages(kept, keep=()))


def replayed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads the log holds at two or more offsets, with copy counts and
    the first copy's position."""
    messages = common.log_messages(spark, tables_dir)
    repeated = first_copies(messages).filter(F.col("copies") >= 2)
    texts = messages.select(
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
        payload_text("value").alias("value_text"),
    )
    return repeated.join(texts, ["first_partition", "first_offset"]).select(
        "first_partition", "first_offset", "value_text", "copies"
    )


def hourly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per log partition and UTC hour."""
    m = common.log_messages(spark, tables_dir)
    return m.groupBy("partition", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
    )


def payload_shape_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per log partition and payload shape (null, empty, invalid,
    object, array, other)."""
    m = common.log_messages(spark, tables_dir)
    return m.groupBy("partition", json_shape(payload_text("value")).alias("shape")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def unparsable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not exactly one JSON value, with the
    payload as text."""
    text = payload_text("value")
    bad = json_shape(text).isin("null", "empty", "invalid")
    return messages.filter(bad).select("partition", "offset", text.alias("value_text"))


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages whose payload cannot be parsed as JSON to a
    quarantine table and return its contents."""
    root = run_folder(spark, "payload_quarantine")
    write_version(unparsable_messages(common.log_messages(spark, tables_dir)), root)
    return read_versioned(spark, root)


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of missing offsets between consecutive present offsets of each
    log partition."""
    m = common.log_messages(spark, tables_dir).select("partition", "offset")
    m = m.withColumn("_blk", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    seq = sequence_neighbors(m, ["partition"], "_blk", ["offset"], "offset", with_prev=True)
    gaps = seq.filter(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose create time is more than an hour before the latest
    create time of an earlier offset in the same partition."""
    m = common.log_messages(spark, tables_dir).select("partition", "offset", "timestamp")
    m = m.withColumn("_blk", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    seen = running_max_before(m, ["partition"], "_blk", "offset", "timestamp", "_latest_before")
    lateness = (F.unix_micros("_latest_before") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return seen.filter(lateness > 3600).select(
        "partition", "offset", "timestamp", lateness.alias("lateness_seconds")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and log partition: committed position, log end and
    messages at or after the position."""
    commits = common.commits(spark, tables_dir).filter(F.col("topic") == TOPIC)
    positions = commits.groupBy("group_id", "partition").agg(
        F.max("committed_offset").alias("committed_offset")
    )
    m = common.log_messages(spark, tables_dir).select("partition", "offset")
    ends = m.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    # One row per group and log partition: bounded by the partition count.
    pending = (
        m.join(F.broadcast(positions), "partition")
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return (
        positions.join(ends, "partition", "left")
        .join(pending, ["group_id", "partition"], "left")
        .select(
            "group_id",
            "partition",
            "committed_offset",
            "end_offset",
            F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
        )
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of payload objects (or objects inside array payloads) that the
    wire schema does not know, compared exactly; with object and message
    counts."""
    m = common.log_messages(spark, tables_dir)
    text = payload_text("value")
    shape = json_shape(text)
    # With strings marked, no string element can look like an object.
    marked = mark_strings(text)
    elements = (
        F.when(shape == "object", F.array(marked))
        .when(shape == "array", F.filter(F.from_json(marked, "array<string>"), lambda e: e.startswith("{")))
    )
    objs = explode_computed(m, elements, "obj", keep=["partition", "offset"])
    keys = explode_computed(
        objs,
        F.array_distinct(F.transform(F.json_object_keys("obj"), lambda k: F.substr(k, F.lit(2)))),
        "key_name",
        keep=["partition", "offset"],
    )
    unknown = keys.filter(~F.col("key_name").isin(list(WIRE_FIELDS)))
    return unknown.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("partition", "offset").alias("messages"),
    )


def personal_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, messages and records that expose a poster name before
    cleaning drops it."""
    recs = common.decoded_log(spark, tables_dir)
    exposed = recs.filter(F.regexp_replace("poster_name", r"(?U)^\s+|\s+$", "") != "")
    return exposed.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count_distinct("partition", "offset").alias("messages"),
        F.count(F.lit(1)).alias("records"),
    )


def pin_repost_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each pin appears in the log, in how many messages, and when
    it was first and last seen."""
    recs = common.decoded_log(spark, tables_dir).filter(F.col("unique_id").isNotNull())
    return recs.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def pin_activity_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each pin's appearances grouped into bursts separated by at least
    ``gap_minutes`` without records; a session ends ``gap_minutes`` after
    its last record."""
    recs = common.decoded_log(spark, tables_dir).filter(F.col("unique_id").isNotNull())
    sessions = gap_sessions(recs.select("unique_id", "timestamp"), ["unique_id"], "timestamp", gap_minutes * 60)
    return sessions.select(
        "unique_id",
        "session_start",
        (F.col("last_ts") + F.make_interval(mins=F.lit(gap_minutes))).alias("session_end"),
        "records",
    )


def history_versions(
    rows: DataFrame, bucket_seconds: int = HISTORY_BUCKET_SECONDS, target_rows: int = HISTORY_BUCKET_ROWS
) -> DataFrame:
    """Distinct consecutive versions of each pin with validity intervals.

    ``rows`` are clean rows with ``timestamp, partition, offset, pos``.  A
    version starts where a row differs from the previous row of the same pin
    (NULLs equal).  Ordered scans run per (pin, time bucket); a pin with
    more than ``target_rows`` rows gets narrower buckets, so a pin with a
    huge history is spread over many tasks."""
    order = ["timestamp", "partition", "offset", "pos"]
    content = F.struct(*[F.col(c) for c in CLEAN_FIELDS])
    # Materialised once: the bucket statistics and both ordered scans read
    # this copy instead of decoding the log again.
    rows = rows.filter(F.col("unique_id").isNotNull()).select(*order, "unique_id", content.alias("content")).checkpoint()
    base = adaptive_time_bucket(rows, "unique_id", "timestamp", "_b", bucket_seconds, target_rows)
    seq = sequence_neighbors(base, ["unique_id"], "_b", order, "content", with_prev=True, with_ordinal=True)
    starts = seq.filter(
        F.col("prev_content").isNull() | ~F.col("content").eqNullSafe(F.col("prev_content"))
    ).select(*order, "unique_id", "content", "_b", "ordinal", "key_rows")
    starts = starts.withColumn("next", F.struct("timestamp", "ordinal"))
    versions = sequence_neighbors(starts, ["unique_id"], "_b", order, "next", with_prev=False, with_next=True)
    records = F.coalesce(F.col("next_next.ordinal"), F.col("key_rows") + 1) - F.col("ordinal")
    return versions.select(
        *[F.col("content")[c].alias(c) for c in CLEAN_FIELDS],
        F.col("timestamp").alias("valid_from"),
        F.col("next_next.timestamp").alias("valid_to"),
        records.cast("bigint").alias("records"),
    )


def pin_history_versions(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Build the history table of each pin's clean versions from the log,
    write it as a new version of the history table (a rerun replaces it) and
    return the written table."""
    rows = common.clean_log(spark, tables_dir, keep=common.MESSAGE_ID, pos_col="pos")
    root = history_root or run_folder(spark, "pin_history")
    write_version(history_versions(rows), root)
    return read_versioned(spark, root)


def unparsed_follower_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw follower-count texts of kept rows that cleaning turns into NULL,
    with how often each occurs (raw NULL is one group)."""
    recs = common.decoded_log(spark, tables_dir, keep=())
    kept = recs.filter(is_informative("title", "description"))
    lost = kept.filter(follower_count_value("follower_count").isNull())
    return lost.groupBy(F.col("follower_count").alias("raw_follower_count")).agg(F.count(F.lit(1)).alias("rows"))


def clean_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decoded category: decoded records, records kept by cleaning, kept
    rows whose follower count became NULL and kept rows without tags."""
    recs = common.decoded_log(spark, tables_dir, keep=())
    kept = is_informative("title", "description")
    repaired_tags = repair_split_text("tag_list")
    no_tags = F.coalesce(F.contains(repaired_tags, F.lit(NO_TAGS_TEXT)), F.lit(False))
    return recs.groupBy("category").agg(
        F.count(F.lit(1)).alias("decoded_rows"),
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.count(F.when(kept & follower_count_value("follower_count").isNull(), 1)).alias("null_followers"),
        F.count(F.when(kept & no_tags, 1)).alias("no_tags"),
    )


def preview_messages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A handful of decoded records for a quick look, as a console sink
    shows them; which records appear is not fixed."""
    return common.decoded_log(spark, tables_dir, keep=()).limit(n)


def resume_clean_rows(spark: SparkSession, tables_dir: str, group_id: str = STREAM_GROUP) -> DataFrame:
    """Clean rows of the messages at or after ``group_id``'s committed
    position in each partition (partitions without a commit start at their
    first message)."""
    positions = group_positions(common.commits(spark, tables_dir), group_id)
    messages = common.messages_from(common.log_messages(spark, tables_dir), positions)
    return clean_pins(decode_messages(messages, keep=()))


# SQL (DuckDB, tables as views under their names) stating what the
# log-health jobs return.

HOURLY_MESSAGE_VOLUME_SQL = """
SELECT "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS value_bytes
FROM pin_messages WHERE topic = 'Pins'
GROUP BY "partition", date_trunc('hour', "timestamp")
"""

OFFSET_GAPS_SQL = """
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM pin_messages WHERE topic = 'Pins'
)
WHERE "offset" > prev + 1
"""

LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", (epoch_us(latest) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM pin_messages WHERE topic = 'Pins'
)
WHERE epoch_us(latest) - epoch_us("timestamp") > 3600000000
"""

CONSUMER_LAG_SQL = """
WITH pos AS (
  SELECT group_id, "partition", max(committed_offset) AS committed_offset
  FROM offset_commits WHERE topic = 'Pins' GROUP BY group_id, "partition"
), m AS (SELECT "partition", "offset" FROM pin_messages WHERE topic = 'Pins')
SELECT p.group_id, p."partition", p.committed_offset,
       (SELECT max(m."offset") + 1 FROM m WHERE m."partition" = p."partition") AS end_offset,
       (SELECT count(*) FROM m WHERE m."partition" = p."partition" AND m."offset" >= p.committed_offset) AS pending
FROM pos p
"""

REPLAYED_PAYLOADS_SQL = """
SELECT first("partition" ORDER BY "timestamp", "partition", "offset") AS first_partition,
       first("offset" ORDER BY "timestamp", "partition", "offset") AS first_offset,
       decode(value) AS value_text, count(*) AS copies
FROM pin_messages WHERE topic = 'Pins' AND value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""


def write_latest_snapshot(spark: SparkSession, tables_dir: str, table_root: str) -> DataFrame:
    """Materialise the latest clean record of each pin as a new version of
    the snapshot table at ``table_root``, so the per-pin reports of a day
    read it instead of decoding the log again; returns the table."""
    write_version(latest_snapshot(spark, tables_dir), table_root)
    return read_versioned(spark, table_root)

# SQL (DuckDB) for the records decoded from the log and their clean rows,
# shared by the statements below and by the analytics SQL.  DuckDB's JSON
# reader takes the first of repeated keys where the jobs take the last, so
# these state the results for payloads without repeated keys.
def records_sql(docs: str) -> str:
    """The decoding and cleaning statement over ``docs``, a query giving
    ``partition, offset, timestamp, t`` (the JSON text) per document."""
    return _RECORDS_SQL.replace("{docs}", docs)


_RECORDS_SQL = r"""
WITH RECURSIVE docs AS (
  SELECT "partition", "offset", "timestamp", t FROM ({docs}) WHERE t IS NOT NULL AND json_valid(t)
), lists AS (
  SELECT "partition", "offset", "timestamp",
    CASE json_type(t)
      WHEN 'OBJECT' THEN [json(t)]
      WHEN 'ARRAY' THEN CASE
        WHEN list_bool_and(list_transform(json_extract(t, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL')))
        THEN json_extract(t, '$[*]') END
    END AS l
  FROM docs
), elems AS (
  SELECT "partition", "offset", "timestamp", unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM lists
), recs AS (
  SELECT "partition", "offset", "timestamp", pos,
    CASE WHEN json_type(e, '$.index') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(e, '$.index') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(e, '$.index') AS INTEGER) END AS "index",
    json_extract_string(e, '$.unique_id') AS unique_id,
    json_extract_string(e, '$.title') AS title,
    json_extract_string(e, '$.description') AS description,
    json_extract_string(e, '$.poster_name') AS poster_name,
    json_extract_string(e, '$.follower_count') AS follower_count,
    json_extract_string(e, '$.tag_list') AS tag_list,
    json_extract_string(e, '$.is_image_or_video') AS is_image_or_video,
    json_extract_string(e, '$.image_src') AS image_src,
    CASE WHEN json_type(e, '$.downloaded') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(e, '$.downloaded') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(e, '$.downloaded') AS INTEGER) END AS downloaded,
    json_extract_string(e, '$.save_location') AS save_location,
    json_extract_string(e, '$.category') AS category
  FROM elems
), kept AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(replace(replace(follower_count, 'k', '000'), 'M', '000000'),
                                   '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS clean_followers
  FROM recs
  WHERE (title IS NOT NULL AND title <> 'No Title Data Available')
     OR (description IS NOT NULL AND description <> 'No description available Story format')
), clean AS (
  SELECT "partition", "offset", "timestamp", pos, "index", unique_id, title, description,
         clean_followers AS follower_count,
         replace(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', 'No Tags Available') AS tag_list,
         is_image_or_video, image_src,
         replace(save_location, 'Local save in', '') AS save_location,
         category,
         coalesce(downloaded = 1, false) AS downloaded
  FROM kept
), snapshot AS (
  SELECT unnest(arg_max(struct_pack("index", unique_id, title, description, follower_count, tag_list,
                                    is_image_or_video, image_src, save_location, category, downloaded),
                        struct_pack("timestamp", "partition", "offset", pos)))
  FROM clean WHERE unique_id IS NOT NULL GROUP BY unique_id
)
"""

LOG_RECORDS_SQL = records_sql(
    """SELECT "partition", "offset", "timestamp", decode(value) AS t FROM pin_messages WHERE topic = 'Pins'"""
)

DECODED_LOG_RECORDS_SQL = LOG_RECORDS_SQL + """
SELECT "partition", "offset", "index", unique_id, title, description, poster_name, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location, category
FROM recs
"""

CLEAN_LOG_PINS_SQL = LOG_RECORDS_SQL + """
SELECT "index", unique_id, title, description, follower_count, tag_list, is_image_or_video, image_src,
       save_location, category, downloaded
FROM clean
"""

LATEST_PIN_SNAPSHOT_SQL = LOG_RECORDS_SQL + "SELECT * FROM snapshot"

PIN_REPOST_COUNTS_SQL = LOG_RECORDS_SQL + """
SELECT unique_id, count(*) AS records, count(DISTINCT ("partition", "offset")) AS messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM recs WHERE unique_id IS NOT NULL GROUP BY unique_id
"""

PERSONAL_DATA_AUDIT_SQL = LOG_RECORDS_SQL + """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT ("partition", "offset")) AS messages,
       count(*) AS records
FROM recs WHERE trim(poster_name) <> '' GROUP BY 1
"""

UNPARSED_FOLLOWER_VALUES_SQL = LOG_RECORDS_SQL + """
SELECT follower_count AS raw_follower_count, count(*) AS "rows"
FROM kept WHERE clean_followers IS NULL GROUP BY follower_count
"""

CLEAN_DROP_REPORT_SQL = LOG_RECORDS_SQL + """
SELECT r.category, count(*) AS decoded_rows,
       count(k.pos) AS kept_rows,
       count(k.pos) FILTER (WHERE k.clean_followers IS NULL) AS null_followers,
       count(k.pos) FILTER (WHERE contains(replace(k.tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e',
                                                  'No Tags Available'), 'No Tags Available')) AS no_tags
FROM recs r LEFT JOIN kept k USING ("partition", "offset", pos)
GROUP BY r.category
"""

_SHAPE_SQL = """
CASE WHEN value IS NULL THEN 'null'
     WHEN octet_length(value) = 0 THEN 'empty'
     WHEN NOT json_valid(decode(value)) THEN 'invalid'
     WHEN json_type(decode(value)) = 'OBJECT' THEN 'object'
     WHEN json_type(decode(value)) = 'ARRAY' THEN 'array'
     ELSE 'other' END
"""

PAYLOAD_SHAPE_COUNTS_SQL = f"""
SELECT "partition", {_SHAPE_SQL} AS shape, count(*) AS messages
FROM pin_messages WHERE topic = 'Pins' GROUP BY 1, 2
"""

PAYLOAD_QUARANTINE_SQL = f"""
SELECT "partition", "offset", decode(value) AS value_text
FROM pin_messages WHERE topic = 'Pins' AND {_SHAPE_SQL} IN ('null', 'empty', 'invalid')
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH docs AS (
  SELECT "partition", "offset", decode(value) AS t FROM pin_messages
  WHERE topic = 'Pins' AND value IS NOT NULL AND json_valid(decode(value))
), lists AS (
  SELECT "partition", "offset",
         CASE json_type(t) WHEN 'OBJECT' THEN [json(t)] WHEN 'ARRAY' THEN json_extract(t, '$[*]') END AS l
  FROM docs
), objs AS (
  SELECT "partition", "offset", unnest(l) AS o, generate_subscripts(l, 1) AS i FROM lists
), keys AS (
  SELECT "partition", "offset", i, unnest(list_distinct(json_keys(o))) AS key_name
  FROM objs WHERE json_type(o) = 'OBJECT'
)
SELECT key_name, count(*) AS objects, count(DISTINCT ("partition", "offset")) AS messages
FROM keys
WHERE key_name NOT IN ('index', 'unique_id', 'title', 'description', 'poster_name', 'follower_count', 'tag_list',
                       'is_image_or_video', 'image_src', 'downloaded', 'save_location', 'category')
GROUP BY key_name
"""

_CLEAN_COLUMNS_SQL = """ "index", unique_id, title, description, follower_count, tag_list, is_image_or_video,
       image_src, save_location, category, downloaded """

DEDUP_REPLAYED_MESSAGES_SQL = records_sql(
    """SELECT "partition", "offset", "timestamp", decode(value) AS t FROM (
         SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS copy
         FROM pin_messages WHERE topic = 'Pins' AND value IS NOT NULL) WHERE copy = 1"""
) + f"SELECT {_CLEAN_COLUMNS_SQL} FROM clean"

RESUME_STREAM_AFTER_STOP_SQL = records_sql(
    """SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS t
       FROM pin_messages m LEFT JOIN (
         SELECT "partition", max(committed_offset) AS start_offset FROM offset_commits
         WHERE group_id = 'pins-stream-sink' AND topic = 'Pins' GROUP BY "partition") c USING ("partition")
       WHERE m.topic = 'Pins' AND (c.start_offset IS NULL OR m."offset" >= c.start_offset)"""
) + f"SELECT {_CLEAN_COLUMNS_SQL} FROM clean"

PIN_ACTIVITY_SESSIONS_SQL = LOG_RECORDS_SQL + """
, marked AS (
  SELECT unique_id, "timestamp" AS ts,
         CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM recs WHERE unique_id IS NOT NULL
  WINDOW w AS (PARTITION BY unique_id ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY unique_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked
)
SELECT unique_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS records
FROM numbered GROUP BY unique_id, sid
"""

PIN_HISTORY_VERSIONS_SQL = LOG_RECORDS_SQL + """
, ordered AS (
  SELECT unique_id, "timestamp", "partition", "offset", pos,
         struct_pack("index", unique_id, title, description, follower_count, tag_list, is_image_or_video,
                     image_src, save_location, category, downloaded) AS content
  FROM clean WHERE unique_id IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN lag(content) OVER w IS NOT DISTINCT FROM content THEN 0 ELSE 1 END AS starts
  FROM ordered WINDOW w AS (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset", pos)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset", pos
                              ROWS UNBOUNDED PRECEDING) AS vid
  FROM marked
), versions AS (
  SELECT unique_id, vid, arg_min(content, struct_pack("timestamp", "partition", "offset", pos)) AS content,
         min("timestamp") AS valid_from, count(*) AS records
  FROM numbered GROUP BY unique_id, vid
)
SELECT unnest(content), valid_from,
       lead(valid_from) OVER (PARTITION BY unique_id ORDER BY vid) AS valid_to, records
FROM versions
"""
