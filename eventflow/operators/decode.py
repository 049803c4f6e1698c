"""Decoding of log messages and landed objects into typed pin records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.json import decode_records, is_json_value, payload_text, single_line_json
from eventflow.schemas import WIRE_FIELDS, WIRE_SCHEMA


def explode_records(
    df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = (), pos_col: str | None = None
) -> DataFrame:
    """One row per record held by ``text_col``, typed by the wire schema.

    ``keep`` columns of the source row are carried along; ``pos_col`` names
    an optional column with the record's position inside its payload.  Rows
    whose payload gives no record disappear (a generator, not a join, so the
    plan stays a single narrow stage).

    The outer generator is deliberate: for an inner one the optimizer infers
    a "non-empty array" filter and pushes it below the projection, which
    would decode every payload twice.  Payloads without records give one row
    with a NULL position, and those rows are dropped instead; a null element
    of an array keeps its position and becomes an all-NULL record.
    """
    pos = pos_col or "_pos"
    recs = df.select(*keep, decode_records(F.col(text_col), WIRE_SCHEMA).alias("_recs"))
    exploded = recs.select(*keep, F.posexplode_outer("_recs").alias(pos, "_rec")).filter(F.col(pos).isNotNull())
    lead = [*keep, pos_col] if pos_col else list(keep)
    return exploded.select(*lead, *[F.col("_rec")[f].alias(f) for f in WIRE_FIELDS])


def decode_messages(
    messages: DataFrame,
    keep: list[str] | tuple[str, ...] = ("partition", "offset"),
    pos_col: str | None = None,
) -> DataFrame:
    """Decode the payload of each message (the ``value`` bytes as UTF-8) into
    wire-schema records, carrying the ``keep`` envelope columns."""
    text = messages.withColumn("_text", payload_text("value"))
    return explode_records(text, "_text", keep=keep, pos_col=pos_col)


def decode_landed(
    objects: DataFrame, keep: list[str] | tuple[str, ...] = (), pos_col: str | None = None
) -> DataFrame:
    """Decode landed objects: each object's whole content (``data``) is one
    JSON document, decoded exactly as a message payload is."""
    return explode_records(objects, "data", keep=keep, pos_col=pos_col)


def json_objects(landed: DataFrame) -> DataFrame:
    """Landed objects whose name marks them as JSON ('.json' suffix)."""
    return landed.filter(F.col("object_name").endswith(".json"))


def normalize_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages by payload: ``parsed`` has each payload that is
    exactly one JSON value rewritten on one line (``partition, offset,
    record``), keeping unknown keys and the value itself; ``rejected`` has
    the others with their original text (``partition, offset,
    value_text``)."""
    text = payload_text("value")
    valid = is_json_value(text)
    parsed = messages.filter(valid).select("partition", "offset", single_line_json(text).alias("record"))
    rejected = messages.filter(~valid).select("partition", "offset", text.alias("value_text"))
    return parsed, rejected


LANDED_KIND = "landed"
QUARANTINE_KIND = "quarantine"


def landing_lines(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON line per message, tagged with its ``kind``: a payload that is
    exactly one JSON value becomes that value on one line (``landed``); any
    other payload becomes its partition, offset and original text
    (``quarantine``).  Written partitioned by kind, one pass lands and
    quarantines a batch."""
    text = payload_text("value")
    valid = is_json_value(text)
    quarantined = F.to_json(F.struct("partition", "offset", text.alias("value_text")), {"ignoreNullFields": "false"})
    return messages.select(
        *keep,
        F.when(valid, F.lit(LANDED_KIND)).otherwise(F.lit(QUARANTINE_KIND)).alias("kind"),
        F.when(valid, single_line_json(text)).otherwise(quarantined).alias("value"),
    )
