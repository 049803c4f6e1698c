"""Schemas and fixed values of the pin event model.

A pin event (an image or video post) travels through several containers:
the request body accepted by the ingest job, a message on the ``Pins`` log,
a JSON object in the landing bucket and a row of the serving table.  The
column layouts of each container are defined here once.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "Pins"

# Consumer groups whose progress is kept in the offset-commit table.
DRAIN_GROUP = "pins-batch-drain"
STREAM_GROUP = "pins-stream-sink"

# The eleven fields an ingested event must carry, in contract order.
CONTRACT_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)
CONTRACT_INT_FIELDS = ("index", "downloaded")

# Message ("wire") schema of one decoded record; poster_name is personal data
# that some producers add and cleaning drops.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("index", T.IntegerType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.IntegerType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
WIRE_FIELDS = tuple(f.name for f in WIRE_SCHEMA.fields)

# Columns of a clean pin row, in output order (downloaded moves last).
CLEAN_FIELDS = (
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
    "downloaded",
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("index", T.IntegerType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.IntegerType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("downloaded", T.BooleanType(), nullable=False),
    ]
)

# Envelope of a message on the log, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A received request body.
POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# An object of the landing bucket.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)

# One commit of consumer progress.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Dirty values the cleaning rules recognise (exact, case-sensitive text).
SAVE_LOCATION_MARKER = "Local save in"
NO_TAGS_TEXT = "No Tags Available"
NO_TAGS_SPLIT = "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e"
TITLE_PLACEHOLDER = "No Title Data Available"
DESCRIPTION_PLACEHOLDER = "No description available Story format"
