"""Column functions: each takes and returns a ``Column``."""

from eventflow.functions.cleaning import (
    expand_magnitude,
    flag_to_bool,
    follower_count_value,
    is_informative,
    lenient_int,
    remove_marker,
    repair_split_text,
)
from eventflow.functions.json import (
    ASCII_JSON,
    STRICT_JSON,
    ascii_json,
    decode_records,
    is_json_value,
    json_shape,
    mark_strings,
    payload_text,
    single_line_json,
)
from eventflow.functions.tags import normalized_tags
from eventflow.functions.time import epoch_bucket, utc_day, utc_hour

__all__ = [
    "ASCII_JSON",
    "STRICT_JSON",
    "ascii_json",
    "decode_records",
    "epoch_bucket",
    "expand_magnitude",
    "flag_to_bool",
    "follower_count_value",
    "is_informative",
    "is_json_value",
    "json_shape",
    "lenient_int",
    "mark_strings",
    "normalized_tags",
    "payload_text",
    "remove_marker",
    "repair_split_text",
    "single_line_json",
    "utc_day",
    "utc_hour",
]
