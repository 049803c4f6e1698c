"""The shared cleaning step, for batch and streaming frames alike.

It expands abbreviated follower counts and converts them to INT leniently,
removes the local-save marker from save locations, repairs the split no-tags
placeholder, drops records whose title and description are both missing or
placeholders, turns the downloaded flag into a non-null boolean (moved last)
and drops the personal ``poster_name`` field.  Everything is one filter and
one projection: no shuffle and no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.cleaning import (
    flag_to_bool,
    follower_count_value,
    is_informative,
    remove_marker,
    repair_split_text,
)
from eventflow.schemas import CLEAN_FIELDS

PERSONAL_FIELDS = ("poster_name",)


def drop_placeholders(df: DataFrame) -> DataFrame:
    """Keep rows whose title or description carries real text."""
    return df.filter(is_informative("title", "description"))


def replace_flag_column(df: DataFrame, col: str = "downloaded") -> DataFrame:
    """Swap the integer flag for its boolean (true exactly when 1, never
    NULL); the column moves to the end."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, flag_to_bool(col).alias(col))


def drop_personal(df: DataFrame, cols: tuple[str, ...] = PERSONAL_FIELDS) -> DataFrame:
    """Drop personal-data columns; absent columns are ignored."""
    return df.drop(*cols)


def cleaned_columns(df: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> list:
    """Projection of the cleaning rules over a raw record frame.

    ``carry`` names extra columns kept in front of the clean columns (such as
    message partition and offset)."""
    flag_type = df.schema["downloaded"].dataType
    if isinstance(flag_type, T.BooleanType):
        raise ValueError("downloaded is already boolean: cleaning expects raw records")
    rules = {
        "follower_count": follower_count_value("follower_count"),
        "save_location": remove_marker("save_location"),
        "tag_list": repair_split_text("tag_list"),
        "downloaded": flag_to_bool("downloaded"),
    }
    out = [F.col(c) for c in carry]
    for name in CLEAN_FIELDS:
        out.append(rules[name].alias(name) if name in rules else F.col(name))
    return out


def clean_pins(df: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Apply the shared cleaning rules to raw wire-schema records.

    Output columns are ``carry`` then the eleven clean columns.  Repeated
    records stay; nothing is deduplicated."""
    return drop_placeholders(df).select(*cleaned_columns(df, carry))
