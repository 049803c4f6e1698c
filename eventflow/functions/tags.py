"""Tag normalisation for tag analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.schemas import NO_TAGS_TEXT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_tags(tag_list: Column | str) -> Column:
    """Distinct tags of a comma-joined list: split on commas, trim white
    space, lower-case, and drop empty tags and the no-tags placeholder.
    A NULL list gives an empty array."""
    parts = F.split(F.coalesce(_col(tag_list), F.lit("")), ",")
    cleaned = F.transform(parts, lambda t: F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")))
    kept = F.filter(cleaned, lambda t: (t != "") & (t != F.lit(NO_TAGS_TEXT.lower())))
    return F.array_distinct(kept)
