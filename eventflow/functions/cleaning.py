"""Column rules of the shared cleaning step (Column in, Column out).

All rules are built-in expressions, so they stay inside whole-stage codegen
and behave the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.schemas import (
    DESCRIPTION_PLACEHOLDER,
    NO_TAGS_SPLIT,
    NO_TAGS_TEXT,
    SAVE_LOCATION_MARKER,
    TITLE_PLACEHOLDER,
)

# Leading sign and digits, an optional fraction, surrounding white space.
_LENIENT_INT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_magnitude(c: Column | str) -> Column:
    """Rewrite abbreviated counts as text: every 'k' becomes '000', then every
    'M' becomes '000000' (case-sensitive, every occurrence)."""
    once = F.replace(_col(c), F.lit("k"), F.lit("000"))
    return F.replace(once, F.lit("M"), F.lit("000000"))


def lenient_int(c: Column | str) -> Column:
    """Lenient text-to-INT conversion.

    White space is trimmed; a sign, digits and an optional fraction give the
    integer part, truncated toward zero ('1.5000' gives 1); anything else, and
    anything outside the INT range, gives NULL instead of an error.
    """
    whole = F.regexp_extract(_col(c), _LENIENT_INT, 1)
    return F.when(whole != "", whole).try_cast("int")


def follower_count_value(c: Column | str) -> Column:
    """Cleaned follower count: magnitude expansion, then the lenient cast."""
    return lenient_int(expand_magnitude(c))


def remove_marker(c: Column | str, marker: str = SAVE_LOCATION_MARKER) -> Column:
    """Delete every occurrence of ``marker``; surrounding spaces stay."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def repair_split_text(
    c: Column | str, split_text: str = NO_TAGS_SPLIT, text: str = NO_TAGS_TEXT
) -> Column:
    """Restore a placeholder that a producer spelled one character per comma."""
    return F.replace(_col(c), F.lit(split_text), F.lit(text))


def flag_to_bool(c: Column | str) -> Column:
    """Integer flag to a non-null boolean: true exactly when the flag is 1."""
    return _col(c).eqNullSafe(F.lit(1))


def is_informative(
    title: Column | str = "title",
    description: Column | str = "description",
    title_placeholder: str = TITLE_PLACEHOLDER,
    description_placeholder: str = DESCRIPTION_PLACEHOLDER,
) -> Column:
    """True when a record carries real text: its title is non-null and not the
    placeholder, or its description is non-null and not the placeholder.

    Rows where both are placeholders or NULL, in any mix, are uninformative.
    The result is never NULL.
    """
    t, d = _col(title), _col(description)
    real_title = t.isNotNull() & (t != F.lit(title_placeholder))
    real_description = d.isNotNull() & (d != F.lit(description_placeholder))
    return real_title | real_description
