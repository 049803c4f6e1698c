"""JSON helpers over payload text, built from Spark's JSON expressions.

Spark's JSON readers stop after the first complete value and ignore what
follows.  A payload is accepted as JSON only when it is exactly one value, so
validity combines two cheap token-skipping parses of wrapped text: inside an
array wrapper the text must be exactly one element, and inside an object
wrapper the text must not break the object.  Text that closes one wrapper
early cannot also close the other, so together they reject trailing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.schemas import WIRE_SCHEMA

# Standard JSON only: no single quotes, NaN, comments or leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Options that make to_json write ASCII only, keeping null fields.
ASCII_JSON = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}

_CORRUPT_ONLY = T.StructType([T.StructField("_corrupt_record", T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Message bytes read as UTF-8 text."""
    return _col(value).cast("string")


def is_json_value(text: Column | str) -> Column:
    """True when the text is valid UTF-8 holding exactly one standard JSON
    value (object, array, string, number, boolean or null), white space
    around it allowed.  NULL and empty text are not JSON."""
    t = _col(text)
    one_element = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    wrapped = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), _CORRUPT_ONLY, STRICT_JSON)
    return F.coalesce(
        F.is_valid_utf8(t) & one_element & wrapped["_corrupt_record"].isNull(),
        F.lit(False),
    )


def json_shape(text: Column | str) -> Column:
    """Shape of a payload: 'null' (no text), 'empty' (zero length),
    'invalid' (not exactly one JSON value), 'object', 'array', or 'other'
    (a scalar or the literal null)."""
    t = _col(text)
    first = F.regexp_extract(t, r"^\s*(.)", 1)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(~is_json_value(t), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .otherwise(F.lit("other"))
    )


def decode_records(text: Column | str, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """Typed records of a payload as ARRAY<STRUCT>.

    An object counts as a one-element array; an array whose elements are all
    objects or null gives one element each (null elements stay null); any
    other payload gives NULL.  Keys match exactly; absent keys are NULL;
    integer fields take JSON integers in range, else NULL; string fields take
    a string's text, or the JSON text of another value.
    """
    t = _col(text)
    return F.when(is_json_value(t), F.from_json(t, T.ArrayType(schema), STRICT_JSON))


def mark_strings(text: Column | str) -> Column:
    """A valid JSON text in which every string, keys included, starts with an
    additional 's'.

    Read as text, a string value can then be told from any other value.
    Escaped backslashes and quotes are first written as \\u escapes, so every
    quote left begins or ends a string."""
    t = F.replace(_col(text), F.lit("\\\\"), F.lit("\\u005c"))
    t = F.replace(t, F.lit('\\"'), F.lit("\\u0022"))
    return F.regexp_replace(t, '"([^"]*)"', '"s$1"')


def single_line_json(text: Column | str) -> Column:
    """A valid JSON text rewritten on one line.

    Raw line breaks cannot occur inside JSON strings, so in valid JSON they are
    white space between tokens; replacing them keeps the value exactly (key
    order, number spelling and repeated keys included)."""
    return F.trim(F.regexp_replace(_col(text), r"[\r\n]+", " "))


def _unicode_escape(code: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(code)), 4, "0"))


def _ascii_char(c: Column) -> Column:
    code = F.ascii(c)
    astral = code - F.lit(0x10000)
    return (
        F.when(code < 128, c)
        .when(code < 0x10000, _unicode_escape(code))
        .otherwise(
            F.concat(
                _unicode_escape(F.floor(astral / 1024) + F.lit(0xD800)),
                _unicode_escape(astral % 1024 + F.lit(0xDC00)),
            )
        )
    )


def ascii_json(text: Column | str) -> Column:
    """A valid JSON text with every non-ASCII character written as a \\u
    escape (UTF-16 surrogate pairs beyond the basic plane).

    In valid JSON such characters occur only inside strings, where the escape
    stands for the same character, so the value is unchanged.  Text that is
    already ASCII is passed through without splitting."""
    t = _col(text)
    escaped = F.array_join(F.transform(F.split(t, ""), _ascii_char), "")
    return F.when(t.rlike(r"[^\x00-\x7F]"), escaped).otherwise(t)
