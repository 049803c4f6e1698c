"""Find credentials in texts, weak candidates only beside the parts they need.

Three patterns stand on their own: values assigned to a name such as
``password`` or ``api_key``, access key ids, and long hexadecimal runs.  Other
parts say little alone: an account name, a web or database address, a long run
of mixed letters and digits.  A leaked credential has several of these parts
close together, so a weak part is reported only with its complement nearby:

- ``opaque`` (a mixed run, or a value assigned to ``pwd`` and the like) beside
  an access identifier;
- ``login`` (an account name) beside a secret;
- ``endpoint`` (an address) beside both.

Nearby means within :data:`REACH` characters in the same scope, a stretch of
text between blank lines.  Parts are joined to the nearest ones before and
after them in one ordered pass per scope, so no pairs are formed.

A null text counts as an empty one, which holds nothing.  Repeated rows and
null ids give one row each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventflow.llm.common import documents

REACH = 400

_IS = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = rf"(?i)(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"

BLANK_LINE = r"\n[\x20\t\r]*\n"
LOGIN = rf"(?i:(?<![a-z])(?:user(?:_?name)?|login|account(?:_?name)?|client_?id|access_?key_?id){_IS}[a-z0-9@._+-]{{2,}})"
ENDPOINT = (
    r"(?i:(?<![a-z])(?:https?|ftp|s3|mysql|postgres(?:ql)?|mongodb(?:\+srv)?|redis|amqps?)://[^\x20\x09-\x0D\"'<>]+"
    rf"|(?<![a-z])(?:host(?:name)?|server|endpoint){_IS}[a-z0-9][a-z0-9._:/-]+)"
)
WEAKLY_ASSIGNED = rf"(?i:(?<![a-z])(?:pwd|pass|auth|credentials?|private_?key){_IS}[a-z0-9+/_.=-]{{6,}})"
MIXED_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "login", "opaque", "endpoint")
BASE_KINDS = KINDS[:3]
_ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "login": "identifier", "endpoint": "endpoint"}


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _placed(text: Column, pattern: str, matches: Column, number: int, kind: Callable[[Column], Column]) -> Column:
    """The matches of ``pattern`` with their kind, length and the text before
    them since the last one, from which their places follow."""
    found = F.zip_with(
        matches,
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        lambda m, gap: F.struct(kind(m).alias("kind"), F.length(gap).alias("gap"), F.length(m).alias("length")),
    )
    numbered = F.transform(found, lambda m, i: F.struct(F.lit(number).alias("pattern"), i.alias("place"), m.alias("match")))
    return F.when(F.size(matches) > 0, numbered).otherwise(F.array().cast(_PARTS))


_PARTS = "array<struct<pattern:int,place:int,match:struct<kind:string,gap:int,length:int>>>"


def _weak_kind(match: Column) -> Column:
    mixed = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    return (
        F.when(match.startswith("\n"), F.lit("blank"))
        .when(match.rlike(f"^(?:{ENDPOINT})"), F.lit("endpoint"))
        .when(match.rlike(f"^(?:{LOGIN})"), F.lit("login"))
        .when(match.rlike(f"^(?:{WEAKLY_ASSIGNED})") | mixed, F.lit("opaque"))
    )


def credential_parts(docs: DataFrame) -> DataFrame:
    """All parts found in each distinct text of an id: ``doc_id``, ``_text``
    (its hash), ``_copies`` (equal rows), ``kind``, ``start`` and ``end``.

    ``kind`` is null in the one row of a text without any part.  Texts stay
    where they are read; only the lengths of matches are shuffled."""
    text = F.coalesce("text", F.lit(""))
    weak = "|".join([BLANK_LINE, ENDPOINT, LOGIN, WEAKLY_ASSIGNED, MIXED_RUN])
    patterns = {"_assigned": ASSIGNED, "_access": ACCESS, "_hex": HEXADECIMAL}
    rows = docs.select("doc_id", text.alias("_t"))
    found = rows.select("*", *[_matches(F.col("_t"), p).alias(name) for name, p in patterns.items()])
    # Without an access identifier no weak part can be reported.
    named = (F.size("_access") > 0) | F.col("_t").rlike(LOGIN)
    found = found.withColumn("_weak", F.when(named, _matches(F.col("_t"), weak)).otherwise(F.array().cast("array<string>")))
    kinds = {
        "_assigned": lambda m: F.when(F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6, F.lit("assign")),
        "_access": lambda m: F.lit("access"),
        "_hex": lambda m: F.lit("hex"),
        "_weak": _weak_kind,
    }
    placed = [
        _placed(F.col("_t"), patterns.get(name, weak), F.col(name), i, kind) for i, (name, kind) in enumerate(kinds.items())
    ]
    texts = found.select("doc_id", F.xxhash64("_t").alias("_text"), F.flatten(F.array(*placed)).alias("_parts"))
    texts = texts.groupBy("doc_id", "_text").agg(F.first("_parts").alias("_parts"), F.count("*").alias("_copies"))
    parts = texts.select("doc_id", "_text", "_copies", F.explode_outer("_parts").alias("_p"))
    match = F.col("_p.match")
    so_far = W.partitionBy("doc_id", "_text", "_p.pattern").orderBy("_p.place")
    parts = parts.withColumn("end", F.sum(match["gap"] + match["length"]).over(so_far))
    return parts.select("doc_id", "_text", "_copies", match["kind"].alias("kind"), (F.col("end") - match["length"]).alias("start"), "end")


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """doc_id and ``spans`` of every document: its credentials by place, each
    with ``start``, ``end`` (in characters, exclusive), ``kind`` and the
    nearest ``identifier`` and ``endpoint`` in reach (null if none).

    The three strong kinds are always reported and may overlap.  A weak part
    that overlaps a strong one is left out."""
    parts = credential_parts(docs)
    text = ("doc_id", "_text")
    ordered = W.partitionBy(*text).orderBy("start", "end", "kind")
    parts = parts.withColumn("_scope", F.sum(F.when(F.col("kind") == "blank", 1).otherwise(0)).over(ordered))
    role = F.element_at(F.create_map(*[F.lit(x) for pair in _ROLES.items() for x in pair]), F.col("kind"))
    parts = parts.withColumn("_role", F.when(F.col("kind").isin(*_ROLES), role))
    strong = F.col("kind").isin(*BASE_KINDS)
    scope = W.partitionBy(*text, "_scope")
    before = scope.orderBy("start", "end", "kind").rowsBetween(W.unboundedPreceding, -1)
    after = scope.orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(W.unboundedPreceding, -1)
    place = F.struct("start", "end")

    near: dict[str, Column] = {}
    for name in ("secret", "identifier", "endpoint"):
        mine = F.when(F.col("_role") == name, place)
        parts = parts.withColumn(f"_{name}_before", F.last(mine, ignorenulls=True).over(before))
        parts = parts.withColumn(f"_{name}_after", F.last(mine, ignorenulls=True).over(after))
        ahead = F.greatest(F.lit(0), F.col("start") - F.col(f"_{name}_before.end"))
        behind = F.greatest(F.lit(0), F.col(f"_{name}_after.start") - F.col("end"))
        ahead, behind = F.when(F.col(f"_{name}_before").isNotNull(), ahead), F.when(F.col(f"_{name}_after").isNotNull(), behind)
        nearest = F.when(behind.isNull() | (ahead <= behind), F.col(f"_{name}_before")).otherwise(F.col(f"_{name}_after"))
        near[name] = F.when(F.least(ahead, behind) <= reach, nearest)
    covered = F.coalesce(F.max(F.when(strong, F.col("end"))).over(before) > F.col("start"), F.lit(False)) | F.coalesce(
        F.min(F.when(strong, F.col("start"))).over(after) < F.col("end"), F.lit(False)
    )
    parts = parts.withColumn("_covered", covered)
    complete = (
        F.when(strong, F.lit(True))
        .when(F.col("_covered"), F.lit(False))
        .when(F.col("kind") == "opaque", near["identifier"].isNotNull())
        .when(F.col("kind") == "login", near["secret"].isNotNull())
        .when(F.col("kind") == "endpoint", near["secret"].isNotNull() & near["identifier"].isNotNull())
        .otherwise(F.lit(False))
    )
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(
        "start", order.alias("_order"), "end", "kind", near["identifier"].alias("identifier"), near["endpoint"].alias("endpoint")
    )
    found = parts.groupBy(*text).agg(
        F.first("_copies").alias("_copies"), F.sort_array(F.collect_list(F.when(complete, span))).alias("_spans")
    )
    spans = F.transform("_spans", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "identifier", "endpoint")]))
    return found.select("doc_id", spans.alias("spans"), F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: how many of each strong kind, a digest
    of their places, and all spans with the weak ones."""
    found = find_credentials(documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
