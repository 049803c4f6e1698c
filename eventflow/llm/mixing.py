"""Mix sources to target weights with exact word budgets.

Each document gets a hash-random key that fixes its place within its source.
The key space of a source is cut into ranges; word counts are summed per range
first, then running sums over the ranges and within each range give every
document the number of words before it.  A source with a third of all rows is
so spread over many ranges.  A source gives exactly its budget: whole epochs
first, then documents in key order until the budget is used up, the last one
in part.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventflow.llm.common import documents, keep_table, word_count

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word targets per source from ``sizes`` (source, source_size).

    Sources in code-point order (null last) take the ``weights`` in turn and
    share the total size.  No target exceeds ``max_epochs`` times its source;
    what is above goes to the others by weight.  That level is found in one
    pass: with sources ordered by the level at which each reaches its limit,
    the first that stays below its limit sets the level for all after it.
    The table has one row per source."""
    ranked = sizes.withColumn("_rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("_weight", F.element_at(cycle, ((F.col("_rank") - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    ranked = ranked.withColumn("_limit", limit).withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    by_level = W.orderBy("_full_at", "_rank")
    level = (F.col("_total") - F.col("_below")) / F.col("_rest")
    levels = (
        ranked.withColumn("_total", F.sum("source_size").over(W.partitionBy()))
        .withColumn("_below", F.sum("_limit").over(by_level) - F.col("_limit"))
        .withColumn("_rest", F.sum("_weight").over(W.partitionBy()) - F.sum("_weight").over(by_level) + F.col("_weight"))
        .withColumn("_level", F.when(level <= F.col("_full_at"), level))
        .withColumn("_level", F.first("_level", ignorenulls=True).over(by_level.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
    )
    return levels.select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target"))


def mix_sources(
    docs: DataFrame, job: str = "mix_sources", weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source, any others) with ``size``
    (words of its text), ``source_size``, ``target`` and ``taken`` (words the
    mix takes of it, repeats counted).

    A null text has no words and a null source is a source of its own.  Rows
    with equal keys are ordered by id, size and text, so reruns agree; fully
    equal rows are interchangeable.  No documents give no rows.  Columns of
    ``docs`` named like an added one are replaced."""
    ranges = max(1, math.isqrt(docs.count()))
    key = F.xxhash64(F.lit(17), F.col("doc_id"), F.xxhash64("text"))
    place = F.least(F.floor((F.col("_key") / F.lit(2.0**64) + 0.5) * ranges), F.lit(ranges - 1))
    keyed = docs.withColumn("size", word_count()).withColumn("_key", key).withColumn("_range", place)
    sums = keep_table(keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words")), job, "ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_epochs)
    before = F.sum("_words").over(W.partitionBy("source").orderBy("_range")) - F.col("_words")
    starts = (
        sums.withColumn("_start", before)
        .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
        .select(F.col("source").alias("_source"), F.col("_range").alias("_at"), "_start", "source_size", "target")
    )
    placed = keyed.drop("source_size", "target", "taken").join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at"))
    )
    within = W.partitionBy("_source", "_at").orderBy("_key", "doc_id", "size")
    ahead = F.col("_start") + F.sum("size").over(within.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_ahead")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (
        placed.withColumn("_ahead", ahead)
        .withColumn("epochs", epochs.cast("int"))
        .withColumn("taken", (F.col("epochs") * F.col("size") + partial).cast("long"))
        .drop("_source", "_at", "_start", "_key", "_range", "_ahead")
    )


def mixed_texts(docs: DataFrame, job: str = "mixed_texts") -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document taken several
    times gives as many rows, and the last document of a source's budget gives
    only its first words.  A document without words is kept once."""
    names = docs.columns
    mixed = mix_sources(docs, job)
    part = F.col("taken") - F.col("epochs") * F.col("size")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("epochs") + (part > 0).cast("int"))
    rows = mixed.withColumn("_copies", copies).filter("_copies > 0")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    cut = (F.col("_copy") > F.col("epochs")) & (part > 0) & (part < F.col("size"))
    # Words with the white space before them, so their join is a prefix.
    pieces = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    head = F.array_join(F.slice(pieces, F.lit(1), part.cast("int")), "")
    rows = rows.withColumn("text", F.when(cut, head).otherwise(F.col("text")))
    if "n_chars" in names:
        rows = rows.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return rows.select(*names)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document of the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
