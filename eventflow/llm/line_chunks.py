"""Remove passages of several lines that repeat anywhere in the corpus.

A passage of several lines repeats exactly if each two lines that follow each
other in it do.  So every such pair of lines is looked up in the whole corpus,
and a pair that an earlier place holds is removed there and then: together the
pairs cover the repeated passages in full, from two lines on, wherever they
begin and end.

Lines without a word don't count as lines of a passage, but those between two
others belong to it.  A single line that repeats between different ones is left
alone.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import documents, keep_table, map_batches, text_blocks


def line_pairs(docs: DataFrame) -> DataFrame:
    """Every two lines with words that follow each other in a text: ``pair``
    and ``more`` (halves of a 128-bit digest of their text), the numbers of the
    ``line`` and the ``last`` line, the first character ``start`` and the one
    after the last ``end``; with the ``_id`` and ``_text`` (hash) of the
    document."""

    def run(batch: pa.RecordBatch):
        for row, block in text_blocks(batch.column(2), fold=False):
            data, bounds = block.data, block.bounds
            starts = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
            starts = starts[starts < len(data)]
            ends = np.append(starts[1:], len(data))[: len(starts)]
            text = np.searchsorted(bounds, starts, "right") - 1
            # A last line counts alike with or without a line break after it.
            bare = ends - (data[ends - 1] == 10)
            full = np.flatnonzero(np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts))
            first, last = full[:-1], full[1:]
            same = text[first] == text[last]
            first, last = first[same], last[same]
            if not len(first):
                continue
            a, b, of, view = starts[first], ends[last], text[first], memoryview(data.tobytes())
            digests = [blake2b(view[i:j], digest_size=16).digest() for i, j in zip(a.tolist(), bare[last].tolist())]
            pair, more = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            base, top = characters[bounds[of]], np.searchsorted(text, of)
            yield {
                "_id": batch.column(0).take(pa.array(row + of)),
                "_text": batch.column(1).take(pa.array(row + of)),
                "pair": np.ascontiguousarray(pair),
                "more": np.ascontiguousarray(more),
                "line": first - top,
                "last": last - top,
                "start": characters[a] - base,
                "end": characters[b] - base,
            }

    rows = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), "text")
    return map_batches(rows, run, "_id long, _text long, pair long, more long, line long, last long, start long, end long")


def remove_repeated_lines(docs: DataFrame, job: str = "line_chunks") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_lines``
    and ``removed_chars``.

    The first occurrence of two lines is the one with the smallest id (null
    last), then the earliest in the text; so the first occurrence of every line
    stays.  Rows with equal id and text lose the same lines.  Null and empty
    texts stay as they are."""
    pairs = keep_table(line_pairs(docs), job, "pairs")
    names = {"n": F.col("_id").isNull(), "i": F.col("_id"), "t": F.col("_text"), "l": F.col("line"), "e": F.col("last")}
    place = F.struct(*[value.alias(name) for name, value in names.items()])
    repeated = pairs.groupBy("pair", "more").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    # As a table, so that a pair with very many places is joined in parts.
    repeated = keep_table(repeated.filter("_first <> _last").drop("_last"), job, "repeated")
    # In a run of equal lines, a pair may overlap its own first occurrence.
    overlaps = F.col("_id").eqNullSafe(F.col("_first.i")) & (F.col("_text") == F.col("_first.t")) & (F.col("line") <= F.col("_first.e"))
    copies = pairs.join(repeated, ["pair", "more"]).filter((place != F.col("_first")) & ~overlaps)
    cuts = copies.groupBy("_id", "_text").agg(F.sort_array(F.collect_set(F.struct("line", "last", "start", "end"))).alias("_cuts"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    before = lambda i, name, none: F.coalesce(F.get("_cuts", i - 1)[name], F.lit(none).cast("long"))
    # What stays before each cut (nothing where cuts overlap) and after the last.
    stays = F.transform("_cuts", lambda cut, i: F.struct(before(i, "end", 0).alias("from"), cut["start"].alias("to")))
    stays = F.concat(stays, F.array(F.struct(F.element_at("_cuts", -1)["end"].alias("from"), F.length("text").cast("long").alias("to"))))
    stays = F.filter(stays, lambda s: s["from"] < s["to"])
    rest = F.concat_ws("", F.transform(stays, lambda s: F.col("text").substr((s["from"] + 1).cast("int"), (s["to"] - s["from"]).cast("int"))))
    # A text without a line break at its end gets none by losing its last lines.
    dangling = F.col("_cuts").isNotNull() & F.col("_rest").endswith("\n") & ~F.col("text").endswith("\n")
    lines = F.transform("_cuts", lambda cut, i: cut["last"] - F.greatest(cut["line"] - 1, before(i, "last", -1)))
    total = F.aggregate(lines, F.lit(0).cast("long"), lambda done, n: done + n)
    return (
        docs.drop("removed_lines", "removed_chars")
        .join(cuts, same, "left")
        .withColumn("_rest", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(rest))
        .withColumn("_rest", F.when(dangling, F.col("_rest").substr(F.lit(1), F.length("_rest") - 1)).otherwise(F.col("_rest")))
        .withColumn("removed_lines", F.coalesce(total, F.lit(0).cast("long")))
        .withColumn("removed_chars", F.coalesce(F.length("text") - F.length("_rest"), F.lit(0)).cast("long"))
        .withColumn("text", F.col("_rest"))
        .drop("_id", "_text", "_cuts", "_rest")
    )


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier
    one holds."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
