"""Document fingerprints that add up over paragraphs.

A paragraph is hashed to a wide vector of 32-bit lanes and a document's
fingerprint is the sum of its paragraphs' vectors, modulo 2^32 in every lane.
So the order of paragraphs doesn't matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.  The first lanes are random bits
of the whole paragraph: they decide equality.  The others add up signed counts
of its distinct words and word pairs, and of character runs in long words, and
the angle between two such sums estimates how much of their text two documents
share, in languages without blanks too.

White space within a paragraph and letter case count.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventflow.llm.common import TextBlock, documents, keep_table, map_batches, mix64, shingle_hashes, text_blocks
from eventflow.session import ship_package

EQUALITY_LANES = 16
LIKENESS_LANES = 496

# Words longer than this many bytes also count by their runs of this length.
RUN_BYTES = 12
# A word pair says more about a text than a word, which many texts have.
WORD_WEIGHT, PAIR_WEIGHT = 1.0, 2.0


def paragraph_sums(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, as a row of 32-bit lanes."""
    out = np.zeros((len(texts), EQUALITY_LANES + LIKENESS_LANES), np.uint32)
    salts = mix64(np.arange(1, EQUALITY_LANES // 2 + 1, dtype=np.uint64))
    for row, block in text_blocks(texts, fold=False):
        bounds = block.bounds
        starts = np.union1d(np.flatnonzero(block.data == 10) + 1, bounds[:-1])
        starts = starts[starts < len(block.data)]
        ends = np.append(starts[1:], len(block.data))[: len(starts)]
        ends = ends - (block.data[ends - 1] == 10)
        paragraphs = block.hash_ranges(starts, ends)
        lanes = mix64(paragraphs[:, None] ^ salts).view(np.uint32)
        at = np.searchsorted(starts, bounds)
        paragraph, parts, weights = _parts(block, starts)
        lane = (parts % np.uint64(LIKENESS_LANES)).astype(np.int64)
        sign = 1.0 - 2.0 * (parts >> np.uint64(63))
        text = np.searchsorted(at, paragraph, "right") - 1
        counts = np.bincount(text * LIKENESS_LANES + lane, sign * weights, len(block) * LIKENESS_LANES)
        out[row : row + len(block), EQUALITY_LANES:] = counts.reshape(-1, LIKENESS_LANES).astype(np.int64).astype(np.uint32)
        for i in range(len(block)):
            out[row + i, :EQUALITY_LANES] = lanes[at[i] : at[i + 1]].sum(axis=0, dtype=np.uint32)
    return out


def _parts(block: TextBlock, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What two texts can share: the number of the paragraph (they start at
    ``starts``), hash and weight of each distinct part of a paragraph."""
    words = block.word_hashes()
    of_word = np.searchsorted(starts, block.starts, "right") - 1
    pairs = shingle_hashes(words, 2)
    within = of_word[1:] == of_word[:-1]
    long = np.flatnonzero(block.ends - block.starts > RUN_BYTES)
    n_runs = block.ends[long] - block.starts[long] - RUN_BYTES + 1
    first = np.arange(int(n_runs.sum())) + np.repeat(block.starts[long] - np.cumsum(n_runs) + n_runs, n_runs)
    runs = block.hash_ranges(first, first + RUN_BYTES)
    paragraph = np.concatenate([of_word, of_word[1:][within], np.repeat(of_word[long], n_runs)])
    parts = np.concatenate([mix64(words + np.uint64(1)), pairs[within], mix64(runs + np.uint64(2))])
    weights = np.repeat([WORD_WEIGHT, PAIR_WEIGHT, WORD_WEIGHT], [len(words), int(within.sum()), len(runs)])
    kept = np.unique(parts ^ mix64(paragraph.astype(np.uint64)), return_index=True)[1]
    return paragraph[kept], parts[kept], weights[kept]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike two rows of fingerprints are, from 0 to 1; equal ones, those
    of empty texts included, give 1."""
    x = a[:, EQUALITY_LANES:].view(np.int32).astype(np.float64)
    y = b[:, EQUALITY_LANES:].view(np.int32).astype(np.float64)
    both = (x * x).sum(1) + (y * y).sum(1)
    alike = np.divide(2 * (x * y).sum(1), both, out=np.zeros(len(x)), where=both > 0)
    return np.where((a == b).all(axis=1), 1.0, np.clip(alike, 0.0, 1.0))


def encode_fingerprint(lanes: np.ndarray) -> str:
    """Text form of a fingerprint: the equality lanes in full, and a digest of
    all lanes, so equal strings mean equal vectors."""
    return lanes[:EQUALITY_LANES].tobytes().hex() + hashlib.blake2b(lanes.tobytes(), digest_size=8).hexdigest()


def pack_fingerprint(lanes: np.ndarray) -> str:
    """All lanes as text, for storage and later updates."""
    return base64.b64encode(lanes.tobytes()).decode()


def unpack_fingerprint(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), np.uint32)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint`` (all lanes, packed) of every document.  A
    null text counts as an empty one, whose lanes are all zero; repeated rows
    and null ids give one row each."""

    def run(batch: pa.RecordBatch):
        yield {"doc_id": batch.column(0), "fingerprint": [pack_fingerprint(v) for v in paragraph_sums(batch.column(1))]}

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint string")


def in_runs_with_successor(docs: DataFrame, job: str) -> DataFrame:
    """Rows (doc_id, text) in descending order of doc_id within each
    partition, each run of ids (``_run``) followed by a copy of the row that
    comes next after it (``_extra``); the first row of all follows the last.

    Ids are cut into runs at quantiles, so every run has about as many rows
    wherever the ids lie.  Only the runs' first ids, a few per partition, are
    brought together."""
    spark = docs.sparkSession
    n_runs = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_runs for i in range(1, n_runs)]
    cuts = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 20 * n_runs).alias("c")).first()["c"]
    cuts = spark.sparkContext.broadcast(np.unique(np.array(cuts or [], np.int64)))

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts.value, ids.to_numpy()))

    digest = F.xxhash64("text")
    rows = docs.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(run_of(F.coalesce("doc_id", F.lit(0)))).alias("_run"))
    firsts = rows.groupBy("_run").agg(F.max(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), digest.alias("d"))).alias("f"))
    # The run after this one has smaller ids; after the last comes the first.
    order = W.orderBy(F.desc("_run"))
    before = F.coalesce(F.lag("_run").over(order), F.min("_run").over(W.partitionBy()))
    firsts = keep_table(firsts.select("f.id", "f.d", before.alias("_before")), job, "firsts")
    copies = (
        docs.select("doc_id", "text")
        .join(F.broadcast(firsts), (F.coalesce("doc_id", F.lit(-(2**63))) == F.col("id")) & (digest == F.col("d")))
        .select("doc_id", "text", F.col("_before").alias("_run"), F.lit(True).alias("_extra"))
        .dropDuplicates(["doc_id", "_run"])
    )
    both = rows.withColumn("_extra", F.lit(False)).unionByName(copies)
    return both.repartition("_run").sortWithinPartitions("_run", "_extra", F.desc_nulls_last("doc_id"), F.desc(digest))


def _edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of the next one."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def compare_with_edits(docs: DataFrame, job: str = "compare_with_edits") -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third
    is replaced by the start of the document with the next smaller id (after
    the smallest: the largest), with the likeness of both and to that next
    document.  Rows that share an id follow each other by a hash of the text;
    null ids come last."""

    def run(batches):
        held: dict | None = None  # the last row, until the next one is seen
        for batch in batches:
            runs, extra = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            lanes = paragraph_sums(batch.column(1))
            rows = [dict(id=i, text=t, run=r, extra=x, lanes=v) for i, t, r, x, v in zip(ids, texts, runs, extra, lanes)]
            rows = ([held] if held else []) + rows
            held = rows[-1] if rows else None
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a["extra"]]
            for k in range(0, len(pairs), 500):
                yield _compared(pairs[k : k + 500])

    ship_package(docs.sparkSession)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    return in_runs_with_successor(docs, job).mapInArrow(run, schema)


def _compared(pairs: list[tuple[dict, dict]]) -> pa.RecordBatch:
    edited = [_edited(a["text"], b["text"]) for a, b in pairs]
    own = np.array([a["lanes"] for a, _ in pairs])
    changed = paragraph_sums(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([a["id"] for a, _ in pairs], pa.int64()),
            "n_chars": pa.array([len(a["text"]) for a, _ in pairs], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [encode_fingerprint(v) for v in own],
            "edited_fingerprint": [encode_fingerprint(v) for v in changed],
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, np.array([b["lanes"] for _, b in pairs])),
        }
    )


def fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them."""
    return compare_with_edits(documents(spark, tables_dir))
