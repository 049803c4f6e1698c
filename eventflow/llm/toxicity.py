"""Toxic passages as maximum-scoring segments of a text.

Every word has a log-odds of coming from a toxic rather than a clean document.
It is estimated under Dirichlet priors in three steps: the prior of a word is
what its first letters say, whose prior in turn is the overall share; so new
forms of a known stem still count.  A linear scan finds the maximum-scoring
segments of a text.  Long clean texts reach high scores by chance, so a
segment counts by how far it exceeds the extreme-value distribution of clean
texts of that length.  A logistic curve turns the sum into a probability.

The model is learnt from a bounded sample of labelled documents; scoring reads
every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import TextBlock, documents, map_batches, mix64, text_blocks
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

# At most about so many labelled documents are used for learning.
SAMPLE_DOCUMENTS = 40_000
# First bytes of a word that stand for its stem, and the whole word.
PREFIXES = (4, 6, None)
# Counts are kept in a table of fixed size, indexed by hash.
SLOTS = 1 << 20
PRIOR_WORDS = 10.0
# Score from which a document counts as toxic.
THRESHOLD = 0.3
# What each word costs a segment, so that only dense evidence adds up.
WORD_COST = 1.0
_GRID = np.linspace(0.1, 4.0, 40)


@dataclass(frozen=True)
class ToxicityModel:
    """``counts`` per slot of each prefix length, the extreme-value
    distribution of clean texts and the logistic curve."""

    counts: np.ndarray
    decay: float
    scale: float
    slope: float
    offset: float


def _slots(block: TextBlock) -> np.ndarray:
    """The table slots of each word, one row per prefix length."""
    out = np.empty((len(PREFIXES), len(block.starts)), np.int64)
    for level, size in enumerate(PREFIXES):
        ends = block.ends if size is None else np.minimum(block.starts + size, block.ends)
        salted = mix64(block.hash_ranges(block.starts, ends) + np.uint64(level + 1))
        out[level] = (salted % np.uint64(SLOTS)).astype(np.int64)
    return out


def _count(batch: pa.RecordBatch):
    toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
    counts = np.zeros((2, len(PREFIXES), SLOTS), np.int32)
    for row, block in text_blocks(batch.column(0)):
        slots = _slots(block)
        for i, (a, b) in enumerate(zip(block.word_bounds, block.word_bounds[1:])):
            for level in range(len(PREFIXES)):
                # A word repeated in one text is one piece of evidence.
                own = np.unique(slots[level, a:b])
                counts[0, level, own] += 1
                counts[1, level, own] += toxic[row + i]
    level, slot = np.nonzero(counts[0])
    yield {
        "place": (level * SLOTS + slot).astype(np.int64),
        "words": counts[0, level, slot].astype(np.int64),
        "toxic": counts[1, level, slot].astype(np.int64),
    }


def _slot_counts(labelled: DataFrame) -> np.ndarray | None:
    """Documents, and toxic ones, that hold the words of each slot; None
    without both kinds."""
    counts = map_batches(labelled.select("text", "toxic"), _count, "place long, words long, toxic long")
    # One row per slot at most: the table's size is fixed.
    rows = counts.groupBy("place").agg(F.sum("words").alias("words"), F.sum("toxic").alias("toxic")).toArrow()
    tables = np.zeros((2, len(PREFIXES) * SLOTS), np.float32)
    place = rows.column("place").to_numpy()
    tables[0, place], tables[1, place] = rows.column("words").to_numpy(), rows.column("toxic").to_numpy()
    tables = tables.reshape(2, len(PREFIXES), SLOTS)
    return tables if 0 < tables[1, 0].sum() < tables[0, 0].sum() else None


def _word_scores(block: TextBlock, tables: np.ndarray) -> np.ndarray:
    slots = _slots(block)
    base = float(tables[1, 0].sum() / tables[0, 0].sum())
    share = np.full(slots.shape[1], base, np.float32)
    for level in range(len(PREFIXES)):
        words, toxic = tables[0, level, slots[level]], tables[1, level, slots[level]]
        share = (toxic + PRIOR_WORDS * share) / (words + PRIOR_WORDS)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share)) - np.log(base / (1 - base)) - WORD_COST


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) in linear time.

    Each is a stretch no part of which can be added or cut to raise its score,
    taken again in what remains; they don't overlap.  Only runs of positive
    scores can begin or end one, so the scan goes over those runs."""
    positive = scores > 0
    if not positive.any():
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]]).astype(np.int8)))
    stack: list[tuple[int, int, float, float, int]] = []  # start, end, left sum, right sum, last entry with less on its left
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        left, right = total[start], total[end]
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                stack.append((start, end, left, right, j))
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
    return [(s, e, float(r - l)) for s, e, l, r, _ in stack]


def _evidence(segments: list[tuple[int, int, float]], n_words: int, decay: float, scale: float) -> float:
    """How far the segments exceed, together, what chance gives in a clean
    text of this length."""
    chance = np.log(scale * max(n_words, 1))
    return sum(max(0.0, decay * s - chance) for _, _, s in segments)


def _calibration(labelled: DataFrame, tables: np.ndarray) -> tuple[float, float, float, float]:
    """Decay and scale of the extreme-value distribution of clean texts, then
    slope and offset of the logistic curve, from documents that did not enter
    the counts.  A few numbers per document of the sample come to the driver."""
    shared = labelled.sparkSession.sparkContext.broadcast(tables)

    def of_texts(measure: Callable[[np.ndarray], list[float]]) -> list:
        """``toxic``, ``n`` (words) and ``found`` (what ``measure`` gives for the
        word scores) of every text with words."""

        def run(batch: pa.RecordBatch):
            for row, block in text_blocks(batch.column(0)):
                scores, bounds = _word_scores(block, shared.value), block.word_bounds
                found = [measure(scores[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield {"toxic": batch.column(1).slice(row, len(block)), "n": np.diff(bounds), "found": pa.array(found, pa.list_(pa.float64()))}

        rows = map_batches(labelled.select("text", "toxic"), run, "toxic int, n long, found array<double>")
        return rows.filter("n > 0").collect()

    best = lambda own: max((s for _, _, s in maximal_segments(own)), default=0.0)
    rows = of_texts(lambda own: [best(own), *np.exp(own[:, None] * _GRID).sum(axis=0)])
    clean = [r for r in rows if not r.toxic]
    if not clean or len(clean) == len(rows):
        return 1.0, 1.0, 1.0, 0.0
    mean = np.sum([r.found[1:] for r in clean], axis=0) / sum(r.n for r in clean)
    # The decay is where the mean of exp(decay * score) of clean words is 1.
    above = np.flatnonzero(mean >= 1)
    decay = float(_GRID[above[0]] if len(above) else _GRID[-1])
    scale = len(clean) / float(np.sum([r.n * np.exp(-decay * r.found[0]) for r in clean]))
    # The curve sees the evidence of all segments, as scoring does.
    rows = of_texts(lambda own: [_evidence(maximal_segments(own), len(own), decay, scale)])
    x = np.log1p([r.found[0] for r in rows])
    return decay, scale, *_logistic(x, np.array([r.toxic for r in rows], float))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the regularised logistic curve through x, y."""
    features = np.stack([x, np.ones_like(x)], axis=1)
    weights, ridge = np.zeros(2), np.diag([1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (p - y) + ridge @ weights
        weights -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, gradient)
        weights = np.clip(weights, -50, 50)
    return float(weights[0]), float(weights[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from documents with a label ``toxic``; ``usable`` filters labels
    by doc_id.  A document with several labels counts as toxic if one says so;
    null labels and ids are left out.  Without both kinds of documents, every
    text gets the share of toxic labels as its score (0 without labels)."""
    labels = labels.filter("toxic is not null and doc_id is not null")
    labels = (labels.filter(usable) if usable is not None else labels).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    n, positive = labels.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = min(max(positive / n, 0.0), 1.0) if n else 0.0
    flat = ToxicityModel(np.zeros(0, np.float32), 1.0, 1.0, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    if not 0 < positive < n:
        return flat
    place = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000))
    chosen = labels.withColumn("_place", place).filter(F.col("_place") < int(1_000_000 * min(1.0, sample / n)))
    # The sample's size is bounded, so every task can hold its labels.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    tables = _slot_counts(labelled.filter("_place % 4 != 0"))
    if tables is None:
        return flat
    return ToxicityModel(tables, *_calibration(labelled.filter("_place % 4 = 0"), tables))


def _judge(block: TextBlock, m: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text of a block, and its passages beyond chance."""
    words = _word_scores(block, m.counts) if len(m.counts) else np.zeros(len(block.starts))
    evidence, passages = np.zeros(len(block)), []
    for i, (a, b) in enumerate(zip(block.word_bounds, block.word_bounds[1:])):
        found = maximal_segments(words[a:b])
        evidence[i] = _evidence(found, b - a, m.decay, m.scale)
        beyond = np.log(m.scale * max(b - a, 1)) / m.decay
        passages.append([{"start": s, "end": e, "score": v} for s, e, v in found if v > beyond])
    return 1 / (1 + np.exp(-(m.slope * np.log1p(evidence) + m.offset))), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and ``passages`` (start and end word and score of
    every segment beyond chance) of each document.  A null or empty text has
    no passages; repeated rows and null ids give one row each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batch: pa.RecordBatch):
        for row, block in text_blocks(batch.column(1)):
            score, passages = _judge(block, shared.value)
            yield {"doc_id": batch.column(0).slice(row, len(block)), "score": score, "passages": pa.array(passages, pa.list_(span))}

    return map_batches(
        docs.select("doc_id", "text"), run, "doc_id long, score double, passages array<struct<start:int,end:int,score:double>>"
    )


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below the
    threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            scores = [_judge(block, shared.value)[0] for _, block in text_blocks(batch.column(place))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < threshold))

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def judge_toxicity(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that are
    not held out."""
    docs = documents(spark, tables_dir)
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages"
    )
