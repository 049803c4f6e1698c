"""Log-probabilities of whole texts under a log-bilinear neural model.

The model predicts each word from the two before it.  Context words have
vectors, scaled per position and added up; the score of a next word is the
product of that sum with the word's own vector, plus a bias.  Training uses
noise-contrastive estimation in numpy: every task trains on its own documents
from the same start, and the parameters are averaged by the number of words
seen.  So the whole corpus takes part at any size.

The most frequent words have vectors of their own; all others share one, and
within it a word counts by its corpus frequency, with room for unseen words.
With a context of two words, the sums that normalise the probabilities are one
matrix product over all pairs of context words, so scoring is exact and costs
three look-ups per word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import documents, keep_table, map_batches, text_blocks
from eventflow.llm.toxicity import held_out
from eventflow.session import ship_package

VOCABULARY = 2048
WIDTH = 16
NOISE = 64
BATCH = 8192
RATE = 0.03
# Words at least as frequent as one in so many are sent to every task with
# their counts; there can't be more of them than this number.
FREQUENT = 1 << 22


@dataclass(frozen=True)
class WordModel:
    """``words`` (sorted hashes) of the vocabulary with their ``places``; the
    last two places are the end of a text and every other word."""

    words: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    contexts: np.ndarray
    bias: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and its number of occurrences ``n`` in all texts."""

    def run(batch: pa.RecordBatch):
        parts = [np.unique(b.word_hashes(), return_counts=True) for _, b in text_blocks(batch.column(0))]
        if parts:
            words, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            yield {"word": words.view(np.int64), "n": np.bincount(of, np.concatenate([p[1] for p in parts]), len(words)).astype(np.int64)}

    return map_batches(docs.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), other)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], other)


def _places(model: WordModel, block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place of every word of a block with an end after each text, the two
    places before it, and the bounds of the texts."""
    other, end = len(model.bias) - 1, len(model.bias) - 2
    words = _look_up(model.words, model.places, block.word_hashes(), other)
    places = np.insert(words, block.word_bounds[1:], end)
    bounds = block.word_bounds + np.arange(len(block.word_bounds))
    one = np.concatenate([[end], places[:-1]])
    two = np.concatenate([[end, end], places[:-2]])[: len(places)]
    # Before a text stands the end of another one.
    starts = bounds[:-1]
    two[starts] = end
    two[np.minimum(starts + 1, len(places) - 1)] = end
    return places, one, two, bounds


class _Trainer:
    """Noise-contrastive estimation with step sizes that shrink, per
    parameter, with the gradients seen so far."""

    def __init__(self, start: WordModel):
        self.targets, self.contexts, self.bias = start.targets.copy(), start.contexts.copy(), start.bias.copy()
        self.noise = np.exp(start.bias) / np.exp(start.bias).sum(dtype=np.float64)
        self.steps = np.cumsum(self.noise, dtype=np.float64)
        self.log_noise = (np.log(self.noise) + np.log(NOISE)).astype(np.float32)
        self.seen = [np.full(x.shape, 1.0, np.float32) for x in (self.targets, *self.contexts, self.bias)]
        self.rng = np.random.default_rng(11)

    def _step(self, which: int, table: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        if table.ndim == 2:
            width = table.shape[1]
            flat = (rows[:, None] * width + np.arange(width)).ravel()
            total = np.bincount(flat, gradient.ravel(), table.size).reshape(table.shape).astype(np.float32)
        else:
            total = np.bincount(rows, gradient, len(table)).astype(np.float32)
        self.seen[which] += total * total
        table += RATE * total / np.sqrt(self.seen[which])

    def learn(self, places: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """Tell each word of the batch from words drawn at corpus frequency,
        given its context."""
        drawn = np.minimum(np.searchsorted(self.steps, self.rng.random(NOISE)), len(self.bias) - 1)
        context = self.contexts[0][one] + self.contexts[1][two]
        words, others = self.targets[places], self.targets[drawn]
        offset = self.bias - self.log_noise
        up = 1 / (1 + np.exp(np.clip((context * words).sum(1) + offset[places], -30, 30)))
        down = -1 / (1 + np.exp(np.clip(-(context @ others.T + offset[drawn]), -30, 30)))
        to_context = up[:, None] * words + down @ others
        rows = np.concatenate([places, drawn])
        self._step(0, self.targets, rows, np.concatenate([up[:, None] * context, down.T @ context]))
        self._step(1, self.contexts[0], one, to_context)
        self._step(2, self.contexts[1], two, to_context)
        self._step(3, self.bias, rows, np.concatenate([up, down.sum(0)]))


def train_model(docs: DataFrame, start: WordModel) -> WordModel:
    """Train on all ``docs`` in one round: local training in every task, then
    an average weighted by words."""
    shared = docs.sparkSession.sparkContext.broadcast(start)
    size = len(start.bias)

    def run(batches):
        start, trainer, seen = shared.value, _Trainer(shared.value), 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                places, one, two, _ = _places(start, block)
                for k in range(0, len(places), BATCH):
                    trainer.learn(places[k : k + BATCH], one[k : k + BATCH], two[k : k + BATCH])
                seen += len(places)
        if seen:
            flat = np.concatenate([trainer.targets.ravel(), trainer.contexts.ravel(), trainer.bias]).astype(np.float64)
            yield pa.RecordBatch.from_pydict(
                {"place": np.arange(len(flat)), "total": flat * seen, "words": np.full(len(flat), float(seen))}
            )

    ship_package(docs.sparkSession)
    parts = docs.select("text").mapInArrow(run, "place long, total double, words double")
    # As many rows as the model has parameters, whatever the corpus size.
    mean = parts.groupBy("place").agg((F.sum("total") / F.sum("words")).alias("v")).toArrow()
    if not mean.num_rows:
        return start
    flat = np.zeros(mean.num_rows)
    flat[mean.column("place").to_numpy()] = mean.column("v").to_numpy()
    targets, contexts, bias = np.split(flat, [size * WIDTH, 3 * size * WIDTH])
    return WordModel(start.words, start.places, start.counts, targets.reshape(size, WIDTH), contexts.reshape(2, size, WIDTH), bias)


def initial_model(words: np.ndarray, counts: np.ndarray, n_texts: int, total: int) -> WordModel:
    """Untrained model over the most frequent words; its biases alone give
    the words' frequencies."""
    order = np.argsort(words)
    n_other = max(total - int(counts.sum()) - n_texts, 0) + 1
    share = np.concatenate([counts, [n_texts + 1, n_other]]).astype(float)
    size, rng = len(share), np.random.default_rng(7)
    return WordModel(
        words[order], order, counts[order],
        rng.normal(0, 0.1, (size, WIDTH)).astype(np.float32), rng.normal(0, 0.1, (2, size, WIDTH)).astype(np.float32),
        np.log(share / share.sum()).astype(np.float32),
    )


_tables: dict[str, tuple[np.ndarray, ...]] = {}


def normalised_tables(model: WordModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural-log scores of a word given the word before, and given the one
    before that, and the logarithm of their normaliser for each such pair."""
    key = hashlib.sha256(model.targets.tobytes() + model.bias.tobytes()).hexdigest()
    if key not in _tables:
        _tables.clear()
        near = (model.contexts[0] @ model.targets.T + model.bias).astype(np.float32)
        far = (model.contexts[1] @ model.targets.T).astype(np.float32)
        top_near, top_far = near.max(1, keepdims=True), far.max(1, keepdims=True)
        sums = np.exp(near - top_near) @ np.exp(far - top_far).T
        _tables[key] = near, far, (np.log(sums) + top_near + top_far.T).astype(np.float32)
    return _tables[key]


def score_texts(docs: DataFrame, usable: Column, job: str = "score_texts") -> DataFrame:
    """Log10 probability of every text under the trained model and under plain
    word frequencies, both learnt from the documents that ``usable`` selects.

    A text's tokens are its words, A-Z in lower case, and one end.  A null
    text counts as an empty one: only an end.  Repeated rows and null ids give
    one row each.  Without documents to learn from, nothing is known."""
    spark = docs.sparkSession
    learnt = docs.filter(usable)
    counts = keep_table(count_words(learnt), job, "counts")
    n_texts = learnt.count()
    in_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = in_words + n_texts, distinct + (n_texts > 0)
    frequent = counts.filter(F.col("n") >= max(1, total // FREQUENT + 1)).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    numbers = frequent.column("n").to_numpy()
    order = np.argsort(words)
    top = np.lexsort((words, -numbers))[:VOCABULARY]
    model = initial_model(words[top], numbers[top], n_texts, total)
    if n_texts:
        model = train_model(learnt, model)
    shared = spark.sparkContext.broadcast((model, words[order], numbers[order]))
    base = float(np.log10(total + distinct + 1))
    # Words outside the vocabulary share their place by frequency; one unseen
    # word has a share as well.
    rest = float(np.log10(max(total - n_texts - int(numbers[top].sum()) + distinct - len(top), 0) + 1))

    def run(batches):
        part, row_id = TaskContext.get().partitionId(), 0
        for batch in batches:
            m, keys, values = shared.value
            near, far, normaliser = normalised_tables(m)
            other = len(m.bias) - 1
            for row, block in text_blocks(batch.column(1)):
                places, one, two, bounds = _places(m, block)
                log_p = (near[one, places] + far[two, places] - normaliser[one, two]) / np.log(10)
                hashes = block.word_hashes()
                n = _look_up(keys, values, hashes, 0)
                logs, rare = np.log10(n + 1.0), n == 0
                within = np.where(_look_up(m.words, m.places, hashes, other) == other, logs - rest, 0.0)
                sums = lambda v, at: np.diff(np.concatenate([[0.0], np.cumsum(v, dtype=np.float64)])[at])
                of = block.word_bounds
                at = np.concatenate([[0], np.cumsum(rare)])[of]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((part << 33) + row_id + np.arange(len(block))),
                        batch.column(0).slice(row, len(block)),
                        batch.column(2).slice(row, len(block)),
                        pa.array(np.diff(of) + 1),
                        pa.array(sums(~rare, of).astype(np.int64) + (n_texts > 0)),
                        pa.array(sums(logs, of) + np.log10(n_texts + 1) - base * (np.diff(of) + 1)),
                        pa.array(sums(log_p, bounds) + sums(within, of)),
                        pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                    ],
                    names=["_row", "doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"],
                )
                row_id += len(block)

    ship_package(spark)
    schema = (
        "_row long, doc_id long, held_out boolean, n_tokens long, known long, base double, model double, rare array<long>"
    )
    scored = keep_table(docs.select("doc_id", "text", (~usable).alias("held_out")).mapInArrow(run, schema), job, "scored")
    # Rare words are looked up in the table of all counts.
    rare = scored.select("_row", F.explode("rare").alias("word")).join(counts, "word")
    found = rare.groupBy("_row").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_more"))
    more = F.coalesce("_more", F.lit(0.0))
    return scored.join(found, "_row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is kept from
    learning."""
    return score_texts(documents(spark, tables_dir).select("doc_id", "text"), ~held_out(7))
