"""Collocations: phrases whose words stand together more often than apart.

Counting every run of words exactly would keep mostly runs that occur once.
So the texts are read twice:

1. Runs are hashed, counted per block of text and dealt to hash partitions.
   Each partition merges what arrives into one Misra-Gries summary.  With more
   counters than the partition's mass divided by the least count asked for, all
   subtractions together stay below that count, so every frequent run survives,
   in whatever order and grouping the blocks are merged.
2. Only runs that may have survived are written out as text and counted
   exactly.  The survivors are told apart by a bit table of fixed size: a run
   that passes by chance is counted as well and drops out by its count.

Words are runs of bytes other than blanks and tabs, lower-cased for A-Z; no run
reaches over punctuation, a line break or the end of a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventflow.llm.common import TextBlock, documents, keep_table, map_batches, mix64, shingle_hashes, text_blocks
from eventflow.session import ship_package

LEAST_COUNT = 10
MOST_WORDS = 3
TOP = 2000
# A longer phrase with this share of a phrase's occurrences, in percent, replaces it.
COVERED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

# Text per hash partition; a partition's summary takes about a tenth of it.
PARTITION_BYTES = 1 << 27
# Hash partitions per task at least, so that tasks get about as many.
PER_TASK = 8
# Runs that a task gathers before it merges equal ones and passes them on.
GATHERED = 2_000_000
# Phrases that a task holds as text before it does so.
GATHERED_PHRASES = 200_000
# Counters per row, so that a batch of rows stays small.
ROW_COUNTERS = 800
TABLE_BITS = 27
# Groups in which phrases are ranked before the best of each are ranked together.
RANK_GROUPS = 1024

# Punctuation ends a run as a line break does.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[ord("A") : ord("Z") + 1] += 32
_READ_AS[[ord(c) for c in ".,;:!?"]] = ord("\n")


def _read_as(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case and punctuation as line breaks."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, values = texts.buffers()
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(_READ_AS[data])], offset=texts.offset)


def word_runs(block: TextBlock, languages: np.ndarray, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``most_words``: the length, the index of every
    run's first word, and the runs' hashes, which differ by language."""
    words = block.word_hashes()
    text = np.searchsorted(block.bounds, block.starts, "right") - 1
    breaks = np.cumsum((block.data >= 0x0A) & (block.data <= 0x0D))
    piece = breaks[block.starts] if len(words) else breaks[:0]
    for n in range(1, min(most_words, len(words)) + 1):
        last = n - 1
        together = (piece[last:] == piece[: len(piece) - last]) & (text[last:] == text[: len(text) - last])
        first = np.flatnonzero(together)
        yield n, first, mix64(shingle_hashes(words, n)[first] ^ (languages[text[first]] + np.uint64(n)))


def _language_hashes(names: pa.Array) -> np.ndarray:
    """One hash per row, equal for equal names."""
    coded = names.dictionary_encode()
    hashes = [blake2b(n.encode(), digest_size=8).digest() for n in coded.dictionary.to_pylist()]
    return np.frombuffer(b"".join(hashes), np.uint64)[coded.indices.to_numpy()]


class Summary:
    """A Misra-Gries summary of weighted hashes with ``capacity`` counters."""

    def __init__(self, capacity: int):
        self.capacity, self.subtracted = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._room = max(capacity, ROW_COUNTERS)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._room -= len(keys)
        if self._room <= 0:
            self.merge()

    def merge(self) -> None:
        """Add up what was added; beyond the capacity, subtract the largest
        count that has no counter from all."""
        parts = [(self.keys, self.counts), *self._waiting]
        self._waiting, self._room = [], max(self.capacity, ROW_COUNTERS)
        self.keys, self.counts = add_up(*map(np.concatenate, zip(*parts)))
        if len(self.keys) > self.capacity:
            at = len(self.counts) - self.capacity - 1
            excess = int(np.partition(self.counts, at)[at])
            self.subtracted += excess
            left = self.counts > excess
            self.keys, self.counts = self.keys[left], self.counts[left] - excess

    def at_least(self, count: int) -> np.ndarray:
        """All hashes that may have been added ``count`` times or more."""
        self.merge()
        return self.keys[self.counts + self.subtracted >= count]


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def possible_runs(docs: DataFrame, least: int, most_words: int) -> np.ndarray:
    """A table of 2^27 bits in which the bit of every run of words that occurs
    ``least`` times is set."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PARTITION_BYTES))

    def count(batches):
        """Counts of the runs of this task's texts, dealt to the partitions;
        at the end the mass that each partition got."""
        mass, held, n_held = np.zeros(parts, np.int64), [], 0

        def pass_on():
            keys, counts = add_up(np.concatenate(held), np.ones(n_held, np.int64))
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            keys, counts, part = keys[order], counts[order].astype(np.uint32), part[order]
            np.add.at(mass, part, counts)
            starts = np.searchsorted(part, np.arange(parts + 1))
            rows = [(p, i, min(i + ROW_COUNTERS, b)) for p, (a, b) in enumerate(zip(starts, starts[1:])) for i in range(a, b, ROW_COUNTERS)]
            columns = [
                pa.array([p for p, _, _ in rows], pa.int32()),
                pa.nulls(len(rows), pa.int64()),
                pa.array([keys[i:j].tobytes() for _, i, j in rows], pa.binary()),
                pa.array([counts[i:j].tobytes() for _, i, j in rows], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "mass", "keys", "counts"])

        for batch in batches:
            languages = _language_hashes(batch.column(1))
            for row, block in text_blocks(_read_as(batch.column(0)), fold=False):
                for _, _, keys in word_runs(block, languages[row : row + len(block)], most_words):
                    held.append(keys)
                    n_held += len(keys)
                if n_held >= GATHERED:
                    yield pass_on()
                    held, n_held = [], 0
        if n_held:
            yield pass_on()
        got = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays(
            [pa.array(got.astype(np.int32)), pa.array(mass[got]), pa.nulls(len(got), pa.binary()), pa.nulls(len(got), pa.binary())],
            names=["part", "mass", "keys", "counts"],
        )

    def survivors(batches):
        part, mass, summary = None, 0, None

        def bits():
            slots = np.sort(summary.at_least(least) >> np.uint64(64 - TABLE_BITS))
            word = (slots >> np.uint64(6)).astype(np.int32)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else word
            each = np.uint64(1) << (slots & np.uint64(63))
            merged = np.bitwise_or.reduceat(each, first) if len(word) else each
            return pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(merged.view(np.int64))], names=["word", "bits"])

        for batch in batches:
            for p, m, keys, counts in zip(*[c if i > 1 else c.to_pylist() for i, c in enumerate(batch.columns)]):
                if p != part:
                    if summary is not None:
                        yield bits()
                    part, mass, summary = p, 0, None
                if m is not None:  # masses come first
                    mass += m
                    continue
                summary = summary or Summary(mass // least + 1)
                summary.add(np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if summary is not None:
            yield bits()

    ship_package(spark)
    language = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))
    counted = docs.select("text", language).mapInArrow(count, "part int, mass long, keys binary, counts binary")
    dealt = counted.repartition(parts // PER_TASK, "part").sortWithinPartitions("part", F.col("mass").isNull())
    words = dealt.mapInArrow(survivors, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """``lang``, ``phrase`` (words joined by single spaces) and ``f`` (all
    its occurrences) of every run of up to ``most_words`` words that occurs
    ``least`` times in a language; and one row per language with a null phrase
    and the number of all words."""
    table = docs.sparkSession.sparkContext.broadcast(possible_runs(docs, least, most_words))

    def possible(keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(64 - TABLE_BITS)
        return (table.value[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def write_out(batch: pa.RecordBatch):
        languages, names = _language_hashes(batch.column(1)), batch.column(1)
        held: list[tuple] = []

        def merged():
            keys, counts, of = (np.concatenate([h[i] for h in held]) for i in range(3))
            distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
            phrases = pa.chunked_array([h[3] for h in held]).take(pa.array(at)).combine_chunks()
            total = np.bincount(place, counts, len(distinct)).astype(np.int64)
            held.clear()
            return {"lang": names.take(pa.array(of[at])), "phrase": phrases, "f": total}

        for row, block in text_blocks(_read_as(batch.column(0)), fold=False):
            words = np.diff(block.word_bounds).astype(np.int64)
            yield {"lang": names.slice(row, len(block)), "phrase": pa.nulls(len(block), pa.string()), "f": words}
            for n, first, hashes in word_runs(block, languages[row : row + len(block)], most_words):
                known = possible(hashes)
                first, hashes = first[known], hashes[known]
                hashes, at, times = np.unique(hashes, return_index=True, return_counts=True)
                of = np.searchsorted(block.bounds, block.starts[first[at]], "right") - 1 + row
                held.append((hashes, times, of, _joined(block, first[at], n)))
            if sum(len(h[0]) for h in held) >= GATHERED_PHRASES:
                yield merged()
        if held:
            yield merged()

    rows = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    counted = map_batches(rows, write_out, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    return counted.filter(F.col("phrase").isNull() | (F.col("f") >= least))


def _joined(block: TextBlock, first: np.ndarray, n: int) -> pa.Array:
    """The runs of ``n`` words from the given ones on, as text."""
    starts = block.starts[first[:, None] + np.arange(n)].ravel()
    ends = block.ends[first[:, None] + np.arange(n)].ravel()
    # One byte more than each word: the blank after it, written below.
    lengths = ends - starts + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    source = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    data = np.append(block.data, np.uint8(32))[np.minimum(source, len(block.data))]
    data[offsets[1:] - 1] = 32
    whole = offsets[::n]
    kept = np.ones(len(data), bool)
    kept[whole[1:] - 1] = False
    bounds = (whole - np.arange(len(whole))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data[kept])])


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS, top: int = TOP, job: str = "collocations"
) -> DataFrame:
    """The ``top`` phrases of two words or more in each language.

    A phrase that occurs ``a`` times is cut after one of its words into a first
    part that occurs ``l`` times and a rest that occurs ``r`` times; its score
    is the millionth part a * a / (l * r), rounded down, at the cut where that
    is lowest (the first of equal ones).  A phrase is left out if a longer one
    that contains it has half its occurrences.  ``n`` counts the words of the
    language.  Rank goes by score, then count, then the phrase's bytes.

    A null text has no words and a null language counts as ``und``; repeated
    rows count each time."""
    counts = keep_table(phrase_counts(docs.select("text", "lang"), least, most_words), job, "counts")
    parts = counts.filter(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    phrases = parts.withColumn("_words", words).filter(F.size("_words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "_words", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("k"))
    piece = lambda start, length: F.array_join(F.slice("_words", start, length), " ")
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        piece(F.lit(1), F.col("k")).alias("_first"),
        piece(F.col("k") + 1, F.size("_words") - F.col("k")).alias("_rest"),
    )
    left = parts.select("lang", F.col("phrase").alias("_first"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("_rest"), F.col("f").alias("r"))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    score = F.expr("(CAST(1000000 AS DECIMAL(7,0)) * _aa) div _lr")
    scored = (
        cuts.join(left, ["lang", "_first"])
        .join(right, ["lang", "_rest"])
        .withColumn("_aa", (exact("a") * exact("a")).cast("decimal(31,0)"))
        .withColumn("_lr", exact("l") * exact("r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
    )
    starts = F.flatten(F.transform(F.sequence(F.lit(2), F.size("_words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("_words") - n + 1), lambda i: F.array_join(F.slice("_words", i, n), " "))))
    inside = phrases.filter(F.size("_words") > 2).select("lang", "f", F.explode(F.array_distinct(starts)).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("f").alias("_longer"))
    standing = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (100 * F.col("_longer") < COVERED_PERCENT * F.col("a"))
    )
    best = standing.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Most phrases leave the race within a small group of their language.
    groups = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(groups)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    total = counts.filter(F.col("phrase").isNull()).select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return collocations(documents(spark, tables_dir))
