"""Helpers shared by the training-data operators: reading tables, keeping
intermediate tables, and hashing the words of Arrow text columns in bulk.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Word hashes are 64-bit polynomials over the bytes, taken for a whole block of
texts at once, so the cost per word is that of a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.session import run_folder, ship_package
from eventflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text hashed at a time; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 1 << 64)
_LANES = np.random.default_rng(20260201).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED = _LANES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LANES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a deployment."""
    return read_table(spark, tables_dir, "documents")


def keep_table(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later
    steps neither recompute it nor depend on the executors that made it."""
    path = f"{run_folder(df.sparkSession, job)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = table
    return table[:n]


class TextBlock:
    """Some consecutive texts as one byte array, with their words.

    ``data`` holds the bytes of all texts and ``bounds[i]:bounds[i+1]`` those
    of text i; ``starts``/``ends`` are the byte ranges of all words and
    ``word_bounds`` splits them by text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold: bool):
        self.data, self.bounds = data, bounds
        self.in_word = ~_SPACE[data]
        first, last = self.in_word.copy(), self.in_word.copy()
        first[1:] &= ~self.in_word[:-1]
        last[:-1] &= ~self.in_word[1:]
        cut = bounds[(bounds > 0) & (bounds < len(data))]
        first[cut] = self.in_word[cut]
        last[cut - 1] = self.in_word[cut - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.word_bounds = np.searchsorted(self.starts, bounds)
        lanes = (_FOLDED if fold else _LANES)[data]
        lanes *= _power_table(_BASE, len(data) + 1)[:-1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(lanes, out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes."""
        raw = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self.data) + 1)[starts]
        return mix64(raw + (ends - starts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def word_hashes(self) -> np.ndarray:
        return self.hash_ranges(self.starts, self.ends)

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix64(out)


def text_blocks(column: pa.Array, fold: bool = True, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """The texts of an Arrow column in blocks of bounded size, each with the
    row it starts at.  A null text counts as an empty one."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield row, TextBlock(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], fold)
        row = end


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch; it yields columns by name, in the
    types of ``schema``."""
    names = StructType.fromDDL(schema).names

    def run(batches):
        for batch in batches:
            for columns in fn(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in (columns[n] for n in names)], names=names
                )

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def word_count(column: str = "text") -> F.Column:
    """Words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")
