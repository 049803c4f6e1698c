"""A ledger of quality rules, applied by versioned policies.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule; a policy is a mask of the rules it enforces.  A
new policy, or the effect of leaving a rule out, then needs the ledger alone
and no text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import documents, map_batches, shingle_hashes, text_blocks
from eventflow.session import run_folder
from eventflow.sources.tables import path_exists

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_distinct_words",
)
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

# A rule's place in this list is its bit; new rules go to the end.  Each gives
# whether a document fails, from the measurements alone.
RULES: tuple[tuple[str, Callable[[], F.Column]], ...] = (
    ("few_words", lambda: F.col("n_words") < 10),
    ("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    ("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    ("repeated_lines", lambda: 10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    ("capitals", lambda: 2 * F.col("n_capitals") > F.col("n_letters")),
    # Scripts without blanks, which have few ASCII letters, have long "words".
    ("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
     | ((F.col("word_chars") > 20 * F.col("n_words")) & (2 * F.col("n_letters") > F.col("word_chars")))),
    ("few_distinct_words", lambda: 10 * F.col("n_distinct_words") < F.least(F.col("n_words"), F.lit(2000))),
)

BASE_RULES = ("few_words", "repeated_windows")
POLICIES: dict[str, tuple[str, ...]] = {
    "1": BASE_RULES,
    "2": tuple(name for name, _ in RULES),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    place = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << place[name] for name in rules)


_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _measure(batch: pa.RecordBatch):
    for row, block in text_blocks(batch.column(1), fold=False):
        data, bounds = block.data, block.bounds
        hashes, n = block.word_hashes(), len(block)
        out = {name: np.zeros(n, np.int64) for name in MEASURES}
        out["n_words"] = np.diff(block.word_bounds)
        out["word_chars"] = _sums(block.in_word & ~_CONTINUES[data], bounds)
        out["n_symbols"] = _sums(_IS_SYMBOL[data], bounds)
        small, large = (data >= 97) & (data <= 122), (data >= 65) & (data <= 90)
        out["n_capitals"], out["n_letters"] = _sums(large, bounds), _sums(small | large, bounds)
        breaks = np.flatnonzero(data == 10)
        line_starts = np.union1d(breaks + 1, bounds[:-1])
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.append(line_starts[1:], len(data))
        line_ends = line_ends - np.isin(line_ends - 1, breaks)
        # A break that ends a text belongs to that text, not to the next one.
        with_word = np.searchsorted(block.starts, line_ends) > np.searchsorted(block.starts, line_starts)
        line_starts, line_ends = line_starts[with_word], line_ends[with_word]
        lines = block.hash_ranges(line_starts, line_ends)
        line_bounds = np.searchsorted(line_starts, bounds)
        for i in range(n):
            own = lines[line_bounds[i] : line_bounds[i + 1]]
            out["n_lines"][i] = len(own)
            out["n_dup_lines"][i] = len(own) - len(np.unique(own))
            words = hashes[block.word_bounds[i] : block.word_bounds[i + 1]]
            out["n_distinct_words"][i] = len(np.unique(words))
            windows = shingle_hashes(words, WINDOW_WORDS)
            _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
            repeated = np.flatnonzero(count[group] > 1)
            if len(repeated):
                edges = np.zeros(len(words) + 1, np.int64)
                edges[repeated] += 1
                edges[repeated + WINDOW_WORDS] -= 1
                out["n_repeat_words"][i] = np.count_nonzero(np.cumsum(edges))
        yield out | {"doc_id": batch.column(0).slice(row, n)}


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures`` (a bit per failed rule) of
    every document.  A null text counts as an empty one, which has no words;
    repeated rows and null ids give one row each."""
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = map_batches(docs.select("doc_id", "text"), _measure, schema)
    bits = [F.when(failed(), F.lit(1 << i)).otherwise(0).cast("long") for i, (_, failed) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> F.Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, documents that fail it
    alone (which the policy without it would keep), and all documents."""
    names = POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(mask_of(names)))
    counts = ledger.groupBy(failed.alias("_failed")).agg(F.count("*").alias("_n"))
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask_of((n,))).cast("long").alias("bit")) for n in names]))
    per_rule = counts.select("_failed", "_n", rows.alias("r"))
    return per_rule.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("_failed").bitwiseAND(F.col("r.bit")) != 0, F.col("_n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("_failed") == F.col("r.bit"), F.col("_n")).otherwise(0)).alias("failed_alone"),
        F.sum("_n").alias("documents"),
    )


def stored_ledger(docs: DataFrame, path: str) -> DataFrame:
    """The ledger kept at ``path``, which is written if there is none yet.
    Policies and ablations then read it and no text."""
    spark = docs.sparkSession
    if not path_exists(spark, path):
        rule_ledger(docs).write.parquet(path)
    return spark.read.parquet(path)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Ledger rows with ``base_failed`` (whether a base rule fails) and
    ``kept`` (whether the base rules and the policy keep the document)."""
    base = F.col("failures").bitwiseAND(F.lit(mask_of(BASE_RULES))) != 0
    return ledger.withColumn("base_failed", base).withColumn("kept", ~base & passes(policy))


def judge_quality(spark: SparkSession, tables_dir: str, policy: str = "2", ledger_path: str | None = None) -> DataFrame:
    """Measurements of every document, whether it fails the base rules, and
    whether the policy keeps it.  With ``ledger_path`` the ledger stays there
    for other policies; without it, it is kept for this run only."""
    ledger = stored_ledger(documents(spark, tables_dir), ledger_path or f"{run_folder(spark, 'quality')}/ledger")
    return apply_policy(ledger, policy).select("doc_id", *MEASURES[:5], "base_failed", "kept", *MEASURES[5:], "failures")
