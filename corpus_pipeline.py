"""Turn raw documents into a deduplicated, balanced, tokenised training set.

Each stage takes what the one before kept, as a table; ``run`` writes every
stage's result to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.bpe import encode_texts
from eventflow.llm.common import documents, keep_table
from eventflow.llm.line_chunks import remove_repeated_lines
from eventflow.llm.mixing import mixed_texts
from eventflow.llm.near_duplicates import near_duplicate_groups
from eventflow.llm.toxicity import learn_toxicity, without_toxic
from eventflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model learnt from the labels."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the multi-line passages of earlier ones; a document
    that held nothing else goes."""
    cleaned = remove_repeated_lines(docs)
    left = (F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.filter(left).withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    chosen = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixed_texts(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return encoded.select("doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, tables_dir), "corpus_pipeline", name)
    return docs
