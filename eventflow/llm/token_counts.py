"""Token counts kept in a cache keyed by content and tokenizer.

A document's content digest is joined to the counts stored for the tokenizer's
own digest.  Only distinct texts without a stored count are encoded; their
counts are appended to the cache, so copies and later runs cost a join.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.bpe import task_encoder
from eventflow.llm.common import TextBlock, documents, map_batches, text_blocks
from eventflow.session import run_folder
from eventflow.sources.tables import read_parquet_or_empty

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
CONTEXT_TOKENS = 2048


_pieces: dict[bytes, object] = {}


def _count(model: bytes, pieces: bool, block: TextBlock) -> np.ndarray:
    """Tokens of each text, counted inside a task."""
    if not pieces:
        return task_encoder(model.decode()).count(block)
    if model not in _pieces:
        import sentencepiece

        _pieces.clear()
        _pieces[model] = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [block.text(i).decode() for i in range(len(block))]
    return np.array([len(ids) for ids in _pieces[model].encode(texts, num_threads=1)], np.int64)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document; new counts are
    appended to the Parquet table at ``cache_path``.  A ``.model`` file is read
    by the sentencepiece library, any other by the tokenizers library.

    A null text counts as an empty one, which has no tokens.  Repeated rows
    and null ids give one row each."""
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    version, pieces = hashlib.sha256(content).hexdigest(), tokenizer_path.endswith(".model")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("digest"))

    def cached() -> DataFrame:
        return read_parquet_or_empty(spark, cache_path, CACHE_SCHEMA).filter(F.col("tokenizer") == version)

    model = spark.sparkContext.broadcast(content)

    def encode(batch: pa.RecordBatch):
        for row, block in text_blocks(batch.column(1), fold=False):
            yield {
                "tokenizer": [version] * len(block),
                "digest": batch.column(0).slice(row, len(block)),
                "n_tokens": _count(model.value, pieces, block),
            }

    # Copies are merged before the shuffle, so a text repeated in a third of
    # all rows arrives once per task.
    misses = docs.join(cached(), "digest", "left_anti").groupBy("digest").agg(F.first("text").alias("text"))
    map_batches(misses, encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def count_document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", cache_path: str | None = None
) -> DataFrame:
    """Token count of every document and whether it exceeds the context of
    2,048 tokens.  Without ``cache_path`` the cache lives for this run only."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    cache = cache_path or run_folder(spark, "token_counts")
    counts = count_tokens(documents(spark, tables_dir), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
