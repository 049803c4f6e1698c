"""BPE encoding that reuses the codes of text seen before.

Texts are cut into chunks at content-defined places: a chunk ends after a word
whose hash fits a fixed pattern, so the same words are cut alike in every document
that holds them.  Each distinct chunk is encoded once per process and its ids are
kept in one array; a text's ids are then gathered from there, a block of texts at
a time.  Where two chunks meet, the words on both sides are encoded together once
for each pair of bytes that can meet there; where the result differs from the
joined codes, the text is encoded as a whole.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.common import TextBlock, documents, map_batches, shingle_hashes, text_blocks

# Of so many words, all but one end a chunk, on average.  Longer chunks are
# shared by fewer documents.
CHUNK_PATTERN = 32
# Distinct chunks kept before all are forgotten; each takes about 40 bytes.
KEPT_CHUNKS = 1_500_000

AGREES, DIFFERS = 1, 2


@dataclass
class Codes:
    """The ids of some texts, one after another; those of text i are
    ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Strings:
    """Many byte strings in one array, gathered by number."""

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(t) for t in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, codes: Codes) -> list[memoryview]:
        """For each text the strings of its ids; each string ends with a
        blank, and the last one's is left out."""
        data, ends = gather(self.data, self.starts[codes.ids], self.lengths[codes.ids])
        ends = np.concatenate([[0], ends])[codes.bounds]
        view = memoryview(data)
        return [view[a : max(a, b - 1)] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given ranges of ``data`` one after another, and where each ends."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return data[np.arange(total) + np.repeat(starts - ends + lengths, lengths)], ends


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, to be sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts as the tokenizers library does, without added tokens.

    Reuse by chunk needs a tokenizer that drops white space; with others every
    text is encoded whole."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ids = range(self.tokenizer.get_vocab_size())
        self.numbers = Strings([b"%d " % i for i in ids])
        # Without a decoder, tokens are joined by blanks.
        self.tokens = None if self.tokenizer.decoder else Strings([(self.tokenizer.id_to_token(i) or "").encode() + b" " for i in ids])
        a, b, spaced, padded = self._library(["a", "b", "a b", " a\n\tb "])
        self.by_chunk = a + b == spaced == padded
        # An added token stands between chunks that are encoded in one go.
        added = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()]
        self.mark = next(((t, i) for t, i in added if self._library([f"a {t} b"]) == [[*a, i, *b]]), None)
        self.joins = np.zeros((256, 256), np.uint8)
        self._forget()

    def _forget(self) -> None:
        # Known chunks by hash in ascending order, and where their ids are kept.
        self.known = np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, texts: list[bytes]) -> Codes:
        ids = self._library([t.decode() for t in texts])
        bounds = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)])
        return Codes(np.fromiter((i for own in ids for i in own), np.int32, bounds[-1]), bounds)

    def _apart(self, texts: list[bytes]) -> Codes:
        """The ids of many short texts.  They are encoded as one, which costs
        much less, unless one of them holds the mark that parts them."""
        if self.mark:
            [ids] = self._library([f" {self.mark[0]} ".join([t.decode() for t in texts])])
            ids = np.array(ids, np.int32)
            marks = np.flatnonzero(ids == self.mark[1])
            if len(marks) == len(texts) - 1:
                bounds = np.concatenate([[0], marks - np.arange(len(marks)), [len(ids) - len(marks)]])
                return Codes(np.delete(ids, marks), bounds)
        return self._whole(texts)

    def _chunks(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, word after the last, and hash of each chunk."""
        words = block.word_hashes()
        ends = (words >> np.uint64(32)) % np.uint64(CHUNK_PATTERN) != 0
        last = block.word_bounds[1:]
        ends[last[last > 0] - 1] = True
        after = np.flatnonzero(ends) + 1
        first = np.concatenate([[0], after[:-1]])
        hashes = words[first]
        long = np.flatnonzero(after - first > 1)
        for i in long.tolist():
            hashes[i] = shingle_hashes(words[first[i] : after[i]], int(after[i] - first[i]))[0]
        return first, after, hashes

    def _placed(self, block: TextBlock, first: np.ndarray, after: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each chunk among the known ones; new ones are encoded."""
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KEPT_CHUNKS:
            self._forget()
        places = np.searchsorted(self.known, distinct)
        found = places < len(self.known)
        found[found] = self.known[places[found]] == distinct[found]
        new = np.flatnonzero(~found)
        if len(new):
            data, a, b = block.data, block.starts[first[at[new]]], block.ends[after[at[new]] - 1]
            codes = self._apart([data[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())])
            while self.used + len(codes.ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.used : self.used + len(codes.ids)] = codes.ids
            self.known = np.insert(self.known, places[new], distinct[new])
            self.starts = np.insert(self.starts, places[new], self.used + codes.bounds[:-1])
            self.lengths = np.insert(self.lengths, places[new], np.diff(codes.bounds))
            self.used += len(codes.ids)
            places += np.cumsum(~found) - ~found
        return places[inverse]

    def _differing(self, block: TextBlock, first: np.ndarray) -> np.ndarray:
        """The texts in which two chunks may not be joined as they are."""
        text = np.searchsorted(block.word_bounds, first, "right") - 1
        right = np.flatnonzero(text[1:] == text[:-1]) + 1
        words = first[right]
        left_byte, right_byte = block.data[block.ends[words - 1] - 1], block.data[block.starts[words]]
        known = self.joins[left_byte, right_byte]
        unknown = np.flatnonzero(known == 0)
        if len(unknown):
            pairs = left_byte[unknown].astype(np.int64) * 256 + right_byte[unknown]
            for i in unknown[np.unique(pairs, return_index=True)[1]].tolist():
                a, b = (block.data[block.starts[w] : block.ends[w]].tobytes().decode() for w in (words[i] - 1, words[i]))
                alone, other, both = self._library([a, b, f"{a} {b}"])
                self.joins[left_byte[i], right_byte[i]] = AGREES if alone + other == both else DIFFERS
            known = self.joins[left_byte, right_byte]
        return np.unique(text[right[known == DIFFERS]])

    def count(self, block: TextBlock) -> np.ndarray:
        """The number of ids of each text."""
        if not self.by_chunk or not len(block.starts):
            return np.diff(self._whole([block.text(i) for i in range(len(block))]).bounds)
        first, after, hashes = self._chunks(block)
        places = self._placed(block, first, after, hashes)
        so_far = np.concatenate([[0], np.cumsum(self.lengths[places], dtype=np.int64)])
        counts = np.diff(so_far[np.searchsorted(first, block.word_bounds)])
        for i in self._differing(block, first).tolist():
            counts[i] = self._whole([block.text(i)]).bounds[-1]
        return counts

    def encode(self, block: TextBlock) -> Codes:
        """The ids of each text."""
        if not self.by_chunk or not len(block.starts):
            return self._whole([block.text(i) for i in range(len(block))])
        first, after, hashes = self._chunks(block)
        places = self._placed(block, first, after, hashes)
        ids, ends = gather(self.ids, self.starts[places], self.lengths[places].astype(np.int64))
        codes = Codes(ids, np.concatenate([[0], ends])[np.searchsorted(first, block.word_bounds)])
        differing = self._differing(block, first).tolist()
        if differing:
            parts = [codes.ids[a:b] for a, b in zip(codes.bounds, codes.bounds[1:])]
            for i in differing:
                parts[i] = self._whole([block.text(i)]).ids
            codes = Codes(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
        return codes

    def decode(self, codes: Codes) -> list[memoryview]:
        """The decoded text of each text's ids, in UTF-8."""
        if self.tokens:
            return self.tokens.joined(codes)
        ids = [codes.ids[a:b].tolist() for a, b in zip(codes.bounds, codes.bounds[1:])]
        return [memoryview(t.encode()) for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]


_encoders: dict[str, TextEncoder] = {}


def task_encoder(definition: str) -> TextEncoder:
    """This process's encoder; tasks that run in it one after another share
    what it has learnt."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, keep_ids: bool = True) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns doc_id, n_tokens, ids (array, if ``keep_ids``), decoded,
    ids_sha256 (of the decimal ids joined by single spaces) and
    decoded_sha256.  A null text is encoded as an empty one; an empty text has
    no tokens.  Repeated rows and null ids give one row each."""
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batch: pa.RecordBatch):
        encoder = task_encoder(definition.value)
        doc_ids = batch.column(0)
        for row, block in text_blocks(batch.column(1), fold=False):
            codes = encoder.encode(block)
            decoded = encoder.decode(codes)
            out = {
                "doc_id": doc_ids.slice(row, len(block)),
                "n_tokens": np.diff(codes.bounds),
                "ids_sha256": [hashlib.sha256(t).hexdigest() for t in encoder.numbers.joined(codes)],
                "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in decoded],
            }
            if keep_ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(codes.bounds, pa.int32()), pa.array(codes.ids))
                out["decoded"] = [str(t, "utf-8") for t in decoded]
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", "text"), encode, schema + ", ids array<int>, decoded string" * keep_ids)


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Token count and digests of the ids and decoded text of every document;
    ``tokenizer`` is a file in the folder TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    return encode_texts(documents(spark, tables_dir), path, keep_ids=False)
