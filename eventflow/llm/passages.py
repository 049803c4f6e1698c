"""Find passages of many words that repeat across documents.

Every stretch of a text is treated as a paragraph, wherever it begins: a
window slides over the text, and the MinHash of the window's word shingles is
one band of its signature.  Neighbouring windows mostly share their MinHash, so
a text gives only a few dozen words' worth of anchors, yet any passage as long
as the window has one in each band in every document that holds it.  Where
anchors collide with an earlier document's, the passage is followed to both
sides, over small edits, and confirmed by exact Jaccard similarity.

``remove_passages`` cuts a repeated passage where an earlier document has it,
so its first occurrence always stays.  Connected components of the anchors that were
confirmed together name the clusters of passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import TextBlock, documents, keep_table, map_batches, mix64, shingle_hashes, text_blocks
from eventflow.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_WORDS = 50
# Shingles per window: shorter than the shortest passage, so that an edited
# one still has a window free of edits.
WINDOW = 40
BANDS = 2
SIMILARITY = 0.8
# A passage around an anchor goes on for so many words on one side at least.
SIDE_WORDS = 12
# Words that may differ before the texts must agree again.
GAP = 4
AGREE = 3


def anchor_positions(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of the smallest shingle of every window that begins at one of
    the ``starts``, in every band; of equal ones, the first counts."""
    if not len(starts):
        return np.zeros(0, np.int64)
    chosen = np.zeros(len(shingles), bool)
    for band in range(BANDS):
        smallest = mix64(shingles + np.uint64(band + 1))
        at, width = np.arange(len(shingles), dtype=np.int32), 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            later = smallest[step:] < smallest[:-step]
            at = np.where(later, at[step:], at[:-step])
            smallest = np.minimum(smallest[step:], smallest[:-step])
            width += step
        chosen[at[starts]] = True
    return np.flatnonzero(chosen)


def passage_anchors(docs: DataFrame) -> DataFrame:
    """``anchor`` (shingle hash), doc_id and word ``place`` of every anchor of
    the texts long enough to hold a passage, with short hashes of the words
    ``before`` and ``after`` it (0 at a text's edge)."""

    def run(batch: pa.RecordBatch):
        for row, block in text_blocks(batch.column(1)):
            words, text, begin, end = _word_texts(block)
            shingles, side = shingle_hashes(words, SHINGLE_WORDS), shingle_hashes(words, SIDE_WORDS)
            side = np.append((side >> np.uint64(33)).astype(np.int32) + 1, np.int32(0))
            windows = np.arange(len(words)) + WINDOW + SHINGLE_WORDS - 1 <= end
            at = anchor_positions(shingles, np.flatnonzero(windows & (end - begin >= MIN_WORDS)))
            after = at + SHINGLE_WORDS
            yield {
                "anchor": shingles[at].view(np.int64),
                "doc_id": batch.column(0).take(pa.array(row + text[at])),
                "place": at - begin[at],
                "before": side[np.where(at - SIDE_WORDS >= begin[at], at - SIDE_WORDS, -1)],
                "after": side[np.where(after + SIDE_WORDS <= end[at], after, -1)],
            }

    return map_batches(docs.select("doc_id", "text"), run, "anchor long, doc_id long, place long, before int, after int")


def windows_around(places: DataFrame) -> DataFrame:
    """Every run of ``MIN_WORDS`` words around the ``places`` (structs of place
    and anchor) of a document's ``text``: ``window`` (hash), doc_id, its first
    word ``place`` and an ``anchor`` in it."""

    def run(batch: pa.RecordBatch):
        bounds, fields = _lists(batch.column(2))
        for row, block in text_blocks(batch.column(1)):
            words, text, begin, end = _word_texts(block)
            hashes = shingle_hashes(words, MIN_WORDS)
            of_block = bounds[row : row + len(block) + 1]
            of_text = np.repeat(np.arange(len(block)), np.diff(of_block))
            at, anchors = (field[of_block[0] : of_block[-1]] for field in fields)
            at = at + block.word_bounds[of_text]
            # Another text with the same id may be longer.
            inside = at + SHINGLE_WORDS <= block.word_bounds[of_text + 1]
            at, first = np.unique(at[inside], return_index=True)
            anchors = anchors[inside][first]
            # The next anchor at or after each word; it must end in the window.
            starts = np.flatnonzero(np.arange(len(words)) + MIN_WORDS <= end)
            following = np.searchsorted(at, starts)
            near = np.append(at, len(words) + MIN_WORDS)[following] + SHINGLE_WORDS <= starts + MIN_WORDS
            starts, following = starts[near], following[near]
            yield {
                "window": hashes[starts].view(np.int64),
                "doc_id": batch.column(0).take(pa.array(row + text[starts])),
                "place": starts - begin[starts],
                "anchor": anchors[following],
            }

    return map_batches(places.select("doc_id", "text", "places"), run, "window long, doc_id long, place long, anchor long")


def _word_texts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a block's words, and for each word its text's number, first
    word and the one after the last."""
    text = np.repeat(np.arange(len(block)), np.diff(block.word_bounds))
    return block.word_hashes(), text, block.word_bounds[text], block.word_bounds[text + 1]


def _lists(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The structs in a column of lists, as one array per field, and the bounds
    of every row's list in them."""
    bounds = column.offsets.to_numpy()
    return bounds - bounds[0], [field.to_numpy() for field in column.flatten().flatten()]


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start."""
    n = min(len(a), len(b))
    k, step = 0, 64
    while k < n:
        end = min(k + step, n)
        different = a[k:end] != b[k:end]
        first = int(different.argmax())
        if different[first]:
            return k + first
        k, step = end, step * 4
    return n


def _follow(a: np.ndarray, b: np.ndarray, i: int, j: int, known: dict[tuple[int, int], tuple[int, int]]) -> tuple[int, int, int]:
    """How far two word sequences agree from ``i`` and ``j`` on: the first edit
    in ``a``, and the ends in both over small edits.  ``known`` keeps the ends
    by edit, so that a passage with many places is followed once."""
    equal = _equal_words(a[i:], b[j:])
    i, j, passed = i + equal, j + equal, []
    first = i
    while (i, j) not in known:
        passed.append((i, j))
        x, y = _next_words(a, i), _next_words(b, j)
        if set(x).isdisjoint(y):
            known[i, j] = i, j
            break
        di, dj = next((di, dj) for di, dj in _EDITS if di < len(x) and dj < len(y) and x[di] == y[dj])
        equal = _equal_words(a[i + di :], b[j + dj :])
        i, j = i + di + equal, j + dj + equal
    ends = known[i, j]
    known.update(dict.fromkeys(passed, ends))
    return first, *ends


def _next_words(words: np.ndarray, i: int) -> list[tuple[int, ...]]:
    """The next runs of ``AGREE`` words, as far as an edit may reach."""
    following = words[i : i + GAP + AGREE].tolist()
    return list(zip(*(following[k:] for k in range(AGREE))))


_EDITS = sorted(((i, j) for i in range(GAP + 1) for j in range(GAP + 1) if i + j), key=lambda e: (max(e), sum(e)))


def common_stretches(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
    """Stretches of ``a`` (start, end) that ``b`` holds as well, from places
    where both have the same shingle, with the indexes of those places."""
    found: list[tuple[int, int, list[int]]] = []
    # By distance between the places: the end of the last equal words that were
    # too few. All places within them lead to the same stretch.
    too_few: dict[int, int] = {}
    differ: set[tuple[int, int, int, int]] = set()
    rights, lefts = {}, {}
    for index, (i, j) in sorted(enumerate(places), key=lambda p: p[1]):
        if found and i + SHINGLE_WORDS <= found[-1][1]:
            found[-1][2].append(index)
            continue
        if i < too_few.get(j - i, 0):
            continue
        equal_end, end, other_end = _follow(a, b, i, j, rights)
        # Backwards; where texts share an id, a place may lie behind this one.
        x, y = max(len(a) - i, 0), max(len(b) - j, 0)
        equal_start, start, other_start = _follow(a[::-1], b[::-1], x, y, lefts)
        equal_start, start, other_start = i + x - equal_start, i + x - start, j + y - other_start
        stretch = start, end, other_start, other_end
        if end - start >= MIN_WORDS and stretch not in differ:
            if _similar(a[start:end], b[other_start:other_end]):
                found.append((start, end, [index]))
                continue
            differ.add(stretch)
        # With too many edits, the part without any may still be long enough.
        if equal_end - equal_start >= MIN_WORDS:
            found.append((equal_start, equal_end, [index]))
        else:
            too_few[j - i] = equal_end
    return found


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if np.array_equal(a, b):
        return True
    x, y = _distinct(shingle_hashes(a, SHINGLE_WORDS)), _distinct(shingle_hashes(b, SHINGLE_WORDS))
    shared = len(x) + len(y) - len(_distinct(np.concatenate([x, y])))
    return shared >= SIMILARITY * (len(x) + len(y) - shared)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values; for few of them, faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of every text."""
    for _, block in text_blocks(texts):
        words = block.word_hashes()
        yield from (words[a:b] for a, b in pairwise(block.word_bounds))


def find_repeated_passages(docs: DataFrame, job: str = "passages") -> DataFrame:
    """One row per passage of at least 50 words that an earlier document (by
    smaller id) holds as well: doc_id, the words ``start`` to ``end`` (the one
    after the last), ``first_doc_id`` that keeps it, and ``cluster``.

    Words compare with A-Z in lower case.  Null ids, null and short texts have
    no rows.  Rows that share an id are not compared with each other."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    anchors = keep_table(passage_anchors(docs), job, "anchors")
    met = [_met_earlier(anchors.filter(f"{side} <> 0"), ["anchor", side], job, side) for side in ("before", "after")]
    compared = _compare(docs, met[0].unionByName(met[1]).distinct(), job, "near")
    found = compared.filter("start is not null")

    # The first holder of an anchor and its side need not hold the rest of the
    # passage.  Where the text around an anchor isn't all found, every run of
    # words there is looked up as a whole, in all documents with that anchor.
    open_anchors = compared.filter("start is null").select(F.explode("anchors").alias("anchor")).distinct()
    around = anchors.join(keep_table(open_anchors, job, "open"), "anchor", "left_semi")
    around = around.groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("places"))
    windows = keep_table(windows_around(docs.join(around, "doc_id")), job, "windows")
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    known = F.exists("_spans", lambda s: (s["start"] <= F.col("place")) & (F.col("place") + MIN_WORDS <= s["end"]))
    more = _met_earlier(windows, ["window"], job, "window").join(spans, "doc_id", "left").filter(~F.coalesce(known, F.lit(False)))
    more = _compare(docs, more.drop("_spans"), job, "whole").filter("start is not null")

    found = keep_table(found.unionByName(more).withColumn("_name", F.array_min("anchors")), job, "found")
    # Passages are named by their smallest anchor, so links between the names
    # that share an anchor give the same clusters as links between all anchors.
    names = found.select(F.explode("anchors").alias("anchor"), "_name").distinct()
    lowest = names.groupBy("anchor").agg(F.min("_name").alias("b"))
    links = names.join(lowest, "anchor").select(F.col("_name").alias("a"), "b").filter("a <> b")
    clusters = connected_components(links).select(F.col("node").alias("_name"), F.col("component").alias("cluster"))
    return found.join(clusters, "_name", "left").select(
        "doc_id", "start", "end", "first_doc_id", F.coalesce("cluster", "_name").alias("cluster")
    )


def _met_earlier(places: DataFrame, key: list[str], job: str, name: str) -> DataFrame:
    """The ``places`` whose ``key`` an earlier document has, with the earliest
    one, ``first_doc_id``, and its first place ``_at``."""
    firsts = places.groupBy(*key).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"), F.min_by("place", F.struct("doc_id", "place")).alias("_at"))
    # As a table, so that a key with very many places is joined in parts.
    firsts = keep_table(firsts.filter("first_doc_id <> _last").drop("_last"), job, f"{name}_firsts")
    return places.join(firsts, key).filter("doc_id <> first_doc_id").select("doc_id", "first_doc_id", "place", "_at", "anchor")


def _compare(docs: DataFrame, met: DataFrame, job: str, name: str) -> DataFrame:
    """Passages around the places where two documents have ``met``, with their
    ``anchors``; and one row per pair, without ``start``, of the anchors whose
    surroundings are not all in one of its passages."""
    places = F.collect_list(F.struct("place", "_at", "anchor")).alias("places")
    pairs = keep_table(met.groupBy("doc_id", "first_doc_id").agg(places), job, f"{name}_pairs")
    involved = pairs.select("doc_id").union(pairs.select("first_doc_id")).distinct()
    texts = keep_table(docs.join(involved, "doc_id", "left_semi"), job, f"{name}_texts")

    def confirm(batch: pa.RecordBatch):
        out: dict[str, list] = {c: [] for c in ("doc_id", "first_doc_id", "start", "end", "anchors")}
        bounds, fields = _lists(batch.column(2))
        places_all, at_all, anchors_all = (f.tolist() for f in fields)
        texts = zip(_words(batch.column(3)), _words(batch.column(4)))
        for doc, first, (a, b), (words, other) in zip(*(batch.column(k).to_pylist() for k in (0, 1)), pairwise(bounds.tolist()), texts):
            places, anchors = places_all[a:b], anchors_all[a:b]
            left = dict(zip(places, anchors))
            found = common_stretches(words, other, list(zip(places, at_all[a:b])))
            for start, end, used in found:
                for column, value in zip(out, (doc, first, start, end, [anchors[k] for k in used])):
                    out[column].append(value)
                for place in {places[k] for k in used}:
                    if start <= max(place + SHINGLE_WORDS - MIN_WORDS, 0) and min(place + MIN_WORDS, len(words)) <= end:
                        left.pop(place, None)
            if left:
                for column, value in zip(out, (doc, first, None, None, sorted(set(left.values())))):
                    out[column].append(value)
        types = dict(zip(out, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))))
        yield {column: pa.array(values, types[column]) for column, values in out.items()}

    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first_doc_id"), F.col("text").alias("_other")), "first_doc_id")
    both = both.select("doc_id", "first_doc_id", "places", "text", "_other")
    compared = map_batches(both, confirm, "doc_id long, first_doc_id long, start long, end long, anchors array<long>")
    return keep_table(compared, job, f"{name}_compared")


def remove_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id and ``text`` of every document without the passages ``found`` in
    it (doc_id, ``start``, ``end``), which may overlap.

    A passage goes with the white space after it.  Where different texts share
    an id, it isn't known whose passages they are, so those texts stay whole."""
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    digest = F.xxhash64("text")
    one_text = docs.groupBy("doc_id").agg(F.min(digest).alias("_a"), F.max(digest).alias("_b")).filter("_a = _b")
    spans = spans.join(one_text, "doc_id", "left_semi")

    def run(batch: pa.RecordBatch):
        texts = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if spans:
                data = np.frombuffer(text.encode(), np.uint8)
                starts = np.append(TextBlock(data, np.array([0, len(data)]), fold=True).starts, len(data))
                stays = np.ones(len(data), bool)
                for span in spans:
                    stays[starts[span["start"]] : starts[span["end"]]] = False
                text = data[stays].tobytes().decode()
            texts.append(text)
        yield {"doc_id": batch.column(0), "text": pa.array(texts, pa.string())}

    rows = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return map_batches(rows, run, "doc_id long, text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return find_repeated_passages(documents(spark, tables_dir))
