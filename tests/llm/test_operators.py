"""Training-data operators on small rows made up for the tests, against
brute-force versions, the tokenizer itself and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventflow.llm import bpe, fingerprints, language_model, line_chunks, mixing, near_duplicates, passages, quality
from eventflow.llm import token_counts, toxicity
from eventflow.llm.common import text_blocks
from eventflow.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bucket int"


def made_up_text(seed: int, n: int) -> str:
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(n)]
    return "".join(w + ("\n" if r.random() < 0.1 else " ") for w in words)


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, copies, and extra
    columns named like those the operators add."""
    long_text, base = made_up_text(1, 30_000), made_up_text(2, 200)
    edited = base.split(" ")
    edited[20] = "changed"
    texts = [None, "", " \n\t", "one", "Été́ <|endoftext|>  x", base, " ".join(edited), base, long_text, long_text]
    texts += [made_up_text(i, 120) + base + made_up_text(i + 50, 90) for i in range(3, 6)]
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or ""), "x", 1) for i, t in enumerate(texts)]
    rows += [rows[5], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_mix_takes_each_budget_exactly(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == round(own[0].target)
        assert all(0 <= r.taken <= 3 * r["size"] for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    again = mixing.mix_sources(docs).collect()
    key = lambda r: (str(r.doc_id), r.text or "", r.taken)
    assert sorted(map(key, again)) == sorted(map(key, rows))


def test_mixed_texts_hold_the_words_taken(docs):
    mixed = mixing.mixed_texts(docs)
    assert mixed.columns == docs.columns
    n_words = sum(len(WORDS.findall(r.text or "")) for r in mixed.collect())
    assert n_words == sum(r.taken for r in mixing.mix_sources(docs).collect())


def test_encoding_equals_the_library(docs, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    got = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in bpe.encode_texts(docs, tokenizer_path).collect())
    want = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_encoding_repairs_joins_that_differ(tokenizer_path):
    encoder = bpe.TextEncoder(bpe.read_tokenizer(tokenizer_path))
    texts = [made_up_text(9, 2000), "", "one", "one two"]
    [(_, block)] = text_blocks(pa.array(texts), fold=False)
    right = encoder.encode(block)
    assert right.ids.tolist() == [i for t in texts for i in encoder.tokenizer.encode(t, add_special_tokens=False).ids]
    assert encoder.count(block).tolist() == np.diff(right.bounds).tolist()
    # Pretend that no two chunks may be joined as they are.
    encoder.joins[:] = bpe.DIFFERS
    encoder.ids[:] = 0
    again = encoder.encode(block)
    assert again.ids[: right.bounds[1]].tolist() == right.ids[: right.bounds[1]].tolist()
    assert encoder.count(block).tolist() == np.diff(right.bounds).tolist()


def test_encoding_forgets_chunks_when_full(tokenizer_path, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_CHUNKS", 300)
    encoder = bpe.TextEncoder(bpe.read_tokenizer(tokenizer_path))
    for seed in range(5):
        text = made_up_text(seed, 700)
        [(_, block)] = text_blocks(pa.array([text]), fold=False)
        assert encoder.encode(block).ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_of_other_tokenizers(spark, docs, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, path, scratch + "/cache").collect())
    assert got == Counter((r.doc_id, count(r.text or "")) for r in docs.collect())


def test_token_counts_encode_only_what_is_new(spark, docs, tokenizer_path, scratch):
    cache = scratch + "/cache"
    counted = token_counts.count_tokens(docs, tokenizer_path, cache)
    encoded = bpe.encode_texts(docs, tokenizer_path)
    assert Counter((r.doc_id, r.n_tokens) for r in counted.collect()) == Counter((r.doc_id, r.n_tokens) for r in encoded.collect())
    distinct = len({r.text or "" for r in docs.collect()})
    assert spark.read.parquet(cache).count() == distinct
    token_counts.count_tokens(docs, tokenizer_path, cache).count()
    assert spark.read.parquet(cache).count() == distinct


def _similar_groups(rows, size):
    sets = []
    for r in rows:
        words = [w.lower() for w in WORDS.findall(r.text or "")]
        k = min(size, len(words))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    return Counter((r.doc_id, len(s), ids[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    got = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == _similar_groups(docs.collect(), size)


def test_near_duplicates_find_links_beside_the_centre(spark):
    # A chain made up for the test: each text is like the next one only.
    words = made_up_text(3, 400).split()
    rows = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(30)]
    chain = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(chain, 2).collect()} == {0}


def test_passages_in_other_text_are_found(docs):
    found = passages.find_repeated_passages(docs).collect()
    texts = {r.doc_id: [w.lower() for w in WORDS.findall(r.text or "")] for r in docs.collect()}
    assert {10, 11, 12, 6, 7, 9} == {r.doc_id for r in found}
    for r in found:
        assert r.first_doc_id < r.doc_id and r.end - r.start >= 50
        middle = " ".join(texts[r.doc_id][r.start + 25 : r.start + 40])
        assert middle in " ".join(texts[r.first_doc_id])


def _covered(found, doc_id):
    return {k for r in found if r.doc_id == doc_id for k in range(r.start, r.end)}


def test_passages_are_found_behind_earlier_holders_of_their_phrases(spark):
    # Made up: earlier texts hold each half of a passage, but none holds all of it.
    own = lambda seed: made_up_text(seed, 60).split()
    rows, n = [], 30
    for i in range(n):
        passage = made_up_text(1000 + i, 56).split()
        parts = [passage[:30], passage[26:], passage, passage]
        rows += [(k * n + i, " ".join(own(2000 + 10 * i + k) + part + own(5000 + 10 * i + k))) for k, part in enumerate(parts)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(_covered(found, 3 * n + i) >= set(range(60, 116)) for i in range(n))
    assert {r.doc_id // n for r in found} == {3}


def test_every_copy_of_a_passage_in_a_text_is_found(spark):
    passage, own = made_up_text(1, 80).split(), [made_up_text(i, 60).split() for i in range(2, 7)]
    rows = [(1, " ".join(own[0] + passage + own[1])), (2, " ".join(own[2] + passage + own[3] + passage + own[4]))]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert _covered(found, 2) >= {*range(60, 140), *range(200, 280)}


def test_an_edited_copy_is_compared_once_for_all_its_places(monkeypatch):
    # Made up: every eighth word differs, which is too much for a repeated passage.
    a = np.arange(800, dtype=np.uint64)
    b = np.where(a % 8 == 7, a + np.uint64(1000), a)
    compared, similar = [], passages._similar
    monkeypatch.setattr(passages, "_similar", lambda x, y: compared.append((len(x), len(y))) or similar(x, y))
    places = [(i, i) for i in range(800) if i % 8 < 3]
    assert passages.common_stretches(a, b, places) == []
    assert compared == [(799, 799)]


def test_anchors_are_the_smallest_shingles_of_each_text_alone(spark):
    # Made up: texts around the shortest length, and one that repeats few words.
    texts = [made_up_text(i, n) for i, n in enumerate((300, 49, 50, 0, 51, 3, 120))] + ["a b a c " * 40, None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    want = set()
    for doc, text in enumerate(texts):
        for _, block in text_blocks(pa.array([text])):
            shingles = passages.shingle_hashes(block.word_hashes(), 5)
            for band in range(passages.BANDS if len(block.starts) >= 50 else 0):
                ranked = passages.mix64(shingles + np.uint64(band + 1)).tolist()
                for i in range(len(ranked) - passages.WINDOW + 1):
                    want.add((doc, min(range(i, i + passages.WINDOW), key=ranked.__getitem__)))
    got = passages.passage_anchors(rows).collect()
    assert len(got) == len(want) and {(r.doc_id, r.place) for r in got} == want


def test_copies_are_one_cluster_without_links(spark, monkeypatch):
    # Made up: two texts with several copies each.
    rows = [(i, made_up_text(1 + i % 2, 120)) for i in range(8)]
    links, components = [], passages.connected_components
    monkeypatch.setattr(passages, "connected_components", lambda given: links.append(given.count()) or components(given))
    found = passages.find_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    clusters = {(r.doc_id % 2, r.cluster) for r in found}
    assert {r.doc_id for r in found} == set(range(2, 8)) and len(clusters) == len({c for _, c in clusters}) == 2
    assert links == [0]


def test_found_passages_are_removed_once(spark):
    # Made up: overlapping spans, a span at the end, and two texts with one id.
    rows = [(1, "Été b  c\nd e f"), (2, "a b c"), (3, "a b"), (3, "c d"), (4, None), (None, "a b")]
    found = spark.createDataFrame([(1, 1, 3), (1, 2, 4), (2, 1, 3), (3, 0, 1)], "doc_id long, start long, end long")
    got = passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), found)
    want = [(1, "Été e f"), (2, "a "), (3, "a b"), (3, "c d"), (4, None), (None, "a b")]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_repeated_lines_go_and_first_ones_stay(spark, docs):
    got = line_chunks.remove_repeated_lines(docs)
    assert got.columns[: len(docs.columns)] == docs.columns and got.count() == docs.count()
    rows = {(r.doc_id, r.size): r for r in got.collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert rows[8, "x"].text == before[8] and rows[5, "x"].text == before[5]
    assert rows[9, "x"].removed_lines > 0.8 * before[9].count("\n")
    # Nothing is left of exact copies.
    assert rows[7, "x"].text == rows[9, "x"].text == ""
    for r in got.collect():
        assert len(r.text or "") + r.removed_chars == len(before[r.doc_id] or "") or r.doc_id is None
        assert r.removed_lines == 0 or not r.text or set(r.text.split("\n")) <= set(before[5 if r.doc_id is None else r.doc_id].split("\n"))


def test_copies_after_other_texts_are_cut_alike(spark):
    # Made up: three copies of each short text, after different texts of one partition.
    rows = []
    for k in range(3):
        for i in range(40):
            rows += [(1000 * k + 2 * i, f"{k} stands before {i}"), (1000 * k + 2 * i + 1, f"first {i}\nsecond {i}\nthird {i}")]
    got = line_chunks.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    left = {r.doc_id: r.text for r in got.collect()}
    assert all(left[i] == text for i, text in rows[:80])
    assert all(left[1000 + i] == left[2000 + i] for i in range(1, 80, 2))
    assert any(left[1000 + i] != left[i] for i in range(1, 80, 2))


def test_every_repeated_passage_of_two_lines_or_more_goes(spark):
    # Made up: passages of 2 to 5 lines between lines of each text's own.
    passage = lambda n: [f"line {k} of passage {n}" for k in range(2 + n % 4)]
    own = lambda i, n: [f"own {i} {k}" for k in range(n)]
    rows = [(i, "\n".join(own(i, 2) + passage(i % 50) + own(-1 - i, i % 3))) for i in range(150)]
    rows += [(200, "x\nx\nx"), (201, "y\ny\ny\ny\nend"), (202, "a\n\nb\nc"), (203, "own\na\n\nb\nd"), (204, "c\nd\na")]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows[:150]:
        left = text if i < 50 else "\n".join(own(i, 2) + own(-1 - i, i % 3))
        assert got[i].text == left and got[i].removed_lines == (0 if i < 50 else 2 + i % 50 % 4)
    assert [got[i].text for i in range(200, 205)] == ["x\nx\nx", "y\ny\nend", "a\n\nb\nc", "own\nd", "c\nd\na"]
    assert [got[i].removed_lines for i in range(200, 205)] == [0, 2, 0, 3, 0]


def test_fingerprints_add_up_over_paragraphs():
    parts = [made_up_text(i, 40).replace("\n", " ") for i in range(4)]
    one = lambda text: fingerprints.paragraph_sums(pa.array([text]))[0]
    assert (one("\n".join(parts)) == one("\n".join(parts[::-1]))).all()
    assert (one("\n".join(parts[:3])) + one(parts[3]) == one("\n".join(parts))).all()
    assert (one("\n".join(parts)) != one("\n".join(parts[:3]))).any()
    assert (fingerprints.unpack_fingerprint(fingerprints.pack_fingerprint(one(parts[0]))) == one(parts[0])).all()


def test_edited_copies_follow_descending_ids(spark):
    rows = [(i * i, made_up_text(i, 30 + i) if i else "") for i in range(60)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, reverse=True)
    for (i, text), (_, following) in zip(order, order[1:] + order[:1]):
        n = len(text) // 3
        assert got[i].edited_sha256 == hashlib.sha256((text[: len(text) - n] + following[:n]).encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_next <= 1
        assert not text or got[i].near_edited > 0.4 > got[i].near_next


def test_quality_measures_equal_brute_force(docs):
    got = Counter((r.doc_id, *(r[m] for m in quality.MEASURES[:5])) for r in quality.rule_ledger(docs).collect())
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        n = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        want[r.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want


def test_ablation_counts_rules_that_fail_alone(docs):
    ledger = quality.rule_ledger(docs)
    mask = quality.mask_of(quality.POLICIES["2"])
    failures = [r.failures & mask for r in ledger.collect()]
    for r in quality.rule_ablation(ledger, "2").collect():
        bit = quality.mask_of((r.rule,))
        assert (r.failed, r.failed_alone) == (sum(f & bit != 0 for f in failures), failures.count(bit))


def test_segments_have_the_highest_scores():
    rng = np.random.default_rng(4)
    for _ in range(200):
        scores = rng.integers(-4, 5, 12).astype(float)
        sums = {(i, j): scores[i:j].sum() for i in range(12) for j in range(i + 1, 13)}
        found = toxicity.maximal_segments(scores)
        assert max((s for *_, s in found), default=0) == max(0, *sums.values())
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_toxic_documents_are_told_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.toxic for r in read_table(spark, tables, "labels").collect()}
    held = [r for r in toxicity.judge_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.9


def test_language_model_beats_word_frequencies(spark, data_root):
    rows = language_model.score_documents(spark, os.path.join(data_root, "sf0.01")).collect()
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_is_normalised():
    model = language_model.initial_model(np.arange(50, dtype=np.uint64), np.arange(1, 51), 10, 2000)
    near, far, normaliser = language_model.normalised_tables(model)
    total = np.exp(near[3] + far[7] - normaliser[3, 7]).sum()
    assert total == pytest.approx(1, abs=1e-4)


def test_second_policy_reads_no_text(spark, docs, scratch):
    path = scratch + "/ledger"
    strict = quality.apply_policy(quality.stored_ledger(docs, path), "2").filter("kept").count()
    # The ledger answers for the documents even where they can't be read any more.
    unreadable = docs.withColumn("text", F.raise_error(F.lit("read again")).cast("string"))
    ledger = quality.stored_ledger(unreadable, path)
    assert quality.apply_policy(ledger, "2").filter("kept").count() == strict
    assert quality.apply_policy(ledger, "1").filter("kept").count() >= strict > 0
    assert quality.rule_ablation(ledger, "2").count() == len(quality.RULES)


def test_texts_without_blanks_pass_the_word_length(spark):
    rows = [(1, "\u4e2d\u6587" * 40 + " " + "\u6587" * 30), (2, "x" * 300)]
    ledger = quality.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string"))
    failed = F.col("failures").bitwiseAND(F.lit(quality.mask_of(("word_length",)))) != 0
    assert [r.doc_id for r in ledger.filter(failed).collect()] == [2]


def test_calibration_sees_all_passages(spark):
    # Toxic and clean texts differ only in how many short insults they hold,
    # which are made up for the test.
    rng = random.Random(4)
    plain = lambda n: " ".join(rng.choice(["sun", "road", "tree", "lake", "wind"]) for _ in range(n))
    rows = [(i, " ".join(plain(12) + (" grobian" if i % 2 else "") for _ in range(120)), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[i] for i in range(1, 240, 2)) > 0.5 > max(scores[i] for i in range(0, 240, 2))


def _alike(a: str, b: str) -> float:
    first, second = (fingerprints.paragraph_sums(pa.array([t])) for t in (a, b))
    return float(fingerprints.likeness(first, second)[0])


def test_likeness_of_edited_texts():
    words = made_up_text(21, 600).split()
    other = made_up_text(22, 600).split()
    for join in (" ".join, "\n".join, "".join):
        own, edited = join(words), join(words[:400] + other[:200])
        assert 0.5 < _alike(own, edited) < 0.85
        assert _alike(own, join(other)) < 0.25
    # A phrase repeated in the new part doesn't hide what is equal.
    assert _alike(" ".join(words), " ".join(words[:400] + ["buy", "now"] * 200)) > 0.5
    assert _alike("short text of six words here", "short text of six changed thing") > 0.3


def test_fingerprints_of_texts_without_content(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", None])], "doc_id long, text string").coalesce(1)
    got = fingerprints.compare_with_edits(rows).collect()
    assert sorted(r.doc_id for r in got) == [0, 1, 2]
    assert {(r.n_chars, r.near_edited, r.near_next, r.fingerprint == r.edited_fingerprint) for r in got} == {(0, 1.0, 1.0, True)}


def test_every_operator_takes_odd_and_empty_tables(spark, docs, nothing, tokenizer_path, scratch):
    labels = spark.createDataFrame([(5, 1), (8, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for table, n in ((docs, docs.count()), (nothing, 0)):
        model = toxicity.learn_toxicity(table, labels)
        assert toxicity.score_toxicity(table, model).count() == n
        assert toxicity.without_toxic(table, toxicity.learn_toxicity(table, labels.limit(0))).count() == n
        assert language_model.score_texts(table, F.lit(True)).count() == n
        assert language_model.score_texts(table, F.lit(False)).count() == n
        assert fingerprints.compare_with_edits(table).count() == n
        assert fingerprints.fingerprint_documents(table).count() == n
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0
    assert mixing.mixed_texts(nothing).count() == line_chunks.remove_repeated_lines(nothing).count() == 0
    assert passages.find_repeated_passages(nothing).count() == quality.rule_ledger(nothing).count() == 0
    assert token_counts.count_tokens(nothing, tokenizer_path, scratch + "/none").count() == 0


def test_pipeline_keeps_one_of_each_group(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "line_dedup", "near_dedup", "source_mix", "bpe"]
    rows = corpus_pipeline.run(spark, tables).collect()
    assert rows and all(len(r.ids) == r.n_tokens for r in rows)
