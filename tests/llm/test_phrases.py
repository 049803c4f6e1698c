"""Collocation mining against counting every run of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from eventflow.llm.phrases import Summary, add_up, collocations
from tests.conftest import read_rows

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def every_run(rows, most_words=3):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for n in range(1, most_words + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts, total


def expected(rows, least=10, top=2000):
    counts, total = every_run(rows)
    found = {}
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000000 * a * a // (l * r), k, l, r))
            found[lang, words] = (a, *min(cuts))
    covered = set()
    for (lang, words), (longer, *_) in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                if 100 * longer >= 50 * found[lang, words[i : i + n]][0]:
                    covered.add((lang, words[i : i + n]))
    out = []
    for of in {lang for lang, _ in found}:
        best = [(-s, -a, " ".join(w).encode(), l, r) for (lang, w), (a, s, _, l, r) in found.items() if lang == of and (lang, w) not in covered]
        for rank, (s, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((of, rank, phrase.decode(), -a, l, r, total[of], -s))
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    return sorted(tuple(r) for r in collocations(docs, **options).collect())


def test_odd_texts(spark):
    rows = [("New York, new\tyork  city. NEW YORK", "en")] * 6 + [("new york city hall é😀 ü", "en")] * 9
    rows += [(None, "en"), ("", None), ("a b", None), ("a  b\na b", None), ("a b\x0ba b c", "und")] * 5
    rows += [("x " * 30_000, "en"), ("one two" * 3 + " one two", ""), ("Ä ä Ä ä " * 12, "de fr")]
    got = mined(spark, rows)
    assert got == expected(rows) and len(got) == 5
    assert mined(spark, rows, top=2) == expected(rows, top=2)


def test_no_rows_and_extra_columns(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    docs = spark.createDataFrame([("good day", "en", 1, "x")] * 12, "text string, lang string, a int, phrase string")
    assert [tuple(r) for r in collocations(docs).collect()] == [("en", 1, "good day", 12, 12, 12, 24, 1000000)]


def test_whole_corpus(spark, tables):
    rows = [(r["text"], r["lang"]) for r in read_rows(tables, "documents")]
    assert mined(spark, rows) == expected(rows)


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(5)
    stream = np.concatenate([rng.integers(0, 1 << 40, 30_000), np.repeat(rng.integers(0, 1 << 40, 200), 10)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 40):
        summary.add(*add_up(part, np.ones(len(part), np.int64)))
    left = summary.at_least(10)
    keys, counts = np.unique(stream, return_counts=True)
    assert summary.subtracted > 0 and len(left) <= summary.capacity
    assert set(keys[counts >= 10]) <= set(left)
