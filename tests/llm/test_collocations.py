"""Phrase mining against counting every phrase of every piece."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from quaystone.llm import collocations

SCHEMA = "doc_id long, text string, lang string, key string, times int, words int"


def brute_force(rows, least, top):
    """Every phrase counted in a dictionary, and each rule applied word by word."""
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    result = []
    around = Counter()
    for (lang, *words), a in count.items():
        if a >= least:
            for i in range(len(words)):
                for j in range(i + 1, len(words) + 1):
                    if j - i < len(words):
                        around[lang, *words[i:j]] = max(around[lang, *words[i:j]], a)
    for (lang, *words), a in count.items():
        if a >= least and len(words) > 1 and around[lang, *words] < a:
            cuts = []
            for k in range(1, len(words)):
                l, r = count[lang, *words[:k]], count[lang, *words[k:]]
                cuts.append((1000 * a * total[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            result.append((lang, " ".join(words), a, l, r, total[lang], score))
    result.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    rank = Counter()
    ranked = []
    for lang, *rest in result:
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], *rest))
    return ranked


@pytest.fixture(scope="module")
def made():
    rng = random.Random(3)
    words = ["the", "of", "The", "É", "é", "a\x01", "a", "b", "new", "york", "city", "x\x00y"] + [f"w{i}" for i in range(60)]
    weights = [9, 7, 2, 1, 1, 3, 5, 3, 2, 2, 2, 1] + [0.3] * 60
    texts = []
    for _ in range(150):
        chosen = rng.choices(words, weights, k=rng.randint(0, 60))
        texts.append("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\xa0"]) for w in chosen))
    texts += ["new york city hall steps are wide"] * 25 + ["a a a a a a a"] * 4
    # So many words that products of their numbers leave 32 bits.
    texts.append(" ".join(f"u{i} the of" for i in range(70_000)))
    texts += [None, "", " .. ", "the", " ".join(rng.choices(words, weights, k=20_000))]
    return [(i, t, rng.choice(["en", "en", "en", "é", None])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("least, top", [(20, 2000), (3, 15)])
def test_equals_brute_force(spark, made, least, top):
    docs = spark.createDataFrame([(*r, "k", 1, 2) for r in made], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
    assert got == sorted(brute_force(made, least, top))
    assert got


def test_many_ranges_and_small_slices(spark, made, monkeypatch):
    monkeypatch.setattr(collocations, "SUFFIXES_PER_TASK", 40)
    docs = spark.createDataFrame([(*r, "k", 1, 2) for r in made], SCHEMA)
    got = sorted(tuple(r) for r in collocations.collocations(docs, 10, 500).collect())
    assert got == sorted(brute_force(made, 10, 500))


def test_quicksort_counts_each_beginning():
    rng = np.random.default_rng(1)
    keys = np.zeros((400, 4), np.int32)
    for row in keys:
        row[:rng.integers(1, 5)] = 1
    keys *= rng.integers(1, 5, keys.shape, dtype=np.int32)
    times = rng.integers(1, 4, 400)
    want = Counter()
    for row, n in zip(keys, times):
        for d in range(1, 5):
            if row[d - 1]:
                want[tuple(row[:d])] += n
    got = {tuple(k): n for k, n in collocations.sorted_counts(keys, times, 30)}
    assert all(want[k] == n for k, n in got.items())
    assert {k for k, n in want.items() if n >= 30} <= set(got)


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    rows = [("en", [], 9 * big), ("en", ["a"], big + 1), ("en", ["b"], big), ("en", ["a", "b"], big - 1)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(
        rows, "lang string, words array<string>, times long"))
    found = collocations.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert found["score"] == 1000 * (big - 1) * 9 * big // ((big + 1) * big)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
