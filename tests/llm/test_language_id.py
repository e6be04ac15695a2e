"""Language identification on made-up languages, and its scores against
counting by hand."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaystone.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string, guess int"
ENDINGS = {"aa": ["ing", "ed", "th"], "bb": ["heit", "ung", "ß"], "cc": ["ción", "dad", "os"]}


def sentence(rng, lang, words):
    return " ".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") + rng.choice("lmnr") + rng.choice(ENDINGS[lang])
                    for _ in range(words))


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(9)
    return [(i, sentence(rng, lang := rng.choice(["aa", "aa", "bb", "cc"]), 40), lang) for i in range(150)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(3)


def identified(spark, rows, model):
    found = language_id.identify(frame(spark, rows), model).select("row.doc_id", "row.guess", "lang_pred", "score")
    return {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()}


def test_held_out_accuracy(spark, examples):
    model = language_id.train(frame(spark, examples))
    assert model.langs[0] == "aa" and set(model.langs) == set(ENDINGS)
    rng = random.Random(10)
    tests = [(i, sentence(rng, lang, rng.randint(2, 30)).title(), lang) for i, lang in enumerate([*ENDINGS] * 60)]
    found = identified(spark, tests, model)
    assert sum(found[i][0] == lang for i, _, lang in tests) >= 0.98 * len(tests)
    assert all(1 / 3 <= score <= 1 for _, score in found.values())


def test_known_words_then_ever_shorter_groups(spark, examples):
    model = language_id.train(frame(spark, examples), max_words=90)
    words = {lang: Counter(w for _, t, l in examples if l == lang for w in t.split()) for lang in model.langs}
    groups = {lang: Counter(f" {w} "[i:i + n] for w in words[lang].elements() for n in range(1, 6)
                            for i in range(len(w) + 3 - n)) for lang in model.langs}

    def expected(counts, gram):
        return [math.log((counts[l][gram] + 0.5) / (words[l].total() + 1)) for l in model.langs]

    assert 0 < len(model.words) <= 90
    for word in model.words:
        assert np.allclose(model.score(word), expected(words, word), atol=1e-4)
    assert np.allclose(model.score("xxxciónxx"), expected(groups, "xción"[1:]), atol=1e-4)
    assert np.allclose(model.score("qqßqq"), expected(groups, "ß"), atol=1e-4)
    assert not model.score("漢字").any()


def test_odd_texts(spark, examples):
    odd = [(-1, None, "aa"), (-2, "", "bb"), (-3, "12 ½ ² _ !", "cc"), (-4, "漢字", None), (-5, "\x00", None),
           (-6, "lading " * 300_000, None), (-7, "BALHEIT", None), (-7, "BALHEIT", None)]
    found = identified(spark, odd, language_id.train(frame(spark, examples + odd[:3] + [(1, "unmarked text", None)])))
    assert {i for i, f in found.items() if f == ("und", 0.0)} == {-1, -2, -3, -5}
    assert found[-4][0] == "aa" and found[-6][0] == "aa" and found[-7][0] == "bb"


def test_nothing_to_learn_from(spark):
    model = language_id.train(spark.createDataFrame([], SCHEMA))
    assert identified(spark, [(1, "some text", "aa")], model) == {1: ("und", 0.0)}
    assert language_id.identify(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_held_out_fifth(spark):
    held = spark.range(2000).where(~language_id.in_training(F.col("id"))).count()
    assert 300 < held < 500
