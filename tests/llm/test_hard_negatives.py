"""Hard negatives against sorting all rows for each anchor."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaystone.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, id string, slot int"


def brute_force(rows, every, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, label, q in {(i, l, tuple(v)) for i, l, v in whole if i % every == 0}:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, l) for i, l, v in whole if i != anchor)
        for ps, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(-ns, n) for ns, n, l in scored if l != label and 30 * -ps <= 100 * -ns <= 90 * -ps]
            result += [(anchor, p, r, n, -ps, ns) for r, (ns, n) in enumerate(near[:negatives], 1)]
    return sorted(result)


def made(seed, n, width=20, size=0.3):
    """Vectors around a few centres, with copies, odd rows and negative scores."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, size, (4, width))
    rows = [(int(i), int(rng.integers(0, 5)), (centres[rng.integers(0, 4)] + rng.normal(0, size / 2, width)).tolist())
            for i in rng.permutation(n)]
    rows += [(n + i, i % 5, rows[3][2]) for i in range(60)] + [rows[7], rows[8]]
    rows += [(None, 1, rows[0][2]), (9000, None, rows[0][2]), (9010, 1, None), (9020, 1, [None] * width),
             (9030, 1, [math.nan] * width), (9040, 1, [math.inf] * width), (9050, 2, []), (9060, 2, [0.5, -0.5]),
             (9070, 7, rows[1][2])]
    return rows


def mined(spark, rows, every, **settings):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.hard_negatives(frame, F.col("id") % every == 0, **settings).collect())


@pytest.mark.parametrize("size", [0.3, 4e5])
def test_equals_brute_force(spark, size):
    rows = made(1, 500, size=size)
    want = brute_force(rows, 10)
    assert want and mined(spark, rows, 10) == want


def test_anchors_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 9)
    rows = made(2, 200)
    assert mined(spark, rows, 5, positives=2, negatives=3) == brute_force(rows, 5, 2, 3)


def test_bounds_rule_out_pairs_and_lose_none(spark):
    rows = spark.createDataFrame([(*r, "x", 1) for r in made(3, 400, 64)], SCHEMA)
    vectors = hn.Vectors(hn.summarised(rows).toArrow())
    scores = vectors.vector @ vectors.vector.T
    low, high = np.full(len(scores), 50_000), np.full(len(scores), 90_000)
    i, j, score = hn.scored_pairs(vectors, vectors, np.ones(scores.shape, bool), low, high)
    assert (scores[i, j] == score).all()
    inside = (scores >= 50_000) & (scores <= 90_000)
    assert inside.sum() == ((score >= 50_000) & (score <= 90_000)).sum()
    assert inside.sum() <= len(score) < scores.size


def test_no_rows_and_no_anchors(spark):
    assert mined(spark, [(1, 1, [0.5]), (2, 2, [0.5])], 10) == []
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
