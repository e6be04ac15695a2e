"""Hard-negative mining with segment summaries.

For each anchor vector, its best rows of the same label are positives; rows of
other labels that score nearly as high, but not too high, are hard negatives.

Scores are inner products of whole numbers. Every vector is stored with the mean
and the deviation of each of its segments: over a segment of m components, the
product of two vectors is m times the product of their means, give or take m
times the product of their deviations. These bounds are taken over long segments
first, then over short ones, and only pairs that may still enter an anchor's
result are scored exactly.

Anchors are compared with all rows in blocks of at most ``ANCHORS_AT_ONCE``; only
one block and its positives is in the driver's and in a task's memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import stored
from quaystone.session import work_dir

ANCHORS_AT_ONCE = 16_384
SCALE = 256
SHORT, LONG = 4, 16
TILE_ROWS, TILE_ANCHORS = 4096, 1024
LOWEST, LAST_ID = -2 ** 62, 2 ** 63 - 1
SUMMARISED = "id long, label int, vector array<long>, means array<double>, deviations array<double>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summarised(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` with each component x as floor(256 * x), and the
    mean and deviation of each segment of four components.

    Rows with a null id, label, vector or component, or with a component that is
    not finite, are left out. Shorter vectors count as ending in zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                         & F.coalesce(finite, F.lit(False))).select("vec_id", "label", "embedding")
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // LONG) * LONG

    def summarise(batches):
        for batch in batches:
            embedding = batch.column("embedding")
            flat = np.floor(SCALE * embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            vector = np.zeros((len(batch), width))
            vector[np.arange(width) < embedding.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = flat
            parts = vector.reshape(len(batch), -1, SHORT)
            lists = (_lists(x) for x in (vector.astype(np.int64), parts.mean(axis=2), parts.std(axis=2)))
            yield pa.record_batch([batch.column("vec_id").cast(pa.int64()), batch.column("label").cast(pa.int32()), *lists],
                                  names=["id", "label", "vector", "means", "deviations"])

    return rows.mapInArrow(summarise, SUMMARISED)


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.reshape(-1)))


class Vectors:
    """Some rows of ``summarised`` as matrices, with summaries of long segments too."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        rows = pa.table(rows).combine_chunks()
        self.id, self.label = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vector, means, deviations = (
            np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks]).reshape(len(rows), -1)
            for name in ("vector", "means", "deviations"))
        self.norm = np.sqrt((self.vector.astype(np.float64) ** 2).sum(axis=1))
        grouped = means.reshape(len(rows), -1, LONG // SHORT)
        squares = (grouped ** 2 + deviations.reshape(grouped.shape) ** 2).mean(axis=2)
        long_means = grouped.mean(axis=2)
        long_deviations = np.sqrt(np.maximum(squares - long_means ** 2, 0))
        # The last column outweighs rounding in the bounds.
        slack = 1e-7 * self.norm[:, None]
        self.levels = [(LONG, long_means, np.hstack([long_deviations, slack])),
                       (SHORT, means, np.hstack([deviations, slack]))]

    def rows(self, chosen: slice) -> Vectors:
        part = object.__new__(Vectors)
        part.id, part.label, part.vector, part.norm = (
            x[chosen] for x in (self.id, self.label, self.vector, self.norm))
        part.levels = [(m, means[chosen], deviations[chosen]) for m, means, deviations in self.levels]
        return part


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``."""
    if len(i) * 64 > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("pd,pd->p", a[i], b[j])


def scored_pairs(anchors: Vectors, rows: Vectors, allowed: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of the ``allowed`` pairs (anchors by rows) whose score may
    lie from the anchor's ``low`` to its ``high``; none that does is missing."""
    i, j = np.nonzero(allowed)
    for (m, means, deviations), (_, row_means, row_deviations) in zip(anchors.levels, rows.levels):
        middle = m * _products(means, row_means, i, j)
        reach = m * _products(deviations, row_deviations, i, j)
        near = (middle + reach >= low[i]) & (middle - reach <= high[i])
        i, j = i[near], j[near]
    # Doubles are exact up to 2**53, and fast.
    exact = np.float64 if anchors.norm.max(initial=0) * rows.norm.max(initial=0) < 2 ** 52 else np.int64
    return i, j, _products(anchors.vector.astype(exact), rows.vector.astype(exact), i, j).astype(np.int64)


class Best:
    """The first ``keep`` rows of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, keep: int):
        self.score = np.full((slots, keep), LOWEST, np.int64)
        self.id = np.full((slots, keep), LAST_ID, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        last, last_id = self.score[slot, -1], self.id[slot, -1]
        enters = (score > last) | (score == last) & (row_id < last_id)
        slot, score, row_id = slot[enters], score[enters], row_id[enters]
        touched, keep = np.unique(slot), self.score.shape[1]
        slot = np.concatenate([np.repeat(touched, keep), slot])
        score = np.concatenate([self.score[touched].reshape(-1), score])
        row_id = np.concatenate([self.id[touched].reshape(-1), row_id])
        order = np.lexsort((row_id, -score, slot))
        slot, score, row_id = slot[order], score[order], row_id[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < keep
        self.score[slot[kept], place[kept]] = score[kept]
        self.id[slot[kept], place[kept]] = row_id[kept]

    def found(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.score > LOWEST)
        return pa.record_batch({"slot": pa.array(slot), "id": pa.array(self.id[slot, place]),
                                "score": pa.array(self.score[slot, place])})


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
    """Rows a few at a time, first very few: what they leave in the slots rules out most others."""
    size = 64
    for batch in batches:
        rows, first = Vectors(batch), 0
        while first < len(batch):
            yield rows.rows(slice(first, first + size))
            first, size = first + size, min(2 * size, TILE_ROWS)


def _search(anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, keep: int) -> Callable:
    """A task's part of the search: for each anchor and each of its ranges of scores
    (columns of ``low`` and ``high``), the first ``keep`` rows within the range."""
    def search(batches):
        ranges = low.shape[1]
        best = Best(low.size, keep)
        for rows in _tiles(batches):
            for first in range(0, len(anchors.id), TILE_ANCHORS):
                part = slice(first, first + TILE_ANCHORS)
                some = anchors.rows(part)
                allowed = (some.label[:, None] == rows.label) == same_label
                allowed &= some.id[:, None] != rows.id
                least = np.maximum(low[part], best.score[:, -1].reshape(low.shape)[part])
                i, j, score = scored_pairs(some, rows, allowed, least.min(axis=1), high[part].max(axis=1))
                for r in range(ranges):
                    inside = (score >= least[i, r]) & (score <= high[part][i, r])
                    best.add((first + i[inside]) * ranges + r, score[inside], rows.id[j[inside]])
        yield best.found()
    return search


def _share(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of the scores, rounded down, without a product that leaves 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` of all tasks' rows for each slot, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the
    first ``negatives`` rows of other labels that score from ``low_percent`` to
    ``high_percent`` of the positive's score.

    ``is_anchor`` is a condition on ``id`` and ``label``. Higher scores come first, then smaller
    ids. Rows that share the anchor's id are never its partners; an anchor repeated
    with equal values is answered once, other repeated rows count each time.
    Scores must fit a long."""
    spark = vectors.sparkSession
    rows = stored(summarised(vectors), "vector-summaries")
    anchors = stored(rows.where(is_anchor).distinct(), "anchors")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    path = work_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    schema = "slot long, id long, score long"
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(some):
            continue
        some = Vectors(some)
        any_score = np.full((len(some.id), 1), LOWEST + 1), np.full((len(some.id), 1), -LOWEST)
        found = _first(rows.mapInArrow(_search(some, *any_score, True, positives), schema), positives).toArrow()
        slot, place = found["slot"].to_numpy(), found["rank"].to_numpy() - 1
        ids = np.zeros((len(some.id), positives), np.int64)
        # An anchor with fewer positives has empty ranges.
        scores, low, high = ids.copy(), np.full(ids.shape, -LOWEST), np.full(ids.shape, LOWEST)
        ids[slot, place], scores[slot, place] = found["id"].to_numpy(), found["score"].to_numpy()
        low[slot, place] = -_share(-scores[slot, place], low_percent)
        high[slot, place] = _share(scores[slot, place], high_percent)
        pairs = spark.createDataFrame(pa.table({
            "slot": np.arange(ids.size), "anchor_id": np.repeat(some.id, positives),
            "positive_id": ids.reshape(-1), "positive_score": scores.reshape(-1)}))
        nearest = _first(rows.mapInArrow(_search(some, low, high, False, negatives), schema), negatives)
        (nearest.join(F.broadcast(pairs), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path)
