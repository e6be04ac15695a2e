"""Removal of passages that repeat an earlier document.

A passage is a run of 50 words. A word goes if it lies in a run whose words also
stand, in the same order, in a document with a smaller id.

Comparing every run would shuffle one row per word. Instead, only shorter
windows are compared, and only those at anchor positions: positions whose
remainder modulo the period is in a difference cover. For any two places of a
50-word run, a shift smaller than the period makes both an anchor, so the run
always shares an anchor window. Documents are then extended around their shared
anchors: just the 50-word runs over these are compared.

Whole documents that copy an earlier one are found by a digest and take no part.
Each task first settles what repeats within its own texts and sends one row for
it, so a passage found in a third of all documents never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.exact_dedup import WHITE_SPACE, copy_groups
from quaystone.llm.tables import documents, stored

RUN_WORDS = 50
# Every remainder modulo 31 is a difference of two of these.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
ANCHOR_WORDS = RUN_WORDS - PERIOD + 1
TASK_WORDS = 2_000_000
# Odd multipliers of the two parts of a run's hash.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word between white space; none for null."""
    words = text.encode("utf-8", "replace").split() if text else []
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int, multiplier: int) -> np.ndarray:
    """A hash of each run of ``length`` words, built by doubling."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    power, block, width = multiplier, words, 1
    total, done, scale = np.zeros(len(words), np.uint64), 0, 1
    while True:
        if length & width:
            tail = block[done:]
            total = total[:len(tail)] + np.uint64(scale) * tail
            scale, done = scale * power % 2 ** 64, done + width
        if done == length:
            return total ^ (total >> np.uint64(29))
        block = block[:-width] + np.uint64(power) * block[width:]
        power, width = power * power % 2 ** 64, 2 * width


def _settle(doc: np.ndarray, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes. Returns the sorting order and, in that order, the
    smallest document of each row's group and whether the row is the group's
    first."""
    order = np.lexsort((doc, *hashes))
    first = np.ones(len(order), bool)
    first[1:] = np.any([h[order][1:] != h[order][:-1] for h in hashes], axis=0)
    least = doc[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    return order, least, first


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows as tuples, ``doc_id`` and text first, in lists of about ``TASK_WORDS``
    words; without rows whose first or last field is null."""
    rows, size = [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            row = tuple(c[i].as_py() for c in batch.columns)
            if None in (row[0], row[-1]):
                continue
            rows.append(row)
            size += len(row[1])
            if size > 6 * TASK_WORDS:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _own_keys(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A key for each row alone, to spread rows that need no comparison."""
    return (key ^ doc.view(np.uint64)) * np.uint64(MULTIPLIERS[1]) + at.astype(np.uint64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor windows: ``key`` (the hash), ``doc``, the first word ``at`` and
    ``known``, true if another document of the task has the window. Of known
    rows only the first of a group keeps the group's key, to tell other tasks."""
    inside = np.isin(np.arange(PERIOD), COVER)
    for rows in _chunks(batches):
        keys, docs, ats = [], [], []
        for doc, text in rows:
            found = run_hashes(word_hashes(text), ANCHOR_WORDS, MULTIPLIERS[0])
            at = np.flatnonzero(np.resize(inside, len(found)))
            keys.append(found[at])
            docs.append(np.full(len(at), doc, np.int64))
            ats.append(at.astype(np.int32))
        if not any(map(len, docs)):
            continue
        key, doc, at = map(np.concatenate, (keys, docs, ats))
        order, least, first = _settle(doc, key)
        key, doc, at = key[order], doc[order], at[order]
        group = np.cumsum(first) - 1
        most = doc[np.append(np.flatnonzero(first)[1:], len(doc)) - 1][group]
        known = least != most
        key = np.where(known & ~first, _own_keys(key, doc, at), key)
        yield pa.record_batch({"key": key.view(np.int64), "doc": doc, "at": at, "known": known})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs over shared anchors: a 96-bit hash ``high, low``, ``doc``, the
    first word ``at`` and ``known``, true if a smaller document of the task has
    the run. Known rows get a key of their own."""
    for rows in _chunks(batches):
        highs, lows, docs, ats = [], [], [], []
        for doc, text, anchors in rows:
            words = word_hashes(text)
            n = max(len(words) - RUN_WORDS + 1, 0)
            edge = np.zeros(len(words) + 1, np.int32)
            anchor = np.asarray(anchors)
            np.add.at(edge, np.maximum(anchor - PERIOD + 1, 0), 1)
            np.add.at(edge, anchor + 1, -1)
            at = np.flatnonzero(np.cumsum(edge)[:n])
            highs.append(run_hashes(words, RUN_WORDS, MULTIPLIERS[0])[at])
            lows.append((run_hashes(words, RUN_WORDS, MULTIPLIERS[1])[at] >> np.uint64(32)).astype(np.uint32))
            docs.append(np.full(len(at), doc, np.int64))
            ats.append(at.astype(np.int32))
        if not any(map(len, docs)):
            continue
        high, low, doc, at = map(np.concatenate, (highs, lows, docs, ats))
        order, least, _ = _settle(doc, low, high)
        high, low, doc, at = high[order], low[order], doc[order], at[order]
        known = doc > least
        high = np.where(known, _own_keys(high, doc, at), high)
        yield pa.record_batch({"high": high.view(np.int64), "low": low.view(np.int32), "doc": doc,
                               "at": at, "known": known})


def _copied(docs: DataFrame) -> DataFrame:
    """``copy``: the ids of documents with the same words as a smaller one."""
    words = F.trim(F.regexp_replace("text", WHITE_SPACE, " "))
    keyed = stored(docs.where("doc_id is not null and text is not null")
                   .select("doc_id", F.sha2(words, 256).alias("digest")), "word-digests")
    return copy_groups(keyed).where("doc_id <> keep_id").select(F.col("doc_id").alias("copy")).distinct()


def trim(text: str | None, runs: list[int] | None, copied: bool) -> tuple[str, int, int]:
    """The words outside the runs, joined by one space; the number of words; and
    the number removed. A copied text of at least one run goes as a whole."""
    words = text.encode("utf-8", "replace").split() if text else []
    last = len(words) - RUN_WORDS
    starts = np.arange(last + 1) if copied else np.unique(np.asarray(runs if runs is not None else [], np.int64))
    starts = starts[starts <= last]
    edge = np.zeros(len(words) + 1, np.int32)
    edge[starts] += 1
    edge[starts + RUN_WORDS] -= 1
    kept = [w for w, hit in zip(words, np.cumsum(edge).tolist()) if not hit]
    return b" ".join(kept).decode("utf-8"), len(words), len(words) - len(kept)


def trim_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``trimmed``: the ``text`` that is left of each
    document, its ``n_words`` before, and ``n_removed``.

    A null text has no words. Rows without an id are compared with none, and
    rows that share an id do not count as repeating each other; they should
    share their text, as what is found in one is removed from all."""
    by_key, by_run = Window.partitionBy("key"), Window.partitionBy("high", "low")
    # All joins shuffle the texts by the same key, so they are shuffled once and
    # read three times. Left joins keep the text side the same in all of them.
    texts = docs.join(_copied(docs).hint("merge"), F.col("doc_id") == F.col("copy"), "left")
    alone = F.when(F.col("copy").isNull(), F.col("text"))
    shared = (texts.select("doc_id", alone).mapInArrow(_anchors, "key long, doc long, at int, known boolean")
              .withColumn("met", F.min("doc").over(by_key) < F.max("doc").over(by_key))
              .where("known or met").groupBy("doc").agg(F.collect_list("at").alias("anchors")))
    runs = (texts.join(shared.hint("merge"), F.col("doc_id") == F.col("doc"), "left")
            .select("doc_id", F.when(F.col("anchors").isNotNull(), F.col("text")), "anchors")
            .mapInArrow(_runs, "high long, low int, doc long, at int, known boolean")
            .withColumn("least", F.min("doc").over(by_run)).where("known or least < doc")
            .groupBy("doc").agg(F.collect_list("at").alias("runs")))
    trimmed = F.udf(trim, "struct<text:string,n_words:long,n_removed:long>", useArrow=True)
    return (texts.join(runs.hint("merge"), F.col("doc_id") == F.col("doc"), "left")
            .select(*docs.columns, trimmed("text", "runs", F.col("copy").isNotNull()).alias("trimmed")))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones: its
    number of words, how many go, and the SHA-256 of the words that stay."""
    left = trim_repeats(documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "trimmed.n_words", "trimmed.n_removed",
                       F.sha2("trimmed.text", 256).alias("kept_sha256"))
