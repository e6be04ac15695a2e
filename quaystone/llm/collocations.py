"""Phrase collocation mining by a distributed sort of suffix pointers.

Every word starts a suffix of up to five words of its piece of text. Suffixes
are routed over the cluster by their leading words, in ranges of even size. Each
task sorts pointers to its suffixes with a three-way quicksort, one word at a
time: the pointers that agree with the pivot are all occurrences of a phrase, so
their number is its count, and parts with fewer pointers than a phrase needs are
abandoned. A phrase at either end of a task's range may go on in the next task,
so it is never abandoned, and the counts of its parts are added up.

Before the shuffle, counts of hashed word pairs and triples show which cannot be
frequent. Suffixes end there, and equal suffixes of a task are sent once, with their
number. Such a table has at most ``MAX_BUCKETS`` buckets; with over about 20 GB
of text it sorts out ever less, more is shuffled, and results stay the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored
from quaystone.operators.joins import broadcast_if_small

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
MAX_BUCKETS = 2 ** 29
SLICE_BYTES = 8_000_000
SUFFIXES_PER_TASK = 1_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK, CUT = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = BLANK
KIND[[*b".,;:!?\n\x0b\x0c\r"]] = CUT


class Words:
    """The words of some texts, each of which ends with a line break: ``code``
    is a word's place in ``dictionary``, ``lang`` that of its text's language in
    ``langs``, and ``joined`` tells whether the next word follows in the same piece."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
        kind = KIND[data]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, stops = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
        coded = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.code = coded.indices.to_numpy().astype(np.int64)
        self.dictionary = coded.dictionary
        piece = np.cumsum(kind == CUT, dtype=np.int32)[starts]
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        langs = langs.cast(pa.large_string()).dictionary_encode()
        self.langs = langs.dictionary
        self.lang = np.repeat(langs.indices.to_numpy().astype(np.int64), np.diff(np.searchsorted(starts, ends - ends[0])))

    @cached_property
    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the two and of the three words from each word on, in its language."""
        words, langs = (pd.util.hash_array(np.array(d.to_pylist(), object), categorize=False)
                        for d in (self.dictionary, self.langs))
        one = words[self.code] ^ (langs[self.lang] * np.uint64(0x9E3779B97F4A7C15))
        two = one * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(one, -1)
        three = two * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(one, -2)
        return two * np.uint64(0xD6E8FEB86659FD93), three * np.uint64(0xD6E8FEB86659FD93)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of a few million bytes of text at a time; a longer text is taken alone."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            done = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, done + SLICE_BYTES)))
            part = batch.slice(first, last - first)
            words = Words(part.column("lang"), part.column("text"))
            if len(words.code):
                yield words
            first = last


def _often(texts: DataFrame, least: int, bits: int, chosen: Callable[[Words], np.ndarray]) -> np.ndarray:
    """One bit for each bucket of hashes (their first ``bits``): whether ``chosen`` gives
    its hashes ``least`` times over all texts."""
    def count(batches):
        for words in _slices(batches):
            found, times = np.unique(chosen(words) >> np.uint64(64 - bits), return_counts=True)
            low, times = (found & np.uint64(0xFFFF)).astype(np.uint16), np.minimum(times, least).astype(np.uint32)
            part, first = np.unique(found >> np.uint64(16), return_index=True)
            ends = np.append(first[1:], len(found))
            yield pa.record_batch({
                "part": pa.array(part.astype(np.int64)),
                "low": pa.array([low[i:j].tobytes() for i, j in zip(first, ends)], pa.binary()),
                "times": pa.array([times[i:j].tobytes() for i, j in zip(first, ends)], pa.binary())})

    def add(batches):
        sums = defaultdict(lambda: np.zeros(2 ** 16, np.int64))
        for batch in batches:
            for part, low, times in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part][np.frombuffer(low, np.uint16)] += np.frombuffer(times, np.uint32)
        yield pa.record_batch({
            "part": pa.array(list(sums), pa.int64()),
            "often": pa.array([np.packbits(s >= least).tobytes() for s in sums.values()], pa.binary())})

    table = np.zeros((2 ** (bits - 16), 2 ** 13), np.uint8)
    parts = (texts.mapInArrow(count, "part long, low binary, times binary").repartition("part")
             .mapInArrow(add, "part long, often binary"))
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["often"], np.uint8)
    return table.reshape(-1)


def _found(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bucket = hashes >> np.uint64(64 - 3 - (len(table) - 1).bit_length())
    return (table[bucket >> np.uint64(3)] >> (7 - (bucket & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _distinct_suffixes(words: Words, pair: np.ndarray, triple: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``key`` (language, then words) and ``times`` of each distinct suffix. ``pair`` and
    ``triple`` tell whether the two and three words from a word on may be frequent;
    a suffix ends where they may not."""
    names = pa.concat_arrays([words.dictionary, words.langs])
    size = len(names)

    def batch(paths, times):
        paths, times = paths[times > 0], times[times > 0]
        ends = np.arange(len(paths) + 1, dtype=np.int32) * paths.shape[1]
        return pa.record_batch({"key": pa.ListArray.from_arrays(ends, names.take(pa.array(paths.reshape(-1)))
                                                                .cast(pa.string())),
                                "times": pa.array(times.astype(np.int64))})

    at = np.arange(len(words.code))
    node, paths = (words.lang + len(words.dictionary)) * size + words.code, None
    for depth in range(1, LONGEST + 1):
        found, node = np.unique(node, return_inverse=True)
        before = (found // size)[:, None] if paths is None else paths[found // size]
        paths = np.hstack([before, (found % size)[:, None]])
        goes_on = (pair[at] if depth == 1 else triple[at + depth - 2]) & (depth < LONGEST)
        yield batch(paths, np.bincount(node[~goes_on], minlength=len(paths)))
        at, node = at[goes_on], node[goes_on]
        node = node * size + words.code[at + depth]


def sorted_counts(keys: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Each beginning of the rows of ``keys`` that occurs ``least`` times, with its
    number of occurrences; ``times`` counts for each row, and 0 ends a row.

    A multikey quicksort of pointers to the rows. Beginnings of the smallest and
    of the largest row are given however rare they are."""
    parts = [(np.arange(len(keys)), 0, True, True)]
    while parts:
        rows, depth, first, last = parts.pop()
        if not len(rows) or depth == keys.shape[1] or not (first or last) and times[rows].sum() < least:
            continue
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        less, same, more = rows[column < pivot], rows[column == pivot], rows[column > pivot]
        parts.append((less, depth, first, last and not len(same) + len(more)))
        parts.append((more, depth, first and not len(same) + len(less), last))
        first, last = first and not len(less), last and not len(more)
        total = int(times[same].sum())
        if pivot and (first or last or total >= least):
            yield keys[same[0], :depth + 1], total
            parts.append((same, depth + 1, first, last))


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, words, times``: how often each phrase of up to five words occurs in a
    language, if at least ``least`` times; without any word, the number of all words.

    ``texts`` has ``lang`` and ``text`` without nulls; each text ends with a line break."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(16, min(int(size) // 32, MAX_BUCKETS).bit_length())
    share = texts.sparkSession.sparkContext.broadcast

    def pair(words):
        return words.joined & _found(pairs.value, words.groups[0])

    def triples_of_pairs(words):
        two = pair(words)
        return words.groups[1][two & np.roll(two, -1)]

    def suffixes(batches):
        for words in _slices(batches):
            two = pair(words)
            yield from _distinct_suffixes(
                words, two, two & np.roll(two, -1) & _found(triples.value, words.groups[1]))

    pairs = share(_often(texts, least, bits, lambda words: words.groups[0][words.joined]))
    triples = share(_often(texts, least, bits, triples_of_pairs))

    def sort(batches):
        rows = pa.Table.from_batches(batches, schema=pa.schema(
            [("key", pa.list_(pa.string())), ("times", pa.int64())])).combine_chunks()
        if not len(rows):
            return
        key = rows["key"].combine_chunks()
        key = key.chunk(0) if isinstance(key, pa.ChunkedArray) else key
        coded = key.flatten().dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(1, len(order) + 1)
        names = coded.dictionary.take(pa.array(order)).to_pylist()
        length = pc.list_value_length(key).to_numpy()
        keys = np.zeros((len(rows), LONGEST + 1), np.int32)
        keys[np.arange(LONGEST + 1) < length[:, None]] = rank[coded.indices.to_numpy()]
        found = list(sorted_counts(keys, rows["times"].to_numpy(), least))
        yield pa.record_batch({"key": pa.array([[names[c - 1] for c in k] for k, _ in found], pa.list_(pa.string())),
                               "times": pa.array([n for _, n in found], pa.int64())})

    schema = "key array<string>, times long"
    shared = stored(texts.mapInArrow(suffixes, schema), "suffixes")
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                shared.count() // SUFFIXES_PER_TASK + 1)
    return (shared.repartitionByRange(tasks, "key").mapInArrow(sort, schema)
            .groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
            .select(F.col("key")[0].alias("lang"), F.expr("slice(key, 2, size(key))").alias("words"), "times"))


def _top(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language. Counts of rows by the size of their
    score show which cannot be among them, so no task sorts a whole language."""
    scored = stored(scored.withColumn("size", F.floor(8 * F.log2(F.col("score") + 1))), "scored-phrases")
    above = F.sum("rows").over(Window.partitionBy("lang").orderBy(F.desc("size")))
    reached = (scored.groupBy("lang", "size").agg(F.count("*").alias("rows"))
               .withColumn("above", above - F.col("rows")).where(F.col("above") < top).select("lang", "size"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(reached, ["lang", "size"], "left_semi")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two to five words that stick together most in each language:
    ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, at least ``least``. Of the cuts into two parts with
    counts ``l`` and ``r``, the one with the lowest score ``1000 * a * n / (l * r)``
    counts, rounded down, where ``n`` is the number of the language's words. Phrases
    that always stand inside one longer phrase are left out. Null texts are empty,
    a null language is ``und``, and repeated rows count each time."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text"))
    counts = stored(phrase_counts(texts, least), "phrase-counts")
    phrases = counts.where("size(words) > 0").select("lang", F.concat_ws(" ", "words").alias("phrase"), "times")
    candidates = counts.where("size(words) > 1").withColumn("phrase", F.concat_ws(" ", "words"))
    # A phrase is never rarer than a longer one around it, so one word more is enough to look at.
    inside = (candidates.where("size(words) > 2")
              .select("lang", "times", F.explode(F.expr(
                  "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))")).alias("words"))
              .groupBy("lang", F.concat_ws(" ", "words").alias("phrase")).agg(F.max("times").alias("around")))
    free = (candidates.join(inside, ["lang", "phrase"], "left")
            .where("around is null or around < times").drop("around"))
    side = broadcast_if_small(phrases)
    cuts = free.select("lang", "phrase", F.col("times").alias("a"), "words",
                       F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    for name, part in (("l", "slice(words, 1, k)"), ("r", "slice(words, k + 1, size(words))")):
        cuts = (cuts.withColumn("part", F.concat_ws(" ", F.expr(part)))
                .join(side.select("lang", F.col("phrase").alias("part"), F.col("times").alias(name)), ["lang", "part"]))
    totals = counts.where("size(words) = 0").select("lang", F.col("times").alias("n"))
    exact = "cast({} as decimal(15, 0))".format
    score = F.expr(f"({exact('a')} * {exact('n')} * 1000BD) div ({exact('l')} * {exact('r')})")
    lowest = (cuts.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    return _top(lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top collocations of each language of the corpus."""
    return collocations(documents(spark, data_dir))
