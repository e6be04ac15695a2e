"""Benchmark decontamination.

Every run of ten words of a benchmark item (a whole item, if it is shorter)
goes into a hash set that is broadcast, as sorted hashes and places in the items. Each document is scanned once: its
words become numbers, a rolling hash of each run is looked up in the set, and
a hit is verified word by word before it counts.

A benchmark too large for one broadcast is split into parts of bounded size
that are scanned one after another; the result is the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored
from quaystone.sources.tables import read_table

WINDOW_WORDS = 10
# Share of a document's words up to which short benchmark items may be chance, as common words are.
CHANCE_SHARE = 0.2
# UTF-8 bytes of benchmark text in one broadcast set. If all its words differ, the set takes about
# 25 times as much memory, else far less.
MAX_SET_BYTES = 16_000_000

# Bytes of a word: digits, letters (A-Z as a-z) and all of non-ASCII characters.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
                   else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

FOUND = "struct<n_words:long,spans:array<struct<first:int,last:int>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


class _Numbers(dict):
    """Word numbers; 0 for words that no benchmark item has."""

    def __missing__(self, word):
        return 0


def _rolling_hash(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` numbers."""
    total = np.zeros(len(numbers) - length + 1, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[i:i + len(total)]
    return total


class WindowSet:
    """The windows of ``(item_id, text)`` rows: the items' words as numbers, one after
    another, and for each window length the sorted hashes with their places there."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers, texts, self.ids = _Numbers(), [], []
        for item_id, text in items:
            words = words_of(text)
            if words:
                texts.append(np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in words),
                                         np.uint32, len(words)))
                self.ids.append(item_id)
        sizes = np.array([len(t) for t in texts], np.int64)
        self.text = np.concatenate([*texts, np.zeros(0, np.uint32)])
        self.starts = np.cumsum(sizes) - sizes
        self.windows = {}
        lengths = np.minimum(sizes, window)
        for length in np.unique(lengths).tolist():
            own = lengths == length
            counts = sizes[own] - length + 1
            places = (np.repeat(self.starts[own] - np.cumsum(counts) + counts, counts)
                      + np.arange(counts.sum())).astype(np.uint32)
            hashes = _rolling_hash(self.text, length)[places]
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], places[order]

    def owners(self, words: np.ndarray, places: np.ndarray) -> set[str | None]:
        """The items that have exactly these words at one of the places."""
        same = (self.text[places[:, None] + np.arange(len(words))] == words).all(axis=1)
        return {self.ids[k] for k in np.searchsorted(self.starts, places[same], "right") - 1}


def scan(text: str | None, wanted: WindowSet, before=None) -> tuple:
    """``(n_words, spans, items)`` of a text: the merged spans of words inside
    any benchmark window, first and last word counted from 0, and the items
    they come from. ``before`` holds what earlier parts of the benchmark found."""
    words = words_of(text)
    hit = np.zeros(len(words) + 2, np.int8)
    items = set(before["items"]) if before else set()
    for span in before["spans"] if before else ():
        hit[span["first"] + 1:span["last"] + 2] = 1
    known = np.fromiter(map(wanted.numbers.__getitem__, words), np.uint64, len(words))
    gaps = np.concatenate(([0], np.cumsum(known == 0)))
    for length, (hashes, places) in wanted.windows.items():
        if len(words) < length:
            continue
        full = np.flatnonzero(gaps[length:] == gaps[:-length])
        if not len(full):
            continue
        own = _rolling_hash(known, length)[full]
        first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
        for k in np.flatnonzero(last > first).tolist():
            i = int(full[k])
            found = wanted.owners(known[i:i + length], places[first[k]:last[k]])
            if found:
                hit[i + 1:i + 1 + length] = 1
                items |= found
    edge = np.diff(hit)
    spans = list(zip(np.flatnonzero(edge == 1).tolist(), (np.flatnonzero(edge == -1) - 1).tolist()))
    return len(words), spans, sorted(i for i in items if i is not None)


def _scanner(spark: SparkSession, items: list, window: int):
    shared = spark.sparkContext.broadcast(WindowSet(items, window))
    return F.udf(lambda text, before: scan(text, shared.value, before), FOUND, useArrow=True)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   max_set_bytes: int = MAX_SET_BYTES) -> DataFrame:
    """``row`` (all columns of a document) and ``found``: its number of words,
    the spans of words that occur in the benchmark, and the sorted ids of the
    items they come from.

    Null and empty texts have no words and are never hit. Repeated items count
    once; words of an item without an id are hit, but no item is named."""
    spark = docs.sparkSession
    named = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").alias("item"))
    size = named.agg(F.sum(F.octet_length("item"))).first()[0] or 0
    parts = int(size // max_set_bytes) + 1
    marked = docs.select(F.struct("*").alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for part in range(parts):
        items = named.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        scanner = _scanner(spark, [tuple(r) for r in items], window)
        marked = marked.select("row", scanner("row.text", "found").alias("found"))
        if parts > 1:
            marked = stored(marked, "benchmark-hits")
    return marked


def hit_words(found: Column) -> Column:
    """The number of words inside the spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"),
                       lambda n, s: n + s["last"] - s["first"] + 1)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      chance_share: float = 0.0) -> DataFrame:
    """``docs`` without the documents that have ``window`` words in a row from the
    benchmark, or more than ``chance_share`` of their words in hits of any length.
    With a share of 0, any hit drops a document, also that of a one-word item."""
    found = F.col("found")
    whole = F.exists(found["spans"], lambda s: s["last"] - s["first"] + 1 >= window)
    return (benchmark_hits(docs, benchmark, window)
            .where(~whole & (hit_words(found) <= found["n_words"] * chance_share)).select("row.*"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark: ``n_words``,
    ``n_hit`` words inside shared windows, ``n_items``, a digest of the item
    ids, and whether it is ``contaminated``."""
    found = F.col("found")
    return benchmark_hits(documents(spark, data_dir).select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark")).select(
        "row.doc_id", "found.n_words", hit_words(found).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"))
