"""Near-duplicate detection by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's word shingles. Texts are linked when their fingerprints differ in at
most ``max_bits`` bits, and a component is everything linked directly or
through others.

Only distinct fingerprints are compared. They are dealt out by parts of their
bits: of ``max_bits + 2`` parts, two fingerprints within the distance agree in
two at least, so every link has a group where both fingerprints are. In a
group, or in a part of a group too large for one task, fingerprints are sorted by Gray rank, which puts those with few
differences side by side, and neighbours are gathered into nodes that hold the
bit pattern all their members share. Two nodes are compared first: their
difference over shared bits only grows on the way down, so a pair of nodes
beyond the distance is dropped with all its members. A group returns one link
per member, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored
from quaystone.operators.graph import bipartite_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FAN = 8
PAIRS_AT_ONCE = 500_000
GROUP_PRINTS = 50_000

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number. A-Z count as a-z. A
    text of fewer words than a shingle is one shingle; one without words, or
    null, has fingerprint 0."""
    words = text.encode("utf-8", "replace").translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    count = np.zeros(64, np.int64)
    for at in range(0, len(first), 65536):
        part = zip(first[at:at + 65536], last[at:at + 65536])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in part], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        count += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(first), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t if isinstance(t, str) else None, shingle_words) for t in texts],
                         dtype="int64")
    return prints(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; a set's label is its smallest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, up := label[label]):
            label[:] = up


def link_groups(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints that share a key and differ in at most ``max_bits``
    bits. Returns the order in which they were indexed and, in that order, the
    position of the first member of each one's set."""
    order = np.lexsort((gray_rank(prints), keys))
    keys, prints = keys[order], prints[order]
    label = np.arange(len(keys))
    # Levels from single fingerprints up to one node per key: where each node's
    # children start, and the bits that all or any of its members have.
    key, common, union = keys, prints, prints
    levels = [(np.arange(len(keys) + 1), common, union)]
    while len(key) > 1 and (key[1:] == key[:-1]).any():
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        place = np.arange(len(key)) - np.repeat(begins, np.diff(np.append(begins, len(key))))
        starts = np.flatnonzero(place % FAN == 0)
        key = key[starts]
        common, union = np.bitwise_and.reduceat(common, starts), np.bitwise_or.reduceat(union, starts)
        levels.append((np.append(starts, len(place)), common, union))
    top = np.arange(len(key))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            work += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE])
                     for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        starts, common, union = levels[level]
        shared = ~(common[a] ^ union[a]) & ~(common[b] ^ union[b])
        near = np.bitwise_count((common[a] ^ common[b]) & shared) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            _unite(label, a, b)
            continue
        width = np.diff(starts)
        pairs = width[a] * width[b]
        which = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = starts[a][which] + nth // width[b][which], starts[b][which] + nth % width[b][which]
        once = left <= right
        if level == 1:
            once = (left < right) & (label[left] != label[right])
        work.append((level - 1, left[once], right[once]))
    return order, label


def _key_parts(max_bits: int) -> list[str]:
    """SQL for each pair of the ``max_bits + 2`` parts of a fingerprint, numbered."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    part = [f"(shiftrightunsigned(print, {a}) & {2 ** (b - a) - 1}L)" for a, b in zip(edges, edges[1:])]
    return [f"struct({n} as pair, {part[i]} as one, {part[j]} as two)"
            for n, (i, j) in enumerate(combinations(range(max_bits + 2), 2))]


def split_large_groups(keyed: DataFrame, group_prints: int = GROUP_PRINTS) -> DataFrame:
    """``keyed(key, print, node)`` with groups of more than ``group_prints``
    fingerprints dealt into blocks. Each two blocks of a group get a key of their
    own, so any two of its fingerprints still meet, and no key has many more than
    ``2 * group_prints``."""
    large = stored(keyed.groupBy(F.col("key").alias("large")).count().where(F.col("count") > group_prints)
                   .select("large", F.ceil(F.col("count") / group_prints).alias("blocks")), "large-groups")
    dealt = keyed.join(large, F.col("key") == F.col("large"), "left").withColumn(
        "own", F.pmod(F.xxhash64("print"), F.col("blocks")))
    cells = F.when(F.col("blocks").isNull(), F.array("key")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("key", F.least("own", other), F.greatest("own", other))))
    return dealt.select(F.explode(cells).alias("key"), "print", "node")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_prints: int = GROUP_PRINTS) -> DataFrame:
    """Links between distinct fingerprints. ``prints(print, node)`` has each
    fingerprint once; the result, ``(node, hub)``, connects all nodes of a group
    that are linked to the same hub, the hub included."""
    if not 0 <= max_bits <= 30:
        raise ValueError("max_bits must be between 0 and 30")
    keyed = prints.select("print", "node", F.explode(F.expr(f"array({', '.join(_key_parts(max_bits))})")).alias("key"))
    keyed = split_large_groups(keyed.select(F.xxhash64("key").alias("key"), "print", "node"), group_prints)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)

        def links(rows):
            order, label = link_groups(rows[0], rows[1].view(np.uint64), max_bits)
            node = rows[2][order]
            linked = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
            return pa.record_batch({"node": node[linked], "hub": node[label[linked]]})

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rest = np.concatenate((rest, rows), axis=1)
            whole = np.searchsorted(rest[0], rest[0][-1]) if rest.shape[1] else 0
            if whole > 100_000:
                yield links(np.ascontiguousarray(rest[:, :whole]))
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield links(np.ascontiguousarray(rest))

    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(link, "node long, hub long").distinct())


def near_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of ``docs(doc_id, text)``;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Rows with equal ids are one document with several texts. Rows without an id
    are left out, as they cannot be named."""
    prints = stored(docs.where("doc_id is not null").select(
        "doc_id", fingerprint_column(F.col("text"), shingle_words).alias("print")), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = near_links(nodes, max_bits)
    component = bipartite_components(links, "node", "hub").withColumnRenamed("node", "linked")
    named = nodes.join(component, F.col("node") == F.col("linked"), "left").select(
        F.col("print").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("print") == F.col("of")).select(
        "doc_id", F.col("print").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id.
    Rows without an id stay."""
    copies = (near_components(docs.select("doc_id", "text"), shingle_words, max_bits)
              .where("doc_id <> component_id").select(F.col("doc_id").alias("copy")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"))
    return rows.join(copies, F.col("own") == F.col("copy"), "left_anti").select("row.*")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: the ``fingerprint`` (16 hex
    digits) and ``component_id`` of each document."""
    return near_components(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
