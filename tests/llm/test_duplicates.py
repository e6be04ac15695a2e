"""Exact, near and passage duplicates against brute force."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import SCHEMA, WHITE, word_list

from quaystone.llm import exact_dedup, simhash, substring_dedup


def test_exact_copies(docs, made):
    groups = defaultdict(list)
    for i, text, _ in made:
        groups[re.sub(WHITE, " ", text or "")].append(i)
    keyed = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    want = sorted((i, hashlib.sha256(t.encode()).hexdigest(), min(ids), len(ids))
                  for t, ids in groups.items() for i in ids)
    # A table of 64 positions is full, so every row is compared; the result is the same.
    for bits in (exact_dedup.FILTER_BITS, 64):
        assert sorted(tuple(r) for r in exact_dedup.copy_groups(keyed, bits).collect()) == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(map(min, groups.values()))


def test_rows_without_a_copy_are_not_shuffled(docs):
    keyed = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))
    hits = exact_dedup.repeated_positions(keyed).select(F.sum(F.bit_count("bits"))).first()[0]
    distinct = keyed.groupBy("digest").count().where("count > 1").count()
    assert hits == 2 * distinct


def brute_fingerprint(text, k=4):
    words = word_list((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    label[a], changed = label[b], True
    return label


def test_near_copies(docs, made):
    prints = {i: brute_fingerprint(t) for i, t, _ in made}
    component = brute_components(prints, 4)
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"])
           for r in simhash.near_components(docs.select("doc_id", "text")).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))


@pytest.mark.parametrize("size, flips", [(300, 1), (2000, 3)])
def test_index_finds_every_link(size, flips):
    rng = np.random.default_rng(size)
    centres = rng.integers(0, 2 ** 63, 20, dtype=np.uint64)
    prints = rng.choice(centres, size)
    for _ in range(flips):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, size, dtype=np.uint64))
    prints = np.unique(prints)
    keys = (prints % np.uint64(3)).astype(np.int64)
    order, label = simhash.link_groups(keys, prints, 4)
    keys, prints = keys[order], prints[order]
    want = np.arange(len(prints))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (keys[:, None] == keys)
    while not np.array_equal(want, new := np.where(near, want, len(want)).min(axis=1)):
        want = new
    assert np.array_equal(label, want)


def test_large_groups_are_split_without_losing_links(spark):
    rng = np.random.default_rng(4)
    # One group: the fingerprints differ in their upper 20 bits only.
    prints = np.unique(rng.integers(0, 2 ** 20, 600, dtype=np.uint64) << np.uint64(44)).view(np.int64).tolist()
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, node long")
    keyed = table.select(F.lit(1).cast("long").alias("key"), "print", "node")
    sizes = simhash.split_large_groups(keyed, 50).groupBy("key").count().collect()
    assert len(sizes) > 50 and max(r["count"] for r in sizes) < 200

    def components(group_prints):
        links = simhash.near_links(table, 4, group_prints)
        return {tuple(r) for r in simhash.bipartite_components(links, "node", "hub").collect()}

    assert components(50) == components(simhash.GROUP_PRINTS)


def brute_trim(made):
    first = {}
    for i, text, _ in sorted(made, key=lambda r: r[0]):
        words = word_list(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    for i, text, _ in made:
        words = word_list(text)
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if first[tuple(words[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        yield i, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)


def test_repeated_passages(docs, made):
    got = substring_dedup.trim_repeats(docs)
    assert got.columns == docs.columns + ["trimmed"]
    assert sorted((r["doc_id"], *r["trimmed"]) for r in got.collect()) == sorted(brute_trim(made))


def test_every_shift_has_a_common_anchor():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_empty_tables_and_missing_ids(spark, no_docs):
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0
    assert simhash.drop_near_copies(no_docs).count() == 0
    assert substring_dedup.trim_repeats(no_docs).count() == 0
    # Of repeated rows, one is left by exact copies; near copies and passages name rows by id, so all stay.
    odd = spark.createDataFrame([(None, "a b", None, None, None, None), (3, "a b", None, None, None, None),
                                 (3, "a b", None, None, None, None), (None, None, None, None, None, None)], SCHEMA)
    assert sorted(str(r["doc_id"]) for r in exact_dedup.drop_exact_copies(odd).collect()) == ["3", "None"]
    assert simhash.drop_near_copies(odd).count() == 4
    assert substring_dedup.trim_repeats(odd).where("trimmed.n_removed = 0").count() == 4
