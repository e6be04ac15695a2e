"""Decontamination, mixing, license scan, token counts and toxicity."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, ascii_words, frame, word_list

import corpus_pipeline
from quaystone.llm import decontaminate, license_scan, mixing, token_counts, toxicity


@pytest.fixture(scope="module")
def benchmark(spark, made):
    long = [word_list(t) for _, t, _ in made if len(word_list(t)) == 300]
    items = [(1, " ".join(long[0][20:45]).upper()), (10, " ".join(long[0][30:60])), (2, "x, " + " ".join(long[1][:10])),
             (3, " ".join(long[2][5:8])), (4, None), (5, ""), (6, "absent words"), (None, " ".join(long[3][:12]))]
    return items, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("set_bytes", [decontaminate.MAX_SET_BYTES, 300])
def test_benchmark_hits(docs, made, benchmark, set_bytes):
    items, table = benchmark
    windows = defaultdict(set)
    for item, text in items:
        words = ascii_words(text)
        length = min(10, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            windows[tuple(words[i:i + length])].add(item)
    want = {}
    for i, text, _ in made:
        words, hit, found = ascii_words(text), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                if tuple(words[k:k + length]) in windows:
                    hit.update(range(k, k + length))
                    found |= windows[tuple(words[k:k + length])]
        want[i] = (len(words), len(hit), sorted(str(x) for x in found if x is not None))
    got = decontaminate.benchmark_hits(docs, table, max_set_bytes=set_bytes).select(
        "row.doc_id", "found.n_words", decontaminate.hit_words(F.col("found")), "found.items").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    kept = decontaminate.drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, w in want.items() if not w[1]}


def test_short_benchmark_items_drop_no_long_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "the"), (2, "who wrote it"), (3, passage)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    texts = ["the" + " word" * 20, "Who wrote it?", passage + " word" * 100, "word " * 40 + "who wrote it", None, ""]
    docs = frame(spark, [(i, t, None) for i, t in enumerate(texts)])
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 300)), rng.choice(["a"] * 8 + ["b", "c", "é", None])) for i in range(900)]
    plan = mixing.plan_mix(frame(spark, rows), shard_words=30_000).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len(word_list(text))
    weight = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    limited = {}
    while True:  # share, limit, and share again what limits leave
        rest = sum(size.values()) - sum(limited.values())
        free = sum(w for s, w in weight.items() if s not in limited)
        target = {s: limited.get(s, rest * w / free) for s, w in weight.items()}
        over = {s: 3 * size[s] for s in weight if target[s] > 3 * size[s]}
        if not over:
            break
        limited |= over
    taken = Counter()
    for r in plan:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["source_size"] == size[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["taken"]
    assert len(plan) == len(rows)
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.01)


@pytest.mark.parametrize("length", [10, 30, 50])
def test_mix_keeps_small_sources_of_short_texts(spark, length):
    rows = [(i, " ".join(["w"] * 500), "a") for i in range(400)]
    rows += [(1000 + i, " ".join(["w"] * length), "b") for i in range(40)] + [(2000, "one two", "c")]
    taken = Counter()
    for r in mixing.plan_mix(frame(spark, rows), shard_words=2_000).collect():
        taken[r["source"]] += r["taken"]
    assert taken == {"a": 200_000 - 2 * 40 * length - 4, "b": 3 * 40 * length, "c": 6}


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    shares = {str(s): rng.choice([0, 5, 70, 640, 9000]) * rng.random() for s in range(12)}
    cells = spark.createDataFrame([(0, s, v) for s, v in shares.items()], "shard long, source string, share double")
    got = {r["source"]: r["blocks"] for r in mixing.block_quotas(cells, 10).collect()}
    won = Counter()
    for _ in range(round(sum(shares.values()) / 10)):
        won[max(shares, key=lambda s: shares[s] / (2 * won[s] + 1))] += 1
    assert got == {s: won[s] for s in shares}


def test_runs_get_their_words_by_highest_quotients(spark):
    rng = random.Random(4)
    sizes = {(s, r): rng.choice([0, 1, 7, 300]) for s in ["a", None] for r in range(30)}
    seats = {"a": 3 * sum(n for (s, _), n in sizes.items() if s), None: 211}
    parties = spark.createDataFrame([(s, r, n, seats[s]) for (s, r), n in sizes.items()],
                                    "source string, run long, share long, seats long")
    got = {(r["source"], r["run"]): r["won"] for r in mixing.deal(parties, ["source"], "run").collect()}
    won = Counter()
    for source, n in seats.items():
        for _ in range(n):
            won[max((k for k in sizes if k[0] == source), key=lambda k: sizes[k] / (2 * won[k] + 1))] += 1
    assert got == {k: won[k] for k in sizes}
    assert all(got["a", r] == 3 * sizes["a", r] for r in range(30))


def test_mix_is_whole_over_many_regions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "REGION_SHARDS", 3)
    rows = [(i, " ".join(["w"] * 90), "a") for i in range(600)] + [(1000 + i, "one two three", "b") for i in range(50)]
    plan = mixing.plan_mix(frame(spark, rows), shard_words=1_000).collect()
    taken = Counter()
    for r in plan:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(plan) == len(rows) and taken == {"a": 54_150 - 450, "b": 450}


def test_mixed_texts_have_the_planned_words(docs):
    settings = {"shard_words": 10_000, "block_words": 16}
    planned = {r["doc_id"]: r["taken"] for r in mixing.plan_mix(docs, **settings).collect() if r["taken"]}
    mixed = mixing.mixed_documents(docs, **settings)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(word_list(r["text"]))
    assert words == planned


def test_license_phrases_and_notices(spark):
    texts = {
        1: "Some code.\nReleased under the MIT-License, see the mit licenses", 2: "The General\nPublic License. Apache License!",
        3: "x\nYou may not use this file except in full compliance with the License", 4: "license", 5: None, 6: "",
        7: "free of charge, permission is granted to any person obtaining copy hereby a", 8: "permission is granted"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert {i: [tuple(p) for p in r["places"]] for i, r in got.items() if r["places"]} == {
        1: [(5, "mit")], 2: [(4, "apache"), (1, "gpl")]}
    assert {i: r["n_words"] for i, r in got.items()} == {i: len(ascii_words(t)) for i, t in texts.items()}
    for i, text in texts.items():
        labels, best = set(), 0.0
        for line in (text or "").split("\n"):
            for label, template in license_scan.TEMPLATES:
                wanted = set(template.split())
                share = len(wanted & set(ascii_words(line))) / len(wanted)
                if share >= license_scan.CONTAINMENT:
                    labels.add(label)
                    best = max(best, share)
        assert (set(got[i]["notices"]), got[i]["containment"]) == (labels, pytest.approx(best))


def test_notices_are_found_across_line_breaks_and_not_in_scattered_words(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that")
    far = " ".join(w + " x y z" for w in "all rights reserved".split())
    texts = {1: bsd, 2: far, 3: "All\nrights\n\nreserved"}
    texts |= {10 + n: "x " * n + bsd + " y" * 90 for n in range(0, 80, 7)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["notices"], r["containment"]) for r in license_scan.scan_licenses(rows).collect()}
    assert got == {i: ([], 0.0) if i == 2 else (["all-rights-reserved" if i == 3 else "bsd"], 1.0) for i in texts}


def test_notices_need_the_name_of_their_license(spark):
    texts = {
        "Released under the BSD license": [], "Released under the Apache License, Version 2.0.": ["apache"],
        "Released under an MIT license": ["mit"], "Licensed under the Mozilla License, version 2.0": [],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "Source code form is subject to the terms of the Eclipse Public License": [],
        "Licensed under CC BY-NC 4.0.": ["creative-commons"]}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["notices"] for r in license_scan.scan_licenses(rows).collect()}
    assert {text: got[i] for i, text in enumerate(texts)} == texts


def test_pieces_match_greedy_search(docs, made):
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"abcd", b"bcd", b"cda", b" abca", b"dd", "é".encode()]
    known = set(pieces)

    def greedy(word):
        count = 0
        while word:
            word = word[max(n for n in range(1, 7) if word[:n] in known and n <= len(word)):]
            count += 1
        return count

    got = token_counts.count_tokens(docs, pieces).select("row.doc_id", "counts.*").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        i: (len(word_list(t)), sum(greedy(b" " + w.encode()) for w in word_list(t))) for i, t, _ in made}
    assert token_counts.PieceCounter([b" a", b"b"]).count(b" c") == 1


def test_toxicity_on_held_out_rows(spark):
    # Invented words: texts with "zorgl..." or a listed insult are marked as toxic, a few wrongly.
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(1200):
        toxic = i % 6 == 0
        words = ["".join(rng.choices("aeiklmnrst", k=6)) for _ in range(60)]
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "zorgl" + rng.choice("aeiou") * 2])
        rows.append((i, " ".join(words), None))
        marks.append((i, int(toxic != (i % 97 == 0))))
    rows += [(5000, None, None), (5001, "", None)]
    labels = spark.createDataFrame(marks + [(5000, None)], "doc_id long, toxic int")
    scored = toxicity.toxicity(frame(spark, rows), labels).select(
        "row.doc_id", "score", toxicity.in_training(F.col("row.doc_id")).alias("seen")).collect()
    held = [(r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 6 == 0) for r in scored if not r["seen"] and r["doc_id"] < 5000]
    assert len(held) > 200 and np.mean(held) > 0.98
    assert all(0 <= r["score"] < toxicity.THRESHOLD for r in scored if r["doc_id"] >= 5000)


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "you idiot", None, None, None, None), (2, "hello", None, None, None, None)], SCHEMA)
    assert toxicity.drop_toxic(no_docs, labels).count() == 0
    assert [r["doc_id"] for r in toxicity.drop_toxic(some, labels).collect()] == [2]
    assert decontaminate.drop_contaminated(some, items).count() == 2
    assert mixing.mixed_documents(no_docs).count() == 0
    assert license_scan.scan_licenses(no_docs.select("doc_id", "text")).count() == 0
    assert token_counts.count_tokens(no_docs, [b"a"]).count() == 0


def test_benchmark_set_stays_small():
    """Memory for each byte of benchmark text, at worst, when all words differ."""
    text = " ".join(f"w{i:05}" for i in range(100_000))
    tracemalloc.start()
    wanted = decontaminate.WindowSet([("a", text)], 10)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(wanted.windows[10][0]) == 99_991
    assert size / len(text) * decontaminate.MAX_SET_BYTES < 500e6
