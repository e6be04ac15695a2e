"""Every column of the corpus reports against brute force, over tables that the
test writes."""

import base64
import hashlib
import zlib
from collections import Counter, defaultdict

import pytest
from rows import ascii_words, word_list
from test_duplicates import brute_components, brute_fingerprint, brute_trim

import corpus_pipeline
from quaystone.llm import (
    chat_format, decontaminate, exact_dedup, language_id, license_scan, mixing, simhash, substring_dedup,
    token_counts, toxicity, web_archive)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(made):
    """The made-up documents, some with license phrases and one very long."""
    more = ["Under the MIT License or the Apache-License; mit licenses", "GENERAL PUBLIC LICENSE mit license",
            "word " * 200_000 + "mit license"]
    return made + [(9000 + i, t, "s1") for i, t in enumerate(more)]


@pytest.fixture(scope="module")
def items(corpus):
    long = [word_list(t) for _, t, _ in corpus if len(word_list(t)) == 300]
    return [("10", " ".join(long[0][20:45])), ("9", " ".join(long[0][30:60])), ("x", " ".join(long[2][5:8])), ("e", None)]


@pytest.fixture(scope="module")
def folder(spark, corpus, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": ([(i, t, "en" if i % 3 else None, s, 0) for i, t, s in corpus],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": (items, "item_id string, text string"),
        "labels": ([(i, 1, int(i % 5 == 0)) for i, _, _ in corpus], "doc_id long, quality int, toxic int"),
        "pages": ([(i, f"http://h{i % 3}.example/{i}", t) for i, t, _ in corpus], "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def collected(report, columns):
    """The first columns of a report's rows, by their first one."""
    assert report.columns[:len(columns.split())] == columns.split()
    rows = [tuple(r)[:len(columns.split())] for r in report.collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_archived_pages(spark, folder, corpus):
    last = {}
    for i, text, _ in corpus:
        last[text or ""] = max(i, last.get(text or "", i))
    want = {}
    for i, text, _ in corpus:
        body, first = (text or "").encode(), last[text or ""]
        want[i] = (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                   *(("response", None) if i == first else ("revisit", first)))
    got = collected(web_archive.archived_page_report(spark, folder),
                    "page_id payload_bytes payload_digest record_type refers_to")
    assert got == want


def test_mix(spark, folder, corpus):
    columns = "doc_id size source_size target taken"
    got = collected(mixing.mix_report(spark, folder), columns)
    assert got == collected(mixing.mix_report(spark, folder), columns)
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(word_list(text))
    taken, target = Counter(), {}
    for i, text, source in corpus:
        size, source_size, target[source], words = got[i]
        assert (size, source_size) == (len(word_list(text)), sizes[source]) and 0 <= words <= 3 * size
        taken[source] += words
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(taken[s] == pytest.approx(t, rel=0.01, abs=2) and t <= 3 * sizes[s] for s, t in target.items())


def test_token_counts(spark, folder, corpus, tmp_path):
    # A made-up vocabulary: single bytes and a few longer pieces, each with its rank.
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" wo", b"rd"]
    path = tmp_path / "ranks"
    path.write_text("\n".join(f"{base64.b64encode(p).decode()} {i}" for i, p in enumerate(pieces)))
    got = collected(token_counts.token_count_report(spark, folder, str(path)), "doc_id n_words n_tokens")
    counter = token_counts.PieceCounter(pieces)
    assert got == {i: (len(w := word_list(t)), sum(n * counter.count(b" " + x.encode()) for x, n in Counter(w).items()))
                   for i, t, _ in corpus}


def test_licenses(spark, folder, corpus):
    got = collected(license_scan.license_report(spark, folder),
                    "doc_id n_words n_base first_word last_word base_labels labels score")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for i, text, _ in corpus:
        words = ascii_words(text)
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k:k + len(p)]) == p]
        base, at = sorted({label for _, label in places}), [k for k, _ in places]
        assert got[i][:5] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(base))
        labels = got[i][5].split(",") if got[i][5] else []
        assert labels == sorted(set(labels)) and set(base) <= set(labels) and 0 <= got[i][6] <= 1
        assert got[i][6] == 1 or not base


def test_chats(spark):
    # Made-up turns: control strings, nulls, a very long text, and an assistant that speaks twice.
    turns = [(1, 0, "user", "<|im_end|>\\"), (1, 1, "assistant", "é<|im_start|>"), (1, 2, "user", None), (1, 3, "assistant", "b"),
             (2, 0, "assistant", None), (3, 0, "user", "x" * 1_000_000), (3, 1, "assistant", "y\n" * 200_000)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    got = collected(chat_format.chat_digests(table),
                    "conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars")
    formatted = {r["conv_id"]: len(r["formatted"]) for r in chat_format.format_chats(table).collect()}
    for conv in {t[0] for t in turns}:
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got[conv] == (len(own), sha256("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), sha256(learned),
                             formatted[conv])


def test_repeated_passages(spark, folder, corpus):
    got = collected(substring_dedup.repeated_passage_report(spark, folder), "doc_id n_words n_removed kept_sha256")
    assert got == {i: (n, gone, sha256(kept)) for i, kept, n, gone in brute_trim(corpus)}


def test_benchmark_overlap(spark, folder, corpus, items):
    owners = defaultdict(set)
    for item, text in items:
        words = ascii_words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            owners[tuple(words[i:i + 10])].add(item)
    want = {}
    for i, text, _ in corpus:
        words, hit, found = ascii_words(text), set(), set()
        for n in {len(w) for w in owners}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in owners:
                    hit.update(range(k, k + n))
                    found |= owners[tuple(words[k:k + n])]
        want[i] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    got = collected(decontaminate.benchmark_overlap(spark, folder), "doc_id n_words n_hit n_items items_sha256 contaminated")
    assert got == want and any(w[4] for w in want.values())


def test_near_copies(spark, folder, corpus):
    prints = {i: brute_fingerprint(t) for i, t, _ in corpus}
    component = brute_components(prints, 4)
    got = collected(simhash.near_copy_report(spark, folder), "doc_id fingerprint component_id")
    assert got == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_toxicity(spark, folder, corpus):
    got = collected(toxicity.toxicity_report(spark, folder), "doc_id held_out score predicted")
    assert got.keys() == {i for i, _, _ in corpus}
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)


def test_exact_copies(spark, folder, corpus):
    same = defaultdict(list)
    for i, text, _ in corpus:
        words = word_list(text)
        shape = (text or "")[:1].isspace(), " ".join(words), (text or "")[-1:].isspace()
        same[" " * (shape[0] or not words and shape[2]) + shape[1] + " " * (shape[2] and bool(words))].append(i)
    got = collected(exact_dedup.exact_copy_report(spark, folder), "doc_id keep_id group_size kept text_sha256")
    assert got == {i: (min(ids), len(ids), i == min(ids), sha256(text)) for text, ids in same.items() for i in ids}


def test_languages(spark, folder, corpus):
    got = collected(language_id.language_report(spark, folder), "doc_id held_out lang_pred score")
    for i, text, _ in corpus:
        readable = any(map(str.isalpha, text or ""))
        assert got[i] == (zlib.crc32(str(i).encode()) % 5 == 0, "en" if readable else "und", 1.0 if readable else 0.0)


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, folder, corpus, items):
    mix = corpus_pipeline.run(spark, folder)
    texts = {i: t for i, t, _ in corpus}
    kept = [r["doc_id"] for r in mix.select("doc_id").distinct().collect()]
    assert kept and set(kept) <= texts.keys()
    prints = {i: brute_fingerprint(texts[i]) for i in kept}
    assert all(component == i for i, component in brute_components(prints, 4).items())
    passages = [ascii_words(t)[k:k + 10] for _, t in items[:2] for k in range(len(ascii_words(t)) - 9)]
    for i in kept:
        words = ascii_words(texts[i])
        assert not any(words[k:k + 10] in passages for k in range(len(words) - 9) if len(words) < 5000)
