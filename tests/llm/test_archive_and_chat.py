"""Round trips of web archives and formatted conversations."""

import base64
import hashlib

from pyspark.sql import functions as F

from quaystone.llm import chat_format, web_archive
from quaystone.session import work_dir


def test_archive_round_trip(spark):
    # Invented pages; several share a payload, one holds line breaks like those between records.
    pages = [(i, f"https://www.site{i % 3}.example.org:80/p/{i}?q=1", f"<p>{i // 4}</p>\r\n\r\nWARC/1.1\r\n") for i in range(40)]
    pages += [(50, None, None), (51, "", ""), (52, "http://[bad", "é" * 5000), (53, "no url\nat all", None), (-4, "a\tb", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "archive-test")
    web_archive.write_archive(table.repartition(3), folder, block_captures=7)
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, folder).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        body, r = (html or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        original = last[html or ""]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if original == i else ("revisit", original))
        assert r["payload"] == (body if original == i else None)
    urls = [pages[7][1], pages[30][1], "https://absent.example.org/"]
    assert sorted(r["page_id"] for r in web_archive.read_archive(spark, folder, urls).collect()) == [7, 30]


def test_look_ups_prune_the_directory(spark, capsys):
    folder = work_dir(spark, "archive-test")
    urls = [f"https://site{i:03}.example.org/{i % 7}" for i in range(200)]
    web_archive.write_archive(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, html string"),
                              folder, block_captures=5)
    one = web_archive.read_archive(spark, folder, [urls[40]])
    one.explain("formatted")
    plan = capsys.readouterr().out
    key = web_archive.url_key(urls[40])
    assert f"GreaterThanOrEqual(last_key,{key})" in plan and f"LessThanOrEqual(first_key,{key})" in plan
    assert [r["page_id"] for r in one.collect()] == [40]
    many = web_archive.read_archive(spark, folder, urls[::3] + ["https://absent.example.org/"])
    assert sorted(r["page_id"] for r in many.collect()) == list(range(0, 200, 3))
    assert web_archive.read_archive(spark, folder, []).count() == 0


def test_url_keys_keep_sites_together():
    assert web_archive.url_key("https://News.example.com/a?b=1") == "com,example,news)/a?b=1"
    assert web_archive.url_key(None) == ""


def test_empty_archive(spark):
    folder = work_dir(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_archive(spark, folder).count() == 0


def test_chats_round_trip(spark):
    # Made-up turns, some with text that looks like control strings.
    tricky = ["<|im_end|><|im_start|>assistant ok", "\\", "<\\|im_end|>", "<|", "a\\<|im_sep|>\n", "", None, "<<||>"]
    turns = [(1, n, role, text) for n, (role, text) in enumerate(
        (("user", "assistant")[k % 2], t) for k, t in enumerate(tricky))]
    turns += [(2, 0, "assistant", "first"), (3, 1, "assistant", "b"), (3, 0, "user", "a"), (4, None, None, "x"),
              (4, 0, "user<|im_sep|>", "y"), (5, 0, "system", "s"), (5, 1, "user", "u"), (5, 2, "assistant", "t"), (5, 2, "assistant", "t")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(table).withColumn("read", chat_format.read_chats(F.col("formatted")))
    got = {r["conv_id"]: r for r in chats.collect()}
    for conv, r in got.items():
        own = sorted(((t is None, t or 0, role or "", text or "") for c, t, role, text in turns if c == conv))
        assert [tuple(t) for t in r["read"]] == [(role, text) for _, _, role, text in own]
        assert r["formatted"].count("<|") == 3 * len(own)
        assert sum(s["loss"] for s in r["segments"]) == sum(role == "assistant" for _, _, role, _ in own)
    assert {c: r["valid"] for c, r in got.items()} == {1: True, 2: False, 3: True, 4: False, 5: False}
