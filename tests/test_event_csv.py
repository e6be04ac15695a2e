"""Event CSV folders built by the test: typed scan, validation, record counts,
keyed tables, upsert and the quoted extract."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.plans import history as h
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sinks.csv_files import read_quoted_csv, write_quoted_csv
from quaystone.sinks.layout import write_layout
from quaystone.sources.event_csv import read_event_csv, read_text_lines

HEADER = ",".join(schemas.EVENT_CSV_HEADER)

# Listening records made up for the test. The second file repeats a record,
# holds a quoted title with a line break, a title with doubled quotes, an
# artist of one blank and an empty artist.
DAY1 = [
    HEADER,
    'Ann Band,Logged In,Ann,F,0,Lee,100.5,free,"Town, ZZ",PUT,NextSong,1.5E12,10,Song A,200,1000,7',
    'Ann Band,Logged In,Ann,F,1,Lee,120.0,free,"Town, ZZ",PUT,NextSong,1.5E12,10,Song B,200,2000,7',
]
DAY2 = [
    HEADER,
    'Ann Band,Logged In,Ann,F,1,Lee,121.0,paid,"Town, ZZ",PUT,NextSong,1.5E12,10,Song B2,200,3000,7',
    'Ann Band,Logged In,Ann,F,1,Lee,121.0,paid,"Town, ZZ",PUT,NextSong,1.5E12,10,Song B2,200,3000,7',
    '"Quote ""Q"" Band",Logged In,Bo,M,2,Kim,90.0,free,X,PUT,NextSong,,11,"Two',
    'Lines",200,4000,8',
    ' ,Logged In,Bo,M,3,Kim,90.0,free,X,PUT,NextSong,,11," Blank edge ",200,5000,8',
    ',Logged In,Bo,M,4,Kim,,free,X,GET,Home,,11,,200,6000,8',
]


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


@pytest.fixture()
def folder(tmp_path):
    root = str(tmp_path / "events")
    _write(root, "event_data/c000/2025-03-01-events.csv", DAY1)
    _write(root, "event_data/c001/2025-03-02-events.csv", DAY2)
    _write(root, "event_data/c001/2025-03-03-events.csv", [HEADER])
    return root


def test_scan_reads_subfolders_and_multiline(spark, folder):
    rows = read_event_csv(spark, folder).collect()
    assert len(rows) == 2 + 5
    by_ts = {r["ts"]: r for r in rows}
    assert by_ts[4000]["song"] == "Two\nLines" and by_ts[4000]["artist"] == 'Quote "Q" Band'
    assert by_ts[5000]["artist"] == " " and by_ts[5000]["song"] == " Blank edge "
    assert by_ts[6000]["artist"] is None and by_ts[6000]["length"] is None
    assert by_ts[1000]["file_name"] == "event_data/c000/2025-03-01-events.csv"
    assert by_ts[1000]["registration"] == 1.5e12


def test_scan_fails_on_bad_number(spark, tmp_path):
    root = str(tmp_path / "bad")
    _write(root, "event_data/c000/2025-03-01-events.csv",
           [HEADER, 'A,Logged In,A,F,x1,L,1.0,free,X,PUT,NextSong,,1,S,200,1,2'])
    with pytest.raises(Exception):
        read_event_csv(spark, root).collect()


def test_validate_and_counts(spark, tmp_path):
    root = str(tmp_path / "val")
    _write(root, "event_data/c000/2025-03-01-events.csv", [
        HEADER,
        'A,Logged In,A,F,1,L,1.0,free,X,PUT,NextSong,,1,S,200,1,2',
        'A,Logged In,A,F, 1,L,1.0,free,X,PUT,NextSong,,1,S,200,1,2',
        'A,Logged In,A,F,1,L,1.0,free,X,PUT,NextSong,,1,S,200,1',
        'A,Logged In,A,F,1,L,abc,free,X,PUT,NextSong,,1,S,200,1',
        '"A,B",Logged In,A,F,1,L,1.0,free,X,PUT,NextSong,,1,"S',
        'T",200,1,2',
    ])
    _write(root, "event_data/c000/2025-03-02-events.csv", [HEADER])
    lines = read_text_lines(spark, root)
    bad = {(r["line_no"], r["reason"]) for r in h.validate_records(lines).collect()}
    assert bad == {(3, "bad_number"), (4, "field_count"), (5, "field_count")}
    counts = dict((r["file_name"], r["record_count"]) for r in h.record_counts(lines).collect())
    assert counts == {"event_data/c000/2025-03-01-events.csv": 5,
                      "event_data/c000/2025-03-02-events.csv": 0, "*": 5}


def test_keyed_tables_latest_wins(spark, folder):
    records = read_event_csv(spark, folder)
    items = {(r["sessionId"], r["itemInSession"]): r for r in h.session_items(records).collect()}
    assert items[(10, 1)]["song"] == "Song B2"
    assert (11, 4) not in items and (11, 3) in items
    songs = {(r["userId"], r["sessionId"], r["itemInSession"]): r
             for r in h.user_session_songs(records).collect()}
    assert songs[(7, 10, 0)]["user"] == "Ann Lee"
    listeners = h.song_listeners(records).collect()
    assert len({(r["song"], r["userId"]) for r in listeners}) == len(listeners)
    assert {r["song"] for r in listeners} >= {"Song A", "Two\nLines", " Blank edge "}


def test_keyed_tables_same_with_files_twice(spark, folder, tmp_path):
    twice = str(tmp_path / "twice")
    for rel, lines in (("a/2025-03-01-events.csv", DAY1), ("b/2025-03-01-events.csv", DAY1),
                       ("a/2025-03-02-events.csv", DAY2)):
        _write(twice, rel, lines)
    once = h.keyed_frames(read_event_csv(spark, folder))
    doubled = h.keyed_frames(read_event_csv(spark, twice))
    for name in once:
        assert sorted(map(tuple, once[name].collect())) == sorted(map(tuple, doubled[name].collect()))


def test_load_lookup_and_upsert(spark, folder):
    root = work_dir(spark, "test-history")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    counts = dict(h.load_history(spark, folder, db, root, buckets=4).collect())
    assert counts == {"event_extract": 6, "session_items": 4, "user_session_songs": 4,
                      "song_listeners": 5}
    items = spark.table(f"{db}.session_items")
    assert [tuple(r) for r in h.lookup_session_item(items, 10, 1).collect()] == [
        ("Ann Band", "Song B2", 121.0)]
    playlist = h.lookup_user_session_playlist(spark.table(f"{db}.user_session_songs"), 8, 11)
    assert [r["itemInSession"] for r in playlist.collect()] == [2, 3]
    records = read_event_csv(spark, folder)
    before, after = h.split_by_file_date(records, dt.date(2025, 3, 2))
    h.write_keyed_table(h.session_items(before), "session_items", f"{db}.session_items", root + "/old", 4)
    merged = h.upsert_keyed_table(spark, "session_items", h.session_items(after), db, root, 4).collect()
    again = h.upsert_keyed_table(spark, "session_items", h.session_items(after), db, root, 4).collect()
    assert sorted(map(tuple, merged)) == sorted(map(tuple, again))
    assert {(r[0], r[1]): r[4] for r in merged}[(10, 1)] == "Song B2"
    # The batch wins even with older records: the first day's rows come back.
    older = h.upsert_keyed_table(spark, "session_items", h.session_items(before), db, root, 4).collect()
    first = {(r[0], r[1]): tuple(r) for r in h.session_items(before).collect()}
    assert {k: v for k, v in ((r[:2], tuple(r)) for r in older) if k in first} == first
    assert len(older) == len(merged)


def test_undated_files_fail_the_split(spark):
    records = spark.createDataFrame([("events.csv",)], "file_name string")
    with pytest.raises(Exception, match="no date in file name"):
        h.split_by_file_date(records, dt.date(2025, 3, 2))[0].collect()


def test_hot_keys_are_written_by_several_tasks(spark):
    # A third of the rows have one key.
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("int").alias("sessionId"),
        F.col("id").cast("int").alias("itemInSession"), F.sha2(F.col("id").cast("string"), 256).alias("artist"),
        F.lit(1.0).alias("length"), F.lit("s").alias("song"))
    root = work_dir(spark, "test-layout")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        h.write_keyed_table(rows, "session_items", f"{db}.session_items", root + "/items", 4)
        write_layout(rows, f"{db}.plain", root + "/plain", sort_by=["itemInSession"])
    finally:
        spark.conf.unset(size)
    file = F.col("_metadata.file_path")
    stored = spark.read.parquet(root + "/items")
    assert stored.count() == 60_000
    assert stored.where("sessionId = 7").select(file).distinct().count() > 1
    ranges = sorted(tuple(r) for r in spark.read.parquet(root + "/plain").groupBy(file).agg(
        F.min("itemInSession").alias("low"), F.max("itemInSession").alias("high")).select("low", "high").collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_quoted_extract_round_trip(spark, folder, tmp_path):
    extract = h.event_extract(read_event_csv(spark, folder))
    path = work_dir(spark, "test-extract")
    write_quoted_csv(extract, path)
    back = read_quoted_csv(spark, path, schemas.EVENT_EXTRACT_COLUMNS).collect()
    assert len(back) == 6
    texts = {r["song"] for r in back}
    assert "Two\nLines" in texts and " Blank edge " in texts
    assert all(v is not None for r in back for v in r)
    raw = spark.read.text(path).collect()
    assert raw[0][0].startswith('"artist","firstName"')


def test_extract_read_back_typed(spark, folder):
    from quaystone.sinks.csv_files import read_quoted_csv_typed
    path = work_dir(spark, "test-extract-typed")
    write_quoted_csv(h.event_extract(read_event_csv(spark, folder)), path)
    rows = read_quoted_csv_typed(spark, path, schemas.EVENT_EXTRACT_TYPED).collect()
    assert len(rows) == 6
    assert {(r["sessionId"], r["itemInSession"]) for r in rows} >= {(10, 0), (11, 2)}
    assert all(isinstance(r["length"], float) for r in rows if r["length"] is not None)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    # Titles with line breaks, and a stray quote near the end, made up for the test.
    root = str(tmp_path / "split")
    lines = [HEADER]
    bad = set()
    for i in range(400):
        if i % 7 == 0:
            bad.add((len(lines) + 1, "bad_number"))
        number = " 1" if i % 7 == 0 else "1"
        lines += [f'"A, ""B""",Logged In,A,F,{number},L,1.0,free,X,PUT,NextSong,,1,"One', f'Two, {i}",200,1,2']
    bad.add((len(lines) + 1, "field_count"))
    lines += ['A,"Logged In,A,F,1'] * 2 + ['"A",b,"c'] * 30
    _write(root, "event_data/c000/2025-03-01-events.csv", lines)
    stray_end = len(lines)
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "3000")
    try:
        text = read_text_lines(spark, root)
        assert text.select("split").distinct().count() > 5
        assert [r["line"] for r in text.orderBy("line_no").collect()] == lines
        found = {(r["line_no"], r["reason"]) for r in h.validate_records(text).collect()}
        counts = dict((r["file_name"], r["record_count"]) for r in h.record_counts(text).collect())
    finally:
        spark.conf.unset(size)
    starts, quotes = [], 0
    for n, line in enumerate(lines, 1):
        if quotes % 2 == 0:
            starts.append(n)
        quotes += line.count('"')
    assert counts["*"] == len(starts) - 1
    assert {f for f in found if f[0] < stray_end - 31} == {b for b in bad if b[0] < stray_end - 31}
    assert {f[0] for f in found if f[0] >= stray_end - 31} == {n for n in starts if n >= stray_end - 31}


@pytest.mark.parametrize("row", [
    '"A","F","M","12d","L","1.0","free","X","1","S","2"', '"A","F","M"," 1","L","1.0","free","X","1","S","2"',
    '"A","F","M","1","L","1.0","free","X","99999999999","S","2"', '"A","F","M","1"'])
def test_typed_extract_rejects_bad_records(spark, tmp_path, row):
    from quaystone.sinks.csv_files import read_quoted_csv_typed
    _write(str(tmp_path), "extract/part.csv", [",".join(schemas.EVENT_EXTRACT_COLUMNS), row])
    with pytest.raises(Exception):
        read_quoted_csv_typed(spark, str(tmp_path / "extract"), schemas.EVENT_EXTRACT_TYPED).collect()
