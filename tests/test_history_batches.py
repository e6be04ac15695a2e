"""Batches merged into the stored listening tables."""

import os

from quaystone.plans import history_batches as hb
from quaystone.plans.history import SESSION_ITEMS
from quaystone.schemas import EVENT_CSV_HEADER
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl


def _database(spark):
    root = work_dir(spark, "t-batches")
    return tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db"), root


def test_only_touched_buckets_are_written(spark):
    db, root = _database(spark)

    def merge(*rows):
        # Made-up session items: session, position, artist, length, song.
        return hb.merge_batch(spark, "session_items", spark.createDataFrame(rows, SESSION_ITEMS), db, root, 8)

    first = [(s, 0, "A", 1.0, f"song {s}") for s in range(40)]
    assert merge(*first) == (40, 0, 40)
    folders = hb.bucket_folders(spark, f"{db}.session_items")
    assert len(folders) > 4
    files = sorted(spark.table(f"{db}.session_items").inputFiles())
    reader = spark.table(f"{db}.session_items")

    second = [(3, 0, "B", None, "new"), (3, 1, "B", 2.0, "more")]
    assert merge(*second) == (1, 1, 41)
    now = hb.bucket_folders(spark, f"{db}.session_items")
    assert sum(now[b] != folders[b] for b in folders) == 1
    assert len(set(files) & set(spark.table(f"{db}.session_items").inputFiles())) >= len(folders) - 1
    rows = {tuple(r) for r in spark.table(f"{db}.session_items").collect()}
    assert rows == {r for r in first if r[0] != 3} | set(second)
    # Who began to read before the merge still finds the table as it was.
    assert {tuple(r) for r in reader.collect()} == set(first)

    assert merge(*second) == (0, 2, 41)
    assert merge() == (0, 0, 41)


def test_months_are_logged(spark, tmp_path):
    # Made-up records: March plays position 0, April replaces it and adds one, May has only a header.
    record = dict.fromkeys(EVENT_CSV_HEADER, "")
    record.update(artist="A", song="S", sessionId="1", itemInSession="0", userId="7", ts="1", firstName="F")
    files = {"2025-03-01": [record], "2025-04-02": [record, record | {"itemInSession": "1"}, record | {"artist": ""}],
             "2025-05-03": []}
    for day, records in files.items():
        os.makedirs(tmp_path / "event_data" / day[-1])
        lines = [",".join(EVENT_CSV_HEADER), *(",".join(r.values()) for r in records)]
        (tmp_path / "event_data" / day[-1] / f"{day}-events.csv").write_text("\n".join(lines))
    db, root = _database(spark)
    log = {tuple(r) for r in hb.merge_months(spark, str(tmp_path), db, root, 4).collect()}
    assert log == {(month, table, *counts) for table, months in {
        "session_items": [(1, 0, 1), (1, 1, 2), (0, 0, 2)],
        "user_session_songs": [(1, 0, 1), (1, 1, 2), (0, 0, 2)],
        "song_listeners": [(1, 0, 1), (0, 1, 1), (0, 0, 1)],
    }.items() for month, counts in zip(["2025-03", "2025-04", "2025-05"], months)}
