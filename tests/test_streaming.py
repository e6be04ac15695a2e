"""Streaming jobs over log and sensor files written by the test, delivered in
two steps with a restart in between."""

import json
import os

from quaystone import schemas
from quaystone.session import work_dir
from quaystone.streaming import log_jobs as lj

MIN = 60_000
DAY = 24 * 60 * MIN


def _event(ts, user="7", page="NextSong", song="S", artist="A", session=1, item=0):
    row = {c: None for c in schemas.LISTEN_EVENT_COLUMNS}
    row.update(ts=ts, userId=user, page=page, song=song, artist=artist, sessionId=session,
               itemInSession=item, auth="Logged In", level="free", method="PUT", status=200,
               length=100.0)
    return row


def _write_log(root, day, rows, mtime):
    path = os.path.join(root, "log_data", "2025", "03", f"2025-03-{day:02d}-events.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    os.utime(path, (mtime, mtime))


BASE = 1740787200000  # 2025-03-01 00:00:00 UTC

# Log rows made up for the test: day 1 and day 2 plays, a repeat within the
# day-1 file, a copy of a day-1 row re-sent in the day-2 file, a late row.
DAY1 = [_event(BASE + 1 * MIN), _event(BASE + 2 * MIN), _event(BASE + 2 * MIN),
        _event(BASE + 45 * MIN, page="Home")]
DAY2 = [_event(BASE + DAY + 5 * MIN, user="8"), _event(BASE + 1 * MIN),
        _event(BASE + 25 * MIN, user="9")]


def _deliver(tmp_path):
    root = str(tmp_path / "logs")
    _write_log(root, 1, DAY1, 1_600_000_000)
    return root


def test_windows_sessions_and_restart(spark, tmp_path):
    root = _deliver(tmp_path)
    base = work_dir(spark, "t-stream")
    out, ck = f"{base}/w", f"{base}/wck"
    sout, sck = f"{base}/s", f"{base}/sck"
    lj.run_plays_per_window(spark, root, out, ck)
    lj.run_listening_sessions(spark, root, sout, sck)
    _write_log(root, 2, DAY2, 1_600_000_100)
    for _ in range(2):
        lj.run_plays_per_window(spark, root, out, ck)
        lj.run_listening_sessions(spark, root, sout, sck)
    windows = {r["window_start"].strftime("%d %H:%M"): r["plays"]
               for r in lj.plays_per_window_result(spark, out, ck).collect()}
    assert windows == {"01 00:00": 4, "01 00:20": 1, "02 00:00": 1}
    sessions = sorted(tuple(r) for r in lj.listening_sessions_result(spark, sout, sck).collect())
    assert sessions == [("7", BASE + MIN, BASE + 2 * MIN + 30 * MIN, 4),
                        ("8", BASE + DAY + 5 * MIN, BASE + DAY + 35 * MIN, 1),
                        ("9", BASE + 25 * MIN, BASE + 55 * MIN, 1)]


def test_dedup_keeps_first_file(spark, tmp_path):
    root = _deliver(tmp_path)
    base = work_dir(spark, "t-dedup")
    lj.run_event_dedup(spark, root, f"{base}/o", f"{base}/ck")
    _write_log(root, 2, DAY2, 1_600_000_100)
    lj.run_event_dedup(spark, root, f"{base}/o", f"{base}/ck")
    lj.run_event_dedup(spark, root, f"{base}/o", f"{base}/ck")
    rows = spark.read.parquet(f"{base}/o").collect()
    assert len(rows) == 5
    first = [r for r in rows if r["ts"] == BASE + MIN]
    assert len(first) == 1 and first[0]["log_file"].endswith("2025-03-01-events.json")


def test_running_totals_and_fact_append(spark, tmp_path):
    root = _deliver(tmp_path)
    base = work_dir(spark, "t-totals")
    songs = spark.createDataFrame([(1, "AR1", None, None, "", "A", "SO1", "S", 100.4, 0)],
                                  schemas.SONG)
    lj.run_song_play_totals(spark, root, f"{base}/t", f"{base}/tck")
    lj.run_songplays_append(spark, root, songs, f"{base}/f", f"{base}/fck")
    _write_log(root, 2, DAY2, 1_600_000_100)
    for _ in range(2):
        lj.run_song_play_totals(spark, root, f"{base}/t", f"{base}/tck")
        lj.run_songplays_append(spark, root, songs, f"{base}/f", f"{base}/fck")
    totals = [tuple(r) for r in lj.song_play_totals_result(spark, f"{base}/t").collect()]
    assert totals == [("A", "S", 6)]
    facts = spark.read.parquet(f"{base}/f").collect()
    assert len(facts) == 6 and all(r["songid"] == "SO1" for r in facts)


def test_sensor_pairing_and_incremental_promote(spark, tmp_path):
    acc_root, step_root = str(tmp_path / "acc"), str(tmp_path / "step")
    os.makedirs(acc_root)
    os.makedirs(step_root)
    # Readings and customers made up for the test.
    acc = [{"user": "a@x.org", "timestamp": BASE + i * 200, "x": 0.1, "y": 0.2, "z": 0.3}
           for i in range(5)] + [{"user": "b@x.org", "timestamp": BASE, "x": 1.0, "y": 1.0, "z": 1.0}]
    step = [{"sensorReadingTime": BASE + i * 200, "serialNumber": "SN1", "distanceFromObject": 100 + i}
            for i in range(5)]
    customers = spark.createDataFrame(
        [("A", "a@x.org", "1", "", "SN1", 1, 1, 5, None, None),
         ("B", "b@x.org", "2", "", "SN2", 1, 1, None, None, None)], schemas.CUSTOMER)
    for i, chunk in enumerate((acc[:3], acc[3:])):
        with open(os.path.join(acc_root, f"a{i}.json"), "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in chunk))
    with open(os.path.join(step_root, "s0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in step))
    base = work_dir(spark, "t-sensors")
    for _ in range(2):
        lj.run_sensor_pairing(spark, acc_root, step_root, customers, f"{base}/p", f"{base}/pck")
        lj.run_incremental_promote(spark, acc_root, customers, f"{base}/i", f"{base}/ick")
    pairs = spark.read.parquet(f"{base}/p").collect()
    assert sorted(r["distanceFromObject"] for r in pairs) == [100, 101, 102, 103, 104]
    promoted = spark.read.parquet(f"{base}/i").collect()
    assert len(promoted) == 5 and {r["user"] for r in promoted} == {"a@x.org"}


def test_tight_watermark_drops_late_copies(spark, tmp_path):
    root = _deliver(tmp_path)
    base = work_dir(spark, "t-tight")
    out, ck = f"{base}/w", f"{base}/ck"
    lj.run_plays_per_window(spark, root, out, ck, watermark="1 hour", files_per_trigger=1)
    _write_log(root, 2, DAY2, 1_600_000_100)
    lj.run_plays_per_window(spark, root, out, ck, watermark="1 hour", files_per_trigger=1)
    # A later file re-sends a day-1 play after the watermark has passed day 1.
    _write_log(root, 3, [_event(BASE + 1 * MIN)], 1_600_000_200)
    lj.run_plays_per_window(spark, root, out, ck, watermark="1 hour", files_per_trigger=1)
    windows = {r["window_start"].strftime("%d %H:%M"): r["plays"]
               for r in lj.plays_per_window_result(spark, out, ck).collect()}
    assert windows == {"01 00:00": 4, "01 00:20": 1, "02 00:00": 1}
    relaxed_out, relaxed_ck = f"{base}/r", f"{base}/rck"
    lj.run_plays_per_window(spark, root, relaxed_out, relaxed_ck, files_per_trigger=1)
    relaxed = {r["window_start"].strftime("%d %H:%M"): r["plays"]
               for r in lj.plays_per_window_result(spark, relaxed_out, relaxed_ck).collect()}
    assert relaxed["01 00:00"] == 5


def test_small_batches_keep_state_in_few_partitions(spark, tmp_path):
    root, base, name = _deliver(tmp_path), work_dir(spark, "t-state"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "200")
    try:
        lj.run_plays_per_window(spark, root, f"{base}/w", f"{base}/ck")
        assert spark.conf.get(name) == "200"
    finally:
        spark.conf.set(name, before)
    state = spark.read.format("state-metadata").load(f"{base}/ck")
    assert state.first()["numPartitions"] == lj.STATE_PARTITIONS


def test_streams_hold_only_the_latest_state_in_memory(spark):
    names = "spark.sql.shuffle.partitions", "spark.sql.streaming.maxBatchesToRetainInMemory"
    before = [spark.conf.get(name, None) for name in names]
    with lj.state_settings(spark, 2):
        assert [spark.conf.get(name) for name in names] == ["2", "1"]
    assert [spark.conf.get(name, None) for name in names] == before
