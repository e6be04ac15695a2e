"""Concurrent sessions and the listening cube, on made-up plays and against SQL."""

import datetime as dt
import random

import duckdb
import pytest

from helpers import assert_same_rows
from quaystone import schemas
from quaystone.plans import listening_cube, listening_load

START = 1740787200000  # 2025-03-01 00:00:00 UTC
HOUR, DAY = listening_load.HOUR_MS, listening_load.DAY_MS
JOBS = [(listening_load.peaks_by_day, listening_load.LISTENING_PEAKS_SQL),
        (listening_cube.usage_cube, listening_cube.LISTENING_CUBE_SQL)]


def log(spark, plays):
    """Made-up rows of (ts, length, sessionId, userId) and further columns."""
    rows = []
    for ts, length, session, user, more in plays:
        row = dict.fromkeys(schemas.LISTEN_EVENT_COLUMNS) | {
            "ts": ts, "length": length, "sessionId": session, "userId": user, "page": "NextSong"} | more
        rows.append(tuple(row[c] for c in schemas.LISTEN_EVENT_COLUMNS) + ("f",))
    kinds = {f.name: f.dataType.simpleString() for f in schemas.LISTEN_EVENT}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in schemas.LISTEN_EVENT_COLUMNS) + ", log_file string")


@pytest.mark.parametrize("job,sql", JOBS, ids=["peaks", "cube"])
def test_matches_sql_on_the_log_and_on_random_plays(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark.read.parquet(f"{sf_small}/listen_events.parquet")).collect(), duck.execute(sql).fetchall())
    rng = random.Random(3)
    events = log(spark, [(
        START + rng.randint(0, 3 * DAY) // 1000 * 1000, rng.choice([None, 0.5, 1.9, 240.0, 5000.0, 100000.0, float("nan")]),
        rng.choice([None, 1, 2, 3]), rng.choice([None, "", "7", "8"]),
        {"level": rng.choice(["free", None]), "gender": rng.choice("MF"), "location": rng.choice([None, "", "x"]),
         "artist": rng.choice([None, "A"]), "song": rng.choice([None, "S", "T"])}) for _ in range(150)])
    con = duckdb.connect()
    con.register("listen_events", events.toArrow())
    assert_same_rows(job(events).collect(), con.execute(sql).fetchall())
    assert job(events.limit(0)).collect() == []


def test_peaks_across_hours_and_midnight(spark):
    events = log(spark, [
        (START + 23 * HOUR, 7200.0, 1, "7", {}),            # until 01:00 of the next day
        (START + 23 * HOUR + 5000, 10.0, 1, "7", {}),       # within the one before: counts once
        (START + DAY + HOUR, 60.9, 2, "8", {}),             # starts as session 1 ends
        (START + DAY + 5 * HOUR, 1e300, 3, "9", {}),        # never ends
        (START + 9 * DAY, 1.0, 4, "9", {}), (START + 9 * DAY, float("inf"), 5, "9", {})])
    got = sorted(tuple(r) for r in listening_load.peaks_by_day(events).collect())
    assert got == [(dt.date(2025, 3, 1), 2, 1, START + 23 * HOUR, HOUR),
                   (dt.date(2025, 3, 2), 2, 1, START + DAY, HOUR + 60_000 + 19 * HOUR),
                   (dt.date(2025, 3, 10), 1, 2, START + 9 * DAY, 1000)]


def test_cube_in_small_tasks(spark, sf_small, duck):
    events = spark.read.parquet(f"{sf_small}/listen_events.parquet")
    cube = listening_cube.usage_cube(events, cells_per_task=500)
    assert_same_rows(cube.collect(), duck.execute(listening_cube.LISTENING_CUBE_SQL).fetchall())
