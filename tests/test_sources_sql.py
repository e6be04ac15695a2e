"""JSON bulk loads from files written by the test, templated month folders,
SQL over frames and predicate filters."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quaystone.plans import hourly, warehouse
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sql import filter_by_predicate, sql_over_frames

# JSON paths of the activity log, in the order of the staging columns.
LOG_PATHS = ["$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession",
             "$.lastName", "$.length", "$.level", "$.location", "$.method", "$.page",
             "$.registration", "$.sessionId", "$.song", "$.status", "$.ts", "$.userAgent",
             "$.userId"]


def _write(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r) for r in records) + "\n")


def test_sql_over_frames_and_predicates(spark):
    df = spark.createDataFrame([(1, None), (2, 0), (3, 5)], "id int, consent bigint")
    out = sql_over_frames(spark, "SELECT id FROM {t} WHERE consent <> 0", t=df)
    assert [r[0] for r in out.collect()] == [3]
    by_column = filter_by_predicate(df, F.col("consent").isNotNull() & (F.col("consent") != 0))
    by_python = filter_by_predicate(df, lambda r: r["consent"] is not None and r["consent"] != 0)
    assert sorted(r[0] for r in by_column.collect()) == sorted(r[0] for r in by_python.collect()) == [3]


def test_star_pipelines_from_files(spark, tmp_path):
    logs, songs = str(tmp_path / "log_data"), str(tmp_path / "song_data")
    # A made-up play and the song it matches.
    rec = {"artist": "Band", "auth": "Logged In", "firstName": "F", "gender": "F",
           "itemInSession": 0, "lastName": "L", "length": 152.92036, "level": "free",
           "location": "X", "method": "PUT", "page": "NextSong", "registration": 1.5e12,
           "sessionId": 338, "song": "T", "status": 200, "ts": 1541990258796,
           "userAgent": "UA", "userId": "7"}
    _write(f"{logs}/2018/11/2018-11-12-events.json", [rec, dict(rec, page="Home")])
    _write(f"{songs}/A/B/C/TRA.json", [{"num_songs": 1, "artist_id": "Band", "artist_name": "Band",
                                        "song_id": "SO1", "title": "T", "duration": 152.5,
                                        "year": 0}])
    root = work_dir(spark, "t-files")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    counts = dict(warehouse.rebuild_star_from_files(spark, logs, LOG_PATHS, songs, db, root,
                                                    buckets=2).collect())
    assert counts == {"events_stage": 2, "songs_stage": 1, "songplays": 1, "users": 1,
                      "songs": 1, "artists": 1, "time": 1}
    assert spark.table(f"{db}.songplays").first()["song_id"] == "SO1"
    db2 = tbl.create_namespace(spark, "t2_" + root.rsplit("-", 1)[-1], root + "/db2")
    counts = dict(hourly.run_hourly_star_from_files(
        spark, logs + "/{year}/{month}/", dt.datetime(2018, 11, 1), songs, db2).drop("rejected").collect())
    assert counts["songplays"] == 1 and counts["staging_events"] == 2
    assert spark.table(f"{db2}.songplays").first()["songid"] == "SO1"
