"""Warehouse and hourly star jobs: results against their expected-result SQL, load
modes, and the declared column rules."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from quaystone import schemas
from quaystone.plans import hourly, warehouse
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sources.tables import listen_events, song_catalog

CASES = [
    (warehouse.stage_activity_log, warehouse.STAGED_EVENTS_SQL),
    (warehouse.stage_song_catalog, warehouse.STAGED_SONGS_SQL),
    (warehouse.dim_users, warehouse.DIM_USERS_SQL),
    (warehouse.dim_songs, warehouse.DIM_SONGS_SQL),
    (warehouse.dim_artists, warehouse.DIM_ARTISTS_SQL),
    (warehouse.dim_time_from_events, warehouse.DIM_TIME_FROM_EVENTS_SQL),
    (warehouse.dim_users_latest, warehouse.DIM_USERS_LATEST_SQL),
    (warehouse.warehouse_star_rebuild, warehouse.WAREHOUSE_STAR_COUNTS_SQL),
    (hourly.songplays_by_title_artist_length, hourly.HOURLY_SONGPLAYS_SQL),
    (hourly.hourly_dim_users, hourly.HOURLY_DIM_USERS_SQL),
    (hourly.hourly_dim_songs, hourly.HOURLY_DIM_SONGS_SQL),
    (hourly.hourly_dim_artists, hourly.HOURLY_DIM_ARTISTS_SQL),
    (hourly.dim_time_from_plays, hourly.DIM_TIME_FROM_PLAYS_SQL),
    (hourly.staging_events_typed, hourly.STAGING_EVENTS_TYPED_SQL),
    (hourly.staging_songs_rounded, hourly.STAGING_SONGS_ROUNDED_SQL),
    (hourly.table_load_append, hourly.TABLE_LOAD_APPEND_SQL),
    (hourly.table_truncate_insert, hourly.TABLE_TRUNCATE_INSERT_SQL),
    (hourly.null_key_count, hourly.NULL_KEY_COUNT_SQL),
    (hourly.hourly_star_run, hourly.HOURLY_STAR_COUNTS_SQL),
    (hourly.star_quality_checks, hourly.STAR_QUALITY_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small).collect(), duck.execute(sql).fetchall())


def test_warehouse_fact_keys_are_distinct(spark, sf_small, duck):
    facts = warehouse.songplays_by_artist_id(spark, sf_small)
    rows = facts.collect()
    keys = [r["songplay_id"] for r in rows]
    assert len(set(keys)) == len(keys) and min(keys) >= 0
    sql = f"""SELECT DISTINCT make_timestamp((ts // 1000) * 1000000), userId, level, s.song_id,
              artist, CAST(sessionId AS VARCHAR), location, userAgent
              FROM listen_events e LEFT JOIN ({warehouse.STAGED_SONGS_SQL}) s
              ON e.artist = s.artist_id AND e.song = s.title WHERE page = 'NextSong'"""
    assert_same_rows([tuple(r)[1:] for r in rows], duck.execute(sql).fetchall())


def test_layout_write_keeps_rows_and_buckets(spark, sf_small):
    stored = warehouse.songplays_layout_write(spark, sf_small)
    assert stored.count() == warehouse.songplays_by_artist_id(spark, sf_small).count()
    root = work_dir(spark, "test-layout")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    warehouse.rebuild_star(spark, listen_events(spark, sf_small), song_catalog(spark, sf_small),
                           db, root, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.songplays").join(spark.table(f"{db}.users"), "user_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan, plan
    files = spark.table(f"{db}.songplays").inputFiles()
    assert all(f.endswith(".zstd.parquet") for f in files)


def _users_table(spark):
    root = work_dir(spark, "test-users")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    table = f"{db}.users"
    tbl.create_table_if_absent(spark, table, schemas.HOURLY_USERS)
    return table


def test_append_twice_doubles_and_truncate_replaces(spark):
    table = _users_table(spark)
    # Rows made up for the test, including a null id and repeated rows.
    batch = spark.createDataFrame([(1, "A", "B", "F", "free"), (None, None, None, None, "free"),
                                   (1, "A", "B", "F", "free")],
                                  "a int, b string, c string, d string, e string")
    tbl.load_append(spark, batch, table)
    tbl.load_append(spark, batch, table)
    assert spark.table(table).count() == 6
    tbl.load_truncate_insert(spark, batch, table)
    tbl.load_truncate_insert(spark, batch, table)
    assert spark.table(table).count() == 3
    assert spark.table(table).columns == schemas.HOURLY_USERS.fieldNames()


def _new_database(spark, name):
    root = work_dir(spark, name)
    return tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")


def _events(spark, *changes):
    """Made-up log records: a play by user 7, each with some fields changed."""
    play = dict.fromkeys(schemas.LISTEN_EVENT_COLUMNS)
    play.update(page="NextSong", ts=1541990258796, userId="7", level="free", song="S", artist="A",
                length=100.0, sessionId=338, itemInSession=0, status=200, auth="Logged In", method="PUT")
    return spark.createDataFrame([tuple((play | c).values()) for c in changes], schemas.LISTEN_EVENT)


def _songs(spark, *titles):
    return spark.createDataFrame([(1, "AR1", None, None, "", "A", f"SO{i}", t, 100.2, 0)
                                  for i, t in enumerate(titles)], schemas.SONG)


def test_rows_with_faults_are_set_aside_one_by_one(spark):
    db = _new_database(spark, "test-rejects")
    wide = "t" * 255 + "é"
    events = _events(spark, {}, {}, {"sessionId": None}, {"userId": ""}, {"userId": None, "sessionId": None},
                     {"song": "t" * 254 + "é"}, {"song": wide}, {"song": wide, "artist": wide}, {"page": "Home"})
    songs = _songs(spark, "S", "S", wide)

    def run(**options):
        return {r["table_name"]: (r["row_count"], r["rejected"])
                for r in hourly.run_hourly_star(spark, events, songs, db, **options).collect()}

    # Each of the two sound plays of S finds two songs; a play without both ids counts once.
    assert run() == {"staging_events": (7, 2), "staging_songs": (2, 1), "songplays": (5, 6), "users": (1, 1),
                     "songs": (2, 0), "artists": (1, 0), "time": (5, 0)}
    assert run() == {"staging_events": (7, 2), "staging_songs": (2, 1), "songplays": (10, 6), "users": (2, 1),
                     "songs": (4, 0), "artists": (2, 0), "time": (10, 0)}
    assert run(mode="truncate")["time"] == (5, 0)
    rejects = spark.table(f"{db}.rejects")
    assert rejects.select("run_id").distinct().count() == 3
    found = {(r["table_name"], *sorted(r["broken_rules"])) for r in rejects.collect()}
    assert found == {("staging_events", "max_bytes song"), ("staging_events", "max_bytes artist", "max_bytes song"),
                     ("staging_songs", "max_bytes title"), ("songplays", "not_null playid"),
                     ("songplays", "not_null userid"), ("songplays", "not_null playid", "not_null userid"),
                     ("users", "not_null userid")}
    assert rejects.where("table_name = 'staging_songs'").first()["record"].count(wide) == 1


def test_table_contract_counts(spark, sf_small, duck):
    report = {(r["table_name"], r["rule"], r["column_name"]): r
              for r in hourly.table_contract(spark, sf_small).collect()}
    null_users = duck.execute(
        f"SELECT count(*) FROM ({hourly.HOURLY_DIM_USERS_SQL}) WHERE userid IS NULL").fetchone()[0]
    assert report[("users", "not_null", "userid")]["violations"] == null_users
    assert report[("songs", "max_bytes", "title")]["rejects_load"] is True
    assert report[("songplays", "max_bytes", "playid")]["violations"] == 0
    dup = duck.execute(f"""SELECT coalesce(sum(c), 0) FROM (SELECT playid, count(*) c
        FROM ({hourly.HOURLY_SONGPLAYS_SQL}) WHERE playid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)""").fetchone()[0]
    assert report[("songplays", "primary_key", "playid")]["violations"] == dup
    assert report[("songplays", "primary_key", "playid")]["rejects_load"] is False


def test_backfill_reads_one_month(spark, sf_small):
    import datetime as dt
    events = listen_events(spark, sf_small)
    month = hourly.events_of_month(events, dt.datetime(2025, 4, 15))
    assert month.where(~F.col("log_file").startswith("log_data/2025/04/")).count() == 0
    assert hourly.log_month_prefix(dt.datetime(2025, 4, 15)) == "log_data/2025/04/"
    rows = hourly.hourly_star_backfill(spark, sf_small).count()
    first = events.agg(F.min("log_file")).first()[0]
    y, m = first.split("/")[1:3]
    subset = events.where(F.col("log_file").startswith(f"log_data/{y}/{m}/"))
    expected = hourly.build_songplays(hourly.stage_events_typed(subset), hourly.stage_songs_rounded(
        song_catalog(spark, sf_small))).where("playid is not null and userid is not null")
    assert rows == expected.count()
