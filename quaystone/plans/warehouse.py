"""Warehouse star: stage the activity log and song metadata as text, then build
the songplays fact (matched on artist id and title, identity key) and the
users, songs, artists and time dimensions.

The DataFrame functions (``stage_*``, ``build_*``) are pure transforms; the
functions named after a table take ``(spark, data_dir)`` and read the input
tables of that folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.functions import (
    calendar_parts,
    epoch_millis_to_timestamp,
    identity_surrogate_key,
    truncate_utf8_bytes,
)
from quaystone.functions.text import number_text
from quaystone.operators.joins import broadcast_if_small
from quaystone.operators.latest import latest_per_key
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sinks.layout import write_layout
from quaystone.sources.json_files import read_json_by_name, read_json_by_paths
from quaystone.sources.tables import listen_events, song_catalog

# Width of the song staging text columns, in UTF-8 bytes.
SONG_TEXT_BYTES = 256


# ---------------------------------------------------------------- staging

def stage_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Activity log mapped by position to the text staging columns; the
    artist name lands in ``artist_id``. Integers become decimal text. Columns named
    in ``keep`` follow unchanged, here and in the tables built from the events."""
    e = events
    return e.select(
        F.col("artist").alias("artist_id"),
        F.col("auth"),
        F.col("firstName").alias("first_name"),
        F.col("gender"),
        F.col("itemInSession").cast("string").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        F.col("level"),
        F.col("location"),
        F.col("method"),
        F.col("page"),
        number_text(F.col("registration").cast("double")).alias("registration"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("song").alias("song_title"),
        F.col("status").cast("string").alias("status"),
        F.col("ts").cast("string").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        F.col("userId").cast("string").alias("user_id"),
        *keep,
    )


def stage_songs(songs: DataFrame, max_bytes: int = SONG_TEXT_BYTES) -> DataFrame:
    """Song metadata by key name; text longer than ``max_bytes`` UTF-8 bytes is
    cut to whole characters."""
    cols = []
    for f in schemas.SONGS_STAGE.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.dataType.simpleString() == "string":
            c = truncate_utf8_bytes(c, max_bytes)
        cols.append(c.alias(f.name))
    return songs.select(*cols)


# ---------------------------------------------------------------- star

def _plays(events_stage: DataFrame) -> DataFrame:
    return events_stage.where(F.col("page") == "NextSong")


def build_songplays(events_stage: DataFrame, songs_stage: DataFrame,
                    with_key: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Plays left-joined to songs on artist id = logged artist and title =
    song title (exact text); distinct over the eight fact columns; then an
    identity key. ``artist_id`` is the play's own value."""
    plays = _plays(events_stage).select(
        epoch_millis_to_timestamp(F.col("ts").cast("bigint")).alias("start_time"),
        "user_id", "level", "session_id", "location", "user_agent",
        "artist_id", "song_title", *keep)
    songs = broadcast_if_small(songs_stage.select(
        F.col("artist_id").alias("s_artist_id"), F.col("title").alias("s_title"),
        "song_id").distinct())
    joined = plays.join(
        songs,
        (plays["artist_id"] == songs["s_artist_id"]) & (plays["song_title"] == songs["s_title"]),
        "left")
    facts = joined.select("start_time", "user_id", "level", "song_id", "artist_id",
                          "session_id", "location", "user_agent", *keep).distinct()
    if not with_key:
        return facts
    return facts.select(identity_surrogate_key().alias("songplay_id"), *facts.columns)


def build_users(events_stage: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct user attribute rows among plays (a level change repeats a user)."""
    return _plays(events_stage).select(
        "user_id", "first_name", "last_name", "gender", "level", *keep).distinct()


def build_users_latest(events_stage: DataFrame) -> DataFrame:
    """One row per user: attributes of the latest play; on a tie 'paid' wins."""
    plays = _plays(events_stage).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    return latest_per_key(
        plays, ["user_id"],
        [F.col("ts").cast("bigint"), (F.col("level") == "paid")],
        ["first_name", "last_name", "gender", "level"])


def build_songs(songs_stage: DataFrame) -> DataFrame:
    """Distinct song rows."""
    return songs_stage.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artists(songs_stage: DataFrame) -> DataFrame:
    """Distinct artist attribute rows."""
    return songs_stage.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_time_from_events(events_stage: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each distinct second of any event, with calendar parts. The distinct
    runs on the bare timestamp so only it is shuffled."""
    secs = events_stage.select(
        epoch_millis_to_timestamp(F.col("ts").cast("bigint")).alias("start_time"), *keep).distinct()
    return secs.select("start_time", *calendar_parts("start_time"), *keep)


# ---------------------------------------------------------------- jobs

def _staged(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Empty the staging table ``name``, load it, and return what it holds."""
    root = work_dir(spark, name.replace("_", "-"))
    database = tbl.create_namespace(spark, "stage_" + root.rsplit("-", 1)[-1], root + "/db")
    table = f"{database}.{name}"
    tbl.create_table_if_absent(spark, table, WAREHOUSE_TABLES[name])
    tbl.load_truncate_insert(spark, rows, table)
    return spark.table(table)


def stage_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity log into its staging table and return the stored rows."""
    return _staged(spark, "events_stage", stage_events(listen_events(spark, data_dir)))


def stage_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song metadata into its staging table and return the stored rows."""
    return _staged(spark, "songs_stage", stage_songs(song_catalog(spark, data_dir)))


def songplays_by_artist_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse songplays fact for the input folder."""
    return build_songplays(stage_events(listen_events(spark, data_dir)),
                           stage_songs(song_catalog(spark, data_dir)))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse users dimension."""
    return build_users(stage_events(listen_events(spark, data_dir)))


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the attributes of their latest play."""
    return build_users_latest(stage_events(listen_events(spark, data_dir)))


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse songs dimension."""
    return build_songs(stage_songs(song_catalog(spark, data_dir)))


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse artists dimension."""
    return build_artists(stage_songs(song_catalog(spark, data_dir)))


def dim_time_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse time dimension over every logged event."""
    return build_time_from_events(stage_events(listen_events(spark, data_dir)))


# ---------------------------------------------------------------- pipeline

WAREHOUSE_TABLES = {
    "events_stage": schemas.EVENTS_STAGE,
    "songs_stage": schemas.SONGS_STAGE,
    "songplays": schemas.WAREHOUSE_SONGPLAYS,
    "users": schemas.WAREHOUSE_USERS,
    "songs": schemas.WAREHOUSE_SONGS,
    "artists": schemas.WAREHOUSE_ARTISTS,
    "time": schemas.WAREHOUSE_TIME,
}


def rebuild_star(spark: SparkSession, events: DataFrame, songs: DataFrame, database: str,
                 root: str, buckets: int = 64) -> DataFrame:
    """Drop and rebuild the seven warehouse tables from raw log and song rows;
    see ``rebuild_star_staged``."""
    return rebuild_star_staged(spark, stage_events(events), stage_songs(songs), database,
                               root, buckets)


def rebuild_star_staged(spark: SparkSession, events_stage: DataFrame, songs_stage: DataFrame,
                        database: str, root: str, buckets: int = 64) -> DataFrame:
    """Drop and rebuild the seven warehouse tables from staging rows.

    Staging tables are written first and the star is built from the stored
    staging rows, so every table of a run derives from one snapshot. Plays
    and users are bucketed alike on ``user_id`` and plays are sorted by
    ``start_time``; songs are sorted by (title, year) and artists by name.
    Returns one row per table with its stored row count."""
    names = {t: f"{database}.{t}" for t in WAREHOUSE_TABLES}
    tbl.reset_tables(spark, {names[t]: s for t, s in WAREHOUSE_TABLES.items()})
    tbl.load_truncate_insert(spark, events_stage, names["events_stage"])
    tbl.load_truncate_insert(spark, songs_stage, names["songs_stage"])
    ev = spark.table(names["events_stage"])
    so = spark.table(names["songs_stage"])
    for t in ("songplays", "users", "songs", "artists", "time"):
        spark.sql(f"DROP TABLE IF EXISTS {names[t]}")
    write_layout(build_songplays(ev, so), names["songplays"], f"{root}/songplays",
                 buckets, "user_id", ["start_time"])
    write_layout(build_users(ev), names["users"], f"{root}/users", buckets, "user_id")
    write_layout(build_songs(so), names["songs"], f"{root}/songs", sort_by=["title", "year"])
    write_layout(build_artists(so), names["artists"], f"{root}/artists", sort_by=["name"])
    write_layout(build_time_from_events(ev), names["time"], f"{root}/time",
                 sort_by=["start_time"])
    return tbl.table_row_counts(spark, names)


def rebuild_star_from_files(spark: SparkSession, log_path: str, log_json_paths: list[str],
                            song_path: str, database: str, root: str,
                            buckets: int = 64) -> DataFrame:
    """Rebuild the star from the raw files: JSON log lines loaded by position
    through ``log_json_paths`` (one path per staging column) and song files
    loaded by key name from their nested folders."""
    events_stage = read_json_by_paths(spark, log_path, log_json_paths, schemas.EVENTS_STAGE)
    songs_stage = stage_songs(read_json_by_name(spark, song_path, schemas.SONG))
    return rebuild_star_staged(spark, events_stage, songs_stage, database, root, buckets)


def warehouse_star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse star from the input folder into a fresh namespace
    under the shared work folder; one row per table with its row count."""
    root = work_dir(spark, "warehouse")
    db = tbl.create_namespace(spark, "warehouse_" + root.rsplit("-", 1)[-1], root + "/db")
    return rebuild_star(spark, listen_events(spark, data_dir), song_catalog(spark, data_dir),
                        db, root, buckets=_bucket_count(spark))


def songplays_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse star with its physical layout and read the fact
    table back: the same rows as the fact, stored co-located by user."""
    root = work_dir(spark, "layout")
    db = tbl.create_namespace(spark, "layout_" + root.rsplit("-", 1)[-1], root + "/db")
    rebuild_star(spark, listen_events(spark, data_dir), song_catalog(spark, data_dir),
                 db, root, buckets=_bucket_count(spark))
    return spark.table(f"{db}.songplays")


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the input tables that state what the jobs return.

def _cut_sql(col: str, max_bytes: int = SONG_TEXT_BYTES) -> str:
    """DuckDB: the longest whole-character prefix of ``col`` within the byte width."""
    return (f"CASE WHEN octet_length(encode({col})) <= {max_bytes} THEN {col} ELSE "
            f"left({col}, list_max(list_filter(range(0, length({col}) + 1), "
            f"lambda k: octet_length(encode(left({col}, k))) <= {max_bytes}))) END")


START_TIME_SQL = "make_timestamp((ts // 1000) * 1000000)"

STAGED_EVENTS_SQL = """
SELECT artist AS artist_id, auth, firstName AS first_name, gender,
       CAST(itemInSession AS VARCHAR) AS item_in_session, lastName AS last_name, length,
       level, location, method, page, CAST(registration AS VARCHAR) AS registration,
       CAST(sessionId AS VARCHAR) AS session_id, song AS song_title,
       CAST(status AS VARCHAR) AS status, CAST(ts AS VARCHAR) AS ts,
       userAgent AS user_agent, userId AS user_id
FROM listen_events"""

STAGED_SONGS_SQL = f"""
SELECT num_songs, {_cut_sql('artist_id')} AS artist_id, artist_latitude, artist_longitude,
       {_cut_sql('artist_location')} AS artist_location,
       {_cut_sql('artist_name')} AS artist_name, {_cut_sql('song_id')} AS song_id,
       {_cut_sql('title')} AS title, duration, year
FROM song_catalog"""

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'"""

DIM_SONGS_SQL = f"""
SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({STAGED_SONGS_SQL})"""

DIM_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ({STAGED_SONGS_SQL})"""

DIM_TIME_FROM_EVENTS_SQL = f"""
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day,
       week(start_time) AS week, month(start_time) AS month, year(start_time) AS year,
       dayofweek(start_time) AS weekday
FROM (SELECT DISTINCT {START_TIME_SQL} AS start_time FROM listen_events)"""

DIM_USERS_LATEST_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
           (level = 'paid') DESC NULLS LAST, firstName DESC NULLS LAST,
           lastName DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) AS rn
  FROM listen_events
  WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')
WHERE rn = 1"""

# The fact without its surrogate key, whose values are open.
SONGPLAYS_SQL = f"""
SELECT DISTINCT {START_TIME_SQL} AS start_time, e.userId AS user_id, e.level, s.song_id,
       e.artist AS artist_id, e.sessionId, e.location, e.userAgent
FROM listen_events e LEFT JOIN ({STAGED_SONGS_SQL}) s
  ON e.artist = s.artist_id AND e.song = s.title
WHERE e.page = 'NextSong'"""

WAREHOUSE_STAR_COUNTS_SQL = f"""
SELECT 'events_stage' AS table_name, count(*) AS row_count FROM listen_events
UNION ALL SELECT 'songs_stage', count(*) FROM song_catalog
UNION ALL SELECT 'songplays', count(*) FROM ({SONGPLAYS_SQL})
UNION ALL SELECT 'users', count(*) FROM ({DIM_USERS_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({DIM_SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({DIM_ARTISTS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({DIM_TIME_FROM_EVENTS_SQL})"""
