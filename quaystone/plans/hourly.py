"""Hourly star: typed staging with whole-number decimals, a hash-keyed fact
matched on title, artist name and rounded length, four dimensions, load modes
and quality checks, as one scheduled run.

Differences from the warehouse star: ids are integers, durations and
coordinates are ``decimal(18,0)``, the fact is not de-duplicated, its
``artistid`` comes from the matched song, and the time table copies every
stored fact row with month and weekday as digit text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone import schemas
from quaystone.functions import (
    calendar_parts,
    epoch_millis_to_timestamp,
    hash_surrogate_key,
    round_to_whole_decimal,
)
from quaystone.plans import quality
from quaystone.operators.joins import broadcast_if_small
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sources.json_files import month_folder, read_json_by_name
from quaystone.sources.tables import listen_events, song_catalog

# Width of every staged text column, in UTF-8 bytes.
TEXT_BYTES = 256

# Path template of one month of daily log files.
LOG_MONTH_TEMPLATE = "log_data/{year}/{month:02d}/"

HOURLY_TABLES = {
    "staging_events": schemas.STAGING_EVENTS,
    "staging_songs": schemas.STAGING_SONGS,
    "songplays": schemas.HOURLY_SONGPLAYS,
    "users": schemas.HOURLY_USERS,
    "songs": schemas.HOURLY_SONGS,
    "artists": schemas.HOURLY_ARTISTS,
    "time": schemas.HOURLY_TIME,
}

# Declared NOT NULL columns of the star tables.
NOT_NULL = {
    "songplays": ["playid", "start_time", "userid"],
    "users": ["userid"],
    "songs": ["songid"],
    "artists": ["artistid"],
    "time": ["start_time"],
}


# ---------------------------------------------------------------- staging

def stage_events_typed(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Activity log as the hourly staging table types it: integer ids,
    ``decimal(18,0)`` length and registration, '' or null userId as null.
    Columns named in ``keep`` follow unchanged."""
    return events.select(
        "artist", "auth", F.col("firstName").alias("firstname"), "gender",
        F.col("itemInSession").cast("int").alias("iteminsession"),
        F.col("lastName").alias("lastname"),
        round_to_whole_decimal("length").alias("length"),
        "level", "location", "method", "page",
        round_to_whole_decimal("registration").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionid"), "song",
        F.col("status").cast("int").alias("status"),
        F.col("ts").cast("bigint").alias("ts"),
        F.col("userAgent").alias("useragent"),
        F.nullif(F.col("userId"), F.lit("")).cast("int").alias("userid"), *keep)


def stage_songs_rounded(songs: DataFrame) -> DataFrame:
    """Song metadata with coordinates and duration rounded to whole numbers."""
    return songs.select(
        F.col("num_songs").cast("int").alias("num_songs"), "artist_id", "artist_name",
        round_to_whole_decimal("artist_latitude").alias("artist_latitude"),
        round_to_whole_decimal("artist_longitude").alias("artist_longitude"),
        "artist_location", "song_id", "title",
        round_to_whole_decimal("duration").alias("duration"),
        F.col("year").cast("int").alias("year"))


# ---------------------------------------------------------------- star

def build_songplays(staging_events: DataFrame, staging_songs: DataFrame,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Plays left-joined to songs on song = title, artist = artist_name and
    length = duration (whole decimals). No de-duplication: repeated plays and
    repeated song rows multiply. ``playid`` hashes session and start time. Event columns
    named in ``keep`` follow unchanged."""
    plays = staging_events.where(F.col("page") == "NextSong").select(
        epoch_millis_to_timestamp("ts").alias("start_time"),
        "userid", "level", "sessionid", "location",
        F.col("useragent").alias("user_agent"), "song", "artist", "length", *keep)
    songs = broadcast_if_small(staging_songs.select(
        F.col("title").alias("s_title"), F.col("artist_name").alias("s_artist"),
        F.col("duration").alias("s_duration"),
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid")))
    joined = plays.join(
        songs,
        (plays["song"] == songs["s_title"]) & (plays["artist"] == songs["s_artist"])
        & (plays["length"] == songs["s_duration"]),
        "left")
    return joined.select(
        hash_surrogate_key("sessionid", "start_time").alias("playid"),
        "start_time", "userid", "level", "songid", "artistid", "sessionid",
        "location", "user_agent", *keep)


def build_users(staging_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct user rows among plays, integer user ids."""
    return staging_events.where(F.col("page") == "NextSong").select(
        "userid", F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level", *keep).distinct()


def build_songs(staging_songs: DataFrame) -> DataFrame:
    """Distinct song rows with whole-number durations."""
    return staging_songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        "year", "duration").distinct()


def build_artists(staging_songs: DataFrame) -> DataFrame:
    """Distinct artist rows with whole-number coordinates."""
    return staging_songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude")).distinct()


def build_time(songplays: DataFrame) -> DataFrame:
    """One calendar row per fact row (equal start times repeat); month and
    weekday as digit text."""
    return songplays.select("start_time", *calendar_parts("start_time", text_month_weekday=True))


# ---------------------------------------------------------------- jobs

def _staged(spark: SparkSession, rows: DataFrame, short: str) -> DataFrame:
    """The rows of a new staging table after ``rows`` were loaded; rows that do not
    fit its columns are in the rejects table beside it."""
    db = _new_star(spark, short.replace("_", "-"))
    tbl.create_table_if_absent(spark, f"{db}.{short}", HOURLY_TABLES[short])
    batch = load_fitting(spark, rows, db, short, "truncate")
    store_rejects(spark, {short: batch}, db)
    return spark.table(f"{db}.{short}")


def staging_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of the typed activity log."""
    return _staged(spark, stage_events_typed(listen_events(spark, data_dir)), "staging_events")


def staging_songs_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of the rounded song metadata."""
    return _staged(spark, stage_songs_rounded(song_catalog(spark, data_dir)), "staging_songs")


def songplays_by_title_artist_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fact rows for the input folder (staged without looking for rows that do not fit)."""
    return build_songplays(
        stage_events_typed(listen_events(spark, data_dir)),
        stage_songs_rounded(song_catalog(spark, data_dir)))


def hourly_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly users dimension."""
    return build_users(stage_events_typed(listen_events(spark, data_dir)))


def hourly_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly songs dimension."""
    return build_songs(stage_songs_rounded(song_catalog(spark, data_dir)))


def hourly_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly artists dimension."""
    return build_artists(stage_songs_rounded(song_catalog(spark, data_dir)))


def dim_time_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly time dimension, read from the fact table after it is written."""
    root = work_dir(spark, "hourly-time")
    facts = songplays_by_title_artist_length(spark, data_dir)
    facts.write.mode("overwrite").parquet(f"{root}/songplays")
    return build_time(spark.read.parquet(f"{root}/songplays"))


# ---------------------------------------------------------------- run

def load_fitting(spark: SparkSession, rows: DataFrame, database: str, short: str, mode: str) -> DataFrame:
    """Load the rows that keep the declared rules of the table ``short``.

    All rows are computed once and stored with the ``broken_rules`` of each; the
    fitting ones go from there into the table. Returns the stored batch, which
    also has the columns of ``rows`` beyond those of the table."""
    columns = HOURLY_TABLES[short]
    more = rows.columns[len(columns):]
    # Rules hold for values as the table types them.
    typed = tbl.conform_to_target(rows, T.StructType([*columns, *(rows.schema[c] for c in more)]))
    path = work_dir(spark, f"{short}-batch")
    typed.withColumn("broken_rules", quality.broken_rules(columns, short, HOURLY_CONTRACT)).write.parquet(path)
    batch = spark.read.parquet(path)
    tbl.load(spark, fitting(batch).select(*columns.fieldNames()), f"{database}.{short}", mode)
    return batch


def fitting(batch: DataFrame) -> DataFrame:
    """The rows of a batch that went into the table."""
    return batch.where(F.size("broken_rules") == 0)


def store_rejects(spark: SparkSession, batches: Mapping[str, DataFrame], database: str) -> None:
    """Append the rows that were set aside to the table ``rejects``: their table, the
    rules they broke, and the row as JSON, under one new id of the run."""
    table = f"{database}.rejects"
    tbl.create_table_if_absent(spark, table, schemas.REJECTS)
    run = uuid.uuid4().hex
    rejects = [batch.where(F.size("broken_rules") > 0).select(
        F.lit(run).alias("run_id"), F.lit(short).alias("table_name"), "broken_rules",
        F.to_json(F.struct(*[c for c in batch.columns if c != "broken_rules"])).alias("record"))
        for short, batch in batches.items()]
    tbl.load_append(spark, reduce(DataFrame.unionByName, rejects), table)


def load_hourly_star(spark: SparkSession, events: DataFrame, songs: DataFrame, database: str,
                     mode: str = "append", keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Create the seven tables if absent, replace both staging tables, then load
    the fact and the dimensions from the staged rows (``mode`` append or truncate)
    and the time rows from this run's stored fact rows. Rows that break a declared
    NOT NULL or width rule are set aside one by one, in the table ``rejects``.

    Returns the batch of each table as ``load_fitting`` does; event columns named in
    ``keep`` stay in the batches of staged events and facts."""
    for short, columns in HOURLY_TABLES.items():
        tbl.create_table_if_absent(spark, f"{database}.{short}", columns)

    def load(short, rows, how=mode):
        batches[short] = load_fitting(spark, rows, database, short, how)
        return fitting(batches[short])

    batches: dict[str, DataFrame] = {}
    staged = load("staging_events", stage_events_typed(events, keep), "truncate")
    staged_songs = load("staging_songs", stage_songs_rounded(songs), "truncate")
    facts = load("songplays", build_songplays(staged, staged_songs, keep))
    load("users", build_users(staged))
    load("songs", build_songs(staged_songs))
    load("artists", build_artists(staged_songs))
    load("time", build_time(facts))
    store_rejects(spark, batches, database)
    return batches


def run_hourly_star(spark: SparkSession, events: DataFrame, songs: DataFrame, database: str,
                    mode: str = "append", checks: list[quality.Check] | None = None,
                    ignore_failures: bool = False) -> DataFrame:
    """One scheduled run into ``database``: ``load_hourly_star``, then the quality
    checks; a failed one raises ``quality.ChecksFailed`` unless ``ignore_failures``.

    Returns for each table its stored ``row_count`` and how many rows this run
    ``rejected`` on the way into it."""
    batches = load_hourly_star(spark, events, songs, database, mode)
    names = {short: f"{database}.{short}" for short in HOURLY_TABLES}
    quality.raise_on_failure(quality.run_checks(spark, checks or quality.default_checks(names)), ignore_failures)
    rejected = reduce(DataFrame.unionByName, [
        batch.agg(F.count_if(F.size("broken_rules") > 0).alias("rejected")).select(F.lit(short).alias("table_name"), "*")
        for short, batch in batches.items()])
    return tbl.table_row_counts(spark, names).join(rejected, "table_name")


def run_hourly_star_from_files(spark: SparkSession, log_template: str, run_time: dt.datetime,
                               song_path: str, database: str, **options) -> DataFrame:
    """One scheduled run over files: the log folder of the run time's month
    (``log_template`` with ``{year}`` and ``{month}``) and all song files,
    both loaded by key name; see ``run_hourly_star`` for the options."""
    events = read_json_by_name(spark, month_folder(log_template, run_time), schemas.LISTEN_EVENT)
    songs = read_json_by_name(spark, song_path, schemas.SONG)
    return run_hourly_star(spark, events, songs, database, **options)


def log_month_prefix(run_time: dt.datetime) -> str:
    """The log folder of the run time's month: ``log_data/YYYY/MM/``."""
    return LOG_MONTH_TEMPLATE.format(year=run_time.year, month=run_time.month)


def events_of_month(events: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Rows of the daily log files in the run time's month folder; a late row
    belongs to the month of its file."""
    return events.where(F.col("log_file").startswith(log_month_prefix(run_time)))


def _new_star(spark: SparkSession, name: str) -> str:
    root = work_dir(spark, name)
    return tbl.create_namespace(spark, "hourly_" + root.rsplit("-", 1)[-1], root + "/db")


def hourly_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the hourly star on empty tables; one row per table with its
    row count and the number of rows set aside."""
    return run_hourly_star(spark, listen_events(spark, data_dir), song_catalog(spark, data_dir),
                           _new_star(spark, "hourly-run"))


def hourly_star_backfill(spark: SparkSession, data_dir: str,
                         run_time: dt.datetime | None = None) -> DataFrame:
    """Load one past month (default: the month of the earliest log file) and
    return the fact rows that run appended."""
    events = listen_events(spark, data_dir)
    if run_time is None:
        first = events.agg(F.min("log_file")).first()[0]
        year, month = first.split("/")[1:3]
        run_time = dt.datetime(int(year), int(month), 1)
    db = _new_star(spark, "hourly-backfill")
    load_hourly_star(spark, events_of_month(events, run_time), song_catalog(spark, data_dir), db)
    return spark.table(f"{db}.songplays")


def star_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly star once, then report the configured checks."""
    db = _new_star(spark, "hourly-checks")
    names = {t: f"{db}.{t}" for t in HOURLY_TABLES}
    load_hourly_star(spark, listen_events(spark, data_dir), song_catalog(spark, data_dir), db)
    return quality.run_checks(spark, quality.default_checks(names))


def null_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the hourly users dimension with a null user id, and whether
    that count is the expected 0."""
    users = hourly_dim_users(spark, data_dir)
    return users.agg(F.count_if(F.col("userid").isNull()).alias("null_count")).select(
        "null_count", (F.col("null_count") == 0).alias("passed"))


def table_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the users dimension twice to an empty users table; return the
    table's rows (each dimension row twice)."""
    db = _new_star(spark, "append")
    table = f"{db}.users"
    tbl.create_table_if_absent(spark, table, schemas.HOURLY_USERS)
    users = hourly_dim_users(spark, data_dir)
    tbl.load_append(spark, users, table)
    tbl.load_append(spark, users, table)
    return spark.table(table)


def table_truncate_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate-insert the users dimension twice into a users table that
    already holds rows; return the table's rows (each dimension row once)."""
    db = _new_star(spark, "truncate")
    table = f"{db}.users"
    tbl.create_table_if_absent(spark, table, schemas.HOURLY_USERS)
    users = hourly_dim_users(spark, data_dir)
    tbl.load_append(spark, users, table)
    tbl.load_truncate_insert(spark, users, table)
    tbl.load_truncate_insert(spark, users, table)
    return spark.table(table)


def table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared column rules checked on the five hourly star results."""
    events, songs = listen_events(spark, data_dir), song_catalog(spark, data_dir)
    ev = stage_events_typed(events)
    so = stage_songs_rounded(songs)
    facts = build_songplays(ev, so)
    frames = {
        "songplays": facts,
        "users": build_users(ev),
        "songs": build_songs(so),
        "artists": build_artists(so),
        "time": build_time(facts),
    }
    return quality.contract_report(frames, HOURLY_CONTRACT)


# Declared rules of the hourly star: NOT NULL columns, text widths in bytes
# (32 for the MD5 key, 256 for every other text column) and primary keys.
HOURLY_CONTRACT = quality.TableContract(
    not_null=NOT_NULL,
    max_bytes={"songplays": {"playid": 32}},
    default_max_bytes=TEXT_BYTES,
    primary_key={"songplays": "playid", "users": "userid", "songs": "songid",
                 "time": "start_time"},
)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the input tables that state what the jobs return.

_START_TIME_SQL = "make_timestamp((ts // 1000) * 1000000)"
_EVENT_TEXT = ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
               "method", "page", "song", "userAgent"]
_SONG_TEXT = ["artist_id", "artist_name", "artist_location", "song_id", "title"]

TYPED_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, CAST(length AS DECIMAL(18,0)) AS length, level, location, method,
       page, CAST(registration AS DECIMAL(18,0)) AS registration,
       CAST(sessionId AS INTEGER) AS sessionid, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS useragent, CAST(NULLIF(userId, '') AS INTEGER) AS userid
FROM listen_events"""

ROUNDED_SONGS_SQL = """
SELECT num_songs, artist_id, artist_name, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude,
       CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude, artist_location, song_id,
       title, CAST(duration AS DECIMAL(18,0)) AS duration, year
FROM song_catalog"""



def _fits_sql(columns: list[str]) -> str:
    return " AND ".join(f"coalesce(octet_length(encode({c})), 0) <= {TEXT_BYTES}" for c in columns)


def _of_fitting_rows(sql: str) -> str:
    """The statement over the input rows that fit the staging tables."""
    return (sql.replace("FROM listen_events", f"FROM (SELECT * FROM listen_events WHERE {_fits_sql(_EVENT_TEXT)})")
            .replace("FROM song_catalog", f"FROM (SELECT * FROM song_catalog WHERE {_fits_sql(_SONG_TEXT)})"))


STAGING_EVENTS_TYPED_SQL = _of_fitting_rows(TYPED_EVENTS_SQL)

STAGING_SONGS_ROUNDED_SQL = _of_fitting_rows(ROUNDED_SONGS_SQL)

HOURLY_SONGPLAYS_SQL = f"""
SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid,
       p.sessionid, p.location, p.useragent AS user_agent
FROM (SELECT *, {_START_TIME_SQL} AS start_time FROM ({TYPED_EVENTS_SQL}) WHERE page = 'NextSong') p
LEFT JOIN ({ROUNDED_SONGS_SQL}) s
  ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration"""

HOURLY_DIM_USERS_SQL = f"""
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM ({TYPED_EVENTS_SQL}) WHERE page = 'NextSong'"""

HOURLY_DIM_SONGS_SQL = f"""
SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration
FROM ({ROUNDED_SONGS_SQL})"""

HOURLY_DIM_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM ({ROUNDED_SONGS_SQL})"""

DIM_TIME_FROM_PLAYS_SQL = f"""
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
       CAST(month(start_time) AS VARCHAR) AS month, year(start_time) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM ({HOURLY_SONGPLAYS_SQL})"""

NULL_KEY_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE userid IS NULL) AS null_count,
       count(*) FILTER (WHERE userid IS NULL) = 0 AS passed
FROM ({HOURLY_DIM_USERS_SQL})"""

TABLE_LOAD_APPEND_SQL = f"SELECT * FROM ({HOURLY_DIM_USERS_SQL}) UNION ALL SELECT * FROM ({HOURLY_DIM_USERS_SQL})"

TABLE_TRUNCATE_INSERT_SQL = HOURLY_DIM_USERS_SQL

_FACT_KEYS = "playid IS NOT NULL AND start_time IS NOT NULL AND userid IS NOT NULL"

STORED_SONGPLAYS_SQL = f"SELECT * FROM ({_of_fitting_rows(HOURLY_SONGPLAYS_SQL)}) WHERE {_FACT_KEYS}"


def _counts_sql(table: str, rows: str, fits: str) -> str:
    return (f"SELECT '{table}' AS table_name, count(*) FILTER ({fits}) AS row_count, "
            f"count(*) FILTER (NOT ({fits})) AS rejected FROM {rows}")


HOURLY_STAR_COUNTS_SQL = "\nUNION ALL ".join([
    _counts_sql("staging_events", "listen_events", _fits_sql(_EVENT_TEXT)),
    _counts_sql("staging_songs", "song_catalog", _fits_sql(_SONG_TEXT)),
    _counts_sql("songplays", f"({_of_fitting_rows(HOURLY_SONGPLAYS_SQL)})", _FACT_KEYS),
    _counts_sql("users", f"({_of_fitting_rows(HOURLY_DIM_USERS_SQL)})", "userid IS NOT NULL"),
    _counts_sql("songs", f"({_of_fitting_rows(HOURLY_DIM_SONGS_SQL)})", "songid IS NOT NULL"),
    _counts_sql("artists", f"({_of_fitting_rows(HOURLY_DIM_ARTISTS_SQL)})", "artistid IS NOT NULL"),
    _counts_sql("time", f"({STORED_SONGPLAYS_SQL})", "true")])

STAR_QUALITY_CHECKS_SQL = f"""
SELECT 'null_key_count' AS check_name, '0' AS actual, '0' AS expected, true AS passed
UNION ALL
SELECT 'songplays_nonempty', CASE WHEN count(*) > 0 THEN '1' ELSE '0' END, '1', count(*) > 0
FROM ({STORED_SONGPLAYS_SQL})"""

HOURLY_STAR_BACKFILL_SQL = STORED_SONGPLAYS_SQL.replace(
    "FROM listen_events WHERE",
    "FROM listen_events WHERE starts_with(log_file, (SELECT regexp_extract(min(log_file), "
    "'^(log_data/[0-9]{4}/[0-9]{2}/)', 1) FROM listen_events)) AND")


def _contract_sql() -> str:
    """Rule violation counts of the hourly star, one row per rule and column."""
    tables = {"songplays": HOURLY_SONGPLAYS_SQL, "users": HOURLY_DIM_USERS_SQL,
              "songs": HOURLY_DIM_SONGS_SQL, "artists": HOURLY_DIM_ARTISTS_SQL,
              "time": DIM_TIME_FROM_PLAYS_SQL}
    text = {"songplays": ["playid", "level", "songid", "artistid", "location", "user_agent"],
            "users": ["first_name", "last_name", "gender", "level"],
            "songs": ["songid", "title", "artistid"],
            "artists": ["artistid", "name", "location"],
            "time": ["month", "weekday"]}
    parts = []
    for t, sql in tables.items():
        for c in NOT_NULL.get(t, []):
            parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations, true AS rejects_load "
                         f"FROM ({sql})")
        for c in text[t]:
            width = 32 if (t, c) == ("songplays", "playid") else TEXT_BYTES
            parts.append(f"SELECT '{t}', 'max_bytes', '{c}', "
                         f"count(*) FILTER (WHERE octet_length(encode({c})) > {width}), true "
                         f"FROM ({sql})")
        key = HOURLY_CONTRACT.primary_key.get(t)
        if key:
            parts.append(f"SELECT '{t}', 'primary_key', '{key}', coalesce(sum(n), 0), false "
                         f"FROM (SELECT count(*) AS n FROM ({sql}) WHERE {key} IS NOT NULL "
                         f"GROUP BY {key} HAVING count(*) > 1)")
    return "\nUNION ALL\n".join(parts)


TABLE_CONTRACT_SQL = _contract_sql()
