"""Daily refresh of the stored warehouse star.

New log files are added to the stored tables, which then hold the rows that a full
rebuild over all files would give. Each stored row names the log file that brought
it. A row that is stored already is not stored again, and this alone makes a refresh
safe to repeat: one that stopped halfway is finished by the next. The list of loaded
files is written last and only spares later refreshes the work.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone import schemas
from quaystone.functions import identity_surrogate_key
from quaystone.plans import warehouse
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sinks.stages import stored
from quaystone.sources.tables import listen_events, song_catalog

FILE = schemas.struct("log_file string")
TABLES = {
    "songplays": schemas.WAREHOUSE_SONGPLAYS,
    "users": schemas.WAREHOUSE_USERS,
    "time": schemas.WAREHOUSE_TIME,
}


def create_star(spark: SparkSession, database: str) -> None:
    """Create the refreshed tables and the list of loaded files where they do not exist."""
    for name, columns in TABLES.items():
        tbl.create_table_if_absent(spark, f"{database}.{name}", T.StructType([*columns.fields, *FILE.fields]))
    tbl.create_table_if_absent(spark, f"{database}.loaded_files", FILE)


def day_ranges(days: list[date]) -> list[tuple[date, date]]:
    """First day and day after the last of each run of consecutive days."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1] = (ranges[-1][0], day + timedelta(days=1))
        else:
            ranges.append((day, day + timedelta(days=1)))
    return ranges


def not_stored(rows: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """The ``rows`` that ``table`` does not hold, compared on ``columns``, nulls being equal.

    Of a table with a ``start_time``, only files with days of the new rows are read:
    the days go to the driver, the ranges they form to the Parquet scan."""
    if "start_time" in columns:
        days = rows.select(F.to_date("start_time").alias("day")).distinct().collect()
        spans = [F.col("start_time").between(F.lit(first).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
                 for first, end in day_ranges([r["day"] for r in days if r["day"]])]
        table = table.where(reduce(or_, spans, F.isnull("start_time")))
    known = table.select(*[F.col(c).alias(f"known_{c}") for c in columns])
    return rows.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in columns]), "left_anti")


def refresh_star(spark: SparkSession, events: DataFrame, songs_stage: DataFrame, database: str) -> None:
    """Add the log files of ``events`` that are not loaded yet to the star in ``database``.

    However many files arrived, they are read together; a row that several of them
    bring belongs to the first by name. Stored fact rows keep their ``songplay_id``,
    and new ones get values above all of them."""
    create_star(spark, database)
    arrived = events.join(spark.table(f"{database}.loaded_files"), "log_file", "left_anti")
    stage = stored(warehouse.stage_events(arrived, ["log_file"]), "arrived-events")
    built = {
        "songplays": warehouse.build_songplays(stage, songs_stage, with_key=False, keep=["log_file"]),
        "users": warehouse.build_users(stage, ["log_file"]),
        "time": warehouse.build_time_from_events(stage, ["log_file"]),
    }
    for name, rows in built.items():
        table = spark.table(f"{database}.{name}")
        columns = [c for c in rows.columns if c != "log_file"]
        first = stored(rows.groupBy(*columns).agg(F.min("log_file").alias("log_file")), f"arrived-{name}")
        new = not_stored(first, table, columns)
        if "start_time" in columns:  # so that a later refresh can skip files by their days
            new = new.repartitionByRange("start_time", F.xxhash64(*columns)).sortWithinPartitions("start_time")
        if name == "songplays":
            last = table.agg(F.max("songplay_id")).first()[0]
            used = -1 if last is None else last
            new = new.withColumn("songplay_id", identity_surrogate_key() + F.lit(used + 1))
        tbl.load_append(spark, new.select(*table.columns), f"{database}.{name}")
    tbl.load_append(spark, stage.select("log_file").distinct(), f"{database}.loaded_files")


def refresh_log(spark: SparkSession, database: str) -> DataFrame:
    """Per loaded ``log_file`` and ``table_name``: the rows that the file ``added``, and the
    table's ``row_count`` after it, files taken in order of their names."""
    files = spark.table(f"{database}.loaded_files").distinct()
    added = reduce(DataFrame.unionByName, [
        spark.table(f"{database}.{name}").groupBy("log_file").agg(F.count("*").alias("n"))
        .select("log_file", F.lit(name).alias("table_name"), "n") for name in TABLES])
    names = F.explode(F.array(*map(F.lit, TABLES))).alias("table_name")
    return files.select("log_file", names).join(added, ["log_file", "table_name"], "left").selectExpr(
        "log_file", "table_name", "coalesce(n, 0L) AS added",
        "coalesce(sum(n) OVER (PARTITION BY table_name ORDER BY log_file), 0L) AS row_count")


def warehouse_star_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty star with the log files of one month after another, and return
    what each file added."""
    root = work_dir(spark, "star-refresh")
    database = tbl.create_namespace(spark, "refresh_" + root.rsplit("-", 1)[-1], root + "/db")
    events = listen_events(spark, data_dir)
    songs = stored(warehouse.stage_songs(song_catalog(spark, data_dir)), "songs-stage")
    folder = F.regexp_extract("log_file", r"^(.*/)?", 0)
    for row in events.select(folder.alias("month")).distinct().orderBy("month").collect():
        refresh_star(spark, events.where(folder == row["month"]), songs, database)
    return refresh_log(spark, database)


# Rows of each table by the first file that brings them, counted per file and summed up.
STAR_REFRESH_SQL = f"""
WITH first_files AS (
  SELECT 'songplays' AS table_name, min(log_file) AS log_file
  FROM listen_events e LEFT JOIN (SELECT DISTINCT artist_id, title, song_id FROM ({warehouse.STAGED_SONGS_SQL})) s
    ON e.artist = s.artist_id AND e.song = s.title
  WHERE page = 'NextSong'
  GROUP BY ts // 1000, userId, level, song_id, artist, sessionId, location, userAgent
  UNION ALL SELECT 'users', min(log_file) FROM listen_events WHERE page = 'NextSong'
  GROUP BY userId, firstName, lastName, gender, level
  UNION ALL SELECT 'time', min(log_file) FROM listen_events GROUP BY ts // 1000)
SELECT log_file, table_name, count(f.log_file) AS added,
       CAST(sum(count(f.log_file)) OVER (PARTITION BY table_name ORDER BY log_file) AS BIGINT) AS row_count
FROM (SELECT DISTINCT log_file FROM listen_events)
CROSS JOIN (VALUES ('songplays'), ('users'), ('time')) AS tables(table_name)
LEFT JOIN first_files f USING (log_file, table_name)
GROUP BY log_file, table_name"""
