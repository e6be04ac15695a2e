"""What late log rows do to daily loads of both stars.

A play is late when the day it happened is before the day of its log file. Daily
loads credit it to the file's day; this report shows how many rows each table
would gain or lose per day if it were credited to the day it happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions import epoch_millis_to_date
from quaystone.operators.dedup import song_plays
from quaystone.plans import hourly, warehouse
from quaystone.plans.history import file_date
from quaystone.sources.tables import listen_events, song_catalog

CREDIT = ["credited_day", "by_file", "by_event"]


def credited_plays(events: DataFrame) -> DataFrame:
    """Song plays with the ``credited_day`` they count for, ``by_file`` and ``by_event``. Only a late
    play has two rows, one for each way of crediting it."""
    file_day, event_day = file_date("log_file"), epoch_millis_to_date("ts")

    def credit(day, by_file, by_event):
        return F.struct(day.alias("credited_day"), F.lit(by_file).alias("by_file"), F.lit(by_event).alias("by_event"))

    days = F.when(event_day < file_day, F.array(credit(file_day, True, False), credit(event_day, False, True))
                  ).otherwise(F.array(credit(file_day, True, True)))
    return song_plays(events).withColumn("credit", F.explode(days)).select(*events.columns, "credit.*")


def rows_by_day(rows: DataFrame, distinct: bool) -> DataFrame:
    """Rows per ``credited_day`` under either crediting. Equal rows of a ``distinct`` table count
    once a day; one grouping finds them for both."""
    if distinct:
        rows = rows.groupBy(*[c for c in rows.columns if c not in CREDIT[1:]]).agg(
            F.max("by_file").alias("by_file"), F.max("by_event").alias("by_event"))
    return rows.groupBy("credited_day").agg(F.count_if("by_file").alias("by_file_day"),
                                   F.count_if("by_event").alias("by_event_day"))


def impact_of_late_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """One row per ``day`` and table that takes rows from plays: its rows if late plays
    count for their file's day, if they count for their own day, and the ``change``."""
    plays = credited_plays(events)
    text, typed = warehouse.stage_events(plays, CREDIT), hourly.stage_events_typed(plays, CREDIT)
    facts = rows_by_day(hourly.build_songplays(typed, hourly.stage_songs_rounded(songs), CREDIT), distinct=False)
    tables = {
        "songplays_by_artist_id": rows_by_day(warehouse.build_songplays(
            text, warehouse.stage_songs(songs), with_key=False, keep=CREDIT), distinct=True),
        "dim_users": rows_by_day(warehouse.build_users(text, CREDIT), distinct=True),
        "dim_time_from_events": rows_by_day(
            warehouse.build_time_from_events(text, CREDIT).select("start_time", *CREDIT), distinct=True),
        "songplays_by_title_artist_length": facts,
        "hourly_dim_users": rows_by_day(hourly.build_users(typed, CREDIT), distinct=True),
        "dim_time_from_plays": facts,  # one row per fact row
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.col("credited_day").alias("day"), F.lit(name).alias("table_name"), "by_file_day", "by_event_day",
                    (F.col("by_event_day") - F.col("by_file_day")).alias("change")) for name, rows in tables.items()])


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The impact of late rows on the tables of both stars."""
    return impact_of_late_rows(listen_events(spark, data_dir), song_catalog(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL

def _table_sql(name: str, row: str, songs: str = "") -> str:
    return (f"SELECT '{name}' AS table_name, day, credit, count(*) AS n FROM "
            f"(SELECT {row} FROM credited {songs}) GROUP BY day, credit")


_HOURLY_SONGS = f"""LEFT JOIN ({hourly.ROUNDED_SONGS_SQL}) s
  ON song = s.title AND artist = s.artist_name AND CAST(length AS DECIMAL(18,0)) = s.duration"""

LATE_ROW_IMPACT_SQL = f"""
WITH plays AS (
  SELECT *, {warehouse.START_TIME_SQL} AS second, CAST(make_timestamp(ts * 1000) AS DATE) AS event_day,
         CAST(regexp_extract(log_file, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE) AS file_day
  FROM listen_events WHERE page = 'NextSong'),
credited AS (
  SELECT *, file_day AS day, 'file' AS credit FROM plays
  UNION ALL SELECT *, least(event_day, file_day), 'event' FROM plays),
counts AS (
  {_table_sql("songplays_by_artist_id", "DISTINCT day, credit, second, userId, level, s.song_id, artist, sessionId, location, userAgent",
              f"LEFT JOIN ({warehouse.STAGED_SONGS_SQL}) s ON artist = s.artist_id AND song = s.title")}
  UNION ALL {_table_sql("dim_users", "DISTINCT day, credit, userId, firstName, lastName, gender, level")}
  UNION ALL {_table_sql("dim_time_from_events", "DISTINCT day, credit, second")}
  UNION ALL {_table_sql("songplays_by_title_artist_length", "day, credit", _HOURLY_SONGS)}
  UNION ALL {_table_sql("hourly_dim_users", "DISTINCT day, credit, CAST(nullif(userId, '') AS INTEGER), firstName, lastName, gender, level")}
  UNION ALL {_table_sql("dim_time_from_plays", "day, credit", _HOURLY_SONGS)})
SELECT day, table_name, coalesce(sum(n) FILTER (credit = 'file'), 0) AS by_file_day,
       coalesce(sum(n) FILTER (credit = 'event'), 0) AS by_event_day,
       coalesce(sum(n) FILTER (credit = 'event'), 0) - coalesce(sum(n) FILTER (credit = 'file'), 0) AS change
FROM counts GROUP BY day, table_name"""
