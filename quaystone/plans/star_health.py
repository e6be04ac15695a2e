"""How well the facts of both stars join with their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.plans import hourly, warehouse
from quaystone.session import work_dir


def join_health(fact: DataFrame, dimension: DataFrame, reference: str, key: str) -> DataFrame:
    """One row on the join of ``fact.reference`` with ``dimension.key``: all
    ``fact_rows``, those with ``null_keys``, ``orphans`` whose reference no
    dimension row has, those ``repeated`` by several, and the ``joined_rows``.

    Both sides are counted per key first, so neither a reference that many rows
    share nor the join's result is ever spread out."""
    uses = fact.groupBy(F.col(reference).alias("reference")).agg(F.count("*").alias("uses"))
    rows = dimension.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("rows"))
    both = uses.join(rows, F.col("reference") == F.col("key"), "left")

    def total(rows_of, when=F.lit(True)):
        return F.coalesce(F.sum(F.when(when, rows_of)), F.lit(0)).cast("bigint")

    missing = F.col("reference").isNotNull() & F.col("key").isNull()
    return both.agg(
        total(F.col("uses")).alias("fact_rows"),
        total(F.col("uses"), F.col("reference").isNull()).alias("null_keys"),
        total(F.col("uses"), missing).alias("orphans"),
        total(F.col("uses"), F.col("rows") > 1).alias("repeated"),
        total(F.col("uses") * F.col("rows")).alias("joined_rows"))


def star_join_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """``join_health`` of each dimension of the warehouse and the hourly star."""
    stars = {
        "warehouse": (warehouse.songplays_by_artist_id, {
            "users": (warehouse.dim_users, "user_id"), "songs": (warehouse.dim_songs, "song_id"),
            "artists": (warehouse.dim_artists, "artist_id"),
            "time": (warehouse.dim_time_from_events, "start_time")}),
        "hourly": (hourly.songplays_by_title_artist_length, {
            "users": (hourly.hourly_dim_users, "userid"), "songs": (hourly.hourly_dim_songs, "songid"),
            "artists": (hourly.hourly_dim_artists, "artistid"),
            "time": (hourly.dim_time_from_plays, "start_time")}),
    }
    out = None
    for star, (build, dimensions) in stars.items():
        # The fact is joined four times but built once.
        path = work_dir(spark, f"{star}-fact")
        build(spark, data_dir).select(*[key for _, key in dimensions.values()]).write.parquet(path)
        for name, (dimension, key) in dimensions.items():
            row = join_health(spark.read.parquet(path), dimension(spark, data_dir), key, key).select(
                F.lit(star).alias("star"), F.lit(name).alias("dimension"), "*")
            out = row if out is None else out.unionByName(row)
    return out


def _health_sql(star: str, dimension: str, fact: str, rows: str, key: str) -> str:
    return f"""
SELECT '{star}' AS star, '{dimension}' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (f.{key} IS NULL) AS null_keys,
       count(*) FILTER (f.{key} IS NOT NULL AND d.n IS NULL) AS orphans,
       count(*) FILTER (d.n > 1) AS repeated, coalesce(sum(d.n), 0)::BIGINT AS joined_rows
FROM ({fact}) f LEFT JOIN (SELECT {key}, count(*) AS n FROM ({rows}) GROUP BY {key}) d ON f.{key} = d.{key}"""


STAR_JOIN_HEALTH_SQL = " UNION ALL ".join([
    _health_sql("warehouse", "users", warehouse.SONGPLAYS_SQL, warehouse.DIM_USERS_SQL, "user_id"),
    _health_sql("warehouse", "songs", warehouse.SONGPLAYS_SQL, warehouse.DIM_SONGS_SQL, "song_id"),
    _health_sql("warehouse", "artists", warehouse.SONGPLAYS_SQL, warehouse.DIM_ARTISTS_SQL, "artist_id"),
    _health_sql("warehouse", "time", warehouse.SONGPLAYS_SQL, warehouse.DIM_TIME_FROM_EVENTS_SQL, "start_time"),
    _health_sql("hourly", "users", hourly.HOURLY_SONGPLAYS_SQL, hourly.HOURLY_DIM_USERS_SQL, "userid"),
    _health_sql("hourly", "songs", hourly.HOURLY_SONGPLAYS_SQL, hourly.HOURLY_DIM_SONGS_SQL, "songid"),
    _health_sql("hourly", "artists", hourly.HOURLY_SONGPLAYS_SQL, hourly.HOURLY_DIM_ARTISTS_SQL, "artistid"),
    _health_sql("hourly", "time", hourly.HOURLY_SONGPLAYS_SQL, hourly.DIM_TIME_FROM_PLAYS_SQL, "start_time"),
])
