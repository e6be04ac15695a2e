"""Plays, listeners, songs and listening time for every combination of month, level,
gender and location, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions import epoch_millis_to_timestamp
from quaystone.operators.dedup import distinct_plays
from quaystone.sinks.stages import stored
from quaystone.sources.tables import listen_events

DIMENSIONS = ("month", "level", "gender", "location")
CELLS_PER_TASK = 100_000


def usage_cube(events: DataFrame, cells_per_task: int = CELLS_PER_TASK) -> DataFrame:
    """One row per subset of ``DIMENSIONS`` (named in ``grouped_by``) and combination of
    its values, null being a value too: ``plays``, distinct ``listeners`` and ``songs``
    (artist and title), and ``seconds`` played.

    Plays are first reduced to one row per combination and listener, and one per
    combination and song. Only these cells are repeated for the 16 subsets, where all cells
    of a listener or song are together, so nothing repeated is shuffled. A task takes about
    ``cells_per_task`` of them: larger logs need more tasks, not more memory."""
    plays = distinct_plays(events, "ts", "level", "gender", "location", "userId", "artist", "song", "length").withColumn(
        "month", F.date_format(epoch_millis_to_timestamp("ts"), "yyyy-MM"))
    listener = F.struct(F.lit("listener").alias("kind"), F.nullif("userId", F.lit("")).alias("a"),
                        F.lit(None).cast("string").alias("b"))
    song = F.struct(F.lit("song").alias("kind"), F.col("artist").alias("a"), F.col("song").alias("b"))
    # A play's number and length go with its listener alone.
    counted = plays.select(*DIMENSIONS, F.inline(F.array(
        F.struct(listener.alias("what"), F.lit(1).alias("plays"), F.col("length").alias("seconds")),
        F.struct(song.alias("what"), F.lit(0).alias("plays"), F.lit(None).cast("double").alias("seconds")))))
    sums = [F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds")]
    cells = stored(counted.groupBy(*DIMENSIONS, "what").agg(*sums), "cube-cells")
    none = F.lit(None).cast("string")
    subsets = [F.struct(F.lit(",".join(s)).alias("grouped_by"), *[(F.col(d) if d in s else none).alias(d) for d in DIMENSIONS])
               for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    tasks = cells.count() // cells_per_task + 1
    each = (cells.repartition(tasks, "what").select("what", "plays", "seconds", F.inline(F.array(*subsets)))
            .groupBy("grouped_by", *DIMENSIONS, "what").agg(*sums))
    kind = F.col("what.kind")
    return each.groupBy("grouped_by", *DIMENSIONS).agg(
        F.sum("plays").alias("plays"), F.count_if((kind == "listener") & F.col("what.a").isNotNull()).alias("listeners"),
        F.count_if(kind == "song").alias("songs"), F.sum("seconds").alias("seconds"))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube over the whole activity log."""
    return usage_cube(listen_events(spark, data_dir))


LISTENING_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(level) = 0 THEN 'level' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(location) = 0 THEN 'location' END) AS grouped_by,
       month, level, gender, location, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners,
       count(DISTINCT {'artist': artist, 'song': song}) AS songs, sum(length) AS seconds
FROM (SELECT DISTINCT * EXCLUDE (log_file), strftime(make_timestamp(ts * 1000), '%Y-%m') AS month
      FROM listen_events WHERE page = 'NextSong')
GROUP BY CUBE (month, level, gender, location) HAVING count(*) > 0"""
