"""How many sessions play music at the same moment, and at most on each day.

A day may hold any share of all plays and a session any share of a day's, so no
window runs over a whole day or session: running values are built within hours, and
what earlier hours leave is carried over from one row per hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.functions import epoch_millis_to_date
from quaystone.operators.dedup import distinct_plays
from quaystone.sinks.stages import stored
from quaystone.sources.tables import listen_events

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
LONGEST_PLAY_S = 1e12  # keeps ends within 64 bits; far past any day in a log


def _floor_to(at: str, unit: int) -> Column:
    return F.col(at) - F.pmod(F.col(at), F.lit(unit))


def with_earlier(rows: DataFrame, group: list[str], at: str, value: str, total: Callable[[str], Column],
                 both: Callable[[Column, Column], Column], out: str) -> DataFrame:
    """``rows`` and, as ``out``, the ``total`` of ``value`` over the earlier rows of the
    same ``group`` by epoch-ms ``at`` (null for the first). ``both`` joins two totals.
    ``at`` must be unique within a group, so an hour has at most 3.6 million rows."""
    before = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("_hour", _floor_to(at, HOUR_MS))
    carried = rows.groupBy(*group, "_hour").agg(total(value).alias("_total")).select(
        *[F.col(c).alias(f"_{c}") for c in group], F.col("_hour").alias("_of"),
        total("_total").over(Window.partitionBy(*group).orderBy("_hour").rowsBetween(*before)).alias("_carried"))
    same = F.col("_hour") == F.col("_of")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = total(value).over(Window.partitionBy(*group, "_hour").orderBy(at).rowsBetween(*before))
    joined = rows.withColumn("_inside", inside).join(carried, same)
    return joined.select(*[c for c in rows.columns if c != "_hour"], F.coalesce(
        both(F.col("_inside"), F.col("_carried")), "_inside", "_carried").alias(out))


def peaks_by_day(events: DataFrame) -> DataFrame:
    """Per UTC ``day`` on which a play starts to run: the ``starts``, the ``peak`` number of
    sessions that play at one moment, its first millisecond (``peak_start``) and how long
    the day has that number in all (``peak_ms``).

    A play runs for its length in whole seconds; without a finite length of at least 1 it
    never runs. A (sessionId, userId) pair, nulls equal, counts once however many of its
    plays overlap: each play adds only the time after the ends of all earlier ones."""
    length = F.col("length")
    plays = stored(distinct_plays(events, "sessionId", "userId", "ts", "length")
                   .where((length >= 1) & (length < float("inf")))
                   .withColumn("stop", F.col("ts") + 1000 * F.least(length, F.lit(LONGEST_PLAY_S)).cast("long"))
                   .groupBy("sessionId", "userId", "ts").agg(F.max("stop").alias("stop"), F.count("*").alias("starts")),
                   "running-plays")
    added = with_earlier(plays, ["sessionId", "userId"], "ts", "stop", F.max, F.greatest, "covered").select(
        F.greatest("ts", "covered").alias("from"), "stop").where(F.col("from") < F.col("stop"))
    # Marks at every hour of the days in question cut the time between changes there.
    days = plays.groupBy(_floor_to("ts", DAY_MS).alias("start")).agg(F.sum("starts").alias("starts"))
    marks = days.select(F.explode(F.sequence("start", F.col("start") + DAY_MS - HOUR_MS, F.lit(HOUR_MS))).alias("at"),
                        F.lit(0).alias("change"))
    changes = added.select(F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))).unionByName(marks)
    moments = stored(changes.groupBy("at").agg(F.sum("change").alias("change")), "playing-changes")
    playing = with_earlier(moments, [], "at", "change", F.sum, lambda a, b: a + b, "before").withColumn(
        "hour", _floor_to("at", HOUR_MS))
    until = F.coalesce(F.lead("at").over(Window.partitionBy("hour").orderBy("at")), F.col("hour") + HOUR_MS)
    levels = (playing.select(_floor_to("at", DAY_MS).alias("start"), "at", (until - F.col("at")).alias("ms"),
                             (F.coalesce("before", F.lit(0)) + F.col("change")).alias("level"))
              .groupBy("start", "level").agg(F.min("at").alias("first"), F.sum("ms").alias("ms"))
              .groupBy("start").agg(F.max(F.struct("level", "first", "ms")).alias("top")))
    return days.join(levels, "start").select(
        epoch_millis_to_date("start").alias("day"), "starts", F.col("top.level").alias("peak"),
        F.col("top.first").alias("peak_start"), F.col("top.ms").alias("peak_ms"))


def concurrent_listening_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's greatest number of sessions playing at once."""
    return peaks_by_day(listen_events(spark, data_dir))


# Counts the sessions that play at every change and every midnight.
LISTENING_PEAKS_SQL = """
WITH plays AS (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_events WHERE page = 'NextSong'),
runs AS (SELECT ts, ts + 1000 * CAST(trunc(length) AS BIGINT) AS stop, (sessionId, userId)::VARCHAR AS session
         FROM plays WHERE length >= 1 AND isfinite(length)),
days AS (SELECT ts // 86400000 AS d, count(*) AS starts FROM runs GROUP BY 1),
moments AS (SELECT DISTINCT moment, moment // 86400000 AS d FROM (
    SELECT ts AS moment FROM runs UNION ALL SELECT stop FROM runs UNION ALL SELECT d * 86400000 FROM days)
    WHERE moment // 86400000 IN (SELECT d FROM days)),
levels AS (SELECT d, moment, count(DISTINCT session) AS level
           FROM moments LEFT JOIN runs ON ts <= moment AND moment < stop GROUP BY d, moment),
spans AS (SELECT *, lead(moment, 1, (d + 1) * 86400000) OVER (PARTITION BY d ORDER BY moment) - moment AS ms,
                 max(level) OVER (PARTITION BY d) AS peak FROM levels)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, any_value(starts) AS starts, any_value(peak) AS peak,
       min(moment) AS peak_start, CAST(sum(ms) AS BIGINT) AS peak_ms
FROM spans JOIN days USING (d) WHERE level = peak GROUP BY d"""
