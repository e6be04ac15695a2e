"""Usage reports over the activity log: plays per hour and day, sessions, user
levels, churn, catalog coverage, late and repeated log rows.

Unless a report says otherwise, a play is a row with page 'NextSong' and an
event re-sent in another file (equal in every column but ``log_file``) counts
once. A listener is a userId that is neither null nor ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quaystone.functions import epoch_millis_to_date
from quaystone.functions.time import epoch_millis_floor_to_timestamp, week_start
from quaystone.functions.text import round_to_whole_decimal
from quaystone.operators.dedup import distinct_events, distinct_plays, event_hashes, song_plays
from quaystone.operators.joins import broadcast_if_small
from quaystone.schemas import LISTEN_EVENT_COLUMNS
from quaystone.sources.tables import listen_events, song_catalog


def listener(col: str = "userId"):
    """The user id when it names a user, else null (so distinct counts skip it)."""
    return F.when(F.col(col).isNotNull() & (F.col(col) != ""), F.col(col))


# ---------------------------------------------------------------- transforms

def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour."""
    plays = distinct_plays(events, "ts", "userId")
    hour = epoch_millis_floor_to_timestamp("ts", 3_600_000)
    return plays.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(listener()).alias("listeners"))


def top_songs(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played (artist, song) pairs, ranked by plays, then artist,
    then song. Counting combines on the map side; only the top ``n`` reach
    the final ordering (a bounded top-k, not a global sort)."""
    counts = distinct_plays(events, "artist", "song").groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.desc("plays"), F.asc("artist"), F.asc("song")).limit(n)
    order = Window.orderBy(F.desc("plays"), F.asc("artist"), F.asc("song"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "artist", "song", "plays")


def level_mix_by_day(events: DataFrame) -> DataFrame:
    """Plays and listeners per UTC date and level."""
    plays = distinct_plays(events, "ts", "userId", "level")
    return plays.groupBy(epoch_millis_to_date("ts").alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(listener()).alias("listeners"))


def sessions(events: DataFrame) -> DataFrame:
    """Per (sessionId, userId): first and last ts, events, plays and seconds
    listened (null when the session has no play)."""
    ev = distinct_events(events.where(F.col("sessionId").isNotNull()),
                         "sessionId", "userId", "ts", "page", "length")
    is_play = F.col("page") == "NextSong"
    return ev.groupBy("sessionId", "userId").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_play).alias("plays"),
        F.sum(F.when(is_play, F.col("length"))).alias("listened_seconds"))


def level_history(events: DataFrame) -> DataFrame:
    """Per (userId, level): first and last ts and distinct events."""
    ev = distinct_events(events.where(listener().isNotNull()), "userId", "level", "ts")
    return ev.groupBy("userId", "level").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"))


def churn(events: DataFrame) -> DataFrame:
    """Users who cancelled: first cancellation time, distinct plays before it
    and the level on the cancellation row (greatest if several)."""
    named = events.where(listener().isNotNull())
    cancels = named.where(F.col("page") == "Cancellation Confirmation")
    first = cancels.groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    level = (cancels.join(first, (cancels["userId"] == first["userId"])
                          & (cancels["ts"] == first["churn_ts"]), "left_semi")
             .groupBy("userId").agg(F.max("level").alias("last_level")))
    churned = first.join(level, "userId")
    plays = distinct_plays(named, "userId", "ts")
    before = (plays.join(churned.select("userId", "churn_ts"), "userId")
              .where(F.col("ts") < F.col("churn_ts"))
              .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before")))
    return (churned.join(before, "userId", "left")
            .select("userId", "churn_ts",
                    F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
                    "last_level"))


def active_users_by_day(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct listeners, distinct sessions and distinct events."""
    ev = distinct_events(events, "ts", "userId", "sessionId")
    return ev.groupBy(epoch_millis_to_date("ts").alias("activity_date")).agg(
        F.countDistinct(listener()).alias("active_users"),
        F.countDistinct("sessionId").alias("sessions"),
        F.count(F.lit(1)).alias("events"))


MATCH_RULES = ("title_artist_name", "title_artist_name_length",
               "title_artist_name_rounded_length", "title_artist_id")


def match_rates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Share of plays (every row) that find a catalog song under each rule.

    Plays are first counted per distinct (artist, song, length) on the map
    side; each rule then semi-joins those few keys against the distinct
    catalog keys of the rule, and the counts are summed."""
    keys = (song_plays(events).groupBy("artist", "song", "length")
            .agg(F.count(F.lit(1)).alias("n")))
    total = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("plays"))
    cat = songs.select("title", "artist_name", "artist_id", "duration")
    k = keys.withColumn("rounded", round_to_whole_decimal("length"))
    rules = {
        "title_artist_name": (
            cat.select(F.col("title").alias("a"), F.col("artist_name").alias("b")).distinct(),
            ["song", "artist"]),
        "title_artist_name_length": (
            cat.select(F.col("title").alias("a"), F.col("artist_name").alias("b"),
                       F.col("duration").alias("c")).distinct(),
            ["song", "artist", "length"]),
        "title_artist_name_rounded_length": (
            cat.select(F.col("title").alias("a"), F.col("artist_name").alias("b"),
                       round_to_whole_decimal("duration").alias("c")).distinct(),
            ["song", "artist", "rounded"]),
        "title_artist_id": (
            cat.select(F.col("title").alias("a"), F.col("artist_id").alias("b")).distinct(),
            ["song", "artist"]),
    }
    parts = []
    for rule in MATCH_RULES:
        ref, cols = rules[rule]
        ref = broadcast_if_small(ref)
        cond = None
        for kc, rc in zip(cols, ["a", "b", "c"]):
            c = k[kc] == ref[rc]
            cond = c if cond is None else cond & c
        matched = k.join(ref, cond, "left_semi").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matched"))
        parts.append(matched.select(F.lit(rule).alias("rule"), "matched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    plays = total.scalar()
    return out.select("rule", plays.alias("plays"), "matched",
                      F.try_divide("matched", plays).alias("share"))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per daily log file: rows, rows whose UTC event date precedes the file's
    date, and the largest lateness in whole days (0 if none)."""
    file_date = F.to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})", 1))
    lag = F.datediff(F.col("file_date"), F.col("event_date"))
    return (events.select("log_file", file_date.alias("file_date"),
                          epoch_millis_to_date("ts").alias("event_date"))
            .groupBy("log_file", "file_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("event_date") < F.col("file_date")).alias("late_rows"),
                F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("int").alias("max_days_late")))


def duplicate_counts(events: DataFrame) -> DataFrame:
    """Total rows, distinct events, repeats within a file and re-sent copies
    across files, from one grouping per (event, file) and one per event."""
    hashed = events.select(*event_hashes(), "log_file")
    event = hashed.columns[:-1]
    pairs = hashed.groupBy(*event, "log_file").agg(F.count(F.lit(1)).alias("n"))
    per_event = pairs.groupBy(*event).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("files"))
    totals = per_event.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("pairs"))
    return totals.select(
        "total_rows", "distinct_events",
        (F.col("total_rows") - F.col("pairs")).alias("repeated_in_file"),
        (F.col("pairs") - F.col("distinct_events")).alias("repeated_across_files"))


def plays_per_catalog_artist(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and listeners per catalog artist_id; a play belongs to every
    artist whose catalog row has its artist name and title. Plays are first
    counted per (artist, song, user), so the join sees one row per listener
    of a song however often it was played."""
    per_user = (distinct_plays(events, "artist", "song", "userId").groupBy("artist", "song", "userId")
                .agg(F.count(F.lit(1)).alias("n")))
    cat = broadcast_if_small(songs.select("artist_id", F.col("artist_name").alias("_name"),
                                          F.col("title").alias("_title")).distinct())
    matched = per_user.join(
        cat, (per_user["artist"] == cat["_name"]) & (per_user["song"] == cat["_title"]))
    return matched.groupBy("artist_id").agg(
        F.sum("n").alias("plays"), F.countDistinct(listener()).alias("listeners"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Per UTC week (starting Monday): listeners with a play that week, how
    many of them play again in the following week, and that share; null for the
    last week, which nothing follows yet. Plays are
    first reduced to distinct (listener, week) pairs, so only those pairs are
    shuffled for the week-to-week join."""
    week = week_start(epoch_millis_to_date("ts"))
    pairs = (song_plays(events).where(listener().isNotNull())
             .select("userId", week.alias("week_start")).distinct())
    nxt = pairs.select(F.col("userId").alias("_u"), F.date_sub("week_start", 7).alias("_w"))
    joined = pairs.join(nxt, (pairs["userId"] == nxt["_u"]) & (pairs["week_start"] == nxt["_w"]),
                        "left")
    weeks = joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("_u").alias("retained"))
    last = pairs.agg(F.max("week_start")).scalar()
    followed = F.col("week_start") < last
    return weeks.select(
        "week_start", "listeners", F.when(followed, F.col("retained")).alias("retained"),
        F.when(followed, F.col("retained") / F.col("listeners")).alias("retention"))


def catalog_conflicts(songs: DataFrame) -> DataFrame:
    """Catalog entries that disagree with themselves: artist ids listed with
    several names or several locations, and titles shared by several song
    ids. One row per (conflict, key) with the number of distinct values."""
    def several(key: str, value: str, kind: str) -> DataFrame:
        return (songs.groupBy(key).agg(F.countDistinct(value).alias("distinct_values"))
                .where(F.col("distinct_values") > 1)
                .select(F.lit(kind).alias("conflict"), F.col(key).alias("key"),
                        "distinct_values"))
    return (several("artist_id", "artist_name", "artist_name")
            .unionByName(several("artist_id", "artist_location", "artist_location"))
            .unionByName(several("title", "song_id", "title")))


def session_length_quantiles(events: DataFrame, quantiles=(0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Per subscription level, approximate quantiles of listening-session
    length (seconds from first to last event) and of plays per session, from
    one grouped pass over the sessions (quantile summaries of bounded size
    per level). A session's level is 'paid' if any of its events is paid."""
    per_session = (distinct_events(events.where(F.col("sessionId").isNotNull()),
                                   "sessionId", "userId", "ts", "page", "level")
                   .groupBy("sessionId", "userId").agg(
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                       F.count_if(F.col("page") == "NextSong").alias("plays"),
                       F.max("level").alias("level")))
    qs = list(quantiles)
    est = per_session.groupBy("level").agg(
        F.percentile_approx(((F.col("last_ts") - F.col("first_ts")) / 1000.0), qs, accuracy)
        .alias("d"),
        F.percentile_approx(F.col("plays").cast("double"), qs, accuracy).alias("p"),
        F.count(F.lit(1)).alias("sessions"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    z = F.explode(F.arrays_zip(q_arr.alias("q"), F.col("d").alias("d"), F.col("p").alias("p")))
    return est.select("level", "sessions", z.alias("z")).select(
        "level", F.col("z.q").alias("q"), "sessions",
        F.col("z.d").alias("session_seconds_est"), F.col("z.p").alias("plays_est"))


# ---------------------------------------------------------------- jobs

def plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour."""
    return plays_by_hour(listen_events(spark, data_dir))


def top_songs_by_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs."""
    return top_songs(listen_events(spark, data_dir), 10)


def daily_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per day and level."""
    return level_mix_by_day(listen_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listening session."""
    return sessions(listen_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time each user was seen at each level."""
    return level_history(listen_events(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who cancelled."""
    return churn(listen_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users and sessions per day."""
    return active_users_by_day(listen_events(spark, data_dir))


def catalog_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays matched to the catalog under each matching rule."""
    return match_rates(listen_events(spark, data_dir), song_catalog(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows per daily log file."""
    return late_arrivals(listen_events(spark, data_dir))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated activity-log events within and across files."""
    return duplicate_counts(listen_events(spark, data_dir))


def weekly_listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each week's listeners who play again the next week."""
    return weekly_retention(listen_events(spark, data_dir))


def song_catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with several names or locations, titles with several songs."""
    return catalog_conflicts(song_catalog(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of session length and plays per session, per level."""
    return session_length_quantiles(listen_events(spark, data_dir))


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per catalog artist."""
    return plays_per_catalog_artist(listen_events(spark, data_dir), song_catalog(spark, data_dir))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the input tables that state what the reports return.

_EVENT_COLS = ", ".join(LISTEN_EVENT_COLUMNS)
_DISTINCT_PLAYS = f"(SELECT DISTINCT {_EVENT_COLS} FROM listen_events WHERE page = 'NextSong')"
_DISTINCT_EVENTS = f"(SELECT DISTINCT {_EVENT_COLS} FROM listen_events)"
_LISTENER = "CASE WHEN userId <> '' THEN userId END"
_UTC_DATE = "CAST(make_timestamp((ts // 1000) * 1000000) AS DATE)"

PLAYS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', make_timestamp((ts // 1000) * 1000000)) AS hour_start,
       count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_DISTINCT_PLAYS} GROUP BY 1"""

TOP_SONGS_BY_PLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC NULLS FIRST,
                                song ASC NULLS FIRST) AS INTEGER) AS rank,
       artist, song, plays
FROM (SELECT artist, song, count(*) AS plays FROM {_DISTINCT_PLAYS} GROUP BY 1, 2)
ORDER BY plays DESC, artist ASC NULLS FIRST, song ASC NULLS FIRST LIMIT 10"""

DAILY_LEVEL_MIX_SQL = f"""
SELECT {_UTC_DATE} AS play_date, level, count(*) AS plays, count(DISTINCT {_LISTENER}) AS listeners
FROM {_DISTINCT_PLAYS} GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, userId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       sum(length) FILTER (WHERE page = 'NextSong') AS listened_seconds
FROM {_DISTINCT_EVENTS} WHERE sessionId IS NOT NULL GROUP BY 1, 2"""

USER_LEVEL_HISTORY_SQL = f"""
SELECT userId, level, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events
FROM {_DISTINCT_EVENTS} WHERE userId IS NOT NULL AND userId <> '' GROUP BY 1, 2"""

CHURNED_USERS_SQL = f"""
WITH c AS (SELECT userId, ts, level FROM listen_events
           WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL AND userId <> ''),
     f AS (SELECT userId, min(ts) AS churn_ts FROM c GROUP BY 1)
SELECT f.userId, f.churn_ts,
       (SELECT count(*) FROM {_DISTINCT_PLAYS} p WHERE p.userId = f.userId AND p.ts < f.churn_ts)
         AS plays_before,
       (SELECT max(level) FROM c WHERE c.userId = f.userId AND c.ts = f.churn_ts) AS last_level
FROM f"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DATE} AS activity_date, count(DISTINCT {_LISTENER}) AS active_users,
       count(DISTINCT sessionId) AS sessions, count(*) AS events
FROM {_DISTINCT_EVENTS} GROUP BY 1"""

CATALOG_MATCH_RATE_SQL = """
WITH p AS (SELECT artist, song, length FROM listen_events WHERE page = 'NextSong'),
     n AS (SELECT count(*) AS plays FROM p)
SELECT 'title_artist_name' AS rule, n.plays,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_catalog s
          WHERE s.title = p.song AND s.artist_name = p.artist)) AS matched
FROM n
UNION ALL SELECT 'title_artist_name_length', n.plays,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_catalog s
          WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length))
FROM n
UNION ALL SELECT 'title_artist_name_rounded_length', n.plays,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_catalog s
          WHERE s.title = p.song AND s.artist_name = p.artist
            AND CAST(s.duration AS DECIMAL(18,0)) = CAST(p.length AS DECIMAL(18,0))))
FROM n
UNION ALL SELECT 'title_artist_id', n.plays,
       (SELECT count(*) FROM p WHERE EXISTS (SELECT 1 FROM song_catalog s
          WHERE s.title = p.song AND s.artist_id = p.artist))
FROM n"""

CATALOG_MATCH_RATE_SQL = f"""
SELECT rule, plays, matched, matched / plays AS share FROM ({CATALOG_MATCH_RATE_SQL})"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT log_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       CAST(coalesce(max(file_date - event_date) FILTER (WHERE event_date < file_date), 0)
            AS INTEGER) AS max_days_late
FROM (SELECT log_file, CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE)
             AS file_date, {_UTC_DATE} AS event_date FROM listen_events)
GROUP BY 1, 2"""

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM listen_events) AS total_rows,
       (SELECT count(*) FROM {_DISTINCT_EVENTS}) AS distinct_events,
       (SELECT count(*) FROM listen_events)
         - (SELECT count(*) FROM (SELECT DISTINCT {_EVENT_COLS}, log_file FROM listen_events))
         AS repeated_in_file,
       (SELECT count(*) FROM (SELECT DISTINCT {_EVENT_COLS}, log_file FROM listen_events))
         - (SELECT count(*) FROM {_DISTINCT_EVENTS}) AS repeated_across_files"""

ARTIST_PLAY_COUNTS_SQL = f"""
SELECT s.artist_id, count(*) AS plays, count(DISTINCT CASE WHEN p.userId <> '' THEN p.userId END)
       AS listeners
FROM {_DISTINCT_PLAYS} p
JOIN (SELECT DISTINCT artist_id, artist_name, title FROM song_catalog) s
  ON p.artist = s.artist_name AND p.song = s.title
GROUP BY 1"""

WEEKLY_LISTENER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT userId,
                  CAST(date_trunc('week', make_timestamp((ts // 1000) * 1000000)) AS DATE) AS week_start
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')
SELECT a.week_start, count(*) AS listeners,
       CASE WHEN a.week_start < (SELECT max(week_start) FROM p) THEN count(b.userId) END AS retained,
       CASE WHEN a.week_start < (SELECT max(week_start) FROM p) THEN count(b.userId) / count(*) END AS retention
FROM p a LEFT JOIN p b ON a.userId = b.userId AND b.week_start = a.week_start + 7
GROUP BY 1"""

SONG_CATALOG_CONFLICTS_SQL = """
SELECT 'artist_name' AS conflict, artist_id AS key, count(DISTINCT artist_name) AS distinct_values
FROM song_catalog GROUP BY 2 HAVING count(DISTINCT artist_name) > 1
UNION ALL
SELECT 'artist_location', artist_id, count(DISTINCT artist_location)
FROM song_catalog GROUP BY 2 HAVING count(DISTINCT artist_location) > 1
UNION ALL
SELECT 'title', title, count(DISTINCT song_id)
FROM song_catalog GROUP BY 2 HAVING count(DISTINCT song_id) > 1"""
