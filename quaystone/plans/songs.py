"""Jobs on the songs behind logged plays: which catalog song a play means, and
which songs are played in the same sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.operators.dedup import song_plays
from quaystone.operators.joins import broadcast_if_small
from quaystone.sinks.stages import stored
from quaystone.sources.tables import listen_events, song_catalog

# Songs of a session that one task pairs with as many others.
BLOCK_SONGS = 256


def matching_text(text: Column | str) -> Column:
    """A name as it is compared: lower case, no outer blanks, inner blanks, tabs and
    line breaks as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def resolve_songs(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each logged ``artist, song, length``: its ``plays``, how many catalog songs are
    ``candidates`` by artist and title, and the ``song_id`` of the one whose duration
    is nearest (ties and a null length: the smallest id; null without candidates).

    Plays are counted before the join, so a song that very many rows name meets
    its candidates once for each way it is written."""
    logged = plays.groupBy("artist", "song", "length").agg(F.count("*").alias("plays"))
    songs = broadcast_if_small(catalog.select(
        matching_text("title").alias("_title"), matching_text("artist_name").alias("_artist"),
        "song_id", "duration").distinct())
    found = logged.join(songs, (matching_text("song") == F.col("_title"))
                        & (matching_text("artist") == F.col("_artist")), "left")
    distance = F.coalesce(F.abs(F.col("duration") - F.col("length")), F.lit(0.0))
    return (found.groupBy("artist", "song", "length", "plays")
            .agg(F.countDistinct("song_id").alias("candidates"),
                 F.min(F.struct(distance.alias("distance"), "song_id")).alias("nearest"))
            .select("artist", "song", "length", "plays", "candidates", "nearest.song_id"))


def _pairs_in_sessions(heard: DataFrame, block_songs: int) -> DataFrame:
    """``song_no, other_no, together``: in how many sessions two songs are both heard,
    for pairs with more than one. A session's songs are dealt into blocks, and each
    pair of blocks is a row of its own, so a huge session is spread over many tasks."""
    # No pair has more sessions than either of its songs.
    often = heard.where("sessions > 1").select("session", "song_no")
    sizes = often.groupBy("session").agg(F.ceil(F.count("*") / block_songs).cast("int").alias("blocks"))
    blocks = (often.join(sizes, "session")
              .groupBy("session", "blocks", F.pmod(F.hash("song_no"), "blocks").alias("block"))
              .agg(F.collect_list("song_no").alias("songs")))
    first = blocks.select("session", F.col("block").alias("first_block"), F.col("songs").alias("first_songs"),
                          F.explode(F.expr("sequence(block, blocks - 1)")).alias("block"))
    pairs = (first.join(blocks.select("session", "block", "songs"), ["session", "block"])
             .select((F.col("block") == F.col("first_block")).alias("same"), F.explode("first_songs").alias("a"), "songs")
             .select("same", "a", F.explode("songs").alias("b")).where("not same or a < b"))
    counts = (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .agg(F.count("*").alias("together")).where("together > 1"))
    return counts.select(F.explode(F.expr(
        "array(struct(a as song_no, b as other_no, together), struct(b as song_no, a as other_no, together))")).alias("p")).select("p.*")


def played_together(plays: DataFrame, top: int = 10, block_songs: int = BLOCK_SONGS) -> DataFrame:
    """For each song, the ``top`` other songs heard in most of its sessions, by
    ``sessions_together``, then by artist and song; ``share`` is their part of the song's sessions.

    A session is a (sessionId, userId) pair and a song an (artist, song) pair;
    plays without one of them do not count.

    Pairs are only built of songs with several sessions. Of the songs that share
    a single session with another one, only the first few of that session by name can
    rank, since all songs before them share it too."""
    named = plays.where("sessionId is not null and userId != '' and artist is not null and song is not null")
    heard = stored(named.select(F.struct("sessionId", "userId").alias("session"), "artist", "song").distinct(),
                   "heard-songs")
    # Numbers in the order of names, so that ties are settled by number.
    songs = stored(heard.groupBy("artist", "song").agg(F.count("*").alias("sessions"))
                   .orderBy("artist", "song").withColumn("song_no", F.monotonically_increasing_id()), "song-numbers")
    names = broadcast_if_small(songs)
    numbered = stored(heard.join(names, ["artist", "song"]).select("session", "song_no", "sessions"), "numbered-songs")
    by_name = Window.partitionBy("session").orderBy("song_no")
    first = (numbered.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= top + 1)
             .groupBy("session").agg(F.collect_list("song_no").alias("others")))
    once = numbered.join(first, "session").select("song_no", "others", F.lit(1).cast("bigint").alias("together"))
    often = _pairs_in_sessions(numbered, block_songs).select("song_no", F.array("other_no").alias("others"), "together")
    best = Window.partitionBy("song_no").orderBy(F.desc("together"), "other_no")
    # A session's first songs stay one row until all rows of a song are in one place.
    ranked = (often.unionByName(once).repartition("song_no")
              .select("song_no", F.explode("others").alias("other_no"), "together").where("song_no != other_no")
              .groupBy("song_no", "other_no").agg(F.max("together").alias("together"))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    other = names.select(F.col("song_no").alias("other_no"), F.col("artist").alias("other_artist"),
                         F.col("song").alias("other_song"))
    return ranked.join(names, "song_no").join(other, "other_no").select(
        "artist", "song", "rank", "other_artist", "other_song", F.col("together").alias("sessions_together"),
        (F.col("together") / F.col("sessions")).alias("share"))


def logged_song_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog song behind every artist, title and length in the activity log."""
    return resolve_songs(song_plays(listen_events(spark, data_dir)), song_catalog(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten songs most often heard in the same sessions as each song."""
    return played_together(song_plays(listen_events(spark, data_dir)))


# ---------------------------------------------------------------- expected-result SQL

def _matching_sql(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '[ \\t\\r\\n]+', ' ', 'g'))"


LOGGED_SONG_RESOLUTION_SQL = f"""
SELECT artist, song, length, plays, count(DISTINCT s.song_id) AS candidates,
       first(s.song_id ORDER BY coalesce(abs(duration - length), 0), s.song_id) AS song_id
FROM (SELECT artist, song, length, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY ALL) p
LEFT JOIN (SELECT DISTINCT song_id, title, artist_name, duration FROM song_catalog) s
  ON {_matching_sql('song')} = {_matching_sql('title')} AND {_matching_sql('artist')} = {_matching_sql('artist_name')}
GROUP BY artist, song, length, plays"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH heard AS (
  SELECT DISTINCT sessionId, userId, artist, song FROM listen_events
  WHERE page = 'NextSong' AND sessionId IS NOT NULL AND userId <> '' AND artist IS NOT NULL AND song IS NOT NULL),
pairs AS (
  SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions_together
  FROM heard a JOIN heard b USING (sessionId, userId)
  WHERE (a.artist, a.song) <> (b.artist, b.song) GROUP BY ALL)
SELECT artist, song, row_number() OVER w AS rank, other_artist, other_song, sessions_together,
       sessions_together / (SELECT count(*) FROM heard h WHERE h.artist = p.artist AND h.song = p.song) AS share
FROM pairs p
WINDOW w AS (PARTITION BY artist, song ORDER BY sessions_together DESC, other_artist, other_song)
QUALIFY rank <= 10"""
