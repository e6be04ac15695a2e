"""Song resolution and songs played together, on made-up plays and against SQL."""

import random
from collections import Counter, defaultdict

import pytest

from helpers import assert_same_rows
from quaystone.plans import songs


@pytest.mark.parametrize("job,sql", [(songs.logged_song_resolution, songs.LOGGED_SONG_RESOLUTION_SQL),
                                     (songs.songs_played_together, songs.SONGS_PLAYED_TOGETHER_SQL)],
                         ids=["resolution", "together"])
def test_matches_expected_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small).collect(), duck.execute(sql).fetchall())


def test_resolution_of_ties_blanks_and_nulls(spark):
    plays = spark.createDataFrame([
        ("The Band", "Été", 100.0), ("The Band", "Été", 100.0), (" the\t BAND\n", "ÉTÉ ", 104.0),
        ("The Band", "Été", 102.0), ("The Band", "Été", None), ("The Band", "Ete", 100.0), ("The Band", None, 100.0),
        (None, None, None)], "artist string, song string, length double")
    catalog = spark.createDataFrame([
        ("SO3", "été", "The  Band", 100.0), ("SO2", "Été", "The Band", 104.0), ("SO2", "Été", "The Band", 104.0),
        ("SO1", "Été", "Another Band", 100.0), ("SO0", "", "", 100.0)],
        "song_id string, title string, artist_name string, duration double")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in songs.resolve_songs(plays, catalog).collect()}
    assert found == {
        ("The Band", "Été", 100.0): (2, 2, "SO3"), (" the\t BAND\n", "ÉTÉ ", 104.0): (1, 2, "SO2"),
        ("The Band", "Été", 102.0): (1, 2, "SO2"), ("The Band", "Été", None): (1, 2, "SO2"),
        ("The Band", "Ete", 100.0): (1, 0, None), ("The Band", None, 100.0): (1, 0, None),
        (None, None, None): (1, 0, None)}


def together(rows, top):
    """Every pair of every session, counted in a dictionary."""
    heard = defaultdict(set)
    for session, user, artist, song in rows:
        if session is not None and user and artist is not None and song is not None:
            heard[session, user].add((artist, song))
    sessions = Counter(s for names in heard.values() for s in names)
    pairs = defaultdict(Counter)
    for names in heard.values():
        for a in names:
            pairs[a].update(names - {a})
    return sorted((*a, rank, *b, n, n / sessions[a]) for a, others in pairs.items() for rank, (b, n) in enumerate(
        sorted(others.items(), key=lambda x: (-x[1], x[0]))[:top], 1))


@pytest.mark.parametrize("block_songs", [7, 256])
def test_huge_session_and_rare_songs(spark, block_songs):
    rng = random.Random(4)
    names = [(f"a{i % 9}", f"é{i}") for i in range(400)]
    rows = [(1, "77", *n) for n in names[:300]]
    rows += [(rng.randint(2, 60), rng.choice("12"), *names[min(int(rng.expovariate(0.02)), 399)]) for _ in range(900)]
    rows += [(99, "1", "alone", "alone"), (None, "1", "a", "b"), (5, "", "a", "b"), (5, None, "a", "b"),
             (5, "1", None, "b"), (5, "1", "a", None)]
    plays = spark.createDataFrame(rows, "sessionId bigint, userId string, artist string, song string").repartition(3)
    got = sorted(tuple(r) for r in songs.played_together(plays, 4, block_songs).collect())
    assert got == together(rows, 4)
