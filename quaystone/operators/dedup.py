"""Distinct events of the activity log.

A record re-sent in a later daily file, or repeated within one file, is the
same event: rows are compared on every column except ``log_file``.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystone.schemas import LISTEN_EVENT_COLUMNS


def event_hashes() -> list[Column]:
    """Two 64-bit hashes of an event. Hash functions pass over nulls, so the
    places of the nulls are hashed too."""
    nulls = reduce(add, (F.isnull(c).cast("int") * 2 ** i for i, c in enumerate(LISTEN_EVENT_COLUMNS)))
    return [F.xxhash64(F.lit(seed), nulls, *LISTEN_EVENT_COLUMNS).alias(f"_hash{seed}") for seed in (1, 2)]


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct event, one row per event. Only they and
    the event's hashes are shuffled, after most repeats are gone."""
    return events.select(*event_hashes(), *columns).distinct().select(*columns)


def song_plays(events: DataFrame) -> DataFrame:
    """Rows whose page is exactly 'NextSong'."""
    return events.where(events["page"] == "NextSong")


def distinct_plays(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each distinct song play (repeats and re-sent copies
    counted once)."""
    return distinct_events(song_plays(events), *columns)
