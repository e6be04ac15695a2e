"""Inputs at the edge of a rule: each row here once gave a wrong result."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone import schemas
from quaystone.functions.text import cast_text_to_number
from quaystone.operators.dedup import distinct_events
from quaystone.operators.graph import weighted_pagerank
from quaystone.operators.joins import broadcast_if_small
from quaystone.plans import analytics, lakehouse, reports, warehouse
from quaystone.session import work_dir
from quaystone.sources.event_csv import bad_number
from quaystone.sources.paths import relative_file_path
from quaystone.streaming.log_jobs import listening_sessions_stream


def test_file_names_keep_blanks_and_signs(spark):
    folder = work_dir(spark, "two words")
    spark.createDataFrame([("x",)], "value string").write.text(f"{folder}/a b+c%")
    names = spark.read.text(f"{folder}/a b+c%").select(relative_file_path(folder)).first()[0]
    assert names.startswith("a b+c%/part-")
    assert "regexp" not in str(relative_file_path(folder))  # slow, and every row has a path


def test_match_rate_without_plays(spark, sf_small):
    events = spark.read.parquet(f"{sf_small}/listen_events.parquet").where("page = 'Home'")
    songs = spark.read.parquet(f"{sf_small}/song_catalog.parquet")
    assert {r["share"] for r in reports.match_rates(events, songs).collect()} == {None}


def test_collinear_columns_give_the_shortest_solution(spark):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(2, 20_000))
    z, d = x + y, 3 * x + rng.normal(size=20_000)
    rows = spark.createDataFrame(list(zip(range(len(x)), *(c.tolist() for c in (x, y, z, d)))),
                                 "timestamp long, x double, y double, z double, distancefromobject double")
    device = rows.select(F.col("timestamp").alias("sensorreadingtime"), "distancefromobject")
    got = analytics.fit_distance_regression(rows, device).first()
    want = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x, y, z]), d, rcond=1e-10)[0]
    assert list(got)[:4] == pytest.approx(want.tolist(), abs=1e-6)


def test_parameters_that_cannot_be_served_are_rejected(spark):
    events = spark.createDataFrame([], schemas.STAGING_EVENTS)
    with pytest.raises(ValueError):
        analytics.heavy_artists(events, share=1e-5)
    with pytest.raises(ValueError):
        weighted_pagerank(events, events, damping=1.0)


def test_broadcast_is_bound_by_bytes(spark):
    side = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    marked = broadcast_if_small(side, max_bytes=200_000)._jdf.queryExecution().logical().toString()
    left = broadcast_if_small(side, max_bytes=50_000)._jdf.queryExecution().logical().toString()
    assert "broadcast" in marked and "broadcast" not in left


@pytest.mark.parametrize("job", [lakehouse.accelerometer_trusted, lakehouse.customer_curated, warehouse.stage_song_catalog])
def test_jobs_return_stored_tables(spark, sf_small, job):
    first, again = job(spark, sf_small), job(spark, sf_small)
    assert first.inputFiles() and sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


@pytest.mark.parametrize("text, to, good", [
    ("12", "int", True), ("-7", "bigint", True), ("99999999999", "int", False), ("1.5", "double", True), (".5e3", "double", True),
    ("12d", "double", False), ("0x1p3", "double", False), ("\t12", "int", False), ("12 ", "double", False), ("NaN", "double", False)])
def test_scan_and_validation_share_one_number_rule(spark, text, to, good):
    row = spark.createDataFrame([(text,)], "t string")
    assert row.select(bad_number(F.col("t"), to)).first()[0] is not good
    assert (row.select(cast_text_to_number("t", to, strict=False)).first()[0] is not None) == good
    if not good:
        with pytest.raises(Exception, match="not a"):
            row.select(cast_text_to_number("t", to)).collect()


def test_plays_exactly_thirty_minutes_apart_share_a_session(spark):
    # Made-up plays of two users, 1,800,000 and 1,800,001 ms apart.
    rows = [("a", 0), ("a", 1_800_000), ("b", 0), ("b", 1_800_001)]
    plays = spark.createDataFrame(rows, "userId string, ts long").select(
        "*", F.lit("NextSong").alias("page"), F.timestamp_millis("ts").alias("event_time"))
    got = listening_sessions_stream(plays).groupBy("userId").count().collect()
    assert {r["userId"]: r["count"] for r in got} == {"a": 1, "b": 2}


def test_events_that_differ_in_a_null_are_distinct(spark):
    blank = {f.name: None for f in schemas.LISTEN_EVENT}
    rows = [blank | {"artist": "a"}, blank | {"song": "a"}, blank | {"song": "a"}, blank | {"song": "a", "artist": ""},
            blank, blank]
    events = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.LISTEN_EVENT)
    assert distinct_events(events, "userId").count() == 4
    assert distinct_events(events, "artist", "song").count() == 4
