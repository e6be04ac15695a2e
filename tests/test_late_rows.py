"""Late rows credited to their own day, against running the jobs day by day."""

import datetime as dt

from pyspark.sql import types as T

from helpers import assert_same_rows
from quaystone import schemas
from quaystone.functions import epoch_millis_to_date
from quaystone.plans import hourly, late_rows, warehouse
from quaystone.plans.history import file_date


def test_matches_expected_sql(spark, sf_small, duck):
    got = late_rows.late_row_impact(spark, sf_small).collect()
    assert_same_rows(got, duck.execute(late_rows.LATE_ROW_IMPACT_SQL).fetchall())
    assert any(r["change"] for r in got)


def test_equals_the_jobs_run_day_by_day(spark):
    # Made-up plays on three days; two of them reach the file of a later day.
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    midnight = 1_740_787_200_000
    play = dict.fromkeys(schemas.LISTEN_EVENT_COLUMNS)
    play.update(page="NextSong", level="free", song="S", artist="A", length=100.0, sessionId=1, userId="7")
    rows = [(0, 0, {}), (0, 0, {}), (0, 1, {}), (0, 2, {"userId": "8"}), (1, 1, {}), (1, 1, {"userId": ""}),
            (1, 1, {"userId": None}), (2, 2, {"page": "Home"})]
    events = spark.createDataFrame(
        [(*(play | {"ts": midnight + happened * 86_400_000} | more).values(), f"log_data/2025/03/{days[file]}-events.json")
         for happened, file, more in rows], T.StructType([*schemas.LISTEN_EVENT, T.StructField("log_file", T.StringType())]))
    songs = spark.createDataFrame([(1, "A", None, None, "", "A", i, "S", 100.2, 0) for i in ("SO1", "SO2")], schemas.SONG)

    def counts(plays):
        text, typed = warehouse.stage_events(plays), hourly.stage_events_typed(plays)
        facts = hourly.build_songplays(typed, hourly.stage_songs_rounded(songs))
        return {"songplays_by_artist_id": warehouse.build_songplays(text, warehouse.stage_songs(songs)).count(),
                "dim_users": warehouse.build_users(text).count(),
                "dim_time_from_events": warehouse.build_time_from_events(text).count(),
                "songplays_by_title_artist_length": facts.count(), "hourly_dim_users": hourly.build_users(typed).count(),
                "dim_time_from_plays": hourly.build_time(facts).count()}

    want = set()
    plays = events.where("page = 'NextSong'").withColumn("file_day", file_date("log_file")).withColumn(
        "own_day", epoch_millis_to_date("ts"))
    for day in days:
        by_file = counts(plays.where(plays["file_day"] == day).drop("file_day", "own_day"))
        by_event = counts(plays.where(f"least(file_day, own_day) = date'{day}'").drop("file_day", "own_day"))
        want |= {(day, t, n, by_event[t], by_event[t] - n) for t, n in by_file.items()}
    assert {tuple(r) for r in late_rows.impact_of_late_rows(events, songs).collect()} == want
