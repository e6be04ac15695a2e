"""The warehouse star, refreshed file by file, holds what a rebuild gives."""

from datetime import date

import pytest

from helpers import assert_same_rows, normalized
from quaystone.plans import star_refresh, warehouse
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sources.tables import listen_events, song_catalog


@pytest.fixture
def database(spark):
    root = work_dir(spark, "t-refresh")
    return tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")


def test_matches_expected_sql(spark, sf_small, duck):
    assert_same_rows(star_refresh.warehouse_star_daily_refresh(spark, sf_small).collect(),
                     duck.execute(star_refresh.STAR_REFRESH_SQL).fetchall())


def test_days_form_ranges():
    days = [date(2025, 3, 2), date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 5)]
    assert star_refresh.day_ranges(days) == [(date(2025, 2, 28), date(2025, 3, 3)), (date(2025, 3, 5), date(2025, 3, 6))]
    assert star_refresh.day_ranges([]) == []


def test_interrupted_refresh_is_finished_and_keys_stay(spark, sf_small, database, monkeypatch):
    events = listen_events(spark, sf_small).where("log_file < 'log_data/2025/03/2025-03-12'")
    songs = warehouse.stage_songs(song_catalog(spark, sf_small))
    early = events.where("log_file < 'log_data/2025/03/2025-03-06'")

    def facts():
        return {tuple(r)[1:9]: r["songplay_id"] for r in spark.table(f"{database}.songplays").collect()}

    star_refresh.refresh_star(spark, early, songs, database)
    first = facts()
    load, loads = tbl.load_append, []

    def stops(spark, rows, table):
        loads.append(table)
        if len(loads) == 2:
            raise RuntimeError("stopped")
        load(spark, rows, table)

    monkeypatch.setattr(tbl, "load_append", stops)
    with pytest.raises(RuntimeError):
        star_refresh.refresh_star(spark, events, songs, database)
    monkeypatch.setattr(tbl, "load_append", load)
    second = facts()
    assert len(second) > len(first) and first.items() <= second.items()

    for _ in range(2):
        star_refresh.refresh_star(spark, events, songs, database)
        assert facts() == second and len(set(second.values())) == len(second)
        stage = warehouse.stage_events(events)
        for name, rows in {"songplays": warehouse.build_songplays(stage, songs, with_key=False),
                           "users": warehouse.build_users(stage), "time": warehouse.build_time_from_events(stage)}.items():
            kept = spark.table(f"{database}.{name}").select(*rows.columns)
            assert normalized(kept.collect()) == normalized(rows.collect())
