"""Lakehouse zones and usage reports against their expected-result SQL, plus the
consent property and a JSON round trip."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, normalized
from quaystone import schemas
from quaystone.plans import lakehouse, reports, star_health
from quaystone.session import work_dir
from quaystone.sinks import zones

CASES = [
    (lakehouse.customer_trusted, lakehouse.CUSTOMER_TRUSTED_SQL),
    (lakehouse.accelerometer_trusted, lakehouse.ACCELEROMETER_TRUSTED_SQL),
    (lakehouse.customer_curated, lakehouse.CUSTOMER_CURATED_SQL),
    (lakehouse.step_trainer_trusted, lakehouse.STEP_TRAINER_TRUSTED_SQL),
    (lakehouse.machine_learning_curated, lakehouse.MACHINE_LEARNING_CURATED_SQL),
    (lakehouse.machine_learning_curated_owner_matched, lakehouse.MACHINE_LEARNING_OWNER_MATCHED_SQL),
    (lakehouse.customer_latest_version, lakehouse.CUSTOMER_LATEST_VERSION_SQL),
    (lakehouse.consent_audit, lakehouse.CONSENT_AUDIT_SQL),
    (lakehouse.lakehouse_zones_build, lakehouse.LAKEHOUSE_ZONE_COUNTS_SQL),
    (lakehouse.consent_withdrawal_purge, lakehouse.CONSENT_WITHDRAWAL_PURGE_SQL),
    (star_health.star_join_health, star_health.STAR_JOIN_HEALTH_SQL),
    (lakehouse.json_zone_write_read_back, lakehouse.CUSTOMER_TRUSTED_SQL),
    (reports.plays_per_hour, reports.PLAYS_PER_HOUR_SQL),
    (reports.top_songs_by_plays, reports.TOP_SONGS_BY_PLAYS_SQL),
    (reports.daily_level_mix, reports.DAILY_LEVEL_MIX_SQL),
    (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    (reports.user_level_history, reports.USER_LEVEL_HISTORY_SQL),
    (reports.churned_users, reports.CHURNED_USERS_SQL),
    (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    (reports.catalog_match_rate, reports.CATALOG_MATCH_RATE_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.duplicate_event_report, reports.DUPLICATE_EVENT_REPORT_SQL),
    (reports.artist_play_counts, reports.ARTIST_PLAY_COUNTS_SQL),
    (reports.weekly_listener_retention, reports.WEEKLY_LISTENER_RETENTION_SQL),
    (reports.song_catalog_conflicts, reports.SONG_CATALOG_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(job(spark, sf_small).collect(), duck.execute(sql).fetchall())


def _customers(spark):
    # Customer records made up for the test: consent null, 0, given, and a
    # later version that withdraws it; one serial shared by two people.
    rows = [
        ("Ann", "ann@x.org", "1", "1980-01-01", "SN1", 1, 10, 5, None, None),
        ("Ann", "ann@x.org", "1", "1980-01-01", "SN1", 1, 20, 0, None, None),
        ("Bob", "bob@x.org", "2", "", "SN2", 1, 10, None, None, None),
        ("Cy", "cy@x.org", "3", "1899-01-01", "SN2", 1, 10, 7, 7, 7),
        ("Cy", "cy@x.org", "3", "1899-01-01", "SN2", 1, 10, 7, 7, 7),
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMER)


def test_consent_and_curation_on_hand_rows(spark):
    cust = _customers(spark)
    acc = spark.createDataFrame(
        [("ann@x.org", 1000, 0.1, 0.2, 0.3), ("bob@x.org", 1000, 1.0, 1.0, 1.0),
         ("cy@x.org", 2000, None, 0.0, 0.0), ("nobody@x.org", 1000, 0.0, 0.0, 0.0)],
        schemas.ACCELEROMETER)
    step = spark.createDataFrame([(1000, "SN1", 50), (2000, "SN2", 60), (1000, "SN9", 70)],
                                 schemas.STEP_TRAINER)
    trusted = lakehouse.trusted_customers(cust)
    assert trusted.count() == 3
    acc_t = lakehouse.trusted_accelerometer(acc, trusted)
    assert sorted(r["user"] for r in acc_t.collect()) == ["ann@x.org", "cy@x.org", "cy@x.org"]
    curated = lakehouse.curated_customers(trusted, acc)
    assert curated.count() == 2
    assert curated.columns == schemas.CUSTOMER_CURATED.fieldNames()
    step_t = lakehouse.trusted_step_trainer(step, curated)
    assert sorted(r["serialnumber"] for r in step_t.collect()) == ["SN1", "SN2"]
    ml = lakehouse.machine_learning_table(acc_t, step_t)
    assert ml.count() == 3
    owned = lakehouse.machine_learning_owner_matched(acc_t, step_t, curated)
    assert sorted((r["user"], r["serialnumber"]) for r in owned.collect()) == [
        ("ann@x.org", "SN1"), ("cy@x.org", "SN2"), ("cy@x.org", "SN2")]
    audit = [tuple(r)[1:] for r in lakehouse.consent_violations(cust, acc_t, step_t).collect()]
    assert audit == [(3, 0), (2, 0), (3, 0)]
    # Unfiltered readings: two of three people and one of two devices at time 1000 have no consent.
    raw_step = step.toDF("sensorreadingtime", "serialnumber", "distancefromobject")
    audit = [tuple(r)[1:] for r in lakehouse.consent_violations(cust, acc, raw_step).collect()]
    assert audit == [(4, 2), (3, 1), (7, 5)]
    latest = {r["email"]: r for r in lakehouse.latest_customer_versions(cust).collect()}
    assert latest["ann@x.org"]["shareWithResearchAsOfDate"] == 0


def test_no_consent_key_gives_no_trusted_rows(spark):
    cust = _customers(spark).withColumn("shareWithResearchAsOfDate", F.lit(None).cast("bigint"))
    assert lakehouse.trusted_customers(cust).count() == 0


def test_json_zone_round_trip_keeps_nulls_and_text(spark):
    path = work_dir(spark, "test-json")
    rows = [("Zoë Ñandú", "z@x.org", None, "", "SN", None, 1, 2, None, 0)]
    df = spark.createDataFrame(rows, schemas.CUSTOMER)
    zones.write_json_zone(df, path)
    zones.write_json_zone(df, path)
    back = zones.read_json_zone(spark, path, schemas.CUSTOMER).collect()
    assert [tuple(r) for r in back] == rows
    first = spark.read.text(path).first()[0]
    assert '"phone":null' in first


def test_reports_do_not_change_with_partitions(spark, sf_small):
    base = normalized(reports.session_summary(spark, sf_small).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = normalized(reports.session_summary(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == again


def test_zone_table_append_adds_new_columns(spark):
    from quaystone.sinks import tables as tbl
    root = work_dir(spark, "test-zone-append")
    db = tbl.create_namespace(spark, "t_" + root.rsplit("-", 1)[-1], root + "/db")
    table = f"{db}.accelerometer_trusted"
    # Readings made up for the test; the second batch brings a new column.
    first = spark.createDataFrame([("a@x.org", 1, 0.1, 0.2, 0.3)], schemas.ACCELEROMETER)
    zones.write_json_zone(first, f"{root}/acc")
    zones.register_zone_table(spark, table, f"{root}/acc", schemas.ACCELEROMETER,
                              zones.lineage_properties("test", "r1"))
    second = first.withColumn("appVersion", F.lit("4.1")).withColumn("timestamp", F.lit(2))
    zones.append_to_zone_table(spark, second, table)
    rows = sorted(tuple(r) for r in spark.table(table).collect())
    assert spark.table(table).columns[-1] == "appVersion"
    assert rows == [("a@x.org", 1, 0.1, 0.2, 0.3, None), ("a@x.org", 2, 0.1, 0.2, 0.3, "4.1")]


def test_session_length_quantiles_within_rank_bounds(spark, sf_small, duck):
    import math
    rows = reports.session_length_distribution(spark, sf_small).collect()
    per_level = duck.execute(f"""
        SELECT level, (last_ts - first_ts) / 1000.0 AS d, plays FROM (
          SELECT sessionId, userId, min(ts) AS first_ts, max(ts) AS last_ts,
                 count(*) FILTER (WHERE page = 'NextSong') AS plays, max(level) AS level
          FROM (SELECT DISTINCT * EXCLUDE (log_file) FROM listen_events
                WHERE sessionId IS NOT NULL) GROUP BY 1, 2)""").fetchall()
    for r in rows:
        ds = sorted(d for lv, d, _ in per_level if lv == r["level"])
        ps = sorted(float(p) for lv, _, p in per_level if lv == r["level"])
        n = len(ds)
        assert r["sessions"] == n
        for values, est in ((ds, r["session_seconds_est"]), (ps, r["plays_est"])):
            target = math.ceil(r["q"] * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
