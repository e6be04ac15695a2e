"""Physical plans: filters reach the Parquet scan, only needed columns are
read, the curated customers use a semi-join, and no job evaluates Python per
row."""

import pytest

from quaystone.plans import hourly, lakehouse, reports, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(hourly.songplays_by_title_artist_length(spark, sf_small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line][0]
    assert "registration" not in scan and "auth" not in scan


def test_curated_customers_use_a_semi_join(spark, sf_small):
    customers = spark.read.parquet(f"{sf_small}/device_customers.parquet")
    readings = spark.read.parquet(f"{sf_small}/accelerometer_readings.parquet")
    plan = _plan(lakehouse.curated_customers(lakehouse.trusted_customers(customers), readings))
    assert "LeftSemi" in plan


@pytest.mark.parametrize("job", [
    warehouse.songplays_by_artist_id, warehouse.dim_users_latest,
    hourly.songplays_by_title_artist_length, lakehouse.machine_learning_curated,
    lakehouse.customer_latest_version, reports.session_summary, reports.catalog_match_rate,
    reports.duplicate_event_report])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_broadcast_only_under_the_row_bound(spark):
    from quaystone.operators.joins import broadcast_if_small
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        kept = _plan(big.join(broadcast_if_small(small, max_rows=10), "k"))
        left = _plan(big.join(broadcast_if_small(small, max_rows=9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in kept
    assert "BroadcastHashJoin" not in left


def test_fact_join_broadcasts_the_catalog(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(hourly.songplays_by_title_artist_length(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
