"""Time windows of paired readings, on made-up readings and against SQL."""

import pytest

from helpers import assert_same_rows
from quaystone.plans import step_windows

PAIR = ("user string, x double, y double, z double, sensorreadingtime bigint, serialnumber string, "
        "distancefromobject int")


def test_matches_expected_sql(spark, sf_small, duck):
    assert_same_rows(step_windows.step_training_windows(spark, sf_small).collect(),
                     duck.execute(step_windows.STEP_WINDOWS_SQL).fetchall())


def test_window_edges_and_nulls(spark):
    pairs = spark.createDataFrame([
        ("a", 3.0, 4.0, 0.0, 2000, "s", 10), ("a", 0.0, 0.0, 1.0, 2999, "s", None),
        ("a", None, 1.0, 1.0, 2999, "s", 20), ("a", None, 1.0, 1.0, -1, "s", None)], PAIR)
    got = {r["window_start"]: tuple(r)[3:] for r in step_windows.window_features(pairs).collect()}
    both = (3, 2, 3.0, 1.0, 5.0, 15.0, 10, 20)
    nothing = (1, 1, *[None] * 6)
    assert got == {1000: both, 2000: both, -2000: nothing, -1000: nothing}


def test_repeated_records_change_nothing(spark):
    customers = spark.createDataFrame(
        [("N", "a@example.org", "1", "d", "s", 1, updated, 1, None, None) for updated in (1, 2, 2)],
        "customerName string, email string, phone string, birthDay string, serialNumber string, registrationDate bigint, "
        "lastUpdateDate bigint, shareWithResearchAsOfDate bigint, shareWithPublicAsOfDate bigint, "
        "shareWithFriendsAsOfDate bigint")
    phone = spark.createDataFrame([("a@example.org", 5, 1.0, 2.0, None)] * 3,
                                  "user string, timestamp bigint, x double, y double, z double")
    device = spark.createDataFrame([(5, "s", 7)] * 2 + [(5, "other", 7)],
                                   "sensorReadingTime bigint, serialNumber string, distanceFromObject int")
    assert [tuple(r) for r in step_windows.owner_pairs(customers, phone, device).collect()] == [
        ("a@example.org", 1.0, 2.0, None, 5, "s", 7)]


def test_step_must_divide_length(spark):
    with pytest.raises(ValueError):
        step_windows.window_features(spark.createDataFrame([], PAIR), 2000, 900)
