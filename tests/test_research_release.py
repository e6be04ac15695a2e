"""Released training data: who takes part, what is paired, and what must not be in it.
People and readings are made up for the test."""

from collections import defaultdict

import pytest

from helpers import assert_same_rows
from quaystone import schemas
from quaystone.plans import research_release as release
from quaystone.session import work_dir


def customer(email, serial, updated, consent, name="N"):
    return name, email, "555", "", serial, 1, updated, consent, None, None


@pytest.fixture(scope="module")
def tables(spark):
    customers = [
        customer("a@x.org", "S1", 5, 100), customer("a@x.org", "S2", 5, 120), customer("a@x.org", "S2", 5, 120),
        customer("a@x.org", "S0", 4, None),                                      # an older record
        customer("b@x.org", "S1", 5, 50),                                        # shares S1
        customer("c@x.org", "S3", 5, 50), customer("c@x.org", "S3", 6, None),    # withdrew
        customer("d@x.org", "S4", 5, 50), customer("d@x.org", "S4", 5, 0),       # two current records, one without
        customer("A@x.org", "S4", 5, 10)]
    phone = [("a@x.org", 120, 1.0, None, 3.0)] * 2 + [
        ("a@x.org", 119, 1.0, 2.0, 3.0), ("b@x.org", 120, 4.0, 5.0, 6.0), ("b@x.org", 60, 4.0, 5.0, 6.0),
        ("c@x.org", 120, 7.0, 7.0, 7.0), ("d@x.org", 120, 7.0, 7.0, 7.0), (None, 120, 1.0, 1.0, 1.0)]
    device = [(120, "S1", 10), (120, "S1", 10), (120, "S1", None), (120, "S2", 20), (119, "S1", 30), (60, "S1", 40),
              (120, "S0", 50), (120, "S3", 60), (120, "S4", 70), (None, "S1", 80), (120, None, 90)]
    return (spark.createDataFrame(customers, schemas.CUSTOMER),
            spark.createDataFrame(phone, "user string, timestamp bigint, x double, y double, z double"),
            spark.createDataFrame(device, "sensorReadingTime bigint, serialNumber string, distanceFromObject int"))


def by_participant(rows):
    people = defaultdict(set)
    for r in rows:
        people[r[0]].add(tuple(r)[1:])
    assert sum(map(len, people.values())) == len(rows)
    return people


def test_who_takes_part_and_since_when(spark, tables):
    before = spark.catalog.listTables()
    out = release.release_training_data(*tables, work_dir(spark, "t-release"))
    a = {(120, 1.0, None, 3.0, d) for d in (10, None, 20)}
    b = {(120, 4.0, 5.0, 6.0, 10), (120, 4.0, 5.0, 6.0, None), (60, 4.0, 5.0, 6.0, 40)}
    people = by_participant(out.collect())
    assert sorted(people.values(), key=len) == [a, b] or sorted(people.values(), key=len) == [b, a]
    assert out.columns == list(release.RELEASED_COLUMNS)
    assert spark.catalog.listTables() == before
    again = release.release_training_data(*tables, work_dir(spark, "t-release"))
    assert not set(people) & {r["participant"] for r in again.collect()}


def test_callers_own_record_test_and_pairing(spark, tables):
    nearby = """SELECT p.*, d.* FROM {phone} p JOIN {device} d
                ON p.device = d.device AND abs(p.timestamp - d.sensorReadingTime) <= 1"""
    out = release.release_training_data(
        *tables, work_dir(spark, "t-release"),
        takes_part=lambda r: bool(r["shareWithResearchAsOfDate"]) and r["email"].startswith("a"), pairing=nearby)
    (rows,) = by_participant(out.collect()).values()
    assert rows == {(t, 1.0, None, 3.0, d) for t, d in [(120, 10), (120, None), (120, 20), (119, 30)]}


def test_matches_expected_sql(spark, sf_small, duck):
    got = release.research_training_release(spark, sf_small).collect()
    expected = duck.execute(release.RELEASED_ROWS_SQL).fetchall()
    assert got
    assert_same_rows([tuple(r)[1:] for r in got], [r[1:] for r in expected])
    assert len({r[0] for r in got}) == len({r[0] for r in expected})
    identities = {v for r in duck.execute("SELECT email, serialNumber, phone, customerName FROM device_customers"
                                          ).fetchall() for v in r}
    assert not identities & {r["participant"] for r in got}
