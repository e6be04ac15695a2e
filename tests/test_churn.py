"""Churn risk: who is scored, what may influence a risk, and a page that gives churners away."""

import random
from datetime import timedelta

import pytest

from helpers import assert_same_rows
from quaystone.plans import churn

DAY = churn.DAY_MS
LEARN, SCORE = (int(t.timestamp() * 1000) for t in (churn.LEARN_AT, churn.SCORE_AT))
SCHEMA = "userId string, ts bigint, page string, level string"


def made_up_log(planted=True):
    """Listeners who visit pages at random. Those who cancel in April had seen 'Offer' before it,
    and mostly 'Help' too."""
    rng = random.Random(5)
    rows = []
    for user in range(300):
        leaves = user % 10 == 0
        pages = {"Home"} | {p for p in ("Help", "Error", "Settings") if rng.random() < 0.3}
        if leaves and rng.random() < 0.9:
            pages.add("Help")
        if planted and leaves:
            pages.add("Offer")
        rows += [(str(user), LEARN - rng.randint(1, 60 * DAY), p, rng.choice(["free", "paid"])) for p in sorted(pages)]
        if leaves and planted is not None:
            rows.append((str(user), LEARN + rng.randint(0, 30 * DAY - 1), churn.CANCELLED, "paid"))
        elif user % 7 == 0:
            rows.append((str(user), LEARN + rng.randint(0, 30 * DAY - 1), "Offer", "free"))
    return rows


def risks(spark, rows):
    return {r["userId"]: (r["churned"], r["risk"]) for r in churn.churn_risk(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_page_that_only_churners_visited(spark):
    rows = made_up_log()
    found = risks(spark, rows)
    assert len(found) == 270
    offered = {r[0] for r in rows if r[2] == "Offer"}
    seen = [risk for user, (_, risk) in found.items() if user in offered]
    rest = [risk for user, (_, risk) in found.items() if user not in offered]
    assert min(seen) > 0.5 > 0.1 > max(rest)


def test_later_rows_change_no_risk(spark):
    rows = made_up_log()
    later = [("1", SCORE, "Offer", "paid"), ("2", SCORE, churn.CANCELLED, "paid"),
             ("3", SCORE + 30 * DAY - 1, churn.CANCELLED, "paid"), ("4", SCORE + 30 * DAY, churn.CANCELLED, "paid"),
             ("new", SCORE, "Home", "free"), (None, LEARN - 1, "Home", "free"), ("", LEARN - 1, "Home", "free")]
    before, after = risks(spark, rows), risks(spark, rows + later + rows[:50])
    assert before.keys() == after.keys()
    assert all(after[u][1] == pytest.approx(before[u][1], abs=1e-6) for u in before)
    assert {u for u, (churned, _) in after.items() if churned} == {"2", "3"}


def test_nobody_or_everybody_churned(spark):
    assert {risk for _, risk in risks(spark, made_up_log(planted=None)).values()} == {0.0}
    rows = [("1", LEARN - 1, "Home", "free"), ("1", LEARN, churn.CANCELLED, "free"), ("2", LEARN, "Home", "free")]
    assert risks(spark, rows) == {"2": (False, 1.0)}
    assert risks(spark, [("2", LEARN, "Home", "free")]) == {"2": (False, 0.0)}


def test_learning_must_end_before_scoring(spark):
    with pytest.raises(ValueError):
        churn.churn_risk(spark.createDataFrame([], SCHEMA), horizon=timedelta(days=31))


def test_scored_listeners_match_sql(spark, sf_small, duck):
    found = churn.churn_risk_scores(spark, sf_small).collect()
    assert_same_rows([r[:2] for r in found], duck.execute(churn.SCORED_LISTENERS_SQL).fetchall())
    assert all(0 <= r["risk"] <= 1 for r in found)
