"""Which listeners are about to cancel.

A model learns from the listeners at risk at one date, and from who of them
cancelled in the days after it. It then scores the listeners at risk at a later
date, by what is known of them before that date.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.sinks.stages import stored
from quaystone.sources.tables import listen_events

CANCELLED = "Cancellation Confirmation"
HORIZON = timedelta(days=30)
LEARN_AT = datetime(2025, 4, 1, tzinfo=timezone.utc)
SCORE_AT = datetime(2025, 5, 1, tzinfo=timezone.utc)
DAY_MS = 86_400_000


def listeners_at_risk(events: DataFrame, at: datetime, horizon: timedelta = HORIZON) -> DataFrame:
    """Users seen before ``at`` who had not cancelled by then, and whether they
    ``churned`` within ``horizon``. What describes them comes from rows before ``at``:
    the ``pages`` they visited, ``idle_days`` since their last row, their ``active_days``
    among the last 30, and whether they were ``paid`` listeners at the end.

    None of this depends on how often a row is repeated, so re-sent rows need no
    search, and each user's rows are combined before they are shuffled."""
    start, end = int(at.timestamp() * 1000), int((at + horizon).timestamp() * 1000)
    known, left = F.col("ts") < start, F.col("page") == CANCELLED
    days_ago = F.floor((F.lit(start - 1) - F.col("ts")) / DAY_MS).cast("int")
    day_bit = F.when(known & (days_ago < 30), F.call_function("shiftleft", F.lit(1), days_ago)).otherwise(F.lit(0))
    users = (events.where((F.col("userId") != "") & (F.col("ts") < end)).groupBy("userId").agg(
        F.max(F.when(known, F.struct("ts", (F.col("level") == "paid").alias("paid")))).alias("last"),
        F.collect_set(F.when(known, F.col("page"))).alias("pages"), F.bit_or(day_bit).alias("days"),
        F.max(known & left).alias("gone"), F.max(~known & left).alias("churned")))
    return users.where(F.col("last").isNotNull() & ~F.col("gone")).select(
        "userId", "churned", "pages", ((F.lit(start) - F.col("last.ts")) / DAY_MS).alias("idle_days"),
        F.bit_count("days").cast("double").alias("active_days"), F.col("last.paid").cast("double").alias("paid"))


def churn_risk(events: DataFrame, learn_at: datetime = LEARN_AT, score_at: datetime = SCORE_AT,
               horizon: timedelta = HORIZON, penalty: float = 0.05) -> DataFrame:
    """``userId``, ``churned`` and the estimated ``risk`` (0 to 1) of each listener at
    risk at ``score_at``.

    The model is a logistic regression on standardised features with an L1 penalty,
    stated as a share of the one that would leave no feature. With this kind of penalty
    a page that exactly the churned had visited explains all there is to explain, and
    features that only go along with it get no weight. If none of the listeners learned
    from had cancelled every risk is 0, and if all had, 1."""
    if learn_at + horizon > score_at:
        raise ValueError("what is learned would reach past the date of scoring")
    learning = stored(listeners_at_risk(events, learn_at, horizon), "churn-learning")
    scored = listeners_at_risk(events, score_at, horizon)
    share = learning.agg(F.avg(F.col("churned").cast("double"))).first()[0] or 0.0
    if share in (0.0, 1.0):
        return scored.select("userId", "churned", F.lit(share).alias("risk"))
    pages = CountVectorizer(inputCol="pages", outputCol="visited", binary=True).fit(learning)
    features = VectorAssembler(inputCols=["visited", "idle_days", "active_days", "paid"], outputCol="features")
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, maxIter=1000,
                               regParam=penalty * (share * (1 - share)) ** 0.5).fit(
        features.transform(pages.transform(learning.withColumn("label", F.col("churned").cast("double")))))
    return model.transform(features.transform(pages.transform(scored))).select(
        "userId", "churned", vector_to_array("probability")[1].alias("risk"))


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each listener at risk on 1 May 2025, learned from April's cancellations."""
    return churn_risk(listen_events(spark, data_dir))


# Whom the job scores, and who of them churned.
SCORED_LISTENERS_SQL = """
SELECT userId, coalesce(bool_or(page = 'Cancellation Confirmation' AND ts >= 1746057600000), false) AS churned
FROM listen_events WHERE userId <> '' AND ts < 1748649600000
GROUP BY userId
HAVING min(ts) < 1746057600000
   AND NOT bool_or(page = 'Cancellation Confirmation' AND ts < 1746057600000)"""
