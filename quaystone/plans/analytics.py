"""Analytics over the log and sensor data: sketches for dashboards, device
sharing groups, song transition ranking, and models on the curated training
table."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.functions import epoch_millis_to_date
from quaystone.operators.dedup import distinct_plays, song_plays
from quaystone.operators.graph import bipartite_components, weighted_pagerank
from quaystone.operators.sequence import with_successor
from quaystone.plans import lakehouse
from quaystone.plans.reports import listener
from quaystone.sources.tables import device_customers, listen_events

# Size (log2 of the register count) of the HyperLogLog sketches. A sketch is
# exact while a group has few distinct values (list and set modes), so small
# groups cost little; 2^12 registers give about 1.6% standard error and 2^14
# about 0.8%.
SONG_SKETCH_LG_K = 12
DAY_SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


# ---------------------------------------------------------------- sketches

def listeners_per_song_estimate(events: DataFrame, lg_k: int = SONG_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners per (artist, song) with at least one play,
    from mergeable HyperLogLog sketches (partial sketches combine on the map
    side; a song's sketch never exceeds 2^lg_k registers)."""
    return song_plays(events).groupBy("artist", "song").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(listener(), lg_k)).alias("listeners_est"))


def daily_active_users_estimate(events: DataFrame, lg_k: int = DAY_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners per UTC date."""
    return events.groupBy(epoch_millis_to_date("ts").alias("activity_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(listener(), lg_k)).alias("active_users_est"))


def play_length_quantiles(events: DataFrame, quantiles=QUANTILES,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of played song length in one pass."""
    lengths = song_plays(events).where(F.col("length").isNotNull())
    est = lengths.agg(F.percentile_approx("length", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("length_est")))
                      .alias("z")).select(F.col("z.q").alias("q"),
                                          F.col("z.length_est").alias("length_est"))


def heavy_artists(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Artists with at least ``share`` of all plays, from a frequent-items
    sketch of bounded size. A sketch of m items errs by less than 3.5 / (0.75 m)
    of the plays; with m = 100 / ``share`` that is under 5% of ``share``, so the
    cut at 95% of it keeps every artist at or above ``share`` and drops those
    well below. The sketch holds a million items, which serves shares from
    0.01%."""
    if not 1e-4 <= share <= 1:
        raise ValueError("share must be between 0.0001 and 1")
    k, max_items = math.ceil(2 / share), math.ceil(100 / share)
    plays = song_plays(events).where(F.col("artist").isNotNull())
    sketch = plays.agg(F.expr(f"approx_top_k(artist, {k}, {max_items})").alias("top"),
                       F.count(F.lit(1)).alias("n"))
    items = sketch.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.lit(share * 0.95) * F.col("n"))
            .select(F.col("t.item").alias("artist"), F.col("t.count").cast("bigint").alias("plays_est")))


# ---------------------------------------------------------------- graphs

def sharing_groups(customers: DataFrame) -> DataFrame:
    """Groups of e-mails linked through shared serial numbers: per e-mail, the
    smallest e-mail of its group, the group's size and its distinct devices."""
    edges = customers.select("email", "serialNumber").where(
        F.col("email").isNotNull() & F.col("serialNumber").isNotNull()).distinct()
    comp = bipartite_components(edges, "email", "serialNumber")
    emails = customers.select("email").where(F.col("email").isNotNull()).distinct()
    labeled = (emails.join(comp, emails["email"] == comp["node"], "left")
               .select("email", F.coalesce("component", "email").alias("group_id")))
    sizes = labeled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    devices = (edges.join(labeled, "email").groupBy("group_id")
               .agg(F.countDistinct("serialNumber").alias("devices")))
    return (labeled.join(sizes, "group_id").join(devices, "group_id", "left")
            .select("email", "group_id", "group_size",
                    F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")))


def transition_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of songs over the session song-to-next-song graph."""
    plays = distinct_plays(events, "sessionId", "itemInSession", "ts", "artist", "song").where(
        F.col("sessionId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    node = F.struct("artist", "song")
    steps = with_successor(plays, "sessionId", "itemInSession", ["ts", "artist", "song"], node, "dst")
    edges = (steps.where(F.col("dst").isNotNull())
             .groupBy(F.col("value").alias("src"), "dst")
             .agg(F.count(F.lit(1)).cast("double").alias("weight"))).checkpoint()
    nodes = plays.select(node.alias("node")).distinct()
    ranks = weighted_pagerank(edges, nodes, damping)
    return ranks.select(F.col("node.artist").alias("artist"), F.col("node.song").alias("song"),
                        "rank")


# ---------------------------------------------------------------- models

def fit_distance_regression(phone: DataFrame, device: DataFrame) -> DataFrame:
    """Ordinary least squares of ``distancefromobject`` on (1, x, y, z) over all
    pairs of ``phone(timestamp, x, y, z)`` and ``device(sensorreadingtime,
    distancefromobject)`` readings at the same time.

    No pair is built: each side is summed per time, and a pair sum is the product
    of the two sides' sums. The 4x4 normal equations are solved with the
    pseudo-inverse (the minimum-norm solution when the fit is not unique); a
    second pass measures the residuals. Returns one row: intercept, bx, by, bz,
    n_rows, rmse."""
    cols = ["one", "x", "y", "z"]
    products = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    a = phone.dropna(subset=["timestamp", "x", "y", "z"]).select(
        "timestamp", F.lit(1.0).alias("one"), *[F.col(c).cast("double").alias(c) for c in "xyz"])
    d = (device.dropna(subset=["sensorreadingtime", "distancefromobject"])
         .select("sensorreadingtime", F.col("distancefromobject").cast("double").alias("d"))
         .groupBy("sensorreadingtime").agg(F.count("*").alias("n"), F.sum("d").alias("d"),
                                           F.sum(F.col("d") * F.col("d")).alias("dd")))
    same_time = F.col("timestamp") == F.col("sensorreadingtime")
    per_time = a.groupBy("timestamp").agg(
        *[F.sum(F.col(p) * F.col(q)).alias(f"{p}_{q}") for p, q in products])
    s = per_time.join(d, same_time).agg(
        *[F.sum(F.col(f"{p}_{q}") * F.col("n")).alias(f"{p}_{q}") for p, q in products],
        *[F.sum(F.col(f"one_{p}") * F.col("d")).alias(f"{p}_d") for p in cols]).first()
    beta = np.zeros(4)
    if s["one_one"] is not None:
        xtx = np.zeros((4, 4))
        for p, q in products:
            i, j = cols.index(p), cols.index(q)
            xtx[i, j] = xtx[j, i] = s[f"{p}_{q}"]
        xty = np.array([s[f"{p}_d"] for p in cols])
        # Sums carry rounding errors; directions within them count as collinear.
        rounding = min(max(s["one_one"], 1e3), 1e6) * np.finfo(float).eps
        beta = np.linalg.pinv(xtx, rcond=rounding, hermitian=True) @ xty
    intercept, bx, by, bz = (F.lit(float(b)) for b in beta)
    # A reading's squared residuals over the n distances of its time: their spread
    # around their mean, and n times the squared distance of that mean.
    fitted = intercept + bx * F.col("x") + by * F.col("y") + bz * F.col("z")
    average = F.col("d") / F.col("n")
    spread = F.greatest(F.col("dd") - F.col("d") * average, F.lit(0.0))
    residuals = spread + F.col("n") * F.pow(average - fitted, 2)
    return a.join(d, same_time).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.sqrt(F.try_divide(F.sum(residuals), F.sum("n"))).alias("rmse")).select(
        intercept.alias("intercept"), bx.alias("bx"), by.alias("by"), bz.alias("bz"), "n_rows", "rmse")


def fit_step_detector(training: DataFrame, near_cm: int = 200,
                      test_share: float = 0.2) -> DataFrame:
    """Train a step detector on pairs of readings of a phone and its owner's
    device: a logistic regression (Spark ML, distributed) that tells from the
    phone's acceleration whether the device saw the person close (a step onto
    the trainer: distance below ``near_cm``).

    People are held out whole, by a hash of ``user``, so nothing of a person
    scored was learned from. Returns one row: training and held-out row counts,
    held-out accuracy and area under ROC, and the fitted coefficients; what
    cannot be told for lack of rows is null."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    data = training.dropna(subset=["user", "x", "y", "z", "distancefromobject"]).select(
        "x", "y", "z",
        F.sqrt(F.col("x") ** 2 + F.col("y") ** 2 + F.col("z") ** 2).alias("magnitude"),
        (F.col("distancefromobject") < near_cm).cast("double").alias("label"),
        (F.pmod(F.xxhash64("user"), F.lit(1000)) < int(test_share * 1000)).alias("held_out")).checkpoint()
    features = VectorAssembler(inputCols=["x", "y", "z", "magnitude"], outputCol="features")
    train = features.transform(data.where(~F.col("held_out")))
    test = features.transform(data.where(F.col("held_out")))
    n_train, n_test = train.count(), test.count()
    accuracy = auc = intercept = None
    coef = [None] * 4
    if n_train:
        limit = 50
        while (model := LogisticRegression(maxIter=limit, regParam=0.0).fit(train)).summary.totalIterations >= limit:
            limit *= 2  # stopped early: fit again with room to converge
        intercept, coef = float(model.intercept), [float(c) for c in model.coefficients]
        scored = model.transform(test)
        accuracy, classes = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")),
                                       F.countDistinct("label")).first()
        if classes > 1:
            auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return training.sparkSession.createDataFrame(
        [(n_train, n_test, accuracy, auc, intercept, *coef)],
        "n_train long, n_test long, accuracy double, auc double, intercept double, "
        "coef_x double, coef_y double, coef_z double, coef_magnitude double")


# ---------------------------------------------------------------- jobs

def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song."""
    return listeners_per_song_estimate(listen_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return daily_active_users_estimate(listen_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of played length."""
    return play_length_quantiles(listen_events(spark, data_dir))


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists with at least 1% of all plays."""
    return heavy_artists(listen_events(spark, data_dir))


def device_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail groups linked by shared devices."""
    return sharing_groups(device_customers(spark, data_dir))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs ranked by how listening flows into them."""
    return transition_rank(listen_events(spark, data_dir))


def step_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of device distance from phone acceleration."""
    return fit_distance_regression(*lakehouse.trusted_sensor_readings(spark, data_dir))


def step_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step detector trained on owner-matched sensor pairs, with held-out scores."""
    return fit_step_detector(lakehouse.machine_learning_curated_owner_matched(spark, data_dir))
