"""Short overlapping time windows of paired phone and device readings.

A step detector that works while readings arrive looks at the last seconds only, so
it learns from windows of the same length. Readings of one moment are combined
before they go to the windows they lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.plans import lakehouse
from quaystone.sources.tables import accelerometer_readings, device_customers, step_trainer_readings

WINDOW_MS = 2000
STEP_MS = 1000


def owner_pairs(customers: DataFrame, phone: DataFrame, device: DataFrame) -> DataFrame:
    """The distinct training pairs of consenting people whose device is their own.
    Each e-mail and serial number is joined once, however many records link them."""
    owners = lakehouse.trusted_customers(customers).select(
        "email", F.col("serialNumber").alias("serialnumber")).distinct()
    phone = phone.select("user", "timestamp", *[F.col(c).cast("double") for c in "xyz"])
    device = device.select(F.col("sensorReadingTime").alias("sensorreadingtime"),
                           F.col("serialNumber").alias("serialnumber"),
                           F.col("distanceFromObject").alias("distancefromobject"))
    return lakehouse.machine_learning_owner_matched(phone, device, owners).distinct()


def window_features(pairs: DataFrame, window_ms: int = WINDOW_MS, step_ms: int = STEP_MS) -> DataFrame:
    """Features of every window with a pair, per ``user`` and ``serialnumber``. Windows last
    ``window_ms`` and start at each multiple of ``step_ms``, which must divide it.

    ``force`` is the length of the acceleration vector, null if a part of it is. Nulls are
    left out of means and extremes, which are null if nothing remains."""
    if window_ms % step_ms:
        raise ValueError("the step between windows must divide their length")
    values = {"force": F.sqrt(sum(F.col(c) * F.col(c) for c in "xyz")), "distance": F.col("distancefromobject")}
    person = ["user", "serialnumber"]
    moments = pairs.groupBy(*person, "sensorreadingtime").agg(
        F.count("*").alias("pairs"),
        *[f(v).alias(f"{part}_{name}") for name, v in values.items()
          for part, f in [("sum", F.sum), ("n", F.count), ("min", F.min), ("max", F.max)]])
    last = F.col("sensorreadingtime") - F.pmod("sensorreadingtime", F.lit(step_ms))
    starts = F.sequence(last - (window_ms - step_ms), last, F.lit(step_ms).cast("long"))
    features = [column for name in values for column in (
        (F.sum(f"sum_{name}") / F.nullif(F.sum(f"n_{name}"), F.lit(0))).alias(f"mean_{name}"),
        F.min(f"min_{name}").alias(f"min_{name}"), F.max(f"max_{name}").alias(f"max_{name}"))]
    return moments.withColumn("window_start", F.explode(starts)).groupBy(*person, "window_start").agg(
        F.sum("pairs").alias("pairs"), F.count("*").alias("moments"), *features)


def step_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-second windows, one starting every second, over all pairs of consenting people."""
    return window_features(owner_pairs(device_customers(spark, data_dir), accelerometer_readings(spark, data_dir),
                                       step_trainer_readings(spark, data_dir)))


STEP_WINDOWS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT *, sqrt(x * x + y * y + z * z) AS force
  FROM ({lakehouse.MACHINE_LEARNING_OWNER_MATCHED_SQL}))
SELECT "user", serialnumber, (sensorreadingtime // 1000 - back) * 1000 AS window_start, count(*) AS pairs,
       count(DISTINCT sensorreadingtime) AS moments, avg(force), min(force), max(force),
       avg(distancefromobject), min(distancefromobject), max(distancefromobject)
FROM pairs CROSS JOIN (VALUES (0), (1)) AS windows(back)
GROUP BY ALL"""
