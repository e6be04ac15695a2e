"""The step-detection training data as researchers get it.

Only people whose current customer records carry research consent take part, with
their readings since that consent. People and devices go by keyed pseudonyms from
the first join on, so neither the pairing statement nor the released table sees an
e-mail, a name, a phone or a serial number. The key is made anew for each release
and forgotten with it: releases cannot be linked, nor pseudonyms worked out from
lists of e-mails.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.operators.joins import broadcast_if_small
from quaystone.plans.lakehouse import has_research_consent
from quaystone.session import work_dir
from quaystone.sources.tables import accelerometer_readings, device_customers, step_trainer_readings
from quaystone.sql import record_test, sql_over_frames

RELEASED_COLUMNS = ("participant", "sensorReadingTime", "x", "y", "z", "distanceFromObject")

# Phone and device readings of a person at the same millisecond.
SAME_TIME_PAIRS = """
SELECT p.participant, d.sensorReadingTime, p.x, p.y, p.z, d.distanceFromObject
FROM {phone} p JOIN {device} d ON p.device = d.device AND p.timestamp = d.sensorReadingTime"""


def pseudonym(secret: bytes, kind: str, identity: str) -> Column:
    """HMAC-SHA256 of the column ``identity``. It runs in Python so that the secret does
    not stand in query plans and event logs; it is only used on customer records."""
    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else hmac.digest(
            secret, f"{kind}:{v}".encode(), "sha256").hex())

    return keyed(F.col(identity))


def participants(customers: DataFrame, takes_part: Column | Callable[[dict], bool], secret: bytes) -> DataFrame:
    """People of whom every current record (those with the e-mail's latest
    ``lastUpdateDate``) passes the test ``takes_part``: one row per person and device,
    with both pseudonyms and ``since``, the latest consent date of these records."""
    latest = customers.groupBy(F.col("email").alias("_email")).agg(F.max("lastUpdateDate").alias("_latest"))
    current = customers.join(latest, (F.col("email") == F.col("_email")) & (F.col("lastUpdateDate") == F.col("_latest")))
    devices = current.select(
        "email", "serialNumber", F.col("shareWithResearchAsOfDate").alias("since"),
        F.coalesce(record_test(takes_part, customers.columns), F.lit(False)).alias("passes")
    ).groupBy("email", "serialNumber").agg(F.min("passes").alias("passes"), F.max("since").alias("since"))
    people = devices.groupBy("email").agg(F.min("passes").alias("passes"), F.max("since").alias("since")).where("passes")
    return devices.select("email", "serialNumber").join(people, "email").select(
        "email", "serialNumber", "since", pseudonym(secret, "person", "email").alias("participant"),
        pseudonym(secret, "device", "serialNumber").alias("device"))


def release_training_data(customers: DataFrame, accelerometer: DataFrame, step_trainer: DataFrame, path: str,
                          takes_part: Column | Callable[[dict], bool] | None = None,
                          pairing: str = SAME_TIME_PAIRS) -> DataFrame:
    """Write the training pairs of consenting people to ``path`` as Parquet and return
    the stored table.

    ``takes_part`` tests a customer record (default: it carries research consent).
    ``pairing`` is a SQL statement that returns ``RELEASED_COLUMNS`` from the tables
    ``{phone}`` (participant, device, timestamp, x, y, z) and ``{device}`` (device,
    sensorReadingTime, distanceFromObject), in which repeated readings count once."""
    people = broadcast_if_small(participants(
        customers, has_research_consent() if takes_part is None else takes_part, secrets.token_bytes(32)))
    phone = (accelerometer.join(people, (F.col("user") == F.col("email")) & (F.col("timestamp") >= F.col("since")))
             .select("participant", "device", "timestamp", "x", "y", "z").distinct())
    owned = people.select(F.col("serialNumber").alias("_serial"), "device").distinct()
    device = (step_trainer.join(broadcast_if_small(owned), F.col("serialNumber") == F.col("_serial"))
              .select("device", "sensorReadingTime", "distanceFromObject").distinct())
    pairs = sql_over_frames(customers.sparkSession, pairing, phone=phone, device=device)
    pairs.select(*RELEASED_COLUMNS).write.parquet(path)
    return customers.sparkSession.read.parquet(path)


def research_training_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the training pairs into a new folder of the work folder."""
    return release_training_data(
        device_customers(spark, data_dir), accelerometer_readings(spark, data_dir),
        step_trainer_readings(spark, data_dir), work_dir(spark, "research-release"))


# The released rows in DuckDB, with the e-mail in place of the pseudonym.
RELEASED_ROWS_SQL = """
WITH current AS (
    SELECT * FROM device_customers c
    WHERE lastUpdateDate = (SELECT max(lastUpdateDate) FROM device_customers WHERE email = c.email)),
people AS (
    SELECT email, max(shareWithResearchAsOfDate) AS since FROM current GROUP BY email
    HAVING bool_and(coalesce(shareWithResearchAsOfDate, 0) <> 0)),
devices AS (SELECT DISTINCT email, serialNumber, since FROM current JOIN people USING (email))
SELECT email, sensorReadingTime, x, y, z, distanceFromObject
FROM (SELECT DISTINCT * FROM accelerometer_readings) a JOIN devices ON a.user = email AND a.timestamp >= since
JOIN (SELECT DISTINCT * FROM step_trainer_readings) s USING (serialNumber)
WHERE a.timestamp = sensorReadingTime"""
