"""Lakehouse: consent-filtered promotion of device data from landing to trusted
and curated zones, ending in the machine-learning training table.

Dependency order: customer_trusted -> accelerometer_trusted;
customer_trusted -> customer_curated -> step_trainer_trusted;
accelerometer_trusted + step_trainer_trusted -> machine_learning_curated.

Joins are plain equi-joins left to Spark: adaptive execution turns one into a
broadcast only when the measured side is small, and splits skewed keys (a demo
kiosk device or account can hold a large share of all readings).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.operators.joins import broadcast_if_small
from quaystone.operators.latest import latest_per_key
from quaystone.session import work_dir
from quaystone.sinks import tables as tbl
from quaystone.sinks import zones
from quaystone.sources.tables import (
    accelerometer_readings,
    device_customers,
    step_trainer_readings,
)

CUSTOMER_COLUMNS = schemas.CUSTOMER.fieldNames()


# ---------------------------------------------------------------- transforms

def has_research_consent(col: str = "shareWithResearchAsOfDate"):
    """Consent given: the date is neither null nor 0."""
    return F.col(col).isNotNull() & (F.col(col) != 0)


def trusted_customers(customers: DataFrame) -> DataFrame:
    """Customer records that carry research consent; every version and repeat
    is kept."""
    return customers.where(has_research_consent()).select(*CUSTOMER_COLUMNS)


def trusted_accelerometer(readings: DataFrame, customers_trusted: DataFrame) -> DataFrame:
    """Readings whose user equals a trusted customer's e-mail; a reading
    repeats once per matching trusted record."""
    cust = broadcast_if_small(customers_trusted.select(F.col("email")))
    return (readings.join(cust, readings["user"] == cust["email"], "inner")
            .select("user", "timestamp", F.col("x").cast("double"),
                    F.col("y").cast("double"), F.col("z").cast("double")))


def curated_customers(customers_trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct trusted records with at least one landing reading, lower-case
    column names. The readings are reduced to distinct users (combined on the
    map side) before the semi-join, so only users are shuffled."""
    users = readings.select(F.col("user").alias("email")).distinct()
    kept = customers_trusted.join(users, "email", "left_semi").distinct()
    return kept.select(*[F.col(c).alias(c.lower()) for c in CUSTOMER_COLUMNS])


def trusted_step_trainer(readings: DataFrame, customers_curated: DataFrame) -> DataFrame:
    """Device readings whose serial number belongs to a curated customer; a
    reading repeats once per curated record with that serial."""
    cust = broadcast_if_small(customers_curated.select(F.col("serialnumber").alias("_serial")))
    return (readings.join(cust, readings["serialNumber"] == cust["_serial"], "inner")
            .select(F.col("sensorReadingTime").alias("sensorreadingtime"),
                    F.col("serialNumber").alias("serialnumber"),
                    F.col("distanceFromObject").alias("distancefromobject")))


def machine_learning_table(acc_trusted: DataFrame, step_trusted: DataFrame) -> DataFrame:
    """Pairs of phone and device readings taken at the same millisecond, with
    nothing else matched; repeats on either side multiply."""
    a, s = acc_trusted, step_trusted
    return (a.join(s, a["timestamp"] == s["sensorreadingtime"], "inner")
            .select("user", "x", "y", "z", "sensorreadingtime", "serialnumber",
                    "distancefromobject"))


def machine_learning_owner_matched(acc_trusted: DataFrame, step_trusted: DataFrame,
                                   customers_curated: DataFrame) -> DataFrame:
    """Training pairs whose device belongs to the phone's owner, once per
    curated record linking that e-mail and serial. Readings are first tied to
    their owner's serials, then joined to device readings on (time, serial),
    which never builds the cross-person pairs of ``machine_learning_table``."""
    owners = customers_curated.select(F.col("email").alias("_email"),
                                      F.col("serialnumber").alias("_serial"))
    phone = acc_trusted.join(owners, acc_trusted["user"] == owners["_email"], "inner")
    s = step_trusted
    paired = phone.join(
        s, (phone["timestamp"] == s["sensorreadingtime"]) & (phone["_serial"] == s["serialnumber"]),
        "inner")
    return paired.select("user", "x", "y", "z", "sensorreadingtime", "serialnumber",
                         "distancefromobject")


def latest_customer_versions(customers: DataFrame) -> DataFrame:
    """One record per e-mail: the version with the greatest lastUpdateDate."""
    values = [c for c in CUSTOMER_COLUMNS if c != "email"]
    out = latest_per_key(customers, ["email"], [F.col("lastUpdateDate")], values)
    return out.select(*CUSTOMER_COLUMNS)


def _rows_per_time(readings: DataFrame, time: str, person: str, consenting: DataFrame) -> DataFrame:
    """``time``, and its ``n`` readings, ``n_good`` of them of a consenting person."""
    known = consenting.toDF("_known").distinct()
    return (readings.join(known, F.col(person) == F.col("_known"), "left")
            .groupBy(F.col(time).alias("time"))
            .agg(F.count("*").alias("n"), F.count("_known").alias("n_good")))


def consent_violations(customers: DataFrame, acc_trusted: DataFrame, step_trusted: DataFrame) -> DataFrame:
    """Per sensor table: its rows, and those whose person has no consenting record
    (phones by ``user`` = e-mail, devices by serial number). The rows of
    ``machine_learning_table`` are counted from the readings at each time, without
    building the pairs."""
    trusted = trusted_customers(customers)
    phone = _rows_per_time(acc_trusted, "timestamp", "user", trusted.select("email"))
    device = _rows_per_time(step_trusted, "sensorreadingtime", "serialnumber", trusted.select("serialNumber"))
    pairs = phone.join(device.toDF("_time", "_n", "_good"), F.col("time") == F.col("_time")).select(
        (F.col("n") * F.col("_n")).alias("n"), (F.col("n_good") * F.col("_good")).alias("n_good"))

    def counted(name: str, counts: DataFrame) -> DataFrame:
        return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.sum(F.col("n") - F.col("n_good")), F.lit(0)).alias("violating_rows")
                          ).select(F.lit(name).alias("table_name"), "rows", "violating_rows")

    return (counted("accelerometer_trusted", phone).unionByName(counted("step_trainer_trusted", device))
            .unionByName(counted("machine_learning_curated", pairs)))


# ---------------------------------------------------------------- pipeline

ZONE_ORDER = ("customer_trusted", "accelerometer_trusted", "customer_curated",
              "step_trainer_trusted", "machine_learning_curated")

ZONE_SCHEMAS = {
    "customer_trusted": schemas.CUSTOMER,
    "accelerometer_trusted": schemas.ACCELEROMETER,
    "customer_curated": schemas.CUSTOMER_CURATED,
    "step_trainer_trusted": schemas.STEP_TRAINER_TRUSTED,
    "machine_learning_curated": schemas.MACHINE_LEARNING,
}


def store_zone(spark: SparkSession, zone: str, rows: DataFrame, root: str, database: str,
               job: str, run_id: str) -> DataFrame:
    """Overwrite the zone's folder under ``root`` with compressed JSON lines,
    register it with the job's lineage properties, and return the stored table."""
    path, name = f"{root}/{zone}", f"{database}.{zone}"
    zones.write_json_zone(rows.select(*ZONE_SCHEMAS[zone].fieldNames()), path)
    zones.register_zone_table(spark, name, path, ZONE_SCHEMAS[zone],
                              zones.lineage_properties(job, run_id))
    return spark.table(name)


def build_zones(spark: SparkSession, customers: DataFrame, accelerometer: DataFrame,
                step_trainer: DataFrame, root: str, database: str,
                job: str = "lakehouse_zones_build", run_id: str | None = None) -> DataFrame:
    """Promote the three landing sets through the five zone tables, in
    dependency order. Each zone folder is overwritten as snappy JSON lines and
    registered with lineage properties; each later step reads the stored
    zone, so the tables form a consistent snapshot. Returns one row per zone
    table with its row count."""
    run_id = run_id or uuid.uuid4().hex
    names = {z: f"{database}.{z}" for z in ZONE_ORDER}

    def store(zone: str, df: DataFrame) -> DataFrame:
        return store_zone(spark, zone, df, root, database, job, run_id)

    cust_t = store("customer_trusted", trusted_customers(customers))
    acc_t = store("accelerometer_trusted", trusted_accelerometer(accelerometer, cust_t))
    cust_c = store("customer_curated", curated_customers(cust_t, accelerometer))
    step_t = store("step_trainer_trusted", trusted_step_trainer(step_trainer, cust_c))
    store("machine_learning_curated", machine_learning_table(acc_t, step_t))
    return tbl.table_row_counts(spark, names)


def withdrawn_people(customers: DataFrame) -> DataFrame:
    """``email`` of people who once gave research consent and have a latest
    record without it."""
    gone = F.coalesce(~has_research_consent(), F.lit(True))
    return (customers.groupBy("email")
            .agg(F.max(F.struct("lastUpdateDate", gone.alias("gone"))).alias("latest"), F.min(gone).alias("never"))
            .where(F.col("latest.gone") & ~F.col("never")).select("email"))


def purge_withdrawn(spark: SparkSession, customers: DataFrame, accelerometer: DataFrame,
                    step_trainer: DataFrame, root: str, database: str, job: str = "consent_withdrawal_purge"
                    ) -> DataFrame:
    """Replace the stored zone tables by what they hold without the people who
    have withdrawn their consent, and report each table's ``rows_before``,
    ``rows_after`` and ``rows_removed``. Landing data stays as it is."""
    names = {z: f"{database}.{z}" for z in ZONE_ORDER}
    before = {r["table_name"]: r["row_count"] for r in tbl.table_row_counts(spark, names).collect()}
    remaining = customers.join(withdrawn_people(customers), "email", "left_anti")
    after = build_zones(spark, remaining, accelerometer, step_trainer, root, database, job)
    known = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("table_name")]
    return after.select("table_name", known.cast("bigint").alias("rows_before"),
                        F.col("row_count").alias("rows_after"),
                        (known - F.col("row_count")).cast("bigint").alias("rows_removed"))


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, data_dir: str):
    return (device_customers(spark, data_dir), accelerometer_readings(spark, data_dir),
            step_trainer_readings(spark, data_dir))


def _published(spark: SparkSession, zone: str, rows: DataFrame) -> DataFrame:
    """The zone, written and registered in a new namespace of the work folder."""
    root = work_dir(spark, zone.replace("_", "-"))
    run = root.rsplit("-", 1)[-1]
    database = tbl.create_namespace(spark, f"zone_{run}", root + "/db")
    return store_zone(spark, zone, rows, root, database, zone, run)


def consent_withdrawal_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zones, then remove what is there only through people who have
    since withdrawn their research consent; rows per table before and after."""
    root = work_dir(spark, "purge")
    database = tbl.create_namespace(spark, "purge_" + root.rsplit("-", 1)[-1], root + "/db")
    inputs = _inputs(spark, data_dir)
    build_zones(spark, *inputs, root, database)
    return purge_withdrawn(spark, *inputs, root, database)


def customer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted zone of customers with research consent and return it."""
    return _published(spark, "customer_trusted", trusted_customers(device_customers(spark, data_dir)))


def accelerometer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the accelerometer readings of consenting customers;
    returns the stored table."""
    cust, acc, _ = _inputs(spark, data_dir)
    return _published(spark, "accelerometer_trusted", trusted_accelerometer(acc, trusted_customers(cust)))


def customer_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the consenting customers that have a reading; returns
    the stored table."""
    cust, acc, _ = _inputs(spark, data_dir)
    return _published(spark, "customer_curated", curated_customers(trusted_customers(cust), acc))


def step_trainer_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the device readings of curated customers' serial
    numbers; returns the stored table."""
    cust, acc, step = _inputs(spark, data_dir)
    return _published(spark, "step_trainer_trusted",
                      trusted_step_trainer(step, curated_customers(trusted_customers(cust), acc)))


def machine_learning_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the phone and device readings paired on equal time;
    returns the stored table."""
    cust, acc, step = _inputs(spark, data_dir)
    cust_t = trusted_customers(cust)
    return _published(spark, "machine_learning_curated", machine_learning_table(
        trusted_accelerometer(acc, cust_t),
        trusted_step_trainer(step, curated_customers(cust_t, acc))))


def machine_learning_curated_owner_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs restricted to a device of the phone's owner."""
    cust, acc, step = _inputs(spark, data_dir)
    cust_t = trusted_customers(cust)
    cust_c = curated_customers(cust_t, acc)
    return machine_learning_owner_matched(
        trusted_accelerometer(acc, cust_t), trusted_step_trainer(step, cust_c), cust_c)


def customer_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record version per e-mail."""
    return latest_customer_versions(device_customers(spark, data_dir))


def trusted_sensor_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two sides of the curated training table: trusted phone readings and
    trusted device readings."""
    cust, acc, step = _inputs(spark, data_dir)
    cust_t = trusted_customers(cust)
    return trusted_accelerometer(acc, cust_t), trusted_step_trainer(step, curated_customers(cust_t, acc))


def consent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three sensor zone tables for readings of non-consenting people."""
    return consent_violations(device_customers(spark, data_dir), *trusted_sensor_readings(spark, data_dir))


def lakehouse_zones_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five zone tables under the shared work folder."""
    root = work_dir(spark, "lakehouse")
    db = tbl.create_namespace(spark, "lakehouse_" + root.rsplit("-", 1)[-1], root + "/db")
    cust, acc, step = _inputs(spark, data_dir)
    return build_zones(spark, cust, acc, step, root, db)


def json_zone_write_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trusted customers as snappy JSON lines, overwriting the
    folder, and read them back with the declared schema."""
    path = work_dir(spark, "customer-trusted-json")
    df = customer_trusted(spark, data_dir)
    zones.write_json_zone(df, path)
    zones.write_json_zone(df, path)
    return zones.read_json_zone(spark, path, schemas.CUSTOMER)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the input tables that state what the jobs return.

CUSTOMER_TRUSTED_SQL = """
SELECT * FROM device_customers
WHERE shareWithResearchAsOfDate IS NOT NULL AND shareWithResearchAsOfDate <> 0"""

ACCELEROMETER_TRUSTED_SQL = f"""
SELECT a.user, a.timestamp, a.x, a.y, a.z
FROM accelerometer_readings a JOIN ({CUSTOMER_TRUSTED_SQL}) c ON a.user = c.email"""

CUSTOMER_CURATED_SQL = f"""
SELECT DISTINCT customerName AS customername, email, phone, birthDay AS birthday,
       serialNumber AS serialnumber, registrationDate AS registrationdate,
       lastUpdateDate AS lastupdatedate, shareWithResearchAsOfDate AS sharewithresearchasofdate,
       shareWithPublicAsOfDate AS sharewithpublicasofdate,
       shareWithFriendsAsOfDate AS sharewithfriendsasofdate
FROM ({CUSTOMER_TRUSTED_SQL}) c
WHERE EXISTS (SELECT 1 FROM accelerometer_readings a WHERE a.user = c.email)"""

STEP_TRAINER_TRUSTED_SQL = f"""
SELECT s.sensorReadingTime AS sensorreadingtime, s.serialNumber AS serialnumber,
       s.distanceFromObject AS distancefromobject
FROM step_trainer_readings s JOIN ({CUSTOMER_CURATED_SQL}) c ON s.serialNumber = c.serialnumber"""

MACHINE_LEARNING_CURATED_SQL = f"""
SELECT a.user, a.x, a.y, a.z, s.sensorreadingtime, s.serialnumber, s.distancefromobject
FROM ({ACCELEROMETER_TRUSTED_SQL}) a JOIN ({STEP_TRAINER_TRUSTED_SQL}) s
  ON a.timestamp = s.sensorreadingtime"""

MACHINE_LEARNING_OWNER_MATCHED_SQL = f"""
SELECT m.* FROM ({MACHINE_LEARNING_CURATED_SQL}) m
JOIN ({CUSTOMER_CURATED_SQL}) c ON c.email = m.user AND c.serialnumber = m.serialnumber"""

CUSTOMER_LATEST_VERSION_SQL = """
SELECT customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
       shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastUpdateDate DESC NULLS LAST,
        customerName DESC NULLS LAST, phone DESC NULLS LAST, birthDay DESC NULLS LAST,
        serialNumber DESC NULLS LAST, registrationDate DESC NULLS LAST,
        shareWithResearchAsOfDate DESC NULLS LAST, shareWithPublicAsOfDate DESC NULLS LAST,
        shareWithFriendsAsOfDate DESC NULLS LAST) AS rn
      FROM device_customers)
WHERE rn = 1"""

LAKEHOUSE_ZONE_COUNTS_SQL = f"""
SELECT 'customer_trusted' AS table_name, count(*) AS row_count FROM ({CUSTOMER_TRUSTED_SQL})
UNION ALL SELECT 'accelerometer_trusted', count(*) FROM ({ACCELEROMETER_TRUSTED_SQL})
UNION ALL SELECT 'customer_curated', count(*) FROM ({CUSTOMER_CURATED_SQL})
UNION ALL SELECT 'step_trainer_trusted', count(*) FROM ({STEP_TRAINER_TRUSTED_SQL})
UNION ALL SELECT 'machine_learning_curated', count(*) FROM ({MACHINE_LEARNING_CURATED_SQL})"""

CONSENT_AUDIT_SQL = f"""
WITH ok_email AS (SELECT DISTINCT email FROM ({CUSTOMER_TRUSTED_SQL})),
     ok_serial AS (SELECT DISTINCT serialNumber FROM ({CUSTOMER_TRUSTED_SQL}))
SELECT 'accelerometer_trusted' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE user NOT IN (SELECT email FROM ok_email)) AS violating_rows
FROM ({ACCELEROMETER_TRUSTED_SQL})
UNION ALL
SELECT 'step_trainer_trusted', count(*),
       count(*) FILTER (WHERE serialnumber NOT IN (SELECT serialNumber FROM ok_serial))
FROM ({STEP_TRAINER_TRUSTED_SQL})
UNION ALL
SELECT 'machine_learning_curated', count(*),
       count(*) FILTER (WHERE user NOT IN (SELECT email FROM ok_email)
                        OR serialnumber NOT IN (SELECT serialNumber FROM ok_serial))
FROM ({MACHINE_LEARNING_CURATED_SQL})"""

CONSENT_WITHDRAWAL_PURGE_SQL = f"""
WITH latest AS (SELECT email, max(lastUpdateDate) AS at FROM device_customers GROUP BY email),
remaining_customers AS MATERIALIZED (
  SELECT * FROM device_customers c WHERE c.email IS NULL OR c.email NOT IN (
    SELECT d.email FROM device_customers d JOIN latest l ON d.email = l.email
    GROUP BY d.email HAVING bool_or(coalesce(d.shareWithResearchAsOfDate, 0) <> 0)
       AND bool_or(d.lastUpdateDate = l.at AND coalesce(d.shareWithResearchAsOfDate, 0) = 0)))
SELECT b.table_name, b.row_count AS rows_before, a.row_count AS rows_after,
       b.row_count - a.row_count AS rows_removed
FROM ({LAKEHOUSE_ZONE_COUNTS_SQL}) b
JOIN ({LAKEHOUSE_ZONE_COUNTS_SQL.replace("device_customers", "remaining_customers")}) a
  ON a.table_name = b.table_name"""
