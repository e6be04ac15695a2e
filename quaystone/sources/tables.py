"""Readers for the Parquet input tables of a data folder.

Each input table is ``<folder>/<name>.parquet``. Reads are lazy: column pruning
and filter pushdown reach the Parquet scan from the plans that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "listen_events",
    "song_catalog",
    "event_csv_lines",
    "device_customers",
    "accelerometer_readings",
    "step_trainer_readings",
    "landing_json_lines",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log: one row per logged app event, with its daily file."""
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song metadata objects, one row per song file."""
    return read_table(spark, data_dir, "song_catalog")


def device_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer record versions of the balance-training device."""
    return read_table(spark, data_dir, "device_customers")


def accelerometer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone accelerometer readings."""
    return read_table(spark, data_dir, "accelerometer_readings")


def step_trainer_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device distance-sensor readings."""
    return read_table(spark, data_dir, "step_trainer_readings")
