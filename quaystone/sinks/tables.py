"""Catalog tables: namespaces, creation, load modes and row counts.

Tables are Parquet data-source tables of the session catalog. A namespace can
be given a location so that its managed tables live in a shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.schemas import ddl


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the namespace if it does not exist; table names are then
    qualified as ``name.table``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType,
                           using: str = "parquet", options: Mapping[str, str] | None = None,
                           location: str | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS``: existing rows are kept."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}) USING {using}{opts}{where}")


def reset_tables(spark: SparkSession, tables: Mapping[str, T.StructType]) -> None:
    """Drop each table if it exists, then create it empty."""
    for name in tables:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for name, schema in tables.items():
        create_table_if_absent(spark, name, schema)


def conform_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """Match columns to a target schema by position: rename and cast each."""
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"{len(df.columns)} columns cannot fill a table of {len(target.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name)
                       for c, f in zip(df.columns, target.fields)])


def load_append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append a result to an existing table, columns by position."""
    target = spark.table(table).schema
    conform_to_target(df, target).write.insertInto(table, overwrite=False)


def load_truncate_insert(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table with a result."""
    target = spark.table(table).schema
    conform_to_target(df, target).write.insertInto(table, overwrite=True)


def load(spark: SparkSession, df: DataFrame, table: str, mode: str = "append") -> None:
    """Load with mode ``append`` or ``truncate`` (truncate, then insert)."""
    if mode == "append":
        load_append(spark, df, table)
    elif mode == "truncate":
        load_truncate_insert(spark, df, table)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def table_row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per table: ``table_name`` (the mapping's key) and ``row_count``
    of the stored table (the mapping's value)."""
    parts = [spark.table(stored).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, stored in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frame_row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
