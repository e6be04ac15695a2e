"""Merge new event files, batch by batch, into the stored listening tables.

A keyed table is a view over its newest version, and a version is a table of
buckets, each in a folder of its own. A merge writes only the buckets that the
batch touches; the new version takes the folders of all others from the version
before. Readers are switched to it by one statement, so they always find a whole
table. Earlier versions stay as tables until they are dropped.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.plans.history import KEYED_TABLES, keyed_frames, merge_latest
from quaystone.sinks import tables as tbl
from quaystone.sinks.stages import stored
from quaystone.sources.event_csv import read_event_csv

BATCH_LOG = schemas.struct("month string, table_name string, inserted bigint, replaced bigint, row_count bigint")


def bucket_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each bucket that holds rows of the table."""
    files = map(unquote, spark.table(table).inputFiles())
    return {int(re.search(r"/bucket=(\d+)/[^/]*$", f)[1]): f.rsplit("/", 1)[0] for f in files}


def merge_batch(spark: SparkSession, name: str, batch: DataFrame, database: str, root: str,
                buckets: int = 64) -> tuple[int, int, int]:
    """Merge ``batch``, one row per key, into the keyed table ``name`` of ``database``: a
    batch row replaces the stored row of its key, whichever is newer. Returns how
    many keys were inserted and replaced, and the table's rows afterwards.

    The first merge creates the table and settles its number of ``buckets``."""
    columns, bucket_by, keys = KEYED_TABLES[name]
    table, version = f"{database}.{name}", f"{name}_{uuid.uuid4().hex[:12]}"
    folders = {}
    if spark.catalog.tableExists(table):
        folders = bucket_folders(spark, table)
        buckets = int(spark.sql(f"SHOW TBLPROPERTIES {table} ('buckets')").first()["value"])
    number = F.pmod(F.hash(bucket_by), F.lit(buckets)).alias("bucket")
    batch = stored(batch.select(*columns.fieldNames(), number), f"{name}-batch")
    touched = [row["bucket"] for row in batch.select("bucket").distinct().collect()]
    known = [folders[b] for b in touched if b in folders]
    before = (spark.read.schema(columns).parquet(*known) if known else spark.createDataFrame([], columns)).select("*", number)
    replaced = batch.join(before, keys, "left_semi").count()
    folder = f"{root}/{version}"
    # Adaptive execution splits a bucket that one key has made large.
    (merge_latest(before, batch, keys).hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", *keys)
     .write.partitionBy("bucket").option("compression", "zstd").parquet(folder))
    folders |= {b: f"{folder}/bucket={b}" for b in touched}
    spark.sql(f"CREATE TABLE {database}.{version} ({schemas.ddl(columns)}, bucket int) USING parquet "
              f"PARTITIONED BY (bucket) LOCATION '{folder}'")
    if folders:
        parts = " ".join(f"PARTITION (bucket = {b}) LOCATION '{place}'" for b, place in folders.items())
        spark.sql(f"ALTER TABLE {database}.{version} ADD {parts}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('buckets' = '{buckets}') AS "
              f"SELECT {', '.join(columns.fieldNames())} FROM {database}.{version}")
    return batch.count() - replaced, replaced, spark.table(table).count()


def file_months(spark: SparkSession, csv_root: str) -> list[str]:
    """The months (``YYYY-MM``) in the names of the event files, in order."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(csv_root))
    months = files.select(F.regexp_extract("path", r"(\d{4}-\d{2})-\d{2}[^/]*$", 1).alias("month"))
    return sorted(row["month"] for row in months.where("month != ''").distinct().collect())


def merge_months(spark: SparkSession, csv_root: str, database: str, root: str, buckets: int = 64) -> DataFrame:
    """Merge the event files under ``csv_root`` month by month into the three keyed
    tables, and return the log of all batches: one row per month and table.

    The files are parsed once. A month whose files hold no usable record is logged
    with zeros."""
    tbl.create_table_if_absent(spark, f"{database}.batch_log", BATCH_LOG)
    month = F.regexp_extract("file_name", r"(\d{4}-\d{2})-\d{2}[^/]*$", 1)
    records = stored(read_event_csv(spark, csv_root).withColumn("month", month), "event-records")
    for name in file_months(spark, csv_root):
        rows = [(name, table, *merge_batch(spark, table, batch, database, root, buckets))
                for table, batch in keyed_frames(records.where(F.col("month") == name)).items()]
        tbl.load_append(spark, spark.createDataFrame(rows, BATCH_LOG), f"{database}.batch_log")
    return spark.table(f"{database}.batch_log")
