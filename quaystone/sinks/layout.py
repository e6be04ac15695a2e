"""Physical layout of stored tables: buckets, sort order and compression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_layout(df: DataFrame, table: str, location: str, buckets: int | None = None,
                 bucket_by: str | None = None, sort_by: list[str] | None = None,
                 compression: str = "zstd") -> None:
    """Write ``df`` as a Parquet table at ``location``, sorted within files so
    that range filters can skip parts of them.

    With ``bucket_by``, rows of a key share a bucket: joins on it need no shuffle
    and key filters read one bucket. Rows are rebalanced on that column, so
    adaptive execution splits a partition that one key has made large, and the
    bucket gets several files. Without it, every file holds a range of
    ``sort_by`` of its own; rows with equal values may take several files."""
    if bucket_by:
        df = df.hint("rebalance", buckets, F.col(bucket_by))
    elif sort_by:
        df = (df.repartitionByRange(*sort_by, F.xxhash64(*df.columns))
              .sortWithinPartitions(*sort_by))
    writer = df.write.mode("overwrite").format("parquet").option("compression", compression)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    writer.option("path", location).saveAsTable(table)
