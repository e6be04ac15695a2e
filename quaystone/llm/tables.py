"""Reading the text tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystone.session import work_dir
from quaystone.sources.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once under the shared checkpoint folder and read back,
    so that later steps neither repeat its work nor depend on the executors
    that did it."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
