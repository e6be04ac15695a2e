"""User SQL over DataFrames and row predicates."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` stands for the DataFrame passed as ``name``;
    no temporary views are left behind."""
    return spark.sql(query, **frames)


def record_test(predicate: Column | Callable[[dict], bool], columns: list[str]) -> Column:
    """``predicate`` as a Boolean column over a table with these ``columns``. A
    Column stays as it is, in Spark's generated code; a Python callable (record
    dict -> bool) runs as a vectorized pandas UDF over Arrow batches, for logic
    that has no Column form."""
    if isinstance(predicate, Column):
        return predicate

    @F.pandas_udf(T.BooleanType())
    def holds(rows: pd.DataFrame) -> pd.Series:
        records = rows.astype(object).where(rows.notna(), None).to_dict("records")
        return pd.Series([bool(predicate(r)) for r in records], dtype=bool)

    return holds(F.struct(*[F.col(f"`{c}`") for c in columns]))


def filter_by_predicate(df: DataFrame, predicate: Column | Callable[[dict], bool]) -> DataFrame:
    """Keep rows for which ``predicate`` (see ``record_test``) holds."""
    return df.where(record_test(predicate, df.columns))
