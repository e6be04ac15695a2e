"""Quoted CSV data sets: every field quoted, quotes doubled, blanks and line
breaks kept, a header in each part file, UTF-8."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.functions.text import cast_text_to_number

QUOTED_CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write every column as text, nulls as empty strings, every field quoted."""
    text = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c)
                       for c in df.columns])
    text.write.mode(mode).options(**QUOTED_CSV_OPTIONS).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a quoted CSV data set back as text columns, exactly as written.
    The writer never writes a null (every field is quoted text), so an empty
    field read back is the empty string. A record with another number of fields
    fails the read, also when only some columns are used."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.schema(schema).options(**QUOTED_CSV_OPTIONS)
          .option("multiLine", "true").option("mode", "FAILFAST")
          .option("columnPruning", "false").csv(path))
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])


def read_quoted_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``read_quoted_csv`` with columns bound by position to ``schema`` and typed:
    empty number fields are null, and text that is not a number of a numeric
    column's type fails the read."""
    text = read_quoted_csv(spark, path, schema.fieldNames())
    return text.select(*[
        F.col(f.name) if isinstance(f.dataType, T.StringType)
        else cast_text_to_number(f.name, f.dataType.simpleString()).alias(f.name) for f in schema])
