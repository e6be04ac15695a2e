"""JSON-lines zone folders and their catalog tables.

A zone table is a folder of compressed JSON lines with a declared schema. It is
registered as an external ``USING json`` table whose columns carry comments and
whose table properties record the producing job and run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.schemas import COLUMN_COMMENTS


def write_json_zone(df: DataFrame, path: str, compression: str = "snappy",
                    mode: str = "overwrite") -> None:
    """Write unpartitioned JSON lines. Null fields are written as JSON null
    so every declared column survives a read with the schema."""
    (df.write.mode(mode).option("compression", compression)
     .option("ignoreNullFields", "false").json(path))


def read_json_zone(spark: SparkSession, path: str, schema: T.StructType,
                   strict: bool = True) -> DataFrame:
    """Read a zone folder with its declared schema; ``strict`` fails the read
    on a malformed line instead of returning a null row."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.json(path)


def _comment(name: str) -> str:
    text = COLUMN_COMMENTS.get(name)
    if text is None:
        lowered = {k.lower(): v for k, v in COLUMN_COMMENTS.items()}
        text = lowered.get(name.lower(), name)
    return text.replace("'", "\\'")


def register_zone_table(spark: SparkSession, table: str, path: str, schema: T.StructType,
                        properties: Mapping[str, str] | None = None,
                        strict: bool = True) -> None:
    """Create or update the catalog entry of a JSON zone folder: declared
    columns with comments, FAILFAST reads when ``strict``, and table
    properties (for example the producing job and run)."""
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()} COMMENT '{_comment(f.name)}'"
        for f in schema.fields)
    options = "OPTIONS ('mode' 'FAILFAST') " if strict else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING json {options}LOCATION '{path}'")
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({props})")


def lineage_properties(job: str, run_id: str) -> dict[str, str]:
    """Table properties naming the job and run that produced a table."""
    return {"CreatedByJob": job, "CreatedByJobRun": run_id, "classification": "json"}


def described_columns(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """``table_name, column_name, data_type`` of registered tables, from the
    catalog. ``tables`` maps the reported name to the stored name."""
    parts = []
    for label, stored in tables.items():
        d = spark.sql(f"DESCRIBE TABLE {stored}")
        parts.append(d.where(~d["col_name"].startswith("#") & (d["col_name"] != ""))
                     .selectExpr(f"'{label}' AS table_name", "col_name AS column_name",
                                 "data_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_to_zone_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows to a registered JSON zone table. Columns of ``df`` that the
    table lacks are first added to the catalog entry (``ALTER TABLE ADD
    COLUMNS``), so readers of the table see them; columns the batch lacks are
    written as null."""
    current = {f.name.lower(): f for f in spark.table(table).schema.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in current]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    target = spark.table(table).schema
    by_name = {c.lower(): c for c in df.columns}
    aligned = df.select(*[
        (df[by_name[f.name.lower()]] if f.name.lower() in by_name else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in target.fields])
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    write_json_zone(aligned, location, mode="append")
    spark.sql(f"REFRESH TABLE {table}")
