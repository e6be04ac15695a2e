"""Daily event CSV folders.

Files sit in collector sub-folders (``event_data/<collector>/YYYY-MM-DD-events.csv``),
UTF-8, one header line per file, RFC 4180 quoting (quotes doubled, a quoted
field may hold a line break, so a record can span two physical lines).

Two views of a folder:

* ``read_event_csv`` -- typed records through Spark's CSV reader (recursive,
  header skipped per file, multi-line records, fail-fast on bad numbers).
* ``read_text_lines`` / ``lines_of_records`` -- the physical lines with their
  line numbers, and the record each belongs to, for validation and per-file
  record counts where line positions matter. Large files are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quaystone import schemas
from quaystone.functions.text import cast_text_to_number, is_number
from quaystone.sources.paths import relative_file_path

# CSV dialect of the event files: comma separated, '"' quotes, quotes doubled.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def read_event_csv(spark: SparkSession, root: str, fail_fast: bool = True) -> DataFrame:
    """Every data record of every CSV file under ``root`` (sub-folders
    included), typed by position with the 17-field header's names. Empty
    fields are null; text is kept exactly (no trimming). With ``fail_fast`` a
    numeric field holding other text fails the read. ``file_name`` is the
    record's file relative to ``root``."""
    text = ", ".join(f"`{f.name}` string" for f in schemas.EVENT_CSV)
    reader = (spark.read.schema(text).options(**CSV_OPTIONS)
              .option("header", "true").option("multiLine", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
              .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE"))
    df = reader.csv(root)
    typed = [F.col(f.name) if f.dataType.simpleString() == "string" else
             cast_text_to_number(f.name, f.dataType.simpleString(), fail_fast).alias(f.name)
             for f in schemas.EVENT_CSV]
    return df.select(relative_file_path(root).alias("file_name"), *typed)


def read_text_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Physical lines of every file under ``root``: ``file_name`` (relative to
    ``root``), ``line_no`` from 1, ``line`` without its terminator, and
    ``split``, where the part of the file begins that one task reads. Lines are
    numbered within their split; one row per split tells how many lines come
    before it."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("lineSep", "\n").text(root)
             .select(relative_file_path(root).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("at"),
                     F.regexp_replace("value", r"\r$", "").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").count().select(
        "file_name", "split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("file_name", "split").orderBy("at"))
    return (lines.withColumn("own", own).join(splits, ["file_name", "split"])
            .select("file_name", (F.col("before") + F.col("own")).cast("int").alias("line_no"), "line", "split")
            .where((F.col("line_no") > 1) | (F.col("line") != "")))


def lines_of_records(lines: DataFrame) -> DataFrame:
    """Tell which CSV record each line of ``read_text_lines`` belongs to: a line
    continues the record before it while the quotes so far are odd in number.

    Returns ``file_name, line_no, line``, ``record`` (the number of the record's
    first line), ``header`` (whether it is the file's first record), ``quotes``
    and ``commas``, the line's quote characters and its commas outside quotes.
    Quotes are counted within a split and carried over by one row per split."""
    own = Window.partitionBy("file_name", "split").orderBy("line_no")
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("quotes").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = (lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'))))
               .withColumn("odd", before % 2))
    splits = (counted.groupBy("file_name", "split")
              .agg(F.sum("quotes").alias("sum"), F.min("line_no").alias("first"),
                   F.max(F.when(F.col("odd") == 0, F.col("line_no"))).alias("last_even"),
                   F.max(F.when(F.col("odd") == 1, F.col("line_no"))).alias("last_odd"))
              .withColumn("open", F.coalesce(F.sum("sum").over(earlier), F.lit(0)) % 2)
              .withColumn("last", F.when(F.col("open") == 0, F.col("last_even")).otherwise(F.col("last_odd")))
              .select("file_name", "split", "open", F.last("last", True).over(earlier).alias("carried"),
                      F.min("first").over(whole).alias("head")))
    begins = F.col("odd") == F.col("open")
    started = F.max(F.when(begins, F.col("line_no"))).over(own.rowsBetween(Window.unboundedPreceding, 0))
    # A quoted run ends at its quote or, if the field goes on, with the line.
    bare = F.regexp_replace(F.concat(F.when(begins, "").otherwise('"'), "line"), r'"[^"]*("|$)', "")
    return (counted.join(splits, ["file_name", "split"])
            .withColumn("record", F.coalesce(started, F.col("carried")))
            .select("file_name", "line_no", "line", "record", (F.col("record") == F.col("head")).alias("header"),
                    "quotes", (F.length(bare) - F.length(F.replace(bare, F.lit(",")))).alias("commas")))


def parse_text_fields(record: Column | str) -> Column:
    """The record's 17 fields as text (a struct named by the header)."""
    rec = F.col(record) if isinstance(record, str) else record
    schema = ", ".join(f"`{c}` string" for c in schemas.EVENT_CSV_HEADER)
    return F.from_csv(rec, schema, CSV_OPTIONS)


def bad_number(text: Column, to: str) -> Column:
    """True when non-empty text is not a number of type ``to``, by the rule of
    the typed read; surrounding blanks make it bad."""
    return text.isNotNull() & (text != "") & ~is_number(text, to)
