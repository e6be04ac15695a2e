"""Listening history: daily event CSV files -> a quoted 11-column extract and
three keyed tables (one row per key, the latest record winning), with the
lookups they exist to answer.

Keyed tables are stored bucketed on their partition key and sorted on their
clustering key, so a lookup reads one bucket and a key's rows are contiguous.
The latest record per key is chosen by a map-side-combining aggregate, which
holds even when one session or song has a large share of all records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone import schemas
from quaystone.functions import full_name
from quaystone.operators.latest import latest_per_key
from quaystone.sinks import tables as tbl
from quaystone.sinks.csv_files import read_quoted_csv, write_quoted_csv
from quaystone.sinks.layout import write_layout
from quaystone.sinks.stages import stored
from quaystone.sources.event_csv import (
    bad_number,
    lines_of_records,
    parse_text_fields,
    read_event_csv,
    read_text_lines,
)

SESSION_ITEMS = schemas.struct(
    "sessionId int, itemInSession int, artist string, length double, song string")
USER_SESSION_SONGS = schemas.struct(
    "userId int, sessionId int, itemInSession int, artist string, song string, user string")
SONG_LISTENERS = schemas.struct(
    "song string, userId int, firstName string, lastName string")

# table -> (schema, bucket column, sort columns)
KEYED_TABLES = {
    "session_items": (SESSION_ITEMS, "sessionId", ["sessionId", "itemInSession"]),
    "user_session_songs": (USER_SESSION_SONGS, "userId", ["userId", "sessionId", "itemInSession"]),
    "song_listeners": (SONG_LISTENERS, "song", ["song", "userId"]),
}


# ---------------------------------------------------------------- transforms

def eligible_records(records: DataFrame) -> DataFrame:
    """Records whose artist is neither null nor exactly '' (blanks stay)."""
    return records.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def event_extract(records: DataFrame) -> DataFrame:
    """The 11-column extract of eligible records, repeats kept."""
    return eligible_records(records).select(*schemas.EVENT_EXTRACT_COLUMNS)


def session_items(records: DataFrame) -> DataFrame:
    """Artist, song and length per (sessionId, itemInSession); latest ts wins."""
    r = eligible_records(records).where(
        F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull())
    out = latest_per_key(
        r.withColumn("sessionId", F.col("sessionId").cast("int")),
        ["sessionId", "itemInSession"], [F.col("ts")], ["artist", "length", "song"])
    return out.select(*SESSION_ITEMS.fieldNames())


def user_session_songs(records: DataFrame) -> DataFrame:
    """Artist, song and listener name per (userId, sessionId, itemInSession)."""
    r = eligible_records(records).where(
        F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
        & F.col("itemInSession").isNotNull())
    r = r.select(F.col("userId").cast("int").alias("userId"),
                 F.col("sessionId").cast("int").alias("sessionId"),
                 "itemInSession", "ts", "artist", "song",
                 full_name("firstName", "lastName").alias("user"))
    out = latest_per_key(r, ["userId", "sessionId", "itemInSession"], [F.col("ts")],
                         ["artist", "song", "user"])
    return out.select(*USER_SESSION_SONGS.fieldNames())


def song_listeners(records: DataFrame) -> DataFrame:
    """Listener names per (song title, userId); namesake songs merge."""
    r = eligible_records(records).where(F.col("song").isNotNull() & F.col("userId").isNotNull())
    r = r.withColumn("userId", F.col("userId").cast("int"))
    out = latest_per_key(r, ["song", "userId"], [F.col("ts")], ["firstName", "lastName"])
    return out.select(*SONG_LISTENERS.fieldNames())


def keyed_frames(records: DataFrame) -> dict[str, DataFrame]:
    """The three keyed tables of a record set."""
    return {
        "session_items": session_items(records),
        "user_session_songs": user_session_songs(records),
        "song_listeners": song_listeners(records),
    }


def validate_records(lines: DataFrame) -> DataFrame:
    """Bad data records of CSV files given as physical lines: ``field_count``
    when a record does not have exactly 17 fields, else ``bad_number`` when a
    numeric field is not a number of its type. Header lines are skipped.

    Fields are counted line by line. Only records with the right number are put
    together and parsed, so a stray quote, which makes one record of all lines
    after it, never builds a text of that length."""
    data = lines_of_records(lines).where(~F.col("header"))
    fields = F.sum("commas") + 1
    # With 17 fields and an open quote, the last field runs to the file's end.
    reason = (F.when(fields != len(schemas.EVENT_CSV_HEADER), "field_count")
              .when(F.sum("quotes") % 2 == 1, "bad_number"))
    misshapen = (data.groupBy("file_name", "record").agg(reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))

    def any_bad(fields):
        bad = F.lit(False)
        for name, to in schemas.EVENT_CSV_NUMERIC.items():
            bad = bad | bad_number(fields[name], to)
        return bad

    whole = (data.join(misshapen, ["file_name", "record"], "left_anti").groupBy("file_name", "record")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts")))
    # The parsed struct is referenced once (through a lambda), so the
    # optimizer cannot copy the CSV parse into every field check.
    parsed = F.array(parse_text_fields(F.array_join("parts.line", "\n")))
    mistyped = whole.where(F.transform(parsed, any_bad)[0]).select(
        "file_name", "record", F.lit("bad_number").alias("reason"))
    return misshapen.unionByName(mistyped).withColumnRenamed("record", "line_no")


def record_counts(lines: DataFrame) -> DataFrame:
    """Data records per file (header excluded, a record spanning lines counted
    once, header-only files 0) plus a '*' row with the total."""
    first_line = (F.col("line_no") == F.col("record")) & ~F.col("header")
    per_file = (lines_of_records(lines).groupBy("file_name")
                .agg(F.count_if(first_line).alias("record_count")))
    total = per_file.agg(F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint")
                         .alias("record_count")).select(F.lit("*").alias("file_name"),
                                                        "record_count")
    return per_file.unionByName(total)


def file_date(file_name_col: str = "file_name"):
    """The date in a daily file's name, null if it has none."""
    return F.regexp_extract(file_name_col, r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def merge_latest(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: every batch row, plus the stored rows whose key the batch does
    not hold. The batch must already be one row per key."""
    return batch.unionByName(stored.join(batch.select(*keys), keys, "left_anti"))


# ---------------------------------------------------------------- storage

def write_keyed_table(df: DataFrame, name: str, table: str, location: str, buckets: int) -> None:
    """Store the keyed table ``name`` as ``table``, bucketed and sorted on its key."""
    _, bucket_by, sort_by = KEYED_TABLES[name]
    write_layout(df, table, location, buckets, bucket_by, sort_by)


def load_history(spark: SparkSession, csv_root: str, database: str, out_root: str,
                 buckets: int = 64) -> DataFrame:
    """Read every event CSV under ``csv_root``, write the quoted 11-column
    extract and the three keyed tables, and report each table's row count."""
    records = stored(read_event_csv(spark, csv_root), "event-records")  # parsed once for all outputs
    extract_path = f"{out_root}/event_extract"
    write_quoted_csv(event_extract(records), extract_path)
    counts = {"event_extract": read_quoted_csv(
        spark, extract_path, schemas.EVENT_EXTRACT_COLUMNS)}
    for name, df in keyed_frames(records).items():
        table = f"{database}.{name}"
        write_keyed_table(df, name, table, f"{out_root}/{name}", buckets)
        counts[name] = spark.table(table)
    return tbl.frame_row_counts(counts)


def upsert_keyed_table(spark: SparkSession, name: str, batch: DataFrame, database: str,
                       out_root: str, buckets: int = 64) -> DataFrame:
    """Merge ``batch``, one row per key, into the stored keyed table ``name``: a
    batch row replaces the stored row of its key, whichever is newer. The merged
    rows are written to a new folder under ``out_root`` and the table is pointed
    to it in one statement, so readers always find a whole table. The folder it
    had before is left in place. Returns the table after the merge."""
    table, staged = f"{database}.{name}", f"{database}.{name}_{uuid.uuid4().hex[:8]}"
    location = f"{out_root}/{name}-{uuid.uuid4().hex[:8]}"
    merged = merge_latest(spark.table(table), batch, KEYED_TABLES[name][2])
    write_keyed_table(merged, name, staged, location, buckets)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"DROP TABLE {staged}")  # an external table: its files stay
    return spark.table(table)


def split_by_file_date(records: DataFrame, cut: dt.date) -> tuple[DataFrame, DataFrame]:
    """Records of files dated before ``cut``, and those of later files. A file
    without a date in its name fails the query."""
    undated = F.raise_error(F.concat(F.lit("no date in file name: "), "file_name")).cast("date")
    date = F.coalesce(file_date(), undated)
    return records.where(date < F.lit(cut)), records.where(date >= F.lit(cut))


# ---------------------------------------------------------------- lookups

def lookup_session_item(items: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length at one position of one session."""
    return (items.where((F.col("sessionId") == session_id)
                        & (F.col("itemInSession") == item_in_session))
            .select("artist", "song", "length"))


def lookup_user_session_playlist(songs: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One user's session in play order."""
    return (songs.where((F.col("userId") == user_id) & (F.col("sessionId") == session_id))
            .select("artist", "song", "user", "itemInSession").orderBy("itemInSession"))


def lookup_song_listeners(listeners: DataFrame, song: str) -> DataFrame:
    """Everyone who played a title (exact match), in user id order."""
    return (listeners.where(F.col("song") == song).orderBy("userId")
            .select("firstName", "lastName"))
