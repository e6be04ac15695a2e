"""Structured Streaming jobs over arriving daily log files and sensor files.

Every job reads a folder as a file stream (each file is processed once, in
arrival order, and the progress is kept in the checkpoint folder, so a restart
resumes where the last run stopped), writes to its own sink folder, and runs
with ``trigger(availableNow=True)``: it processes everything that has arrived
and stops, which is how a scheduled incremental run uses a stream.

Windowed and session aggregations emit in append mode, each window or session
once, after the watermark passes it. What the watermark has not yet passed
when a run stops stays in the checkpoint's state store; ``*_result`` functions
read the emitted rows together with those pending groups (through Spark's
state data source), which gives the final result of a bounded replay.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaystone import schemas
from quaystone.functions import epoch_millis_to_timestamp
from quaystone.operators.dedup import event_hashes
from quaystone.plans import hourly, lakehouse
from quaystone.sources.paths import relative_file_path

PLAYS_WINDOW = "10 minutes"
SESSION_GAP_MS = 30 * 60 * 1000
STATE_PARTITIONS = 16


# ---------------------------------------------------------------- sources

def json_file_stream(spark: SparkSession, root: str, schema: T.StructType,
                     pattern: str = "**", files_per_trigger: int = 1) -> DataFrame:
    """JSON-lines files arriving under ``root`` as a stream, with the declared
    schema and ``file_name`` (relative to ``root``)."""
    glob = f"{root.rstrip('/')}/{pattern}" if pattern != "**" else root
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .option("mode", "FAILFAST"))
    if pattern == "**":
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.json(glob)
    return df.select(*schema.fieldNames(), relative_file_path(root).alias("file_name"))


def log_stream(spark: SparkSession, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Daily activity-log files (``log_data/YYYY/MM/YYYY-MM-DD-events.json``
    under ``root``) as a stream of events with their ``log_file`` and an
    event-time column ``event_time`` (timestamp of ``ts``)."""
    df = json_file_stream(spark, root, schemas.LISTEN_EVENT, "log_data/*/*/*.json",
                          files_per_trigger)
    return (df.withColumnRenamed("file_name", "log_file")
            .withColumn("event_time", F.timestamp_millis("ts")))


@contextmanager
def state_settings(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Streams started within keep their state in ``partitions`` partitions at most, and in
    memory only its latest version: an older one is read from the checkpoint if it is needed."""
    shuffle, versions = "spark.sql.shuffle.partitions", "spark.sql.streaming.maxBatchesToRetainInMemory"
    before = {name: spark.conf.get(name) for name in (shuffle, versions)}
    spark.conf.set(shuffle, min(partitions, int(before[shuffle])))
    spark.conf.set(versions, 1)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
               state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start a stream writer over everything that has arrived and wait until it
    has processed it all.

    Every micro-batch writes state and output files for each partition of the state,
    however few rows it brings, so their number decides how long many small batches take.
    A stream keeps the number it was first started with."""
    with state_settings(spark, state_partitions):
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _utc_ntz(ts_col):
    return epoch_millis_to_timestamp(F.unix_millis(ts_col))


def pending_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Groups still held in a stream's aggregation state (not yet emitted)."""
    return spark.read.format("statestore").load(checkpoint)


# ---------------------------------------------------------------- plays per window

def plays_per_window_stream(events: DataFrame, watermark: str = "7 days",
                            window: str = PLAYS_WINDOW) -> DataFrame:
    """Plays per tumbling event-time window (aligned to UTC midnight)."""
    plays = events.where(F.col("page") == "NextSong").withWatermark("event_time", watermark)
    return plays.groupBy(F.window("event_time", window).alias("window")).agg(
        F.count(F.lit(1)).alias("plays"))


def run_plays_per_window(spark: SparkSession, root: str, out: str, checkpoint: str,
                         watermark: str = "7 days", files_per_trigger: int = 8) -> None:
    """Count plays per ten-minute window as log files arrive; windows are
    appended to ``out`` once the watermark passes them. Rows older than the
    watermark of the batch they arrive in are dropped, so with a tight
    watermark the number of files per micro-batch matters (one file per
    batch replays the delivery file by file)."""
    agg = plays_per_window_stream(log_stream(spark, root, files_per_trigger), watermark)
    run_to_end(spark, agg.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)


def plays_per_window_result(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Emitted windows plus the windows still pending in state."""
    emitted = spark.read.parquet(out).select(
        F.col("window.start").alias("s"), F.col("window.end").alias("e"), "plays")
    pending = pending_state(spark, checkpoint).select(
        F.col("key.window.start").alias("s"), F.col("key.window.end").alias("e"),
        F.col("value.count").alias("plays"))
    both = emitted.unionByName(pending)
    return both.select(_utc_ntz(F.col("s")).alias("window_start"),
                       _utc_ntz(F.col("e")).alias("window_end"), "plays")


# ---------------------------------------------------------------- sessions

def listening_sessions_stream(events: DataFrame, watermark: str = "7 days",
                              gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per user, plays grouped into sessions that end after ``gap_ms`` of
    silence (consecutive plays at most ``gap_ms`` apart share a session)."""
    plays = (events.where((F.col("page") == "NextSong") & F.col("userId").isNotNull()
                          & (F.col("userId") != ""))
             .withWatermark("event_time", watermark))
    gap = f"{gap_ms} milliseconds"  # sessions that touch are merged
    return plays.groupBy("userId", F.session_window("event_time", gap)).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("plays"))


def run_listening_sessions(spark: SparkSession, root: str, out: str, checkpoint: str,
                           watermark: str = "7 days", files_per_trigger: int = 8) -> None:
    """Sessionize plays as log files arrive; each session is appended once the
    watermark passes its end."""
    agg = listening_sessions_stream(log_stream(spark, root, files_per_trigger), watermark)
    run_to_end(spark, agg.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)


def listening_sessions_result(spark: SparkSession, out: str, checkpoint: str,
                              gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Emitted sessions plus sessions still pending in state."""
    emitted = spark.read.parquet(out).select("userId", "first_ts", "last_ts", "plays")
    state = pending_state(spark, checkpoint)
    buffers = [f.name for f in state.schema["value"].dataType.fields]
    # Aggregate buffers follow the grouping columns in the order of the aggregates.
    first_ts, last_ts, plays = buffers[-3:]
    pending = state.select(F.col("key.userId").alias("userId"),
                           F.col(f"value.`{first_ts}`").alias("first_ts"),
                           F.col(f"value.`{last_ts}`").alias("last_ts"),
                           F.col(f"value.`{plays}`").alias("plays"))
    both = emitted.unionByName(pending)
    return both.select("userId", F.col("first_ts").alias("session_start"),
                       (F.col("last_ts") + F.lit(gap_ms)).alias("session_end"), "plays")


# ---------------------------------------------------------------- dedup

def event_dedup_stream(events: DataFrame, watermark: str = "7 days") -> DataFrame:
    """First delivery of each event (all columns but the file compared). The state
    holds two hashes and the time of each event seen, not its columns, until the
    watermark passes that time."""
    return (events.withWatermark("event_time", watermark)
            .select("*", event_hashes()[0].alias("_first"), event_hashes()[1].alias("_second"))
            .dropDuplicates(["_first", "_second", "event_time"])
            .select(*schemas.LISTEN_EVENT_COLUMNS, "log_file"))


def run_event_dedup(spark: SparkSession, root: str, out: str, checkpoint: str,
                    watermark: str = "7 days") -> StreamingQuery:
    """Append each distinct event once, from the first file delivering it.
    Files are taken one per micro-batch so the first file wins exactly."""
    dedup = event_dedup_stream(log_stream(spark, root, 1), watermark)
    return run_to_end(spark, dedup.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)


# ---------------------------------------------------------------- songplays

def run_songplays_append(spark: SparkSession, root: str, songs: DataFrame, out: str,
                         checkpoint: str, files_per_trigger: int = 32) -> None:
    """Append hourly-star fact rows for each newly arrived log file: a
    stream-static join of the typed plays with the staged songs."""
    events = log_stream(spark, root, files_per_trigger)
    staged_songs = hourly.stage_songs_rounded(songs)
    facts = hourly.build_songplays(hourly.stage_events_typed(events),
                                   staged_songs)
    run_to_end(spark, facts.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)


# ---------------------------------------------------------------- running totals

def run_song_play_totals(spark: SparkSession, root: str, out: str, checkpoint: str,
                         files_per_trigger: int = 32) -> None:
    """Keep running play counts per (artist, song): each micro-batch appends the
    totals it changed, tagged with the batch id, to ``out``."""
    plays = log_stream(spark, root, files_per_trigger).where(F.col("page") == "NextSong")
    totals = plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, overwritten: a retried batch replaces its rows.
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_to_end(spark, totals.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)


def song_play_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: the latest change of each (artist, song)."""
    changes = spark.read.option("basePath", out).parquet(out)
    latest = changes.groupBy("artist", "song").agg(
        F.max(F.struct("batch_id", "plays")).alias("last"))
    return latest.select("artist", "song", F.col("last.plays").alias("plays"))


# ---------------------------------------------------------------- sensors

def run_sensor_pairing(spark: SparkSession, accelerometer_root: str, step_root: str,
                       customers: DataFrame, out: str, checkpoint: str,
                       watermark: str = "1 day", files_per_trigger: int = 1) -> None:
    """Pair phone and device readings of the same owner at the same
    millisecond as both sensor streams arrive. Phone readings are tied to
    their owner's serial numbers (stream-static join), then joined with the
    device stream on (time, serial); watermarks on both times bound the join
    state."""
    acc = (json_file_stream(spark, accelerometer_root, schemas.ACCELEROMETER,
                            files_per_trigger=files_per_trigger)
           .withColumn("acc_time", F.timestamp_millis("timestamp"))
           .withWatermark("acc_time", watermark))
    step = (json_file_stream(spark, step_root, schemas.STEP_TRAINER,
                             files_per_trigger=files_per_trigger)
            .withColumn("step_time", F.timestamp_millis("sensorReadingTime"))
            .withWatermark("step_time", watermark))
    owners = customers.select(F.col("email").alias("_email"),
                              F.col("serialNumber").alias("_serial"))
    phone = acc.join(owners, acc["user"] == owners["_email"], "inner")
    paired = phone.join(step, (phone["acc_time"] == step["step_time"])
                        & (phone["_serial"] == step["serialNumber"]), "inner")
    result = paired.select("user", "timestamp", "x", "y", "z", "serialNumber",
                           "distanceFromObject")
    run_to_end(spark, result.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)


def run_incremental_promote(spark: SparkSession, accelerometer_root: str,
                            customers: DataFrame, out: str, checkpoint: str,
                            files_per_trigger: int = 8) -> None:
    """Promote newly arrived accelerometer readings of consenting customers to
    a trusted folder of its own (apart from the full rebuild's), each file
    once. The consenting customers are a static table: consent given or
    withdrawn later does not revisit readings already promoted."""
    readings = json_file_stream(spark, accelerometer_root, schemas.ACCELEROMETER,
                                files_per_trigger=files_per_trigger).drop("file_name")
    trusted = lakehouse.trusted_accelerometer(readings, lakehouse.trusted_customers(customers))
    run_to_end(spark, trusted.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint)
