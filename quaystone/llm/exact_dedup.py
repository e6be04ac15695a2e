"""Exact de-duplication with a two-pass Bloom filter.

The first pass hashes every text to two positions of a bit table and keeps the
positions that are hit more than once. Equal texts always hit the same
positions twice, so a text with a position hit only once has no copy. The
second pass tests each row against that table: rows without a copy go straight
to the result, and only the others are shuffled to find their group.

The table's size is fixed (``filter_bits``), so it can always be broadcast. It
separates well up to about an eighth as many texts as it has bits; beyond that
more rows than necessary are shuffled, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# 2**27 bits are at most two million rows of 64 bits: about 50 MB to broadcast.
FILTER_BITS = 2 ** 27


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text with each run of white space as one space; a
    null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _positions(digest: str, filter_bits: int) -> Column:
    mask = filter_bits - 1
    return F.expr(f"array(xxhash64({digest}) & {mask}L, "
                  f"shiftrightunsigned(xxhash64({digest}), 32) & {mask}L)")


def repeated_positions(digests: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """First pass: the positions that the column ``digest`` hits more than once,
    packed as ``word`` (position / 64) and its 64 ``bits``."""
    hits = digests.select(F.explode(_positions("digest", filter_bits)).alias("position"))
    return (hits.groupBy("position").agg(F.count("*").alias("hits")).where("hits > 1")
            .groupBy(F.expr("shiftright(position, 6)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bits")))


def _tested(keyed: DataFrame, filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: rows that the filter proves to have no copy, and the others
    with their groups. Both have the columns of ``copy_groups``."""
    if filter_bits & (filter_bits - 1) or not 64 <= filter_bits <= 2 ** 30:
        raise ValueError("filter_bits must be a power of two from 64 to 2**30")
    repeated = stored(repeated_positions(keyed, filter_bits), "repeated-positions")
    tested = keyed.withColumn("_at", _positions("digest", filter_bits))
    for i in (0, 1):
        side = repeated.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}"))
        tested = tested.join(F.broadcast(side),
                             F.expr(f"shiftright(_at[{i}], 6) = _word{i}"), "left")
    hit = F.expr("coalesce(getbit(_bits0, cast(_at[0] & 63 as int)), 0) = 1 and "
                 "coalesce(getbit(_bits1, cast(_at[1] & 63 as int)), 0) = 1")
    single = tested.where(~hit).select(
        *keyed.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    shared = tested.where(hit).select(*keyed.columns)
    # A stored table is shuffled anew for the join, so adaptive execution can
    # split the partition of a text that very many rows have.
    groups = stored(shared.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                                 F.count("*").alias("group_size")), "copy-groups")
    found = shared.join(groups, "digest").select(*keyed.columns, "keep_id", "group_size")
    return single, found


def copy_groups(keyed: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``keyed`` has ``doc_id`` and ``digest`` and may carry more columns; the
    result adds ``keep_id``, the smallest ``doc_id`` of the rows with the same
    digest, and ``group_size``, their number.

    Null ids never become ``keep_id`` unless a group has no other. Rows that
    repeat an id count one by one and share their fate."""
    single, found = _tested(keyed, filter_bits)
    return single.unionByName(found)


def drop_exact_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest
    ``doc_id``; all columns stay as they are. Of rows that repeat that id, or of
    rows without any id, one stays too."""
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    single, found = _tested(keyed, filter_bits)
    first = (found.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("digest").agg(F.min_by("row", F.xxhash64("row")).alias("row")))
    return single.select("row.*").unionByName(first.select("row.*"))


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies: one row per document with the ``keep_id`` of
    the document that stands for its text, the ``group_size``, whether it is
    ``kept``, and the ``text_sha256`` of its normalised text."""
    keyed = stored(documents(spark, data_dir).select(
        "doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    return copy_groups(keyed).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
