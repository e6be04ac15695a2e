"""Mixing sources to target weights by Sainte-Lague apportionment.

Sources share the corpus size by weight; none may take more than
``max_repeats`` times its own size, and what it leaves is shared by the others.

What is dealt are blocks of one word, so that the smallest source gets its target
too, and they always go to the highest quotients ``share / (2k + 1)``: first to the
sources by their targets, then each source's words to regions of its shards, and each
region's to its runs, by size. Documents are dealt into shards by a seeded hash; a run
is a shard's part of a source, or several that hold few of its words. So every run has
a whole number of words to give before any are chosen.

The words of a run form a tape in seeded order, which is read from a seeded block
and around as often as needed. Every run is small, so no task holds a source.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 500_000
RUNS_PER_SHARD = 10  # a run is filled up to this part of a shard
REGION_SHARDS = 1000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The target of each ``source`` of ``sizes(source, size)``: ``source_size``
    and ``target``. Sources take the ``weights`` in turn, in code-point order,
    null last.

    With sources ordered by how soon their limit binds, each one's level is the
    rest of the corpus per unit of the remaining weight. That level rises while
    limits bind and falls afterwards, so its maximum is the common level."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.lit(list(weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", turn.cast("double"))
              .withColumn("limit", (F.col("source_size") * max_repeats).cast("double")))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - before) / after
    return (totals.withColumn("level", level).withColumn("level", F.max("level").over(whole))
            .select("source", "source_size",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def deal(parties: DataFrame, within: list[str], party: str) -> DataFrame:
    """Adds ``won`` to ``parties(*within, party, share, seats, ...)``: in each group of
    ``within``, its ``seats`` go to the parties with the highest quotients
    ``share / (2k + 1)``, k being the seats a party has already.

    With n parties and N seats, a party gets between ``share (N - n/2) / total - 1/2``
    and ``share (N + n/2) / total + 1/2``. The lower bound is given outright, and only
    quotients between the bounds compete, about three per party."""
    group = Window.partitionBy(*within)
    total, n = F.sum("share").over(group), F.count("*").over(group)
    part = F.when(total > 0, F.col("share") / total).otherwise(0.0)
    bounded = (parties
               .withColumn("sure", F.greatest(F.floor(part * (F.col("seats") - n / 2) - 0.5), F.lit(0)))
               .withColumn("most", F.ceil(part * (F.col("seats") + n / 2) + 0.5))
               .withColumn("open", F.col("seats") - F.sum("sure").over(group)))
    best = group.orderBy(F.desc(F.col("share") / (2 * F.col("k") + 1)), F.col(party).asc_nulls_last(), "k")
    rivals = bounded.withColumn("k", F.explode(F.sequence("sure", "most"))).withColumn("place", F.row_number().over(best))
    return rivals.groupBy(*parties.columns).agg(
        (F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).cast("long").alias("won"))


def block_quotas(cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``blocks`` to ``cells(shard, source, share, ...)``: the shard's whole
    number of blocks, dealt to its sources by highest quotients."""
    blocks = F.round(F.sum("share").over(Window.partitionBy("shard")) / block_words).cast("long")
    return deal(cells.withColumn("seats", blocks), ["shard"], "source").drop("seats").withColumnRenamed("won", "blocks")


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, null keys being equal."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return left.join(right, same).drop(*[f"_{k}" for k in keys])


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             seed: int = 11, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """What the mix takes of each document: ``doc_id, source, size, source_size,
    target`` (of its source), ``laps`` (times it is taken whole), ``parts``
    (spans of words taken once more, first word from 0 and end exclusive) and
    ``taken`` (words in all). Null texts have size 0, null is a source of its
    own, and rows that repeat an id are separate documents."""
    order = F.xxhash64("doc_id", "text", F.lit(seed))  # with the text, rows without an id spread too
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               order.alias("draw")), "document-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = int(total // shard_words) + 1
    dealt = sizes.withColumn("shard", F.pmod(F.xxhash64("draw"), F.lit(shards)))
    # Sources at their limit take it exactly, so they are apart from the others.
    limit = F.col("source_size") * max_repeats
    targets = source_targets(sizes, weights, max_repeats).select(
        (F.col("target") < limit).cast("int").alias("shard"), "source", "source_size", "target",
        F.col("target").alias("share"))
    quotas = block_quotas(targets, 1).select(
        "source", "source_size", "target", F.least("blocks", limit).alias("seats"))
    # Per region of shards, so that no window holds all shards of a source.
    in_order = Window.partitionBy("source", "region").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    cells = (dealt.groupBy("shard", "source").agg(F.sum("size").alias("held"))
             .withColumn("region", F.floor(F.col("shard") / REGION_SHARDS))
             .withColumn("before", F.coalesce(F.sum("held").over(in_order), F.lit(0)))
             .withColumn("run", F.floor(F.col("before") * RUNS_PER_SHARD / shard_words)))
    tapes = cells.groupBy("source", "region", "run").agg(F.sum("held").alias("share"))
    regions = deal(_joined(tapes.groupBy("source", "region").agg(F.sum("share").alias("share")), quotas, ["source"]),
                   ["source"], "region")
    regions = regions.select("source", "region", "source_size", "target", F.col("won").alias("seats"))
    start = F.pmod(F.xxhash64("region", "run", "source", F.lit(seed)),
                   F.greatest(F.ceil(F.col("share") / block_words), F.lit(1))) * block_words
    runs = deal(_joined(tapes, regions, ["source", "region"]), ["source", "region"], "run").select(
        "source", "region", "run", "source_size", "target", F.col("share").alias("tape"),
        F.col("won").alias("words"), start.alias("start"))
    runs = _joined(cells.select("shard", "source", "region", "run"), runs, ["source", "region", "run"])
    tape = Window.partitionBy("source", "region", "run").orderBy("draw", "doc_id", "size")
    return (_joined(dealt, runs, ["shard", "source"])
            .withColumn("end", F.sum("size").over(tape.rowsBetween(Window.unboundedPreceding, 0)))
            # Whole laps take every document; the rest is one stretch, which may pass the tape's end.
            .withColumn("laps", F.when(F.col("tape") > 0, F.expr("words div tape")).otherwise(F.lit(0)))
            .withColumn("rest", F.when(F.col("tape") > 0, F.expr("words % tape")).otherwise(F.lit(0)))
            .withColumn("parts", F.expr("""filter(transform(array(0L, tape), lap -> struct(
                cast(greatest(start - lap, end - size) - (end - size) as int) as first,
                cast(least(start + rest - lap, end) - (end - size) as int) as last)),
                p -> p.last > p.first)"""))
            .select("doc_id", "source", "size", "source_size", "target", "laps", "parts",
                    F.expr("laps * size + aggregate(parts, 0L, (n, p) -> n + p.last - p.first)").alias("taken")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken whole, and the words
    of each further part as a row of its own, joined by single spaces. Columns
    stay as they are (``n_chars``, if there, is that of the row's text).

    ``docs`` must have unique ids."""
    plan = plan_mix(docs, **settings).where("taken > 0").select(
        F.col("doc_id").alias("planned"), F.expr(
            "concat(array_repeat(cast(null as struct<first:int,last:int>), cast(laps as int)), parts)").alias("takes"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own"))
    taken = (rows.join(plan, F.col("own").eqNullSafe(F.col("planned")))
             .select("row", F.explode("takes").alias("take")))
    words = F.expr(rf"array_join(slice(regexp_extract_all(row.text, '[^\\x20\\x09-\\x0D]+', 0), "
                   rf"take.first + 1, take.last - take.first), ' ')")
    text = F.when(F.col("take").isNull(), F.col("row.text")).otherwise(words)
    mixed = taken.withColumn("row", F.col("row").withField("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("row", F.col("row").withField(
            "n_chars", F.length("row.text").cast(docs.schema["n_chars"].dataType)))
    return mixed.select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, beside its own
    ``size``, its ``source_size`` and the ``target`` of its source."""
    return plan_mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "laps", "parts")
