"""The corpus pipeline: from raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on; the last one returns the mix. ``run`` stores what each stage returns before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaystone.llm.decontaminate import CHANCE_SHARE, drop_contaminated
from quaystone.llm.exact_dedup import drop_exact_copies
from quaystone.llm.mixing import mixed_documents
from quaystone.llm.simhash import drop_near_copies
from quaystone.llm.tables import documents, stored
from quaystone.llm.toxicity import drop_toxic
from quaystone.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark, or largely consist of its short items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), chance_share=CHANCE_SHARE)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
