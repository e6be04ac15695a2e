"""License notices in texts, by phrases and by an exact set-similarity join.

A phrase is found where its words stand in a row. Notices that are worded a
little differently are found by containment: a text matches a template if some
run of its words, twice as long as the template, has at least ``CONTAINMENT`` of
the template's distinct words, among them those that name its license. Line
breaks do not matter, since notices are wrapped in many ways.

The join compares few windows of texts with few templates, and misses none. All
words of templates are ordered by how many windows of the corpus have them,
rarest first. A window that matches a template of n words in at least m must
have one of its n - m + 1 rarest words (prefix), must have m template words at
all (length), and from the first common word on, both must have enough words
left (position). The runs inside a window are only compared after that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common license notices.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("creative-commons", "licensed under cc by 4 0"),
    ("creative-commons", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved"),
]

# Words that tell one license from another where notices are worded alike.
NAMES = {"mit", "apache", "general", "mozilla", "cc", "creative"}


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _windows(docs: DataFrame, vocabulary: list[str], step: int, least: int) -> DataFrame:
    """Windows of ``2 * step`` words of each text, one every ``step`` words, so that
    any ``step`` words in a row stand in one: ``doc_id`` and ``window``, where words
    outside the vocabulary are null. Windows with fewer than ``least`` distinct
    words of the vocabulary are left out."""
    words = F.transform(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)),
                        lambda w: F.when(w.isin(vocabulary), w))

    def cut(words: Column) -> Column:
        last = F.greatest(F.ceil(F.size(words) / step).cast("int") - 2, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(words, i * step + 1, 2 * step))

    # Inside a transform of one element, the words are taken from the text once.
    windows = docs.select("doc_id", F.explode(F.transform(F.array(words), cut)[0]).alias("window"))
    return windows.where(F.size(F.array_intersect(_strings(vocabulary), F.col("window"))) >= least)


def similar_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                    threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id, label, containment`` of the windows of ``docs(doc_id, text)`` with
    a run of words that has at least ``threshold`` of the words of a template
    (label, text) and all its ``NAMES``; the run is twice as long as the template."""
    known = sorted({w for _, text in templates for w in text.split()})
    least = {text: math.ceil(threshold * len(set(text.split())) - 1e-9) for _, text in templates}
    windows = stored(_windows(docs, known, 2 * max(len(text.split()) for text in least), min(least.values())),
                     "template-words")
    counts = (windows.select(F.explode(F.array_intersect(_strings(known), F.col("window"))).alias("word"))
              .groupBy("word").count())
    windows_with = {r["word"]: r["count"] for r in counts.collect()}  # at most one row for each template word
    order = sorted(known, key=lambda w: (windows_with.get(w, 0), w))
    prefixes = []
    for label, text in templates:
        words = sorted(set(text.split()), key=order.index)
        names = [w for w in words if w in NAMES]
        prefixes += [(label, words, names, 2 * len(text.split()), least[text], i, w)
                     for i, w in enumerate(words[:len(words) - least[text] + 1])]
    prefix = docs.sparkSession.createDataFrame(
        prefixes, "label string, template array<string>, names array<string>, length int, least int, place int, word string")
    likely = windows.where(F.arrays_overlap("window", _strings(sorted({p[-1] for p in prefixes}))))
    found = (likely.withColumn("words", F.array_intersect(_strings(order), F.col("window")))
             .select("doc_id", "window", "words", F.posexplode("words").alias("at", "word"))
             .join(F.broadcast(prefix), "word")
             .where(F.least(F.size("words") - F.col("at"), F.size("template") - F.col("place")) >= F.col("least"))
             .where(F.size(F.array_intersect("words", "template")) >= F.col("least")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("window") - F.col("length") + 1, F.lit(1)))
    common = F.transform(starts, lambda i: F.array_intersect(
        F.col("template"), F.slice("window", i, F.col("length"))))
    named = F.filter(common, lambda words: F.size(F.array_except("names", words)) == 0)
    return found.withColumn("common", F.array_max(F.transform(named, F.size))).where("common >= least").select(
        "doc_id", "label", (F.col("common") / F.size("template")).alias("containment"))


def phrase_places(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Where the phrases stand in a text: an array of ``at``, the first word's
    number from 0, and ``label``. Only A-Z are read as a-z."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def places(words: Column) -> Column:
        found = []
        for phrase, label in phrases.items():
            own = phrase.split()
            starts = F.filter(F.sequence(F.lit(0), F.size(words)),
                              lambda i: F.slice(words, i + 1, len(own)) == _strings(own))
            found.append(F.transform(starts, lambda i: F.struct(
                i.cast("long").alias("at"), F.lit(label).alias("label"))))
        return F.concat(*found)

    # Inside a transform of one element, the words are taken from the text once.
    return F.transform(F.array(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))), places)[0]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``n_words``, ``places`` of phrases,
    ``notices`` (labels of similar passages) and ``containment``, the best of them.
    A null text has no words. Rows that share an id share their notices."""
    notices = similar_notices(docs).groupBy(F.col("doc_id").alias("noticed")).agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("containment"))
    likely = F.col("text").rlike("(?i)" + "|".join(p.split()[-1] for p in PHRASES))
    none = F.array().cast("array<struct<at:long,label:string>>")
    base = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
                       F.when(likely, phrase_places(F.col("text"))).otherwise(none).alias("places"))
    return base.join(notices, F.col("doc_id") == F.col("noticed"), "left").select(
        "doc_id", "n_words", "places", F.coalesce("notices", _strings([])).alias("notices"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document: places of the base phrases with their
    labels, the labels found in all, and a score, 1 for a phrase and otherwise
    the share of a template's words that a passage has."""
    found = scan_licenses(documents(spark, data_dir).select("doc_id", "text"))
    base = F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.col("containment")).alias("score"))
