"""Language identification: known words first, then ever shorter letter groups.

All labelled training texts are counted: how often each word occurs in each
language, and from these counts each group of letters (n-gram) within words. A
word that the model knows is scored by its log frequency in each language. For any
other word, the longest of its letter groups that the model knows are scored.
The language with the highest sum over the text's words is predicted.

The model keeps the most frequent ``MAX_WORDS`` words and ``MAX_GROUPS`` letter groups,
shared out evenly among the languages, so its size does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystone.llm.tables import documents, stored

MAX_WORDS = 200_000
MAX_GROUPS = 100_000
LONGEST_GROUP = 5
# Texts whose words are in memory at a time.
TEXTS_AT_ONCE = 2500
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """The lower-cased words of a text, runs of letters and their marks, each followed by a space."""
    return F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " ")


def in_training(doc_id: Column) -> Column:
    """Whether the document's language may be learned from; a fifth is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 != 0, F.lit(False))


def _most_frequent(counts: DataFrame, at_most: int) -> DataFrame:
    """The most frequent ``gram`` rows of each language, ``at_most`` in each and all
    that are as frequent as another one kept."""
    as_frequent = counts.groupBy("lang", "times").agg(F.count("*").alias("grams"))
    running = F.sum("grams").over(Window.partitionBy("lang").orderBy(F.desc("times")))
    kept = as_frequent.withColumn("grams", running).where(F.col("grams") <= at_most).select("lang", "times")
    return counts.join(kept, ["lang", "times"], "left_semi")


@dataclass
class LanguageModel:
    """Log frequencies of words and letter groups, one number for each of ``langs``."""

    langs: list[str]
    words: dict[str, np.ndarray]
    groups: dict[str, np.ndarray]
    scored: dict[str, np.ndarray] = field(default_factory=dict)

    def score(self, word: str) -> np.ndarray:
        """How well the word fits each language; zeros if nothing of it is known."""
        if word in self.words:
            return self.words[word]
        if word not in self.scored:
            if len(self.scored) > 200_000:
                self.scored.clear()
            self.scored[word] = self._backed_off(f" {word} ")
        return self.scored[word]

    def _backed_off(self, word: str) -> np.ndarray:
        for n in range(min(LONGEST_GROUP, len(word)), 0, -1):
            known = [self.groups[g] for i in range(len(word) - n + 1) if (g := word[i:i + n]) in self.groups]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.langs))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``langs`` of each text's language, and its probability. ``texts``
        come from ``letters``. Without any known letter group, the first language wins."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        each = np.array([self.score(w) for w in coded.dictionary.to_pylist()]).reshape(-1, len(self.langs))
        text = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy(zero_copy_only=False))
        code = coded.indices.to_numpy()
        sums = np.stack([np.bincount(text, each[code, k], len(texts)) for k in range(len(self.langs))], axis=1)
        best = sums.argmax(axis=1)
        return best, 1 / np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -700)).sum(axis=1)


def _log_frequencies(rows: DataFrame, langs: list[str], totals: np.ndarray) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each kept gram in every language."""
    counts, place = {}, {lang: k for k, lang in enumerate(langs)}
    for batch in rows.select("gram", "lang", "times").toArrow().to_batches(10_000):
        for gram, lang, times in zip(*(column.to_pylist() for column in batch.columns)):
            counts.setdefault(gram, np.zeros(len(langs), np.float32))[place[lang]] = times
    return {gram: np.log((n + 0.5) / (totals + 1)).astype(np.float32) for gram, n in counts.items()}


def train(examples: DataFrame, max_words: int = MAX_WORDS, max_groups: int = MAX_GROUPS) -> LanguageModel:
    """A model from all rows of ``text, lang``; rows without either teach nothing.

    Languages are ordered by their number of words, most first, then by name."""
    words = (examples.where("text is not null and lang is not null")
             .select("lang", F.explode(F.split(letters(F.col("text")), " ")).alias("gram")).where("gram != ''")
             .groupBy("lang", "gram").agg(F.count("*").alias("times")))
    words = stored(words, "word-counts")
    total = words.groupBy("lang").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "lang").collect()
    if not total:
        return LanguageModel([], {}, {})
    langs, totals = [r["lang"] for r in total], np.array([r["times"] for r in total], float)
    padded = F.concat(F.lit(" "), "gram", F.lit(" "))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GROUP), F.length(padded)))
    groups = F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i: F.substring(padded, i, n))))
    groups = stored(words.select("lang", "times", F.explode(groups).alias("gram")).where("gram != ' '")
                    .groupBy("lang", "gram").agg(F.sum("times").alias("times")), "letter-group-counts")
    return LanguageModel(langs, *(
        _log_frequencies(_every_language(counts, _most_frequent(counts, limit // len(langs))), langs, totals)
        for counts, limit in ((words, max_words), (groups, max_groups))))


def _every_language(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """The counts, in every language, of the grams that one language keeps."""
    return counts.join(kept.select("gram").distinct(), "gram", "left_semi")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row`` (all columns of a document), ``lang_pred`` and ``score``, the model's
    probability of that language.

    A null text, a text without any letter, and every text under a model without
    languages are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(texts.slice(i, TEXTS_AT_ONCE)) for i in range(0, max(len(texts), 1), TEXTS_AT_ONCE)]
        best, score = map(np.concatenate, zip(*parts))
        return pa.StructArray.from_arrays([pa.array(shared.value.langs).take(pa.array(best)), pa.array(score)],
                                          ["lang", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    if not model.langs:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    readable = F.coalesce(F.col("row.text").rlike(r"\p{L}"), F.lit(False))
    guess = rows.select("row", readable.alias("readable"),
                        predicted(F.coalesce(letters(F.col("row.text")), F.lit(""))).alias("guess"))
    return guess.select("row", F.when(F.col("readable"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("readable"), F.col("guess.score")).otherwise(0.0).alias("score"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language predicted for each document, its probability, and whether the
    document was ``held_out`` from training."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    model = train(docs.where(in_training(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "row.doc_id", (~in_training(F.col("row.doc_id"))).alias("held_out"), "lang_pred", "score")
