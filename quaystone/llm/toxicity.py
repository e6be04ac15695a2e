"""Toxicity scores learned by weak supervision.

Many weak voters look at a text: lists of insults, and word beginnings that are
common in texts marked as toxic. A generative label model estimates how often
each voter fires on toxic and on clean texts and which voters only repeat each
other, and turns their votes and the noisy marks into a probability for each
example. A linear classifier is trained on these probabilities and scores every
text from its words alone.

Only training goes through the driver, on at most ``MAX_EXAMPLES`` marked texts
and ``MAX_VOTERS`` voters; finding the voters and scoring run on the executors.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents
from quaystone.sources.tables import read_table

MAX_EXAMPLES = 20_000
MAX_VOTERS = 400
THRESHOLD = 0.3
SHORTEST, LONGEST = 4, 10
WORDS = re.compile(r"[^\W\d_]{4,}")

# Common insults, one list for each language; each list is a voter.
INSULTS = {
    "en": ["idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting",
           "bastard", "imbecile", "retard"],
    "de": ["arschloch", "dummkopf", "schlampe", "vollidiot", "wichser", "abschaum"],
    "es": ["estúpido", "imbécil", "gilipollas", "pendejo", "cabrón", "escoria"],
    "fr": ["connard", "salope", "abruti", "crétin", "enculé", "ordure"],
}


def long_words(text: str | None) -> set[str]:
    """The distinct lower-cased words of at least four letters."""
    return set(WORDS.findall(text.lower())) if isinstance(text, str) else set()


@dataclass
class Voters:
    """Word beginnings, each with the number of its voter. A list of insults is
    one voter; every other beginning is a voter of its own."""

    number: dict[str, int]

    def __post_init__(self):
        self.heads = {b[:SHORTEST] for b in self.number}
        self.lengths = sorted({len(b) for b in self.number})

    def fired(self, text: str | None) -> list[int]:
        """The voters that find one of their beginnings in the text."""
        return sorted({self.number[w[:n]] for w in long_words(text) if w[:SHORTEST] in self.heads
                       for n in self.lengths if w[:n] in self.number})


def in_training(doc_id: Column) -> Column:
    """Whether labels of the document may be learned from; a quarter is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 != 2, F.lit(False))


def marked_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``text, toxic`` of at most ``max_examples`` marked training documents,
    drawn by a hash of the id."""
    marks = (labels.where(in_training(F.col("doc_id")) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
             .select(F.col("doc_id").alias("marked"), "toxic"))
    return docs.join(F.broadcast(marks), F.col("doc_id") == F.col("marked")).select("text", "toxic")


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted():
        return pa.record_batch({"beginning": pa.array(count, pa.string()),
                                "texts": pa.array([n for n, _ in count.values()], pa.int64()),
                                "toxic": pa.array([n for _, n in count.values()], pa.int64())})

    count = defaultdict(lambda: [0, 0])
    for batch in batches:
        for text, toxic in zip(*batch.columns):
            toxic = toxic.as_py()
            for b in {w[:n] for w in long_words(text.as_py()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}:
                both = count[b]
                both[0] += 1
                both[1] += toxic
            if len(count) > 300_000:
                yield counted()
                count.clear()
    yield counted()


def find_voters(examples: DataFrame, max_voters: int = MAX_VOTERS) -> Voters:
    """The insult lists and the word beginnings that tell toxic examples apart
    best, by the likelihood ratio of their counts."""
    number = {word: i for i, words in enumerate(INSULTS.values()) for word in words}
    total = examples.agg(F.count("*"), F.sum("toxic")).first()
    texts, toxic = total[0], total[1] or 0
    if 0 < toxic < texts:
        rate = toxic / texts
        gain = F.expr(f"toxic * ln(toxic / texts / {rate}D) + "
                      f"if(toxic = texts, 0, (texts - toxic) * ln((1 - toxic / texts) / {1 - rate}D))")
        best = (examples.select("text", "toxic")
                .mapInArrow(_count_beginnings, "beginning string, texts long, toxic long")
                .groupBy("beginning").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
                .where("toxic >= 3 and toxic > texts / 2")
                .orderBy(gain.desc(), "beginning").limit(max_voters).collect())
        for row in best:
            number.setdefault(row["beginning"], len(INSULTS) + len(number))
    order = {old: new for new, old in enumerate(sorted(set(number.values())))}
    return Voters({b: order[n] for b, n in number.items()})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, marks: np.ndarray, mark_noise: float = 0.05) -> np.ndarray:
    """The probability that each example is toxic, from its votes (examples by
    voters, 0 or 1) and its mark, which is wrong in a share of ``mark_noise``.

    Expectation-maximisation over each voter's rate of firing in either class.
    A voter's evidence is divided by the summed strength of its correlations
    with all voters within the classes, so that voters that repeat each other
    count as one."""
    marked = np.where(marks == 1, 1 - mark_noise, mark_noise)
    p = marked
    while True:
        rates = [(w @ votes + 0.5) / (w.sum() + 1) for w in (p, 1 - p)]
        rest = votes - np.outer(p, rates[0]) - np.outer(1 - p, rates[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        correlation = np.abs((rest / spread).T @ (rest / spread) / len(votes))
        np.fill_diagonal(correlation, 1)
        own = 1 / (correlation * (correlation > 0.1)).sum(axis=0)
        fired = own * np.log(rates[0] / rates[1])
        silent = own * np.log((1 - rates[0]) / (1 - rates[1]))
        new = _sigmoid(votes @ (fired - silent) + silent.sum() + np.log(marked / (1 - marked))
                       + math.log(p.mean() / (1 - p.mean())))
        new = 0.5 * p + 0.5 * new
        if np.abs(new - p).max() < 1e-3:
            return new
        p = new


def fit_linear(votes: np.ndarray, p: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method: the weight of
    each voter, and last the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - p * z).sum() + (penalty * w * w).sum() / 2

    while True:
        q = _sigmoid(x @ weights)
        slope = x.T @ (q - p) + penalty * weights
        step = np.linalg.solve((x.T * (q * (1 - q))) @ x + np.diag(penalty), slope)
        now, size = loss(weights), 1.0
        while loss(weights - size * step) > now and size > 1e-6:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-5:
            return weights


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
          max_voters: int = MAX_VOTERS) -> tuple[Voters, np.ndarray]:
    """The voters and their weights in the linear classifier. Without marked
    examples of both classes, only the lists of insults count."""
    examples = marked_examples(docs.select("doc_id", "text"), labels, max_examples)
    voters = find_voters(examples, max_voters)
    fired = F.udf(voters.fired, "array<int>", useArrow=True)
    rows = examples.select(fired("text").alias("fired"), "toxic").toPandas()
    size = max(voters.number.values()) + 1
    marks = rows["toxic"].to_numpy()
    if not 0 < marks.sum() < len(marks):
        return voters, np.append(np.full(size, 3.0), -3.0)
    votes = np.zeros((len(rows), size), np.float32)
    for vote, numbers in zip(votes, rows["fired"]):
        vote[np.asarray(numbers, int)] = 1
    return voters, fit_linear(votes, label_model(votes, marks))


def toxicity(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """``row`` (all columns of a document) and ``score``, the probability from 0
    to 1 that its text is toxic. ``labels(doc_id, toxic)`` are only learned from.

    Null and empty texts get the score of a text in which no voter fires."""
    voters, weights = train(docs, labels, **settings)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[voters.fired(t)].sum() for t in texts], float)
        return pd.Series(_sigmoid(sums + weights[-1]))

    return docs.select(F.struct("*").alias("row"), score("text").alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return toxicity(docs, labels).where(F.col("score") < threshold).select("row.*")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity ``score`` of each document, the class ``predicted`` from it,
    and whether the document's label was ``held_out`` from training."""
    scored = toxicity(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return scored.select("row.doc_id", (~in_training(F.col("row.doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
