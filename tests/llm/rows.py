"""Made-up documents for the tests: random words with exact copies, near
copies, shared passages, odd white space, nulls, empty and long texts."""

from __future__ import annotations

import random
import re

WHITE = "[\x20\x09-\x0d]+"
SCHEMA = "doc_id long, text string, source string, row string, digest int, key string"


def word_list(text):
    return [w for w in re.split(WHITE, text or "") if w]


def ascii_words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def documents(seed=5, n=60):
    """``(doc_id, text, source)`` rows; the ids are shuffled and have gaps."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéß", k=rng.randint(2, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 49, 50, 51, 120, 300]))) for _ in range(n)]
    texts += [texts[4]] * 5 + [texts[5].replace(" ", " \t\n", 3), " " + texts[5]]
    texts += [t + " " + passage + " " + t for t in texts[6:12]] + [passage + " x", "y " + passage]
    for t in texts[12:18]:
        changed = t.split()
        changed[len(changed) // 2] = "other"
        texts.append(" ".join(changed))
    texts += [None, None, "", "", " \n ", "One", "one", "a b", " ".join(rng.choices(words, k=20_000))]
    ids = rng.sample(range(-50, 5000), len(texts))
    return [(i, t, rng.choice(["s1", "s1", "s1", "é", "Z", None])) for i, t in zip(ids, texts)]


def frame(spark, rows):
    """The rows as a DataFrame with more columns, whose names an operator might use itself."""
    return spark.createDataFrame([(i, t, s, "r", 7, None) for i, t, s in rows], SCHEMA)
