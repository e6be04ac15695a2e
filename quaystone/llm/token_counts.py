"""Word-piece token counts with a linear longest-match automaton.

A word is split greedily into the longest pieces of a vocabulary. The plain way
tries ever shorter pieces at each place; the automaton reads each byte once. It
is a trie of the vocabulary in which every node also knows how many pieces are
complete when no child fits (``pops``) and at which node matching goes on
(``fail``). Adding up ``pops`` gives the number of pieces without building them.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystone.llm.tables import documents

VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 300_000


class PieceCounter:
    """Counts the greedy longest-match pieces of words."""

    def __init__(self, pieces: list[bytes]):
        self.child: dict[tuple[int, int], int] = {}
        nodes = [(0, 0)]  # parent and byte of each node
        complete = {0}
        for piece in pieces:
            node = 0
            for byte in piece:
                following = self.child.get((node, byte))
                if following is None:
                    following = self.child[node, byte] = len(nodes)
                    nodes.append((node, byte))
                node = following
            complete.add(node)
        self.fail: list[int | None] = [None] * len(nodes)
        self.pops = [0] * len(nodes)
        depth = [0] * len(nodes)
        for n in range(1, len(nodes)):  # parents come before their children
            depth[n] = depth[nodes[n][0]] + 1
        for n in sorted(range(1, len(nodes)), key=depth.__getitem__):
            if n in complete:
                self.pops[n], self.fail[n] = 1, 0
                continue
            parent, byte = nodes[n]
            at, pops = self.fail[parent], self.pops[parent]
            while at is not None and (at, byte) not in self.child:
                pops += self.pops[at]
                at = self.fail[at]
            if at is not None:
                self.pops[n], self.fail[n] = pops, self.child[at, byte]

    def count(self, word: bytes) -> int:
        """The number of pieces of a word; 1 if the vocabulary cannot build it."""
        node, pieces = 0, 0
        for byte in word:
            while (node, byte) not in self.child:
                if self.fail[node] is None:
                    return 1
                pieces += self.pops[node]
                node = self.fail[node]
            node = self.child[node, byte]
        while node:
            if self.fail[node] is None:
                return 1
            pieces += self.pops[node]
            node = self.fail[node]
        return pieces


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``row`` (all columns of a document) and ``counts``: its ``n_words``
    between white space and their ``n_tokens``. Words are matched with a blank
    in front, as the vocabulary marks beginnings of words. Null and empty texts
    have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(texts: pd.Series) -> pd.DataFrame:
        count, known, rows = shared.value.count, {}, []
        for text in texts:
            words = text.encode("utf-8", "replace").split() if isinstance(text, str) else []
            total = 0
            for word in words:
                n = known.get(word)
                if n is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    n = known[word] = count(b" " + word)
                total += n
            rows.append((len(words), total))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"], dtype="int64")

    return docs.select(F.struct("*").alias("row"), counts("text").alias("counts"))


def token_count_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word-piece tokens of each document. ``vocabulary`` is the path
    of a rank file, by default the one in the folder ``TOKENIZER_DIR`` names."""
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(documents(spark, data_dir).select("doc_id", "text"), pieces).select(
        "row.doc_id", "counts.n_words", "counts.n_tokens")
