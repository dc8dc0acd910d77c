"""How many word pieces a text has, without making the pieces.

Greedy longest-match splitting takes the longest piece that a word begins with, then the longest at the
place it has reached, and so on. An automaton does it in one pass over the characters: a tree of the
pieces, where each node knows how many pieces are complete when no further character fits, and at which
node the rest of what was read goes on.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.sources.tables import read_table

#: Marks the beginning of a word in the vocabulary.
MARK = "▁"
#: Words that a worker remembers, and their greatest length.
MEMORY_WORDS, LONGEST_REMEMBERED = 600_000, 64


class PieceCounter:
    """Counts the pieces of words that begin with MARK."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        complete = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    complete.append(False)
                node = self.next[node][c]
            complete[node] = True
        # fail: where the rest of a node's string goes on once its first pieces are popped, -1 for
        # nowhere; popped: how many those are.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for c, child in self.next[node].items():
                    below.append(child)
                    if complete[child]:
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    at, n = self.fail[node], self.popped[node]
                    while at >= 0 and c not in self.next[at]:
                        n += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][c], n
            level = below

    def count(self, word: str) -> int:
        """The number of pieces, or 0 for a word that the pieces can't make."""
        node = n = 0
        for c in word:
            while c not in self.next[node]:
                if self.fail[node] < 0:
                    return 0
                n += self.popped[node]
                node = self.fail[node]
            node = self.next[node][c]
        while node:
            if self.fail[node] < 0:
                return 0
            n += self.popped[node]
            node = self.fail[node]
        return n


class WordCounts(dict):
    """The piece count of each word that a worker has met."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.counter = PieceCounter(model.id_to_piece(i) for i in range(len(model)) if not any(f(i) for f in special))

    def __missing__(self, word: str) -> int:
        n = self.counter.count(MARK + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= MEMORY_WORDS:
                self.clear()
            self[word] = n
        return n


_counts: dict[str, WordCounts] = {}


def count_tokens(docs: DataFrame, pieces: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_tokens`` and ``n_unknown`` of every text.

    Words stand between white space. A word with a character that no piece covers counts as one unknown
    token. ``pieces`` is the path of a sentencepiece model whose pieces mark the beginnings of words.
    Null text is empty and has no words; repeated rows and null ids are counted like others; other
    columns don't matter.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pieces not in _counts:
            _counts[pieces] = WordCounts(pieces)
        known = _counts[pieces]
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                found = [[known[w] for w in (t or "").split()] for t in batch.column(1).to_pylist()]
                unknown = [f.count(0) for f in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array([len(f) for f in found], pa.int64()),
                        pa.array([sum(f) + u for f, u in zip(found, unknown, strict=True)], pa.int64()),
                        pa.array(unknown, pa.int64()),
                    ],
                    ["id", "n_words", "n_tokens", "n_unknown"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"id {id_type}, n_words long, n_tokens long, n_unknown long")


def piece_vocabulary(folder: str | None = None) -> str:
    """Path of the sentencepiece model in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_tokens(read_table(spark, root, "documents"), piece_vocabulary()).withColumnRenamed("id", "doc_id")
