"""Encodes texts to the most probable pieces of a vocabulary, and decodes them again.

The pieces lie in a double array: a node's children are at its base plus their byte, and a second array
names the node that each place belongs to. A Viterbi pass over a word's bytes finds the pieces whose
log-scores have the greatest sum. A character that no piece covers becomes one piece for each byte.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.token_counts import LONGEST_REMEMBERED, MARK, MEMORY_WORDS, piece_vocabulary
from meterflow.sources.tables import read_table

#: How much less likely than the rarest piece a character without a piece is, in natural logarithms.
UNKNOWN_COST = 10.0
_CHUNKS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class DoubleArray:
    """Byte strings to whole numbers, with a walk that costs two look-ups a byte."""

    def __init__(self, entries: Iterable[tuple[bytes, int]]):
        tree: dict = {}
        for key, value in entries:
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            node[-1] = value
        self.base, self.owner, self.value = array("i", [0]), array("i", [0]), array("i", [-1])
        # Nodes with one child fill the first gap; others go after the last such node, so neither search is long.
        waiting, low, high = [(0, tree)], 256, 256
        for at, node in waiting:
            self.value[at] = node.pop(-1, -1)
            if not node:
                continue
            least = min(node)
            while low < len(self.owner) and self.owner[low] >= 0:
                low += 1
            base = (low if len(node) == 1 else max(low, high)) - least
            while any(base + b < len(self.owner) and self.owner[base + b] >= 0 for b in node):
                base += 1
            grow = base + 256 - len(self.owner)
            if grow > 0:
                for column, blank in ((self.base, 0), (self.owner, -1), (self.value, -1)):
                    column.extend([blank] * grow)
            self.base[at] = base
            high = high if len(node) == 1 else base + least
            for byte, child in node.items():
                self.owner[base + byte] = at
                waiting.append((base + byte, child))

    def prefixes(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """The end and the value of every entry that begins at ``start``."""
        base, owner, value, at = self.base, self.owner, self.value, 0
        for i in range(start, len(text)):
            to = base[at] + text[i]
            if not base[at] or to >= len(owner) or owner[to] != at:
                return
            at = to
            if value[at] >= 0:
                yield i + 1, value[at]


class Pieces:
    """A vocabulary with log-scores.

    The file ranks its pieces by how early they were merged, which follows their frequency, so a
    piece's probability is taken as inversely proportional to its rank."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        n = len(self.model)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        normal = [i for i in range(n) if not any(f(i) for f in special)]
        whole = math.log(sum(1 / (k + 1) for k in range(len(normal))))
        self.score = [0.0] * n
        for i in normal:
            rank = -self.model.get_score(i)
            self.score[i] = -math.log(rank + 1) - whole
        self.text = [self.model.id_to_piece(i).encode() for i in range(n)]
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(n) if self.model.is_byte(i)}
        self.byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.tree = DoubleArray((self.text[i], i) for i in normal)
        self.unknown = min(self.score) - UNKNOWN_COST
        self.known: dict[str, list[int]] = {}

    def best(self, chunk: str) -> list[int]:
        """The ids of the likeliest pieces of a chunk."""
        text = chunk.encode()
        best = [-math.inf] * (len(text) + 1)
        came: list[tuple[int, int]] = [(0, -1)] * (len(text) + 1)
        best[0] = 0.0
        at = 0
        for c in chunk:
            width = len(c.encode())
            single = False
            for end, piece in self.tree.prefixes(text, at):
                single |= end == at + width
                total = best[at] + self.score[piece]
                if total > best[end] + 1e-9:  # of equals the one with the shorter beginning
                    best[end], came[end] = total, (at, piece)
            if not single and best[at] + self.unknown > best[at + width]:
                best[at + width], came[at + width] = best[at] + self.unknown, (at, -1)
            at += width
        out: list[int] = []
        while at:
            start, piece = came[at]
            out.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:at])])
            at = start
        return out[::-1]

    def encode(self, text: str | None) -> list[int]:
        """A space goes before the text, and spaces become the mark; no piece goes on from a word into the next."""
        out: list[int] = []
        if text:
            for chunk in _CHUNKS.findall(MARK + text.replace(" ", MARK)):
                ids = self.known.get(chunk)
                if ids is None:
                    ids = self.best(chunk)
                    if len(chunk) <= LONGEST_REMEMBERED:
                        if len(self.known) >= MEMORY_WORDS:
                            self.known.clear()
                        self.known[chunk] = ids
                out += ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        joined = b"".join([self.byte_of.get(i) or self.text[i] for i in ids])
        return joined.decode("utf-8", "replace").replace(MARK, " ")[1:]


_pieces: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The worker's vocabulary, kept from task to task."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``pieces`` (the ids of its pieces) of every text.

    Null and empty texts have no pieces; repeated rows and null ids are encoded like others; other
    columns don't matter."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pieces(model).encode
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = pa.array([encode(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "pieces"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(work, f"id {id_type}, pieces array<int>")


def decode_pieces(coded: DataFrame, model: str) -> DataFrame:
    """The rows of :func:`encode_pieces` with their ``text`` again; null pieces give the empty text.

    A text that itself holds the word mark has a space in its place."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pieces(model).decode
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [decode(p) if p else "" for p in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "pieces", "text"])

    id_type = coded.schema["id"].dataType.simpleString()
    return coded.select("id", "pieces").mapInArrow(work, f"id {id_type}, pieces array<int>, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document, and the SHA-256 of the text that they decode to."""
    model = piece_vocabulary()
    found = decode_pieces(encode_pieces(read_table(spark, root, "documents"), model), model)
    return found.select(
        F.col("id").alias("doc_id"), "pieces", F.size("pieces").cast("long").alias("n_pieces"), F.sha2("text", 256).alias("decoded_sha256")
    )
