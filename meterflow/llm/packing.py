"""Fills training sequences with documents, cutting as few of them as it can.

Sum-of-squares packing: an array counts the open sequences at each fill level. A document goes to
the level where the sum of the squared counts grows least, which keeps levels of many kinds open,
so that nearly every later document finds a gap that it fills exactly or almost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import runs
from meterflow.llm.tokens import RUN_BYTES, encoder
from meterflow.sources.tables import read_table

ID_BYTES = 4
#: Documents after which a task closes its open sequences; bounds what it holds.
BLOCK_DOCUMENTS = 50_000

Piece = tuple[object, int, int, bytes]  # document, start in it, its tokens in all, the piece's ids


class Packer:
    """Packs documents as they come; ``take()`` hands out the sequences that are complete."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.done: list[list[Piece]] = []

    def add(self, doc: object, ids: bytes) -> None:
        total, start, step = len(ids) // ID_BYTES, 0, self.capacity
        while total - start >= step:
            self.done.append([(doc, start, total, ids[start * ID_BYTES : (start + step) * ID_BYTES])])
            start += step
        if start < total:
            self._place((doc, start, total, ids[start * ID_BYTES :]), total - start)

    def _place(self, piece: Piece, size: int) -> None:
        counts, top = self.levels, self.capacity
        # How the sum of squares changes when the piece goes on an open sequence at level 1, 2, ...
        here = counts[1 : top - size + 1]
        change = 2 * (counts[1 + size :] - here) + 2
        change[-1:] -= 1  # a full sequence no longer counts
        change[here == 0] = np.iinfo(np.int64).max
        level = 0
        if len(change):
            best = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals the fullest
            if here[best] and change[best] <= 2 * counts[size] + 1:
                level = best + 1
        window = []
        if level:
            window = self.open[level].pop()
            counts[level] -= 1
        window.append(piece)
        if level + size == top:
            self.done.append(window)
        else:
            counts[level + size] += 1
            self.open.setdefault(level + size, []).append(window)

    def close(self) -> None:
        """Fill the gaps of the fullest open sequences with the contents of the emptiest.

        What is left over, less than one sequence, goes into sequences whose lengths are powers
        of two, which need no padding."""
        left = [w for level in sorted(self.open) for w in self.open[level]]
        self.open, self.levels[:] = {}, 0
        loose: list[Piece] = []
        while left:
            window = left.pop()
            room = self.capacity - sum(len(p[3]) for p in window) // ID_BYTES
            while room and (loose or left):
                loose = loose or left.pop(0)
                room -= self._cut(loose, room, window)
            if room:
                loose = window + loose
                break
            self.done.append(window)
        size = sum(len(p[3]) for p in loose) // ID_BYTES
        while size:
            part, want = [], 1 << (size.bit_length() - 1)
            size -= want
            while want:
                want -= self._cut(loose, want, part)
            self.done.append(part)

    @staticmethod
    def _cut(loose: list[Piece], room: int, window: list[Piece]) -> int:
        """Move the last loose piece, or as much of it as there is room for, to the window."""
        doc, start, total, ids = loose.pop()
        if len(ids) > room * ID_BYTES:
            loose.append((doc, start + room, total, ids[room * ID_BYTES :]))
            ids = ids[: room * ID_BYTES]
        window.append((doc, start, total, ids))
        return len(ids) // ID_BYTES

    def take(self) -> list[list[Piece]]:
        done, self.done = self.done, []
        return done


def pack_texts(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise every text, put ``end_id`` after it and pack it into sequences of ``capacity`` ids.

    Returns a row for each piece: the document's id, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of the whole
    document, the end id included), ``sequence_id`` and ``offset`` in the sequence. The pieces of a
    sequence follow one another without a gap. A null or empty text is its end id alone; repeated
    rows and null ids are packed like any other; other columns don't matter; no rows give no rows.

    Each task packs the rows of its partition, so nothing is shuffled and a lost task packs the
    same rows again.
    """
    fields = docs.select(id_column).schema.fields
    schema = T.StructType(
        [
            T.StructField("doc_id", fields[0].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, number = encoder(tokenizer).encode, Packer(capacity), TaskContext.get().partitionId() << 36
        kind, seen = None, 0

        def rows() -> pa.RecordBatch:
            nonlocal number
            out = []
            for window in packer.take():
                at = 0
                for doc, start, total, ids in window:
                    out.append((doc, start, len(ids) // ID_BYTES, ids, total, number, at))
                    at += len(ids) // ID_BYTES
                number += 1
            columns = list(zip(*out, strict=True)) or [()] * 7
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for part in runs(batch, limit=RUN_BYTES):
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1)), strict=True):
                    packer.add(doc, ids + end)
                    seen += 1
                    if seen % BLOCK_DOCUMENTS == 0:
                        packer.close()
                yield rows()
        if kind is not None:
            packer.close()
            yield rows()

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, schema)


def word_vocabulary(folder: str | None = None) -> str:
    """Path of the word-end BPE vocabulary in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 ids; each piece's ids as their CRC-32."""
    return pack_texts(read_table(spark, root, "documents"), word_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
