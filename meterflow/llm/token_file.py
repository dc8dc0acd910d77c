"""Token files: the ids of a corpus in few bytes, in order of document id.

Ids are replaced by their frequency rank in the corpus, so that frequent ones are small numbers, and
each rank takes one to four whole bytes. The byte counts, two bits each, stand apart from the bytes
themselves: a reader looks up four of them at once in a table.

A file is a header (magic, number of ranks, the id of each rank) and blocks. A block is three counts
(documents, ids, data bytes), then document ids, ids per document, control bytes and data bytes.
All numbers are little-endian.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.packing import word_vocabulary
from meterflow.llm.text import runs
from meterflow.llm.tokens import RUN_BYTES, encoder
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

MAGIC = b"TOKENS01"
BLOCK_IDS = 1 << 20
#: Ids in a file, about.
FILE_IDS = 1 << 27
NO_ID = np.iinfo(np.int64).min

_SIZES = np.array([[1 + (c >> 2 * k & 3) for k in range(4)] for c in range(256)], dtype=np.uint8)
_BYTES = np.arange(4, dtype=np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    four[: len(ranks)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[extra[:, None] >= _BYTES]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode_ranks` was given."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[sizes[:, None] > _BYTES] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def write_block(out: io.RawIOBase, docs: list[int], counts: list[int], ranks: np.ndarray) -> None:
    control, data = encode_ranks(ranks)
    out.write(np.array([len(docs), len(ranks), len(data)], "<i8").tobytes())
    out.write(np.array(docs, "<i8").tobytes() + np.array(counts, "<i8").tobytes())
    out.write(control)
    out.write(data)


def read_blocks(source: io.RawIOBase) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, ids per document and all ids, block by block."""
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    id_of = np.frombuffer(source.read(4 * int.from_bytes(source.read(4), "little")), "<u4")
    while head := source.read(24):
        n_docs, n_ids, n_data = map(int, np.frombuffer(head, "<i8"))
        docs, counts = np.frombuffer(source.read(16 * n_docs), "<i8").reshape(2, -1)
        yield docs, counts, id_of[decode_ranks(source.read(-(-n_ids // 4)), source.read(n_data), n_ids)]


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system and its path there; s3a and s3n are Hadoop's names for s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text", folder: str | None = None
) -> DataFrame:
    """Tokenise every text, put ``end_id`` after it and write token files in order of the id.

    The files go to ``folder``, by default one of the job's own beside Spark's checkpoints. Returns
    the list of files: ``part`` (their order), ``path``, ``n_docs``, ``n_ids`` and ``start`` (ids in
    all files before). A task that ran twice may leave a file that the list doesn't name.

    Ids are integers; a null id comes first, and of repeated ids all rows are written. Null text is
    empty and has the end id alone. Other columns don't matter. No rows give no files.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "token-files")
    folder = folder or f"{space.folder}/files"
    narrow = "<u2"
    end = end_id.to_bytes(4, "little")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer)
        wide = code.library.get_vocab_size() > 1 << 16
        for whole in batches:
            for batch in runs(whole, limit=RUN_BYTES):
                ids = [i + end for i in code.encode(batch.column(1))]
                # Two bytes an id are enough for most vocabularies, and half to shuffle.
                ids = ids if wide else [np.frombuffer(i, "<u4").astype(narrow).tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary()), pa.array([4 if wide else 2] * len(ids), pa.int32())],
                    ["doc_id", "ids", "width"],
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids, width in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"))
                if len(found) > len(total):
                    found[: len(total)] += total
                    total = found
                else:
                    total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    coded = space.save(texts.mapInArrow(tokenise, "doc_id long, ids binary, width int"), "ids")
    # One row for each id of the vocabulary at most.
    counts = coded.select("ids", "width").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    id_of = np.array([r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))], dtype="<u4")
    n_files = max(1, -(-sum(r.n for r in counts) // FILE_IDS), spark.sparkContext.defaultParallelism if counts else 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        rank_of = np.zeros(int(id_of.max(initial=0)) + 1, dtype="<u4")
        rank_of[id_of] = np.arange(len(id_of), dtype="<u4")
        store, where = _filesystem(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        out, written, total, waiting = None, 0, 0, 0
        held: tuple[list[int], list[int], list[np.ndarray]] = ([], [], [])

        def flush() -> None:
            write_block(out, held[0], held[1], rank_of[np.concatenate(held[2])])
            for x in held:
                x.clear()

        for batch in batches:
            for doc, ids, width in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if out is None:
                    store.create_dir(where, recursive=True)
                    out = store.open_output_stream(f"{where}/{name}")
                    out.write(MAGIC + len(id_of).to_bytes(4, "little") + id_of.tobytes())
                own = np.frombuffer(ids.as_buffer(), f"<u{width}")
                held[0].append(NO_ID if doc is None else doc)
                held[1].append(len(own))
                held[2].append(own)
                written, total = written + 1, total + len(own)
                waiting += len(own)
                if waiting >= BLOCK_IDS:
                    flush()
                    waiting = 0
        if out is not None:
            if held[0]:
                flush()
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "path": f"{folder}/{name}", "n_docs": written, "n_ids": total}]
            )

    ordered = coded.repartitionByRange(n_files, "doc_id").sortWithinPartitions("doc_id")
    files = space.save(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "list")
    space.drop("ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the listed files: per document its id, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, where = _filesystem(path)
                with store.open_input_stream(where) as source:
                    for docs, counts, ids in read_blocks(source):
                        ends = np.cumsum(counts)
                        texts = [ids[e - n : e].tobytes() for e, n in zip(ends, counts, strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(docs, pa.int64(), mask=docs == NO_ID),
                                pa.array(at + ends - counts, pa.int64()),
                                pa.array(texts, pa.binary()),
                            ],
                            ["doc_id", "start", "ids"],
                        )
                        at += int(ends[-1])

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: place, number and CRC-32 of their ids."""
    files = write_token_files(read_table(spark, root, "documents"), word_vocabulary())
    return read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
