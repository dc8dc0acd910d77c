"""Finds documents that share most of their word sequences.

Each document's set of word shingles becomes a sketch of registers: the minimum of a hash function
over the set, rounded down to a power of a base little above one. Sets with much in common agree in
many registers, so documents that agree in a whole band of registers are candidates. Within a group
of candidates the likelihood of all register comparisons together estimates each pair's similarity,
and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.graph import components
from meterflow.llm.text import mix, runs, shingles
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: 40 bands of 6 registers: of pairs with a similarity of 0.8, five in a million share no band.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
BASE = 1.001
#: Rate of the exponential minima; keeps the registers of small sets above zero.
RATE = 20.0
#: Documents and shingles that one task compares at once, about.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1500, 6_000_000

_random = np.random.default_rng(11)
_XOR = _random.integers(0, 1 << 64, REGISTERS, dtype=np.uint64)
_TIMES = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The registers of each set; ``at`` says where the sets begin and end in ``hashes``. No set is empty."""
    least = np.empty((len(at) - 1, REGISTERS), dtype=np.uint64)
    held = np.empty_like(hashes)
    for k in range(REGISTERS):
        np.bitwise_xor(hashes, _XOR[k], out=held)
        np.multiply(held, _TIMES[k], out=held)
        least[:, k] = np.minimum.reduceat(held, at[:-1])
    uniform = (least >> np.uint64(11)).astype(np.float64) / (1 << 53) + 2.0**-54
    exponential = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def similarity(registers: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
    """The likeliest Jaccard similarity of set ``i`` with each set, given all registers and the sizes.

    A register is larger in one set, in the other or equal with probabilities u - vJ, v - uJ and J,
    where u and v are the sets' shares of their added sizes; J maximises their joint likelihood."""
    more = (registers > registers[i]).sum(axis=1)
    less = (registers < registers[i]).sum(axis=1)
    same = REGISTERS - more - less
    u = sizes / (sizes + sizes[i])
    v = 1 - u
    a = u * u * (same + less) + v * v * (same + more)
    return (a - np.sqrt(np.maximum(a * a - 4 * REGISTERS * same * (u * v) ** 2, 0))) / (2 * REGISTERS * u * v)


def link(hashes: np.ndarray, at: np.ndarray, registers: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others in the block."""
    sizes = np.diff(at)
    n = len(sizes)
    labels = np.arange(n)
    threshold = percent / 100
    least = threshold - 5 * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    likely = np.zeros((n, n), dtype=bool)
    for i in range(n):
        likely[i] = similarity(registers, sizes, i) >= least
        likely[i, i] = False
    some = np.flatnonzero(likely.any(axis=1))
    if not len(some):
        return labels
    # Shared shingles of all pairs at once: documents x shingles, times its transpose.
    own = np.concatenate([hashes[at[i] : at[i + 1]] for i in some])
    doc = np.repeat(np.arange(len(some)), sizes[some])
    _, column, count = np.unique(own, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    doc, column = doc[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((len(some), len(some)))
    step = 4096
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        block = np.zeros((len(some), step), dtype=np.float32)
        block[doc[a:b], column[a:b] - first] = 1
        common += block @ block.T
    size = sizes[some]
    linked = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    own_labels = np.arange(len(some))
    while True:
        new = np.where(linked, own_labels, n).min(axis=1)
        new = new[new]
        if (new == own_labels).all():
            break
        own_labels = new
    labels[some] = some[own_labels]
    return labels


def _sketched(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for whole in batches:
            for batch in runs(whole):
                hashes, at = shingles(batch.column(1), width)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                registers: list[bytes | None] = [None] * len(batch)
                keys = np.zeros((2, len(batch)), dtype=np.uint64)
                if len(full):
                    for i, own in zip(full, sketch(hashes, np.append(at[full], at[-1])), strict=True):
                        registers[i] = own.tobytes()
                    for k in range(2):  # equal sets have equal sums
                        keys[k, full] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), at[full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(number + np.arange(len(batch))),
                        pa.array(sizes),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.array(registers, pa.binary()),
                    ],
                    ["row", "number", "n", "key_a", "key_b", "registers"],
                )
                number += len(batch)

    return work


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each set and band, with a hash of the band's number and registers."""
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            registers = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u2").reshape(len(part), BANDS, ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
            for k in range(ROWS):
                band = mix(band * np.uint64(65599) + registers[:, :, k])
            nodes = np.repeat(part.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(band.ravel().view(np.int64))], ["node", "band"])


def find_near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its number of shingles and its component.

    Two documents are linked when the shingles that both have are at least ``percent`` of those that
    either has. ``component_id`` is the smallest id that a document is connected with by links, its own
    included; ``kept`` is true for one row of each component, one with that id. A text with fewer than
    ``width`` words is one shingle. A null text or one without words has no shingle, is linked with
    nothing and is kept. A null id names a component only where all its ids are null. Columns of any
    name are carried in ``row``; no rows give no rows.

    Documents with equal sets are one node of the graph, however many they are. Candidates come from
    shared bands, as links to the first document of each band, so no pairs within a band are made; their
    components are compared in blocks of bounded size.
    """
    space = Workspace(docs.sparkSession, "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    columns = T.StructType(
        [rows.schema["row"]]
        + [T.StructField(c, T.LongType()) for c in ("number", "n", "key_a", "key_b")]
        + [T.StructField("registers", T.BinaryType())]
    )
    sketched = space.save(rows.mapInArrow(_sketched(width), columns), "sketched")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "number")).alias("first")
    sets = space.save(
        sketched.where("n > 0")
        .select("key_a", "key_b", "n", "number", "registers", F.col(f"row.`{id_column}`").alias("id"))
        .groupBy("key_a", "key_b")
        .agg(F.min("number").alias("node"), first, F.first("n").alias("n"), F.first("registers").alias("registers")),
        "sets",
    )
    bands = space.save(sets.select("node", "registers").mapInArrow(_bands, "node long, band long"), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    near = bands.join(shared.select("band", "low"), "band").groupBy("node").agg(F.collect_set("low").alias("lows"))
    # A node's bands name up to 40 first nodes. Linking each of them with the least one connects the same
    # nodes as linking each with the node, and in a large group most of these links are equal.
    least = F.array_min("lows")
    ends = F.transform(F.array_union("lows", F.array("node")), lambda end: F.struct(end.alias("node"), least.alias("low")))
    groups = components(near.select(F.inline(ends)).where("node <> low").distinct(), space, "candidates")
    space.drop("bands")

    size = groups.join(sets.select("node", "n"), "node").groupBy("root").agg(F.count("*").alias("docs"), F.sum("n").alias("all"))
    parts = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCUMENTS), F.ceil(F.col("all") / BLOCK_SHINGLES)).cast("int")
    # A group of several parts is compared part with part: each document goes to every pair with its own.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array("part"))
    )
    placed = (
        groups.join(size.select("root", parts.alias("parts")), "root")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select("root", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"), "node")
    )
    texts = sketched.select(F.col("number").alias("node"), F.col(f"row.`{text_column}`").alias("text"), "registers")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        hashes, at = shingles(pa.array(block["text"], pa.string()), width)
        registers = np.frombuffer(b"".join(block["registers"]), "<u2").reshape(len(block), REGISTERS)
        labels = link(hashes, at, registers, percent)
        nodes = block["node"].to_numpy()
        linked = labels != np.arange(len(block))
        return pd.DataFrame({"node": nodes[linked], "low": nodes[labels[linked]]})

    links = placed.join(texts, "node").groupBy("root", "one", "two").applyInPandas(compare, "node long, low long")
    linked = components(links, space, "links")
    firsts = sets.select("node", "first", "key_a", "key_b")
    least = linked.join(firsts, "node").groupBy("root").agg(F.min("first").alias("least"))
    of_node = linked.join(least, "root").select("node", "least")
    of_set = firsts.join(of_node, "node", "left").select("key_a", "key_b", F.coalesce("least", "first").alias("least"))
    own_id = F.col(f"row.`{id_column}`")
    return sketched.select("row", "n", "number", "key_a", "key_b").join(of_set, ["key_a", "key_b"], "left").select(
        "row",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, own_id).otherwise(F.col("least.id")).alias("component_id"),
        ((F.col("n") == 0) | (F.col("number") == F.col("least.number"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one of each group of near copies, columns as they were."""
    return find_near_copies(docs, width, percent).where("kept").select("row.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document the size of its set of four-word shingles and the near copies it belongs with."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_near_copies(docs, width=4).select(
        F.col("row.doc_id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )
