"""Finds texts that are the same but for the case of A to Z, by inserting them into radix trees.

Each task first inserts the texts of its own rows, so of a text with millions of copies one string
leaves each task. These strings are dealt out by length and content hash and inserted once more;
the node where a string ends knows its owner, the row that stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: Bytes of text that a tree holds before a task empties it.
TREE_BYTES = 24 << 20


class Node:
    __slots__ = ("edge", "children", "value")

    def __init__(self, edge: bytes, value: object = None):
        self.edge, self.value = edge, value
        self.children: dict[int, Node] | None = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Byte strings with common beginnings stored once; each string has a value where it ends."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.held = 0

    def insert(self, key: bytes, new: type = dict) -> object:
        """The value at the key's node, made by ``new()`` when the key is not in the tree."""
        node, rest = self.root, key
        while rest:
            child = node.children.get(rest[0]) if node.children else None
            if child is None:
                child = Node(rest)
                self.held += len(rest)
                node.children = node.children or {}
                node.children[rest[0]] = child
                node = child
                break
            if not rest.startswith(child.edge):
                n = _shared(rest, child.edge)
                upper = Node(child.edge[:n])
                child.edge = child.edge[n:]
                upper.children = {child.edge[0]: child}
                node.children[rest[0]] = upper
                child = upper
            rest = rest[len(child.edge) :]
            node = child
        if node.value is None:
            node.value = new()
        return node.value


def _better(a: object, b: object, largest: bool) -> bool:
    """Whether id ``a`` owns a text rather than ``b``; null ids own one only among themselves."""
    return a is not None and (b is None or (a > b if largest else a < b))


def _local_groups(largest: bool, text_column: str, id_column: str):
    """Group each task's own rows: every row gets its group's number, one of them owns it."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        tree, held, rows = RadixTree(), [], []
        groups: list[dict] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal tree, held, rows, groups
            at = 0
            for batch in held:
                own = rows[at : at + len(batch)]
                owns = [groups[g]["row"] == at + i for i, (g, _) in enumerate(own)]
                columns = [
                    batch.column(0),
                    pa.array([number + g for g, _ in own], pa.int64()),
                    pa.array([d for _, d in own], pa.binary()),
                    pa.array([groups[g]["n"] if o else None for (g, _), o in zip(own, owns, strict=True)], pa.int64()),
                ]
                at += len(batch)
                yield pa.RecordBatch.from_arrays(columns, ["row", "copy_group", "digest", "owned"])
            number_of = len(groups)
            tree, held, rows, groups = RadixTree(), [], [], []
            _advance(number_of)

        def _advance(n: int) -> None:
            nonlocal number
            number += n

        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                row = batch.column(0)
                ids, texts = row.field(id_column).to_pylist(), row.field(text_column).to_pylist()
                for i, text in zip(ids, texts, strict=True):
                    key = (text or "").encode().lower()
                    found = tree.insert(key)
                    if not found:
                        found |= {"group": len(groups), "n": 0, "id": i, "row": len(rows), "digest": hashlib.sha256(key).digest()}
                        groups.append(found)
                    elif _better(i, found["id"], largest):
                        found["id"], found["row"] = i, len(rows)
                    found["n"] += 1
                    rows.append((found["group"], found["digest"]))
                held.append(batch)
                if tree.held > TREE_BYTES or len(rows) > 200_000:
                    yield from flush()
        yield from flush()

    return group


def _owners(largest: bool):
    """Insert the tasks' texts, sorted by length and digest, and settle each text's owner.

    Equal texts have equal digests and so follow one another: whenever the tree has grown too
    large, all that it holds can be given out as soon as the digest changes."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ended, last = RadixTree(), [], None

        def flush() -> pa.RecordBatch:
            nonlocal tree, ended
            out = [
                (g, e["id"], e["n"], g == e["winner"]) for e in ended for g in e["groups"]
            ]
            tree, ended = RadixTree(), []
            columns = list(zip(*out, strict=True)) or [()] * 4
            kinds = [pa.int64(), kind, pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["copy_group", "keep_id", "group_size", "wins"]
            )

        kind = pa.int64()
        for whole in batches:
            kind = whole.schema.field("id").type
            for start in range(0, len(whole), 500):
                columns = whole.slice(start, 500).to_pydict()
                for group, digest, text, i, n in zip(*(columns[c] for c in ("copy_group", "digest", "text", "id", "owned")), strict=True):
                    if tree.held > TREE_BYTES and digest != last:
                        yield flush()
                    last = digest
                    found = tree.insert((text or "").encode().lower())
                    if not found:
                        found |= {"groups": [], "n": 0, "id": i, "winner": group}
                        ended.append(found)
                    elif _better(i, found["id"], largest):
                        found["id"], found["winner"] = i, group
                    found["groups"].append(group)
                    found["n"] += n
        yield flush()

    return settle


def find_copies(
    docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with what became of it.

    ``keep_id`` is the smallest or largest id among the rows with the same text, ``group_size``
    their number, ``kept`` whether this row is the one that stays, ``digest`` the SHA-256 of the
    text in UTF-8 with A to Z in lower case. Null text equals empty text. Of repeated rows with
    the same id one stays; a null id stays only where all ids of the text are null. Columns of any
    name are carried in ``row``; no rows give no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    largest = keep == "largest"
    space = Workspace(docs.sparkSession, "exact-copies")
    rows = docs.select(F.struct("*").alias("row"))
    id_type = docs.schema[id_column].dataType
    local = T.StructType(
        [
            rows.schema["row"],
            T.StructField("copy_group", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("owned", T.LongType()),
        ]
    )
    grouped = space.save(rows.mapInArrow(_local_groups(largest, text_column, id_column), local), "grouped")
    strings = grouped.where("owned is not null").select(
        "copy_group",
        "digest",
        F.col(f"row.`{text_column}`").alias("text"),
        F.col(f"row.`{id_column}`").alias("id"),
        "owned",
        F.length(F.coalesce(F.col(f"row.`{text_column}`"), F.lit(""))).alias("size"),  # null and empty text meet in one task
    )
    settled = T.StructType(
        [
            T.StructField("copy_group", T.LongType()),
            T.StructField("keep_id", id_type),
            T.StructField("group_size", T.LongType()),
            T.StructField("wins", T.BooleanType()),
        ]
    )
    owners = strings.repartition("size", "digest").sortWithinPartitions("size", "digest").mapInArrow(_owners(largest), settled)
    return grouped.join(owners, "copy_group").select(
        "row", "keep_id", "group_size", (F.col("wins") & F.col("owned").isNotNull()).alias("kept"), "digest"
    )


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without those whose text another row has, columns as they were."""
    return find_copies(docs, keep).where("kept").select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document the largest id with the same text, the number of such rows and whether it stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_copies(docs, keep="largest").select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
