"""Ranks all documents of a corpus for each of many texts, by the terms that they share.

The documents of a block and the terms of the texts span a grid. A cell holds the impact of a term on a
document, and a compressed quadtree over the grid holds the largest impact of each square. A text's terms
are rows of the grid. Their paths go down the tree together: at each level they share a range of documents,
and the weighted sum of the maxima on the paths bounds the score of every document in it. The range with the
largest bound is split first, until no bound reaches the worst score that is still wanted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.text import flat, runs, spans, word_hashes
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.
OUTSIDE = np.ones(256, dtype=bool)
OUTSIDE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Bytes of query text, about, whose terms go to all tasks at once. More texts take further passes.
QUERY_BYTES = 8 << 20
#: Documents in a grid; fewer if a query has very many terms, so that its paths stay below CELLS.
GRID_DOCUMENTS, CELLS = 1 << 14, 1 << 25
#: Ranges of documents that are split at once.
TOGETHER = 256

_BIT = np.array([1, 2, 4, 8], dtype=np.uint8)
_SIZE = np.array([bin(m).count("1") for m in range(16)], dtype=np.int32)
#: How many quadrants of a square are there before each, by the square's mask.
_BEFORE = np.array([[_SIZE[m & (1 << q) - 1] for q in range(4)] for m in range(16)], dtype=np.int32)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero between the bits."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Grid:
    """Impacts by row and column, with the largest of each square at all levels.

    Squares follow one another from the whole grid down to its cells. A square has a mask of its quadrants that
    hold anything; these stand in a row from ``first`` on. Square 0 is empty and stands for all that don't exist."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.levels = max(int(rows.max()), int(columns.max()), 1).bit_length()
        code = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(code)
        code, most = code[order], impacts[order]
        masks, mosts = [np.zeros(len(code), dtype=np.uint8)], [most]
        for _ in range(self.levels):
            up = code >> 2
            begin = np.flatnonzero(np.concatenate([[True], up[1:] != up[:-1]]))
            most = np.maximum.reduceat(most, begin)
            masks.append(np.bitwise_or.reduceat(_BIT[code & 3], begin))
            mosts.append(most)
            code = up[begin]
        self.mask = np.concatenate([np.zeros(1, dtype=np.uint8), *masks[::-1]])
        self.most = np.concatenate([[0], *mosts[::-1]])
        sizes = _SIZE[self.mask]
        self.first = 2 + np.cumsum(sizes, dtype=np.int32) - sizes

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores: the ``k`` best and all that equal the last of them, none below ``least``.

        Ranges of one level wait in lots of bounded size; the lot that holds the largest bound is split next."""
        found = np.zeros((2, 0), dtype=np.int64)
        waiting = [(-int(self.most[1] * weights.sum()), 0, self.levels, np.zeros(1, dtype=np.int64), np.ones((1, len(rows)), dtype=np.int32))]
        lots = 1
        while waiting and -waiting[0][0] >= least:
            _, _, level, column, squares = heappop(waiting)
            level -= 1
            mask, first = self.mask[squares], self.first[squares]
            left = (rows >> level & 1) << 1
            inside = [np.where(mask & _BIT[left | q], first + _BEFORE[mask, left | q], 0) for q in (0, 1)]
            squares = np.concatenate(inside)
            column = np.concatenate([column << 1, column << 1 | 1])
            bound = self.most[squares] @ weights
            order = np.argsort(-bound, kind="stable")
            order = order[: np.count_nonzero(bound >= least)]
            if not level:
                found = np.concatenate([found, np.stack([column[order], bound[order]])], axis=1)
                if found.shape[1] >= k:
                    least = max(least, int(np.partition(found[1], -k)[-k]))
                    found = found[:, found[1] >= least]
                continue
            for start in range(0, len(order), TOGETHER):
                own = order[start : start + TOGETHER]
                heappush(waiting, (-int(bound[own[0]]), lots, level, column[own], squares[own]))
                lots += 1
        return found[0], found[1]


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term, and its row."""
    data, offsets = flat(column)
    starts, ends, rows = spans(data, offsets, OUTSIDE)
    return word_hashes(data, starts, ends), rows


def _count(shared):
    """For each document with terms: how many, and which of the queries' it has how often."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for batch in runs(whole):
                hashes, rows = _terms(batch.column(1))
                n = np.bincount(rows, minlength=len(batch))
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                own, count = np.unique(rows[hit] * len(known) + at[hit], return_counts=True)
                ends = np.searchsorted(own, np.arange(len(batch) + 1) * len(known)).astype(np.int32)
                term, times = pa.array((own % len(known)).astype(np.int32)), pa.array(count)
                lists = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (term, times)]
                out = pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["id", "n", "terms", "times"])
                yield out.filter(pa.array(n > 0))

    return work


def _first(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of each query, equal scores by id."""
    found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = found["query"].to_numpy()
    return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < k))


def _search(shared, k: int, documents: int, all_terms: int):
    """The best documents of each query among those that a task reads. What it has found bounds its later grids."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, row_of = shared.value
        step = max(64, min(GRID_DOCUMENTS, CELLS // max(len(rows) for rows, _ in queries)))
        least = np.ones(len(queries), dtype=np.int64)
        best: pa.Table | None = None
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                lists = batch.column(2)
                times = batch.column(3).flatten().to_numpy()
                if not len(times):
                    continue
                column = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                m = 75 + 25 * batch.column(1).to_numpy() * documents // all_terms
                grid = Grid(row_of[lists.flatten().to_numpy()], column, 1_000_000_000 * times // (1000 * times + 12 * m[column]))
                parts = [] if best is None else [best]
                for i, (rows, weights) in enumerate(queries):
                    columns, scores = grid.best(rows, weights, k, least[i])
                    if len(columns):
                        parts.append(pa.table({"query": np.full(len(columns), i), "id": batch.column(0).take(pa.array(columns)), "score": scores}))
                if parts:
                    best = _first(pa.concat_tables(parts), k)
                    query, score = best["query"].to_numpy(), best["score"].to_numpy()
                    full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                    least[full] = score[np.searchsorted(query, full, side="right") - 1]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return work


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    A term's weight falls with the number of documents that hold it. Its impact on a document grows with how
    often it occurs there, ever more slowly, and falls with the document's length. A score is the sum of
    weight times impact over the query's terms, repeats included, in whole numbers; only scores above 0 count.
    Equal scores are ordered by id, null last. The result is exact, but for terms whose 64-bit hashes are equal.

    A to Z count as a to z. Null and empty texts have no terms, so they find nothing and are not found. Rows that
    occur twice are ranked twice, queries with a null or repeated id are answered each. Other columns don't
    matter; without documents or queries there are no rows.

    The documents' texts are read once for each block of queries, and only their counts of the queries' terms are
    kept. Queries are a stated set; a block of them, of bounded size, goes to all tasks.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "ranking")
    asked = queries.select(F.col(query_id_column).alias("query_id"), F.col(query_text_column).alias("text")).where(F.length("text") > 0)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    answers = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        hashes, rows = _terms(own["text"].combine_chunks() if len(own) else pa.array([], pa.string()))
        known, place = np.unique(hashes, return_inverse=True)
        if not len(known):
            continue
        counted = texts.mapInArrow(_count(spark.sparkContext.broadcast(known)), f"id {id_type}, n long, terms array<int>, times array<long>")
        counted = space.save(counted, f"counts-{block}")
        totals = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
        if not totals["documents"]:
            break
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row for each term of the block
        documents = np.zeros(len(known), dtype=np.int64)
        documents[held["term"]] = held["count"]
        weight = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * d + 1))) for d in documents.tolist()])
        # Terms that are about as common stand together, so that the maxima of squares say more.
        row_of = np.empty(len(known), dtype=np.int64)
        row_of[np.argsort(-documents, kind="stable")] = np.arange(len(known))
        paths = []
        for i in range(len(own)):
            terms, times = np.unique(place[rows == i], return_counts=True)
            paths.append((row_of[terms], weight[terms] * times))
        work = _search(spark.sparkContext.broadcast((paths, row_of)), k, totals["documents"], totals["terms"])
        found = counted.mapInArrow(work, f"query long, id {id_type}, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(own)), "query_id": own["query_id"]}))
        part = best.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score")
        answers = part if answers is None else answers.unionByName(part)
    if answers is None:
        query_type = asked.schema["query_id"].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {query_type}, rank int, id {id_type}, score long")
    return answers


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    found = rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
