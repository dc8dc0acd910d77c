"""Nearest vectors by cosine, found through a forest of random-projection trees.

The trees are grown on a sample, then every vector is put into its leaf in each tree. A query visits
the most promising leaves of all trees and is compared exactly with all that they hold. The work of a
leaf is one matrix product, from which a few rows come back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.forest import grow
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: Vectors that the trees are grown on: so many, or fewer if they take more than SAMPLE_BYTES.
SAMPLE_ROWS, SAMPLE_BYTES = 20_000, 64 << 20
TREES, LEAVES = 6, 32
#: Share of all leaves that a query visits. Vectors without any structure need a quarter for a recall
#: over 0.95; where near ones do lie together, a tenth of that is enough.
SHARE = 0.25
#: Vectors, and queries, that one task compares at once.
BLOCK = 20_000


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero, and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, share: float = SHARE, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of every query row: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the cosine in double precision; equal ones rank by the smaller id. A query's own id is
    no candidate. Rows whose vector isn't :func:`usable` or has a null id take no part, and vectors of
    different lengths are searched apart, one length after the other. Fewer candidates than ``k`` give fewer rows, none give none. Equal vectors are
    indexed once with their ``k + 1`` smallest ids, so copies add no work. Other columns don't matter.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = rows.groupBy(F.size("vector").alias("n")).agg(F.max("asks").alias("asks")).where("asks").orderBy("n").collect()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, [_nearest(rows.where(F.size("vector") == r.n), r.n, k, share) for r in asked])


def _nearest(rows: DataFrame, length: int, k: int, share: float) -> DataFrame:
    """The answers among ``rows``, whose vectors all have ``length`` components."""
    space = Workspace(rows.sparkSession, "nearest")
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.select("vector", "id").withColumn("place", first).where(F.col("place") <= k + 1)
    places = space.save(
        few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("place", F.monotonically_increasing_id()),
        "places",
    )
    size = min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * length))
    sample = _matrix(places.select("vector", F.xxhash64("place").alias("draw")).orderBy("draw").limit(size).select("vector").toArrow()["vector"])
    forest = grow(_unit(sample), TREES, -(-len(sample) // LEAVES))
    n_visits = max(1, round(share * (len(forest.cuts) + len(forest.roots))))

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                for leaf in forest.leaves(_unit(_matrix(part.column(1)))).T:
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *part.columns], ["leaf", *part.schema.names])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                leaves = [forest.search(v, n_visits) for v in _unit(_matrix(part.column(1)))]
                row = np.repeat(np.arange(len(part)), [len(x) for x in leaves])
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves).astype(np.int64)), *taken.columns], ["leaf", *part.schema.names])

    queries = space.save(rows.where("asks").select("id", "vector").join(places.select("vector", "place"), "vector").select("id", "place"), "queries")
    asked = places.join(queries.select("place").distinct(), "place", "left_semi").select("place", "vector")
    kind = places.schema["vector"].dataType.simpleString()
    # Leaves that outgrow a task are compared in blocks: rows by block, each with all of the queries' blocks.
    n_places, n_asked = places.count(), queries.select("place").distinct().count()
    row_blocks, query_blocks = -(-n_places // (LEAVES * BLOCK)), max(1, -(-n_asked // (LEAVES * BLOCK)))

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.xxhash64("place")
    held = places.select("place", "vector", "ids").mapInArrow(put, f"leaf long, place long, vector {kind}, ids array<bigint>")
    held = held.withColumn("a", F.pmod(own, F.lit(row_blocks)).cast("int")).withColumn("b", blocks(query_blocks))
    asking = asked.mapInArrow(visit, f"leaf long, place long, vector {kind}")
    asking = asking.withColumn("b", F.pmod(own, F.lit(query_blocks)).cast("int")).withColumn("a", blocks(row_blocks))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query": [], "place": [], "score": [], "ids": []}
        if len(left) and len(right):
            asks, rows = _matrix(left["vector"]), _matrix(right["vector"])
            least = np.array([i[0] for i in right["ids"].to_pylist()])
            unit, lengths = _unit(rows), np.sqrt((rows * rows).sum(axis=1))
            n = min(len(rows), k + 1)
            for start in range(0, len(asks), 500):
                some = asks[start : start + 500]
                close = _unit(some) @ unit.T
                edge = np.partition(close, len(rows) - n, axis=1)[:, len(rows) - n] - 1e-12
                q, r = np.nonzero(close >= edge[:, None])
                # The score of a pair is summed in one order wherever it is made, so equal ones are equal.
                score = (some[q] * rows[r]).sum(axis=1) / (np.sqrt((some[q] * some[q]).sum(axis=1)) * lengths[r])
                order = np.lexsort((least[r], -score, q))
                q, r, score = q[order], r[order], score[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < n
                out["query"].append(left["place"].to_numpy()[start + q[top]])
                out["place"].append(r[top])
                out["score"].append(score[top])
        if not out["query"]:
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "place": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64()))})
        taken = right.take(pa.array(np.concatenate(out["place"])))
        return pa.table(
            {"query": np.concatenate(out["query"]), "score": np.concatenate(out["score"]), "place": taken["place"], "ids": taken["ids"]}
        )

    near = asking.groupBy("leaf", "a", "b").cogroup(held.groupBy("leaf", "a", "b"))
    near = near.applyInArrow(compare, "query long, score double, place long, ids array<bigint>").dropDuplicates(["query", "place"])
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0]))
    listed = (
        near.withColumn("at", best)
        .where(F.col("at") <= k + 1)
        .select("query", F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id"))).alias("found"))
        .groupBy("query")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    )
    answers = queries.join(listed, queries["place"] == listed["query"]).select(
        F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)).alias("at", "one")
    )
    return answers.select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.far")).alias("score")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
