"""Mixes the sources of a corpus to target amounts of words, by balanced sampling with the cube method.

Each source gets a share of the mix by its weight. Its documents are all due the same number of copies,
a whole number and a fraction; the fraction is each document's chance of one more copy. The chances move
in steps along which the source's expected words and its expected number of documents stay as they are,
until each is 0 or 1. The few that no such step can settle are rounded so that the words come closest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.llm.text import flat, runs, words
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table

#: Documents of a source that one group settles, about.
GROUP_DOCUMENTS = 50_000
#: Documents whose chances move together.
STEP_DOCUMENTS = 256
TINY = 1e-9


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words in place of each text."""
    for whole in batches:
        for batch in runs(whole):
            row = words(*flat(batch.column(2)))[2]
            size = pa.array(np.bincount(row, minlength=len(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], size], ["id", "source", "size"])


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Adds ``target``: the words that the mix takes of each source.

    ``sources`` has a row for each ``source`` with its ``source_size``. In order of their names, null last,
    the sources take the weights in turn. Together they get ``share`` times all words; none gets more than
    ``most`` times its own, and what that leaves goes to the others by weight.

    Sources with the least words for their weight reach their limit first, so one pass in that order finds
    the first that stays below it, and with it the amount for each unit of weight. Both windows run over
    one small row for each source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("ratio", F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left_words = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    unit = weighed.withColumn("unit", left_words / left_weight)
    below = F.col("unit") <= most * F.col("ratio")
    found = F.min_by(F.when(below, F.col("unit")), F.when(below, F.struct("ratio", F.col("source").isNull(), "source"))).over(everything)
    limit = most * F.col("source_size")
    return unit.select("source", "source_size", F.least(F.coalesce(found * F.col("weight"), limit), limit).alias("target"))


def _direction(size: np.ndarray) -> np.ndarray | None:
    """A step that changes neither the sum nor the sum weighted by size, and moves the first document
    that it can. The first are the largest, so these are settled while others can still make up for them."""
    spread = size - size.mean()
    square = spread @ spread
    for k in range(min(3, len(size))):
        step = np.full(len(size), -1 / len(size))
        if square > TINY:
            step -= spread * (spread[k] / square)
        step[k] += 1
        if np.abs(step).max() > 1e-7:
            return step
    return None


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move the chances until no step is left; at most two then lie between 0 and 1."""
    chance = chance.copy()
    while True:
        open_ = np.flatnonzero((chance > 0) & (chance < 1))
        step = _direction(size[open_]) if len(open_) > 1 else None
        if step is None:
            return chance
        now = chance[open_]
        moving = np.abs(step) > 1e-12
        room_up = np.where(step > 0, 1 - now, now)[moving] / np.abs(step[moving])
        room_down = np.where(step > 0, now, 1 - now)[moving] / np.abs(step[moving])
        up, down = room_up.min(), room_down.min()
        # Each way as likely as the other is long, so every chance stays what it was on average.
        forward = random.random() * (up + down) < down
        now = now + step * (up if forward else -down)
        stopped = np.flatnonzero(moving)[(room_up if forward else room_down).argmin()]
        now[stopped] = float((step[stopped] > 0) == forward)
        now[now < TINY] = 0
        now[now > 1 - TINY] = 1
        chance[open_] = now


def landing(chance: np.ndarray, due: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open chances so that the words, and then the documents, come closest to what is ``due``.

    One exchange of a taken document for another, or for none, then brings the words closer still."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))

    def miss(rounded: tuple[float, ...]) -> tuple[float, float]:
        taken = chance.copy()
        taken[open_] = rounded
        return abs((taken - due) @ size), abs((taken - due).sum())

    taken = chance.copy()
    taken[open_] = min(product((0.0, 1.0), repeat=len(open_)), key=miss)
    over = (taken - due) @ size
    out, in_ = np.flatnonzero(taken == 1), np.flatnonzero(taken == 0)
    change = np.append(size[out], 0)[:, None] - np.append(size[in_], 0)
    i, j = np.unravel_index(np.abs(over - change).argmin(), change.shape)
    if abs(over - change[i, j]) < abs(over):
        taken[out[i : i + 1]], taken[in_[j : j + 1]] = 0, 1
    return taken


def _settle(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work on one group, a few hundred documents at a time. If it is its source's only one, nothing stays open."""
    random = np.random.default_rng(key[0].as_py() & (1 << 63) - 1)

    def step(rows: pa.Table, ended: bool) -> tuple[pa.Table, pa.Table]:
        """The rows, and those of them that are still open unless the group has ``ended``."""
        rows = rows.sort_by([("size", "descending")])
        size, due = rows["size"].to_numpy().astype(np.float64), rows["chance"].to_numpy()
        chance = flight(due, size, random)
        if ended and rows["groups"][0].as_py() == 1:
            chance = landing(chance, due, size)
        rows = rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chance))
        stay = pa.array((chance > 0) & (chance < 1) & (not ended))
        return rows.filter(pc.invert(stay)), rows.filter(stay)

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while len(held) > 2 * STEP_DOCUMENTS:
            done, open_ = step(held.slice(0, STEP_DOCUMENTS), False)
            yield from done.combine_chunks().to_batches()
            held = pa.concat_tables([open_, held.slice(STEP_DOCUMENTS)])
    if held is not None:
        yield from step(held, True)[0].combine_chunks().to_batches()


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many copies of every document a mix takes: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``.

    A null or empty text has no words; it gets copies like others, which add nothing. Null is a source of
    its own. Repeated rows are documents of their own. Equal tables give equal mixes. A source's words miss
    their target by a few words, by more only where it has a few documents. Other columns don't matter; no rows give no rows.
    """
    space = Workspace(docs.sparkSession, "mix")
    texts = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    id_type, source_type = (texts.schema[c].dataType.simpleString() for c in ("id", "source"))
    sized = space.save(texts.mapInArrow(_sized, f"id {id_type}, source {source_type}, size long"), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    groups = F.ceil(F.col("n") / GROUP_DOCUMENTS).cast("int").alias("groups")
    wanted = source_targets(sources, weights, share, most).join(
        sources.select(F.col("source").alias("_source"), groups), F.col("source").eqNullSafe(F.col("_source"))
    )
    wanted = space.save(wanted.drop("_source"), "targets")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    spread = F.pmod(F.xxhash64("id", "size"), F.col("groups"))
    dealt = (
        sized.join(wanted.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(due).cast("int"))
        .select("id", "source", "size", "source_size", "target", "whole", (due - F.col("whole")).alias("chance"), "groups", spread.alias("part"))
    )

    def settled(open_: DataFrame, key: Column) -> DataFrame:
        keyed = open_.withColumn("key", key)
        ordered = keyed.repartition("key").sortWithinPartitions("key", F.xxhash64("id"), "id", "size")
        return ordered.groupBy("key").applyInArrow(_settle, keyed.schema).drop("key")

    first = space.save(settled(dealt, F.xxhash64("source", F.col("source").isNull(), "part")).drop("part"), "first")
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    second = settled(first.where(is_open).withColumn("groups", F.lit(1)), F.xxhash64("source", F.col("source").isNull()))
    return first.where(~is_open).unionByName(second).select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes of every document."""
    return mix_sources(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
