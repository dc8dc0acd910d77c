"""The mix of sources: targets against a plain loop, words near their targets, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.mixing import flight, landing, mix_sources, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Deal out by weight, and again what sources could not take, until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = [s for s in names if s not in full]
        unit = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else unit * weight[s] for s in names}
        full |= over


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_repeated_sharing(spark, seed):
    random = np.random.default_rng(seed)
    sizes = {f"s{i}": int(random.integers(0, 10 ** random.integers(1, 6))) for i in range(random.integers(1, 12))}
    sizes[None] = int(random.integers(0, 5000))
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_flight_keeps_words_and_documents():
    random = np.random.default_rng(3)
    size = np.sort(random.integers(0, 3000, 200))[::-1].astype(float)
    size[0] = 90_000
    chance = np.full(200, 0.37)
    moved = flight(chance, size, random)
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved @ size == pytest.approx(chance @ size)
    assert moved.sum() == pytest.approx(chance.sum())
    landed = landing(moved, chance, size)
    assert set(landed) <= {0.0, 1.0} and abs((landed - chance) @ size) <= 2


def test_flight_keeps_every_chance_on_average():
    size = np.array([900.0, 50, 40, 30, 30, 20, 10, 5])
    moved = np.mean([flight(np.full(8, 0.3), size, np.random.default_rng(k)) for k in range(3000)], axis=0)
    assert np.abs(moved - 0.3).max() < 0.04


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    random = np.random.default_rng(5)
    rows = [
        (i, "w " * int(random.integers(1, 60) if i % 97 else 4000), None if i % 11 == 0 else f"s{i % 3 if i % 2 else 0}", "x")
        for i in range(6000)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs)
    assert got.count() == 6000
    sums = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    for r in sums.collect():
        assert abs(r["taken"] - r["target"]) <= 20, r
    assert got.where("copies < 0 or copies > 2").count() == 0
    again = mix_sources(docs.repartition(7))
    assert got.exceptAll(again).count() == 0 and again.exceptAll(got).count() == 0


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, None, None, "a"), (None, "", "s", "a"), (None, "one two", "s", None), (5, "x " * 100_000, "t", "b")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 0, 2, 100_000]
    assert all(0 <= r["copies"] <= 2 for r in got)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
