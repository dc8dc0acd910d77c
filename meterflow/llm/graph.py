"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.workspace import Workspace


def components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for every node of ``links``.

    ``links`` has two columns of integers. Each round a node takes the smallest root of its
    neighbours and then that root's own root, so a chain's length halves and the rounds are few. Each
    round is written to the shared folder, and the one before is dropped."""
    a, b = links.columns
    there = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = space.save(there.union(there.select("other", "node")).distinct(), f"{name}-links")
    start = both.groupBy("node").agg(F.min("other").alias("least"))
    roots = space.save(start.select("node", F.least("node", "least").alias("root")), f"{name}-0")
    k = 0
    while True:
        of_other = roots.select(F.col("node").alias("other"), F.col("root").alias("near"))
        near = both.join(of_other, "other").groupBy("node").agg(F.min("near").alias("near"))
        pulled = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        of_root = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        jumped = pulled.join(of_root, "root").select("node", "old", F.least("root", "further").alias("root"))
        k += 1
        found = space.save(jumped, f"{name}-{k}")
        settled = found.where("root <> old").isEmpty()
        space.drop(f"{name}-{k - 1}")
        roots = found.select("node", "root")
        if settled:
            space.drop(f"{name}-links")
            return roots
