"""Validated readings that are kept up to date as further ones arrive, in any order.

A decision on a reading depends only on readings of the same meter and time. New rows therefore change nothing
outside their cells, the pairs of meter and read date. The rows of these cells are validated again together with
the stored readings, and take the place of the earlier decisions. All tables are partitioned by read date, so a
batch reads and writes only the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.operators import validation as V
from meterflow.sources.versioned import VersionedTable, same

CELL = ("read_date", "meter_id")


def in_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of the given cells, nulls included."""
    keys = cells.select(*[F.col(c).alias(f"_k_{c}") for c in CELL]).distinct()
    return rows.join(keys, same(rows, keys, CELL), "left_semi")


class ValidatedCells:
    """Typed readings under ``base`` and their outcomes; ``stored`` are the readings that came before all of them."""

    def __init__(self, spark: SparkSession, base: str, stored: DataFrame, settings: C.Settings = C.DEFAULT):
        self.stored = stored.withColumn("read_date", F.to_date("read_time"))
        self.settings = settings
        self.readings = VersionedTable(spark, f"{base}/readings", "read_date")
        self.outcomes = VersionedTable(spark, f"{base}/outcomes", "read_date")

    def add(self, rows: DataFrame, writer: str, number: int) -> DataFrame:
        """Take in a batch and decide its cells, which are returned. A repeated batch changes nothing."""
        self.readings.append(rows.withColumn("batch", F.lit(number)), writer, number)
        cells = self.readings.read().where(F.col("batch") == number).select(*CELL).distinct().persist()
        if not self.outcomes.done(writer, number):
            known = in_cells(self.readings.read(self.readings.names(cells)), cells)
            stored = in_cells(self.stored, cells).drop("read_date")
            decided = V.validate(known, stored, self.settings, known.count() + stored.count())["outcomes"]
            self.outcomes.replace(decided, cells, writer, number)
        return cells

    def of(self, cells: DataFrame) -> DataFrame:
        """The outcomes of the given cells."""
        return in_cells(self.outcomes.read(self.outcomes.names(cells)), cells)
