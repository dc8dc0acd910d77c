"""Duplicate, missing-day and unmatched statistics that follow the reading stream.

A new reading can also take something out of the statistics: it may fill a day that others have missed, or turn
an earlier copy into the accepted one. The statistics are therefore kept for each meter and read date. Those of
the days that a batch touches, and of the day after each, are counted anew and take the place of the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.operators import stats as ST
from meterflow.plans.context import Run
from meterflow.sources.versioned import VersionedTable
from meterflow.streaming.cells import ValidatedCells, in_cells

WRITER = "feed"
COLUMNS = ("stat", "source", "read_group", "meter_type", "meter_id", "read_time", "stat_date", "cnt", "first_time", "last_time")


def _shaped(rows: DataFrame, stat: str, day: str, count: str, first: str | None = None, last: str | None = None, *more: str) -> DataFrame:
    none = F.lit(None).cast("timestamp_ntz")
    time = F.col("read_time") if stat == "duplicate" else none
    bounds = [(F.col(c) if c else none).cast("timestamp_ntz").alias(name) for c, name in ((first, "first_time"), (last, "last_time"))]
    return rows.select(
        F.lit(stat).alias("stat"), "source", "read_group", "meter_type", "meter_id", time.alias("read_time"),
        F.col(day).alias("stat_date"), F.col(count).cast("long").alias("cnt"), *bounds, *more,
    )


def _days(cells: DataFrame, shift: int) -> DataFrame:
    return cells.select(F.date_add("read_date", shift).alias("read_date"), "meter_id")


class FeedStatistics:
    """The statistics' state under ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str, settings: C.Settings = C.DEFAULT):
        self.spark, self.root, self.base, self.settings = spark, root, base.rstrip("/"), settings
        self.tables = Run(spark, root, settings).tables
        self.cells = ValidatedCells(spark, self.base, self.tables.curated_readings, settings)
        self.counts = VersionedTable(spark, f"{self.base}/statistics", "read_date")

    def process(self, batch: DataFrame, number: int) -> None:
        run = Run(self.spark, self.root, self.settings, overrides={"reading_feed": batch})
        try:
            cells = self.cells.add(run.enriched, WRITER, number)
            if not self.counts.done(WRITER, number):
                touched = cells.unionByName(_days(cells, 1)).distinct()
                near = touched.unionByName(_days(touched, -1)).distinct()
                rows, stored = self.cells.of(near), in_cells(self.cells.stored, near)
                self.counts.replace(self._count(rows, stored, touched), touched, WRITER, number)
            cells.unpersist()
        finally:
            run.release()

    def _count(self, rows: DataFrame, stored: DataFrame, cells: DataFrame) -> DataFrame:
        """The statistics of ``cells``; ``rows`` and ``stored`` reach back one day further."""
        own = in_cells(rows, cells)
        copies = ST.duplicate_stats(own.where("outcome = 'duplicate'")).withColumn("read_date", F.to_date("read_time"))
        grouped = own.withColumn("read_group", F.col("family"))
        accepted = rows.where("outcome = 'accepted'")
        missed = ST.missing_day_stats(ST.find_missing_days(grouped.where("outcome = 'accepted' and family = 'LP'"), stored, accepted))
        missed = missed.withColumn("read_date", F.date_add("miss_read_date", 1))
        keys = ("source", "read_group", "meter_type", "meter_id", "read_time_bias", "read_date")
        unmatched = grouped.where("match_cnt <> 1").groupBy(*keys).agg(F.count("*").alias("n"))
        return (
            _shaped(copies, "duplicate", "read_time_bias", "dup_cnt", "first_seen", "last_seen", "read_date")
            .unionByName(_shaped(missed, "missing_day", "miss_read_date", "refer_cnt", "refer_min_read_time", "refer_max_read_time", "read_date"))
            .unionByName(_shaped(unmatched, "unmatched", "read_time_bias", "n", None, None, "read_date"))
        )

    def run(self, stream: DataFrame) -> None:
        """Process what is available in the stream, and stop."""
        options = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.base}/checkpoint")
        options.trigger(availableNow=True).start().awaitTermination()

    def statistics(self) -> DataFrame:
        """All statistics as they stand; stored duplicate counts are added here, so they count once."""
        counts = self.counts.read()
        copies = counts.where("stat = 'duplicate'").withColumnsRenamed(
            {"stat_date": "read_time_bias", "cnt": "dup_cnt", "first_time": "first_seen", "last_time": "last_seen"}
        )
        merged = ST.merge_duplicate_stats(self.tables.duplicate_counts, copies)
        others = counts.where("stat <> 'duplicate'").groupBy(*COLUMNS[:7]).agg(
            F.sum("cnt").alias("cnt"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
        )
        return _shaped(merged, "duplicate", "read_time_bias", "dup_cnt", "log_start_time", "log_upd_time").unionByName(others)
