"""Access to the stored tables, each a Parquet dataset under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "deliveries",
    "reading_feed",
    "service_points",
    "reading_types",
    "curated_readings",
    "history_requests",
    "backfill_orders",
    "backfill_files",
    "file_log",
    "duplicate_counts",
    "request_changes",
    "archived_readings",
    "service_point_changes",
    "register_deliveries",
    "archive_orders",
    "archive_deliveries",
)


# Tables whose rows carry heavy per-row work (a JSON record to decode, a whole
# file to inflate and parse), with the rows that one task takes at most, about.
# Such a table can be stored as a few large splits (one file, one row group), and
# its scan would then put all of that work into a few tasks that grow with it.
SPREAD_TABLES = {"reading_feed": 200_000, "deliveries": 500}


def read_table(spark: SparkSession, root: str, name: str, where: str | None = None) -> DataFrame:
    """Scan one table; an optional SQL predicate is pushed down to the Parquet reader."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.where(where) if where else df


def spread(df: DataFrame, tasks: int = 1) -> DataFrame:
    """Round-robin the rows over the cluster's cores, or over more ``tasks``, when the scan has fewer splits.

    A table that is stored in enough splits is returned as it is."""
    parts = max(tasks, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() >= parts:
        return df
    return df.repartition(parts)


class Tables:
    """Lazy handles on the tables under ``root``; each table is read at most once per instance."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        # A micro-batch replaces some tables (the new feed rows, a pruned slice
        # of the stored table) and reads the rest from ``root``.
        self._cache: dict[str, DataFrame] = dict(overrides or {})
        self._replaced = frozenset(self._cache)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name)
            self._cache[name] = spread(df, -(-df.count() // SPREAD_TABLES[name])) if name in SPREAD_TABLES else df
        return self._cache[name]

    def stored_count(self, *names: str) -> int | None:
        """Rows of the named tables, which Parquet files tell without being read; none if any of them is replaced."""
        if self._replaced.intersection(names):
            return None
        return sum(read_table(self.spark, self.root, name).count() for name in names)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.get(name)
        raise AttributeError(name)
