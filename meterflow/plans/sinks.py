"""Publishing jobs: topic messages and the merge into the stored curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.plans.context import Run
from meterflow.plans.validate import SPLIT_VERSIONS_SQL
from meterflow.sources import sinks as SK


def encode_topic_records(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return SK.encode_topic_records(run.feed, run.settings.topic_partitions)


def upsert_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stored curated readings merged with the current rows of this run.

    Every stored row takes part in versioning, so the current rows already hold
    one row per key: the feed's winner where there is one, else the stored row."""
    return Run(spark, root).current.select(
        F.col("family").alias("read_group"), "meter_id", "read_time", "version", "del_kwh"
    )


# Reference SQL (DuckDB dialect): the stored table after the merge, one row per key.
UPSERTED_READINGS_SQL = f"""
SELECT family AS read_group, meter_id, read_time, version, del_kwh
FROM ({SPLIT_VERSIONS_SQL}) WHERE target = 'current'
"""
