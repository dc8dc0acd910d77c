"""Sinks: topic messages, partitioned table writes and keyed upserts.

Writes go to Parquet paths. Rewrites use dynamic partition overwrite so that only
the date partitions a batch touches are replaced, and a table is never
overwritten while it is being read: the new contents are written to a fresh
path first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.functions import columns as X


def encode_topic_records(readings: DataFrame, partitions: int = 3, columns: list[str] | None = None) -> DataFrame:
    """JSON topic messages keyed by meter: one meter always lands in one partition.

    The partition is a CRC32 of the key modulo ``partitions``, the same in every
    run and on every machine."""
    cols = columns or [c for c in readings.columns if c not in ("warn_codes", "overflow_codes")]
    topic = F.when(F.col("family") == C.LPI, F.lit(C.FAMILY_TOPICS[C.LPI])).otherwise(F.lit(C.FAMILY_TOPICS[C.LP]))
    return readings.select(
        "record_id",
        topic.alias("topic"),
        F.col("meter_id").alias("key"),
        X.stable_partition(F.col("meter_id"), partitions).alias("partition"),
        F.to_json(F.struct(*cols)).alias("value"),
    )


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Append, or overwrite only the partitions present in ``df`` (dynamic overwrite)."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def upsert(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed merge: a change replaces the stored row with the same key, new keys are
    added. Applying the same changes twice gives the same table."""
    marked = changes.select("*", F.lit(0).alias("_rank")).unionByName(
        stored.select(*changes.columns).select("*", F.lit(1).alias("_rank"))
    )
    best = marked.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in changes.columns if c not in keys]), "_rank").alias("_row"))
    return best.select(*keys, "_row.*")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def upsert_partitions(
    spark: SparkSession, target: str, changes: DataFrame, keys: list[str], partition_col: str, staging: str
) -> None:
    """Merge ``changes`` into the Parquet table at ``target``, partitioned by
    ``partition_col``, rewriting only the partitions the changes touch.

    The merged partitions are first written to ``staging`` (the target is being
    read at that point), then copied over the target's partitions with dynamic
    partition overwrite; untouched partitions are never read or written.
    ``staging`` is created here and removed when the copy is done. Applying the
    same changes twice gives the same table."""
    p, fs = _fs(spark, target)
    if fs.exists(p):
        touched = changes.select(partition_col).distinct()
        current = spark.read.parquet(target).join(touched, partition_col, "left_semi")
        merged = upsert(current.select(*changes.columns), changes, keys)
    else:
        merged = changes
    merged.select(*changes.columns).write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    spark.read.parquet(staging).select(*changes.columns).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_col).parquet(target)
    sp, sfs = _fs(spark, staging)
    sfs.delete(sp, True)
