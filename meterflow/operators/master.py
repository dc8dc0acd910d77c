"""Service-point master data: validity intervals, the interval join, parking, ratios.

The interval join never multiplies rows: the intervals of each meter are first
collected into one array (master data has a handful of intervals per meter), the
readings are equi-joined to that one row per meter, and the matching intervals
are picked with ``filter``. There is no post-join regrouping, and a meter that
holds a large share of the readings is one row on the master side, which
adaptive execution broadcasts or splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import columns as X

OPEN_END = "9999-12-31 00:00:00"
MASTER_FIELDS = ("sdp_id", "cust_id", "ratio", "ct_ratio", "pt_ratio", "pwr_co_id")


def master_intervals(service_points: DataFrame) -> DataFrame:
    """[begin_time, end_time) per service point row; an open end is 9999-12-31."""
    return service_points.select(
        "sdp_id",
        "meter_id",
        F.col("sdp_start_time").cast("timestamp_ntz").alias("begin_time"),
        F.coalesce(F.col("sdp_end_time").cast("timestamp_ntz"), F.lit(OPEN_END).cast("timestamp_ntz")).alias(
            "end_time"
        ),
        "cust_id",
        F.col("ctpt_ratio").cast("bigint").alias("ratio"),
        F.col("ct_ratio").cast("int"),
        F.col("pt_ratio").cast("int"),
        "pwr_co_id",
        "tou_id",
        "aprv_eng",
    )


def intervals_by_meter(intervals: DataFrame) -> DataFrame:
    item = F.struct("begin_time", "end_time", *MASTER_FIELDS)
    return (
        intervals.where(F.col("meter_id").isNotNull())
        .groupBy(F.col("meter_id").alias("_m_meter"))
        .agg(F.collect_list(item).alias("_m_items"))
    )


def enrich_with_master(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add match_cnt, the master columns of a unique match, and finding E23003
    for several matches. Meter ids are compared as exact text."""
    by_meter = intervals_by_meter(intervals)
    joined = readings.join(by_meter, readings["meter_id"] == by_meter["_m_meter"], "left")
    t = F.col("read_time")
    hits = F.filter("_m_items", lambda i: (i["begin_time"] <= t) & (t < i["end_time"]))
    # The matches are a column of their own, so each row's intervals are searched once.
    found = joined.withColumn("_m_hits", F.when(t.isNotNull() & F.col("_m_items").isNotNull(), hits))
    cnt = F.when(F.col("_m_hits").isNull(), 0).otherwise(F.size("_m_hits"))
    one = F.when(cnt == 1, F.col("_m_hits")[0])
    out = found.select(
        *[F.col(c) for c in readings.columns if c not in MASTER_FIELDS],
        cnt.cast("int").alias("match_cnt"),
        *[one[f].alias(f) for f in MASTER_FIELDS],
        F.when(cnt > 1, F.lit("E23003")).alias("master_finding"),
    )
    return out


def park_unmatched(enriched: DataFrame) -> DataFrame:
    """Readings with no or several master matches, with the directory date of their file."""
    return enriched.where(F.col("match_cnt") != 1).select(
        "*", X.dir_date(F.col("file_path")).alias("file_dir_date")
    )


def release_parked(parked: DataFrame, intervals: DataFrame) -> DataFrame:
    """Rerun the interval join over parked rows; those that now match once are released."""
    cols = [c for c in parked.columns if c not in ("match_cnt", "master_finding", *MASTER_FIELDS)]
    again = enrich_with_master(parked.select(*cols), intervals)
    return again.withColumn("released", F.col("match_cnt") == 1)


def derive_meter_ratio(service_points: DataFrame) -> DataFrame:
    return service_points.select(
        "sdp_id",
        "meter_id",
        F.col("sdp_start_time").cast("timestamp_ntz").alias("sdp_start_time"),
        F.coalesce(
            F.col("ctpt_ratio").cast("bigint"),
            F.col("pt_ratio").cast("bigint") * F.col("ct_ratio").cast("bigint"),
        ).alias("meter_ratio"),
    )


def check_customer_numbers(service_points: DataFrame) -> DataFrame:
    c = F.col("cust_id")
    ok = c.rlike(r"^[0-9]{11}$") & (
        F.substring(c, 11, 1).cast("int") == X.check_digit(F.substring(c, 1, 10))
    )
    return service_points.where(c.isNotNull()).select("sdp_id", "cust_id", F.coalesce(ok, F.lit(False)).alias("valid"))
