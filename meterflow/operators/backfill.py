"""Backfill of archived directories: plan days, load context, list files, track progress.

Orders are few; their expansion to days is a narrow ``explode(sequence())``.
Files are matched to a day's directory with an equi-join on the directory date
plus a prefix check, never a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.sources import files as FL

FILE_NAME_PATTERN = r"(?i)\.(xml|csv|gz)$"


def ready_orders(orders: DataFrame, read_group: str | None = "LP") -> DataFrame:
    """Enabled (enable_mk 1), ready (proc_type 0) orders of one group, or of all."""
    ready = orders.where((F.col("enable_mk") == 1) & (F.col("proc_type") == 0))
    return ready if read_group is None else ready.where(F.upper(F.col("read_group")) == read_group.upper())


def expand_backfill_days(orders: DataFrame, read_group: str | None = "LP", limit: int | None = None) -> DataFrame:
    """One row per order and day from start_date to end_date, with the day's directory.

    ``limit`` keeps only the oldest orders (crtd_time, then file_batch_no)."""
    ready = ready_orders(orders, read_group)
    if limit is not None:
        w = Window.orderBy("crtd_time", "file_batch_no")
        ready = ready.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= limit).drop("_rank")
    valid = ready.where(F.col("end_date") >= F.col("start_date"))
    days = valid.select(
        "file_batch_no",
        "bucket_nm",
        "path_nm",
        "read_group",
        "batch_mk",
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("file_dir_date"),
    )
    ymd = F.date_format("file_dir_date", "yyyy/MM/dd/")
    dir_path = F.when(
        F.col("bucket_nm").isNotNull(), F.concat(F.col("bucket_nm"), F.lit("/"), F.lower(F.col("read_group")), F.lit("/"), ymd)
    ).otherwise(F.concat(F.col("path_nm"), ymd))
    return days.select(
        "file_batch_no",
        "file_dir_date",
        F.trunc("file_dir_date", "month").alias("file_dir_ym"),
        dir_path.alias("dir_path"),
        "batch_mk",
        F.col("bucket_nm"),
    )


def backfill_context(orders: DataFrame, stored: DataFrame, read_group: str = "LP") -> DataFrame:
    """Stored readings of the order's family from start_date - 7 days + 15 minutes to
    start_date + 1 day, inclusive; a row needed by several orders appears once."""
    ready = ready_orders(orders, read_group).where(F.col("end_date") >= F.col("start_date"))
    o = ready.select(
        F.upper(F.col("read_group")).alias("_g"),
        (F.col("start_date").cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS") + F.expr("INTERVAL 15 MINUTES")).alias("_lo"),
        (F.col("start_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")).alias("_hi"),
    )
    cond = (F.upper(stored["read_group"]) == o["_g"]) & (stored["read_time"] >= o["_lo"]) & (stored["read_time"] <= o["_hi"])
    return stored.join(o, cond, "left_semi")


def _after_bucket(path: F.Column) -> F.Column:
    return F.regexp_replace(path, r"^([A-Za-z0-9+.-]+://)?[^/]*/", "")


def backfill_manifest(days: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per (order day, delivery) whose path after scheme and bucket starts
    with the day's directory after its bucket; status 1."""
    # A path without a bucket or scheme is a folder inside the bucket already.
    in_bucket = F.col("bucket_nm").isNotNull() | F.col("dir_path").contains("://")
    d = days.select("*", F.when(in_bucket, _after_bucket(F.col("dir_path"))).otherwise(F.col("dir_path")).alias("_dir"))
    files = deliveries.where(F.col("path").rlike(FILE_NAME_PATTERN)).select(
        "delivery_id",
        FL.file_name(F.col("path")).alias("raw_file"),
        FL.object_key(F.col("path")).alias("_key"),
    )
    date_of = F.regexp_extract(F.col("_key"), r"(\d{4}/\d{2}/\d{2})/", 1)
    files = files.withColumn("_kdate", F.when(date_of != "", F.to_date(date_of, "yyyy/MM/dd")))
    cond = (files["_kdate"] == d["file_dir_date"]) & files["_key"].startswith(d["_dir"])
    j = d.join(files, cond, "inner")
    return j.select(
        "file_batch_no",
        "file_dir_date",
        "delivery_id",
        F.regexp_replace(F.col("dir_path"), "/+$", "").alias("file_path"),
        "raw_file",
        "batch_mk",
        F.lit(1).alias("proc_type"),
    )


def sync_backfill_files(manifest: DataFrame, file_log: DataFrame) -> DataFrame:
    """For batches with an unfinished file, copy each file's ledger status (highest
    file_seqno) by batch, file name and directory date."""
    open_batches = manifest.where(~F.col("proc_type").eqNullSafe(F.lit(6))).select(
        F.col("file_batch_no").alias("_ob")
    ).distinct()
    rows = manifest.join(open_batches, manifest["file_batch_no"] == open_batches["_ob"], "left_semi")
    latest = file_log.groupBy(
        F.col("file_batch_no").alias("_b"), F.col("raw_file").alias("_f"), F.col("file_dir_date").alias("_d")
    ).agg(F.max(F.struct("file_seqno", "proc_type", "log_end_time", "log_upd_time")).alias("_l"))
    j = rows.join(
        latest,
        (rows["file_batch_no"] == latest["_b"]) & (rows["raw_file"] == latest["_f"]) & (rows["file_dir_date"] == latest["_d"]),
        "left",
    )
    new = F.coalesce(F.col("_l.proc_type"), F.col("proc_type"))
    return j.select(
        *manifest.columns,
        new.cast("int").alias("new_proc_type"),
        F.when(F.col("_l").isNotNull() & (new == 6), F.col("_l.log_end_time")).alias("end_time"),
        F.when(F.col("_l").isNotNull() & (new != 6), F.col("_l.log_upd_time")).alias("upd_time"),
    )


def directory_progress(manifest_status: DataFrame) -> DataFrame:
    """Per directory: files, done (status 6) and open; status 2 when all are done."""
    agg = manifest_status.groupBy("file_batch_no", "file_dir_date", "batch_mk").agg(
        F.count(F.lit(1)).alias("file_cnt"),
        F.sum(F.when(F.col("status") == 6, 1).otherwise(0)).cast("bigint").alias("done_cnt"),
    )
    return agg.select(
        "*",
        (F.col("file_cnt") - F.col("done_cnt")).alias("open_cnt"),
        F.when(F.col("done_cnt") == F.col("file_cnt"), 2).otherwise(1).alias("proc_type"),
    )


def backfill_progress(directories: DataFrame, orders: DataFrame) -> DataFrame:
    """An order is done when its finished days equal end_date - start_date + 1 (> 0)."""
    done = directories.where(F.col("proc_type") == 2).groupBy(F.col("file_batch_no").alias("_b")).agg(
        F.count(F.lit(1)).alias("_done")
    )
    j = orders.join(done, orders["file_batch_no"] == done["_b"], "left")
    want = (F.datediff("end_date", "start_date") + 1).cast("int")
    d = F.coalesce(F.col("_done"), F.lit(0)).cast("bigint")
    return j.select("file_batch_no", d.alias("done_days"), want.alias("want_days"), ((d == want) & (want > 0)).alias("is_done"))


def mark_orders_running(orders: DataFrame, taken: DataFrame, now: dt.datetime) -> DataFrame:
    """The orders table with the taken orders set to running (proc_type 1)."""
    t = taken.select(F.col("file_batch_no").alias("_t")).distinct()
    j = orders.join(t, orders["file_batch_no"] == t["_t"], "left")
    return j.select(
        *[F.when(F.col("_t").isNotNull(), F.lit(1)).otherwise(F.col(c)).alias(c) if c == "proc_type" else F.col(c) for c in orders.columns]
    )
