"""Backfill jobs: plan archived directories, load context, list and track files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import backfill as B
from meterflow.plans.context import Run


def days(run: Run, limit: int | None = None) -> DataFrame:
    return B.expand_backfill_days(run.tables.backfill_orders, run.settings.read_group, limit)


def expand_backfill_days(spark: SparkSession, root: str) -> DataFrame:
    return days(Run(spark, root)).select("file_batch_no", "file_dir_date", "file_dir_ym", "dir_path", "batch_mk")


def backfill_context(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return B.backfill_context(run.tables.backfill_orders, run.tables.curated_readings, run.settings.read_group).select(
        "meter_id", "read_group", "read_time", "version"
    )


def manifest(run: Run) -> DataFrame:
    return B.backfill_manifest(days(run), run.tables.deliveries)


def backfill_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest(Run(spark, root))


def backfill_planning(spark: SparkSession, root: str) -> DataFrame:
    return manifest(Run(spark, root)).select("file_batch_no", "file_dir_date", "delivery_id", "raw_file", "proc_type")


def synced(run: Run) -> DataFrame:
    return B.sync_backfill_files(run.tables.backfill_files, run.tables.file_log)


def sync_backfill_files(spark: SparkSession, root: str) -> DataFrame:
    return synced(Run(spark, root)).select("file_batch_no", "raw_file", "file_dir_date", "new_proc_type", "end_time", "upd_time")


def directories(run: Run) -> DataFrame:
    """Manifest rows with their current status: synced status for open batches, else their own."""
    s = synced(run).select(
        F.col("file_batch_no").alias("_b"),
        F.col("raw_file").alias("_f"),
        F.col("file_dir_date").alias("_d"),
        "new_proc_type",
    )
    m = run.tables.backfill_files
    j = m.join(s, (m["file_batch_no"] == s["_b"]) & (m["raw_file"] == s["_f"]) & (m["file_dir_date"] == s["_d"]), "left")
    status = j.select(*m.columns, F.coalesce("new_proc_type", "proc_type").alias("status"))
    return B.directory_progress(status)


def directory_progress(spark: SparkSession, root: str) -> DataFrame:
    return directories(Run(spark, root))


def backfill_progress(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return B.backfill_progress(directories(run), run.tables.backfill_orders)


def backfill_tracking(spark: SparkSession, root: str) -> DataFrame:
    return backfill_progress(spark, root)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# backfill jobs above, with the default read group LP and no order limit.

BACKFILL_DAYS_SQL = """
WITH o AS (
  SELECT * FROM backfill_orders
  WHERE enable_mk = 1 AND proc_type = 0 AND upper(read_group) = 'LP' AND end_date >= start_date
), d AS (
  SELECT o.*, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM o
)
SELECT file_batch_no, day AS file_dir_date, CAST(date_trunc('month', day) AS DATE) AS file_dir_ym,
       CASE WHEN bucket_nm IS NULL THEN path_nm || strftime(day, '%Y/%m/%d/')
            ELSE bucket_nm || '/' || lower(read_group) || '/' || strftime(day, '%Y/%m/%d/') END AS dir_path,
       batch_mk
FROM d
"""

BACKFILL_CONTEXT_SQL = """
WITH o AS (
  SELECT upper(read_group) AS grp, CAST(start_date AS TIMESTAMP) AS s
  FROM backfill_orders
  WHERE enable_mk = 1 AND proc_type = 0 AND upper(read_group) = 'LP' AND end_date >= start_date
)
SELECT DISTINCT c.meter_id, c.read_group, c.read_time, c.version
FROM curated_readings c JOIN o ON c.read_group = o.grp
 AND c.read_time BETWEEN o.s - INTERVAL 7 DAY + INTERVAL 15 MINUTE AND o.s + INTERVAL 1 DAY
"""

_SYNCED_SQL = """
  open_rows AS (
    SELECT f.* FROM backfill_files f
    WHERE f.file_batch_no IN (SELECT file_batch_no FROM backfill_files WHERE proc_type <> 6)
  ), latest AS (
    SELECT *, row_number() OVER (PARTITION BY file_batch_no, raw_file, file_dir_date ORDER BY file_seqno DESC) AS rn
    FROM file_log
  ), synced AS (
    SELECT r.file_batch_no, r.raw_file, r.file_dir_date,
           COALESCE(l.proc_type, r.proc_type) AS new_proc_type,
           CASE WHEN COALESCE(l.proc_type, r.proc_type) = 6 THEN l.log_end_time END AS end_time,
           CASE WHEN COALESCE(l.proc_type, r.proc_type) <> 6 THEN l.log_upd_time END AS upd_time
    FROM open_rows r LEFT JOIN latest l
      ON l.rn = 1 AND l.file_batch_no = r.file_batch_no AND l.raw_file = r.raw_file
     AND l.file_dir_date = r.file_dir_date
  )"""

SYNC_BACKFILL_FILES_SQL = "WITH" + _SYNCED_SQL + "\nSELECT * FROM synced\n"

_DIRECTORIES_SQL = _SYNCED_SQL + """, status AS (
    SELECT f.file_batch_no, f.file_dir_date, f.batch_mk, COALESCE(s.new_proc_type, f.proc_type) AS st
    FROM backfill_files f LEFT JOIN synced s
      ON s.file_batch_no = f.file_batch_no AND s.raw_file = f.raw_file AND s.file_dir_date = f.file_dir_date
  ), dirs AS (
    SELECT file_batch_no, file_dir_date, batch_mk, count(*) AS file_cnt,
           count(*) FILTER (WHERE st = 6) AS done_cnt, count(*) FILTER (WHERE st <> 6 OR st IS NULL) AS open_cnt
    FROM status GROUP BY file_batch_no, file_dir_date, batch_mk
  )"""

DIRECTORY_PROGRESS_SQL = "WITH" + _DIRECTORIES_SQL + """
SELECT *, CASE WHEN done_cnt = file_cnt THEN 2 ELSE 1 END AS proc_type FROM dirs
"""

BACKFILL_PROGRESS_SQL = "WITH" + _DIRECTORIES_SQL + """
SELECT o.file_batch_no,
       (SELECT count(*) FROM dirs d WHERE d.file_batch_no = o.file_batch_no AND d.done_cnt = d.file_cnt) AS done_days,
       CAST(date_diff('day', o.start_date, o.end_date) + 1 AS INTEGER) AS want_days,
       (SELECT count(*) FROM dirs d WHERE d.file_batch_no = o.file_batch_no AND d.done_cnt = d.file_cnt)
         = date_diff('day', o.start_date, o.end_date) + 1
       AND date_diff('day', o.start_date, o.end_date) + 1 > 0 AS is_done
FROM backfill_orders o
"""

# The tracking job's output rows are those of the order progress.
BACKFILL_TRACKING_SQL = BACKFILL_PROGRESS_SQL
