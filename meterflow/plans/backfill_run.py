"""The backfill job: archived files of the ready orders become curated readings, and the orders are closed.

Every step keeps its state in a table with atomic commits: orders taken, files listed, files ingested, and the status
of files, days and orders. A run that follows a stopped one goes on where that one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow import config as C
from meterflow.operators import backfill as B
from meterflow.plans import workspace as WS
from meterflow.plans.context import Run
from meterflow.plans.deliveries import CuratedDeliveries
from meterflow.sources.versioned import VersionedTable

RUNNING, FINISHED = 1, 2
#: Status of files not ingested yet, and of those with readings that wait for history or master data.
LISTED, WAITING = 1, 5
FILE = ("file_batch_no", "file_dir_date", "delivery_id")


class Backfill:
    """The tables of this job under ``folder``: orders, manifest, days, and those of the ingested files."""

    def __init__(self, spark: SparkSession, root: str, folder: str, settings: C.Settings = C.DEFAULT):
        tables = Run(spark, root, settings).tables
        stored = tables.curated_readings.unionByName(tables.archived_readings, allowMissingColumns=True)
        self.files = CuratedDeliveries(spark, root, f"{folder}/files", settings, stored)
        self.orders = VersionedTable(spark, f"{folder}/orders", "read_group")
        self.manifest = VersionedTable(spark, f"{folder}/manifest", "file_dir_date")
        self.days = VersionedTable(spark, f"{folder}/days", "file_dir_date")

    def run(self, orders: DataFrame, deliveries: DataFrame) -> None:
        """Finish the orders that are still running, then take those that have become ready."""
        if self.orders.exists():
            self._work(deliveries)
        if self._take(orders):
            self._work(deliveries)

    def _take(self, orders: DataFrame) -> bool:
        """Mark the ready orders as running and number them, oldest first, after all earlier ones."""
        new, last = B.ready_orders(orders, None), 0
        if self.orders.exists():
            taken = self.orders.read()
            new = new.join(taken.select("file_batch_no"), "file_batch_no", "left_anti")
            last = taken.agg(F.max("order_no")).collect()[0][0]
        if new.isEmpty():
            return False
        turn = F.row_number().over(Window.orderBy("crtd_time", "file_batch_no")) + F.lit(last)  # orders are few
        self.orders.append(new.withColumns({"order_no": turn, "proc_type": F.lit(RUNNING)}))
        return True

    def _work(self, deliveries: DataFrame) -> None:
        running = self.orders.read().where(F.col("proc_type") == RUNNING)
        days = B.expand_backfill_days(running.withColumn("proc_type", F.lit(0)), None)
        listed = B.backfill_manifest(days, deliveries)
        if self.manifest.exists():
            listed = listed.join(self.manifest.read().select(*FILE), list(FILE), "left_anti")
        if not self.manifest.exists() or not listed.isEmpty():
            # A file can belong to several orders, and is then ingested under several names. Leading zeros keep their order.
            name = F.concat_ws("/", "file_batch_no", F.lpad(F.col("delivery_id").cast("string"), 19, "0"))
            self.manifest.append(listed.withColumn("name", name))
        ordered = self.manifest.read().join(running.select("file_batch_no", "order_no"), "file_batch_no")
        keys = ordered.select("delivery_id", "name", "file_batch_no", "batch_mk", "order_no")
        content = deliveries.drop("file_batch_no", "batch_mk").join(keys, "delivery_id")
        self.files.add(content.drop("delivery_id").withColumnRenamed("name", "delivery_id"))
        self._close(running, days)

    def _close(self, running: DataFrame, days: DataFrame) -> None:
        """Copy the status of files from the ledger. A day is finished when all its files are ingested, an order when all
        its days are. Readings that still wait are released by later master data or history, not by the order."""
        known = self.manifest.read().join(running.select("file_batch_no"), "file_batch_no", "left_semi")
        if self.files.ledger.exists():
            status = self.files.ledger.read().select(F.col("delivery_id").alias("name"), F.col("proc_type").alias("status"))
            known = known.join(status, "name", "left").withColumn("proc_type", F.coalesce("status", "proc_type")).drop("status")
            self.manifest.merge(known.select(*self.manifest.read().columns), FILE)
        status = F.col("proc_type")
        per_day = known.groupBy("file_batch_no", "file_dir_date").agg(
            F.count("*").alias("file_cnt"), F.count_if(status == LISTED).alias("open_cnt"), F.count_if(status == WAITING).alias("waiting_cnt")
        )
        counted = days.select("file_batch_no", "file_dir_date").join(per_day, ["file_batch_no", "file_dir_date"], "left").na.fill(0)
        done = F.when(F.col("open_cnt") == 0, FINISHED).otherwise(RUNNING)
        day_rows = counted.withColumn("proc_type", done)
        if self.days.exists():
            self.days.merge(day_rows, FILE[:2])
        else:
            self.days.append(day_rows)
        open_days = self.days.read().where(F.col("proc_type") == RUNNING).select("file_batch_no")
        finished = running.join(open_days, "file_batch_no", "left_anti").withColumn("proc_type", F.lit(FINISHED))
        self.orders.merge(finished, ["file_batch_no"])

    def report(self) -> DataFrame:
        """Every listed file with the account of its readings."""
        return self.manifest.read().drop("raw_file", "proc_type").join(
            self.files.ledger.read().withColumnRenamed("delivery_id", "name"), "name"
        )


def run_backfill(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each archived file of the ready orders, and how its readings ended. A ``folder`` of an earlier run is continued."""
    tables = Run(spark, root).tables
    job = Backfill(spark, root, folder or WS.new_job_dir(spark, "backfill"))
    job.run(tables.backfill_orders.unionByName(tables.archive_orders), tables.archive_deliveries)
    return job.report().select(
        *FILE, "raw_file", "file_seqno", "proc_type", "total_cnt", "err_cnt", "dup_cnt", "hist_cnt", "stale_cnt", "fnsh_cnt", "wait_cnt"
    )
