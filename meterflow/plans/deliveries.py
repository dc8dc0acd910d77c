"""From delivered files to curated readings, with an account of every file.

A run takes the files that the ledger doesn't hold yet. It first notes them, so that a run that was stopped is
finished with the same files, and writes the ledger last. Every table in between remembers the run's number and
takes its rows once. A rerun without new files therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.operators import quality as Q
from meterflow.plans import curated as CU
from meterflow.plans import ingest as I
from meterflow.plans import workspace as WS
from meterflow.plans.context import Run
from meterflow.sources.versioned import VersionedTable
from meterflow.streaming.cells import ValidatedCells

WRITER = "deliveries"


def delivered_readings(run: Run) -> DataFrame:
    """Typed XML and CSV readings in one shape. ``record_id`` names the place of a reading in its file, and orders
    the readings of a file."""
    shaped = [
        rows.withColumns({"kind": F.lit(kind), "row_pos": F.col(pos).cast("int")}).drop("reading_pos", "findings")
        for rows, kind, pos in ((I.ingest_xml(run), "xml", "reading_pos"), (I.ingest_csv(run), "csv", "row_pos"))
    ]
    rows = shaped[0].unionByName(shaped[1]).withColumn("record_id", F.struct("delivery_id", "row_pos", "time_text"))
    files = run.tables.deliveries
    return rows.join(files.select("delivery_id", "order_no"), "delivery_id") if "order_no" in files.columns else rows


def refused_readings(run: Run) -> DataFrame:
    """(delivery_id, refused_cnt): CSV lines that the gate refuses and XML readings flagged as invalid."""
    lines = I.csv_rows(run).where(F.col("code").isNotNull()).select("delivery_id")
    flagged = I.xml_rows(run).where("rejected_e21001").select("delivery_id")
    return lines.unionByName(flagged).groupBy("delivery_id").agg(F.count("*").alias("refused_cnt"))


def count_outcomes(files: DataFrame, outcomes: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """The ledger rows of ``files`` (their gate status and refused readings) from the outcomes of their readings."""
    warned = (F.size("warn_codes") > 0) | Q.read_time_code(settings).isNotNull()
    counts = outcomes.groupBy(F.col("delivery_id").alias("_d")).agg(
        F.count("*").alias("rows"),
        F.count_if(warned).alias("warn_cnt"),
        F.count_if(F.col("match_cnt") == 1).alias("main_succ_cnt"),
        F.count_if(F.col("match_cnt") != 1).alias("wait_cnt"),
        *[F.count_if(F.col("outcome") == o).alias(c) for o, c in
          (("rejected", "bad_cnt"), ("duplicate", "dup_cnt"), ("late", "hist_cnt"), ("stale", "stale_cnt"), ("accepted", "fnsh_cnt"))],
    )
    joined = files.join(counts, F.col("delivery_id") == F.col("_d"), "left").na.fill(0, [c for c in counts.columns if c != "_d"])
    open_ = (F.col("hist_cnt") > 0) | (F.col("wait_cnt") > 0)
    return joined.select(
        *files.columns[:-2], "gate", "refused_cnt",
        F.when(F.col("gate") != 1, F.col("gate")).when(open_, 5).otherwise(6).cast("int").alias("proc_type"),
        (F.col("rows") + F.col("refused_cnt")).alias("total_cnt"), "warn_cnt", "main_succ_cnt",
        (F.col("bad_cnt") + F.col("refused_cnt")).alias("err_cnt"), "dup_cnt", "hist_cnt", "stale_cnt", "fnsh_cnt", "wait_cnt",
    )


class CuratedDeliveries:
    """The tables of this job under ``folder``. ``stored`` are the readings from before, by default the curated table."""

    def __init__(self, spark: SparkSession, root: str, folder: str, settings: C.Settings = C.DEFAULT, stored: DataFrame | None = None):
        self.spark, self.root, self.folder, self.settings = spark, root, folder.rstrip("/"), settings
        self.stored = Run(spark, root, settings).tables.curated_readings if stored is None else stored
        self.cells = ValidatedCells(spark, self.folder, self.stored, settings)
        self.taken = self._table("taken", "run")
        self.ledger = self._table("ledger", "rec_date")

    def _table(self, name: str, partition: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition)

    def _take(self, deliveries: DataFrame, number: int) -> DataFrame | None:
        """The files of this run: those that a stopped run has noted, else all that are new."""
        if not self.taken.done(WRITER, number):
            new = deliveries.select("delivery_id")
            if self.ledger.exists():
                new = new.join(self.ledger.read().select("delivery_id"), "delivery_id", "left_anti")
            if new.isEmpty():
                return None
            self.taken.append(new.withColumn("run", F.lit(number)), WRITER, number)
        return deliveries.join(self.taken.read([str(number)]), "delivery_id", "left_semi")

    def add(self, deliveries: DataFrame) -> None:
        """Ingest, validate and account for all files that the ledger doesn't hold yet."""
        number = self.ledger.manifest()["version"]
        files = self._take(deliveries, number)
        if files is None:
            return
        run = Run(self.spark, self.root, self.settings, overrides={"deliveries": files})
        if self.ledger.exists():
            numbered = run.tables.file_log.select("raw_file", "file_seqno").unionByName(self.ledger.read().select("raw_file", "file_seqno"))
            run.tables._cache["file_log"] = numbered
        try:
            cells = self.cells.add(delivered_readings(run), WRITER, number)
            decided = self.cells.of(cells)
            own = decided.where(F.col("batch") == number)
            CU.curated_table(self.spark, self.folder, self.stored).merge(CU.current_rows(decided), CU.KEYS)
            self._table("superseded", "read_date").replace(decided.where("is_superseded"), cells, WRITER, number)
            self._table("late", "read_date").append(own.where("outcome = 'late'"), WRITER, number)
            self._table("parked", "read_date").append(own.where("match_cnt <> 1"), WRITER, number)
            rejects = own.where("outcome = 'rejected'").select(
                "delivery_id", "row_pos", "time_text", F.col("reject_code").alias("type_cd"), F.lit(None).cast("string").alias("col_nm"),
                F.lit("error").alias("severity"), "source", "meter_id",
            )
            self._table("findings", "severity").append(I.findings(run).unionByName(rejects), WRITER, number)
            received = run.tables.deliveries.select("delivery_id", F.to_date("rec_time").alias("rec_date"))
            gates = I.file_gates(run).withColumnRenamed("proc_type", "gate").join(received, "delivery_id")
            new = gates.join(refused_readings(run), "delivery_id", "left").na.fill(0, ["refused_cnt"])
            columns = ["delivery_id", "rec_date", "raw_file", "file_seqno", "gate", "refused_cnt"]
            files = new.select(*columns)
            if self.ledger.exists():  # readings of earlier files may have got another outcome
                again = self.ledger.read().join(decided.select("delivery_id").distinct(), "delivery_id", "left_semi")
                files = files.unionByName(again.select(*columns))
            outcomes = self.cells.outcomes.read().join(files.select("delivery_id"), "delivery_id", "left_semi")
            self.ledger.merge(count_outcomes(files, outcomes, self.settings), ["delivery_id"], WRITER, number)
            cells.unpersist()
        finally:
            run.release()


def _curated(spark: SparkSession, root: str, folder: str | None) -> CuratedDeliveries:
    job = CuratedDeliveries(spark, root, folder or WS.new_job_dir(spark, "deliveries"))
    job.add(Run(spark, root).tables.deliveries)
    return job


def curate_deliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every reading of the accepted files with its outcome. A ``folder`` of an earlier run is continued."""
    return _curated(spark, root, folder).cells.outcomes.read().select(
        "kind", "delivery_id", "row_pos", "time_text", "raw_file", "file_seqno", "source", "meter_id", "fan_id", "read_time",
        "rec_no", "comment", "interval", "note", *C.MEASURES, "rt_count", "msg_time", "rec_time", "family", "match_cnt", "sdp_id",
        "outcome", "version",
    )


def delivery_ledger(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every delivered file with its status and how each of its readings ended."""
    return _curated(spark, root, folder).ledger.read().select(
        "delivery_id", "raw_file", "file_seqno", "proc_type", "total_cnt", "warn_cnt", "main_succ_cnt", "err_cnt", "dup_cnt", "hist_cnt",
        "stale_cnt", "fnsh_cnt", "wait_cnt",
    )
