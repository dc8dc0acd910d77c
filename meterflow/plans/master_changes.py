"""Late changes to the master data, and the parked readings that they release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import master as M
from meterflow.operators.changes import latest
from meterflow.plans import workspace as WS
from meterflow.plans.context import Run
from meterflow.plans.master import MASTER_MATCH_SQL
from meterflow.sources.versioned import VersionedTable, same

POINT_KEY = ("sdp_id", "sdp_start_time")
ORDER = ("changed_at", "change_id")
SLOTS = 32


class ParkedReadings:
    """Readings without a unique service point, under ``folder``, with every version of the master data.

    A batch of changes looks again at the readings of those meters only that any version of the changed rows names.
    All versions stay known, so changes may come in any order, and twice. A later change can also park a reading
    again; so released ones stay in the table, marked by their ``state``, until validation has taken them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = VersionedTable(spark, f"{folder}/service_point_versions", "slot")
        self.points = VersionedTable(spark, f"{folder}/service_points", "pwr_co_id")
        self.parked = VersionedTable(spark, f"{folder}/parked", "read_date")

    def _add_versions(self, rows: DataFrame, writer: str, number: int) -> None:
        slot = F.pmod(F.crc32(F.col("sdp_id").cast("binary")), F.lit(SLOTS)).cast("int")
        self.versions.append(rows.withColumn("slot", slot), writer, number)

    def start(self, points: DataFrame, enriched: DataFrame) -> None:
        """Park what has no or several matches in ``points``. To repeat the call changes nothing."""
        none = {"changed_at": F.lit(None).cast("timestamp_ntz"), "change_id": F.lit(None).cast("long")}
        self._add_versions(points.withColumns(none), "start", 0)
        waiting = enriched.where(F.col("match_cnt") != 1)
        self.parked.append(waiting.withColumns({"old_match_cnt": F.col("match_cnt"), "state": F.lit("parked")}), "start", 0)

    def apply(self, changes: DataFrame, number: int) -> None:
        """Merge a batch of changes and match the readings of their meters again."""
        self._add_versions(changes, "changes", number)
        if self.parked.done("changes", number):
            return
        versions = self.versions.read()
        newest = latest(versions, POINT_KEY, ORDER)
        self.points.overwrite(newest.drop("slot", *ORDER))
        keys = changes.select(*[F.col(c).alias(f"_k_{c}") for c in POINT_KEY]).distinct()
        meters = versions.join(keys, same(versions, keys, POINT_KEY), "left_semi").select("meter_id").distinct()
        affected = self.parked.read().join(meters, "meter_id", "left_semi")
        again = M.release_parked(affected, M.master_intervals(newest))
        again = again.withColumn("state", F.when(F.col("released"), "released").otherwise("parked")).drop("released")
        self.parked.merge(again, ["record_id"], "changes", number)


def apply_master_changes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every reading that the service points alone would park, and how it matches after their late changes."""
    run = Run(spark, root)
    job = ParkedReadings(spark, folder or WS.new_job_dir(spark, "master_changes"))
    try:
        job.start(run.tables.service_points, run.enriched)
        job.apply(run.tables.service_point_changes, 0)
    finally:
        run.release()
    return job.parked.read().select("record_id", "old_match_cnt", "match_cnt", "state", "sdp_id", "cust_id", "ratio")


# Reference SQL (DuckDB dialect): the master match before and after the newest version of each row is in place.
MASTER_CHANGES_SQL = f"""
WITH before AS MATERIALIZED (SELECT record_id, match_cnt FROM ({MASTER_MATCH_SQL})),
service_points AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, NULL AS changed_at, NULL AS change_id FROM main.service_points UNION ALL BY NAME SELECT * FROM service_point_changes
  ) QUALIFY row_number() OVER (PARTITION BY sdp_id, sdp_start_time ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
)
SELECT b.record_id, b.match_cnt AS old_match_cnt, a.match_cnt, CASE WHEN a.match_cnt = 1 THEN 'released' ELSE 'parked' END AS state,
       a.sdp_id, a.cust_id, a.ratio
FROM before b JOIN ({MASTER_MATCH_SQL}) a USING (record_id) WHERE b.match_cnt <> 1
"""
