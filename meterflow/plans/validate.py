"""Validation jobs over the raw reading feed and the stored curated table.

Each function takes a SparkSession and the folder holding the tables and returns
the DataFrame of one step; the steps share one ``Run`` so a composed job plans
the feed decoding and validation once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.functions import columns as X
from meterflow.operators import quality as Q
from meterflow.operators import stats as ST
from meterflow.plans import feed_sql
from meterflow.plans.context import Run
from meterflow.plans.master import MASTER_MATCH_SQL
from meterflow.sources import feed as FD


def decode_raw_records(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).raw_records


def check_formats(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).feed.select(
        "record_id",
        "meter_id",
        "read_time",
        "rec_no",
        "comment",
        "interval",
        "note",
        "del_kwh",
        "del_kvarh_lag",
        "rt_count",
        "rec_time",
        "msg_time",
        "warn_codes",
    )


def repair_overflow(spark: SparkSession, root: str) -> DataFrame:
    return FD.repair_overflow(Run(spark, root).raw_records)


def check_read_times(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_read_times(Run(spark, root).feed)


def reject_readings(spark: SparkSession, root: str) -> DataFrame:
    return Q.reject_readings(Run(spark, root).feed)


def reading_calendar(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).feed.select("record_id", "read_date", "meter_type", "read_time_bias")


def route_family(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).feed.select("record_id", "family")


def route_late(spark: SparkSession, root: str) -> DataFrame:
    return Q.route_late(Run(spark, root).feed)


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).validation["dup_flags"]


def _candidates(run: Run, family: str) -> DataFrame:
    v = run.versions
    return v.where(F.col("is_feed") & (F.col("family") == family)).select(
        "record_id",
        F.when(F.col("won"), F.lit("won")).otherwise(F.lit("stale")).alias("outcome"),
        F.when(F.col("won"), F.col("version")).alias("version"),
    )


def version_lp(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(Run(spark, root), C.LP)


def version_lpi(spark: SparkSession, root: str) -> DataFrame:
    return _candidates(Run(spark, root), C.LPI)


def split_versions(spark: SparkSession, root: str) -> DataFrame:
    return Run(spark, root).split.select("target", "family", "meter_id", "read_time", "version", "record_id", "del_kwh")


def collisions(run: Run) -> DataFrame:
    return run.versions.where(F.col("collision"))


def find_meter_collisions(spark: SparkSession, root: str) -> DataFrame:
    return collisions(Run(spark, root)).select("record_id", "meter_id", "read_time", "data_no", "rec_no", "del_kwh")


COLLISION_KEY = ["source", "meter_type", "meter_id", "read_time", "read_time_bias", "data_no", "rec_no", "del_kwh", "interval", "note"]


def collision_rows(run: Run) -> DataFrame:
    return collisions(run).select(
        *[c for c in collisions(run).columns if c not in ("meter_type", "read_time_bias")],
        X.meter_type("meter_id").alias("meter_type"),
        X.business_day("read_time").alias("read_time_bias"),
    )


def append_new_collisions(spark: SparkSession, root: str) -> DataFrame:
    """New collision rows against an empty log (the first run of the log)."""
    run = Run(spark, root)
    delta = collision_rows(run).select(*COLLISION_KEY)
    empty_log = delta.limit(0)
    return ST.append_new_rows(empty_log, delta, COLLISION_KEY)


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    o = Run(spark, root).outcomes
    return o.select("record_id", "family", "outcome", "version", "collision")


def apply_rules(spark: SparkSession, root: str) -> DataFrame:
    """The feed with the stored-length rules added as user rules (code W_LEN)."""
    feed = Run(spark, root).feed
    out = Q.apply_rules(feed, Q.length_rules())
    return out.select("record_id", "meter_id", "rule_warnings", "rule_reject")


def warnings(run: Run, readings: DataFrame | None = None) -> DataFrame:
    """One row per field warning: format checks, overflow repairs, read-time checks.

    A job that keeps the typed ``readings`` for other steps passes them, so the feed is decoded once."""
    f = (run.feed if readings is None else readings).select(
        "record_id",
        "rt_count",
        "meter_id",
        "read_time",
        "raw_file",
        "file_seqno",
        F.concat(
            "warn_codes",
            "overflow_codes",
            F.filter(
                F.array(F.struct(Q.read_time_code(run.settings).alias("type_cd"), F.lit("read_time").alias("col_nm"))),
                lambda w: w["type_cd"].isNotNull(),
            ),
        ).alias("w"),
    )
    return f.select("*", F.explode("w").alias("x")).select(
        "record_id", "x.type_cd", "x.col_nm", "rt_count", "meter_id", "read_time", "raw_file", "file_seqno"
    )


def errors(run: Run) -> DataFrame:
    c = run.validation["classified"]
    rejects = c.where(F.col("reject_code").isNotNull()).select(
        "record_id", F.col("reject_code").alias("type_cd"), F.lit("validate").alias("stage"), *_LINEAGE
    )
    master = c.where(F.col("master_finding").isNotNull()).select(
        "record_id", F.col("master_finding").alias("type_cd"), F.lit("master").alias("stage"), *_LINEAGE
    )
    return rejects.unionByName(master)


_LINEAGE = ["file_type", "raw_gzfile", "raw_file", "rec_time", "file_path", "file_seqno", "source", "read_group", "meter_id", "read_time"]


def error_log(spark: SparkSession, root: str) -> DataFrame:
    return errors(Run(spark, root)).select(
        "record_id", "type_cd", "stage", "raw_file", "file_seqno", "source", "meter_id", "read_time"
    )


def warning_log(spark: SparkSession, root: str) -> DataFrame:
    return warnings(Run(spark, root)).select("record_id", "type_cd", "col_nm", "rt_count", "meter_id", "read_time")


def file_quality_report(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    rows = warnings(run, run.enriched).select("record_id", "type_cd", "raw_file", "file_seqno").unionByName(
        errors(run).select("record_id", "type_cd", "raw_file", "file_seqno")
    )
    return rows.groupBy("raw_file", "file_seqno", "type_cd").agg(
        F.count(F.lit(1)).alias("finding_cnt"), F.count_distinct("record_id").alias("reading_cnt")
    )


def _count(outcome: str) -> F.Column:
    return F.sum(F.when(F.col("outcome") == outcome, 1).otherwise(0)).cast("bigint")


def meter_quality_report(spark: SparkSession, root: str) -> DataFrame:
    o = Run(spark, root).outcomes
    return o.groupBy("meter_id", "read_time_bias").agg(
        F.count(F.lit(1)).alias("total_cnt"),
        _count("accepted").alias("accepted_cnt"),
        _count("duplicate").alias("duplicate_cnt"),
        _count("rejected").alias("rejected_cnt"),
        _count("late").alias("late_cnt"),
        _count("stale").alias("stale_cnt"),
        F.sum(F.when(F.col("collision"), 1).otherwise(0)).cast("bigint").alias("collision_cnt"),
    )


def source_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source and business day: readings by outcome and the accepted current energy."""
    o = Run(spark, root).outcomes.where(F.col("read_time_bias").isNotNull())
    current_kwh = F.when((F.col("outcome") == "accepted") & F.col("is_current"), F.col("del_kwh"))
    return o.groupBy("source", "read_time_bias").agg(
        _count("accepted").alias("accepted_cnt"),
        _count("duplicate").alias("duplicate_cnt"),
        _count("rejected").alias("rejected_cnt"),
        _count("late").alias("late_cnt"),
        _count("stale").alias("stale_cnt"),
        F.sum(current_kwh).cast("decimal(38,4)").alias("del_kwh_total"),
    )


def duplicate_rows(run: Run) -> DataFrame:
    return run.one_pass["outcomes"].where(F.col("outcome") == "duplicate")


def duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    return ST.duplicate_stats(duplicate_rows(Run(spark, root)))


def merge_duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return ST.merge_duplicate_stats(run.tables.duplicate_counts, ST.duplicate_stats(duplicate_rows(run)))


def accepted(run: Run) -> DataFrame:
    """Accepted readings with the columns that tell missing days. They are read twice, so these few are kept."""
    if "accepted" not in run.__dict__:
        rows = run.one_pass["outcomes"].where(F.col("outcome") == "accepted")
        run.__dict__["accepted"] = rows.select(
            "record_id", "family", "source", "read_group", "meter_type", "meter_id", "read_time", "rec_no"
        ).persist(StorageLevel.MEMORY_AND_DISK)
    return run.__dict__["accepted"]


def missing_days(run: Run) -> DataFrame:
    acc = accepted(run)
    lp = acc.where(F.col("family") == C.LP)
    return ST.find_missing_days(lp, run.tables.curated_readings, acc)


def find_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return missing_days(Run(spark, root)).select("record_id", "meter_id", "read_time", "miss_read_date")


def missing_day_stats(spark: SparkSession, root: str) -> DataFrame:
    m = missing_days(Run(spark, root)).withColumn("read_group", F.col("family"))
    return ST.missing_day_stats(m)


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# feed jobs above, built on the decoding in ``feed_sql``.
RAW_RECORDS_SQL = feed_sql.RAW_RECORDS_SQL
READING_CALENDAR_SQL = feed_sql.CALENDAR_SQL
TYPED_FEED_SQL = feed_sql.TYPED_FEED_SQL


FAMILY_SQL = f"""
SELECT record_id, CASE WHEN source = '{C.TMAP_SOURCE}' THEN 'LPI' ELSE 'LP' END AS family
FROM ({RAW_RECORDS_SQL})
"""


READ_TIME_WARNINGS_SQL = f"""
SELECT record_id,
  CASE WHEN read_time > TIMESTAMP '2024-03-17 00:00:00' THEN 'W21001'
       WHEN source = 'HES-DAS20180705'
        AND read_time BETWEEN TIMESTAMP '2023-01-19 00:00:00' AND TIMESTAMP '2023-01-21 00:00:00' THEN 'W24001'
       WHEN rec_time IS NOT NULL AND read_time > rec_time THEN 'W21002' END AS code
FROM ({TYPED_FEED_SQL}) WHERE read_time IS NOT NULL
"""

LATENESS_SQL = f"""
SELECT record_id, read_time <= TIMESTAMP '2024-03-10 00:00:00' AND hist_mk <> 1 AS is_late
FROM ({TYPED_FEED_SQL}) WHERE read_time IS NOT NULL
"""

REJECT_RULES_SQL = f"""
SELECT record_id,
  CASE WHEN read_time IS NULL THEN 'E20001'
       WHEN minute(read_time) % 15 <> 0 THEN 'E20002'
       WHEN CAST(read_time AS DATE) > DATE '2024-03-18' THEN 'E20003'
       WHEN rt_count IS NULL OR rt_count NOT IN (2, 6) THEN 'E20004'
       WHEN del_kwh IS NULL THEN 'E20005'
       WHEN meter_id IS NULL THEN 'E20006'
       WHEN read_time < TIMESTAMP '2018-01-01 00:00:00' THEN 'E20007'
       WHEN source = '{C.TMAP_SOURCE}' AND "interval" = 1 AND note = 1
        AND coalesce(comment, 0) NOT BETWEEN 0 AND 4 THEN 'E20012' END AS code
FROM ({TYPED_FEED_SQL})
"""

DUPLICATE_FLAGS_SQL = f"""
WITH typed AS (
  SELECT t.*, CASE WHEN t.source = '{C.TMAP_SOURCE}' THEN 'LPI' ELSE 'LP' END AS family,
         r.raw_file, {feed_sql.int_sql('r.file_seqno')} AS file_seqno, {feed_sql.int_sql('r.rec_no')} AS rec_no,
         {feed_sql.time_sql('r.msg_time')} AS msg_time
  FROM ({TYPED_FEED_SQL}) t JOIN ({RAW_RECORDS_SQL}) r USING (record_id)
), feed AS (
  SELECT record_id, 1 AS is_feed, meter_id, read_time, "interval", note,
         CASE WHEN family = 'LPI' THEN comment ELSE rec_no END AS rec_key,
         rec_time, msg_time, raw_file, file_seqno, code IS NULL AS valid
  FROM typed JOIN ({REJECT_RULES_SQL}) USING (record_id)
  WHERE meter_id IS NOT NULL AND read_time IS NOT NULL
    AND NOT (read_time <= TIMESTAMP '2024-03-10 00:00:00' AND hist_mk <> 1)
), stored AS (
  SELECT CAST(NULL AS BIGINT) AS record_id, 0 AS is_feed, meter_id, read_time, "interval", note,
         CASE WHEN upper(read_group) = 'LPI' THEN comment ELSE rec_no END AS rec_key,
         rec_time, msg_time, raw_file, file_seqno, true AS valid
  FROM curated_readings
), pop AS (
  SELECT *, row_number() OVER (ORDER BY is_feed, rec_time NULLS FIRST, msg_time NULLS FIRST,
         raw_file NULLS FIRST, file_seqno NULLS FIRST, record_id NULLS FIRST) AS arrival
  FROM (SELECT * FROM feed UNION ALL SELECT * FROM stored)
)
SELECT record_id, is_duplicate FROM (
  SELECT record_id, is_feed,
    coalesce(min(CASE WHEN valid THEN arrival END)
             OVER (PARTITION BY meter_id, read_time, rec_key, "interval", note) < arrival, false) AS is_duplicate
  FROM pop
) WHERE is_feed = 1
"""


def _version_sql(family: str) -> str:
    """The version rule of one family as a sequential fold (recursive CTE) over the
    candidates of each (meter, time) in arrival order, starting from the stored row."""
    if family == C.LPI:
        beats = "coalesce(c.comment, 0) > coalesce(f.cur_cmt, 0)"
    else:
        beats = "coalesce(c.msg_time > f.cur_msg, false) OR coalesce(c.rec_time > f.cur_rec, false)"
    return f"""
WITH RECURSIVE typed AS (
  SELECT t.record_id, t.meter_id, t.read_time, t.rec_time, t.comment,
         CASE WHEN t.source = '{C.TMAP_SOURCE}' THEN 'LPI' ELSE 'LP' END AS family,
         r.raw_file, {feed_sql.int_sql('r.file_seqno')} AS file_seqno, {feed_sql.time_sql('r.msg_time')} AS msg_time
  FROM ({TYPED_FEED_SQL}) t JOIN ({RAW_RECORDS_SQL}) r USING (record_id)
), cand AS (
  SELECT t.*, row_number() OVER (PARTITION BY meter_id, read_time ORDER BY rec_time NULLS FIRST,
         msg_time NULLS FIRST, raw_file NULLS FIRST, file_seqno NULLS FIRST, record_id) AS k
  FROM typed t JOIN ({DUPLICATE_FLAGS_SQL}) d USING (record_id) JOIN ({REJECT_RULES_SQL}) j USING (record_id)
  WHERE t.family = '{family}' AND NOT d.is_duplicate AND j.code IS NULL
), start AS (
  SELECT k0.meter_id, k0.read_time, s.meter_id IS NOT NULL AS has, s.version AS ver,
         s.msg_time AS cur_msg, s.rec_time AS cur_rec, s.comment AS cur_cmt
  FROM (SELECT DISTINCT meter_id, read_time FROM cand) k0
  LEFT JOIN curated_readings s
    ON s.meter_id = k0.meter_id AND s.read_time = k0.read_time AND upper(s.read_group) = '{family}'
), fold AS (
  SELECT meter_id, read_time, 0 AS k, CAST(NULL AS BIGINT) AS record_id, false AS won,
         has, ver, cur_msg, cur_rec, cur_cmt
  FROM start
  UNION ALL
  SELECT f.meter_id, f.read_time, c.k, c.record_id, w.won,
         f.has OR w.won,
         CASE WHEN w.won THEN (CASE WHEN f.has THEN f.ver + 1 ELSE 1 END) ELSE f.ver END,
         CASE WHEN w.won THEN c.msg_time ELSE f.cur_msg END,
         CASE WHEN w.won THEN c.rec_time ELSE f.cur_rec END,
         CASE WHEN w.won THEN c.comment ELSE f.cur_cmt END
  FROM fold f JOIN cand c ON c.meter_id = f.meter_id AND c.read_time = f.read_time AND c.k = f.k + 1,
       LATERAL (SELECT (NOT f.has) OR ({beats}) AS won) w
)
SELECT record_id, CASE WHEN won THEN 'won' ELSE 'stale' END AS outcome,
       CASE WHEN won THEN ver END AS version
FROM fold WHERE k > 0
"""


VERSION_LP_SQL = _version_sql(C.LP)
VERSION_LPI_SQL = _version_sql(C.LPI)


FEED_OUTCOMES_SQL = f"""
WITH cal AS ({READING_CALENDAR_SQL}),
late AS ({LATENESS_SQL}),
dup AS ({DUPLICATE_FLAGS_SQL}),
rej AS ({REJECT_RULES_SQL}),
ver AS (SELECT * FROM ({VERSION_LP_SQL}) UNION ALL SELECT * FROM ({VERSION_LPI_SQL})),
raw AS ({RAW_RECORDS_SQL})
SELECT r.record_id, r.source, r.read_group, c.read_date, c.meter_type, c.read_time_bias,
       {feed_sql.measure_value_sql('r.del_kwh')} AS del_kwh, {feed_sql.int_sql('r.rec_no')} AS rec_no,
       {feed_sql.int_sql('r.file_seqno')} AS file_seqno, {feed_sql.time_sql('r.msg_time')} AS msg_time, r.raw_file,
       CASE WHEN coalesce(l.is_late, false) THEN 'late'
            WHEN d.record_id IS NULL THEN 'rejected'
            WHEN d.is_duplicate THEN 'duplicate'
            WHEN j.code IS NOT NULL THEN 'rejected'
            WHEN v.outcome = 'won' THEN 'accepted' ELSE 'stale' END AS outcome,
       v.version, f.family, t.meter_id, t.read_time, t.rec_time, t."interval"
FROM raw r
JOIN cal c USING (record_id)
JOIN ({TYPED_FEED_SQL}) t USING (record_id)
JOIN ({FAMILY_SQL}) f USING (record_id)
JOIN rej j USING (record_id)
LEFT JOIN late l USING (record_id)
LEFT JOIN dup d USING (record_id)
LEFT JOIN ver v USING (record_id)
"""

SOURCE_DAY_SUMMARY_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}),
current AS (
  SELECT record_id FROM (
    SELECT record_id, version, max(version) OVER (PARTITION BY family, meter_id, read_time) AS top
    FROM rows WHERE outcome = 'accepted') WHERE version = top
)
SELECT source, read_time_bias,
  count(*) FILTER (WHERE outcome = 'accepted') AS accepted_cnt,
  count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate_cnt,
  count(*) FILTER (WHERE outcome = 'rejected') AS rejected_cnt,
  count(*) FILTER (WHERE outcome = 'late') AS late_cnt,
  count(*) FILTER (WHERE outcome = 'stale') AS stale_cnt,
  CAST(sum(del_kwh) FILTER (WHERE record_id IN (SELECT record_id FROM current)) AS DECIMAL(38,4)) AS del_kwh_total
FROM rows WHERE read_time_bias IS NOT NULL
GROUP BY source, read_time_bias
"""

COLLISIONS_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}),
acc AS (
  SELECT record_id, 1 AS is_feed, meter_id, read_time, rec_no, del_kwh, rec_time, msg_time, raw_file, file_seqno
  FROM rows WHERE family = 'LP' AND outcome IN ('accepted', 'stale')
  UNION ALL
  SELECT NULL, 0, meter_id, read_time, rec_no, del_kwh, rec_time, msg_time, raw_file, file_seqno
  FROM curated_readings WHERE upper(read_group) = 'LP'
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, read_time ORDER BY is_feed, rec_time NULLS FIRST,
         msg_time NULLS FIRST, raw_file NULLS FIRST, file_seqno NULLS FIRST, record_id NULLS FIRST) AS k
  FROM acc
), hits AS (
  SELECT o.* FROM ordered o
  WHERE o.is_feed = 1 AND EXISTS (
    SELECT 1 FROM ordered e WHERE e.meter_id = o.meter_id AND e.read_time = o.read_time AND e.k < o.k
      AND e.rec_no IS DISTINCT FROM o.rec_no AND e.del_kwh IS DISTINCT FROM o.del_kwh)
)
SELECT record_id, meter_id, read_time,
       CAST(row_number() OVER (PARTITION BY meter_id, read_time ORDER BY k) AS INTEGER) AS data_no, rec_no, del_kwh
FROM hits
"""

VALIDATION_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}), col AS ({COLLISIONS_SQL})
SELECT r.record_id, r.family, r.outcome, CASE WHEN r.outcome = 'accepted' THEN r.version END AS version,
       c.record_id IS NOT NULL AS collision
FROM rows r LEFT JOIN col c USING (record_id)
"""

METER_QUALITY_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}), col AS ({COLLISIONS_SQL})
SELECT r.meter_id, r.read_time_bias, count(*) AS total_cnt,
  count(*) FILTER (WHERE outcome = 'accepted') AS accepted_cnt,
  count(*) FILTER (WHERE outcome = 'duplicate') AS duplicate_cnt,
  count(*) FILTER (WHERE outcome = 'rejected') AS rejected_cnt,
  count(*) FILTER (WHERE outcome = 'late') AS late_cnt,
  count(*) FILTER (WHERE outcome = 'stale') AS stale_cnt,
  count(c.record_id) AS collision_cnt
FROM rows r LEFT JOIN col c USING (record_id)
GROUP BY r.meter_id, r.read_time_bias
"""

DUPLICATE_STATS_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL})
SELECT source, read_group, meter_type, meter_id, read_time, read_time_bias, count(*) AS dup_cnt,
       min(rec_time) AS first_seen, max(rec_time) AS last_seen
FROM rows WHERE outcome = 'duplicate'
GROUP BY source, read_group, meter_type, meter_id, read_time, read_time_bias
"""

MISSING_DAYS_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}),
acc AS (SELECT * FROM rows WHERE outcome = 'accepted')
SELECT a.record_id, a.meter_id, a.read_time, a.read_date - 1 AS miss_read_date
FROM acc a
WHERE a.family = 'LP' AND NOT coalesce(a.rec_no < 97, false)
  AND NOT EXISTS (SELECT 1 FROM curated_readings c
                  WHERE c.meter_id = a.meter_id AND CAST(c.read_time AS DATE) = a.read_date - 1)
  AND NOT EXISTS (SELECT 1 FROM acc b WHERE b.meter_id = a.meter_id AND b.read_date = a.read_date - 1)
"""

ERROR_LOG_SQL = f"""
WITH raw AS ({RAW_RECORDS_SQL}), t AS ({TYPED_FEED_SQL}), j AS ({REJECT_RULES_SQL}),
m AS (SELECT record_id, finding FROM ({MASTER_MATCH_SQL})),
lineage AS (
  SELECT r.record_id, r.raw_file, {feed_sql.int_sql('r.file_seqno')} AS file_seqno, r.source, t.meter_id, t.read_time
  FROM raw r JOIN t USING (record_id)
)
SELECT l.record_id, j.code AS type_cd, 'validate' AS stage, l.raw_file, l.file_seqno, l.source, l.meter_id, l.read_time
FROM lineage l JOIN j USING (record_id) WHERE j.code IS NOT NULL
UNION ALL
SELECT l.record_id, m.finding, 'master', l.raw_file, l.file_seqno, l.source, l.meter_id, l.read_time
FROM lineage l JOIN m USING (record_id) WHERE m.finding IS NOT NULL
"""

SPLIT_VERSIONS_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}),
win AS (SELECT family, meter_id, read_time, version, record_id, del_kwh FROM rows WHERE outcome = 'accepted'),
stored AS (
  SELECT upper(read_group) AS family, meter_id, read_time, version, CAST(NULL AS BIGINT) AS record_id, del_kwh
  FROM curated_readings
),
top AS (SELECT family, meter_id, read_time, max(version) AS v FROM win GROUP BY family, meter_id, read_time)
SELECT CASE WHEN w.version = t.v THEN 'current' ELSE 'superseded' END AS target, w.*
FROM win w JOIN top t USING (family, meter_id, read_time)
UNION ALL
SELECT CASE WHEN t.v IS NULL THEN 'current' ELSE 'superseded' END AS target, s.*
FROM stored s LEFT JOIN top t USING (family, meter_id, read_time)
"""

OVERFLOW_REPAIR_SQL = "\nUNION ALL\n".join(
    f"""SELECT record_id, '{m}' AS measure,
       CAST((floor(w * 10000) / 10000) % 100000 AS DECIMAL(18,4)) AS value,
       CASE WHEN w >= 100000 OR w <> floor(w * 10000) / 10000 THEN 'W21010' END AS code
FROM (SELECT record_id, TRY_CAST({m} AS DECIMAL(38,18)) AS w, {m} AS txt FROM ({RAW_RECORDS_SQL}))
WHERE regexp_full_match(txt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND w >= 0 AND w < 99999999999999.9999"""
    for m in C.MEASURES
)

MISSING_DAY_STATS_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL})
SELECT r.source, r.family AS read_group, r.meter_type, m.meter_id, m.miss_read_date,
       min(m.read_time) AS refer_min_read_time, max(m.read_time) AS refer_max_read_time, count(*) AS refer_cnt
FROM ({MISSING_DAYS_SQL}) m JOIN rows r USING (record_id)
GROUP BY r.source, r.family, r.meter_type, m.meter_id, m.miss_read_date
"""

MERGED_DUPLICATE_STATS_SQL = f"""
WITH d AS ({DUPLICATE_STATS_SQL}),
u AS (
  SELECT source, read_group, meter_id, read_time, CAST(dup_cnt AS BIGINT) AS c, log_start_time AS lo,
         log_upd_time AS hi, meter_type, read_time_bias, 1 AS stored
  FROM duplicate_counts
  UNION ALL
  SELECT source, read_group, meter_id, read_time, dup_cnt, first_seen, last_seen, meter_type, read_time_bias, 0
  FROM d
)
SELECT source, read_group, meter_id, read_time,
       coalesce(max(meter_type) FILTER (WHERE stored = 1), max(meter_type)) AS meter_type,
       coalesce(max(read_time_bias) FILTER (WHERE stored = 1), max(read_time_bias)) AS read_time_bias,
       sum(c) AS dup_cnt, min(lo) AS log_start_time, max(hi) AS log_upd_time
FROM u GROUP BY source, read_group, meter_id, read_time
"""


def _warnings_sql() -> str:
    """Per record, the list of (type_cd, col_nm) format warnings in field order."""
    parts = []
    for f in FD.TEXT_FIELDS:
        raw = f'r."{f}"'
        if f in FD.TIME_FIELDS:
            code = f"CASE WHEN {raw} IS NOT NULL AND ({feed_sql.time_sql(raw)}) IS NULL THEN 'W20001' END"
        elif f in FD.INT_FIELDS:
            code = f"CASE WHEN {raw} IS NOT NULL AND ({feed_sql.int_sql(raw)}) IS NULL THEN 'W20006' END"
        elif f in C.MEASURES:
            wide = f"TRY_CAST({raw} AS DECIMAL(38,18))"
            number = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
            code = (
                f"CASE WHEN {raw} IS NULL THEN NULL WHEN NOT regexp_full_match({raw}, {number}) THEN 'W20004'"
                f" WHEN {wide} IS NULL OR {wide} < 0 OR {wide} >= 99999999999999.9999 THEN 'W20005' END"
            )
        else:
            code = None
        if f in FD.REQUIRED_FIELDS:
            null_code = f"CASE WHEN {raw} IS NULL THEN 'W_NULL' END"
            code = null_code if code is None else f"coalesce({code}, {null_code})"
        if f == "rt_count":
            code = f"coalesce({code}, CASE WHEN ({feed_sql.int_sql(raw)}) = 0 THEN 'W23001' END)"
        if code is not None:
            parts.append(f"{{'type_cd': {code}, 'col_nm': '{f}'}}")
    return "list_filter([" + ", ".join(parts) + "], lambda w: w.type_cd IS NOT NULL)"


FORMAT_CHECKS_SQL = f"""
SELECT r.record_id, t.meter_id, t.read_time, {feed_sql.int_sql('r.rec_no')} AS rec_no, t.comment,
       t."interval", t.note, {feed_sql.measure_value_sql('r.del_kwh')} AS del_kwh,
       {feed_sql.measure_value_sql('r.del_kvarh_lag')} AS del_kvarh_lag, t.rt_count, t.rec_time,
       {feed_sql.time_sql('r.msg_time')} AS msg_time, {_warnings_sql()} AS warn_codes
FROM ({RAW_RECORDS_SQL}) r JOIN ({TYPED_FEED_SQL}) t USING (record_id)
"""

WARNING_LOG_SQL = f"""
WITH f AS ({FORMAT_CHECKS_SQL}),
o AS (SELECT record_id, 'W21010' AS type_cd, measure AS col_nm FROM ({OVERFLOW_REPAIR_SQL}) WHERE code IS NOT NULL),
rt AS (SELECT record_id, code AS type_cd, 'read_time' AS col_nm FROM ({READ_TIME_WARNINGS_SQL}) WHERE code IS NOT NULL),
w AS (
  SELECT record_id, u.w.type_cd AS type_cd, u.w.col_nm AS col_nm FROM (SELECT record_id, unnest(warn_codes) AS w FROM f) u
  UNION ALL SELECT * FROM o
  UNION ALL SELECT * FROM rt
)
SELECT w.record_id, w.type_cd, w.col_nm, f.rt_count, f.meter_id, f.read_time
FROM w JOIN f USING (record_id)
"""

FILE_QUALITY_SQL = f"""
WITH raw AS (SELECT record_id, raw_file, {feed_sql.int_sql('file_seqno')} AS file_seqno FROM ({RAW_RECORDS_SQL})),
findings AS (
  SELECT record_id, type_cd FROM ({WARNING_LOG_SQL})
  UNION ALL
  SELECT record_id, type_cd FROM ({ERROR_LOG_SQL})
)
SELECT r.raw_file, r.file_seqno, f.type_cd, count(*) AS finding_cnt, count(DISTINCT f.record_id) AS reading_cnt
FROM findings f JOIN raw r USING (record_id)
GROUP BY r.raw_file, r.file_seqno, f.type_cd
"""
