"""Energy reports, and checks of meters and registers against their current readings."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import columns as X
from meterflow.operators import energy as E
from meterflow.plans import ingest as I
from meterflow.plans.context import Run
from meterflow.plans.master import MASTER_INTERVALS_SQL
from meterflow.plans.validate import FEED_OUTCOMES_SQL
from meterflow.sources import xml as XM

#: Message groups of billing registers.
BILLING_GROUPS = ("MN", "DR")
#: Business days that the outage report covers.
WATCHED = (dt.date(2024, 3, 11), dt.date(2024, 3, 15))


def slot_energy(run: Run) -> DataFrame:
    """Energy per meter and slot. Its registers and amounts are read apart, so the readings' few columns are kept."""
    current = run.current.select("family", "meter_id", "read_time", "del_kwh").persist(StorageLevel.MEMORY_AND_DISK)
    return E.interval_energy(current, run.settings.gap_hours)


def interval_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per meter and 15-minute slot."""
    return slot_energy(Run(spark, root))


def customer_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy delivered to each customer per business day."""
    run = Run(spark, root)
    return E.customer_daily_energy(run.current, run.master)


def district_load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Load of each supply district per slot, with the peaks of each day."""
    run = Run(spark, root)
    return E.district_load_curve(slot_energy(run), run.master).select(
        "pwr_co_id", "slot_end", "business_day", "energy_kwh", "load_kw", "estimated_kwh", "meter_cnt", "unknown_cnt", "is_peak"
    )


def silent_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters in service that sent nothing for whole business days."""
    run = Run(spark, root)
    return E.silent_meters(run.current, run.master, *WATCHED).select(
        "meter_id", "first_day", "last_day", "day_cnt", "last_read_time", "ongoing"
    )


def register_totals(run: Run) -> DataFrame:
    """The delivered energy in each billing register message, per file, meter, record and time."""
    groups = I.xml_messages(run).select("delivery_id", F.col("msg_read_group").alias("read_group")).where(F.col("read_group").isin(*BILLING_GROUPS))
    usable = I.xml_values(run).where(F.col("kind").isin(*XM.REGISTER_KINDS) & F.col("finding").isNull() & (F.col("measure") == "del_kwh"))
    last = F.max_by("value_text", F.struct("block_pos", "value_pos"))
    totals = usable.join(groups, "delivery_id", "left_semi").groupBy("delivery_id", "meter_id", "rec_no_text", "time_text").agg(last.alias("value"))
    return totals.select(
        "delivery_id", "meter_id", X.parse_int_text("rec_no_text").alias("rec_no"), X.parse_time_text("time_text").alias("read_time"),
        F.round(F.col("value").try_cast("decimal(38,12)"), 4).try_cast("decimal(18,4)").alias("register_kwh"),
    ).where("meter_id is not null and read_time is not null and register_kwh is not null")


def reconcile_registers(spark: SparkSession, root: str) -> DataFrame:
    """Billing registers beside the load profile of the same meter and time."""
    run = Run(spark, root)
    delivered = Run(spark, root, overrides={"deliveries": run.tables.register_deliveries})
    return E.reconcile_registers(register_totals(delivered), run.current)


# Reference SQL (DuckDB dialect): current readings of both families, then what each job computes from them.
CURRENT_SQL = f"""
WITH rows AS ({FEED_OUTCOMES_SQL}),
win AS (
  SELECT * FROM (SELECT *, max(version) OVER (PARTITION BY family, meter_id, read_time) AS top FROM rows WHERE outcome = 'accepted')
  WHERE version = top
)
SELECT family, meter_id, read_time, "interval", del_kwh FROM win
UNION ALL
SELECT upper(s.read_group), s.meter_id, s.read_time, s."interval", s.del_kwh FROM curated_readings s
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.family = upper(s.read_group) AND w.meter_id = s.meter_id AND w.read_time = s.read_time)
"""

INTERVAL_ENERGY_SQL = f"""
WITH cur AS (
  SELECT * FROM ({CURRENT_SQL}) WHERE del_kwh IS NOT NULL AND time_bucket(INTERVAL 15 MINUTE, read_time) = read_time
), steps AS (
  SELECT *, lag(read_time) OVER m AS since, lag(del_kwh) OVER m AS was FROM cur WHERE family = 'LP'
  WINDOW m AS (PARTITION BY meter_id ORDER BY read_time)
), slots AS (
  SELECT meter_id, since, was, del_kwh, date_diff('minute', since, read_time) // 15 AS n,
         unnest(range(1, date_diff('minute', since, read_time) // 15 + 1)) AS k
  FROM steps WHERE read_time <= since + INTERVAL 24 HOUR
), registers AS (
  SELECT *, CAST((del_kwh - was) * 10000 AS BIGINT) AS rise FROM slots
)
SELECT 'LPI' AS read_group, meter_id, read_time AS slot_end, CAST(del_kwh AS DECIMAL(19,4)) AS energy_kwh, 'actual' AS method
FROM cur WHERE family = 'LPI'
UNION ALL
SELECT 'LP', meter_id, since + k * INTERVAL 15 MINUTE,
       CASE WHEN rise >= 0 THEN CAST((2 * rise * k + n) // (2 * n) - (2 * rise * (k - 1) + n) // (2 * n) AS DECIMAL(19,0)) * 0.0001 END,
       CASE WHEN rise < 0 THEN 'fallen' WHEN n = 1 THEN 'actual' ELSE 'estimated' END
FROM registers
"""

_SERVED = "s.begin_time <= {0} AND {0} < s.end_time"
_RATIO_SQL = "coalesce(min(s.ratio), min(CAST(s.pt_ratio AS BIGINT) * s.ct_ratio), 1)"

CUSTOMER_ENERGY_SQL = f"""
WITH cur AS (
  SELECT *, CASE WHEN CAST(read_time AS TIME) = TIME '00:00:00' THEN CAST(read_time AS DATE) - 1
                 WHEN CAST(read_time AS TIME) >= TIME '00:15:00' THEN CAST(read_time AS DATE) END AS day
  FROM ({CURRENT_SQL}) WHERE del_kwh IS NOT NULL
), days AS (
  SELECT family, meter_id, day, sum(del_kwh) AS amount FROM cur WHERE day IS NOT NULL GROUP BY ALL
), energies AS (
  SELECT d.meter_id, d.day, CASE WHEN d.family = 'LPI' THEN d.amount WHEN b.del_kwh >= a.del_kwh THEN b.del_kwh - a.del_kwh END AS kwh
  FROM days d
  LEFT JOIN cur a ON a.family = d.family AND a.meter_id = d.meter_id AND a.read_time = CAST(d.day AS TIMESTAMP)
  LEFT JOIN cur b ON b.family = d.family AND b.meter_id = d.meter_id AND b.read_time = CAST(d.day + 1 AS TIMESTAMP)
), matched AS (
  SELECT e.meter_id, e.day, any_value(s.cust_id) AS cust_id, {_RATIO_SQL} AS ratio
  FROM (SELECT DISTINCT meter_id, day FROM energies) e
  JOIN ({MASTER_INTERVALS_SQL}) s ON s.meter_id = e.meter_id AND {_SERVED.format('CAST(e.day + 1 AS TIMESTAMP)')}
  GROUP BY e.meter_id, e.day HAVING count(*) = 1
)
SELECT cust_id, day AS read_time_bias, sum(kwh * ratio) AS energy_kwh, count(DISTINCT meter_id) AS meter_cnt,
       count(DISTINCT CASE WHEN kwh IS NULL THEN meter_id END) AS unknown_cnt
FROM energies JOIN matched USING (meter_id, day) WHERE cust_id IS NOT NULL GROUP BY cust_id, day
"""

LOAD_CURVE_SQL = f"""
WITH e AS ({INTERVAL_ENERGY_SQL}), matched AS (
  SELECT t.meter_id, t.slot_end, any_value(s.pwr_co_id) AS pwr_co_id, {_RATIO_SQL} AS ratio
  FROM (SELECT DISTINCT meter_id, slot_end FROM e) t
  JOIN ({MASTER_INTERVALS_SQL}) s ON s.meter_id = t.meter_id AND {_SERVED.format('t.slot_end')}
  GROUP BY t.meter_id, t.slot_end HAVING count(*) = 1
), loads AS (
  SELECT pwr_co_id, slot_end, CAST(slot_end - INTERVAL 15 MINUTE AS DATE) AS business_day, sum(energy_kwh * ratio) AS energy_kwh,
         coalesce(sum(energy_kwh * ratio) FILTER (WHERE method = 'estimated'), 0) AS estimated_kwh,
         count(DISTINCT meter_id) AS meter_cnt, count(DISTINCT CASE WHEN energy_kwh IS NULL THEN meter_id END) AS unknown_cnt
  FROM e JOIN matched USING (meter_id, slot_end) GROUP BY pwr_co_id, slot_end
)
SELECT *, energy_kwh * 4 AS load_kw,
       coalesce(energy_kwh = max(energy_kwh) OVER (PARTITION BY pwr_co_id, business_day), false) AS is_peak
FROM loads
"""

SILENT_METERS_SQL = f"""
WITH actual AS (SELECT meter_id, read_time FROM ({CURRENT_SQL}) WHERE "interval" IS DISTINCT FROM 4),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{WATCHED[0]}', TIMESTAMP '{WATCHED[1]}', INTERVAL 1 DAY)) AS DATE) AS day),
silent AS (
  SELECT DISTINCT s.meter_id, d.day FROM days d JOIN ({MASTER_INTERVALS_SQL}) s ON {_SERVED.format('CAST(d.day + 1 AS TIMESTAMP)')}
  WHERE s.meter_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM actual a WHERE a.meter_id = s.meter_id
      AND a.read_time BETWEEN CAST(d.day AS TIMESTAMP) + INTERVAL 15 MINUTE AND CAST(d.day + 1 AS TIMESTAMP))
), runs AS (
  SELECT meter_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS day_cnt
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY meter_id ORDER BY day) AS INTEGER) AS run FROM silent)
  GROUP BY meter_id, run
)
SELECT *, (SELECT max(read_time) FROM actual a
           WHERE a.meter_id = runs.meter_id AND a.read_time < CAST(first_day AS TIMESTAMP) + INTERVAL 15 MINUTE) AS last_read_time,
       last_day = DATE '{WATCHED[1]}' AS ongoing
FROM runs
"""
