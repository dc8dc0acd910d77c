"""Per-row checks on typed readings: reject rules, read-time warnings, lateness, user rules.

Every check is a column expression, so a whole rule list runs as one projection
inside whole-stage code generation. First-match semantics use CASE, which stops
at the first rule that fires.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.functions import columns as X


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def reject_code(settings: C.Settings = C.DEFAULT) -> Column:
    """The eight ordered reject rules; the first match names the row's error code."""
    t = F.col("read_time")
    tomorrow = (settings.as_of + dt.timedelta(days=1)).date()
    comment = F.coalesce(F.col("comment"), F.lit(0))
    return (
        F.when(t.isNull(), F.lit("E20001"))
        .when(~X.on_grid(t), F.lit("E20002"))
        .when(F.to_date(t) > F.lit(tomorrow), F.lit("E20003"))
        .when(~F.coalesce(F.col("rt_count").isin(2, 6), F.lit(False)), F.lit("E20004"))
        .when(F.col("del_kwh").isNull(), F.lit("E20005"))
        .when(F.col("meter_id").isNull(), F.lit("E20006"))
        .when(t < _ts(C.EARLIEST_READ_TIME), F.lit("E20007"))
        .when(
            (F.col("source") == C.TMAP_SOURCE)
            & (F.col("interval") == 1)
            & (F.col("note") == 1)
            & ~comment.between(0, 4),
            F.lit("E20012"),
        )
    )


def read_time_code(settings: C.Settings = C.DEFAULT) -> Column:
    """W21001 in the future, W24001 in a source blackout, W21002 later than receipt."""
    t = F.col("read_time")
    code = F.when(t > _ts(settings.as_of), F.lit("W21001"))
    for source, start, end in settings.blackouts:
        code = code.when((F.col("source") == source) & t.between(_ts(start), _ts(end)), F.lit("W24001"))
    return code.when(F.col("rec_time").isNotNull() & (t > F.col("rec_time")), F.lit("W21002"))


def is_late(settings: C.Settings = C.DEFAULT, backfill: bool = False) -> Column:
    """Late when read_time <= as_of - days, unless replayed (hist_mk 1); file input in a
    numbered backfill (batch_mk 2) is never late either."""
    cutoff = _ts(settings.as_of - dt.timedelta(days=settings.late_days))
    late = (F.col("read_time") <= cutoff) & ~F.coalesce(F.col("hist_mk") == 1, F.lit(False))
    if backfill:
        late = late & ~(F.col("file_batch_no").isNotNull() & (F.col("batch_mk") == 2))
    return F.coalesce(late, F.lit(False))


def check_read_times(readings: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    return readings.where(F.col("read_time").isNotNull()).select(
        "record_id", read_time_code(settings).alias("code")
    )


def reject_readings(readings: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    return readings.select("record_id", reject_code(settings).alias("code"))


def route_late(readings: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    return readings.where(F.col("read_time").isNotNull()).select(
        "record_id", is_late(settings).alias("is_late")
    )


def route_family(readings: DataFrame) -> DataFrame:
    return readings.select("record_id", X.family(F.col("source")).alias("family"))


def reading_calendar(readings: DataFrame) -> DataFrame:
    return readings.select(
        "record_id",
        X.read_date("read_time").alias("read_date"),
        X.meter_type("meter_id").alias("meter_type"),
        X.business_day("read_time").alias("read_time_bias"),
    )


@dataclass(frozen=True)
class Rule:
    """A user rule: when ``predicate`` holds, the row gets ``code`` on ``column``.

    ``action`` is ``warn`` (the row continues, optionally repaired) or ``reject``.
    ``repair`` is a column expression that replaces ``column`` when the rule fires.
    """

    code: str
    column: str
    predicate: Column
    action: str = "warn"
    repair: Column | None = None


def apply_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate rules in one projection.

    Adds ``rule_warnings`` (array of (type_cd, col_nm)) and ``rule_reject`` (the
    first reject rule that fires); repairs are applied to their columns.
    """
    warn = [
        F.when(r.predicate, F.struct(F.lit(r.code).alias("type_cd"), F.lit(r.column).alias("col_nm")))
        for r in rules
        if r.action == "warn"
    ]
    reject = None
    for r in rules:
        if r.action == "reject":
            reject = F.when(r.predicate, F.lit(r.code)) if reject is None else reject.when(r.predicate, F.lit(r.code))
    repaired = {}
    for r in rules:
        if r.repair is not None:
            base = repaired.get(r.column, F.col(r.column))
            repaired[r.column] = F.when(r.predicate, r.repair).otherwise(base)
    out = df.select(
        *[repaired[c].alias(c) if c in repaired else F.col(c) for c in df.columns],
        F.filter(F.array(*warn), lambda w: w.isNotNull()).alias("rule_warnings")
        if warn
        else F.array().cast("array<struct<type_cd:string,col_nm:string>>").alias("rule_warnings"),
        (reject if reject is not None else F.lit(None).cast("string")).alias("rule_reject"),
    )
    return out


def length_rules() -> list[Rule]:
    """Length limits of the stored columns, as warn rules (code W_LEN)."""
    limits = {"meter_id": 10, "fan_id": 32, "tmap_cust_id": 11, "file_type": 6, "raw_file": 200,
              "raw_gzfile": 200, "file_path": 200, "msg_id": 36, "qos": 7}
    return [Rule("W_LEN", c, F.length(F.col(c)) > n) for c, n in limits.items()]
