"""Energy from meter readings, and meters that stopped sending.

LP readings are registers that count up; LPI readings are the amounts of single 15-minute slots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow import config as C
from meterflow.functions import columns as X
from meterflow.operators import master as M
from meterflow.operators.gaps import is_actual

AMOUNT = "decimal(38,4)"


def interval_energy(current: DataFrame, hours: int = 24) -> DataFrame:
    """Energy per meter and slot. Slots missing between two registers at most ``hours`` apart get registers on the
    straight line between them, so their energies add up to the registers' difference."""
    rows = current.where(F.col("del_kwh").isNotNull() & X.slot_time("read_time")).select(
        F.col("family").alias("read_group"), "meter_id", "read_time", "del_kwh"
    )
    amounts = rows.where(F.col("read_group") == C.LPI).select(
        "read_group", "meter_id", F.col("read_time").alias("slot_end"), F.col("del_kwh").cast("decimal(19,4)").alias("energy_kwh"),
        F.lit("actual").alias("method"),
    )
    before = Window.partitionBy("meter_id").orderBy("read_time")
    units = (F.col("del_kwh") * 10000).cast("bigint")
    steps = rows.where(F.col("read_group") == C.LP).select(
        "read_group", "meter_id", "read_time", (units - F.lag(units).over(before)).alias("rise"), F.lag("read_time").over(before).alias("since")
    ).where(F.col("since") >= F.col("read_time") - F.expr(f"INTERVAL {hours} HOURS"))
    slots = steps.withColumn("n", F.timestamp_diff("MINUTE", "since", "read_time") / 15).withColumn("n", F.col("n").cast("bigint"))
    each = slots.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("k"))

    def risen(k: Column) -> Column:  # by the k-th slot, rounded half up
        return F.floor((2 * F.col("rise") * k + F.col("n")).cast("decimal(38,0)") / (2 * F.col("n")))

    energy = (risen(F.col("k")) - risen(F.col("k") - 1)).cast("decimal(19,0)") * F.lit("0.0001").cast("decimal(4,4)")
    fallen = F.col("rise") < 0
    registers = each.select(
        "read_group", "meter_id", (F.col("since") + F.make_dt_interval(mins=(15 * F.col("k")).cast("int"))).alias("slot_end"),
        F.when(~fallen, energy).cast("decimal(19,4)").alias("energy_kwh"),
        F.when(fallen, "fallen").when(F.col("n") == 1, "actual").otherwise("estimated").alias("method"),
    )
    return amounts.unionByName(registers)


def with_ratio(rows: DataFrame, intervals: DataFrame, time: str) -> DataFrame:
    """``rows`` whose meter has exactly one service point at ``time``, with its columns; energy is multiplied by its ratio."""
    found = M.enrich_with_master(rows.withColumn("read_time", F.col(time)), intervals).where("match_cnt = 1")
    ratio = F.coalesce("ratio", F.col("pt_ratio").cast("bigint") * F.col("ct_ratio"), F.lit(1))
    return found.withColumn("energy_kwh", (F.col("energy_kwh") * ratio).cast(AMOUNT))


def _total(rows: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """Energy and meters per key. A meter of both families counts once, so its rows are added up first."""
    sums = [F.sum(c).cast(AMOUNT).alias(c) for c in ("energy_kwh", *more)]
    meters = rows.groupBy(*keys, "meter_id").agg(*sums, F.max(F.col("energy_kwh").isNull()).alias("unknown"))
    return meters.groupBy(*keys).agg(*sums, F.count("*").alias("meter_cnt"), F.count_if("unknown").alias("unknown_cnt"))


def customer_daily_energy(current: DataFrame, intervals: DataFrame) -> DataFrame:
    """Energy per customer and business day: a register's rise from one day's last slot to the next day's, or the sum
    of a day's amounts."""
    dated = current.where("del_kwh is not null").withColumn("read_time_bias", X.business_day("read_time")).where("read_time_bias is not null")
    end = F.date_add("read_time_bias", 1).cast("timestamp_ntz")
    days = dated.groupBy("family", "meter_id", "read_time_bias").agg(
        F.sum("del_kwh").alias("amount"), F.max(F.when(F.col("read_time") == end, F.col("del_kwh"))).alias("register")
    )
    before = Window.partitionBy("family", "meter_id").orderBy("read_time_bias")
    follows = F.lag("read_time_bias").over(before) == F.date_sub("read_time_bias", 1)
    rise = F.when(follows, F.col("register") - F.lag("register").over(before))
    energy = F.when(F.col("family") == C.LPI, F.col("amount")).otherwise(F.when(rise >= 0, rise))
    of_meters = days.select("meter_id", "read_time_bias", energy.alias("energy_kwh"), end.alias("day_end"))
    return _total(with_ratio(of_meters, intervals, "day_end").where("cust_id is not null"), ["cust_id", "read_time_bias"])


def district_load_curve(energy: DataFrame, intervals: DataFrame) -> DataFrame:
    """Energy and load per supply district and slot; the slots with a day's highest load are its peaks."""
    known = with_ratio(energy, intervals, "slot_end")
    part = F.when(F.col("method") == "estimated", F.col("energy_kwh"))
    total = _total(known.withColumn("estimated_kwh", part), ["pwr_co_id", "slot_end"], "estimated_kwh")
    loads = total.withColumns({
        "business_day": X.business_day("slot_end"),
        "load_kw": (F.col("energy_kwh") * 4).cast(AMOUNT),
        "estimated_kwh": F.coalesce("estimated_kwh", F.lit(0).cast(AMOUNT)),
    })
    highest = F.max("load_kw").over(Window.partitionBy("pwr_co_id", "business_day"))
    return loads.withColumn("is_peak", F.coalesce(F.col("load_kw") == highest, F.lit(False)))


def silent_meters(current: DataFrame, intervals: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Unbroken runs of business days from ``first`` to ``last`` on which a meter in service sent no actual reading."""
    # A meter is in service on a day when an interval holds the day's end.
    start = F.greatest(F.lit(first), F.to_date(F.col("begin_time") - F.expr("INTERVAL 1 MICROSECOND")))
    end = F.least(F.lit(last), F.date_sub(F.to_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")), 1))
    served = intervals.where(F.col("meter_id").isNotNull() & (start <= end)).select(
        "meter_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("day"),
        F.lit(True).alias("served"), F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(False).alias("heard"),
    )
    actual = current.where(F.col("read_time").isNotNull() & is_actual(F.col("interval"))).select(
        "meter_id", F.to_date(F.col("read_time") - F.expr("INTERVAL 15 MINUTES")).alias("day"), F.lit(False).alias("served"), F.col("read_time").alias("time"),
        X.business_day("read_time").isNotNull().alias("heard"),
    )
    days = served.unionByName(actual).groupBy("meter_id", "day").agg(
        F.max("served").alias("served"), F.max("time").alias("time"), F.max("heard").alias("heard")
    )
    by_day = Window.partitionBy("meter_id").orderBy("day")
    earlier = F.max("time").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    silent = days.withColumn("earlier", earlier).where("served and not heard")
    runs = silent.withColumn("run", F.date_sub("day", F.row_number().over(by_day))).groupBy("meter_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("day_cnt"),
        F.min_by("earlier", "day").alias("last_read_time"),
    )
    return runs.withColumn("ongoing", F.col("last_day") == F.lit(last))


def reconcile_registers(registers: DataFrame, current: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Each register total beside the meter's current LP reading of the same time."""
    profile = current.where(F.col("family") == C.LP).select("meter_id", "read_time", F.col("del_kwh").alias("profile_kwh"))
    diff = F.col("register_kwh") - F.col("profile_kwh")
    close = F.abs(diff) <= F.lit(tolerance).cast("decimal(5,4)")
    return registers.join(profile, ["meter_id", "read_time"], "left").select(
        "delivery_id", "meter_id", "rec_no", "read_time", "register_kwh", "profile_kwh", diff.cast("decimal(19,4)").alias("diff_kwh"),
        F.when(diff.isNull(), "missing").when(close, "agrees").otherwise("differs").alias("status"),
    )
