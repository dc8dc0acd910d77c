"""Energy from registers, outages and register totals, on readings made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from meterflow.operators import energy as E
from meterflow.plans import energy

CURRENT = "family string, meter_id string, read_time timestamp_ntz, interval int, del_kwh decimal(18,4)"
INTERVALS = (
    "sdp_id string, cust_id string, ratio bigint, ct_ratio int, pt_ratio int, pwr_co_id string, meter_id string, "
    "begin_time timestamp_ntz, end_time timestamp_ntz"
)


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_energies_between_registers_add_up(spark):
    rows = [
        ("LP", "A", at(11), 1, Decimal("10")), ("LP", "A", at(11, 1, 45), 1, Decimal("11")),
        ("LP", "A", at(11, 2), 1, Decimal("10.5")), ("LP", "A", at(13), 1, Decimal("20")),
    ]
    found = E.interval_energy(spark.createDataFrame(rows, CURRENT)).orderBy("slot_end").collect()
    assert [r.method for r in found] == ["estimated"] * 7 + ["fallen"]  # no slots across more than a day
    assert sum(r.energy_kwh for r in found[:7]) == 1
    assert {r.energy_kwh for r in found[:7]} == {Decimal("0.1428"), Decimal("0.1429")}
    assert found[7].energy_kwh is None


def test_silent_days_form_runs(spark):
    rows = [("LP", "A", at(10, 12), 1, None), ("LP", "A", at(13), 1, None), ("LP", "A", at(14, 5), 4, None), ("LP", "B", at(15, 5), None, None)]
    served = [("s", "c", 1, 1, 1, "p", m, at(1), end) for m, end in (("A", at(30)), ("A", at(30)), ("B", at(15)), ("C", at(13)))]
    found = E.silent_meters(
        spark.createDataFrame(rows, CURRENT), spark.createDataFrame(served, INTERVALS), dt.date(2024, 3, 11), dt.date(2024, 3, 15)
    )
    got = sorted((r.meter_id, r.first_day.day, r.last_day.day, r.day_cnt, r.last_read_time, r.ongoing) for r in found.collect())
    assert got == [
        ("A", 11, 11, 1, at(10, 12), False), ("A", 13, 15, 3, at(13), True),
        ("B", 11, 13, 3, None, False), ("C", 11, 11, 1, None, False),
    ]


def test_registers_are_compared_once_each(spark, small):
    found = energy.reconcile_registers(spark, small).collect()
    keys = {(r.delivery_id, r.meter_id, r.rec_no, r.read_time) for r in found}
    assert len(keys) == len(found) > 0
    for r in found:
        if r.profile_kwh is None:
            assert r.status == "missing" and r.diff_kwh is None
        else:
            assert r.diff_kwh == r.register_kwh - r.profile_kwh
            assert r.status == ("agrees" if abs(r.diff_kwh) <= Decimal("0.01") else "differs")
    assert {r.status for r in found} >= {"agrees", "missing"}
