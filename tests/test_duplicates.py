"""Duplicates and meter-id collisions against a brute-force model, on random rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from meterflow.plans.context import Run
from tests.feed_rows import feed, record

T1 = dt.datetime(2024, 3, 14, 10, 15)
T2 = dt.datetime(2024, 3, 14, 10, 30)
REC_TIMES = [dt.datetime(2024, 3, 14, 11, 0), dt.datetime(2024, 3, 14, 12, 0), dt.datetime(2024, 3, 14, 13, 0)]


def _ts(t):
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for rid in range(1, n + 1):
        rows.append(
            dict(
                record_id=rid,
                meter_id=rnd.choice(["KA10000001", "KA10000002"]),
                read_time=rnd.choice([T1, T2]),
                rec_no=rnd.choice([1, 2, None]),
                note=rnd.choice([1, 1, 3]),
                del_kwh=rnd.choice([Decimal("1.0000"), Decimal("2.0000"), None]),
                rt_count=rnd.choice([6, 6, 6, 5]),
                rec_time=rnd.choice(REC_TIMES),
                msg_time=rnd.choice([None, dt.datetime(2024, 3, 14, 10, 50)]),
            )
        )
    return rows


def _stored(spark, small, meter, t, rec_no, del_kwh):
    schema = spark.read.parquet(os.path.join(small, "curated_readings.parquet")).schema
    values = {f.name: None for f in schema.fields}
    values.update(
        meter_id=meter, source="HES-CHT20180705", read_group="LP", read_time=t, read_time_bias=t.date(),
        rec_no=rec_no, comment=None, interval=1, note=1, del_kwh=del_kwh, rt_count=6, version=1,
        proc_type="S0001", hist_mk=0, imp_mk=0, rec_time=dt.datetime(2024, 3, 14, 10, 45),
    )
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


def brute_force(rows, stored):
    """Sequential reading of the rules over rows in arrival order, stored rows first."""
    valid = [dict(s, valid=True, accepted=True) for s in stored]
    order = sorted(rows, key=lambda r: (r["rec_time"], r["msg_time"] is not None, r["msg_time"] or 0, r["record_id"]))
    dup, collide = {}, {}
    for r in order:
        ok = r["rt_count"] in (2, 6) and r["del_kwh"] is not None
        key = (r["meter_id"], r["read_time"], r["rec_no"], 1, r["note"])
        d = any((v["meter_id"], v["read_time"], v["rec_no"], 1, v["note"]) == key for v in valid if v["valid"])
        dup[r["record_id"]] = d
        accepted = ok and not d
        c = accepted and any(
            v["accepted"] and v["meter_id"] == r["meter_id"] and v["read_time"] == r["read_time"]
            and v["rec_no"] != r["rec_no"] and v["del_kwh"] != r["del_kwh"]
            for v in valid
        )
        collide[r["record_id"]] = c
        valid.append(dict(r, valid=ok, accepted=accepted))
    return dup, collide


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_duplicates_and_collisions_match_brute_force(spark, small, seed):
    rows = _random_rows(seed, 40)
    built = [
        record(
            r["record_id"], meter_id=r["meter_id"], read_time=_ts(r["read_time"]),
            rec_no=None if r["rec_no"] is None else str(r["rec_no"]), note=str(r["note"]),
            del_kwh=None if r["del_kwh"] is None else str(r["del_kwh"]), rt_count=str(r["rt_count"]),
            rec_time=_ts(r["rec_time"]), msg_time=None if r["msg_time"] is None else _ts(r["msg_time"]),
        )
        for r in rows
    ]
    stored_row = dict(meter_id="KA10000001", read_time=T1, rec_no=1, note=1, del_kwh=Decimal("1.0000"))
    stored = _stored(spark, small, "KA10000001", T1, 1, Decimal("1.0000"))
    run = Run(spark, small, overrides={"reading_feed": feed(spark, built), "curated_readings": stored})
    want_dup, want_collide = brute_force(rows, [stored_row])

    got_dup = {r["record_id"]: r["is_duplicate"] for r in run.validation["dup_flags"].collect()}
    assert got_dup == want_dup
    got_collide = {r["record_id"]: r["collision"] for r in run.outcomes.select("record_id", "collision").collect()}
    assert got_collide == want_collide
    outcomes = {r["record_id"]: r["outcome"] for r in run.outcomes.select("record_id", "outcome").collect()}
    for rid, d in want_dup.items():
        assert (outcomes[rid] == "duplicate") == d
