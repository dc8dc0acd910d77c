"""Versioning against a sequential model of the rule, on random groups with nulls."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators.validation import TASK_ROWS, arrival_pos, dealt, version_candidates

T0 = dt.datetime(2024, 3, 13, 0, 15)
SCHEMA = (
    "record_id bigint, family string, meter_id string, read_time timestamp_ntz, comment int, "
    "msg_time timestamp_ntz, rec_time timestamp_ntz, raw_file string, file_seqno int, version int, is_feed boolean"
)


def _later(a, b):
    return a is not None and b is not None and a > b


def _sort_key(r):
    def nf(x):
        return (x is not None, x if x is not None else 0)

    return (int(r["is_feed"]), nf(r["rec_time"]), nf(r["msg_time"]), nf(r["raw_file"]), nf(r["file_seqno"]), r["record_id"])


def sequential(rows):
    """Fold one group in arrival order: the rule as a reader of the data would apply it."""
    out = {}
    has, msg, rec, cmt, ver = False, None, None, None, None
    for r in sorted(rows, key=_sort_key):
        if not r["is_feed"]:
            has, msg, rec, cmt, ver = True, r["msg_time"], r["rec_time"], r["comment"], r["version"]
            out[r["record_id"]] = (False, r["version"])
            continue
        if r["family"] == "LPI":
            beats = (r["comment"] or 0) > (cmt or 0)
        else:
            beats = _later(r["msg_time"], msg) or _later(r["rec_time"], rec)
        wins = (not has) or beats
        if wins:
            ver = ver + 1 if has and ver is not None else (None if has else 1)
            has, msg, rec, cmt = True, r["msg_time"], r["rec_time"], r["comment"]
            out[r["record_id"]] = (True, ver)
        else:
            out[r["record_id"]] = (False, None)
    return out


def _random_groups(seed: int, groups: int):
    rnd = random.Random(seed)
    rows, rid = [], 0
    times = [None, T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2), T0 + dt.timedelta(days=1)]
    every = times
    for g in range(groups):
        # In half of the groups all rows share two times, so that stored and feed rows often have the same.
        times = every if g % 2 else [None, *rnd.sample(every[1:], 2)]
        family = rnd.choice(["LP", "LPI"])
        meter = f"MT{g:08d}"
        if rnd.random() < 0.5:
            rid += 1
            rows.append((rid, family, meter, T0, rnd.choice([None, 0, 1, 2]), rnd.choice(times), rnd.choice(times),
                         None, None, rnd.choice([1, 2, 3]), False))
        for _ in range(rnd.randint(1, 7)):
            rid += 1
            rows.append((rid, family, meter, T0, rnd.choice([None, 0, 1, 2, 3]), rnd.choice(times), rnd.choice(times),
                         rnd.choice(["a.xml", "b.xml", None]), rnd.choice([1, 2, None]), None, True))
    return rows


def test_stored_row_with_the_same_receipt_time(spark):
    def at(hour):
        return None if hour is None else T0.replace(hour=hour)

    rows = [(0, "LP", "MT1", T0, None, at(1), at(5), None, None, 1, False)]
    for i, (msg, rec) in enumerate([(2, 3), (None, 5), (3, 5), (4, 5)], start=1):
        rows.append((i, "LP", "MT1", T0, None, at(msg), at(rec), None, None, None, True))
    cand = spark.createDataFrame(rows, SCHEMA).select("*", arrival_pos(F.col("is_feed")).alias("pos"))
    got = {r["record_id"]: r["won"] for r in version_candidates(cand).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False, 4: False}


@pytest.mark.parametrize("seed", [7, 11, 23])
def test_versions_match_the_sequential_rule(spark, seed):
    rows = _random_groups(seed=seed, groups=400)
    df = spark.createDataFrame(rows, SCHEMA)
    cand = df.select("*", arrival_pos(F.col("is_feed")).alias("pos"))
    got = {
        r["record_id"]: (r["won"], r["version"], r["is_current"], r["is_superseded"])
        for r in version_candidates(cand).collect()
    }
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    by_group = {}
    for r in rows:
        d = dict(zip(names, r))
        by_group.setdefault((d["family"], d["meter_id"]), []).append(d)
    for members in by_group.values():
        want = sequential(members)
        winners = [rid for rid, (won, _) in want.items() if won]
        last = max(winners, key=lambda rid: want[rid][1] or 0) if winners else None
        for r in members:
            won, version = want[r["record_id"]]
            g = got[r["record_id"]]
            assert (g[0], g[1]) == (won, version), (members, r["record_id"], g, want)
            if r["is_feed"]:
                assert g[2] == (won and r["record_id"] == last)
            else:
                assert g[2] == (not winners) and g[3] == bool(winners)


def test_rows_of_a_validation_task_do_not_grow_with_the_input(spark):
    rows = spark.range(1000).selectExpr("cast(id % 50 as string) meter_id", "timestamp_ntz'2024-03-14 00:15:00' read_time")
    count = 40 * TASK_ROWS
    assert dealt(rows, count).rdd.getNumPartitions() == 40
    assert dealt(rows, None).count() == dealt(rows, count).count() == 1000
