"""Format checks, repairs, read-time warnings, reject rules and the calendar, case by case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from meterflow.operators import quality as Q
from meterflow.sources import feed as FD
from tests.feed_rows import feed, record


def _typed(spark, rows):
    return FD.feed_readings(feed(spark, rows))


def _by_id(df, *cols):
    return {r["record_id"]: tuple(r[c] for c in cols) for r in df.select("record_id", *cols).collect()}


def test_quoted_and_bare_numbers_give_the_same_values(spark):
    bare = '{"source":"HES-CHT20180705","meter_id":"KA10000001","read_time":"2024-03-14 10:15:00",' \
           '"interval":1,"note":1,"rec_no":12,"del_kwh":1.25,"rt_count":6}'
    got = _by_id(_typed(spark, [record(1), record(2, raw=bare)]), "rec_no", "del_kwh", "rt_count")
    assert got[1] == got[2] == (12, Decimal("1.2500"), 6)


def test_numbers_keep_their_text_however_they_are_written(spark):
    # Made up for the test: plain and odd numbers, bare and quoted, and a nested value.
    texts = ["7", "-7", "0", "-0", "1.10", "2e3", "12345678901234567890", "100000.00005", "2147483648"]
    rows = [record(i, raw=f'{{"rec_no" : {t}, "del_kwh":{t}}}') for i, t in enumerate(texts)]
    rows.append(record(99, raw='{"rec_no":{"a":1},"del_kwh":7}'))
    got = _by_id(FD.decode_raw_records(feed(spark, rows)), "rec_no", "del_kwh")
    assert got == {i: (t, t) for i, t in enumerate(texts)} | {99: ('{"a":"1"}', "7")}


def test_typing_is_split_into_methods_that_the_jvm_compiles(spark):
    plan = FD.check_formats(FD.decode_raw_records(feed(spark, [record(1)])))._jdf.queryExecution().executedPlan().toString()
    assert plan.startswith("Project"), "whole-stage code generation would mark the typing projection with a star"


def test_empty_and_missing_fields_are_null_without_warning_when_optional(spark):
    rows = [record(1, fan_id=""), record(2, fan_id=None), record(3, meter_id="")]
    got = _by_id(_typed(spark, rows), "fan_id", "meter_id", "warn_codes")
    assert got[1][0] is None and got[2][0] is None
    assert got[1][2] == [] and got[2][2] == []
    assert got[3][1] is None
    assert [(w["type_cd"], w["col_nm"]) for w in got[3][2]] == [("W_NULL", "meter_id")]


def test_times_keep_the_wall_clock_and_drop_offsets(spark):
    rows = [
        record(1, read_time="2024-03-14T06:45:00.000+08:00"),
        record(2, read_time="2024-03-14 06:45:00"),
        record(3, read_time="2022-11"),
        record(4, read_time="abc"),
    ]
    got = _by_id(_typed(spark, rows), "read_time", "warn_codes")
    assert got[1][0] == got[2][0] == dt.datetime(2024, 3, 14, 6, 45)
    for rid in (3, 4):
        assert got[rid][0] is None
        codes = [(w["type_cd"], w["col_nm"]) for w in got[rid][1]]
        assert ("W20001", "read_time") in codes


def test_integer_fields(spark):
    rows = [record(1, rec_no="2147483648"), record(2, rec_no="-3"), record(3, rec_no="12.5"), record(4, rec_no="0007")]
    got = _by_id(_typed(spark, rows), "rec_no", "warn_codes")
    for rid in (1, 2, 3):
        assert got[rid][0] is None
        assert ("W20006", "rec_no") in [(w["type_cd"], w["col_nm"]) for w in got[rid][1]]
    assert got[4] == (7, [])


def test_measures_warn_and_repair(spark):
    rows = [
        record(1, del_kwh="abc"),
        record(2, del_kwh="-1"),
        record(3, del_kwh="123456.78919"),
        record(4, del_kwh="1.500000"),
        record(5, del_kwh="100000"),
        record(6, del_kwh="456.1234546546"),
    ]
    t = _typed(spark, rows)
    got = _by_id(t, "del_kwh", "warn_codes", "overflow_codes")
    assert got[1][0] is None and ("W20004", "del_kwh") in [(w[0], w[1]) for w in got[1][1]]
    assert got[2][0] == Decimal("-1.0000") and ("W20005", "del_kwh") in [(w[0], w[1]) for w in got[2][1]]
    assert got[3][0] == Decimal("23456.7891") and [(w[0], w[1]) for w in got[3][2]] == [("W21010", "del_kwh")]
    assert got[4][0] == Decimal("1.5000") and got[4][2] == []
    assert got[5][0] == Decimal("0.0000") and [(w[0], w[1]) for w in got[5][2]] == [("W21010", "del_kwh")]
    assert got[6][0] == Decimal("456.1234")


def test_repair_overflow_rows(spark):
    rows = [record(1, del_kwh="123456.78919", rec_kwh="abc"), record(2, del_kwh="-5")]
    out = FD.repair_overflow(FD.decode_raw_records(feed(spark, rows)))
    got = {(r["record_id"], r["measure"]): (r["value"], r["code"]) for r in out.collect()}
    assert got[(1, "del_kwh")] == (Decimal("23456.7891"), "W21010")
    assert (1, "rec_kwh") not in got and (2, "del_kwh") not in got
    assert got[(1, "rec_kvarh_lag")] == (Decimal("0.0000"), None)


def test_rt_count_zero_warns(spark):
    got = _by_id(_typed(spark, [record(1, rt_count="0")]), "warn_codes")
    assert ("W23001", "rt_count") in [(w[0], w[1]) for w in got[1][0]]


def test_read_time_warnings_first_match(spark):
    rows = [
        record(1, read_time="2024-03-17 00:15:00", rec_time="2024-03-18 00:00:00"),
        record(2, source="HES-DAS20180705", read_time="2023-01-21 00:00:00", rec_time="2023-01-22 00:00:00"),
        record(3, source="HES-DAS20180705", read_time="2023-01-21 00:15:00", rec_time="2023-01-22 00:00:00"),
        record(4, read_time="2024-03-14 10:45:00", rec_time="2024-03-14 10:30:00"),
        record(5),
    ]
    out = Q.check_read_times(_typed(spark, rows))
    got = {r["record_id"]: r["code"] for r in out.collect()}
    assert got == {1: "W21001", 2: "W24001", 3: None, 4: "W21002", 5: None}


def test_reject_rules_in_order(spark):
    tmap = "HES-TMAP20210525"
    rows = [
        record(1, read_time=None),
        record(2, read_time="2024-03-14 10:16:30"),
        record(3, read_time="2024-03-18 23:45:00"),
        record(4, read_time="2024-03-19 00:00:00"),
        record(5, rt_count="5"),
        record(6, del_kwh=None),
        record(7, meter_id=None),
        record(8, read_time="2017-12-31 23:45:00"),
        record(9, source=tmap, comment="5", rec_no=None),
        record(10, source=tmap, comment=None, rec_no=None),
        record(11, source=tmap, comment="5", note="2", rec_no=None),
        record(12, read_time="2024-03-14 10:15:59", rt_count="2"),
        record(13, read_time=None, rt_count="5"),
    ]
    out = Q.reject_readings(_typed(spark, rows))
    got = {r["record_id"]: r["code"] for r in out.collect()}
    assert got == {
        1: "E20001", 2: "E20002", 3: None, 4: "E20003", 5: "E20004", 6: "E20005", 7: "E20006",
        8: "E20007", 9: "E20012", 10: None, 11: None, 12: None, 13: "E20001",
    }


def test_business_day_and_meter_type(spark):
    rows = [
        record(1, read_time="2024-03-14 00:00:00"),
        record(2, read_time="2024-03-14 00:15:00"),
        record(3, read_time="2024-03-14 00:07:00"),
        record(4, read_time="2024-03-14 23:45:00", meter_id="ZZ00000001"),
        record(5, read_time=None, meter_id=None),
    ]
    got = _by_id(_typed(spark, rows), "read_date", "read_time_bias", "meter_type")
    d = dt.date
    assert got[1] == (d(2024, 3, 14), d(2024, 3, 13), "KA")
    assert got[2] == (d(2024, 3, 14), d(2024, 3, 14), "KA")
    assert got[3] == (d(2024, 3, 14), None, "KA")
    assert got[4] == (d(2024, 3, 14), d(2024, 3, 14), "ZZ")
    assert got[5] == (None, None, None)


def test_family_by_source(spark):
    rows = [record(1, source="HES-TMAP20210525"), record(2), record(3, source="hes-tmap20210525")]
    got = _by_id(_typed(spark, rows), "family")
    assert got[1] == ("LPI",) and got[2] == ("LP",)


def test_lateness_and_replays(spark):
    rows = [
        record(1, read_time="2024-03-10 00:00:00"),
        record(2, read_time="2024-03-10 00:15:00"),
        record(3, read_time="2024-03-01 00:00:00", hist_mk="1"),
    ]
    t = _typed(spark, rows)
    got = {r["record_id"]: r["late"] for r in t.select("record_id", Q.is_late().alias("late")).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_every_record_keeps_one_row(spark):
    rows = [record(i, raw="not json" if i == 3 else None) for i in range(1, 6)]
    t = _typed(spark, rows)
    assert t.count() == 5
    assert t.where(F.col("record_id") == 3).select("meter_id").first()[0] is None
