"""Topic messages decode back to the readings; partitions are stable per meter."""

from __future__ import annotations

from pyspark.sql import functions as F

from meterflow.sources import feed as FD
from meterflow.sources import sinks as SK
from tests.feed_rows import feed, record


def test_topic_messages_round_trip_and_keep_a_meter_in_one_partition(spark):
    rows = [record(i, meter_id=f"KA1000000{i % 3}", del_kwh=f"{i}.125") for i in range(1, 10)]
    rows.append(record(10, source="HES-TMAP20210525", comment="2", rec_no=None))
    readings = FD.feed_readings(feed(spark, rows))
    msgs = SK.encode_topic_records(readings, partitions=3)
    cols = [c for c in readings.columns if c not in ("warn_codes", "overflow_codes")]
    schema = readings.select(*cols).schema
    back = msgs.select("record_id", F.from_json("value", schema).alias("r")).select("r.*")
    original = readings.select(*cols)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0

    parts = msgs.groupBy("key").agg(F.count_distinct("partition").alias("n"), F.min("partition").alias("p"))
    assert parts.where("n != 1").count() == 0
    assert {r["p"] for r in parts.collect()} <= {0, 1, 2}
    again = {r["key"]: r["partition"] for r in SK.encode_topic_records(readings, partitions=3).collect()}
    assert again == {r["key"]: r["p"] for r in parts.collect()}
    topics = {r["record_id"]: r["topic"] for r in msgs.collect()}
    assert topics[10] == "lpi-raw" and topics[1] == "lp-raw"


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    stored = spark.createDataFrame([("LP", "KA1", 1, 1), ("LP", "KA2", 1, 1)], "g string, m string, t int, v int")
    changes = spark.createDataFrame([("LP", "KA1", 1, 2), ("LP", "KA3", 1, 1)], "g string, m string, t int, v int")
    once = SK.upsert(stored, changes, ["g", "m", "t"])
    twice = SK.upsert(once, changes, ["g", "m", "t"])
    want = {("LP", "KA1", 1, 2), ("LP", "KA2", 1, 1), ("LP", "KA3", 1, 1)}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in twice.collect()} == want


def test_upsert_partitions_rewrites_only_touched_dates(spark, scratch):
    import datetime as dt
    import os

    from meterflow.sources.sinks import upsert_partitions

    target = os.path.join(scratch, "curated")
    d1, d2 = dt.date(2024, 3, 13), dt.date(2024, 3, 14)
    schema = "meter_id string, read_time string, version int, read_date date"
    spark.createDataFrame(
        [("KA1", "00:15", 1, d1), ("KA2", "00:15", 1, d1), ("KA1", "00:15", 1, d2)], schema
    ).write.partitionBy("read_date").parquet(target)
    untouched = sorted(os.listdir(os.path.join(target, "read_date=2024-03-13")))

    changes = spark.createDataFrame([("KA1", "00:15", 2, d2), ("KA3", "00:30", 1, d2)], schema)
    for _ in range(2):
        upsert_partitions(spark, target, changes, ["meter_id", "read_time", "read_date"], "read_date",
                          os.path.join(scratch, "staging"))
    got = {(r["meter_id"], r["read_time"], r["version"], r["read_date"]) for r in spark.read.parquet(target).collect()}
    assert got == {("KA1", "00:15", 1, d1), ("KA2", "00:15", 1, d1), ("KA1", "00:15", 2, d2), ("KA3", "00:30", 1, d2)}
    assert sorted(os.listdir(os.path.join(target, "read_date=2024-03-13"))) == untouched
    assert not os.path.exists(os.path.join(scratch, "staging"))
