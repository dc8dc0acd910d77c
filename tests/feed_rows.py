"""Build raw topic records for tests: invented meters and values, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

FEED_SCHEMA = (
    "record_id bigint, topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, value string"
)

BASE = {
    "source": "HES-CHT20180705",
    "meter_id": "KA10000001",
    "fan_id": "F1",
    "rec_no": "12",
    "read_time": "2024-03-14 10:15:00",
    "interval": "1",
    "note": "1",
    "del_kwh": "1.2500",
    "rec_kwh": "0",
    "del_kvarh_lag": "0.1",
    "del_kvarh_lead": "0",
    "rec_kvarh_lag": "0",
    "rec_kvarh_lead": "0",
    "file_type": "xml",
    "raw_file": "LP_a_20240314103000.xml",
    "rec_time": "2024-03-14 10:30:00",
    "file_size": "6000",
    "file_seqno": "1",
    "msg_time": "2024-03-14 10:29:00",
    "read_group": "LP",
    "rt_count": "6",
}


def record(record_id: int, raw: str | None = None, **fields) -> tuple:
    """One topic record; fields override the base reading, None removes a field.

    ``raw`` replaces the whole JSON text (for bare numbers or broken JSON)."""
    value = dict(BASE)
    for k, v in fields.items():
        if v is None:
            value.pop(k, None)
        else:
            value[k] = v
    text = raw if raw is not None else json.dumps(value)
    ts = dt.datetime(2024, 3, 14, 11, 0) + dt.timedelta(seconds=record_id)
    return (record_id, "meter.lp.raw", 0, record_id, ts, value.get("meter_id", ""), text)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)
