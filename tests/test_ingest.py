"""Delivered files round trip: XML (plain, SOAP-wrapped, gzip) and CSV, gates included.

All files here are made up for the tests: invented meters, sources and values.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import os
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.plans import ingest as I
from meterflow.plans.context import Run
from meterflow.sources import files as FL
from meterflow.sources import xml as XM

DEL_KWH = "0.0.2.9.1.2.12.0.0.0.0.0.0.0.0.3.72.0"
REC_KWH = "0.0.2.9.19.2.12.0.0.0.0.0.0.0.0.3.72.0"
HEADER = "FAN_ID,SOURCE,CUST_ID,METER_ID,READ_TIME,REC_NO,DEL_KWH,REC_KWH,DEL_KVARH_LAG,DEL_KVARH_LEAD,REC_KVARH_LAG,REC_KVARH_LEAD,INTERVAL,NOTE"


def _reading(t: str, value: str, rec_no: str) -> str:
    return (
        f"<IntervalReadings><timeStamp>{t}</timeStamp><value>{value}</value>"
        f'<ReadingQualities><ReadingQualityType ref="1.0.0"/></ReadingQualities>'
        f'<ReadingQualities><comment>{rec_no}</comment><ReadingQualityType ref="5.4.260"/></ReadingQualities>'
        f"</IntervalReadings>"
    )


def message(source="HES-DAS20180705", qos="LEVEL-2", timestamp="2024-03-14T05:14:27.000+08:00") -> str:
    t1, t2 = "2024-03-14T04:15:00.000+08:00", "2024-03-14T04:30:00.000+08:00"
    block_del = f"<IntervalBlocks>{_reading(t1, '2831.6360', '11')}{_reading(t2, '2831.7594', '12')}<ReadingType ref=\"{DEL_KWH}\"/></IntervalBlocks>"
    block_rec = f"<IntervalBlocks>{_reading(t1, '0', '11')}{_reading(t2, '0', '12')}<ReadingType ref=\"{REC_KWH}\"/></IntervalBlocks>"
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<EventMessage xmlns="http://iec.ch/TC57/2011/schema/message"><Header><Verb>created</Verb>'
        "<Noun>MeterReadings</Noun><Revision>1</Revision><Context>PRODUCTION</Context>"
        f"<Timestamp>{timestamp}</Timestamp><Source>{source}</Source><MessageID>m-1</MessageID>"
        "<CorrelationID>m-1</CorrelationID>"
        "<Property><Name>ReadingTypeGroup</Name><Value>LP</Value></Property>"
        f"<Property><Name>QOSLevel</Name><Value>{qos}</Value></Property>"
        "<Property><Name>MessageIndex</Name><Value>1/1</Value></Property></Header>"
        '<Payload><MeterReadings xmlns="http://iec.ch/TC57/2011/MeterReadings#"><MeterReading>'
        f"{block_del}{block_rec}"
        '<Meter><mRID>x</mRID><Names><name>KA10000001</name><NameType><name>MeterUniqueID</name></NameType></Names></Meter>'
        "</MeterReading></MeterReadings></Payload></EventMessage>"
    )


def soap(xml: str) -> str:
    return (
        '  \n<soapenv:Envelope xmlns:soapenv="http://schemas.xmlsoap.org/soap/envelope/"><soapenv:Body>'
        f"<![CDATA[   \n{xml}]]></soapenv:Body></soapenv:Envelope>"
    )


def gz(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with gzip.GzipFile(filename=name, mode="wb", fileobj=buf, mtime=0) as f:
        f.write(data)
    return buf.getvalue()


def _deliveries(spark, small, files):
    schema = spark.read.parquet(os.path.join(small, "deliveries.parquet")).schema
    rows = []
    for i, (path, content, ftype) in enumerate(files, start=1):
        rows.append((i, path, dt.datetime(2024, 3, 14, 6, i), len(content), content, ftype,
                     dt.datetime(2024, 3, 14, 6, i), None, 1))
    return spark.createDataFrame(rows, schema)


def test_xml_and_csv_deliveries_round_trip(spark, small):
    base = "s3a://bucket/created/lp/2024/03/14/"
    name = "LP_m-1_20240314051927.xml"
    good = message()
    csv_ok = "\ufeff" + HEADER + "\r\n" + "\r\n".join([
        "F1,HES-CHT20180705,,KA10000002,2024-03-13T00:15:00,7,0.2129,,0.0236,,,,1,1",
        "F1,HES-NOPE,,KA10000002,2024-03-13T00:30:00,8,0.5,,0.1,,,,1,1",
        "F1,HES-CHT20180705,,KA10000002,2024-03-13T00:45:00,9,0.5,,0.1,,,1,1",
    ]) + "\r\n"
    swapped = HEADER.replace("FAN_ID,SOURCE", "SOURCE,FAN_ID") + "\r\n" + "HES-CHT20180705,F1,,KA1,2024-03-13T00:15:00,7,1,,,,,,1,1\r\n"
    files = [
        (base + name, good.encode(), "xml"),                                         # 1 accepted
        (base + "LP_m-2_20240314051928.xml", soap(good).encode(), "xml"),            # 2 SOAP, accepted
        (base + "LP_m-3_20240314051929.xml.gz", gz("LP_inner.xml", good.encode()), "xml"),  # 3 gzip, header name
        (base + "LP_m-4.xml", message(timestamp="").encode(), "xml"),                # 4 no header time
        (base + "LP_m-5.xml", message(qos="LEVEL-9").encode(), "xml"),               # 5 bad QoS
        (base + "LP_m-6.xml", message(source="HES-NOPE").encode(), "xml"),           # 6 unknown source
        (base + "LP_m-7.xml", good[: len(good) // 2].encode(), "xml"),               # 7 truncated
        (base + "HES-CHT20180705_LP_20240314_0001.csv", csv_ok.encode(), "CSV"),     # 8 accepted, odd rows
        (base + "HES-CHT20180705_LP_20240314_0002.csv", swapped.encode(), "csv"),    # 9 swapped header
        (base + "HES-CHT20180705_LP_20240314_0003.csv", b"", "csv"),                 # 10 empty
    ]
    run = Run(spark, small, overrides={"deliveries": _deliveries(spark, small, files)})

    gates = {r["delivery_id"]: r["proc_type"] for r in I.file_gates(run).collect()}
    assert gates == {1: 1, 2: 1, 3: 1, 4: 10, 5: 11, 6: 12, 7: 9, 8: 1, 9: 13, 10: 14}

    named = {r["delivery_id"]: (r["raw_file"], r["raw_gzfile"]) for r in I.delivered_files(run).collect()}
    assert named[3] == ("LP_inner.xml", "LP_m-3_20240314051929.xml.gz")
    assert named[1] == (name, None)

    xml = I.ingest_xml(run)
    got = sorted(
        (r["delivery_id"], r["meter_id"], r["read_time"], r["rec_no"], r["del_kwh"], r["rec_kwh"], r["rt_count"])
        for r in xml.collect()
    )
    one = [
        ("KA10000001", dt.datetime(2024, 3, 14, 4, 15), 11, Decimal("2831.6360"), Decimal("0.0000"), 2),
        ("KA10000001", dt.datetime(2024, 3, 14, 4, 30), 12, Decimal("2831.7594"), Decimal("0.0000"), 2),
    ]
    assert got == sorted([(d, *r) for d in (1, 2, 3) for r in one])

    rows = {r["row_pos"]: r["code"] for r in I.csv_rows(run).where(F.col("delivery_id") == 8).collect()}
    assert rows == {2: None, 3: "E20014", 4: "E20013"}
    csv = I.ingest_csv(run).collect()
    assert [(r["meter_id"], r["read_time"], r["rec_no"], r["del_kwh"], r["rt_count"]) for r in csv] == [
        ("KA10000002", dt.datetime(2024, 3, 13, 0, 15), 7, Decimal("0.2129"), 2)
    ]


def test_gzip_name_falls_back_to_the_object_name(spark):
    no_name = gzip.compress(b"<x/>", mtime=0)
    df = spark.createDataFrame([(no_name,), (gz("inner.xml", b"<x/>"),)], "content binary")
    got = [r[0] for r in df.select(FL.gunzip(F.col("content"))["name"]).collect()]
    assert got == [None, "inner.xml"]


def test_gzip_names_of_any_header(spark):
    def packed(flags: int, between: bytes) -> bytes:
        return b"\x1f\x8b\x08" + bytes([flags]) + gzip.compress(b"<x/>", mtime=0)[4:10] + between + gzip.compress(b"<x/>", mtime=0)[10:]

    extra = (2000).to_bytes(2, "little") + b"e" * 2000 + b"inner.xml\0"
    rows = [(packed(12, extra),), (packed(8, "z\xe4hler.xml".encode("latin-1") + b"\0"),), (packed(8, "zähler.xml".encode() + b"\0"),), (b"\x1f\x8b",), (None,)]
    df = spark.createDataFrame(rows, "content binary").select(FL.gunzip(F.col("content")).alias("f"))
    got = [(r.f.name, r.f.body and bytes(r.f.body)) for r in df.collect()]
    assert got == [("inner.xml", b"<x/>"), ("zähler.xml", b"<x/>"), ("zähler.xml", b"<x/>"), (None, None), (None, None)]


def test_bodies_of_messages(spark):
    message = "<EventMessage><Payload/></EventMessage>"
    texts = ["<a><![CDATA[ " + message + "]]></a>", "<a><![CDATA[" + message, message]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.body for r in FL.unwrap_soap(df).collect()] == [message, texts[1], message]


def test_messages_without_header_with_comment_and_with_prefix(spark):
    head = "<Header><Source>HES-CHT20180705</Source><Timestamp>2024-03-14 05:00:00</Timestamp></Header>"
    bodies = [
        "<EventMessage><Payload/></EventMessage>",
        f"<?xml version='1.0'?><!-- made up for the test --><EventMessage>{head}</EventMessage>",
        f"<m:EventMessage xmlns:m='u'>{head.replace('<', '<m:').replace('<m:/', '</m:')}</m:EventMessage>",
        f"<EventMessage>{head}",
        f"<Other>{head}</Other>",
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "delivery_id int, body string")
    got = XM.message_header(XM.parse_messages(df)).select("delivery_id", XM.gate_code().alias("code"), "msg_time_text").orderBy("delivery_id")
    assert [(r.code, r.msg_time_text is not None) for r in got.collect()] == [(10, False), (11, True), (11, True), (9, False), (9, False)]


def test_findings_of_delivered_files(spark, small):
    """Refused lines and readings have their refusal alone, others one row per fault."""
    base = "s3a://bucket/created/lp/2024/03/14/"
    csv = "\r\n".join([
        HEADER,
        "F1,HES-CHT20180705,,KA99999902,2024-03-13T00:15:00,7,x,,0.1,,,,1,1",
        "F1,HES-NOPE,,KA99999902,2024-03-13T00:30:00,8,x,,0.1,,,,1,1",
        "F1,HES-CHT20180705,,KA99999902,2024-03-13T00:45:00,9,0.5,,0.1,,,1,1",
        "F1,HES-CHT20180705,,KA99999902,2024-03-18T00:15:00,7,1,,0.1,,,,1,1",
    ])
    unknown = message().replace(REC_KWH, "9.9.9")
    invalid = message().replace('ref="1.0.0"', f'ref="{C.INVALID_DATA_QUALITY}"', 1)
    files = [
        (base + "HES-CHT20180705_LP_1.csv", csv.encode(), "csv"),
        (base + "LP_unknown.xml", unknown.encode(), "xml"),
        (base + "LP_invalid.xml", invalid.encode(), "xml"),
        (base + "LP_again.xml", unknown.encode(), "xml"),
        (base + "LP_bad.xml", message(qos="LEVEL-9").encode(), "xml"),
    ]
    found = I.findings(Run(spark, small, overrides={"deliveries": _deliveries(spark, small, files)})).collect()
    got = sorted((r["delivery_id"], r["row_pos"], r["time_text"][11:16], r["type_cd"], r["col_nm"] or "", r["severity"]) for r in found)
    assert got == [
        (1, 2, "00:15", "W20004", "del_kwh", "warning"),
        (1, 3, "00:30", "E20014", "", "error"),
        (1, 4, "00:45", "E20013", "", "error"),
        (1, 5, "00:15", "W21001", "read_time", "warning"),
        (2, 0, "04:15", "E23002", "", "error"),
        (2, 0, "04:30", "E23002", "", "error"),
        (3, 0, "04:15", "E21001", "", "error"),
        (4, 0, "04:15", "E23002", "", "error"),
        (4, 0, "04:30", "E23002", "", "error"),
    ]


def test_numbering_files_leaves_their_text_in_place(spark, small):
    plan = I.delivered_files(Run(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan


def test_inflated_files_are_handed_back_a_few_at_a_time():
    packed = pd.Series([gzip.compress(b"made up %d" % i) for i in range(120)])
    parts = list(FL.gunzip.func(iter([packed])))
    assert max(len(p) for p in parts) <= 50
    assert [b for p in parts for b in p["body"]] == [b"made up %d" % i for i in range(120)]
