"""Register messages: wide layout, customer number and meter multiplier from registers.

The register values are made up for the test.
"""

from __future__ import annotations

from meterflow.functions import columns as X
from meterflow.sources import xml as XM

DECODED = (
    "read_group string, meter_id string, rec_no_text string, time_text string, measure string, "
    "value_text string, kind string, finding string, block_pos int, value_pos int"
)
NAMES = ["ct_ratio", "ctpt_ratio", "del_kwh", "id1", "id2", "pt_ratio"]


def _row(meter, measure, value, pos, kind="config"):
    return ("MN", meter, "1", "2024-03-14T00:00:00", measure, value, kind, None, pos, 0)


def test_register_pivot_derives_customer_and_ratio(spark):
    rows = [
        _row("KA1", "id1", "23456789", 1), _row("KA1", "id2", "99999901", 2),
        _row("KA1", "ct_ratio", "40", 3), _row("KA1", "pt_ratio", "30", 4),
        _row("KA1", "del_kwh", "10.5", 5, kind="total"), _row("KA1", "del_kwh", "11.5", 6, kind="total"),
        _row("KA2", "id1", "1234567", 1), _row("KA2", "id2", "99999901", 2),
        _row("KA2", "ctpt_ratio", "1200", 3), _row("KA2", "ct_ratio", "40", 4),
    ]
    out = {r["meter_id"]: r for r in XM.pivot_registers(spark.createDataFrame(rows, DECODED), NAMES).collect()}
    ka1, ka2 = out["KA1"], out["KA2"]
    base = "01" + "23456789"
    digits = [int(c) for c in base]
    check = sum(2 * a - (9 if a > 4 else 0) + b for a, b in zip(digits[0::2], digits[1::2])) % 10
    assert ka1["cust_id"] == base + str(check)
    assert ka1["meter_ratio"] == 1200 and ka1["del_kwh"] == "11.5" and ka1["rt_count"] == 5
    assert ka2["cust_id"] is None and ka2["meter_ratio"] == 1200


def test_check_digit_column(spark):
    df = spark.createDataFrame([("1234567890",), ("5555555555",)], "n string")
    got = [r[0] for r in df.select(X.check_digit("n")).collect()]
    want = []
    for n in ("1234567890", "5555555555"):
        d = [int(c) for c in n]
        want.append(sum(2 * a - (9 if a > 4 else 0) + b for a, b in zip(d[0::2], d[1::2])) % 10)
    assert got == want
