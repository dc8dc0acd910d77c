"""Column expressions used inside the jobs: parsing, calendar, routing, check digits.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow import config as C

# A time as the head-ends write it: date, 'T' or space, time, optional fraction
# and optional zone offset (the offset is dropped, never applied).
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d*)?(Z|[+-]\d{2}(:?\d{2})?)?$"
INT_PATTERN = r"^[0-9]+$"
#: Most measures: a number that fits the stored digits, so that it needs neither repair nor warning.
PLAIN_MEASURE = r"^[0-9]{1,5}(?:\.[0-9]{1,4})?\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text means missing."""
    c = col_(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def time_text_ok(c) -> Column:
    return col_(c).rlike(TIME_PATTERN)


def parse_time_text(c) -> Column:
    """First 19 characters as a zone-less time; null when the text is not a time."""
    c = col_(c)
    return F.when(
        c.rlike(TIME_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz")
    )


def int_text_ok(c) -> Column:
    """A non-negative 32-bit integer written in plain digits."""
    return parse_int_text(c).isNotNull()


def parse_int_text(c) -> Column:
    """The integer; null when the text is anything but digits, or too large for 32 bits."""
    c = col_(c)
    return F.when(c.rlike(INT_PATTERN) & (F.length(F.ltrim(c, F.lit("0"))) <= 10), c.try_cast("int"))


def number_text_ok(c) -> Column:
    return col_(c).rlike(NUMBER_PATTERN)


def measure_parts(c) -> dict:
    """Type a measure text the way the format check does.

    Returns the decimal(18,4) value, the format code (W20004 not a number, W20005
    out of range) and the overflow code W21010 with its cut value.
    """
    c = col_(c)
    plain = F.coalesce(c.rlike(PLAIN_MEASURE), F.lit(False))
    is_num = c.rlike(NUMBER_PATTERN)
    wide = c.try_cast("decimal(38,18)")
    out_of_range = wide.isNull() | (wide < 0) | (wide >= F.lit(C.MEASURE_LIMIT).cast("decimal(38,18)"))
    cut = F.floor(wide, 4)
    overflow = (wide >= 100000) | (wide != cut)
    repaired = (cut % 100000).cast("decimal(18,4)")
    value = (
        F.when(plain, c.try_cast("decimal(18,4)"))
        .when(c.isNull() | ~is_num, F.lit(None).cast("decimal(18,4)"))
        .when(out_of_range, wide.try_cast("decimal(18,4)"))
        .otherwise(repaired)
    )
    fmt_code = (
        F.when(plain | c.isNull(), F.lit(None).cast("string"))
        .when(~is_num, F.lit("W20004"))
        .when(out_of_range, F.lit("W20005"))
    )
    in_range = c.isNotNull() & is_num & ~out_of_range
    overflow_code = F.when(~plain & in_range & overflow, F.lit("W21010"))
    return {
        "value": value,
        "format_code": fmt_code,
        "in_range": plain | in_range,
        "overflow_code": overflow_code,
    }


def read_date(read_time) -> Column:
    return F.to_date(col_(read_time))


def business_day(read_time) -> Column:
    """00:00:00 belongs to the previous day, 00:15:00 onwards to the same day,
    anything strictly between has no business day."""
    t = col_(read_time)
    day_start = F.date_trunc("DAY", t).cast("timestamp_ntz")
    d = F.to_date(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("date"))
        .when(t == day_start, F.date_sub(d, 1))
        .when(t >= day_start + F.expr("INTERVAL 15 MINUTES"), d)
        .otherwise(F.lit(None).cast("date"))
    )


def meter_type(meter_id) -> Column:
    return F.substring(col_(meter_id), 1, 2)


def family(source) -> Column:
    """TMAP readings form the LPI family; all others, unknown and null too, are LP."""
    s = col_(source)
    return F.when(s.eqNullSafe(F.lit(C.TMAP_SOURCE)), F.lit(C.LPI)).otherwise(F.lit(C.LP))


def on_grid(read_time) -> Column:
    """Minute on a 15-minute boundary; seconds are ignored."""
    return F.minute(col_(read_time)) % 15 == 0


def slot_time(read_time) -> Column:
    """True when the time is exactly on a 15-minute slot end."""
    t = col_(read_time)
    return (F.minute(t) % 15 == 0) & (F.second(t) == 0) & (
        F.date_trunc("SECOND", t).cast("timestamp_ntz") == t
    )


def check_digit(ten_digits) -> Column:
    """Check digit of a 10-digit number: five pairs (a, b) summed as
    2a - (9 if a > 4) + b, modulo 10, without complement."""
    s = col_(ten_digits)
    total = F.lit(0)
    for i in range(5):
        a = F.substring(s, 2 * i + 1, 1).cast("int")
        b = F.substring(s, 2 * i + 2, 1).cast("int")
        total = total + 2 * a - F.when(a > 4, 9).otherwise(0) + b
    return (total % 10).cast("int")


def customer_from_registers(id1, id2) -> Column:
    """Customer number from the id1/id2 registers when both have 8 digits:
    last two digits of id2, then id1, then the check digit."""
    id1, id2 = col_(id1), col_(id2)
    base = F.concat(F.substring(id2, 7, 2), id1)
    return F.when(
        id1.rlike(r"^[0-9]{8}$") & id2.rlike(r"^[0-9]{8}$"),
        F.concat(base, check_digit(base).cast("string")),
    )


def dir_date(directory) -> Column:
    """Date formed by the last three segments (yyyy/MM/dd) of a directory path."""
    d = F.regexp_replace(col_(directory), "/+$", "")
    m = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})$"
    txt = F.concat_ws(
        "-", F.regexp_extract(d, m, 2), F.regexp_extract(d, m, 3), F.regexp_extract(d, m, 4)
    )
    return F.when(d.rlike(m), txt.try_cast("date"))


def first_of_month(d) -> Column:
    return F.trunc(col_(d), "month")


def stable_partition(key, n: int) -> Column:
    """A hash that is the same for a key in every run and on every machine."""
    return F.pmod(F.crc32(F.coalesce(col_(key), F.lit("")).cast("binary")), F.lit(n)).cast("int")
