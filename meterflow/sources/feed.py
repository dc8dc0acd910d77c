"""The raw reading topic: JSON records decoded to text fields, then typed.

A record's ``value`` is a JSON object. Numbers may be quoted or bare, and both
must give the same text; Spark's JSON reader re-renders bare decimals through a
double, so bare numbers are quoted first with one regular expression and the
object is then decoded with an all-string schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import config as C
from meterflow.functions import columns as X

TEXT_FIELDS = (
    "source",
    "meter_id",
    "fan_id",
    "rec_no",
    "comment",
    "tmap_cust_id",
    "read_time",
    "interval",
    "note",
    *C.MEASURES,
    "file_type",
    "raw_gzfile",
    "raw_file",
    "rec_time",
    "file_path",
    "file_size",
    "file_seqno",
    "msg_id",
    "msg_time",
    "read_group",
    "qos",
    "rev",
    "rt_count",
)
TIME_FIELDS = ("read_time", "rec_time", "msg_time")
INT_FIELDS = ("rec_no", "comment", "interval", "note", "file_size", "file_seqno", "rev", "rt_count")
REQUIRED_FIELDS = ("source", "meter_id", "read_time", "interval", "note", "del_kwh", "rt_count")

_VALUE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TEXT_FIELDS] + [T.StructField("hist_mk", T.StringType())]
)
# A bare JSON number right after a key, up to the next comma or closing bracket.
_BARE_NUMBER = r'("[^"\\]*"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}\]])'
# The JSON reader keeps the text of plain integers. Only records with another bare number, or with a
# nested value that may hold one, need the replacement, which costs more than the decoding itself.
_ODD_NUMBER = r'"\s*+:\s*+(?:[\[{]|-?+[0-9]++[.eE+-]|-?+0[0-9]|-0)'


def decode_raw_records(feed: DataFrame) -> DataFrame:
    """One row per topic record with every reading field as text; '' and null are null."""
    value = F.col("value")
    quoted = F.when(value.rlike(_ODD_NUMBER), F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')).otherwise(value)
    j = F.from_json(quoted, _VALUE_SCHEMA)
    # ``inline`` of a one-element array makes the parse a generator output, so
    # the optimizer cannot push each field extraction back into its own
    # from_json call: every record is parsed once, not once per field.
    parsed = feed.select("record_id", "topic", F.inline(F.array(j)))
    hist = X.blank_to_null(F.col("hist_mk"))
    return parsed.select(
        "record_id",
        "topic",
        *[X.blank_to_null(F.col(f)).alias(f) for f in TEXT_FIELDS],
        F.coalesce(X.parse_int_text(hist), F.lit(0)).alias("hist_mk"),
    )


def _warn(code, column: str):
    return F.struct(code.alias("type_cd"), F.lit(column).alias("col_nm"))


_WARN_TYPE = "array<struct<type_cd:string,col_nm:string>>"


def _present(warnings):
    """The warnings whose code is set, in order; most rows have none, and build no array.

    The lambda keeps the projection that types all fields out of whole-stage code generation. There it
    becomes one method, too long for the JVM to compile; on its own it is split into many short ones."""
    none = F.coalesce(*[w["type_cd"] for w in warnings]).isNull()
    found = F.filter(F.array(*warnings), lambda w: w["type_cd"].isNotNull())
    return F.when(none, F.array().cast(_WARN_TYPE)).otherwise(found.cast(_WARN_TYPE))


def check_formats(records: DataFrame) -> DataFrame:
    """Type every field, repair what can be repaired and list one warning per faulty field.

    No row is dropped. ``warn_codes`` holds (type_cd, col_nm) in field order; the
    overflow repairs (W21010) are listed apart in ``overflow_codes``.
    """
    typed = {}
    warns = []
    overflow = []
    for f in TEXT_FIELDS:
        raw = F.col(f)
        code = None
        if f in TIME_FIELDS:
            typed[f] = X.parse_time_text(raw)
            code = F.when(raw.isNotNull() & typed[f].isNull(), F.lit("W20001"))
        elif f in INT_FIELDS:
            typed[f] = X.parse_int_text(raw)
            code = F.when(raw.isNotNull() & typed[f].isNull(), F.lit("W20006"))
        elif f in C.MEASURES:
            parts = X.measure_parts(raw)
            typed[f] = parts["value"]
            code = parts["format_code"]
            overflow.append(_warn(parts["overflow_code"], f))
        else:
            typed[f] = raw
        if f in REQUIRED_FIELDS:
            null_code = F.when(raw.isNull(), F.lit("W_NULL"))
            code = null_code if code is None else F.coalesce(code, null_code)
        if f == "rt_count":
            code = F.coalesce(code, F.when(typed[f] == 0, F.lit("W23001")))
        if code is not None:
            warns.append(_warn(code, f))
    extra = [
        c
        for c in records.columns
        if c not in TEXT_FIELDS and c not in ("record_id", "topic", "hist_mk")
    ]
    return records.select(
        "record_id",
        "topic",
        *[typed[f].alias(f) for f in TEXT_FIELDS],
        "hist_mk",
        *extra,
        _present(warns).alias("warn_codes"),
        _present(overflow).alias("overflow_codes"),
    )


def repair_overflow(records: DataFrame) -> DataFrame:
    """One row per (record, measure) whose text is a non-negative number below the
    decimal limit: the value cut to 5 integer and 4 decimal digits, and W21010 when
    a cut was needed."""
    rows = []
    for m in C.MEASURES:
        parts = X.measure_parts(F.col(m))
        rows.append(
            F.struct(
                F.lit(m).alias("measure"),
                parts["value"].alias("value"),
                parts["overflow_code"].alias("code"),
                parts["in_range"].alias("ok"),
            )
        )
    return (
        records.select("record_id", F.explode(F.array(*rows)).alias("r"))
        .where("r.ok")
        .select("record_id", "r.measure", "r.value", "r.code")
    )


def feed_readings(feed: DataFrame) -> DataFrame:
    """Decoded and typed feed rows, with family and calendar columns added."""
    typed = check_formats(decode_raw_records(feed))
    return typed.select(
        "*",
        X.family(F.col("source")).alias("family"),
        X.read_date("read_time").alias("read_date"),
        X.meter_type("meter_id").alias("meter_type"),
        X.business_day("read_time").alias("read_time_bias"),
    )
