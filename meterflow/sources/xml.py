"""XML deliveries: IEC EventMessage parsing, gating, flattening, decoding and pivoting.

Each body is parsed once with ``from_xml`` against an explicit schema (every
leaf a string, repeated elements as arrays, so a single MeterReading, block or
quality is a one-element list). Text is kept as written. Header properties are
read by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import config as C
from meterflow.functions import columns as X

S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_REF = _struct(("_ref", S))
QUALITY = _struct(("comment", S), ("source", S), ("timeStamp", S), ("ReadingQualityType", _REF))
INTERVAL_READING = _struct(("timeStamp", S), ("value", S), ("ReadingQualities", T.ArrayType(QUALITY)))
BLOCK = _struct(("IntervalReadings", T.ArrayType(INTERVAL_READING)), ("ReadingType", _REF))
NAME = _struct(("name", S), ("NameType", _struct(("name", S))))
METER_READING = _struct(
    ("IntervalBlocks", T.ArrayType(BLOCK)),
    ("Meter", _struct(("mRID", S), ("Names", T.ArrayType(NAME)))),
)
HEADER = _struct(
    *[(n, S) for n in ("Verb", "Noun", "Revision", "Context", "Timestamp", "Source", "MessageID", "CorrelationID")],
    ("Property", T.ArrayType(_struct(("Name", S), ("Value", S)))),
)
EVENT_MESSAGE = _struct(
    ("Header", HEADER),
    ("Payload", _struct(("MeterReadings", _struct(("MeterReading", T.ArrayType(METER_READING)))))),
    ("_corrupt_record", S),
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "ignoreNamespace": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# The root element may follow a declaration, comments and processing instructions.
ROOT_PATTERN = r"^\uFEFF?(?s:\s*(<\?.*?\?>|<!--.*?-->))*\s*<([A-Za-z_][\w.-]*:)?EventMessage[\s>/]"


def _empty_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def _prop(name: str) -> Column:
    props = F.col("msg.Header.Property")
    hit = F.filter(props, lambda p: p["Name"] == name)
    return _empty_null(F.try_element_at(hit, F.lit(1))["Value"])


def parse_messages(bodies: DataFrame) -> DataFrame:
    """Parse every body once; adds ``msg`` (the struct) and ``parsed``."""
    msg = F.from_xml(F.col("body"), EVENT_MESSAGE, XML_OPTIONS)
    staged = bodies.select("*", msg.alias("msg"))
    parsed = (
        F.col("body").rlike(ROOT_PATTERN)
        & F.col("msg").isNotNull()
        & F.col("msg._corrupt_record").isNull()
    )
    return staged.select("*", F.coalesce(parsed, F.lit(False)).alias("parsed"))


def message_header(messages: DataFrame) -> DataFrame:
    """Header attributes of parsed messages; all null when not parsed."""
    def h(n):
        return F.when(F.col("parsed"), _empty_null(F.col(f"msg.Header.{n}")))

    return messages.select(
        "*",
        h("Source").alias("source"),
        h("MessageID").alias("msg_id"),
        h("CorrelationID").alias("corr_id"),
        h("Verb").alias("verb"),
        h("Noun").alias("noun"),
        h("Context").alias("context"),
        X.parse_int_text(h("Revision")).alias("rev"),
        X.parse_time_text(h("Timestamp")).alias("msg_time"),
        h("Timestamp").alias("msg_time_text"),
        F.when(F.col("parsed"), _prop("ReadingTypeGroup")).alias("msg_read_group"),
        F.when(F.col("parsed"), _prop("QOSLevel")).alias("qos"),
        F.when(F.col("parsed"), _prop("MessageIndex")).alias("msg_idx"),
    )


def gate_code() -> Column:
    """File status: 9 not parsed, 10 no header time, 11 bad QoS, 12 unknown source, else 1."""
    ts = F.col("msg_time_text")
    return (
        F.when(~F.col("parsed"), F.lit(9))
        .when(ts.isNull() | (F.trim(ts) == ""), F.lit(10))
        .when(~F.coalesce(F.col("qos").isin(*C.ALLOWED_QOS), F.lit(False)), F.lit(11))
        .when(~F.coalesce(F.col("source").isin(*C.ALLOWED_SOURCES), F.lit(False)), F.lit(12))
        .otherwise(F.lit(1))
    )


def flatten_readings(messages: DataFrame) -> DataFrame:
    """One row per IntervalReadings element of accepted messages, with positions,
    meter and FAN ids, type code, time and value text, quality codes and record
    number text (comment of the last 5.4.260 quality)."""
    mr = messages.select(
        "delivery_id", F.posexplode(F.col("msg.Payload.MeterReadings.MeterReading")).alias("reading_pos", "mr")
    )
    names = F.col("mr.Meter.Names")

    def name_of(kind):
        return F.try_element_at(F.filter(names, lambda n: n["NameType"]["name"] == kind), F.lit(1))["name"]

    blocks = mr.select(
        "delivery_id",
        "reading_pos",
        _empty_null(name_of("MeterUniqueID")).alias("meter_id"),
        _empty_null(name_of("FanUniqueID")).alias("fan_id"),
        F.posexplode_outer(F.col("mr.IntervalBlocks")).alias("block_pos", "blk"),
    )
    values = blocks.select(
        "delivery_id",
        "reading_pos",
        "meter_id",
        "fan_id",
        "block_pos",
        _empty_null(F.col("blk.ReadingType._ref")).alias("type_code"),
        F.posexplode(F.col("blk.IntervalReadings")).alias("value_pos", "iv"),
    )
    quals = F.coalesce(F.col("iv.ReadingQualities"), F.array().cast(T.ArrayType(QUALITY)))
    rec = F.filter(quals, lambda q: q["ReadingQualityType"]["_ref"] == C.RECORD_NUMBER_QUALITY)
    return values.select(
        "delivery_id",
        F.col("reading_pos").cast("int"),
        F.col("block_pos").cast("int"),
        F.col("value_pos").cast("int"),
        "meter_id",
        "fan_id",
        "type_code",
        _empty_null(F.col("iv.timeStamp")).alias("time_text"),
        _empty_null(F.col("iv.value")).alias("value_text"),
        F.transform(quals, lambda q: q["ReadingQualityType"]["_ref"]).alias("quality_codes"),
        _empty_null(F.try_element_at(rec, F.lit(-1))["comment"]).alias("rec_no_text"),
    )


def decode_reading_types(values: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue name and type of each value, and its finding: W24001 no code,
    W23002 the temporary code, E23002 unknown code. With a finding there is no measure.

    The catalogue is a fixed code table (about a hundred rows), so it is broadcast."""
    cat = F.broadcast(
        catalogue.select(
            F.col("code").alias("_code"),
            F.col("name").alias("_name"),
            F.col("value_type").alias("_vtype"),
            F.col("kind").alias("_kind"),
        )
    )
    joined = values.join(cat, values["type_code"] == cat["_code"], "left")
    code = F.col("type_code")
    finding = (
        F.when(code.isNull() | (code == ""), F.lit("W24001"))
        .when(code == C.TEMPORARY_TYPE_CODE, F.lit("W23002"))
        .when(F.col("_code").isNull(), F.lit("E23002"))
    )
    return joined.select(
        *values.columns,
        F.when(finding.isNull(), F.col("_name")).alias("measure"),
        F.col("_vtype").alias("value_type"),
        F.col("_kind").alias("kind"),
        finding.alias("finding"),
    )


def _quality_lookup(code: Column) -> Column:
    """(interval, note) of a quality code, null for codes outside the map."""
    keys = F.array(*[F.lit(k) for k in C.QUALITY_MAP])
    vals = F.array(
        *[F.struct(F.lit(i).alias("interval"), F.lit(n).alias("note")) for i, n in C.QUALITY_MAP.values()]
    )
    return F.try_element_at(F.map_from_arrays(keys, vals), code)


def _last_value(items: Column, measure: str) -> Column:
    """value_text of the last item (document order) whose measure is ``measure``."""
    hits = F.filter(items, lambda i: i["measure"] == F.lit(measure))
    return F.try_element_at(hits, F.lit(-1))["value_text"]


def reading_rows(decoded: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per (delivery, reading, time) with qualities and the six measures.

    Values of one file come from one input row, so the group keys start with
    delivery_id; the grouping uses the ordered item arrays to keep document order."""
    item = F.struct(
        F.col("block_pos"),
        F.col("value_pos"),
        F.col("measure"),
        F.col("value_text"),
        F.col("quality_codes"),
        F.col("rec_no_text"),
        F.col("finding"),
    )
    grouped = decoded.groupBy("delivery_id", "reading_pos", "time_text").agg(
        F.array_sort(F.collect_list(item)).alias("items"),
        F.first("meter_id", ignorenulls=True).alias("meter_id"),
        F.first("fan_id", ignorenulls=True).alias("fan_id"),
    )
    items = F.col("items")
    codes = F.flatten(F.transform(items, lambda i: F.coalesce(i["quality_codes"], F.array().cast("array<string>"))))
    mapped = F.filter(F.transform(codes, _quality_lookup), lambda q: q.isNotNull())
    last_q = F.try_element_at(mapped, F.lit(-1))
    rec_texts = F.filter(F.transform(items, lambda i: i["rec_no_text"]), lambda r: r.isNotNull())
    good = F.filter(items, lambda i: i["finding"].isNull() & i["measure"].isNotNull())
    out = grouped.select(
        "delivery_id",
        "reading_pos",
        "time_text",
        "meter_id",
        "fan_id",
        F.coalesce(last_q["interval"], F.lit(0)).alias("interval"),
        F.coalesce(last_q["note"], F.lit(0)).alias("note"),
        F.try_element_at(rec_texts, F.lit(-1)).alias("rec_no_text"),
        F.exists(codes, lambda c: c == C.INVALID_DATA_QUALITY).alias("rejected_e21001"),
        *[_last_value(good, m).alias(m) for m in C.MEASURES],
        F.size(F.array_distinct(F.transform(good, lambda i: i["measure"]))).cast("int").alias("rt_count"),
        F.array_distinct(F.array_compact(F.transform(items, lambda i: i["finding"]))).alias("findings"),
    )
    hdr = headers.select("delivery_id", F.col("source").alias("_src"))
    joined = out.join(hdr, "delivery_id", "left")
    rec_no = X.parse_int_text(F.col("rec_no_text"))
    tmap = F.col("_src").eqNullSafe(F.lit(C.TMAP_SOURCE))
    return joined.select(
        *[c for c in out.columns],
        F.col("_src").alias("source"),
        F.when(~tmap, rec_no).alias("rec_no"),
        F.when(tmap, rec_no).alias("comment"),
    )


STRUCTURE_CODES = ("E23001", "E23002", "E23003", "E23004", "E23005", "E23006", "E23011")


def check_xml_structure(decoded: DataFrame) -> DataFrame:
    """Structural faults of each flattened value; a value may have several codes."""
    code = F.col("type_code")
    t = F.col("time_text")
    r = F.col("rec_no_text")
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
    checks = [
        F.when(code.isNull() | (code == ""), F.lit("E23001")),
        F.when(code.isNotNull() & (code != "") & (F.col("finding") == "E23002"), F.lit("E23002")),
        F.when(t.isNull(), F.lit("E23003")),
        F.when(t.isNotNull() & ((F.length(t) < 19) | ~t.rlike(iso)), F.lit("E23004")),
        F.when(r.isNull(), F.lit("E23005")),
        F.when(r.isNotNull() & ~r.rlike(r"^[0-9]{1,5}$"), F.lit("E23006")),
        F.when(F.col("value_text").isNull(), F.lit("E23011")),
    ]
    return decoded.select(
        "delivery_id",
        "reading_pos",
        "block_pos",
        "value_pos",
        F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("type_cd"),
    ).select("*", F.lit("xml").alias("stage"))


# Wide layouts of register messages: one column per catalogue name of these kinds.
REGISTER_KINDS = ("register", "total", "config", "instant")


def pivot_registers(decoded: DataFrame, names: list[str]) -> DataFrame:
    """Wide register rows keyed by (group, meter, record, time); one column per
    name in ``names`` (the last value in document order); rt_count counts values."""
    regs = decoded.where(F.col("kind").isin(*REGISTER_KINDS) & F.col("finding").isNull())
    keyed = regs.select(
        "*",
        F.struct("block_pos", "value_pos").alias("_ord"),
    )
    wide = (
        keyed.groupBy("read_group", "meter_id", "rec_no_text", "time_text")
        .pivot("measure", names)
        .agg(F.max_by("value_text", "_ord"))
    )
    present = [F.when(F.col(n).isNotNull(), 1).otherwise(0) for n in names]
    total = present[0]
    for p in present[1:]:
        total = total + p
    out = wide.withColumn("rt_count", total.cast("int"))
    # Derived from the configuration registers: the customer number (id1, id2)
    # and the meter multiplier (ctpt_ratio, else pt_ratio * ct_ratio).
    if {"id1", "id2"} <= set(names):
        out = out.withColumn("cust_id", X.customer_from_registers("id1", "id2"))
    if {"ctpt_ratio", "ct_ratio", "pt_ratio"} <= set(names):
        ratio = F.coalesce(
            F.col("ctpt_ratio").try_cast("bigint"),
            F.col("pt_ratio").try_cast("bigint") * F.col("ct_ratio").try_cast("bigint"),
        )
        out = out.withColumn("meter_ratio", ratio)
    return out


BOOL_TRUE = ("true", "1", "yes")
BOOL_FALSE = ("false", "0", "no")


def cast_register_values(decoded: DataFrame) -> DataFrame:
    """Cast register values by catalogue type; a failing value is dropped with its
    code (E23007 bad syntax, E23008 too large, E23009 conversion failed, E23010
    id1/id2 over 8 characters or tou_id not 1 to 6 digits)."""
    v = F.col("value_text")
    vt = F.lower(F.col("value_type"))
    num = r"^[+-]?[0-9]+(\.[0-9]+)?$"
    int_syntax = r"^[+-]?[0-9]+(\.[0-9]*)?$"
    dbl = v.try_cast("double")
    integral = F.regexp_extract(v, r"^([+-]?[0-9]+)", 1)
    code = (
        F.when(v.isNull(), F.lit(None))
        .when(F.col("measure").isin("id1", "id2") & (F.length(v) > 8), F.lit("E23010"))
        .when((F.col("measure") == "tou_id") & ~v.rlike(r"^[0-9]{1,6}$"), F.lit("E23010"))
        .when(vt.isin("integer", "bigint") & ~v.rlike(int_syntax), F.lit("E23007"))
        .when((vt == "integer") & integral.try_cast("int").isNull(), F.lit("E23008"))
        .when((vt == "bigint") & integral.try_cast("bigint").isNull(), F.lit("E23008"))
        .when(vt.isin("double", "float", "decimal") & ~v.rlike(num), F.lit("E23007"))
        .when(vt.isin("double", "float", "decimal") & (dbl.isNull() | F.isnan(dbl)), F.lit("E23009"))
        .when(vt == "timestamp", F.when(X.parse_time_text(F.regexp_replace(v, "T", " ")).isNull(), F.lit("E23009")))
        .when(vt == "boolean", F.when(~F.lower(v).isin(*BOOL_TRUE, *BOOL_FALSE), F.lit("E23009")))
    )
    typed = F.when(code.isNull(), v)
    return decoded.where(F.col("kind").isin(*REGISTER_KINDS)).select(
        "delivery_id",
        "reading_pos",
        "block_pos",
        "value_pos",
        "measure",
        "value_type",
        code.alias("type_cd"),
        F.when(code.isNull() & vt.isin("integer", "bigint"), integral).otherwise(typed).alias("value_text_clean"),
        F.when(code.isNull() & vt.isin("double", "float", "decimal"), dbl).alias("value_double"),
        F.when(code.isNull() & vt.isin("integer", "bigint"), integral.try_cast("bigint")).alias("value_long"),
        F.when(code.isNull() & (vt == "timestamp"), X.parse_time_text(v)).alias("value_time"),
        F.when(code.isNull() & (vt == "boolean"), F.lower(v).isin(*BOOL_TRUE)).alias("value_bool"),
    )
