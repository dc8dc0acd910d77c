"""File ingestion jobs: delivered XML and CSV files to typed raw readings.

Per file: name and inflate, unwrap SOAP, derive lineage, number redeliveries,
parse and gate. Per reading: flatten, decode types and qualities, pivot the six
measures, type and repair every field like the raw-topic records, attach master
data and route to the LP or LPI family. The parse result is kept so that the
gate, the ledger and the readings all come from one parse of each file.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config as C
from meterflow.functions import columns as X
from meterflow.operators import master as M
from meterflow.operators import quality as Q
from meterflow.plans.context import Run
from meterflow.sources import csv as CSV
from meterflow.sources import feed as FD
from meterflow.sources import files as FL
from meterflow.sources import xml as XM


def delivered_files(run: Run) -> DataFrame:
    """Every delivery with raw_gzfile, raw_file, text and lineage."""
    if "files" not in run.__dict__:
        named = FL.read_gzip_deliveries(run.tables.deliveries)
        run.__dict__["files"] = FL.file_lineage(named).persist(StorageLevel.MEMORY_AND_DISK)
    return run.__dict__["files"]


def file_numbers(run: Run) -> DataFrame:
    """(delivery_id, raw_file, file_seqno) of every delivery.

    Numbering shuffles by file name, so it works on names alone: a file's text stays where it was read."""
    files = delivered_files(run)
    names = files.select(*[c for c in ("delivery_id", "raw_file", "rec_time", "order_no") if c in files.columns])
    return FL.assign_file_seqno(names, run.tables.file_log).select("delivery_id", "raw_file", "file_seqno")


def _numbered(run: Run, files: DataFrame) -> DataFrame:
    return files.join(file_numbers(run).select("delivery_id", "file_seqno"), "delivery_id").withColumnRenamed("delivery_id", "_d")


def xml_messages(run: Run) -> DataFrame:
    """XML deliveries parsed once, with header attributes and file status."""
    if "xml_messages" not in run.__dict__:
        xml = delivered_files(run).where(F.lower(F.col("file_type")) == "xml")
        msgs = XM.message_header(XM.parse_messages(FL.unwrap_soap(xml)))
        run.__dict__["xml_messages"] = msgs.select("*", XM.gate_code().alias("proc_type")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
    return run.__dict__["xml_messages"]


def xml_values(run: Run) -> DataFrame:
    """Flattened values of accepted XML files with their catalogue decoding."""
    accepted = xml_messages(run).where(F.col("proc_type") == 1)
    return XM.decode_reading_types(XM.flatten_readings(accepted), run.tables.reading_types)


def xml_rows(run: Run) -> DataFrame:
    return XM.reading_rows(xml_values(run), xml_messages(run))


def _typed(records: DataFrame) -> DataFrame:
    """Apply the raw-topic format checks to text records and add calendar columns."""
    typed = FD.check_formats(records)
    return typed.select(
        "*",
        X.family(F.col("source")).alias("family"),
        X.read_date("read_time").alias("read_date"),
        X.meter_type("meter_id").alias("meter_type"),
        X.business_day("read_time").alias("read_time_bias"),
    )


def _ts_text(c) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")


def _text_record(df: DataFrame, values: dict, keys: list[str | F.Column]) -> DataFrame:
    cols = []
    for f in FD.TEXT_FIELDS:
        v = values.get(f, F.lit(None))
        cols.append(v.cast("string").alias(f))
    return df.select(
        *keys,
        F.lit(None).cast("bigint").alias("record_id"),
        F.lit(None).cast("string").alias("topic"),
        *cols,
        F.lit(0).alias("hist_mk"),
    )


def ingest_xml(run: Run) -> DataFrame:
    """Typed readings of accepted XML files that the invalid-data flag does not reject."""
    rows = xml_rows(run).where(~F.col("rejected_e21001"))
    messages = xml_messages(run).select(
        "delivery_id",
        "raw_file",
        "raw_gzfile",
        "file_path",
        "rec_time",
        "length",
        "file_type",
        "msg_id",
        "msg_time",
        "msg_read_group",
        "qos",
        "rev",
        "file_batch_no",
        "batch_mk",
    )
    files = _numbered(run, messages)
    joined = rows.join(files, rows["delivery_id"] == files["_d"], "left").drop("_d")
    values = {
        "source": F.col("source"),
        "meter_id": F.col("meter_id"),
        "fan_id": F.col("fan_id"),
        "rec_no": F.col("rec_no"),
        "comment": F.col("comment"),
        "read_time": F.col("time_text"),
        "interval": F.col("interval"),
        "note": F.col("note"),
        **{m: F.col(m) for m in C.MEASURES},
        "file_type": F.lower(F.col("file_type")),
        "raw_gzfile": F.col("raw_gzfile"),
        "raw_file": F.col("raw_file"),
        "rec_time": _ts_text("rec_time"),
        "file_path": F.col("file_path"),
        "file_size": F.col("length"),
        "file_seqno": F.col("file_seqno"),
        "msg_id": F.col("msg_id"),
        "msg_time": _ts_text("msg_time"),
        "read_group": F.col("msg_read_group"),
        "qos": F.col("qos"),
        "rev": F.col("rev"),
        "rt_count": F.col("rt_count"),
    }
    rec = _text_record(joined, values, ["delivery_id", "reading_pos", "time_text", "findings", "file_batch_no", "batch_mk"])
    return M.enrich_with_master(_typed(rec), run.master)


def csv_files(run: Run) -> DataFrame:
    return CSV.gate_csv_files(CSV.csv_files(delivered_files(run)))


def csv_rows(run: Run) -> DataFrame:
    return CSV.gate_csv_rows(CSV.parse_csv_readings(csv_files(run)))


def ingest_csv(run: Run) -> DataFrame:
    rows = csv_rows(run).where(F.col("code").isNull())
    delivered = csv_files(run).select(
        "delivery_id",
        "raw_file",
        "raw_gzfile",
        "file_path",
        "rec_time",
        "length",
        "file_type",
        "file_batch_no",
        "batch_mk",
    )
    files = _numbered(run, delivered)
    joined = rows.join(files, rows["delivery_id"] == files["_d"], "left").drop("_d")
    values = {
        "source": F.col("source"),
        "meter_id": F.col("meter_id"),
        "fan_id": F.col("fan_id"),
        "rec_no": F.col("rec_no"),
        "comment": F.col("comment"),
        "tmap_cust_id": F.col("tmap_cust_id"),
        "read_time": F.col("read_time_text"),
        "interval": F.col("interval"),
        "note": F.col("note"),
        **{m: F.col(m) for m in C.MEASURES},
        "file_type": F.lower(F.col("file_type")),
        "raw_gzfile": F.col("raw_gzfile"),
        "raw_file": F.col("raw_file"),
        "rec_time": _ts_text("rec_time"),
        "file_path": F.col("file_path"),
        "file_size": F.col("length"),
        "file_seqno": F.col("file_seqno"),
        "read_group": F.split_part(F.regexp_replace(F.col("raw_file"), r"\.[^.]*$", ""), F.lit("_"), F.lit(2)),
        "rt_count": F.col("rt_count"),
    }
    rec = _text_record(joined, values, ["delivery_id", "row_pos", F.col("read_time_text").alias("time_text"), "file_batch_no", "batch_mk"])
    return M.enrich_with_master(_typed(rec), run.master)


def file_gates(run: Run) -> DataFrame:
    """(delivery_id, raw_file, file_seqno, proc_type) of every XML and CSV delivery."""
    x = xml_messages(run).select("delivery_id", "proc_type")
    c = csv_files(run).select("delivery_id", "proc_type")
    return x.unionByName(c).join(file_numbers(run), "delivery_id").select("delivery_id", "raw_file", "file_seqno", "proc_type")


#: A finding of a reading: its code, and the field that it is about, if it is about one.
_FINDING = "array<struct<type_cd: string, col_nm: string>>"


def _findings_of(readings: DataFrame, pos: str, type_findings: F.Column, run: Run) -> DataFrame:
    """One row per finding of ingested readings, exploded from the lists that each row carries."""
    late = F.struct(Q.read_time_code(run.settings).alias("type_cd"), F.lit("read_time").alias("col_nm"))
    master = F.struct(F.col("master_finding").alias("type_cd"), F.lit(None).cast("string").alias("col_nm"))
    single = F.filter(F.array(late, master).cast(_FINDING), lambda f: f["type_cd"].isNotNull())
    found = F.concat(F.col("warn_codes").cast(_FINDING), F.col("overflow_codes").cast(_FINDING), single, type_findings)
    return readings.select(
        "delivery_id", F.col(pos).alias("row_pos"), "time_text", F.explode(found).alias("f"), "source", "meter_id"
    ).select("delivery_id", "row_pos", "time_text", "f.type_cd", "f.col_nm", "source", "meter_id")


def findings(run: Run) -> DataFrame:
    """Every fault found while ingesting accepted files.

    A refused CSV line or XML reading has its refusal alone. Others have the unusable type codes of
    their values, the format warnings and repairs of their fields, the read-time check and ambiguous
    master data. ``severity`` is error for codes that start with E, else warning."""
    null = F.lit(None).cast("string")
    bad_lines = csv_rows(run).where(F.col("code").isNotNull()).select(
        "delivery_id", "row_pos", F.col("read_time_text").alias("time_text"), F.col("code").alias("type_cd"),
        null.alias("col_nm"), "source", "meter_id",
    )
    bad_readings = xml_rows(run).where("rejected_e21001").select(
        "delivery_id", F.col("reading_pos").alias("row_pos"), "time_text", F.lit("E21001").alias("type_cd"),
        null.alias("col_nm"), "source", "meter_id",
    )
    types = F.transform("findings", lambda c: F.struct(c.alias("type_cd"), null.alias("col_nm"))).cast(_FINDING)
    found = (
        bad_lines.unionByName(bad_readings)
        .unionByName(_findings_of(ingest_xml(run), "reading_pos", types, run))
        .unionByName(_findings_of(ingest_csv(run), "row_pos", F.array().cast(_FINDING), run))
    )
    severity = F.when(F.col("type_cd").startswith("E"), F.lit("error")).otherwise(F.lit("warning"))
    return found.select("delivery_id", "row_pos", "time_text", "type_cd", "col_nm", severity.alias("severity"), "source", "meter_id")


# Queries over the tables under ``root``.


def scan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return FL.scan_deliveries(Run(spark, root).tables.deliveries, C.DEFAULT.read_group)


def read_gzip_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return FL.read_gzip_deliveries(Run(spark, root).tables.deliveries).select(
        "delivery_id", "raw_gzfile", "raw_file", "text"
    )


def unwrap_soap(spark: SparkSession, root: str) -> DataFrame:
    files = FL.read_gzip_deliveries(Run(spark, root).tables.deliveries)
    xml = files.where(F.lower(F.col("file_type")) == "xml")
    return FL.unwrap_soap(xml).select("delivery_id", "body")


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    files = FL.file_lineage(FL.read_gzip_deliveries(Run(spark, root).tables.deliveries))
    return files.select("delivery_id", "raw_file", "file_key", "file_path", "file_dir_date", "file_dir_ym", "read_group")


def assign_file_seqno(spark: SparkSession, root: str) -> DataFrame:
    return file_numbers(Run(spark, root))


def delivery_findings(spark: SparkSession, root: str) -> DataFrame:
    return findings(Run(spark, root))


def parse_xml_messages(spark: SparkSession, root: str) -> DataFrame:
    return xml_messages(Run(spark, root)).select(
        "delivery_id",
        "parsed",
        "source",
        "msg_id",
        "corr_id",
        "verb",
        "noun",
        "context",
        "rev",
        "msg_time",
        F.col("msg_read_group").alias("read_group"),
        "qos",
        "msg_idx",
    )


def gate_xml_files(spark: SparkSession, root: str) -> DataFrame:
    return xml_messages(Run(spark, root)).select("delivery_id", "raw_file", "proc_type")


def flatten_readings(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, root)
    return XM.flatten_readings(xml_messages(run).where(F.col("proc_type") == 1))


def decode_reading_types(spark: SparkSession, root: str) -> DataFrame:
    return xml_values(Run(spark, root)).select(
        "delivery_id", "reading_pos", "block_pos", "value_pos", "measure", "value_type", "finding"
    )


def decode_quality(spark: SparkSession, root: str) -> DataFrame:
    return xml_rows(Run(spark, root)).select(
        "delivery_id", "reading_pos", "time_text", "interval", "note", "rec_no", "comment", "rejected_e21001"
    )


def pivot_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return xml_rows(Run(spark, root)).select(
        "delivery_id", "reading_pos", "time_text", "meter_id", "fan_id", *C.MEASURES, "rt_count"
    )


def check_xml_structure(spark: SparkSession, root: str) -> DataFrame:
    return XM.check_xml_structure(xml_values(Run(spark, root)))


def pivot_registers(spark: SparkSession, root: str) -> DataFrame:
    """Register layouts; the columns are the catalogue's register names, in code order."""
    run = Run(spark, root)
    values = xml_values(run).join(
        xml_messages(run).select("delivery_id", F.col("msg_read_group").alias("read_group")), "delivery_id"
    )
    names = sorted(
        {r["name"] for r in run.tables.reading_types.where(F.col("kind").isin(*XM.REGISTER_KINDS)).select("name").collect()}
    )
    return XM.pivot_registers(values, names)


def cast_register_values(spark: SparkSession, root: str) -> DataFrame:
    return XM.cast_register_values(xml_values(Run(spark, root)))


def gate_csv_files(spark: SparkSession, root: str) -> DataFrame:
    return csv_files(Run(spark, root)).select("delivery_id", "raw_file", "proc_type")


def parse_csv_readings(spark: SparkSession, root: str) -> DataFrame:
    return CSV.parse_csv_readings(csv_files(Run(spark, root)))


def gate_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    return csv_rows(Run(spark, root)).select("delivery_id", "row_pos", "code")


def ingest_xml_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return ingest_xml(Run(spark, root)).select(
        "delivery_id",
        "reading_pos",
        "time_text",
        "raw_file",
        "file_seqno",
        "source",
        "meter_id",
        "read_time",
        "rec_no",
        "comment",
        "interval",
        "note",
        "del_kwh",
        "del_kvarh_lag",
        "rt_count",
        "family",
        "match_cnt",
    )


def ingest_csv_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return ingest_csv(Run(spark, root)).select(
        "delivery_id",
        "row_pos",
        "raw_file",
        "file_seqno",
        "source",
        "meter_id",
        "read_time",
        "rec_no",
        "comment",
        "tmap_cust_id",
        "interval",
        "note",
        "del_kwh",
        "rt_count",
        "family",
        "match_cnt",
    )


def late_file_readings(readings: DataFrame, settings: C.Settings = C.DEFAULT) -> DataFrame:
    """Lateness of file readings: numbered backfills (batch_mk 2) are never late."""
    return readings.select("*", Q.is_late(settings, backfill=True).alias("is_late"))


# Reference SQL (DuckDB dialect): the LP delivery listing.
LP_DELIVERY_LISTING_SQL = r"""
SELECT delivery_id, path, regexp_extract(path, '[^/]*$') AS file_name, length, rec_time
FROM deliveries
WHERE regexp_matches(lower(path), '\.(csv|xml|gz)$')
  AND upper(split_part(regexp_replace(path, '^[A-Za-z0-9+.-]+://[^/]*/', ''), '/', 2)) = 'LP'
"""


# Reference SQL (DuckDB dialect): lineage of every delivery. The original name of
# a .gz file is read from its gzip header (FNAME when the FLG byte has bit 8 and
# no extra field), else the object name without .gz.
FILE_LINEAGE_SQL = r"""
WITH d AS (
  SELECT delivery_id, path, file_type, regexp_extract(path, '[^/]*$') AS obj, hex(content) AS h,
         regexp_matches(lower(path), '\.gz$') AS gz
  FROM deliveries
), named AS (
  SELECT *,
    CASE WHEN gz THEN coalesce(
      CASE WHEN substr(h, 1, 4) = '1F8B' AND (strpos('0123456789ABCDEF', substr(h, 8, 1)) - 1) & 8 = 8
                AND (strpos('0123456789ABCDEF', substr(h, 8, 1)) - 1) & 4 = 0
           THEN nullif(decode(unhex(regexp_extract(substr(h, 21), '^((?:[0-9A-F][1-9A-F]|[1-9A-F]0)*)00', 1))), '') END,
      regexp_replace(obj, '(?i)\.gz$', '')) ELSE obj END AS raw_file
  FROM d
), k AS (
  SELECT *, regexp_replace(raw_file, '\.[^.]*$', '') AS file_key,
         regexp_replace(regexp_replace(regexp_replace(path, '^[A-Za-z0-9+.-]+://[^/]*/', ''), '/[^/]*$', ''), '/+$', '') AS file_path
  FROM named
), dd AS (
  SELECT *, CASE WHEN regexp_matches(file_path, '(^|/)[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN TRY_CAST(
      regexp_extract(file_path, '([0-9]{4})/([0-9]{2})/([0-9]{2})$', 1) || '-' ||
      regexp_extract(file_path, '([0-9]{4})/([0-9]{2})/([0-9]{2})$', 2) || '-' ||
      regexp_extract(file_path, '([0-9]{4})/([0-9]{2})/([0-9]{2})$', 3) AS DATE) END AS file_dir_date
  FROM k
)
SELECT delivery_id, raw_file, file_key, file_path, file_dir_date, CAST(date_trunc('month', file_dir_date) AS DATE) AS file_dir_ym,
       CASE WHEN lower(file_type) = 'csv' THEN split_part(file_key, '_', 2) END AS read_group
FROM dd
"""

# Reference SQL (DuckDB dialect): redelivered names continue the ledger's numbering.
FILE_SEQNO_SQL = f"""
WITH l AS ({FILE_LINEAGE_SQL}),
base AS (SELECT raw_file, max(file_seqno) AS b FROM file_log GROUP BY raw_file)
SELECT d.delivery_id, l.raw_file,
       CAST(coalesce(base.b, 0) + row_number() OVER (PARTITION BY l.raw_file ORDER BY d.rec_time, d.delivery_id) AS INTEGER)
         AS file_seqno
FROM deliveries d JOIN l USING (delivery_id) LEFT JOIN base ON base.raw_file = l.raw_file
"""
