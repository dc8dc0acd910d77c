"""Delivered files: listing, gzip inflation, SOAP unwrapping, lineage and numbering.

A delivery row is one file: path, size, receipt time, bytes. On a cluster the
rows come from ``spark.read.format("binaryFile")`` over the landing bucket (see
``list_files``); the jobs only need the columns of the ``deliveries`` table.
One file is one row, so everything here is a narrow per-file step.
"""

from __future__ import annotations

import gzip
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from meterflow.functions import columns as X

FILE_SUFFIX = r"(?i)\.(csv|xml|gz)$"

# The gzip inflater below runs on executors. Shipping this module by value lets
# workers run it without the package being installed on every node.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List delivered files under ``root`` with their bytes, in the deliveries shape.

    ``content`` is only read by the steps that select it; a listing that keeps
    only path, length and time never loads file bodies."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*")
        .load(root)
    )
    return df.select(
        F.xxhash64("path").alias("delivery_id"),
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
        F.lower(F.regexp_extract("path", r"(?i)\.(csv|xml)(\.gz)?$", 1)).alias("file_type"),
        F.col("modificationTime").cast("timestamp_ntz").alias("rec_time"),
        F.lit(None).cast("string").alias("file_batch_no"),
        F.lit(1).alias("batch_mk"),
    ).where(F.col("path").rlike(FILE_SUFFIX))


def object_key(path) -> Column:
    """Path after scheme and bucket: s3a://bucket/created/lp/x.xml -> created/lp/x.xml."""
    return F.regexp_replace(X.col_(path), r"^[A-Za-z0-9+.-]+://[^/]*/", "")


def file_name(path) -> Column:
    return F.element_at(F.split(X.col_(path), "/"), -1)


def scan_deliveries(deliveries: DataFrame, read_group: str = "LP") -> DataFrame:
    """Files of one read group: .csv/.xml/.gz (any case) whose second key segment,
    upper-cased, is the group. Redeliveries (same path) are all kept."""
    seg = F.try_element_at(F.split(object_key("path"), "/"), F.lit(2))
    return deliveries.where(
        F.col("path").rlike(FILE_SUFFIX) & (F.upper(seg) == read_group.upper())
    ).select("delivery_id", "path", file_name("path").alias("file_name"), "length", "rec_time")


def _inflate(b: bytes | None) -> bytes | None:
    if b is None:
        return None
    if len(b) == 0:
        return b""
    try:
        return gzip.decompress(b)
    except (OSError, EOFError, zlib.error):
        return None


def _header_name(b: bytes | None) -> str | None:
    """The original name in a gzip header (RFC 1952), None when there is none.

    The header is ID1 ID2 CM FLG MTIME(4) XFL OS, an extra field with its length before it
    when FLG has bit 4, and a zero-terminated name when it has bit 8. Names are Latin-1 by
    the standard, but many writers put UTF-8, so that is tried first."""
    if not b or len(b) < 12 or b[:2] != b"\x1f\x8b" or not b[3] & 8:
        return None
    start = 12 + int.from_bytes(b[10:12], "little") if b[3] & 4 else 10
    end = b.find(0, start)
    if end <= start:
        return None
    try:
        return b[start:end].decode()
    except UnicodeDecodeError:
        return b[start:end].decode("latin-1")


#: Files that are inflated before their bytes are handed back.
FILES_AT_ONCE = 50


@F.pandas_udf(T.StructType([T.StructField("body", T.BinaryType()), T.StructField("name", T.StringType())]))
def gunzip(contents: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Inflated bytes (null when corrupt) and the name in the header.

    An Arrow batch may hold thousands of files. They are inflated and returned a few at a time, since
    all of them unpacked would not fit into a worker's memory."""
    for content in contents:
        for start in range(0, len(content), FILES_AT_ONCE):
            part = content.iloc[start : start + FILES_AT_ONCE]
            yield pd.DataFrame({"body": part.map(_inflate), "name": part.map(_header_name)}, dtype=object)


def read_gzip_deliveries(deliveries: DataFrame) -> DataFrame:
    """Inflate .gz deliveries and name every file.

    raw_gzfile is the object name of a compressed file, raw_file the name from
    its gzip header (or the object name without .gz); text is the content as
    UTF-8 (byte-order mark kept). ``utf8_ok`` tells whether the bytes were valid."""
    name = file_name("path")
    is_gz = F.lower(F.col("path")).endswith(".gz")
    unpacked = deliveries.select(
        "*", is_gz.alias("_gz"), name.alias("_name"), gunzip(F.when(is_gz, F.col("content"))).alias("_file")
    )
    staged = unpacked.select(
        "*",
        F.when(F.col("_gz"), F.col("_file.body")).otherwise(F.col("content")).alias("_body"),
        F.col("_file.name").alias("_hdr_name"),
    )
    text = F.col("_body").cast("string")
    return staged.select(
        *[c for c in deliveries.columns if c != "content"],
        F.when(F.col("_gz"), F.col("_name")).alias("raw_gzfile"),
        F.when(
            F.col("_gz"),
            F.coalesce(F.col("_hdr_name"), F.regexp_replace(F.col("_name"), r"(?i)\.gz$", "")),
        )
        .otherwise(F.col("_name"))
        .alias("raw_file"),
        F.when(F.col("_body").isNotNull(), F.coalesce(text, F.lit(""))).alias("text"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("utf8_ok"),
    )


def unwrap_soap(files: DataFrame) -> DataFrame:
    """The first closed CDATA section's content when there is one, else the whole text,
    then leading white space removed."""
    t = F.col("text")
    inner = F.regexp_extract(t, r"(?s)<!\[CDATA\[(.*?)\]\]>", 1)
    body = F.when(t.rlike(r"(?s)<!\[CDATA\[.*?\]\]>"), inner).otherwise(t)
    return files.select("*", F.regexp_replace(body, r"^\s+", "").alias("body"))


def file_lineage(files: DataFrame) -> DataFrame:
    """Lineage from path and name: file key, directory, directory date and month,
    and the read group of CSV files (second '_' token of the key)."""
    key = object_key("path")
    directory = F.regexp_replace(F.regexp_replace(key, r"/[^/]*$", ""), "/+$", "")
    file_key = F.regexp_replace(F.col("raw_file"), r"\.[^.]*$", "")
    d = X.dir_date(directory)
    is_csv = F.lower(F.col("file_type")) == "csv"
    return files.select(
        "*",
        file_key.alias("file_key"),
        directory.alias("file_path"),
        d.alias("file_dir_date"),
        X.first_of_month(d).alias("file_dir_ym"),
        F.when(is_csv, F.split_part(file_key, F.lit("_"), F.lit(2))).alias("read_group"),
    )


def assign_file_seqno(files: DataFrame, file_log: DataFrame) -> DataFrame:
    """A file name seen before gets the highest earlier number plus one.

    base = highest file_seqno in the ledger for the same raw_file (0 if none);
    deliveries of one name are ranked by rec_time, then delivery_id, and those of
    backfill orders by order_no before these."""
    base = file_log.groupBy(F.col("raw_file").alias("_rf")).agg(F.max("file_seqno").alias("_base"))
    order = [c for c in ("order_no", "rec_time", "delivery_id") if c in files.columns]
    w = Window.partitionBy("raw_file").orderBy(*order)
    joined = files.join(base, files["raw_file"] == base["_rf"], "left").drop("_rf")
    return joined.withColumn(
        "file_seqno", (F.coalesce(F.col("_base"), F.lit(0)) + F.row_number().over(w)).cast("int")
    ).drop("_base")
