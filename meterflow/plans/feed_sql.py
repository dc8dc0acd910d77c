"""The raw topic's decoding written as DuckDB SQL over the stored tables.

These are the building blocks of the reference SQL that states, independently
of the Spark code, what the feed jobs compute: every field's text, typed
times, integers and measures, and the calendar columns.
"""

from __future__ import annotations

from meterflow.sources import feed as FD


def field_sql(name: str) -> str:
    """A field's text: the bare number as written, or the JSON string; '' and null are null."""
    bare = f"""regexp_extract(value, '"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)\\s*[,}}\\]]', 1)"""
    return f"CASE WHEN json_valid(value) THEN nullif(coalesce(nullif({bare}, ''), json_extract_string(value, '$.{name}')), '') END"


RAW_RECORDS_SQL = (
    "SELECT record_id, topic, "
    + ", ".join(f"{field_sql(f)} AS {f}" for f in FD.TEXT_FIELDS)
    + ", CASE WHEN regexp_full_match(h, '[0-9]+') AND TRY_CAST(h AS HUGEINT) <= 2147483647"
    + " THEN CAST(h AS INTEGER) ELSE 0 END AS hist_mk"
    + " FROM (SELECT *, " + field_sql("hist_mk") + " AS h FROM reading_feed)"
)


def time_sql(col: str) -> str:
    """A time text as a zone-less time: first 19 characters, offset dropped."""
    shape = "\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d*)?(Z|[+-]\\d{2}(:?\\d{2})?)?"
    return (
        f"CASE WHEN regexp_full_match({col}, '{shape}')"
        f" THEN TRY_CAST(replace(substr({col}, 1, 19), 'T', ' ') AS TIMESTAMP) END"
    )


def int_sql(col: str) -> str:
    """A non-negative 32-bit integer written in digits, else null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]+') AND TRY_CAST({col} AS HUGEINT) <= 2147483647"
        f" THEN CAST({col} AS INTEGER) END"
    )


def measure_sql(col: str) -> str:
    """A measure as a number when it is one and fits the stored decimal, else null."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST(TRY_CAST({col} AS DOUBLE) AS DECIMAL(18,4)) END"
    )


TYPED_FEED_SQL = f"""
SELECT record_id, source, meter_id, hist_mk,
  {time_sql('read_time')} AS read_time, {time_sql('rec_time')} AS rec_time,
  {int_sql('rt_count')} AS rt_count, {int_sql('comment')} AS comment,
  {int_sql('interval')} AS "interval", {int_sql('note')} AS note, {measure_sql('del_kwh')} AS del_kwh
FROM ({RAW_RECORDS_SQL})
"""


def measure_value_sql(col: str) -> str:
    """A measure's stored value: in range, cut (never rounded) to the last 5 integer
    and first 4 decimal digits; out of range, kept when it fits; else null."""
    wide = f"TRY_CAST({col} AS DECIMAL(38,18))"
    number = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return (
        f"CASE WHEN NOT regexp_full_match({col}, {number}) THEN NULL"
        f" WHEN {wide} IS NULL OR {wide} < 0 OR {wide} >= 99999999999999.9999"
        f" THEN TRY_CAST({wide} AS DECIMAL(18,4))"
        f" ELSE CAST((floor({wide} * 10000) / 10000) % 100000 AS DECIMAL(18,4)) END"
    )


CALENDAR_SQL = f"""
WITH t AS (
  SELECT record_id, meter_id, {time_sql('read_time')} AS read_time
  FROM ({RAW_RECORDS_SQL})
)
SELECT record_id, CAST(read_time AS DATE) AS read_date, substr(meter_id, 1, 2) AS meter_type,
  CASE WHEN CAST(read_time AS TIME) = TIME '00:00:00' THEN CAST(read_time AS DATE) - 1
       WHEN CAST(read_time AS TIME) >= TIME '00:15:00' THEN CAST(read_time AS DATE) END AS read_time_bias
FROM t
"""
