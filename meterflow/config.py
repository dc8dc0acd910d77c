"""Settings shared by every job: sources, cadence, thresholds and code tables.

All jobs take an ``as_of`` time instead of reading the wall clock, so a rerun over
the same input always gives the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The head-end systems allowed to deliver readings; the TMAP system is the
# high-voltage source whose readings form the LPI family.
ALLOWED_SOURCES = (
    "HES-CHT20180705",
    "HES-CHT20190919",
    "HES-DAS20180705",
    "HES-FET20190919",
    "HES-UBIIK20180705",
    "HES-APTG20180628",
    "HES-TMAP20210525",
)
TMAP_SOURCE = "HES-TMAP20210525"

# Accepted QoS levels in the XML header.
ALLOWED_QOS = ("LEVEL-1", "LEVEL-2", "LEVEL-3")

# Reading quality code -> (interval, note). Codes outside this map are ignored.
QUALITY_MAP = {
    "1.0.0": (1, 1),
    "1.4.2001": (2, 2),
    "1.4.2002": (2, 3),
    "1.4.3001": (3, 2),
    "1.4.3002": (3, 3),
    "1.4.4": (1, 3),
    "3.7.0": (6, 1),
    "3.7.1": (6, 5),
    "3.7.2": (6, 7),
}
# Quality code whose comment carries the record number, and the invalid-data flag.
RECORD_NUMBER_QUALITY = "5.4.260"
INVALID_DATA_QUALITY = "1.5.257"

# Reading-type code used by head-ends for a temporary value; never a measure.
TEMPORARY_TYPE_CODE = "0.0.0.0.0.2.167.0.0.0.0.0.0.0.0.0.0.0"

# The six interval measures of a load-profile reading, in table order.
MEASURES = (
    "del_kwh",
    "rec_kwh",
    "del_kvarh_lag",
    "del_kvarh_lead",
    "rec_kvarh_lag",
    "rec_kvarh_lead",
)

# CSV deliveries: the exact header line, in order.
CSV_HEADER = (
    "FAN_ID",
    "SOURCE",
    "CUST_ID",
    "METER_ID",
    "READ_TIME",
    "REC_NO",
    "DEL_KWH",
    "REC_KWH",
    "DEL_KVARH_LAG",
    "DEL_KVARH_LEAD",
    "REC_KVARH_LAG",
    "REC_KVARH_LEAD",
    "INTERVAL",
    "NOTE",
)

# Source blackout: readings of this source in this closed range are suspect.
BLACKOUTS = (
    ("HES-DAS20180705", dt.datetime(2023, 1, 19, 0, 0), dt.datetime(2023, 1, 21, 0, 0)),
)

INT_MAX = 2147483647
# Largest value a decimal(18,4) measure can hold.
MEASURE_LIMIT = "99999999999999.9999"
EARLIEST_READ_TIME = dt.datetime(2018, 1, 1)

# Family names and the topics their readings are published to.
LP = "LP"
LPI = "LPI"
FAMILY_TOPICS = {LP: "lp-raw", LPI: "lpi-raw"}
REPLAY_TOPICS = {LP: "lp-raw-redo", LPI: "lpi-raw-redo"}

# Outcome of a feed reading, in precedence order.
OUTCOMES = ("late", "duplicate", "rejected", "stale", "accepted")


@dataclass(frozen=True)
class Settings:
    """Run parameters. ``as_of`` replaces every use of the current time."""

    as_of: dt.datetime = dt.datetime(2024, 3, 17, 0, 0, 0)
    late_days: int = 7
    slot_minutes: int = 15
    gap_hours: int = 24
    request_ttl_days: int = 10
    topic_partitions: int = 3
    # Files per micro-batch when a stored table is read as a stream; bounds the
    # first batch of a large table instead of taking every file at once.
    stream_files_per_batch: int = 256
    read_group: str = LP
    blackouts: tuple = field(default=BLACKOUTS)


DEFAULT = Settings()
