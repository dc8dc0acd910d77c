"""Statistics of the reading stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow import config as C
from meterflow.plans import workspace as WS
from meterflow.plans.master import UNMATCHED_STATS_SQL
from meterflow.plans.validate import MERGED_DUPLICATE_STATS_SQL, MISSING_DAY_STATS_SQL
from meterflow.sources.streams import table_stream
from meterflow.streaming.statistics import FeedStatistics


def stream_statistics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Duplicate, missing-day and unmatched statistics after the reading stream has been read. A ``folder`` of an
    earlier run is continued."""
    job = FeedStatistics(spark, root, folder or WS.new_job_dir(spark, "statistics"))
    job.run(table_stream(spark, root, "reading_feed", C.DEFAULT.stream_files_per_batch))
    return job.statistics()


# Reference SQL (DuckDB dialect): the three batch statistics in one shape.
STATISTICS_SQL = f"""
SELECT 'duplicate' AS stat, source, read_group, meter_type, meter_id, read_time, read_time_bias AS stat_date, dup_cnt AS cnt,
       log_start_time AS first_time, log_upd_time AS last_time FROM ({MERGED_DUPLICATE_STATS_SQL})
UNION ALL
SELECT 'missing_day', source, read_group, meter_type, meter_id, NULL, miss_read_date, refer_cnt, refer_min_read_time, refer_max_read_time
FROM ({MISSING_DAY_STATS_SQL})
UNION ALL
SELECT 'unmatched', source, read_group, meter_type, meter_id, NULL, read_time_bias, nomain_cnt, NULL, NULL FROM ({UNMATCHED_STATS_SQL})
"""
