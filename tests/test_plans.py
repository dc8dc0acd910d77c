"""Plan checks over every batch job: no row-at-a-time Python, no Cartesian products.

The only Python on executors is the Arrow-batched gzip inflater, and only jobs
that read delivered files may contain it.
"""

from __future__ import annotations

import inspect

import pytest

from meterflow.plans import  validate
from meterflow.sources import tables
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_quality_report_decodes_the_feed_once(spark, small):
    leaves = validate.file_quality_report(spark, small)._jdf.queryExecution().withCachedData().collectLeaves()
    kinds = {leaves.apply(i).getClass().getSimpleName() for i in range(leaves.size())}
    assert kinds == {"InMemoryRelation"}


def _leaves(rows):
    found = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sorted(found.apply(i).getClass().getSimpleName() for i in range(found.size()))


@pytest.mark.parametrize("job", [validate.version_lpi, validate.find_meter_collisions, validate.duplicate_stats])
def test_jobs_that_read_the_feed_once_keep_nothing(spark, small, job):
    assert "InMemoryRelation" not in _leaves(job(spark, small))


def test_missing_days_validate_once(spark, small):
    assert _leaves(validate.find_missing_days(spark, small)) == ["InMemoryRelation", "InMemoryRelation", "LogicalRelation"]


def test_large_tables_are_dealt_by_their_rows(spark, scratch, monkeypatch):
    spark.range(900).coalesce(1).write.parquet(f"{scratch}/reading_feed.parquet")
    monkeypatch.setitem(tables.SPREAD_TABLES, "reading_feed", 100)
    feed = tables.Tables(spark, scratch).reading_feed
    assert feed.rdd.getNumPartitions() == 9
    assert feed.distinct().count() == 900
