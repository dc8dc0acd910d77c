"""Statistics and parked readings that are kept up to date equal the batch result, for any batches and order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meterflow.plans import master_changes as MC
from meterflow.plans import statistics as SS
from meterflow.plans.context import Run
from meterflow.streaming.statistics import FeedStatistics
from tests.reference import assert_same_rows, rows_of_spark


def test_statistics_of_several_batches_match_sql(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    job = FeedStatistics(spark, root, scratch)
    feed = Run(spark, root).tables.reading_feed
    half = F.pmod(F.crc32(F.col("record_id").cast("string").cast("binary")), F.lit(2))
    for number, part in ((0, 1), (1, 0), (1, 0)):  # the last batch comes twice
        job.process(feed.where(half == part), number)
    assert_same_rows(job.statistics(), root, SS.STATISTICS_SQL)


def test_streamed_statistics_match_sql_on_odd_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    assert_same_rows(SS.stream_statistics(spark, root, scratch), root, SS.STATISTICS_SQL)


def test_master_changes_match_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = f"{data_dir}/{scale}"
        got = MC.apply_master_changes(spark, root)
        assert_same_rows(got, root, MC.MASTER_CHANGES_SQL)
        assert got.where("state = 'released'").count() > 0


def test_master_changes_in_any_order(spark, data_dir, scratch):
    run = Run(spark, f"{data_dir}/sf0.01")
    changes = run.tables.service_point_changes
    odd = F.col("change_id") % 2 == 1
    results = []
    for name, parts in (("a", (odd, ~odd)), ("b", (~odd, odd, ~odd))):
        job = MC.ParkedReadings(spark, f"{scratch}/{name}")
        job.start(run.tables.service_points, run.enriched)
        for number, part in enumerate(parts):
            job.apply(changes.where(part), number)
        results.append(rows_of_spark(job.parked.read().select("record_id", "match_cnt", "state", "sdp_id")))
    run.release()
    assert results[0] == results[1]


def test_validation_is_stored_in_one_pass(spark, small, scratch):
    run = Run(spark, small)
    want = {name: getattr(run, name) for name in ("outcomes", "versions")}
    run.materialize(scratch)
    assert [name for name in os.listdir(scratch) if not name.startswith(".")] == ["validated"]
    for name, rows in want.items():
        kept = getattr(run, name)
        assert kept.columns == rows.columns
        assert kept.exceptAll(rows).isEmpty() and rows.exceptAll(kept).isEmpty(), name
    run.release()
