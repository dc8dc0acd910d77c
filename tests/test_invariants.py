"""Whole-run invariants over the smallest and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meterflow.plans import validate as VA
from meterflow.plans.context import Run

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_every_feed_record_has_exactly_one_outcome(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    out = VA.validate_readings(spark, root)
    feed = spark.read.parquet(f"{root}/reading_feed.parquet")
    assert out.count() == feed.count()
    assert out.select("record_id").distinct().count() == feed.count()
    assert out.where(F.col("outcome").isNull()).count() == 0
    allowed = {"late", "duplicate", "rejected", "stale", "accepted"}
    assert {r[0] for r in out.select("outcome").distinct().collect()} <= allowed
    # Only winners carry a version; only accepted rows won.
    assert out.where((F.col("outcome") != "accepted") & F.col("version").isNotNull()).count() == 0
    assert out.where((F.col("outcome") == "accepted") & F.col("version").isNull()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_current_table_has_one_row_per_key(spark, data_dir, scale):
    run = Run(spark, f"{data_dir}/{scale}")
    cur = run.split.where(F.col("target") == "current")
    assert cur.groupBy("family", "meter_id", "read_time").count().where("count > 1").count() == 0
