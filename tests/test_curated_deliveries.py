"""Delivered files become curated readings once, and every reading is accounted for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterflow.plans import ingest as I
from meterflow.plans.context import Run
from meterflow.plans.deliveries import CuratedDeliveries
from tests.reference import rows_of_spark

OUTCOME = ["delivery_id", "row_pos", "time_text", "file_seqno", "outcome", "version"]


def versions(job):
    tables = [job.ledger, job.cells.readings, job.cells.outcomes, job._table("findings", "severity"), job._table("late", "read_date")]
    return [t.manifest()["version"] for t in tables]


def test_batches_stops_and_reruns_give_the_same_rows(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    deliveries = Run(spark, root).tables.deliveries
    whole = CuratedDeliveries(spark, root, f"{scratch}/whole")
    whole.add(deliveries)
    before = versions(whole)
    whole.add(deliveries)
    assert versions(whole) == before

    middle = deliveries.approxQuantile("delivery_id", [0.5], 0)[0]
    times = deliveries.where(F.col("delivery_id") == int(middle)).first()["rec_time"]
    parts = CuratedDeliveries(spark, root, f"{scratch}/parts")
    parts.add(deliveries.where(F.col("rec_time") <= times))
    monkeypatch.setattr(parts.ledger, "merge", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        parts.add(deliveries)
    monkeypatch.undo()
    CuratedDeliveries(spark, root, f"{scratch}/parts").add(deliveries)

    for table in ("outcomes", "ledger"):
        one, two = (j.ledger if table == "ledger" else j.cells.outcomes for j in (whole, parts))
        columns = OUTCOME if table == "outcomes" else one.read().columns
        assert rows_of_spark(one.read().select(*columns)) == rows_of_spark(two.read().select(*columns))
    assert whole._table("findings", "severity").read().count() == parts._table("findings", "severity").read().count()

    run = Run(spark, root)
    ledger = whole.ledger.read()
    assert ledger.count() == deliveries.count()
    assert ledger.where("total_cnt <> err_cnt + dup_cnt + hist_cnt + stale_cnt + fnsh_cnt").count() == 0
    assert ledger.where("gate <> 1 and total_cnt > 0").count() == 0
    lines = I.csv_rows(run).count() + I.xml_rows(run).count()
    assert ledger.agg(F.sum("total_cnt")).first()[0] == lines
    run.release()
