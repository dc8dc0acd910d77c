"""The backfill job closes its orders, and a stop changes nothing."""

from __future__ import annotations

import pytest

from meterflow.operators import backfill as B
from meterflow.plans.backfill_run import Backfill, run_backfill
from meterflow.plans.context import Run
from tests.reference import rows_of_spark


def test_stopped_backfill_ends_like_a_whole_one(spark, data_dir, scratch, monkeypatch):
    root = f"{data_dir}/odd"
    whole = run_backfill(spark, root, f"{scratch}/whole")
    want = rows_of_spark(whole)
    assert want and whole.where("total_cnt <> err_cnt + dup_cnt + hist_cnt + stale_cnt + fnsh_cnt").isEmpty()
    assert whole.where("fnsh_cnt > 0").count() > 0

    tables = Run(spark, root).tables
    orders = tables.backfill_orders.unionByName(tables.archive_orders)
    listed = B.backfill_manifest(B.expand_backfill_days(orders, None), tables.archive_deliveries)
    keys = ["file_batch_no", "file_dir_date", "delivery_id"]
    assert rows_of_spark(whole.select(*keys)) == rows_of_spark(listed.select(*keys))
    # A file of several orders gets the next number with each, in the order of their creation.
    dated = whole.join(orders.select("file_batch_no", "crtd_time"), "file_batch_no").orderBy("crtd_time", "file_batch_no").collect()
    numbers = {}
    for r in dated:
        numbers.setdefault(r.delivery_id, []).append(r.file_seqno)
    assert any(len(n) > 1 for n in numbers.values())
    assert all(n == sorted(set(n)) for n in numbers.values())

    job = Backfill(spark, root, f"{scratch}/parts")
    monkeypatch.setattr(job.files.ledger, "merge", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        job.run(orders, tables.archive_deliveries)
    monkeypatch.undo()
    assert rows_of_spark(run_backfill(spark, root, f"{scratch}/parts")) == want

    again = Backfill(spark, root, f"{scratch}/parts")
    states = {r.file_batch_no: r.proc_type for r in again.orders.read().collect()}
    assert states == {r.file_batch_no: 2 for r in B.ready_orders(orders, None).collect()}
    assert again.days.read().where("proc_type <> 2 or open_cnt > 0").isEmpty()
