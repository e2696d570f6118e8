"""The streamed summary equals the batch update applied report by report, across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from stockpilot.operators.stock import project_ledger
from stockpilot.plans.inputs import InputTables
from stockpilot.plans.inventory import INVENTORY_SUMMARY, apply_ledger
from stockpilot.sources.store import TableStore
from stockpilot.streaming import inventory_stream
from tests.conftest import tables

AS_OF = dt.date(2025, 7, 10)


def _stage(spark, ledger, rid, work, files):
    """Write one report as one Parquet file in the stream folder (oldest first)."""
    part_dir = f"{work}/part-{rid}"
    ledger.where(F.col("report_id") == rid).coalesce(1).write.parquet(part_dir)
    part = glob.glob(f"{part_dir}/part-*.parquet")[0]
    os.makedirs(files, exist_ok=True)
    dest = f"{files}/report-{rid:06d}.parquet"
    shutil.copyfile(part, dest)
    os.utime(dest, (1_700_000_000 + rid, 1_700_000_000 + rid))


def _rows(df):
    return sorted(tuple(r) for r in df.select("item_id", "warehouse_id", "current_stock", "last_order_date",
                                              "days_since_last_order").collect())


def _batch_result(spark, t, ids, root):
    store = TableStore(spark, root)
    ledger = t.ledger()
    for rid in ids:
        apply_ledger(store, project_ledger(ledger.where(F.col("report_id") == rid)), AS_OF, seed_path=t.summary_path())
    return inventory_stream.current_summary(store)


def test_csv_stream_reads_reports_by_header(spark, scratch):
    files = f"{scratch}/files"
    os.makedirs(files)
    reports = {
        "report (1).csv": "Ending Warehouse Balance,Location,ASIN,Date\n9,W,A,2025-07-01\n4,W,A,2025-07-02\n8,W,C,2025-07-01\n6,W,C,2025-07-02\n",
        "report (2).csv": "Date,ASIN,Disposition,Location,Ending Warehouse Balance\n2025-07-03,A,SELLABLE,W,7\n2025-07-04,A,SELLABLE,W,3\n2025-07-03,B,SELLABLE,W,2\n",
    }
    for age, (name, text) in enumerate(reports.items()):
        with open(f"{files}/{name}", "w") as out:
            out.write(text)
        os.utime(f"{files}/{name}", (1_700_000_000 + age, 1_700_000_000 + age))
    store = TableStore(spark, f"{scratch}/store")
    inventory_stream.run_inventory_stream(spark, files, store, AS_OF, fmt="csv")
    assert store.committed_versions(INVENTORY_SUMMARY) == [0, 1, 2]
    assert _rows(inventory_stream.current_summary(store).fillna({"days_since_last_order": -1})) == [
        ("A", "W", 3, dt.date(2025, 7, 4), 6), ("B", "W", 2, None, -1), ("C", "W", 6, dt.date(2025, 7, 2), 8)]


def test_stream_equals_batch_per_report_with_restarts(spark, scratch):
    t = InputTables(spark, tables())
    ledger = t.ledger()
    ids = [r[0] for r in ledger.select("report_id").distinct().orderBy("report_id").collect()]
    assert len(ids) > 1
    expected = _rows(_batch_result(spark, t, ids, f"{scratch}/batch"))

    store = TableStore(spark, f"{scratch}/store")
    files = f"{scratch}/files"
    ckpt = f"{scratch}/ckpt"

    def run():
        inventory_stream.run_inventory_stream(spark, files, store, AS_OF, seed_path=t.summary_path(), checkpoint_dir=ckpt)

    _stage(spark, ledger, ids[0], f"{scratch}/work", files)
    run()
    # Simulate a crash inside the first step: output written, nothing committed.
    made = store.commit_dir(INVENTORY_SUMMARY, 1)
    removed = 0
    for path in (f"{ckpt}/commits/0", f"{ckpt}/commits/.0.crc", f"{made}/files.json", f"{made}/.files.json.crc"):
        local = path[len("file:"):] if path.startswith("file:") else path
        if os.path.exists(local):
            os.remove(local)
            removed += 1
    assert removed >= 2 and not store.is_committed(INVENTORY_SUMMARY, 1)
    run()
    for rid in ids[1:]:
        _stage(spark, ledger, rid, f"{scratch}/work", files)
        run()
        run()
    assert store.committed_versions(INVENTORY_SUMMARY) == list(range(len(ids) + 1))
    assert _rows(inventory_stream.current_summary(store)) == expected
