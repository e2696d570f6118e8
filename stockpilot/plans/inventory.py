"""Jobs on the per-warehouse inventory summary.

``as_of`` is the date the day counts are measured to; it defaults to today.
The stored summary is read from the store when it holds one, else from the
``inventory_summary`` input table, and updates are written to the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.functions.dates import iso_text
from stockpilot.operators import inventory, stock
from stockpilot.plans.inputs import InputTables
from stockpilot.sources import readers
from stockpilot.sources.store import TableStore, checkpointed

INVENTORY_SUMMARY = "inventory_summary"
#: Parts of the summary that the stream rewrites one by one.
SUMMARY_BUCKETS = 32
AsOf = dt.date | str | None


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.project_ledger(InputTables(spark, tables_dir).ledger())


def read_summary_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored summary with its five declared columns (empty when absent)."""
    return readers.read_summary_or_empty(spark, InputTables(spark, tables_dir).summary_path())


def stored_summary(store: TableStore, seed_path: str | None) -> DataFrame:
    """The latest summary in the store, else the seed table, else empty."""
    current = store.read(INVENTORY_SUMMARY)
    if current is not None:
        return readers.summary_from_stored(current)
    return readers.read_summary_or_empty(store.spark, seed_path)


def to_stored(summary: DataFrame) -> DataFrame:
    """The stored form: dates as yyyy-MM-dd text, blank when null."""
    return summary.select(
        "item_id", "warehouse_id", "current_stock",
        iso_text("last_order_date").alias("last_order_date"), "days_since_last_order",
    )


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance of each item at each warehouse."""
    return inventory.current_stock(_ledger(spark, tables_dir))


def last_depletion(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest fall in balance per item and warehouse, and days since."""
    return inventory.last_depletion(_ledger(spark, tables_dir), as_of)


def ledger_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current stock and last depletion per item and warehouse."""
    return inventory.ledger_summary(_ledger(spark, tables_dir), as_of)


def merge_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stored summary merged with the new ledger summary."""
    return inventory.merge_summary(read_summary_or_empty(spark, tables_dir), ledger_summary(spark, tables_dir, as_of))


def drop_zero_stock(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The merged summary without rows of exactly zero stock."""
    return inventory.drop_zero_stock(merge_summary(spark, tables_dir, as_of))


def _merged(base: DataFrame, new: DataFrame) -> DataFrame:
    return to_stored(inventory.drop_zero_stock(inventory.merge_summary(readers.summary_from_stored(base), new)))


def apply_report(store: TableStore, ledger_rows: DataFrame, as_of: AsOf, version: int, buckets: int = SUMMARY_BUCKETS) -> None:
    """Merge one ledger report into the summary before ``version`` and store the result as that version.

    The summary is kept in ``buckets`` of (item, warehouse) pairs, each ordered
    by pair, and only those that the report has pairs of are written. A report
    without rows makes no version, and a version once made stays as it is.
    """
    if not store.is_committed(INVENTORY_SUMMARY, version) and not ledger_rows.isEmpty():
        base = store.latest_version(INVENTORY_SUMMARY, below=version)
        new = checkpointed(inventory.ledger_summary(ledger_rows, as_of))
        store.merge(INVENTORY_SUMMARY, new, inventory.PAIR, _merged, buckets, version, base)


def apply_ledger(store: TableStore, ledger_rows: DataFrame, as_of: AsOf, seed_path: str | None = None) -> DataFrame:
    """Merge one ledger upload into the stored summary and store the result.

    With no ledger rows nothing is written and the stored summary is
    returned. Otherwise the merged summary, zero stock dropped, becomes a new
    version and is returned as read back. It is stored by date, undated rows last.
    """
    base = stored_summary(store, seed_path)
    if ledger_rows.isEmpty():
        return base
    merged = inventory.drop_zero_stock(inventory.merge_summary(base, inventory.ledger_summary(ledger_rows, as_of)))
    stored = to_stored(merged).orderBy(F.col("last_order_date") == "", "last_order_date", "item_id", "warehouse_id")
    return readers.summary_from_stored(store.overwrite(INVENTORY_SUMMARY, stored))


def update_inventory_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                             store_dir: str | None = None) -> DataFrame:
    """Batch update of the stored summary from one ledger upload."""
    t = InputTables(spark, tables_dir)
    store = TableStore.for_run(spark, store_dir)
    return apply_ledger(store, stock.project_ledger(t.ledger()), as_of, seed_path=t.summary_path())


def upsert_inventory_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                             store_dir: str | None = None) -> DataFrame:
    """Replace stored rows by (item, warehouse) with the new ledger summary."""
    t = InputTables(spark, tables_dir)
    store = TableStore.for_run(spark, store_dir)
    old = stored_summary(store, t.summary_path())
    new = inventory.ledger_summary(stock.project_ledger(t.ledger()), as_of)
    result = inventory.upsert_by_key(old, new, ["item_id", "warehouse_id"])
    return readers.summary_from_stored(store.overwrite(INVENTORY_SUMMARY, to_stored(result)))


def inventory_freshness_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest last order date in the stored summary."""
    return inventory.freshness_date(read_summary_or_empty(spark, tables_dir))

