"""Jobs that carry the monthly plan out, and jobs that check the sales behind it against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpilot.config import DEFAULT_SETTINGS, ForecastSettings
from stockpilot.functions.text import strip_space
from stockpilot.operators import allocation, ledger_checks, warehouses
from stockpilot.operators.lookups import assign_cluster
from stockpilot.plans import forecast, planning, stock
from stockpilot.plans.imports import archive_ledger_reports
from stockpilot.plans.inputs import InputTables
from stockpilot.sources.store import TableStore


def warehouse_send_plan(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                        settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How many units of each item to send to each warehouse, so that the monthly plan can be shipped."""
    store = TableStore.for_run(spark, store_dir)
    plan = planning.monthly_plan(spark, tables_dir, periods, store.root, settings)
    revenue = warehouses.warehouse_revenue(store.read(forecast.COMBINED_SALES))
    return allocation.split_by_revenue(plan, warehouses.best_warehouses(revenue, settings))


def rebalance_stock(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                    settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which spare stock to move between clusters before new units are sent."""
    plan = planning.monthly_plan(spark, tables_dir, periods, store_dir, settings)
    return allocation.moves_between_clusters(allocation.spare_and_needed(plan, stock.cluster_stock(spark, tables_dir)))


def stockout_periods(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """When each cluster was out of stock of an item, and how far sales fell short: forecasts take this for low demand."""
    entries = archive_ledger_reports(spark, tables_dir, store_dir)
    entries = entries.withColumns({"item_id": strip_space("asin"), "warehouse_id": strip_space("location")})
    return ledger_checks.stockout_periods(assign_cluster(entries, InputTables(spark, tables_dir).cluster_lookup(), how="inner"))


def reconcile_shipments(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Where sales reports and ledger disagree on units shipped: sales missing from the history lower every forecast."""
    t = InputTables(spark, tables_dir)
    lines = [side.select(ledger_checks.LINE_COLUMNS) for side in (t.history(), t.upload())]
    return ledger_checks.shipment_differences(lines[0].unionByName(lines[1]), archive_ledger_reports(spark, tables_dir, store_dir))
