"""Report jobs: filtered views, filter choices and downloadable report sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpilot.config import MAJORITY
from stockpilot.operators import reports
from stockpilot.plans import inventory, planning
from stockpilot.sources.store import TableStore

PLAN_REPORT = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("cluster", T.StringType()),
    T.StructField("top_warehouses", T.StringType()), T.StructField("predicted_demand", T.LongType()),
    T.StructField("last_order_date", T.StringType()), T.StructField("days_since_last_order", T.LongType()),
    T.StructField("is_old_order", T.BooleanType()), T.StructField("stock_available", T.LongType()),
    T.StructField("stock_to_send", T.LongType()), T.StructField("report", T.StringType()),
])
INVENTORY_REPORT = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("warehouse_id", T.StringType()),
    T.StructField("current_stock", T.LongType()), T.StructField("last_order_date", T.StringType()),
    T.StructField("days_since_last_order", T.LongType()), T.StructField("report", T.StringType()),
])


def filter_plan_report(spark: SparkSession, tables_dir: str, items: list[str] | None = None,
                       clusters: list[str] | None = None, periods: int = 1,
                       store_dir: str | None = None) -> DataFrame:
    """The monthly plan restricted to chosen items and clusters (empty = all)."""
    plan = planning.monthly_plan(spark, tables_dir, periods, store_dir)
    out = reports.filter_report(plan, item_id=items, cluster=clusters)
    return out.select("item_id", "cluster", "category", "predicted_demand", "stock_to_send")


def filter_inventory_report(spark: SparkSession, tables_dir: str, items: list[str] | None = None,
                            warehouses: list[str] | None = None, as_of=None,
                            store_dir: str | None = None) -> DataFrame:
    """The updated inventory summary restricted to chosen items and warehouses (empty = all)."""
    summary = inventory.update_inventory_summary(spark, tables_dir, as_of, store_dir)
    return reports.filter_report(summary, item_id=items, warehouse_id=warehouses)


def distinct_report_values(spark: SparkSession, tables_dir: str, as_of=None, periods: int = 1,
                           store_dir: str | None = None) -> DataFrame:
    """The values offered by the plan and inventory report filters."""
    plan = planning.monthly_plan(spark, tables_dir, periods, store_dir)
    summary = inventory.update_inventory_summary(spark, tables_dir, as_of, store_dir)
    return reports.distinct_values({
        "plan": (plan, ["item_id", "cluster"]),
        "inventory": (summary, ["item_id", "warehouse_id"]),
    })


def _report_dir(spark: SparkSession, store_dir: str | None, name: str) -> str:
    return f"{TableStore.for_run(spark, store_dir).root}/reports/{name}"


def export_plan_reports(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Write the Majority and Minority plans as one report set and read it back."""
    plan = planning.monthly_plan(spark, tables_dir, periods, store_dir)
    path = out_path or _report_dir(spark, store_dir, "plan")
    cols = [c for c in plan.columns if c != "category"]
    dates = reports.export_reports({
        "majority": plan.where(F.col("category") == MAJORITY).select(*cols),
        "minority": plan.where(F.col("category") != MAJORITY).select(*cols),
    }, path)
    back = reports.read_report_set(spark, path, PLAN_REPORT, dates)
    return back.select("report", *[c for c in cols])


def export_inventory_reports(spark: SparkSession, tables_dir: str, items: list[str] | None = None,
                             warehouses: list[str] | None = None, as_of=None, store_dir: str | None = None,
                             out_path: str | None = None) -> DataFrame:
    """Write the filtered and the full inventory summary as one report set and read it back."""
    full = inventory.update_inventory_summary(spark, tables_dir, as_of, store_dir)
    filtered = reports.filter_report(full, item_id=items, warehouse_id=warehouses)
    path = out_path or _report_dir(spark, store_dir, "inventory")
    dates = reports.export_reports({"full": full, "filtered": filtered}, path)
    back = reports.read_report_set(spark, path, INVENTORY_REPORT, dates)
    return back.select("report", "item_id", "warehouse_id", "current_stock", "last_order_date", "days_since_last_order")
