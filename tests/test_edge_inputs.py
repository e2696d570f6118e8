"""Inputs at the edge: empty targets, several report files, missing columns, no Majority series."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockpilot.operators import geography, stock
from stockpilot.plans import inventory, planning, series
from stockpilot.sources import readers
from stockpilot.sources.store import TableStore
from tests.conftest import tables


def _report(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write("\n".join(lines) + "\n")


def test_later_ledger_file_wins(spark, scratch):
    head = "Date,ASIN,Location,Disposition,Ending Warehouse Balance"
    _report(f"{scratch}/r", "1.csv", [head, "2025-07-01,A,W,SELLABLE,5"])
    _report(f"{scratch}/r", "2.csv", [head, *["2025-07-01,B,W,SELLABLE,1"] * 50, "2025-07-01,A,W,SELLABLE,8"])
    rows = readers.read_ledger_report(spark, f"{scratch}/r", fmt="csv").where("asin = 'A'").orderBy("entry_id").collect()
    assert [r.ending_balance for r in rows] == [5, 8]


def test_report_files_are_read_by_their_own_headers(spark, scratch):
    _report(f"{scratch}/r", "1.csv", ["Date,ASIN,Location,Ending Warehouse Balance", "2025-07-01,A,W,5"])
    _report(f"{scratch}/r", "2.csv", ["Location,Ending Warehouse Balance,Extra, ASIN ,Date", "V,8,x,B,2025-07-02"])
    rows = readers.read_ledger_report(spark, f"{scratch}/r", fmt="csv").orderBy("entry_id").collect()
    assert [(r.asin, r.location, r.ending_balance) for r in rows] == [("A", "W", 5), ("B", "V", 8)]


def test_stock_cover(spark):
    sales = spark.createDataFrame(
        [("A", "N", 8, "2025-07-01"), ("A", "N", 9, "2025-06-03"), ("B", "N", 8, "2025-06-04"), ("C", "N", 5, "2025-01-01"), ("D", "N", 5, "2025-01-01")],
        "item_id string, cluster string, quantity long, d string").select("*", F.to_date("d").alias("ship_date"))
    on_hand = spark.createDataFrame([("A", "N", 6), ("C", "N", 6), ("E", "N", 1)], "item_id string, cluster string, stock_available long")
    rows = stock.stock_cover(sales, on_hand, dt.date(2025, 7, 1)).orderBy("item_id").collect()
    assert [(r.item_id, r.stock_available, r.units_4_weeks, r.weeks_of_cover) for r in rows] == [
        ("A", 6, 8, 3.0), ("B", 0, 8, 0.0), ("C", 6, 0, None), ("E", 1, 0, None)]


def test_far_routes(spark):
    coords = spark.createDataFrame([(1, 10.0, 77.0), (2, 20.0, 77.0), (3, 20.5, 77.0)], "postal_code long, lat double, lon double")
    registry = spark.createDataFrame([("S", 1, 1), ("N", 2, 2)], "warehouse_id string, postal_code long, priority int")
    sales = spark.createDataFrame([("S", 3, 4), (" S", 3, None), ("N", 3, 1), ("N", 1, 2), ("X", 1, 2), ("S", None, 2)],
                                  "warehouse_id string, postal_code long, quantity long")
    rows = {(r.from_warehouse, r.to_warehouse): r for r in geography.far_routes(sales, coords, registry).collect()}
    assert {k: (r.lines, r.units) for k, r in rows.items()} == {("S", "N"): (2, 4), ("N", "S"): (1, 2)}
    assert rows["S", "N"].mean_km == pytest.approx(1162, abs=3) and rows["S", "N"].mean_nearest_km == pytest.approx(55.4, abs=0.5)


def test_ledger_without_location_is_refused(spark, scratch):
    _report(f"{scratch}/r", "1.csv", ["Date,ASIN,Ending Warehouse Balance", "2025-07-01,A,5"])
    with pytest.raises(ValueError, match="location"):
        readers.read_ledger_report(spark, f"{scratch}/r", fmt="csv")


def test_csv_reports_give_the_plan_of_parquet_reports(spark, scratch):
    for name in ("shipment_upload", "ledger_entries"):
        df = spark.read.parquet(f"{tables()}/{name}.parquet")
        # Exports have other headers, and columns in another order.
        headers = [c.replace("_", " ").title() for c in reversed(df.columns)]
        df.select(*reversed(df.columns)).toDF(*headers).write.option("header", True).option("escape", '"').csv(f"{scratch}/{name}.csv")
    plans = [sorted(map(str, planning.monthly_plan(spark, tables(), reports_dir=folder).collect())) for folder in (None, scratch)]
    assert plans[0] and plans[0] == plans[1]


def test_stored_summary_has_undated_rows_last(spark, scratch):
    store = TableStore(spark, scratch)
    ledger = spark.createDataFrame(
        [(1, "A", "W", 5, "2025-07-01"), (2, "B", "W", 9, "2025-07-01"), (3, "B", "W", 4, "2025-07-02")],
        "seq long, item_id string, warehouse_id string, balance long, d string")
    ledger = ledger.select("*", F.to_date("d").alias("ledger_date")).drop("d")
    inventory.apply_ledger(store, ledger, "2025-07-10")
    assert [r.item_id for r in store.read(inventory.INVENTORY_SUMMARY).coalesce(1).collect()] == ["B", "A"]


def test_weekly_plan_without_majority_series(spark, scratch):
    for name in ("shipment_history", "shipment_upload", "ledger_entries", "warehouses", "cluster_map", "postal_points"):
        df = spark.read.parquet(f"{tables()}/{name}.parquet")
        if name == "shipment_history":
            # One item from one warehouse, sold near: a single series has all revenue.
            df = df.where("ship_date is not null").orderBy(F.desc("ship_date"), "row_no").limit(1).withColumn("postal_code", F.lit(None).cast("long"))
            df = df.withColumn("sales", F.lit(100).cast("decimal(28,2)")).withColumn("quantity", F.lit(4).cast("long")).withColumn("product_amount", F.lit(25).cast("decimal(18,2)"))
        df = df.limit(0) if name == "shipment_upload" else df
        df.write.parquet(f"{scratch}/{name}.parquet")
    plan = planning.weekly_plan(spark, scratch).collect()
    assert len(plan) == 1 and plan[0].category == "Minority"
    assert planning.forecast_entry(spark, scratch, "Week", 1).count() >= 1
    assert series.forecast_weekly_majority(spark, scratch).count() == 0
    assert series.train_weekly_model(spark, scratch).first().training_rows == 0
    assert series.weekly_model_training_error(spark, scratch).first().training_rows == 0


@pytest.mark.parametrize(("unit", "periods"), [("Year", 1), ("Month", 9), ("Week", 0)])
def test_unknown_horizons_are_refused(spark, unit, periods):
    with pytest.raises(ValueError):
        planning.forecast_entry(spark, tables(), unit, periods)
