"""What the inventory ledger tells about sales: empty shelves, and units that the sales reports lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.config import SERIES_KEYS
from stockpilot.functions.text import strip_space

K = list(SERIES_KEYS)
UNIT_KEYS = ["ship_date", "item_id", "warehouse_id"]
LINE_COLUMNS = ["ship_date", "item_id", "quantity", "product_amount", "warehouse_id", "postal_code", "sales"]


def stockout_periods(entries: DataFrame) -> DataFrame:
    """Runs of ledger dates on which a series had no stock, with the units shipped then and usually.

    ``entries`` are clustered ledger lines. Those without a date, item or
    balance are left out, since an unknown balance is no empty shelf. Dates
    without lines neither end a run nor count. ``usual_units`` is what the
    series ships on as many dates in stock, null if it never was.
    """
    known = entries.where("item_id is not null and ledger_date is not null and ending_balance is not null")
    days = known.groupBy(*K, "ledger_date").agg(
        (F.sum("ending_balance") <= 0).alias("_out"), F.sum(F.coalesce(-F.col("customer_shipments"), F.lit(0))).alias("_shipped"))
    series = Window.partitionBy(*K)
    in_stock = F.when(~F.col("_out"), F.col("_shipped"))
    marked = days.select(
        "*", F.count(in_stock).over(series.orderBy("ledger_date")).alias("_run"),
        F.avg(in_stock).over(series).alias("_usual"), F.max("ledger_date").over(series).alias("_last"))
    return marked.where("_out").groupBy(*K, "_run").agg(
        F.min("ledger_date").alias("start_date"), F.max("ledger_date").alias("end_date"), F.count("*").alias("days_out"),
        (F.max("ledger_date") == F.max("_last")).alias("still_out"), F.sum("_shipped").alias("shipped_units"),
        (F.count("*") * F.max("_usual")).alias("usual_units")).drop("_run")


def shipment_differences(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dates, items and warehouses where sales lines and ledger disagree on the units shipped.

    Lines sent more than once count once. Only dates within the span of both
    sides are compared, so a report that ends earlier is no difference.
    """
    def complete(df: DataFrame) -> DataFrame:
        return df.where(" and ".join(f"{key} is not null" for key in UNIT_KEYS))

    lines = complete(lines.select(LINE_COLUMNS).withColumns({key: strip_space(key) for key in ("item_id", "warehouse_id")}))
    ledger = complete(ledger.select(
        F.col("ledger_date").alias("ship_date"), strip_space("asin").alias("item_id"), strip_space("location").alias("warehouse_id"),
        (-F.col("customer_shipments")).alias("ledger_units")))
    spans = [df.agg(F.min("ship_date"), F.max("ship_date")).first() for df in (lines, ledger)]
    dated = [span for span in spans if span[0] is not None]
    # A side without any date spans none, so nothing is compared.
    first, last = (max(s[0] for s in dated), min(s[1] for s in dated)) if len(dated) == 2 else (None, None)
    shared = F.col("ship_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    units = lines.where(shared).distinct().select(*UNIT_KEYS, F.col("quantity").alias("reported_units")).unionByName(
        ledger.where(shared), allowMissingColumns=True)
    sums = units.groupBy(*UNIT_KEYS).agg(
        *(F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("reported_units", "ledger_units")))
    return sums.where("reported_units <> ledger_units")
