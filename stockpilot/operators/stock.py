"""Stock on hand per series from the ledger, and the replenishment arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, SERIES_KEYS, ForecastSettings
from stockpilot.functions.text import lenient_long, strip_space
from stockpilot.operators.lookups import assign_cluster

K = list(SERIES_KEYS)


def normalize_ledger(raw: DataFrame) -> DataFrame:
    """Ledger rows for the forecast: stripped keys, balances with missing as 0.

    ``seq`` carries the file order. A balance that is not a number counts 0
    and a fraction is truncated.
    """
    return raw.select(
        F.col("entry_id").alias("seq"),
        "report_id",
        "ledger_date",
        strip_space("asin").alias("item_id"),
        strip_space("location").alias("warehouse_id"),
        F.coalesce(lenient_long("ending_balance"), F.lit(0)).cast("bigint").alias("balance"),
    )


def project_ledger(raw: DataFrame) -> DataFrame:
    """Ledger rows for the inventory summary: keys and balances exactly as given."""
    return raw.select(
        F.col("entry_id").alias("seq"),
        "report_id",
        "ledger_date",
        F.col("asin").alias("item_id"),
        F.col("location").alias("warehouse_id"),
        F.col("ending_balance").cast("bigint").alias("balance"),
    )


def assign_cluster_ledger(ledger: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalized ledger rows of warehouses that have a cluster, with that cluster."""
    return assign_cluster(ledger, lookup, how="inner").select(
        "seq", "ledger_date", "item_id", "warehouse_id", "cluster", "balance"
    )


def latest_snapshot(clustered: DataFrame) -> DataFrame:
    """All ledger rows on the latest date of their ``(item_id, cluster)``.

    The latest date per series is a grouped maximum joined back to the rows,
    so a series with many rows never has to fit in one window task.
    """
    rows = clustered.where(F.col("item_id").isNotNull())
    latest = rows.groupBy(*K).agg(F.max("ledger_date").alias("_latest"))
    return rows.join(latest, K, "inner").where(
        F.col("ledger_date") == F.col("_latest")
    ).select("seq", "item_id", "cluster", "warehouse_id", "ledger_date", "balance")


def cluster_stock(snapshot: DataFrame) -> DataFrame:
    """``stock_available``: sum of the snapshot balances per series."""
    return snapshot.groupBy(*K).agg(F.coalesce(F.sum("balance"), F.lit(0)).cast("bigint").alias("stock_available"))


def latest_cluster_stock(clustered: DataFrame) -> DataFrame:
    """``cluster_stock`` of the latest snapshot, by aggregation alone.

    Balances are summed per series and ledger date (combined map-side), and
    each series keeps the sum of its greatest date. Equal to summing
    ``latest_snapshot``, without joining ledger rows back to their series.
    """
    daily = clustered.where(F.col("item_id").isNotNull() & F.col("ledger_date").isNotNull()).groupBy(*K, "ledger_date").agg(
        F.coalesce(F.sum("balance"), F.lit(0)).alias("_day_sum")
    )
    return daily.groupBy(*K).agg(F.max_by("_day_sum", "ledger_date").cast("bigint").alias("stock_available"))


def attach_stock(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add ``stock_available`` (0 when the ledger has none for the series)."""
    return df.join(stock, K, "left").withColumn(
        "stock_available", F.coalesce(F.col("stock_available"), F.lit(0)).cast("bigint")
    )


def stock_cover(sales: DataFrame, stock: DataFrame, latest: dt.date | None,
                settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weeks that each series' stock lasts at the rate of sale of the four weeks up to ``latest``.

    Series that sold in those weeks and series in ``stock`` are listed;
    ``weeks_of_cover`` is null for stock that did not sell.
    """
    recent = F.col("ship_date") > F.date_sub(F.lit(latest).cast("date"), settings.run_rate_days)
    sold = sales.where(F.col("item_id").isNotNull()).groupBy(*K).agg(
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units_4_weeks"),
        F.max("ship_date").alias("last_order_date"),
    )
    listed = sold.join(stock.withColumn("_stocked", F.lit(True)), K, "full").where(F.col("_stocked") | (F.col("units_4_weeks") > 0))
    units = F.coalesce(F.col("units_4_weeks"), F.lit(0)).cast("bigint")
    available = F.coalesce(F.col("stock_available"), F.lit(0)).cast("bigint")
    cover = F.when(units > 0, available.cast("double") * settings.run_rate_weeks / units)
    return listed.select(*K, available.alias("stock_available"), units.alias("units_4_weeks"), cover.alias("weeks_of_cover"), "last_order_date")


def scale_horizon(df: DataFrame, periods: int) -> DataFrame:
    """One-period (already rounded) demand times the number of periods."""
    return df.withColumn("predicted_demand", (F.col("predicted_demand") * F.lit(periods)).cast("bigint"))


def stock_to_send(df: DataFrame) -> DataFrame:
    """``max(0, predicted_demand - stock_available)``."""
    return df.withColumn(
        "stock_to_send", F.greatest(F.lit(0).cast("bigint"), F.col("predicted_demand") - F.col("stock_available"))
    )
