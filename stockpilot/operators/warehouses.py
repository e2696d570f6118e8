"""Revenue per series and shipping warehouse, and each series' top warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, SERIES_KEYS, ForecastSettings
from stockpilot.functions.text import strip_space
from stockpilot.operators.segments import series_rows
from stockpilot.sources.schemas import REVENUE

K = list(SERIES_KEYS)


def warehouse_revenue(sales: DataFrame) -> DataFrame:
    """Exact sales per series and stripped warehouse (null warehouses left out)."""
    rows = series_rows(sales).withColumn("warehouse_id", strip_space("warehouse_id")).where(
        F.col("warehouse_id").isNotNull()
    )
    return rows.groupBy(*K, "warehouse_id").agg(F.coalesce(F.sum("sales"), F.lit(0)).cast(REVENUE).alias("revenue"))


def best_warehouses(revenue: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The rows of each series' best-selling warehouses, with their ``rank``.

    Ranked by revenue descending, ties by warehouse id. The ``rank <= k``
    filter lets Spark keep only the top rows of each series before the shuffle.
    """
    w = Window.partitionBy(*K).orderBy(F.col("revenue").desc(), F.col("warehouse_id").asc())
    return revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= settings.top_warehouses)


def top_warehouses(revenue: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The best-selling warehouses of each series, joined with ``', '``; only those few rows are gathered per series."""
    listed = best_warehouses(revenue, settings).groupBy(*K).agg(F.sort_array(F.collect_list(F.struct("rank", "warehouse_id"))).alias("_top"))
    return listed.select(*K, F.array_join(F.transform("_top", lambda t: t["warehouse_id"]), ", ").alias("top_warehouses"))


def attach_top_warehouses(df: DataFrame, top: DataFrame) -> DataFrame:
    """Add ``top_warehouses`` of the same series (null when it has none)."""
    return df.join(top, K, "left")
