"""Series, revenue, and the Pareto split into Majority and Minority series.

A *series* is one ``(item_id, cluster)`` pair. Series that together make up
the first 80% of revenue are *Majority* and are forecast with the richer
models; the long tail is *Minority*.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, MAJORITY, MINORITY, SERIES_KEYS, ForecastSettings
from stockpilot.operators.ranking import global_running
from stockpilot.sources.schemas import REVENUE

K = list(SERIES_KEYS)


def series_rows(sales: DataFrame) -> DataFrame:
    """Shipment lines that belong to a series (non-null item)."""
    return sales.where(F.col("item_id").isNotNull())


def series_revenue(sales: DataFrame) -> DataFrame:
    """Exact total ``sales`` per series; 0 when all its sales are null."""
    return series_rows(sales).groupBy(*K).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(REVENUE).alias("revenue")
    )


def _revenue_order():
    return [F.col("revenue").desc(), F.col("item_id").asc(), F.col("cluster").asc()]


def pareto_segments(revenue: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Label each series Majority or Minority by its cumulative revenue share.

    ``revenue`` has one row per series with a ``revenue`` column; any other
    columns are carried through.

    Series are ordered by revenue descending, ties by item then cluster. A
    series is Majority when its running revenue, itself included, satisfies
    ``den * running <= num * total`` (80% by default), compared exactly in
    decimal. The series that crosses the line is Minority, so a single series
    above 80% leaves no Majority.
    """
    ranked = global_running(revenue, _revenue_order(), value="revenue")
    # Read back from the checkpointed ranking, so revenue is not recomputed.
    total = ranked.agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("total")).first()["total"]
    majority = F.col("running") * F.lit(settings.majority_share_den) <= F.lit(total) * F.lit(settings.majority_share_num)
    return ranked.select(
        *[F.col(f"`{c}`") for c in revenue.columns],
        F.when(majority, F.lit(MAJORITY)).otherwise(F.lit(MINORITY)).alias("category"),
    )


def order_segments(segments: DataFrame) -> DataFrame:
    """Number series 1..n by revenue descending, then item, then cluster."""
    ranked = global_running(segments, _revenue_order())
    return ranked.select(*K, "category", "position")


def segment_sales(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Tag each series line with its series' category (lines without an item drop out)."""
    return series_rows(sales).join(segments.select(*K, "category"), K, "inner")


def restrict_to(sales: DataFrame, segments: DataFrame, category: str) -> DataFrame:
    """The lines of the series in one category (a semi-join)."""
    keys = segments.where(F.col("category") == category).select(*K)
    return series_rows(sales).join(keys, K, "left_semi")
