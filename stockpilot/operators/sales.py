"""The combined sales fact table: history plus upload, cleaned and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, ForecastSettings
from stockpilot.operators.geography import reassign_warehouse
from stockpilot.operators.lookups import assign_cluster
from stockpilot.sources.schemas import SALES_COLUMNS

# Columns that make two stored shipment lines copies of each other.
COPY_KEYS = ["ship_date", "item_id", "quantity", "product_amount", "warehouse_id", "cluster", "postal_code", "sales"]


def dedup_shipments(history: DataFrame, keys: list[str] = COPY_KEYS, order_col: str = "row_no") -> DataFrame:
    """Keep one line per group of copies: the one with the highest ``order_col``.

    Copies are equal in every key column, a null equal to a null; text is
    compared exactly. The other columns are the key columns themselves, so a
    grouped maximum of ``order_col`` is all it takes, combined map-side.
    """
    others = [c for c in history.columns if c not in keys and c != order_col]
    if others:
        row = F.struct(*[F.col(c) for c in others])
        out = history.groupBy(*keys).agg(F.max_by(F.struct(F.col(order_col), row), F.col(order_col)).alias("_r"))
        return out.select(F.col(f"_r.{order_col}").alias(order_col), *keys, *[F.col(f"_r.{c}") for c in others]).select(*history.columns)
    out = history.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return out.select(*history.columns)


def union_sales(history: DataFrame, upload: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing on one side is null there."""
    return history.unionByName(upload, allowMissingColumns=True)


def combine_sales(history: DataFrame, upload: DataFrame, cluster_lookup: DataFrame,
                  coords: DataFrame, warehouses: DataFrame,
                  settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """History (deduplicated) plus typed upload, reassigned, clustered and made distinct.

    Stored cluster labels are discarded: every line takes the cluster of its
    (possibly reassigned) warehouse, else ``'Unknown'``. Lines equal in all
    eight columns, nulls equal, become one.

    Removing stored copies first is subsumed by the final ``distinct``:
    reassignment and clustering depend only on a line's own values, so copies
    stay copies. One aggregation (combined map-side) does both.
    """
    hist = history.select(*SALES_COLUMNS)
    lines = union_sales(hist, upload.select(*[c for c in SALES_COLUMNS if c != "cluster"]))
    lines = reassign_warehouse(lines, coords, warehouses, settings.max_ship_km)
    lines = assign_cluster(lines, cluster_lookup, how="left")
    return lines.select(*SALES_COLUMNS).distinct()
