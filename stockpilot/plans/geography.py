"""Jobs on shipment geography: distances, nearest warehouses, reassignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, ForecastSettings
from stockpilot.functions.text import strip_space
from stockpilot.operators import coverage, geography
from stockpilot.plans.inputs import InputTables


def shipment_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance in km from each history line's warehouse to its destination."""
    t = InputTables(spark, tables_dir)
    out = geography.shipment_distance(t.history(), t.coordinates(), t.warehouses())
    return out.select("row_no", "distance_km")


def nearest_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest registered warehouse of every destination shipped to that has a point."""
    t = InputTables(spark, tables_dir)
    coords = t.coordinates()
    shipped = t.history().where(F.col("postal_code").isNotNull()).select("postal_code").distinct()
    dests = coords.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).join(shipped, "postal_code", "left_semi")
    cands = geography.warehouse_points(t.warehouses(), coords).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return geography.nearest_warehouse(dests.select("postal_code", "lat", "lon"), cands.select("warehouse_id", "priority", "lat", "lon"))


def reassign_warehouse(spark: SparkSession, tables_dir: str,
                       settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each history line's warehouse after crediting far shipments to the nearest one."""
    t = InputTables(spark, tables_dir)
    out = geography.reassign_warehouse(t.history(), t.coordinates(), t.warehouses(), settings.max_ship_km)
    return out.select("row_no", "warehouse_id")


def _distinct_lines(t: InputTables) -> DataFrame:
    """History and upload with trimmed warehouses; repeated lines count once."""
    columns = ["ship_date", "item_id", "quantity", "product_amount", "warehouse_id", "postal_code", "sales"]
    lines = t.history().select(columns).unionByName(t.upload().select(columns))
    return lines.withColumn("warehouse_id", strip_space("warehouse_id")).distinct()


def far_shipment_routes(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which warehouses ship far in place of a nearer one: lines, units and mean distances. Repeated lines count once."""
    t = InputTables(spark, tables_dir)
    return geography.far_routes(_distinct_lines(t), t.coordinates(), t.warehouses(), settings.max_ship_km)


def stocking_sites(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which warehouses to stock each item in, so that few sites bring its buyers within ``max_ship_km``."""
    t = InputTables(spark, tables_dir)
    coords = t.coordinates()
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return coverage.stocking_sites(
        _distinct_lines(t), coords.where(located).select("postal_code", "lat", "lon"),
        geography.warehouse_points(t.warehouses(), coords).where(located).select("warehouse_id", "priority", "lat", "lon"), settings.max_ship_km)
