"""Jobs that read, type, stack and clean the shipment tables and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, ForecastSettings
from stockpilot.operators import lookups, recency
from stockpilot.operators import sales as sales_ops
from stockpilot.plans.forecast import write_combined_sales
from stockpilot.plans.inputs import InputTables
from stockpilot.sources import readers
from stockpilot.sources.store import TableStore

SHIPMENT_HISTORY = "shipment_history"


def load_shipment_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipment report typed as shipment lines with computed sales."""
    return InputTables(spark, tables_dir).upload()


def read_stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history without empty rows and empty columns."""
    t = InputTables(spark, tables_dir)
    return readers.read_stored_history(spark, t.path("shipment_history"))


def union_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history stacked with the typed upload, every row kept."""
    t = InputTables(spark, tables_dir)
    return sales_ops.union_sales(t.history(), t.upload())


def dedup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with each group of stored copies reduced to its latest line."""
    return sales_ops.dedup_shipments(InputTables(spark, tables_dir).history())


def unpivot_cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse -> cluster lookup, one row per warehouse."""
    return InputTables(spark, tables_dir).cluster_lookup()


def clean_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal code -> point lookup, the latest line winning."""
    return InputTables(spark, tables_dir).coordinates()


def latest_ship_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest shipment date over history and upload."""
    t = InputTables(spark, tables_dir)
    dates = t.history().select("ship_date").unionByName(t.upload().select("ship_date"))
    return recency.latest_date_table(dates)


def forecast_period(spark: SparkSession, tables_dir: str,
                    settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Start and end of every offered forecast horizon."""
    return recency.forecast_period(latest_ship_date(spark, tables_dir), settings)


def assign_cluster_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history line's cluster from its stripped warehouse, else ``'Unknown'``."""
    t = InputTables(spark, tables_dir)
    return lookups.assign_cluster(t.history(), t.cluster_lookup(), how="left").select("row_no", "cluster")


def combine_sales(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                  settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Build, store and return the combined sales fact table."""
    t = InputTables(spark, tables_dir)
    store = TableStore.for_run(spark, store_dir)
    combined = sales_ops.combine_sales(
        t.history(), t.upload(), t.cluster_lookup(), t.coordinates(), t.warehouses(), settings
    )
    return write_combined_sales(store, combined)


def append_upload_to_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the typed upload to the stored shipment history, under the history's columns.

    A store without a history starts from the input table. No line is made
    one with another: a line already in history then stands there twice.
    """
    t = InputTables(spark, tables_dir)
    store = TableStore.for_run(spark, store_dir)
    if store.latest_version(SHIPMENT_HISTORY) is None:
        store.overwrite(SHIPMENT_HISTORY, t.history())
    return store.append(SHIPMENT_HISTORY, t.upload())
