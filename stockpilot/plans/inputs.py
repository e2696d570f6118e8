"""The input tables of the forecast and the inventory summary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockpilot.operators.lookups import clean_coordinates, unpivot_cluster_map
from stockpilot.sources import readers


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large table arrives in many files and row groups and is read in
    parallel as it is; a table stored as one row group is read by one task,
    and then a round-robin repartition lets the per-row work use every core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


class InputTables:
    """Typed access to the input tables under one folder.

    A table ``name`` is read from ``<root>/<name><suffix>``; with the default
    suffix that is ``<root>/shipment_history.parquet`` and so on. The two
    reports, ``shipment_upload`` and ``ledger_entries``, may instead be CSV
    exports in ``reports_dir``: ``<name>.csv``, a file or a folder of files.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet", reports_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.reports_dir = reports_dir

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def history(self) -> DataFrame:
        """Stored shipment lines, as stored (dirty warehouse ids, stale clusters)."""
        return spread(readers.read_shipment_history(self.spark, self.path("shipment_history")))

    def _report(self, read: Callable[..., DataFrame], name: str) -> DataFrame:
        if self.reports_dir is None:
            return read(self.spark, self.path(name))
        return read(self.spark, f"{self.reports_dir}/{name}.csv", readers.CSV)

    def upload_report(self) -> DataFrame:
        return self._report(readers.read_shipment_report, "shipment_upload")

    def upload(self) -> DataFrame:
        """The shipment report typed as shipment lines with computed sales."""
        return readers.load_shipment_upload(self.upload_report())

    def ledger(self) -> DataFrame:
        return spread(self._report(readers.read_ledger_report, "ledger_entries"))

    def warehouses(self) -> DataFrame:
        return readers.read_warehouses(self.spark, self.path("warehouses"))

    def cluster_map(self) -> DataFrame:
        return readers.read_cluster_map(self.spark, self.path("cluster_map"))

    def cluster_lookup(self) -> DataFrame:
        return unpivot_cluster_map(self.cluster_map())

    def postal_points(self) -> DataFrame:
        return readers.read_postal_points(self.spark, self.path("postal_points"))

    def coordinates(self) -> DataFrame:
        return clean_coordinates(self.postal_points())

    def summary_path(self) -> str:
        return self.path("inventory_summary")
