"""Demand forecasting and stock replenishment on Apache Spark.

The package turns shipment lines and inventory-ledger reports into a
replenishment plan: how many units of each item to send to each warehouse
cluster for the next weeks or months, and a per-warehouse inventory summary
kept up to date in batch or as a stream.

Layout:

* ``functions``  - column expressions (text cleaning, dates, geodesy).
* ``sources``    - typed readers for reports and stored tables, and the
  versioned table store the jobs write to.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs over a folder of input tables.
* ``streaming``  - the inventory summary as a Structured Streaming job.
"""

from stockpilot.config import ForecastSettings

__all__ = ["ForecastSettings"]
