"""End-to-end jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(one Parquet table per name: ``shipment_history``, ``shipment_upload``,
``ledger_entries``, ``inventory_summary``, ``warehouses``, ``cluster_map``,
``postal_points``) and returns a DataFrame. Jobs that store tables write them
to a ``TableStore``: the one given, or a fresh one under the session's
``spark.checkpoint.dir``.
"""
