"""Dimension lookups: warehouse clusters and postal-code coordinates.

File-backed dimensions are joined to fact tables by broadcast only after their
row count has been checked against a limit; beyond it the join is left to a
shuffle, where adaptive execution splits hot keys. Tables derived from the
facts (one row per series, say) are joined plainly: their size grows with the
data, and adaptive execution turns such a join into a broadcast only when the
measured size of the materialized side allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import UNKNOWN_CLUSTER
from stockpilot.functions.text import strip_space

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting a dimension is a cheap job; a larger table is returned unmarked
    so that Spark plans a shuffle join for it instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def unpivot_cluster_map(wide: DataFrame) -> DataFrame:
    """One ``(warehouse_id, cluster)`` row per warehouse from the wide cluster table.

    Every non-null member cell names a warehouse of its row's cluster; both
    names are stripped of surrounding white space (a cell blank after that is
    the warehouse ``''``). A warehouse named by several rows takes the cluster
    of the row with the highest ``seq``.
    """
    members = [c for c in wide.columns if c not in ("cluster", "seq")]
    long = wide.unpivot(["cluster", "seq"], members, "slot", "member").where(F.col("member").isNotNull())
    return long.groupBy(strip_space("member").alias("warehouse_id")).agg(
        F.max_by(strip_space("cluster"), F.col("seq")).alias("cluster")
    )


def assign_cluster(df: DataFrame, lookup: DataFrame, how: str = "left",
                   warehouse_col: str = "warehouse_id") -> DataFrame:
    """Set ``cluster`` from the cluster of the row's stripped warehouse.

    ``how="left"`` keeps every row and labels the unmapped ones
    ``'Unknown'`` (shipments); ``how="inner"`` drops them (ledger rows). Any
    cluster already on the row is replaced.
    """
    keyed = df.drop("cluster").withColumn("_wh_key", strip_space(F.col(warehouse_col)))
    lk = bounded_broadcast(lookup.select(F.col("warehouse_id").alias("_wh_key"), "cluster"))
    joined = keyed.join(lk, "_wh_key", how).drop("_wh_key")
    if how == "left":
        joined = joined.withColumn("cluster", F.coalesce(F.col("cluster"), F.lit(UNKNOWN_CLUSTER)))
    return joined


def clean_coordinates(points: DataFrame) -> DataFrame:
    """One point per postal code: the line with the highest ``line_no`` wins.

    The winning line's coordinates are kept even when null, so a later line
    with a missing coordinate hides an earlier complete one.
    """
    latest = points.where(F.col("postal_code").isNotNull()).groupBy("postal_code").agg(
        F.max_by(F.struct("lat", "lon"), F.col("line_no")).alias("p")
    )
    return latest.select("postal_code", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
