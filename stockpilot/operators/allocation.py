"""Who gets which units: a plan split over warehouses, and spare stock matched with shortages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.config import SERIES_KEYS, UNKNOWN_CLUSTER

K = list(SERIES_KEYS)


def split_by_revenue(plan: DataFrame, warehouses: DataFrame) -> DataFrame:
    """``stock_to_send`` of each series in whole units per warehouse, in proportion to revenue.

    ``warehouses`` has the few sites of each series with their ``revenue``; one
    below 0 counts 0, and without any revenue all sites count alike. Exact
    shares are rounded down, and the units left over go to the largest
    remainders. A series without sites keeps its units under a null warehouse.
    """
    series = Window.partitionBy(*K)
    cents = F.greatest(F.col("revenue") * 100, F.lit(0)).cast("decimal(26,0)")
    sites = (
        plan.where(F.col("stock_to_send") > 0).select(*K, "stock_to_send")
        .join(warehouses.select(*K, "warehouse_id", cents.alias("_cents")), K, "left")
        .withColumn("_weight", F.when(F.sum("_cents").over(series) > 0, F.col("_cents")).otherwise(F.lit(1)).cast("decimal(26,0)"))
        .withColumn("_total", F.sum("_weight").over(series))
        .withColumn("_product", F.col("stock_to_send").cast("decimal(11,0)") * F.col("_weight"))
        .withColumn("_whole", F.expr("_product div _total"))
    )
    by_remainder = series.orderBy((F.col("_product") % F.col("_total")).desc(), "warehouse_id")
    left_over = F.col("stock_to_send") - F.sum("_whole").over(series)
    extra = (F.row_number().over(by_remainder) <= left_over).cast("bigint")
    return sites.select(*K, "warehouse_id", (F.col("_whole") + extra).alias("units")).where(F.col("units") > 0)


def spare_and_needed(plan: DataFrame, stock: DataFrame) -> DataFrame:
    """(item_id, cluster, spare, needed) of series with either, known clusters only.

    Stock beyond a series' demand is spare; so is all stock of series that the plan leaves out.
    """
    planned = plan.select(*K, "predicted_demand", F.col("stock_available").alias("_planned_stock"), "stock_to_send")
    spare = F.coalesce(F.col("_planned_stock") - F.col("predicted_demand"), F.col("stock_available"))
    both = stock.join(planned, K, "full").where(F.col("cluster") != UNKNOWN_CLUSTER)
    return both.select(
        *K, F.greatest(spare, F.lit(0)).alias("spare"), F.greatest("stock_to_send", F.lit(0)).alias("needed"),
    ).where("spare > 0 or needed > 0")


def moves_between_clusters(balance: DataFrame) -> DataFrame:
    """Units of each item that go from clusters with spare stock to clusters in need.

    Both sides queue per item, largest first, and unit meets unit in that
    order. The queues are laid over each other as marks on one line: between
    two marks, the units come from one cluster and go to one cluster. So an
    item takes one pass over its clusters, not a comparison of all pairs.
    """
    def queue(amount: str, giver, taker) -> DataFrame:
        order = Window.partitionBy("item_id").orderBy(F.col(amount).desc(), "cluster")
        return balance.where(F.col(amount) > 0).select(
            "item_id", F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("mark"),
            giver.alias("from_cluster"), taker.alias("to_cluster"))

    nobody = F.lit(None).cast("string")
    marks = queue("spare", F.col("cluster"), nobody).unionByName(queue("needed", nobody, F.col("cluster")))
    marks = marks.groupBy("item_id", "mark").agg(F.max("from_cluster").alias("from_cluster"), F.max("to_cluster").alias("to_cluster"))
    backwards = Window.partitionBy("item_id").orderBy(F.desc("mark"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = marks.select(
        "item_id", *(F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("from_cluster", "to_cluster")),
        (F.col("mark") - F.lead("mark", 1, 0).over(backwards)).alias("units"))
    return pieces.where("from_cluster is not null and to_cluster is not null")
