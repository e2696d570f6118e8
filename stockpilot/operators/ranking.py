"""Positions and running sums over a total order, without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the full sort key (so even a
value shared by a third of the rows is spread over several partitions), each
partition is numbered, and the result is checkpointed so that the partition
numbers are fixed before they are used twice. Per-partition counts and sums
form a table with one row per partition; its prefix sums are broadcast back
and added to running values computed inside each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.sources.store import checkpointed


def global_running(df: DataFrame, order: list[Column], value: str | None = None,
                   position_col: str = "position", running_col: str = "running") -> DataFrame:
    """Add a 1-based ``position`` in ``order`` and, given ``value``, its running sum.

    ``order`` must be a total order (the last keys make rows unique); the
    running sum at a row includes the row itself.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(parts))))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    # Fix the partition numbers: a re-run of the range sampling could move rows.
    ranged = checkpointed(ranged)

    local = Window.partitionBy("_part").orderBy(*order)
    frame = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_local_pos", F.row_number().over(local))
    totals_aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        with_local = with_local.withColumn("_local_sum", F.sum(value).over(frame))
        totals_aggs.append(F.sum(value).alias("_s"))

    totals = ranged.groupBy("_part").agg(*totals_aggs)
    # One row per partition: a tiny table, so this window's single task is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        *(
            [F.sum("_s").over(before).alias("_s_before")]
            if value is not None else []
        ),
    )
    out = with_local.join(F.broadcast(offsets), "_part")
    out = out.withColumn(position_col, (F.col("_n_before") + F.col("_local_pos")).cast("bigint"))
    if value is not None:
        out = out.withColumn(
            running_col,
            F.when(F.col("_s_before").isNull(), F.col("_local_sum")).otherwise(F.col("_s_before") + F.col("_local_sum")),
        )
    return out.drop("_part", "_local_pos", "_local_sum", "_n_before", "_s_before")
