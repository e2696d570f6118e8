"""Laws that hold for any input: rankings, segments and dedup under skew and repartitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stockpilot.config import MAJORITY, MINORITY
from stockpilot.operators import segments
from stockpilot.operators.ranking import global_running
from stockpilot.plans import geography, series
from stockpilot.plans.inputs import InputTables
from tests.conftest import tables


def _revenues(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        # A third of all series share one revenue value; others repeat often too.
        value = 12.5 if i % 3 == 0 else rnd.choice([0.0, 1.0, 2.5, 99.99, rnd.uniform(0, 500)])
        data.append((f"item{rnd.randint(0, 400):04d}", f"c{i % 7}", value))
    df = spark.createDataFrame(data, "item_id string, cluster string, revenue double")
    df = df.withColumn("revenue", F.round("revenue", 2).cast("decimal(38,2)"))
    return df.dropDuplicates(["item_id", "cluster"])


def test_global_running_equals_single_window(spark):
    rev = _revenues(spark)
    order = [F.col("revenue").desc(), F.col("item_id").asc(), F.col("cluster").asc()]
    ours = global_running(rev, order, value="revenue")
    w = Window.orderBy(*order)
    single = rev.select(
        "item_id", "cluster",
        F.row_number().over(w).alias("position"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
    )
    got = {(r["item_id"], r["cluster"]): (r["position"], r["running"]) for r in ours.collect()}
    want = {(r["item_id"], r["cluster"]): (r["position"], r["running"]) for r in single.collect()}
    assert got == want


def test_every_series_in_exactly_one_segment(spark):
    rev = _revenues(spark, seed=11)
    out = segments.pareto_segments(rev)
    assert out.count() == rev.count()
    assert {r[0] for r in out.select("category").distinct().collect()} <= {MAJORITY, MINORITY}
    majority_total = out.where(F.col("category") == MAJORITY).agg(F.sum("revenue")).first()[0] or 0
    total = rev.agg(F.sum("revenue")).first()[0]
    assert 5 * majority_total <= 4 * total


def test_results_do_not_depend_on_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in series.pareto_segments(spark, tables()).collect())
        b = sorted(tuple(r) for r in series.trailing_buckets(spark, tables()).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        assert a == sorted(tuple(r) for r in series.pareto_segments(spark, tables()).collect())
        assert b == sorted(tuple(r) for r in series.trailing_buckets(spark, tables()).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_reassignment_keeps_rows(spark):
    out = geography.reassign_warehouse(spark, tables())
    hist = InputTables(spark, tables()).history()
    assert out.count() == hist.count()
    assert out.select("row_no").distinct().count() == hist.count()
