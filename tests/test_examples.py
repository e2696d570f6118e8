"""Worked examples on small rows built here, including nulls and repeats."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockpilot.config import MAJORITY, MINORITY, ForecastSettings
from stockpilot.operators import buckets, geography, inventory, lookups, recency, segments, stock, weekly
from stockpilot.operators import sales as sales_ops
from stockpilot.plans import forecast
from stockpilot.sources import readers

D = dt.date


def _order(row):
    return tuple((v is None, v) for v in row)


def rows(df, *cols):
    """Rows as tuples in a fixed order (nulls last)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_normalize_ledger_lenient_balances(spark):
    raw = spark.createDataFrame(
        [(1, 1, D(2025, 1, 1), " A\t", "W1 ", "12.7"), (2, 1, None, "A", "W1", "-12.7"),
         (3, 1, None, None, None, "x"), (4, 1, None, "A", "W1", None)],
        "entry_id long, report_id long, ledger_date date, asin string, location string, ending_balance string",
    )
    out = stock.normalize_ledger(raw)
    assert rows(out, "seq", "item_id", "warehouse_id", "balance") == [
        (1, "A", "W1", 12), (2, "A", "W1", -12), (3, None, None, 0), (4, "A", "W1", 0)
    ]


def _geo(spark):
    # Made-up sites: one warehouse at (20, 77), another further north.
    warehouses = spark.createDataFrame(
        [("W", 100, 1), ("V", 400, 2), ("V2", 400, 3), ("X", 999, 4)],
        "warehouse_id string, postal_code long, priority int",
    )
    points = spark.createDataFrame(
        [(1, 100, 20.0, 77.0), (2, 200, 22.705, 77.0), (3, 300, 22.72, 77.0), (4, 400, 22.9, 77.0),
         (5, 500, 10.0, 70.0), (6, 500, None, 70.0)],
        "line_no long, postal_code long, lat double, lon double",
    )
    return warehouses, lookups.clean_coordinates(points)


def test_distance_and_reassignment_threshold(spark):
    warehouses, coords = _geo(spark)
    sales = spark.createDataFrame(
        [(1, " W ", 200), (2, "W", 300), (3, None, 300), (4, "Q", 300), (5, "W", 500), (6, "W", None)],
        "row_no long, warehouse_id string, postal_code long",
    )
    dist = {r["row_no"]: r["distance_km"] for r in geography.shipment_distance(sales, coords, warehouses).collect()}
    assert dist[1] == pytest.approx(299.50, abs=0.01)
    assert dist[2] == pytest.approx(301.16, abs=0.01)
    assert dist[3] is None and dist[4] is None and dist[5] is None and dist[6] is None
    moved = {r["row_no"]: r["warehouse_id"] for r in geography.reassign_warehouse(sales, coords, warehouses).collect()}
    assert moved == {1: "W", 2: "V", 3: None, 4: "Q", 5: "W", 6: "W"}


def test_nearest_ties_go_to_lower_priority(spark):
    warehouses, coords = _geo(spark)
    cands = geography.warehouse_points(warehouses, coords).where("lat is not null")
    dests = coords.where("postal_code = 400")
    out = geography.nearest_warehouse(dests, cands.select("warehouse_id", "priority", "lat", "lon")).collect()
    assert [(r["warehouse_id"], r["distance_km"]) for r in out] == [("V", 0.0)]


@pytest.mark.parametrize("revenues,expected", [
    ([50, 30, 15, 5], [MAJORITY, MAJORITY, MINORITY, MINORITY]),
    ([90, 10], [MINORITY, MINORITY]),
    ([40, 40, 10, 10], [MAJORITY, MAJORITY, MINORITY, MINORITY]),
])
def test_pareto_examples(spark, revenues, expected):
    rev = spark.createDataFrame(
        [(f"i{n}", "c", float(r)) for n, r in enumerate(revenues)], "item_id string, cluster string, revenue double"
    ).withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
    out = {r["item_id"]: r["category"] for r in segments.pareto_segments(rev).collect()}
    assert [out[f"i{n}"] for n in range(len(revenues))] == expected


def test_weekly_features_stay_within_series(spark):
    start = D(2025, 1, 6)
    data = [("A", "c", start + dt.timedelta(weeks=i), q) for i, q in enumerate([2, 4, 6, 12, 20])]
    data += [("B", "c", start + dt.timedelta(weeks=i), q) for i, q in enumerate([100, 200, 300, 400])]
    wk = spark.createDataFrame(data, "item_id string, cluster string, week_start date, quantity long")
    out = weekly.weekly_feature_table(wk)
    got = {(r["item_id"], r["week_start"]): r for r in out.collect()}
    a = [got[("A", start + dt.timedelta(weeks=i))] for i in range(5)]
    assert [r["lag_1_week"] for r in a] == [0, 2, 4, 6, 12]
    assert [r["rolling_mean_4_weeks"] for r in a] == [0, 2, 3, 4, 6]
    assert [r["sales_trend_last_4_weeks"] for r in a] == pytest.approx([0, 0, 0, 0, 3.2])
    b = [got[("B", start + dt.timedelta(weeks=i))] for i in range(4)]
    assert [r["rolling_mean_4_weeks"] for r in b] == [0, 100, 150, 200]


def test_weekly_majority_uplift(spark):
    scored = spark.createDataFrame([("A", "c", math.log(10)), ("B", "c", -3.0)], "item_id string, cluster string, prediction double")
    out = {r["item_id"]: r["predicted_demand"] for r in weekly.weekly_majority_demand(scored).collect()}
    assert out == {"A": 39, "B": 0}


def _sales(spark, anchor, lines):
    return spark.createDataFrame(
        [(anchor - dt.timedelta(days=age) if age is not None else None, item, "c", q, None) for item, age, q in lines],
        "ship_date date, item_id string, cluster string, quantity long, sales decimal(28,2)",
    )


def test_run_rate(spark):
    anchor = D(2025, 6, 29)
    s = _sales(spark, anchor, [("A", 0, 3), ("A", 27, 2), ("A", 28, 100), ("A", None, 50), ("A", 1, None)])
    out = weekly.weekly_minority_demand(s, anchor).collect()
    assert out[0]["predicted_demand"] == 2


def _blend(spark, values):
    df = spark.createDataFrame([(list(values),)], "buckets array<bigint>")
    return df.select(buckets.monthly_majority_demand().alias("d")).first()["d"]


def test_monthly_majority_examples(spark):
    assert _blend(spark, [10] + [0] * 11) == 19
    assert _blend(spark, list(range(12, 0, -1))) == 20


@pytest.mark.parametrize("lines,expected", [
    ([("A", 30, 66)], 16), ([("A", 0, 1)], 4), ([("A", 0, 52)], 6), ([("A", 360, 8), ("A", 361, 1000)], 4),
])
def test_monthly_minority_examples(spark, lines, expected):
    anchor = D(2025, 6, 29)
    b = buckets.trailing_buckets(_sales(spark, anchor, lines), anchor, closed=True)
    assert b.select(buckets.monthly_minority_demand().alias("d")).first()["d"] == expected


def test_activity_boundaries(spark):
    rec = spark.createDataFrame([("a", "c", 74), ("b", "c", 75), ("d", "c", 49), ("e", "c", 50), ("f", "c", None)],
                                "item_id string, cluster string, days_since_last_order long")
    out = rows(recency.filter_active(rec), "item_id", "unit")
    assert out == [("a", "Week"), ("d", "Month"), ("d", "Week"), ("e", "Week")]


def test_cluster_stock_latest_date_only(spark):
    snap_in = spark.createDataFrame(
        [(1, D(2025, 1, 2), "A", "X", "c", 5), (2, D(2025, 1, 2), "A", "X", "c", 2), (3, D(2025, 1, 1), "A", "Y", "c", 100),
         (4, None, "A", "Y", "c", 1000), (5, D(2025, 1, 2), None, "X", "c", 9)],
        "seq long, ledger_date date, item_id string, warehouse_id string, cluster string, balance long",
    )
    assert rows(stock.cluster_stock(stock.latest_snapshot(snap_in)), "item_id", "stock_available") == [("A", 7)]


def test_forecast_period_month_end(spark):
    latest = spark.createDataFrame([(D(2025, 1, 30),)], "latest_date date")
    out = {(r["unit"], r["periods"]): (r["start_date"], r["end_date"]) for r in recency.forecast_period(latest).collect()}
    assert out[("Month", 1)] == (D(2025, 1, 31), D(2025, 2, 27))
    assert out[("Week", 2)] == (D(2025, 1, 31), D(2025, 2, 13))
    assert len(out) == 7


def _ledger(spark, data):
    return spark.createDataFrame(data, "seq long, ledger_date date, item_id string, warehouse_id string, balance long")


def test_ledger_summary_example(spark):
    led = _ledger(spark, [(i, D(2025, 1, i), "A", "W", b) for i, b in zip(range(1, 5), [10, 7, 7, 12])])
    out = inventory.ledger_summary(led, D(2025, 1, 10)).collect()
    assert [(r["current_stock"], r["last_order_date"], r["days_since_last_order"]) for r in out] == [(12, D(2025, 1, 2), 8)]


def test_ledger_falls_within_a_day_and_undated_rows(spark):
    led = _ledger(spark, [
        (1, D(2025, 1, 1), "A", "W", 10), (3, D(2025, 1, 3), "A", "W", 8), (2, D(2025, 1, 3), "A", "W", 9),
        (4, D(2025, 1, 4), "A", "W", None), (5, D(2025, 1, 5), "A", "W", 1), (6, None, "A", "W", 0),
        (7, D(2025, 1, 2), "B", "W", 5), (8, D(2025, 1, 2), "B", "W", 5), (9, D(2025, 1, 1), None, "W", 1),
    ])
    out = {r["item_id"]: (r["current_stock"], r["last_order_date"]) for r in inventory.ledger_summary(led, D(2025, 1, 10)).collect()}
    # A: 10 -> 9 (day 3, across days) -> 8 (day 3, within the day); day 5 follows a null balance.
    assert out == {"A": (0, D(2025, 1, 3)), "B": (5, None)}
    cur = {r["item_id"]: r["current_stock"] for r in inventory.current_stock(led).collect()}
    assert cur == {"A": 0, "B": 5}


def _summary(spark, data):
    return spark.createDataFrame(data, "item_id string, warehouse_id string, current_stock long, last_order_date date, days_since_last_order long")


def test_merge_prefers_undated_then_latest_then_new(spark):
    old = _summary(spark, [("A", "W", 9, None, None), ("B", "W", 9, D(2025, 1, 1), 9), ("C", "W", 1, D(2025, 1, 5), 5)])
    new = _summary(spark, [("A", "W", 3, D(2025, 1, 5), 5), ("B", "W", 0, D(2025, 1, 5), 5), ("C", "W", 2, D(2025, 1, 5), 5)])
    merged = inventory.drop_zero_stock(inventory.merge_summary(old, new))
    assert rows(merged, "item_id", "current_stock") == [("A", 9), ("C", 2)]


def test_upsert_by_key(spark):
    old = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k long, v string")
    new = spark.createDataFrame([(1, "x"), (3, "y"), (3, "z"), (None, "m")], "k long, v string")
    out = rows(inventory.upsert_by_key(old, new, ["k"]), "k", "v")
    assert out == [(1, "x"), (2, "c"), (3, "y"), (3, "z"), (None, "m")]


def test_unpivot_cluster_map(spark):
    wide = spark.createDataFrame(
        [(" North ", " W1 ", "W2", None, 1), ("South", "W2", "W2", "  ", 2), ("East", "w1", None, None, 3)],
        "cluster string, wh1 string, wh2 string, wh3 string, seq long",
    )
    out = dict((r["warehouse_id"], r["cluster"]) for r in lookups.unpivot_cluster_map(wide).collect())
    assert out == {"W1": "North", "W2": "South", "": "South", "w1": "East"}


def test_clean_coordinates_latest_line_even_when_null(spark):
    pts = spark.createDataFrame([(1, 10, 1.0, 2.0), (2, 10, None, 3.0), (3, None, 5.0, 5.0)], "line_no long, postal_code long, lat double, lon double")
    assert rows(lookups.clean_coordinates(pts), "postal_code", "lat", "lon") == [(10, None, 3.0)]


def test_load_shipment_upload_lenient(spark):
    # Made-up report lines in the export's mixed formats.
    raw = spark.createDataFrame(
        [(1, "2025-07-01T01:00:00+05:30", " 560001", 2, "10.50"), (2, "2025-07-02", "N/A", None, "1.00"),
         (3, "23-06-2025", "", 1, None), (4, "", "12a", 3, "2.25"), (5, "2025-02-30", " 110044\t", 1, "1.00")],
        "line_no long, customer_shipment_date string, shipment_to_postal_code string, quantity long, product_amount string",
    ).withColumn("product_amount", F.col("product_amount").cast("decimal(18,2)"))
    for c in ("asin", "fc"):
        raw = raw.withColumn(c, F.lit("x"))
    out = {r["line_no"]: (r["ship_date"], r["postal_code"], r["sales"]) for r in readers.load_shipment_upload(raw).collect()}
    assert out[1][0] == D(2025, 7, 1) and out[1][1] == 560001 and float(out[1][2]) == 21.0
    assert out[2] == (D(2025, 7, 2), None, None)
    assert out[3][:2] == (None, None) and out[4][:2] == (None, None)
    assert out[5][:2] == (None, 110044)


def test_read_summary_missing_table_is_empty(spark, scratch):
    out = readers.read_summary_or_empty(spark, f"{scratch}/absent")
    assert out.count() == 0 and out.columns == ["item_id", "warehouse_id", "current_stock", "last_order_date", "days_since_last_order"]


def test_dedup_keeps_latest_copy_and_is_idempotent(spark):
    hist = spark.createDataFrame(
        [(1, None, "A", 1, "W", None), (2, None, "A", 1, "W", None), (3, None, "A", 1, "W ", None), (4, None, "A", 1, "W", "c")],
        "row_no long, ship_date date, item_id string, quantity long, warehouse_id string, cluster string",
    )
    keys = ["ship_date", "item_id", "quantity", "warehouse_id", "cluster"]
    once = sales_ops.dedup_shipments(hist, keys)
    assert [r["row_no"] for r in once.orderBy("row_no").collect()] == [2, 3, 4]
    assert rows(sales_ops.dedup_shipments(once, keys), "row_no") == rows(once, "row_no")


def test_weekly_model_beats_constant(spark):
    start = D(2024, 1, 1)
    data = []
    for item, level in (("A", 20), ("B", 2), ("C", 7)):
        for i in range(30):
            data.append((item, "c", start + dt.timedelta(weeks=i), level + (i % 4)))
    wk = spark.createDataFrame(data, "item_id string, cluster string, week_start date, quantity long")
    settings = ForecastSettings(gbt_rounds=15)
    fitted = forecast.fit_weekly_model(weekly.weekly_feature_table(wk), settings)
    scored = fitted.model.transform(fitted.training.withColumn("label", F.log1p("quantity")))
    stats = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
                       F.stddev_pop("label").alias("base")).first()
    assert stats["rmse"] < stats["base"]
    nxt = weekly.next_week_features(wk.select("item_id", "cluster").distinct(), D(2024, 7, 21))
    demand = weekly.weekly_majority_demand(fitted.model.transform(fitted.encoder.transform(nxt))).collect()
    assert len(demand) == 3 and all(r["predicted_demand"] >= 0 for r in demand)


def test_csv_reports_by_header_name(spark, scratch):
    # Made-up ledger export in the report's own header names and text values.
    path = f"{scratch}/ledger.csv"
    with open(path, "w") as f:
        f.write("Date,ASIN,Location,Ending Warehouse Balance,Disposition\n")
        f.write("2025-07-01,A, W1 ,12.7,SELLABLE\n")
        f.write("2025-07-02,A,W1,x,SELLABLE\n")
        f.write(",A,W1,,DEFECTIVE\n")
    raw = readers.read_ledger_report(spark, path, fmt="csv")
    out = stock.normalize_ledger(raw).orderBy("seq").collect()
    assert [(r["ledger_date"], r["warehouse_id"], r["balance"]) for r in out] == [
        (D(2025, 7, 1), "W1", 12), (D(2025, 7, 2), "W1", 0), (None, "W1", 0)
    ]


def test_read_table_drops_empty_rows_then_columns(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, "a", None), (2, None, None), (3, "b", None)], "row_no long, x string, y string").write.parquet(path)
    out = readers.read_table(spark, path, keep=("row_no",))
    assert out.columns == ["row_no", "x"] and sorted(r["row_no"] for r in out.collect()) == [1, 3]


def test_empty_upload_writes_nothing(spark, scratch):
    from stockpilot.plans.inventory import INVENTORY_SUMMARY, apply_ledger
    from stockpilot.sources.store import TableStore

    store = TableStore(spark, f"{scratch}/store")
    seed = f"{scratch}/seed"
    spark.createDataFrame([("A", "W", 5, "2025-01-02", 3), ("B", "W", 0, "", None)],
                          "item_id string, warehouse_id string, current_stock long, last_order_date string, days_since_last_order long"
                          ).write.parquet(seed)
    empty = spark.createDataFrame([], "seq long, ledger_date date, item_id string, warehouse_id string, balance long")
    out = apply_ledger(store, empty, D(2025, 1, 10), seed_path=seed)
    assert store.committed_versions(INVENTORY_SUMMARY) == []
    assert rows(out, "item_id", "current_stock", "last_order_date") == [("A", 5, D(2025, 1, 2)), ("B", 0, None)]
    new = spark.createDataFrame([(1, D(2025, 1, 5), "A", "W", 4)], "seq long, ledger_date date, item_id string, warehouse_id string, balance long")
    apply_ledger(store, new, D(2025, 1, 10), seed_path=seed)
    stored = store.read(INVENTORY_SUMMARY)
    assert store.committed_versions(INVENTORY_SUMMARY) == [0]
    # The new row saw no fall: its missing date ranks above the stored date, so it wins.
    assert rows(stored, "item_id", "current_stock", "last_order_date") == [("A", 4, "")]


def test_latest_cluster_stock_equals_snapshot_sum(spark):
    data = [(i, D(2025, 1, 1 + i % 3) if i % 7 else None, f"I{i % 4}" if i % 11 else None, f"W{i % 5}", f"c{i % 2}", (i * 37) % 23 - 3 if i % 13 else None)
            for i in range(200)]
    led = spark.createDataFrame(data, "seq long, ledger_date date, item_id string, warehouse_id string, cluster string, balance long")
    a = rows(stock.cluster_stock(stock.latest_snapshot(led)), "item_id", "cluster", "stock_available")
    b = rows(stock.latest_cluster_stock(led), "item_id", "cluster", "stock_available")
    assert a == b and len(a) > 0


def test_last_week_scoring_rows(spark):
    maj = spark.createDataFrame([("A", "c"), ("B", "c")], "item_id string, cluster string")
    lw = spark.createDataFrame([("A", "c", 7)], "item_id string, cluster string, quantity long")
    out = {r["item_id"]: (r["lag_1_week"], r["rolling_mean_4_weeks"], r["week_start"])
           for r in weekly.next_week_features(maj, D(2025, 6, 29), lw).collect()}
    # 2025-06-29 + 7 days is Sunday 2025-07-06, in the week starting Monday 2025-06-30.
    assert out == {"A": (7, 7.0, D(2025, 6, 30)), "B": (0, 0.0, D(2025, 6, 30))}


def test_weekly_model_beats_constant_on_held_out_weeks(spark):
    # Made-up weekly series with a strong per-item level and a four-week cycle.
    start = D(2024, 1, 1)
    data = []
    for item, level in (("A", 40), ("B", 3), ("C", 12), ("D", 25)):
        for i in range(40):
            data.append((item, "c", start + dt.timedelta(weeks=i), level + 2 * (i % 4)))
    wk = spark.createDataFrame(data, "item_id string, cluster string, week_start date, quantity long")
    feats = weekly.weekly_feature_table(wk)
    cut = F.col("week_start") >= F.lit(start + dt.timedelta(weeks=36))
    fitted = forecast.fit_weekly_model(feats.where(~cut), ForecastSettings(gbt_rounds=20))
    label = F.log1p("quantity")
    mean = fitted.training.agg(F.avg(label)).first()[0]
    scored = fitted.model.transform(fitted.encoder.transform(feats.where(cut))).withColumn("label", label)
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("m"),
                     F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("label"), 2))).alias("b")).first()
    assert err["m"] < 0.5 * err["b"]
