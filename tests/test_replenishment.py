"""Splitting a plan, moving spare stock, stockouts and stocking sites on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from stockpilot.operators import allocation, coverage, ledger_checks


def test_units_follow_revenue_and_add_up(spark):
    plan = spark.createDataFrame(
        [("A", "North", 10), ("B", "North", 5), ("C", "North", 4), ("D", "North", 0)], "item_id string, cluster string, stock_to_send long")
    sites = spark.createDataFrame(
        [("A", "North", "W1", "50"), ("A", "North", "W2", "30"), ("A", "North", "W3", "30"),
         ("B", "North", "W1", "-7"), ("B", "North", "W2", "0"), ("D", "North", "W1", "9")],
        "item_id string, cluster string, warehouse_id string, revenue string").selectExpr("* except (revenue)", "cast(revenue as decimal(38,2)) revenue")
    got = {(r.item_id, r.warehouse_id): r.units for r in allocation.split_by_revenue(plan, sites).collect()}
    assert got == {("A", "W1"): 4, ("A", "W2"): 3, ("A", "W3"): 3, ("B", "W1"): 3, ("B", "W2"): 2, ("C", None): 4}


def test_moves_equal_meeting_unit_by_unit(spark):
    rng = random.Random(5)
    rows = [("X", "A", 5, 0), ("X", "B", 3, 0), ("X", "C", 0, 4), ("X", "D", 0, 2)]
    for item in range(30):
        for cluster in rng.sample("ABCDEFGH", rng.randint(1, 8)):
            spare = rng.randint(0, 1) * rng.randint(1, 6)
            rows.append((f"I{item}", cluster, spare, 0 if spare else rng.randint(1, 6)))
    expected: dict[tuple, int] = {}
    for item in {r[0] for r in rows}:
        queues = [[r[1] for r in sorted(rows, key=lambda r: (-r[side], r[1])) if r[0] == item for _ in range(r[side])] for side in (2, 3)]
        for giver, taker in zip(*queues):
            expected[item, giver, taker] = expected.get((item, giver, taker), 0) + 1
    balance = spark.createDataFrame(rows, "item_id string, cluster string, spare long, needed long")
    got = {tuple(r[:3]): r.units for r in allocation.moves_between_clusters(balance).select("item_id", "from_cluster", "to_cluster", "units").collect()}
    assert got == expected
    assert got["X", "A", "C"] == 4 and got["X", "A", "D"] == 1 and got["X", "B", "D"] == 1


def test_stockouts_skip_days_without_lines(spark):
    def day(n):
        return dt.date(2025, 3, n)

    rows = [("A", "N", day(1), 4, -6), ("A", "N", day(2), 0, -3), ("A", "N", day(5), -1, None), ("A", "N", day(6), 2, -2),
            ("A", "N", day(7), None, -9), ("A", "N", day(8), 0, 0), ("B", "N", day(1), 0, -1), (None, "N", day(1), 0, -1), ("A", "N", None, 0, -1)]
    entries = spark.createDataFrame(rows, "item_id string, cluster string, ledger_date date, ending_balance long, customer_shipments long")
    got = sorted(tuple(r) for r in ledger_checks.stockout_periods(entries).collect())
    assert got == [("A", "N", day(2), day(5), 2, False, 3, 8.0), ("A", "N", day(8), day(8), 1, True, 0, 4.0), ("B", "N", day(1), day(1), 1, True, 1, None)]


def test_nothing_to_compare_without_a_ledger(spark):
    lines = spark.createDataFrame(
        [(dt.date(2025, 3, 1), "A", 1, 1.0, "W1", 1, 1.0)],
        "ship_date date, item_id string, quantity long, product_amount double, warehouse_id string, postal_code long, sales double")
    ledger = spark.createDataFrame([], "ledger_date date, asin string, location string, customer_shipments long")
    assert ledger_checks.shipment_differences(lines, ledger).count() == 0


def _km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))


def test_sites_equal_choosing_by_hand(spark):
    rng = random.Random(9)
    # Towns and warehouses beside the date line; none is near the limit of 300 km.
    sites = [(f"W{i}", i % 3, rng.uniform(-6, 6), (rng.uniform(174, 186) + 180) % 360 - 180) for i in range(25)]
    towns = [(i, rng.uniform(-8, 8), (rng.uniform(172, 188) + 180) % 360 - 180) for i in range(120)]
    towns = [t for t in towns if all(abs(_km(t[1:], s[2:]) - 300) > 4 for s in sites)]
    lines = [(f"I{rng.randint(0, 5)}", rng.randint(0, 4), rng.choice(towns)[0]) for _ in range(600)] + [(None, 3, towns[0][0]), ("I0", 3, None), ("I0", None, towns[0][0])]
    reach = {t[0]: {s[0] for s in sites if _km(t[1:], s[2:]) <= 300} for t in towns}
    assert any(reach.values()) and not all(reach.values())
    expected = []
    for item in {i for i, _, _ in lines if i}:
        left = [(q, town) for i, q, town in lines if i == item and q and town is not None]
        total = sum(q for q, _ in left)
        for number in range(1, 100):
            gain, _, name = min((-sum(q for q, town in left if s[0] in reach[town]), s[1], s[0]) for s in sites)
            if not gain:
                break
            left = [(q, town) for q, town in left if name not in reach[town]]
            expected.append((item, number, name, -gain, round(1 - sum(q for q, _ in left) / total, 9)))
    got = coverage.stocking_sites(
        spark.createDataFrame(lines, "item_id string, quantity long, postal_code long"),
        spark.createDataFrame(towns, "postal_code long, lat double, lon double"),
        spark.createDataFrame(sites, "warehouse_id string, priority int, lat double, lon double"), 300.0)
    assert sorted((*r[:4], round(r[4], 9)) for r in got.collect()) == sorted(expected)


def test_warehouses_in_reach_go_by_number_in_the_order_that_settles_ties(spark):
    near = spark.createDataFrame([("B", 1, 0.0, 0.1), ("A", 2, 0.0, 0.2), ("A", None, 0.1, 0.0), ("C", 1, 40.0, 40.0)], "warehouse_id string, priority int, lat double, lon double")
    sites = coverage.numbered_sites(near)
    assert [r[:2] for r in sites.orderBy("site").collect()] == [(1, "B"), (1, "C"), (2, "A"), (None, "A")]
    towns = spark.createDataFrame([(7, 0.0, 0.0), (8, -40.0, 0.0)], "postal_code long, lat double, lon double")
    reach = coverage.warehouses_in_reach(towns, near, sites, 300.0)
    assert dict(reach.dtypes)["reach"] == "array<int>"
    assert reach.collect() == [(7, [1, 3, 4])]
