"""Versioned tables: appends, merges by key, several writers at once, and removal of replaced data."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from stockpilot.operators.inventory import upsert_by_key
from stockpilot.plans import inventory
from stockpilot.sources.store import TableStore


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def upsert(store: TableStore, df, keys: list[str], buckets: int = 8):
    return store.merge("t", df, keys, lambda old, new: upsert_by_key(old, new, keys), buckets)


def test_appends_follow_the_columns_of_the_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("t", spark.createDataFrame([(5, 6)], "a long, b long"))
    assert rows(store.append("t", spark.createDataFrame([(1, 2)], "b int, c long"))) == [(5, 6), (None, 1)]
    assert rows(store.read("t")) == [(5, 6), (None, 1)] and rows(store.read("t", version=0)) == [(5, 6)]
    assert store.append("missing", spark.createDataFrame([(1, 2)], "b long, c long")).columns == ["b", "c"]


def test_an_empty_table_is_replaced_by_what_is_appended(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("t", spark.createDataFrame([], "a long, b long"))
    new = spark.createDataFrame([("x", 2.5)], "b string, c double")
    store.append("t", new)
    store.append("t", new)
    assert store.read("t").columns == ["b", "c"] and rows(store.read("t")) == [("x", 2.5)] * 2


def test_writers_at_once_each_make_a_version(spark, scratch):
    frames = [spark.createDataFrame([(n,)], "a int") for n in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda df: TableStore(spark, scratch).overwrite("t", df), frames))
        assert TableStore(spark, scratch).committed_versions("t") == [0, 1, 2, 3]
        list(pool.map(lambda df: TableStore(spark, scratch).append("t", df), frames))
    store = TableStore(spark, scratch)
    assert store.committed_versions("t") == list(range(8))
    kept = rows(store.read("t", version=3))
    assert len(kept) == 1 and rows(store.read("t")) == sorted(kept + [(n,) for n in range(4)])


def test_a_version_is_made_once(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("t", spark.createDataFrame([(1,)], "a int"), version=5)
    assert rows(store.overwrite("t", spark.createDataFrame([(2,)], "a int"), version=5)) == [(1,)]


def test_upsert_into_any_table(spark, scratch):
    store = TableStore(spark, scratch)
    first = spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "c", 1), (None, "n", 1), (None, "o", 1)], "k long, v string, old int")
    assert rows(upsert(store, first, ["k"])) == rows(first)
    new = spark.createDataFrame([(1, "x", 7.5), (3, "y", None), (3, "z", None), (None, "m", None)], "k long, v string, more double")
    expected = sorted([(1, "x", None, 7.5), (2, "c", 1, None), (3, "y", None, None), (3, "z", None, None), (None, "m", None, None)], key=str)
    for _ in range(2):
        got = upsert(store, new, ["k"])
        assert got.columns == ["k", "v", "old", "more"] and rows(got) == expected
    # Other keys, and one that the table lacks.
    assert rows(upsert(store, spark.createDataFrame([("c", 9)], "v string, old int"), ["v"])) == sorted([r for r in expected if r[1] != "c"] + [(None, "c", 9, None)], key=str)
    assert upsert(store, spark.createDataFrame([(4, "q")], "k long, shelf string"), ["k", "shelf"]).count() == 6


@pytest.mark.parametrize("count", [0, 1])
def test_a_small_report_writes_one_bucket(spark, scratch, count):
    store = TableStore(spark, scratch)
    lines = [(n, dt.date(2025, 7, 1 + n % 3), f"I{n % 40}", "W", 5 + n) for n in range(120)]
    schema = "seq long, ledger_date date, item_id string, warehouse_id string, balance long"
    inventory.apply_report(store, spark.createDataFrame(lines, schema), "2025-07-10", 1, buckets=8)
    inventory.apply_report(store, spark.createDataFrame([(1, dt.date(2025, 7, 9), "I7", "W", 3)][:count], schema), "2025-07-10", 2, buckets=8)
    assert store.committed_versions(inventory.INVENTORY_SUMMARY) == [1, 2][:count + 1]
    before, after = ({f for _, f in store.content(inventory.INVENTORY_SUMMARY, v).folders} for v in (1, 1 + count))
    assert len(before) == len(after) == 8 and len(after - before) == count
    assert store.read(inventory.INVENTORY_SUMMARY).count() == 40


def test_only_replaced_data_of_this_run_is_removed(spark, scratch):
    earlier, store = TableStore(spark, scratch), TableStore(spark, scratch)
    earlier.overwrite("t", spark.createDataFrame([(0,)], "a int"))
    for n in range(3):
        store.overwrite("t", spark.createDataFrame([(n,)], "a int"))
    store.append("t", spark.createDataFrame([(9,)], "a int"))
    assert store.remove_replaced("t") == 2 and rows(store.read("t")) == [(2,), (9,)]
    assert rows(store.read("t", version=0)) == [(0,)] and os.path.isdir(f"{scratch}/t/v=1")
