"""The grid search for the nearest warehouse equals comparing all pairs, everywhere on the globe."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stockpilot.functions.geo import ellipsoid_km
from stockpilot.operators import geography


def places(n: int, seed: int) -> list[tuple[float, float]]:
    """Points all over, with crowds at the poles, along the date line and in one town."""
    rng = random.Random(seed)
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)]
    poles = [(sign * rng.uniform(89, 90), rng.uniform(-180, 180)) for sign in (-1, 1) for _ in range(n // 20)]
    line = [(rng.uniform(-60, 60), sign * rng.uniform(179, 180)) for sign in (-1, 1) for _ in range(n // 20)]
    town = [(20 + rng.random() / 10, 77 + rng.random() / 10) for _ in range(n // 4)]
    return [*spread, *poles, *line, *town, (90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0)]


def test_grid_equals_all_pairs(spark, monkeypatch):
    homes = spark.createDataFrame([(i, *p) for i, p in enumerate(places(400, 1))], "postal_code long, lat double, lon double")
    sites = places(900, 2)
    # The last warehouses stand where earlier ones do; the lower priority wins.
    registry = spark.createDataFrame([(f"W{i}", i, *p) for i, p in enumerate(sites + sites[:50])], "warehouse_id string, priority int, lat double, lon double")
    km = ellipsoid_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    plain = homes.alias("a").crossJoin(registry.alias("b")).groupBy("postal_code").agg(F.min(F.struct(km.alias("km"), "priority", "warehouse_id")).alias("best"))
    expected = {r.postal_code: (r.best.warehouse_id, round(r.best.km, 6)) for r in plain.collect()}
    compared, neighbours = [], geography.grid_neighbours
    monkeypatch.setattr(geography, "grid_neighbours", lambda *given: compared.append(neighbours(*given).count()) or neighbours(*given))
    for limit in (2000, 10):
        monkeypatch.setattr(geography, "ARRAY_CANDIDATES", limit)
        got = {r.postal_code: (r.warehouse_id, round(r.distance_km, 6)) for r in geography.nearest_warehouse(homes, registry).collect()}
        assert got == expected
    assert 0 < sum(compared) < 0.15 * homes.count() * registry.count()


def test_far_and_few_warehouses(spark, monkeypatch):
    monkeypatch.setattr(geography, "ARRAY_CANDIDATES", 1)
    homes = spark.createDataFrame([(1, 20.0, 77.0)], "postal_code long, lat double, lon double")
    registry = spark.createDataFrame([("opposite", 1, -20.0, -103.0), ("far", 2, 60.0, -100.0)], "warehouse_id string, priority int, lat double, lon double")
    assert [r.warehouse_id for r in geography.nearest_warehouse(homes, registry).collect()] == ["far"]
