"""Shipment distances, nearest warehouses and warehouse reassignment.

A shipment sent from far away is credited to the warehouse nearest its
destination, so that demand is planned where it arises. The nearest
warehouse is computed once per destination point, not once per shipment, and
the shipment table then meets it through a single lookup join.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.functions.geo import km_from_terms, pair_terms, point_terms
from stockpilot.functions.text import strip_space
from stockpilot.operators.lookups import bounded_broadcast
from stockpilot.sources.store import checkpointed

# The largest registry that every destination is compared with as a whole.
ARRAY_CANDIDATES = 1024
# What distances are computed from, per point.
TERMS = ("beta", "lam", "cos_beta")
# A little under the smallest radius of curvature of the ellipsoid: a distance
# is never less than this times the angle between two points.
LEAST_RADIUS_KM = 6330.0


def with_point_terms(df: DataFrame, lat: str = "lat", lon: str = "lon", prefix: str = "") -> DataFrame:
    """Add the per-point distance terms ``beta``, ``lam``, ``cos_beta`` (optionally prefixed)."""
    terms = point_terms(F.col(lat), F.col(lon))
    return df.withColumns({f"{prefix}{k}": v for k, v in terms.items()})


def warehouse_points(warehouses: DataFrame, coords: DataFrame) -> DataFrame:
    """Registered warehouses with the point of their postal code.

    ``lat``/``lon`` are null when the postal code has no point or the point
    lacks a coordinate.
    """
    pts = coords.select("postal_code", "lat", "lon")
    return warehouses.join(pts, "postal_code", "left").select(
        "warehouse_id", "priority", "postal_code", "lat", "lon"
    )


def nearest_warehouse(destinations: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each destination point, the nearest candidate warehouse.

    ``destinations``: ``postal_code, lat, lon`` (complete points, no code twice).
    ``candidates``: ``warehouse_id, priority, lat, lon`` (complete points only).
    Ties in distance go to the lowest ``priority``. Returns
    ``postal_code, warehouse_id, distance_km``; no distance cap applies.

    A registry of up to ``ARRAY_CANDIDATES`` warehouses travels as one array,
    and each destination is scored against it inside the JVM. A larger one is
    searched through a grid.
    """
    candidates = checkpointed(candidates)
    n = candidates.count()
    if n > ARRAY_CANDIDATES:
        return _nearest_by_grid(destinations, candidates, n)
    cands = with_point_terms(candidates).agg(F.collect_list(F.struct("priority", "warehouse_id", "beta", "lam", "cos_beta")).alias("_cands"))
    # Scoring is the costly step: spread the destinations over every core,
    # even when an upstream aggregation left them in a single partition.
    parallelism = destinations.sparkSession.sparkContext.defaultParallelism
    dests = with_point_terms(destinations).repartition(parallelism).withColumn("_one", F.lit(1))

    def pair(c):
        t = pair_terms(F.col("beta"), F.col("lam"), F.col("cos_beta"), c["beta"], c["lam"], c["cos_beta"])
        return F.struct(*[v.alias(k) for k, v in t.items()], c["priority"].alias("priority"), c["warehouse_id"].alias("warehouse_id"))

    def score(t):
        km = km_from_terms(t["hav"], t["sp2"], t["cp2"], t["sq2"], t["cq2"])
        return F.struct(km.alias("km"), t["priority"].alias("priority"), t["warehouse_id"].alias("warehouse_id"))

    # One row of at most ARRAY_CANDIDATES warehouses.
    scored = dests.join(F.broadcast(cands.withColumn("_one", F.lit(1))), "_one").select(
        "postal_code", F.array_min(F.transform(F.transform("_cands", pair), score)).alias("best"))
    return _best(scored)


def _best(scored: DataFrame) -> DataFrame:
    return scored.select("postal_code", F.col("best.warehouse_id").alias("warehouse_id"), F.col("best.km").alias("distance_km"))


def on_sphere(df: DataFrame) -> DataFrame:
    """Add the terms of each point and ``at``, its place on a sphere of radius 1, where poles and date line are like any other place."""
    lat, lon = F.radians("lat"), F.radians("lon")
    at = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return with_point_terms(df).withColumn("at", at)


def grid_neighbours(destinations: DataFrame, candidates: DataFrame, side: float) -> DataFrame:
    """Pairs of a destination and a warehouse in its cell or one of the 26 around it, cells being cubes of that side."""
    def cell(shift: list[int]) -> Column:
        return F.struct(*((F.floor(F.col("at")[i] / side) + shift[i]).alias(f"c{i}") for i in range(3)))

    around = F.array(*(cell(list(shift)) for shift in product((-1, 0, 1), repeat=3)))
    near = candidates.select(F.explode(around).alias("cell"), "warehouse_id", "priority", *(F.col(c).alias(f"wh_{c}") for c in TERMS))
    return destinations.withColumn("cell", cell([0, 0, 0])).join(near, "cell")


def _nearest_by_grid(destinations: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Search the cells around each destination, then larger ones, until no warehouse outside them can be nearer.

    A destination's cell and those around it hold every warehouse within one
    side of the cell. So the nearest one found is the nearest of all if it is
    nearer than that; the other destinations go on with cells three times as wide.
    """
    candidates = checkpointed(on_sphere(candidates))
    left = checkpointed(on_sphere(destinations))
    # About one warehouse per cell, if they were spread evenly over the globe.
    side = math.sqrt(4 * math.pi / n)
    done = None
    while True:
        pairs = grid_neighbours(left, candidates, side)
        t = pair_terms(*(F.col(c) for c in TERMS), *(F.col(f"wh_{c}") for c in TERMS))
        pairs = pairs.withColumns(t)
        km = km_from_terms(*(F.col(k) for k in t))
        found = pairs.groupBy("postal_code").agg(F.min(F.struct(km.alias("km"), "priority", "warehouse_id")).alias("best"))
        # A cell as wide as the globe has all warehouses around it.
        sure_km = math.inf if side >= 2 else 2 * math.asin(side / 2) * LEAST_RADIUS_KM
        found = checkpointed(found.where(F.col("best.km") < sure_km))
        done = found if done is None else done.unionByName(found)
        if side >= 2:
            return _best(done)
        left = checkpointed(left.join(found, "postal_code", "left_anti"))
        if left.isEmpty():
            return _best(done)
        side *= 3


def destination_lookup(coords: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every postal code with its point and, where complete, its nearest warehouse.

    ``postal_code, dest_lat, dest_lon, nearest_warehouse, nearest_km``: one row per code of
    the cleaned coordinates, so the shipment table needs one join for both.
    """
    complete = coords.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cands = warehouse_points(warehouses, coords).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = nearest_warehouse(complete.select("postal_code", "lat", "lon"), cands.select("warehouse_id", "priority", "lat", "lon"))
    near = near.select("postal_code", F.col("warehouse_id").alias("nearest_warehouse"), F.col("distance_km").alias("nearest_km"))
    return coords.join(near, "postal_code", "left").select(
        "postal_code", F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"), "nearest_warehouse", "nearest_km"
    )


def _with_distance(sales: DataFrame, coords: DataFrame, warehouses: DataFrame,
                   with_nearest: bool) -> DataFrame:
    wh = with_point_terms(warehouse_points(warehouses, coords), prefix="wh_").select(
        F.col("warehouse_id").alias("_wh_key"), "wh_beta", "wh_lam", "wh_cos_beta"
    )
    if with_nearest:
        dest = destination_lookup(coords, warehouses)
    else:
        dest = coords.select("postal_code", F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon"))
    dest = with_point_terms(dest, "dest_lat", "dest_lon", prefix="dest_").drop("dest_lat", "dest_lon")
    # A derived dimension, used for a size check and a join: compute it once.
    dest = checkpointed(dest)
    out = (
        sales.withColumn("_wh_key", strip_space("warehouse_id"))
        .join(bounded_broadcast(wh), "_wh_key", "left")
        .join(bounded_broadcast(dest), "postal_code", "left")
    )
    t = pair_terms(F.col("dest_beta"), F.col("dest_lam"), F.col("dest_cos_beta"),
                   F.col("wh_beta"), F.col("wh_lam"), F.col("wh_cos_beta"))
    out = out.withColumns({f"_{k}": v for k, v in t.items()})
    out = out.withColumn("distance_km", km_from_terms(*[F.col(f"_{k}") for k in ("hav", "sp2", "cp2", "sq2", "cq2")]))
    return out.drop(*[f"_{k}" for k in t], "dest_beta", "dest_lam", "dest_cos_beta", "wh_beta", "wh_lam", "wh_cos_beta")


def shipment_distance(sales: DataFrame, coords: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add ``distance_km`` from the stripped warehouse's point to the destination's.

    Null when the postal code or warehouse is null or unknown, or either
    point lacks a coordinate. ``coords`` is the cleaned coordinate lookup.
    """
    out = _with_distance(sales, coords, warehouses, with_nearest=False)
    return out.drop("_wh_key")


def reassign_warehouse(sales: DataFrame, coords: DataFrame, warehouses: DataFrame,
                       max_km: float = 300.0) -> DataFrame:
    """Strip ``warehouse_id`` and credit far shipments to the nearest warehouse.

    A shipment whose distance is over ``max_km`` takes the warehouse nearest
    its destination; a null or unregistered warehouse, an unknown
    destination, or a distance within the limit keeps the stripped id. Row
    count and every other column are unchanged.
    """
    out = _with_distance(sales, coords, warehouses, with_nearest=True)
    reassigned = F.when(F.col("distance_km") > F.lit(max_km), F.col("nearest_warehouse")).otherwise(F.col("_wh_key"))
    cols = [reassigned.alias("warehouse_id") if c == "warehouse_id" else F.col(f"`{c}`") for c in sales.columns]
    return out.select(*cols)


def far_routes(sales: DataFrame, coords: DataFrame, warehouses: DataFrame, max_km: float = 300.0) -> DataFrame:
    """Lines shipped over ``max_km`` although another warehouse is nearer, per pair of warehouses."""
    out = _with_distance(sales, coords, warehouses, with_nearest=True)
    far = out.where((F.col("distance_km") > max_km) & (F.col("nearest_km") < F.col("distance_km")))
    return far.groupBy(F.col("_wh_key").alias("from_warehouse"), F.col("nearest_warehouse").alias("to_warehouse")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.avg("distance_km").alias("mean_km"),
        F.avg("nearest_km").alias("mean_nearest_km"),
    )
