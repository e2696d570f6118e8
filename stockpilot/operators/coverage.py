"""Which few warehouses reach an item's buyers within a given distance."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.functions.geo import km_from_terms, pair_terms
from stockpilot.operators.geography import LEAST_RADIUS_KM, TERMS, grid_neighbours, on_sphere
from stockpilot.operators.lookups import bounded_broadcast
from stockpilot.operators.ranking import global_running
from stockpilot.sources.store import checkpointed

SITE_COLUMNS = "item_id string, site_no long, site int, new_units long, reached_share double"


def numbered_sites(candidates: DataFrame) -> DataFrame:
    """(priority, warehouse_id, site): warehouses numbered in the order in which ties are settled."""
    order = [F.col("priority").asc_nulls_last(), F.col("warehouse_id").asc()]
    numbered = global_running(candidates.select("priority", "warehouse_id").distinct(), order)
    return checkpointed(numbered.select("priority", "warehouse_id", F.col("position").cast("int").alias("site")))


def warehouses_in_reach(destinations: DataFrame, candidates: DataFrame, sites: DataFrame, max_km: float) -> DataFrame:
    """(postal_code, reach): the warehouses at most ``max_km`` from each destination that has any.

    Both inputs have complete points. ``reach`` is a sorted array of the numbers in ``sites``.
    """
    # Two places this far apart lie at most one side of a cell apart, so neighbouring cells hold all pairs.
    side = 2 * math.sin(min(max_km / LEAST_RADIUS_KM, math.pi) / 2)
    pairs = grid_neighbours(on_sphere(destinations), on_sphere(candidates), side)
    t = pair_terms(*(F.col(c) for c in TERMS), *(F.col(f"wh_{c}") for c in TERMS))
    near = pairs.withColumns(t).where(km_from_terms(*(F.col(k) for k in t)) <= max_km).alias("near")
    same = F.col("near.warehouse_id").eqNullSafe(F.col("sites.warehouse_id")) & F.col("near.priority").eqNullSafe(F.col("sites.priority"))
    numbered = near.join(bounded_broadcast(sites).alias("sites"), same)
    return numbered.groupBy("postal_code").agg(F.sort_array(F.collect_set("site")).alias("reach"))


def _choose(demand: pa.Table) -> pa.Table:
    """The sites of one item, each reaching the most units that earlier ones leave."""
    units = demand["units"].to_pylist()
    reaches = [reach or () for reach in demand["reach"].to_pylist()]
    gains: dict[int, int] = {}
    areas: dict[int, list[int]] = {}
    for area, reach in enumerate(reaches):
        for site in reach:
            gains[site] = gains.get(site, 0) + units[area]
            areas.setdefault(site, []).append(area)
    total, reached, chosen, open_ = sum(units), 0, [], set(range(len(units)))
    while gains:
        site = min(gains, key=lambda s: (-gains[s], s))
        if not (gain := gains[site]):
            break
        reached += gain
        chosen.append((site, gain, reached / total))
        for area in open_.intersection(areas[site]):
            open_.remove(area)
            for other in reaches[area]:
                gains[other] -= units[area]
    sites, new, shares = zip(*chosen, strict=True) if chosen else ((), (), ())
    return pa.table({
        "item_id": pa.array([demand["item_id"][0].as_py()] * len(chosen), pa.string()),
        "site_no": pa.array(range(1, len(chosen) + 1), pa.int64()), "site": pa.array(sites, pa.int32()),
        "new_units": pa.array(new, pa.int64()), "reached_share": pa.array(shares, pa.float64())})


def stocking_sites(lines: DataFrame, destinations: DataFrame, candidates: DataFrame, max_km: float) -> DataFrame:
    """Warehouses to stock each item in, best first, until no other one reaches further buyers.

    ``lines`` has ``item_id, quantity, postal_code``; lines without an item,
    units or a located destination are left out. Each site is the one that
    reaches the most units beyond earlier sites; ties go to the lowest
    priority, then the smaller id. Destinations that the same warehouses reach
    count as one area. So the choice for an item sees a row per area, however
    many lines and buyers the item has. Areas and warehouses go by number,
    which keeps the rows of all items short.
    """
    sites = numbered_sites(candidates)
    reach = warehouses_in_reach(destinations, candidates, sites, max_km)
    # An area goes by the lowest of its postal codes.
    area = F.min("postal_code").over(Window.partitionBy("reach"))
    areas = checkpointed(destinations.select("postal_code").join(reach, "postal_code", "left").withColumn("area", area))
    sold = lines.where("item_id is not null and quantity > 0").groupBy("item_id", "postal_code").agg(F.sum("quantity").alias("units"))
    demand = sold.join(bounded_broadcast(areas.select("postal_code", "area")), "postal_code").groupBy("item_id", "area").agg(F.sum("units").alias("units"))
    reached = demand.join(bounded_broadcast(areas.where("postal_code = area").select("area", "reach")), "area").select("item_id", "units", "reach")
    chosen = reached.groupBy("item_id").applyInArrow(_choose, SITE_COLUMNS)
    return chosen.join(bounded_broadcast(sites), "site").select("item_id", "site_no", "warehouse_id", "new_units", "reached_share")
