"""The replenishment plans: combined sales -> segments -> forecasts -> stock -> plan.

Stage by stage, as a run executes:

1. ``combine``: history and upload become the combined sales table, written
   to the store and read back, so every later stage scans it once instead
   of re-running the geography.
2. ``profile``: one grouped pass gives each series its revenue, recency and
   trailing buckets; the Pareto split labels it Majority or Minority, and
   the two segment tables are written.
3. forecasts: monthly ones are column expressions over the profile; weekly
   Majority demand comes from a boosted-tree model trained once per run.
4. stock and top warehouses are attached, the top-warehouses table is
   written, and the plan is returned.

Each table is written as soon as it is known, so an error in a later stage
leaves earlier tables in place.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import (
    DEFAULT_SETTINGS, MAJORITY, MINORITY, MONTH, SERIES_KEYS, WEEK, ForecastSettings, validate_horizon,
)
from stockpilot.operators import buckets, segments, stock, weekly
from stockpilot.operators import sales as sales_ops
from stockpilot.operators import warehouses as wh_ops
from stockpilot.operators.recency import active, latest_date
from stockpilot.sources.store import checkpointed, TableStore

K = list(SERIES_KEYS)

COMBINED_SALES = "combined_sales"
MAJORITY_SEGMENTS = "majority_segments"
MINORITY_SEGMENTS = "minority_segments"
TOP_WAREHOUSES = "top_warehouses"

PLAN_COLUMNS = [
    "item_id", "cluster", "category", "top_warehouses", "predicted_demand", "last_order_date",
    "days_since_last_order", "is_old_order", "stock_available", "stock_to_send",
]
FORECAST_COLUMNS = ["item_id", "cluster", "predicted_demand", "last_order_date", "days_since_last_order", "is_old_order"]

def write_combined_sales(store: TableStore, combined: DataFrame) -> DataFrame:
    """Store the combined sales ordered by ship date (undated last) and read them back.

    The sort key ends in a hash of the row so that a date holding a large
    share of all lines is still spread over several range partitions.
    """
    cols = combined.columns
    ordered = combined.orderBy(F.col("ship_date").asc_nulls_last(), F.xxhash64(*cols))
    return store.overwrite(COMBINED_SALES, ordered)


def write_segments(store: TableStore, segs: DataFrame) -> None:
    """Store the Majority and Minority segment tables, revenue descending."""
    for name, category in ((MAJORITY_SEGMENTS, MAJORITY), (MINORITY_SEGMENTS, MINORITY)):
        part = segs.where(F.col("category") == category).select(*K, "revenue", "category")
        store.overwrite(name, part.orderBy(F.col("revenue").desc(), "item_id", "cluster"))


@dataclass
class SeriesModelResult:
    """The weekly model and what it was trained and scored on."""

    model: object
    encoder: weekly.FeatureEncoder | weekly.LevelEncoder | None
    training: DataFrame


def segmented_profile(sales: DataFrame, anchor: dt.date | None,
                      settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The series profile with each series' Pareto category."""
    return segments.pareto_segments(buckets.series_profile(sales, anchor, settings), settings)


def monthly_forecasts(profile: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One-month demand of active series, both segments, with ``category``."""
    demand = F.when(
        F.col("category") == MAJORITY, buckets.monthly_majority_demand(settings, "buckets")
    ).otherwise(buckets.monthly_minority_demand(settings, "closed_buckets"))
    out = active(profile.withColumn("predicted_demand", demand), MONTH, settings)
    return out.where(F.col("predicted_demand") > 0).select(*FORECAST_COLUMNS, "category")


def weekly_minority_forecasts(profile: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Four-week run rate of active Minority series with positive demand; no model, so no ``score``."""
    demand = F.ceil(F.col("recent_quantity") / F.lit(float(settings.run_rate_weeks))).cast("bigint")
    out = profile.where(F.col("category") == MINORITY).withColumn("predicted_demand", demand)
    out = active(out, WEEK, settings).where(F.col("predicted_demand") > 0)
    return out.select(*FORECAST_COLUMNS, "category", F.lit(None).cast("double").alias("score"))


def weekly_training_table(sales: DataFrame, profile: DataFrame,
                          settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekly feature rows of every Majority series."""
    return weekly.weekly_feature_table(majority_weekly_demand(sales, profile), settings)


def majority_weekly_demand(sales: DataFrame, profile: DataFrame) -> DataFrame:
    """Weekly demand of the Majority series.

    Lines are first summed per series and week (combined map-side), and only
    those week rows are then restricted to Majority series, so the shuffle
    carries series-week totals rather than shipment lines.
    """
    keys = profile.where(F.col("category") == MAJORITY).select(*K)
    return weekly.weekly_demand(sales).join(keys, K, "left_semi")


# Training rows per partition of the boosted-tree input.
ROWS_PER_TRAINING_PARTITION = 1_000_000


def fit_weekly_model(training: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> SeriesModelResult:
    """Encode and fit once; the training rows are checkpointed for the many tree passes.

    Every boosting round makes several passes over the rows, so they are
    spread over at least the cluster's parallelism (more when large) and
    written once to the shared checkpoint folder. Without any rows (no
    Majority series) there is no model.
    """
    training = checkpointed(training)
    n_rows = training.count()
    if n_rows == 0:
        return SeriesModelResult(model=None, encoder=None, training=training)
    parallelism = training.sparkSession.sparkContext.defaultParallelism
    n_parts = max(parallelism, math.ceil(n_rows / ROWS_PER_TRAINING_PARTITION))
    training = checkpointed(training.repartition(n_parts))
    encoder = weekly.fit_encoder(training, settings)
    encoded = encoder.transform(training)
    model = weekly.train_weekly_model(encoded, encoder, settings)
    return SeriesModelResult(model=model, encoder=encoder, training=encoded)


CALENDAR_SCORING = "calendar"
LAST_WEEK_SCORING = "last_week"


def weekly_majority_forecasts(profile: DataFrame, fitted: SeriesModelResult, anchor: dt.date | None,
                              settings: ForecastSettings = DEFAULT_SETTINGS,
                              last_week: DataFrame | None = None) -> DataFrame:
    """Model demand of active Majority series (no demand condition), with the model's raw ``score``.

    ``last_week`` (each Majority series' quantity in the latest observed
    week) switches scoring rows from zero lag and mean to that quantity.
    """
    majority = profile.where(F.col("category") == MAJORITY)
    if fitted.model is None:
        none = majority.where(F.lit(False)).withColumn("predicted_demand", F.lit(0).cast("bigint"))
        return active(none, WEEK, settings).select(*FORECAST_COLUMNS, "category", F.lit(None).cast("double").alias("score"))
    scoring = fitted.encoder.transform(weekly.next_week_features(majority, anchor, last_week))
    scored = weekly.weekly_majority_demand(fitted.model.transform(scoring), settings)
    out = majority.select(*K, "last_order_date", "days_since_last_order", "category").join(scored, K, "inner")
    return active(out, WEEK, settings).select(*FORECAST_COLUMNS, "category", "score")


def finish_plan(forecasts: DataFrame, stock_table: DataFrame, top: DataFrame, periods: int) -> DataFrame:
    """Scale demand to the horizon, attach stock and top warehouses, compute what to send.

    Weekly forecasts keep the model's ``score`` behind the plan's columns.
    """
    out = stock.stock_to_send(stock.attach_stock(stock.scale_horizon(forecasts, periods), stock_table))
    columns = PLAN_COLUMNS + ["score"] if "score" in out.columns else PLAN_COLUMNS
    return wh_ops.attach_top_warehouses(out, top).select(*columns)


def build_plan(store: TableStore, history: DataFrame, upload: DataFrame, ledger: DataFrame,
               cluster_lookup: DataFrame, coords: DataFrame, warehouses: DataFrame,
               unit: str, periods: int, settings: ForecastSettings = DEFAULT_SETTINGS,
               scoring: str = CALENDAR_SCORING) -> tuple[DataFrame, dt.date | None]:
    """Run a whole forecast; returns the plan (a weekly one with the model's ``score``) and the latest shipment date.

    ``scoring`` picks the weekly model's scoring rows: ``"calendar"`` (lag,
    mean and trend 0) or ``"last_week"`` (lag and mean from the latest week).
    """
    validate_horizon(unit, periods, settings)
    if scoring not in (CALENDAR_SCORING, LAST_WEEK_SCORING):
        raise ValueError(f"scoring must be {CALENDAR_SCORING!r} or {LAST_WEEK_SCORING!r}, got {scoring!r}")
    combined = sales_ops.combine_sales(history, upload, cluster_lookup, coords, warehouses, settings)
    combined = write_combined_sales(store, combined)
    anchor = latest_date(combined)

    profile = segmented_profile(combined, anchor, settings)
    write_segments(store, profile)

    if unit == MONTH:
        forecasts = monthly_forecasts(profile, settings)
    else:
        demand = majority_weekly_demand(combined, profile)
        fitted = fit_weekly_model(weekly.weekly_feature_table(demand, settings), settings)
        last_week = None
        if scoring == LAST_WEEK_SCORING:
            last_week = weekly.last_week_quantity(demand, profile.where(F.col("category") == MAJORITY))
        forecasts = weekly_majority_forecasts(profile, fitted, anchor, settings, last_week).unionByName(
            weekly_minority_forecasts(profile, settings)
        )

    clustered = stock.assign_cluster_ledger(stock.normalize_ledger(ledger), cluster_lookup)
    stock_table = stock.latest_cluster_stock(clustered)
    top = store.overwrite(TOP_WAREHOUSES, wh_ops.top_warehouses(wh_ops.warehouse_revenue(combined), settings))
    return finish_plan(forecasts, stock_table, top, periods), anchor
