"""Thresholds and weights of the forecast, in one place."""

from __future__ import annotations

from dataclasses import dataclass

# How the weekly model sees items and clusters.
ONE_HOT = "one_hot"
LEVELS = "levels"


@dataclass(frozen=True)
class ForecastSettings:
    """Every tunable constant of the forecast and replenishment rules.

    The defaults are the business rules the plans are defined by; change them
    only deliberately, since they decide which series are forecast and how.
    """

    # Pareto split: a series is Majority while the running revenue, itself
    # included, stays within this share of the total.
    majority_share_num: int = 4
    majority_share_den: int = 5

    # Geography: a shipment sent from farther than this is credited to the
    # warehouse nearest its destination.
    max_ship_km: float = 300.0

    # Activity: series idle this many days or more are not forecast.
    weekly_max_idle_days: int = 75
    monthly_max_idle_days: int = 50
    old_order_days: int = 90

    # Weekly Minority run rate: quantity shipped in the last `run_rate_days`
    # days, divided by `run_rate_weeks`, rounded up.
    run_rate_days: int = 28
    run_rate_weeks: int = 4

    # Monthly buckets: `bucket_count` trailing windows of `bucket_days` days.
    bucket_days: int = 30
    bucket_count: int = 12
    prior_buckets: int = 6
    ema_alpha: float = 0.99

    # Monthly Majority blend weights, applied left to right:
    # latest bucket, prior mean, trend, seasonal level, smoothed level.
    weight_latest: float = 0.4
    weight_prior: float = 0.8
    weight_trend: float = 0.8
    weight_seasonal: float = 0.8
    weight_ema: float = 0.5

    # Monthly Minority floor.
    minority_floor: int = 4

    # Weekly Majority model (boosted trees on log1p of weekly quantity).
    gbt_rounds: int = 200
    gbt_depth: int = 5
    gbt_step: float = 0.08
    gbt_row_sampling: float = 0.8
    gbt_feature_sampling: str = "0.8"
    gbt_seed: int = 42
    weekly_uplift: float = 1.6
    rolling_weeks: int = 4
    # ONE_HOT, or LEVELS for a row width that does not grow with the items;
    # levels of few rows are drawn towards the overall one by `level_prior` rows.
    series_encoding: str = ONE_HOT
    level_prior: float = 5.0

    # Top warehouses listed per series.
    top_warehouses: int = 3

    # Offered forecast horizons.
    max_weeks: int = 3
    max_months: int = 4


DEFAULT_SETTINGS = ForecastSettings()

WEEK = "Week"
MONTH = "Month"
MAJORITY = "Majority"
MINORITY = "Minority"
UNKNOWN_CLUSTER = "Unknown"
SERIES_KEYS = ("item_id", "cluster")


def validate_horizon(unit: str, periods: int, settings: ForecastSettings = DEFAULT_SETTINGS) -> None:
    """Reject a forecast unit or period count the plans do not offer."""
    if unit not in (WEEK, MONTH):
        raise ValueError(f"unit must be {WEEK!r} or {MONTH!r}, got {unit!r}")
    limit = settings.max_weeks if unit == WEEK else settings.max_months
    if isinstance(periods, bool) or not isinstance(periods, int) or not 1 <= periods <= limit:
        raise ValueError(f"periods for {unit} must be an integer from 1 to {limit}, got {periods!r}")
