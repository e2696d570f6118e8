"""Trailing 30-day buckets and the monthly forecasters built on them.

Bucket ``w`` (0 = newest) holds the quantity shipped ``30w`` to ``30w + 29``
days before the anchor date (half-open), or ``30w`` to ``30w + 30`` days
(closed, where boundary days count in two buckets). All twelve buckets of
every series come out of one grouped aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, SERIES_KEYS, ForecastSettings
from stockpilot.operators.recency import with_age
from stockpilot.operators.segments import series_rows
from stockpilot.sources.schemas import REVENUE

K = list(SERIES_KEYS)


def bucket_sums(closed: bool = False, settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    """Aggregate expression: the bucket array over rows carrying ``age`` and ``_q``."""
    days = settings.bucket_days
    sums = []
    for w in range(settings.bucket_count):
        lo, hi = days * w, days * w + days
        inside = (F.col("age") >= lo) & ((F.col("age") <= hi) if closed else (F.col("age") < hi))
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("_q"))), F.lit(0)).cast("bigint"))
    return F.array(*sums)


def aged_quantities(sales: DataFrame, anchor: dt.date | None) -> DataFrame:
    """Series lines with ``age`` and ``_q`` (quantity, nulls as 0)."""
    return with_age(series_rows(sales), anchor).withColumn("_q", F.coalesce(F.col("quantity"), F.lit(0)))


def trailing_buckets(sales: DataFrame, anchor: dt.date | None, closed: bool = False,
                     settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``buckets``: array of ``bucket_count`` quantity sums per series, newest first."""
    return aged_quantities(sales, anchor).groupBy(*K).agg(bucket_sums(closed, settings).alias("buckets"))


def _s(i: int, col: str = "buckets") -> Column:
    return F.col(col)[i]


def prior_mean(settings: ForecastSettings = DEFAULT_SETTINGS, col: str = "buckets") -> Column:
    """Mean of buckets 1..6 (zeros count), or bucket 0 when all six are 0."""
    n = settings.prior_buckets
    prior = [_s(i, col) for i in range(1, n + 1)]
    total = prior[0]
    for c in prior[1:]:
        total = total + c
    any_sold = F.greatest(*[c != 0 for c in prior]) if n > 1 else prior[0] != 0
    return F.when(any_sold, total.cast("double") / F.lit(float(n))).otherwise(_s(0, col).cast("double"))


def bucket_trend(col: str = "buckets") -> Column:
    """Least-squares slope of buckets 5, 4, ..., 0 against positions 0..5."""
    s = [_s(i, col) for i in range(6)]
    num = 5 * s[0] + 3 * s[1] + s[2] - s[3] - 3 * s[4] - 5 * s[5]
    return num.cast("double") / F.lit(35.0)


def seasonal_level(settings: ForecastSettings = DEFAULT_SETTINGS, col: str = "buckets") -> Column:
    """The oldest bucket (ages 330-359 by default)."""
    return _s(settings.bucket_count - 1, col)


def bucket_ema(settings: ForecastSettings = DEFAULT_SETTINGS, col: str = "buckets") -> Column:
    """Exponential moving average from the oldest bucket to the newest.

    Starts at the oldest bucket and folds ``e = alpha * v + (1 - alpha) * e``
    over the others, newest last.
    """
    alpha = settings.ema_alpha
    keep = round(1 - alpha, 12)
    oldest_first = F.reverse(F.col(col))
    return F.aggregate(
        F.slice(oldest_first, 2, settings.bucket_count - 1),
        oldest_first[0].cast("double"),
        lambda e, v: F.lit(alpha) * v.cast("double") + F.lit(keep) * e,
    )


def monthly_majority_demand(settings: ForecastSettings = DEFAULT_SETTINGS, col: str = "buckets") -> Column:
    """``ceil(0.4*S0 + 0.8*prior + 0.8*trend + 0.8*seasonal + 0.5*ema)``, left to right in double."""
    blend = (
        F.lit(settings.weight_latest) * _s(0, col).cast("double")
        + F.lit(settings.weight_prior) * prior_mean(settings, col)
        + F.lit(settings.weight_trend) * bucket_trend(col)
        + F.lit(settings.weight_seasonal) * seasonal_level(settings, col).cast("double")
        + F.lit(settings.weight_ema) * bucket_ema(settings, col)
    )
    return F.ceil(blend).cast("bigint")


def monthly_minority_demand(settings: ForecastSettings = DEFAULT_SETTINGS, col: str = "buckets") -> Column:
    """Weighted mean of the closed buckets, newest weighted 3 and oldest 1, at least 4.

    With twelve buckets the weights are ``(33 - 2w) / 11``, summing to 24, so
    the mean is ``sum((33 - 2w) * C[w]) / 264``: formed exactly as an integer,
    divided in decimal and rounded half to even.
    """
    n = settings.bucket_count
    # Evenly spaced weights from 1 (oldest) to 3 (newest), scaled to integers:
    # weight(w) = (n - 1 + 2 * (n - 1 - w)) / (n - 1).
    scaled = [(n - 1) + 2 * (n - 1 - w) for w in range(n)]
    num = F.lit(0).cast("bigint")
    for w, k in enumerate(scaled):
        num = num + F.lit(k) * _s(w, col)
    den = sum(scaled)
    mean = F.bround(num.cast("decimal(38,0)") / F.lit(den).cast("decimal(38,0)"), 0)
    return F.greatest(F.lit(settings.minority_floor).cast("bigint"), mean.cast("bigint"))


def series_profile(sales: DataFrame, anchor: dt.date | None,
                   settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Everything the forecasters need per series, from one grouped pass.

    ``revenue``, ``last_order_date``, ``days_since_last_order``, half-open
    ``buckets``, ``closed_buckets`` and ``recent_quantity`` (the run-rate
    window's quantity). One shuffle of the sales lines at the series grain,
    with map-side partial aggregation, serves every forecaster.
    """
    recent = F.when(F.col("age") < F.lit(settings.run_rate_days), F.col("_q"))
    prof = aged_quantities(sales, anchor).groupBy(*K).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.max("ship_date").alias("last_order_date"),
        bucket_sums(False, settings).alias("buckets"),
        bucket_sums(True, settings).alias("closed_buckets"),
        F.coalesce(F.sum(recent), F.lit(0)).cast("bigint").alias("recent_quantity"),
    )
    return prof.withColumn(
        "days_since_last_order", F.datediff(F.lit(anchor).cast("date"), F.col("last_order_date")).cast("bigint")
    )
