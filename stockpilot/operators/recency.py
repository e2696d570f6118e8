"""The anchor date of a forecast, series recency and the activity filter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, MONTH, SERIES_KEYS, WEEK, ForecastSettings, validate_horizon
from stockpilot.operators.segments import series_rows

K = list(SERIES_KEYS)


def latest_date(df: DataFrame, column: str = "ship_date") -> dt.date | None:
    """The greatest non-null date of a column (one scalar to the driver)."""
    return df.agg(F.max(column).alias("d")).first()["d"]


def latest_date_table(df: DataFrame, column: str = "ship_date") -> DataFrame:
    """The same as a one-row table ``latest_date``."""
    return df.agg(F.max(column).alias("latest_date"))


def with_age(sales: DataFrame, anchor: dt.date | None) -> DataFrame:
    """Add ``age``: days from the shipment to the anchor date (null when undated)."""
    return sales.withColumn("age", F.datediff(F.lit(anchor).cast("date"), F.col("ship_date")))


def series_recency(sales: DataFrame, anchor: dt.date | None) -> DataFrame:
    """Last shipment date per series and how many days before ``anchor`` it lies."""
    last = series_rows(sales).groupBy(*K).agg(F.max("ship_date").alias("last_order_date"))
    return last.withColumn(
        "days_since_last_order",
        F.datediff(F.lit(anchor).cast("date"), F.col("last_order_date")).cast("bigint"),
    )


def max_idle_days(unit: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> int:
    return settings.weekly_max_idle_days if unit == WEEK else settings.monthly_max_idle_days


def active(df: DataFrame, unit: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Keep series idle for fewer days than the unit allows; flag old orders.

    ``is_old_order`` (idle more than 90 days) is therefore false on every
    kept row; it stays in the output because reports show it.
    """
    limit = max_idle_days(unit, settings)
    return df.where(F.col("days_since_last_order") < F.lit(limit)).withColumn(
        "is_old_order", F.col("days_since_last_order") > F.lit(settings.old_order_days)
    )


def filter_active(recency: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Series passing the activity rule, one row per series and unit."""
    units = recency.withColumn("unit", F.explode(F.array(F.lit(WEEK), F.lit(MONTH))))
    limit = F.when(F.col("unit") == WEEK, F.lit(settings.weekly_max_idle_days)).otherwise(F.lit(settings.monthly_max_idle_days))
    return units.where(F.col("days_since_last_order") < limit).select(
        *K, "unit", "days_since_last_order",
        (F.col("days_since_last_order") > F.lit(settings.old_order_days)).alias("is_old_order"),
    )


def forecast_period(latest: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Start and end dates of every offered horizon, from a one-row ``latest_date`` table.

    The period starts the day after the latest shipment. A week horizon ends
    ``7 * periods - 1`` days later; a month horizon ends one day before the
    start moved forward by ``periods`` calendar months.
    """
    choices = [(WEEK, p) for p in range(1, settings.max_weeks + 1)] + [
        (MONTH, p) for p in range(1, settings.max_months + 1)
    ]
    for unit, periods in choices:
        validate_horizon(unit, periods, settings)
    rows = F.array(*[F.struct(F.lit(u).alias("unit"), F.lit(p).alias("periods")) for u, p in choices])
    start = F.date_add(F.col("latest_date"), 1)
    out = latest.select("latest_date", F.inline(rows))
    end = F.when(
        F.col("unit") == WEEK, F.date_add(start, F.col("periods") * 7 - 1)
    ).otherwise(F.date_sub(F.add_months(start, F.col("periods")), 1))
    return out.select(
        "unit", F.col("periods").cast("int").alias("periods"),
        start.alias("start_date"), end.alias("end_date"),
    )
