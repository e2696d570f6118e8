"""The replenishment plan jobs and the forecast entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, MONTH, WEEK, ForecastSettings, validate_horizon
from stockpilot.plans import forecast
from stockpilot.plans.inputs import InputTables
from stockpilot.sources.store import TableStore


def run_forecast(spark: SparkSession, tables_dir: str, unit: str, periods: int,
                 store_dir: str | None = None, settings: ForecastSettings = DEFAULT_SETTINGS,
                 scoring: str = forecast.CALENDAR_SCORING, reports_dir: str | None = None, with_scores: bool = False):
    """Validate the horizon, then build the plan; returns ``(plan, latest_date)``.

    With ``reports_dir`` the shipment and ledger reports are the CSV exports
    there. ``with_scores`` adds the model's ``score`` to a weekly plan.
    """
    validate_horizon(unit, periods, settings)
    t = InputTables(spark, tables_dir, reports_dir=reports_dir)
    store = TableStore.for_run(spark, store_dir)
    plan, latest = forecast.build_plan(
        store, t.history(), t.upload(), t.ledger(), t.cluster_lookup(), t.coordinates(), t.warehouses(),
        unit, periods, settings, scoring,
    )
    return plan if with_scores else plan.select(*forecast.PLAN_COLUMNS), latest


def monthly_plan(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                 settings: ForecastSettings = DEFAULT_SETTINGS, reports_dir: str | None = None) -> DataFrame:
    """Monthly replenishment plan for ``periods`` months (see ``run_forecast`` for ``reports_dir``)."""
    return run_forecast(spark, tables_dir, MONTH, periods, store_dir, settings, reports_dir=reports_dir)[0]


def weekly_plan(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                settings: ForecastSettings = DEFAULT_SETTINGS, scoring: str = forecast.CALENDAR_SCORING) -> DataFrame:
    """Weekly replenishment plan for ``periods`` weeks (see ``build_plan`` for ``scoring``)."""
    return run_forecast(spark, tables_dir, WEEK, periods, store_dir, settings, scoring)[0]


def weekly_plan_scores(spark: SparkSession, tables_dir: str, periods: int = 1, store_dir: str | None = None,
                       settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The weekly plan with the model's prediction in log space, from which each Majority demand follows.

    ``score`` is the prediction before the uplift and any rounding; it is null
    for Minority series, which have no model.
    """
    return run_forecast(spark, tables_dir, WEEK, periods, store_dir, settings, with_scores=True)[0]


def forecast_entry(spark: SparkSession, tables_dir: str, unit: str = MONTH, periods: int = 1,
                   store_dir: str | None = None, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The chosen plan with the latest shipment date on every row."""
    plan, anchor = run_forecast(spark, tables_dir, unit, periods, store_dir, settings)
    return plan.withColumn("latest_date", F.lit(anchor).cast("date"))
