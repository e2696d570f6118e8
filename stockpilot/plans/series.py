"""Series-level jobs over the stored history (no reassignment, no dedup).

Here a series is ``(item_id, cluster)`` over the history lines, with the
cluster taken from each line's stripped warehouse and every stored line
counted. The anchor date is the latest shipment date in the history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, LEVELS, MAJORITY, MINORITY, SERIES_KEYS, ForecastSettings
from stockpilot.operators import buckets, lookups, recency, segments, weekly
from stockpilot.operators import warehouses as wh_ops
from stockpilot.plans import forecast
from stockpilot.plans.inputs import InputTables
from stockpilot.sources.store import TableStore, checkpointed

K = list(SERIES_KEYS)


class AnchorDate:
    """The latest history ship date, computed on first use only."""

    def __init__(self, history: DataFrame):
        self._history = history
        self._value = None
        self._known = False

    def get(self) -> dt.date | None:
        if not self._known:
            self._value = recency.latest_date(self._history.select("ship_date"))
            self._known = True
        return self._value


def history_sales(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, "AnchorDate"]:
    """History lines labelled with their warehouse's cluster, and the anchor date (lazily)."""
    t = InputTables(spark, tables_dir)
    history = t.history()
    sales = lookups.assign_cluster(history, t.cluster_lookup(), how="left")
    return sales, AnchorDate(history)


def _profile(spark: SparkSession, tables_dir: str, settings: ForecastSettings) -> tuple[DataFrame, DataFrame, dt.date | None]:
    sales, anchor = history_sales(spark, tables_dir)
    return sales, forecast.segmented_profile(sales, anchor.get(), settings), anchor.get()


def series_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per series."""
    sales, _ = history_sales(spark, tables_dir)
    return segments.series_revenue(sales)


def pareto_segments(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                    settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Majority/Minority split by cumulative revenue; writes both segment tables."""
    sales, _ = history_sales(spark, tables_dir)
    segs = segments.pareto_segments(segments.series_revenue(sales), settings)
    forecast.write_segments(TableStore.for_run(spark, store_dir), segs)
    return segs.select(*K, "revenue", "category")


def order_segments(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Position of each series in the stored segment order (revenue descending)."""
    sales, _ = history_sales(spark, tables_dir)
    return segments.order_segments(segments.pareto_segments(segments.series_revenue(sales), settings))


def segment_sales(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every series line tagged with its series' category."""
    sales, _ = history_sales(spark, tables_dir)
    segs = segments.pareto_segments(segments.series_revenue(sales), settings)
    return segments.segment_sales(sales, segs).select("row_no", *K, "category")


def series_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last shipment date per series and its days before the anchor."""
    sales, anchor = history_sales(spark, tables_dir)
    return recency.series_recency(sales, anchor.get())


def filter_active(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Series recent enough for each forecast unit."""
    return recency.filter_active(series_recency(spark, tables_dir), settings)


def warehouse_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per series and shipping warehouse."""
    sales, _ = history_sales(spark, tables_dir)
    return wh_ops.warehouse_revenue(sales)


def top_warehouses(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                   settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each series' best-selling warehouses; writes the top-warehouses table."""
    top = wh_ops.top_warehouses(warehouse_revenue(spark, tables_dir), settings)
    return TableStore.for_run(spark, store_dir).overwrite(forecast.TOP_WAREHOUSES, top)


def trailing_buckets(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Twelve half-open 30-day quantity buckets per series, newest first."""
    sales, anchor = history_sales(spark, tables_dir)
    return buckets.trailing_buckets(sales, anchor.get(), closed=False, settings=settings)


def trailing_buckets_closed(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Twelve closed 30-day quantity buckets per series, newest first."""
    sales, anchor = history_sales(spark, tables_dir)
    return buckets.trailing_buckets(sales, anchor.get(), closed=True, settings=settings)


def prior_mean(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return trailing_buckets(spark, tables_dir, settings).select(*K, buckets.prior_mean(settings).alias("prior_mean"))


def bucket_trend(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return trailing_buckets(spark, tables_dir, settings).select(*K, buckets.bucket_trend().alias("trend"))


def seasonal_level(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return trailing_buckets(spark, tables_dir, settings).select(
        *K, buckets.seasonal_level(settings).cast("bigint").alias("seasonal_level")
    )


def bucket_ema(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return trailing_buckets(spark, tables_dir, settings).select(*K, buckets.bucket_ema(settings).alias("ema"))


def monthly_forecasts(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One-month demand of active series of both segments, from the history."""
    _, profile, _ = _profile(spark, tables_dir, settings)
    return forecast.monthly_forecasts(profile, settings)


def forecast_monthly_majority(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Blended one-month demand of active Majority series."""
    out = monthly_forecasts(spark, tables_dir, settings)
    return out.where(F.col("category") == MAJORITY).select(*forecast.FORECAST_COLUMNS)


def forecast_monthly_minority(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Weighted-mean one-month demand of active Minority series."""
    out = monthly_forecasts(spark, tables_dir, settings)
    return out.where(F.col("category") == MINORITY).select(*forecast.FORECAST_COLUMNS)


def scale_horizon(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly demand for every offered number of months."""
    out = monthly_forecasts(spark, tables_dir, settings)
    periods = F.explode(F.sequence(F.lit(1), F.lit(settings.max_months)))
    return out.select(*K, periods.alias("periods"), "predicted_demand").select(
        *K, F.col("periods").cast("int").alias("periods"),
        (F.col("predicted_demand") * F.col("periods")).cast("bigint").alias("predicted_demand"),
    )


def attach_top_warehouses(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly forecasts with each series' top warehouses."""
    sales, profile, _ = _profile(spark, tables_dir, settings)
    out = forecast.monthly_forecasts(profile, settings)
    top = wh_ops.top_warehouses(wh_ops.warehouse_revenue(sales), settings)
    return wh_ops.attach_top_warehouses(out, top).select(*K, "category", "top_warehouses", "predicted_demand")


# ---- weekly ------------------------------------------------------------------

def _majority_weekly(spark: SparkSession, tables_dir: str, settings: ForecastSettings):
    sales, profile, anchor = _profile(spark, tables_dir, settings)
    return sales, profile, anchor, forecast.majority_weekly_demand(sales, profile)


def weekly_demand(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Quantity per Majority series and week."""
    return _majority_weekly(spark, tables_dir, settings)[3]


def calendar_features(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return weekly.calendar_features(weekly_demand(spark, tables_dir, settings)).select(*K, "week_start", "week_of_year", "month")


def weekly_lag(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return weekly.weekly_lag(weekly_demand(spark, tables_dir, settings)).select(*K, "week_start", "lag_1_week")


def weekly_rolling_mean(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return weekly.weekly_rolling_mean(weekly_demand(spark, tables_dir, settings), settings).select(
        *K, "week_start", "rolling_mean_4_weeks"
    )


def weekly_rolling_trend(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    return weekly.weekly_rolling_trend(weekly_demand(spark, tables_dir, settings)).select(
        *K, "week_start", "sales_trend_last_4_weeks"
    )


def weekly_feature_table(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The weekly training table of all Majority series."""
    return weekly.weekly_feature_table(weekly_demand(spark, tables_dir, settings), settings)


def encode_features(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The training table with item/cluster indices and the assembled feature vector.

    The vector is a struct of ``size``, ``indices`` and ``values``, without its
    zeros, since it has a place for every item.
    """
    features = weekly_feature_table(spark, tables_dir, settings)
    encoder = weekly.FeatureEncoder.fit(features)
    encoded = weekly.features_as_struct(encoder.transform(features))
    return encoded.select(
        *K, "week_start", "quantity", F.col("item_id_index").cast("int").alias("item_index"),
        F.col("cluster_index").cast("int").alias("cluster_index"), "features",
    )


def _fit(spark: SparkSession, tables_dir: str, settings: ForecastSettings):
    sales, profile, anchor, demand = _majority_weekly(spark, tables_dir, settings)
    fitted = forecast.fit_weekly_model(weekly.weekly_feature_table(demand, settings), settings)
    return profile, anchor, fitted


def train_weekly_model(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit the weekly model; one row describing what was fitted."""
    _, _, fitted = _fit(spark, tables_dir, settings)
    model = fitted.model
    size = (0, 0, 0) if model is None else (int(model.numFeatures), int(model.getNumTrees), int(model.totalNumNodes))
    return spark.createDataFrame(
        [(fitted.training.count(), *size, settings.gbt_depth, settings.gbt_step)],
        "training_rows bigint, num_features int, num_trees int, total_nodes int, max_depth int, step_size double",
    )


def weekly_model_training_error(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Training RMSE in log space next to that of predicting the mean."""
    _, _, fitted = _fit(spark, tables_dir, settings)
    if fitted.model is None:
        return spark.createDataFrame([(0, None, None)], "training_rows bigint, rmse double, baseline_rmse double")
    scored = fitted.model.transform(fitted.training.withColumn("label", F.log1p(F.col("quantity").cast("double"))))
    stats = scored.agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.stddev_pop("label").alias("baseline_rmse"),
    )
    return stats.select(F.col("training_rows").cast("bigint"), "rmse", "baseline_rmse")


def next_week_features(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Scoring rows of the Majority series for the week after the anchor."""
    _, profile, anchor = _profile(spark, tables_dir, settings)
    return weekly.next_week_features(profile.where(F.col("category") == MAJORITY), anchor)


def last_week_quantity(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Majority series' quantity in the latest week seen across them."""
    _, profile, _, demand = _majority_weekly(spark, tables_dir, settings)
    return weekly.last_week_quantity(demand, profile.where(F.col("category") == MAJORITY))


def forecast_weekly_majority(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Model demand of active Majority series for next week."""
    profile, anchor, fitted = _fit(spark, tables_dir, settings)
    return forecast.weekly_majority_forecasts(profile, fitted, anchor, settings).select(*forecast.FORECAST_COLUMNS)


def forecast_weekly_minority(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run-rate demand of active Minority series for next week."""
    _, profile, _ = _profile(spark, tables_dir, settings)
    return forecast.weekly_minority_forecasts(profile, settings).select(*forecast.FORECAST_COLUMNS)


# ---- accuracy ----------------------------------------------------------------

def monthly_forecast_backtest(spark: SparkSession, tables_dir: str, horizon_days: int = 30,
                              settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly forecasts made ``horizon_days`` before the latest shipment, against what shipped.

    Only lines dated on or before the cutoff are known to the forecast:
    segments, buckets and activity are computed from them with the cutoff as
    anchor. ``actual_quantity`` is what each forecast series then shipped
    after the cutoff up to the latest shipment date (0 when nothing).
    """
    sales, latest = history_sales(spark, tables_dir)
    anchor = latest.get()
    if anchor is None:
        cutoff = None
    else:
        cutoff = anchor - dt.timedelta(days=horizon_days)
    past = sales.where(F.col("ship_date") <= F.lit(cutoff).cast("date"))
    fc = forecast.monthly_forecasts(forecast.segmented_profile(past, cutoff, settings), settings)
    later = sales.where(
        (F.col("ship_date") > F.lit(cutoff).cast("date")) & (F.col("ship_date") <= F.lit(anchor).cast("date"))
    )
    actual = segments.series_rows(later).groupBy(*K).agg(
        F.coalesce(F.sum(F.coalesce(F.col("quantity"), F.lit(0))), F.lit(0)).cast("bigint").alias("actual_quantity")
    )
    out = fc.join(actual, K, "left").withColumn("actual_quantity", F.coalesce(F.col("actual_quantity"), F.lit(0)).cast("bigint"))
    return out.select(
        *K, "category", "predicted_demand", "actual_quantity",
        F.abs(F.col("predicted_demand") - F.col("actual_quantity")).cast("bigint").alias("abs_error"),
    )


def weekly_model_holdout_error(spark: SparkSession, tables_dir: str, holdout_weeks: int = 4,
                               settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Held-out error of the weekly model: train before the last weeks, score them.

    The weekly feature rows of the Majority series whose ``week_start`` falls
    in the last ``holdout_weeks`` observed weeks are held out; the encoder and
    the model are fitted on the earlier rows only. Features of held-out rows
    come from each series' actual earlier weeks, so this is a one-week-ahead
    test. ``rmse`` is in log space on the held-out rows; ``baseline_rmse`` is
    that of predicting the training rows' mean log quantity.
    """
    features = weekly_feature_table(spark, tables_dir, settings)
    last = features.agg(F.max("week_start").alias("w")).first()["w"]
    if last is None:
        first_holdout = None
    else:
        first_holdout = last - dt.timedelta(weeks=holdout_weeks - 1)
    cut = F.col("week_start") >= F.lit(first_holdout).cast("date")
    training = features.where(~cut)
    holdout = features.where(cut)
    fitted = forecast.fit_weekly_model(training, settings)
    if fitted.model is None:
        return spark.createDataFrame(
            [(0, holdout.count(), None, None)], "training_rows bigint, holdout_rows bigint, rmse double, baseline_rmse double")
    label = F.log1p(F.col("quantity").cast("double"))
    mean_label = fitted.training.agg(F.avg(label).alias("m")).first()["m"]
    scored = fitted.model.transform(fitted.encoder.transform(holdout)).withColumn("label", label)
    return scored.agg(
        F.lit(fitted.training.count()).cast("bigint").alias("training_rows"),
        F.count(F.lit(1)).cast("bigint").alias("holdout_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("label"), 2))).alias("baseline_rmse"),
    )


def forecast_accuracy_holdout(spark: SparkSession, tables_dir: str, weeks: int = 4,
                              settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How far weekly forecasts miss the sales of the last complete weeks, next to a plain run rate.

    Everything up to the first of those weeks is forecast as the weekly plan
    would have been then: segments, activity, training and levels use earlier
    lines only, and each week is scored with its own calendar features. One
    row per week, over the series that have a forecast; without any, the
    counts and units are 0 and the errors null.
    """
    sales, latest = history_sales(spark, tables_dir)
    if latest.get() is None:
        starts = []
    else:
        last_sunday = latest.get() - dt.timedelta(days=latest.get().isoweekday() % 7)
        starts = [last_sunday - dt.timedelta(days=7 * n - 1) for n in range(weeks, 0, -1)]
    listed = spark.createDataFrame([(start,) for start in starts], "week_start date")
    first = F.lit(starts[0] if starts else None).cast("date")
    known = sales.where(F.col("ship_date") < first)
    anchor = recency.latest_date(known)
    profile = checkpointed(forecast.segmented_profile(known, anchor, settings))
    fitted = forecast.fit_weekly_model(forecast.weekly_training_table(known, profile, settings), settings)

    demand = weekly.weekly_demand(sales)
    recent = demand.where((F.col("week_start") < first) & (F.col("week_start") >= F.date_sub(first, settings.run_rate_days)))
    rate = recent.groupBy(*K).agg(F.ceil(F.sum("quantity") / F.lit(float(settings.run_rate_weeks))).cast("bigint").alias("rate"))
    scored = None
    for start in starts:
        # The scoring rows are those of the week after the given date's.
        made = forecast.weekly_majority_forecasts(profile, fitted, start - dt.timedelta(days=7), settings)
        made = made.select(*K, F.lit(start).alias("week_start"), "predicted_demand")
        scored = made if scored is None else scored.unionByName(made)
    if scored is None:
        scored = demand.withColumn("predicted_demand", F.col("quantity")).drop("quantity").limit(0)
    compared = (scored.join(demand, [*K, "week_start"], "left").join(rate, K, "left")
                .withColumns({name: F.coalesce(F.col(name), F.lit(0)) for name in ("quantity", "rate")}))
    by_week = compared.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("series_count"), F.sum("quantity").alias("actual_units"), F.sum("predicted_demand").alias("predicted_units"),
        F.avg(F.abs(F.col("predicted_demand") - F.col("quantity"))).alias("model_error"),
        F.avg(F.abs(F.col("rate") - F.col("quantity"))).alias("run_rate_error"),
    )
    return listed.join(by_week, "week_start", "left").select(
        "week_start", *(F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in ("series_count", "actual_units", "predicted_units")),
        "model_error", "run_rate_error")


def forecast_weekly_levels(spark: SparkSession, tables_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Model demand of active Majority series for next week, from rows whose width does not grow with the items."""
    return forecast_weekly_majority(spark, tables_dir, replace(settings, series_encoding=LEVELS))
