"""Weekly demand, its features, the boosted-tree model and the weekly forecasters.

Majority series are forecast by one gradient-boosted tree model trained on
every Majority series' weekly history; Minority series use a four-week run
rate. Weeks start on Monday, and weeks without sales have no row.

The model can see items and clusters in two ways (``ForecastSettings.series_encoding``):
as one-hot indicators, whose number grows with the items, or as levels, the mean
log quantity that the item and the cluster sold in earlier weeks. Levels keep a
row seven values wide, however many items there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpilot.config import DEFAULT_SETTINGS, LEVELS, SERIES_KEYS, ForecastSettings
from stockpilot.functions.dates import week_start
from stockpilot.operators import boosting
from stockpilot.operators.lookups import bounded_broadcast
from stockpilot.operators.recency import with_age
from stockpilot.operators.segments import series_rows
from stockpilot.sources.store import checkpointed

K = list(SERIES_KEYS)
FEATURES = ["week_of_year", "month", "lag_1_week", "rolling_mean_4_weeks", "sales_trend_last_4_weeks"]


def weekly_demand(sales: DataFrame) -> DataFrame:
    """Quantity per series and Monday-start week (nulls as 0); undated lines drop out."""
    dated = series_rows(sales).where(F.col("ship_date").isNotNull())
    return dated.groupBy(*K, week_start("ship_date").alias("week_start")).agg(
        F.coalesce(F.sum(F.coalesce(F.col("quantity"), F.lit(0))), F.lit(0)).cast("bigint").alias("quantity")
    )


def calendar_features(weekly: DataFrame) -> DataFrame:
    """ISO week number and month of each row's ``week_start``."""
    return weekly.withColumn("week_of_year", F.weekofyear("week_start").cast("int")).withColumn(
        "month", F.month("week_start").cast("int")
    )


def _series_weeks() -> Window:
    return Window.partitionBy(*K).orderBy("week_start")


def weekly_lag(weekly: DataFrame) -> DataFrame:
    """Quantity of the previous observed week of the series, 0 for its first."""
    return weekly.withColumn("lag_1_week", F.lag("quantity", 1, 0).over(_series_weeks()).cast("bigint"))


def weekly_rolling_mean(weekly: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean of up to four previous observed weeks of the series, 0 when none."""
    n = settings.rolling_weeks
    frame = _series_weeks().rowsBetween(-n, -1)
    return weekly.withColumn(
        "rolling_mean_4_weeks", F.coalesce(F.avg(F.col("quantity").cast("double")).over(frame), F.lit(0.0))
    )


def weekly_rolling_trend(weekly: DataFrame) -> DataFrame:
    """Least-squares slope of the four previous observed weeks, 0 until there are four.

    Over positions 0..3 (oldest first) the slope is
    ``(3*y3 + y2 - y1 - 3*y0) / 10``, with ``y3`` the latest previous week.
    """
    w = _series_weeks()
    lags = [F.lag("quantity", i).over(w).cast("double") for i in (1, 2, 3, 4)]
    slope = (F.lit(3.0) * lags[0] + lags[1] - lags[2] - F.lit(3.0) * lags[3]) / F.lit(10.0)
    return weekly.withColumn("sales_trend_last_4_weeks", F.coalesce(slope, F.lit(0.0)))


def weekly_feature_table(weekly: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Quantity with calendar, lag, rolling mean and trend features (one window pass)."""
    out = weekly_rolling_trend(weekly_rolling_mean(weekly_lag(calendar_features(weekly)), settings))
    return out.select(*K, "week_start", "quantity", *FEATURES)


def last_week_quantity(weekly: DataFrame, majority: DataFrame) -> DataFrame:
    """Each Majority series' quantity in the latest week seen across all of them, else 0."""
    last = weekly.agg(F.max("week_start").alias("w")).first()["w"]
    in_last = weekly.where(F.col("week_start") == F.lit(last)).select(*K, "quantity")
    return majority.select(*K).join(in_last, K, "left").select(
        *K, F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity")
    )


def next_week_features(majority: DataFrame, anchor: dt.date | None,
                       last_week: DataFrame | None = None) -> DataFrame:
    """One scoring row per Majority series for the week containing ``anchor + 7``.

    By default lag, rolling mean and trend are 0 on these rows, so a score
    depends on the calendar, the item and the cluster. Given ``last_week``
    (``last_week_quantity``), lag and rolling mean both take that quantity.
    """
    target = F.trunc(F.date_add(F.lit(anchor).cast("date"), 7), "week")
    rows = majority.select(*K)
    if last_week is None:
        lag = F.lit(0).cast("bigint")
    else:
        rows = rows.join(last_week.select(*K, F.col("quantity").alias("_lw")), K, "left")
        lag = F.coalesce(F.col("_lw"), F.lit(0)).cast("bigint")
    return calendar_features(rows.withColumn("week_start", target)).select(
        *K, "week_start", "week_of_year", "month",
        lag.alias("lag_1_week"),
        lag.cast("double").alias("rolling_mean_4_weeks"),
        F.lit(0.0).alias("sales_trend_last_4_weeks"),
    )


def weekly_minority_demand(sales: DataFrame, anchor: dt.date | None,
                           settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Four-week run rate per series: quantity shipped in the last 28 days / 4, rounded up."""
    aged = with_age(series_rows(sales), anchor)
    recent = F.when(F.col("age") < F.lit(settings.run_rate_days), F.coalesce(F.col("quantity"), F.lit(0)))
    return aged.groupBy(*K).agg(F.coalesce(F.sum(recent), F.lit(0)).alias("_q")).select(
        *K, F.ceil(F.col("_q") / F.lit(float(settings.run_rate_weeks))).cast("bigint").alias("predicted_demand")
    )


# ---- model -----------------------------------------------------------------

class FeatureEncoder:
    """One-hot encoding of item and cluster, fitted on the training rows.

    Indices run in descending alphabetical order and the last index is
    dropped, so the alphabetically first item and cluster are the baseline
    levels, encoded as all zeros. A value unseen in training is mapped to the
    baseline too, which leaves its indicators at zero.
    """

    def __init__(self, indexers, encoders, n_labels):
        self.indexers = indexers
        self.encoders = encoders
        self.n_labels = n_labels

    @classmethod
    def fit(cls, features: DataFrame) -> "FeatureEncoder":
        indexers, encoders, n_labels = [], [], []
        indexed = features
        for key in K:
            model = StringIndexer(inputCol=key, outputCol=f"{key}_index", stringOrderType="alphabetDesc",
                                  handleInvalid="keep").fit(indexed)
            n = len(model.labelsArray[0])
            indexed = cls._clamp(model.transform(indexed), key, n)
            encoders.append(OneHotEncoder(inputCol=f"{key}_index", outputCol=f"{key}_onehot", dropLast=True).fit(indexed))
            indexers.append(model)
            n_labels.append(n)
        return cls(indexers, encoders, n_labels)

    @staticmethod
    def _clamp(df: DataFrame, key: str, n: int) -> DataFrame:
        col = f"{key}_index"
        return df.withColumn(col, F.least(F.col(col), F.lit(float(max(n - 1, 0)))))

    def transform(self, features: DataFrame) -> DataFrame:
        out = features
        for key, indexer, encoder, n in zip(K, self.indexers, self.encoders, self.n_labels):
            out = encoder.transform(self._clamp(indexer.transform(out), key, n))
        assembler = VectorAssembler(inputCols=FEATURES + [f"{k}_onehot" for k in K], outputCol="features")
        return assembler.transform(out.withColumn("lag_1_week", F.col("lag_1_week").cast("double")))


class LevelEncoder:
    """Item and cluster as the mean of ``log1p(quantity)`` over their weeks before the row's own.

    A row never sees its own week or a later one, so the levels of training
    rows tell the model no more than those of the rows it will score. Means of
    few rows are drawn towards the mean over everything: ``settings.level_prior``
    rows of it are added. An item or cluster not seen before takes that mean.
    """

    def __init__(self, histories: dict[str, DataFrame], prior: float):
        self.histories = histories
        self.prior = prior

    @classmethod
    def fit(cls, features: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> "LevelEncoder":
        """Totals per week of each item, each cluster and everything: one row each, a few values per week."""
        log_quantity = F.log1p(F.col("quantity").cast("double"))
        weeks = features.groupBy(*K, "week_start").agg(F.sum(log_quantity).alias("total"), F.count(F.lit(1)).alias("n"))
        histories = {}
        for name, key in (("item_id", F.col("item_id")), ("cluster", F.col("cluster")), ("all", F.lit(0))):
            by_week = weeks.groupBy(key.alias("_key"), "week_start").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            histories[name] = checkpointed(by_week.groupBy("_key").agg(F.collect_list(F.struct("week_start", "total", "n")).alias("_weeks")))
        return cls(histories, settings.level_prior)

    def _totals(self, weeks: str) -> tuple[Column, Column]:
        """Sum and number of rows before the row's week."""
        before = F.filter(weeks, lambda w: w["week_start"] < F.col("week_start"))
        total, n = (F.aggregate(before.getField(part), F.lit(0.0), lambda a, x: a + x) for part in ("total", "n"))
        return total, n

    def transform(self, features: DataFrame) -> DataFrame:
        out = features.withColumn("all", F.lit(0))
        for name, history in self.histories.items():
            out = out.join(bounded_broadcast(history.select(F.col("_key").alias(name), F.col("_weeks").alias(f"_{name}_weeks"))), name, "left")
        total, n = self._totals("_all_weeks")
        out = out.withColumn("_mean", F.coalesce(total / F.nullif(n, F.lit(0.0)), F.lit(0.0)))
        for name in K:
            total, n = (F.coalesce(part, F.lit(0.0)) for part in self._totals(f"_{name}_weeks"))
            out = out.withColumn(f"{name}_level", (total + self.prior * F.col("_mean")) / (n + self.prior))
        out = out.withColumn("lag_1_week", F.col("lag_1_week").cast("double"))
        assembler = VectorAssembler(inputCols=FEATURES + [f"{k}_level" for k in K], outputCol="features")
        return assembler.transform(out).drop("all", "_mean", *(f"_{name}_weeks" for name in self.histories))


def fit_encoder(features: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> FeatureEncoder | LevelEncoder:
    """The encoder that the settings name, fitted on the training rows."""
    if settings.series_encoding == LEVELS:
        return LevelEncoder.fit(features, settings)
    return FeatureEncoder.fit(features)


def train_weekly_model(encoded: DataFrame, encoder: FeatureEncoder | LevelEncoder, settings: ForecastSettings = DEFAULT_SETTINGS):
    """Fit the boosted-tree regressor on ``label = log1p(quantity)``.

    MLlib's trees hold every indicator of every row, so their work would grow
    with rows times items: they serve only the levels, whose rows are short.
    """
    labelled = encoded.withColumn("label", F.log1p(F.col("quantity").cast("double")))
    if isinstance(encoder, FeatureEncoder):
        item, cluster = (boosting.Category(f"{key}_index", n) for key, n in zip(K, encoder.n_labels))
        sampling = settings.gbt_feature_sampling
        return boosting.fit(
            labelled, FEATURES, cluster, item, "label", [*K, "week_start"], rounds=settings.gbt_rounds, depth=settings.gbt_depth,
            step=settings.gbt_step, row_share=settings.gbt_row_sampling,
            feature_share=1.0 if sampling in ("all", "auto") else float(sampling), seed=settings.gbt_seed)
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        maxIter=settings.gbt_rounds, maxDepth=settings.gbt_depth, stepSize=settings.gbt_step,
        subsamplingRate=settings.gbt_row_sampling, featureSubsetStrategy=settings.gbt_feature_sampling,
        seed=settings.gbt_seed, lossType="squared",
    )
    return gbt.fit(labelled)


def weekly_majority_demand(scored: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``max(0, round_half_even(expm1(uplift * prediction)))`` per scored series, with the prediction as ``score``."""
    demand = F.bround(F.expm1(F.lit(settings.weekly_uplift) * F.col("prediction")), 0)
    return scored.select(
        *K, F.greatest(F.lit(0), demand.cast("bigint")).cast("bigint").alias("predicted_demand"), F.col("prediction").alias("score"))


def features_as_struct(encoded: DataFrame) -> DataFrame:
    """The encoded feature vector as plain columns, for export and inspection; zeros are left out where that is shorter."""
    return encoded.withColumn("features", F.unwrap_udt("features"))
