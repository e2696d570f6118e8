"""The weekly model's encodings, its accuracy on later weeks and its scores."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stockpilot.config import LEVELS, ONE_HOT, ForecastSettings
from stockpilot.operators import weekly
from stockpilot.plans import forecast, planning, series
from stockpilot.sources import schemas
from tests.conftest import tables

MONDAY = dt.date(2024, 1, 1)


def weekly_rows(items: int = 12, weeks: int = 30) -> list[tuple]:
    """Made-up series, each with a level of its own and a cycle of four weeks."""
    rng = random.Random(2)
    return [(f"I{i}", f"C{i % 3}", MONDAY + dt.timedelta(weeks=w), 3 * i + (6 if w % 4 == 0 else 0) + rng.randrange(3))
            for i in range(items) for w in range(weeks) if (i + w) % 9]


def demand(spark, rows):
    return spark.createDataFrame(rows, "item_id string, cluster string, week_start date, quantity long")


def test_levels_are_means_of_earlier_weeks(spark):
    rows = weekly_rows(5, 8)
    features = weekly.weekly_feature_table(demand(spark, rows))
    encoder = weekly.LevelEncoder.fit(features, ForecastSettings(level_prior=2.0))
    later = [("I1", "C1", MONDAY + dt.timedelta(weeks=20), 0), ("new", "C1", MONDAY + dt.timedelta(weeks=20), 0)]
    got = encoder.transform(features.unionByName(weekly.weekly_feature_table(demand(spark, later)))).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert len(r.features) == 7
        before = [row for row in rows if row[2] < r.week_start]
        overall = sum(math.log1p(q) for *_, q in before) / len(before) if before else 0.0
        for i, key in enumerate(("item_id", "cluster")):
            own = [math.log1p(row[3]) for row in before if row[i] == r[key]]
            assert r[f"{key}_level"] == pytest.approx((sum(own) + 2 * overall) / (len(own) + 2))


def test_encoded_features_do_not_grow_with_the_items(spark):
    rows = [(f"I{i:03}", "C1", MONDAY + dt.timedelta(weeks=w), 1 + i % 3) for i in range(200) for w in range(2)]
    features = weekly.weekly_feature_table(demand(spark, rows))
    for r in weekly.features_as_struct(weekly.FeatureEncoder.fit(features).transform(features)).collect():
        assert r.features.size == 5 + 199 and len(r.features["values"]) == len(r.features.indices) <= 6


@pytest.mark.parametrize("encoding", [ONE_HOT, LEVELS])
def test_both_encodings_beat_a_constant_on_later_weeks(spark, encoding):
    features = weekly.weekly_feature_table(demand(spark, weekly_rows()))
    later = F.col("week_start") >= F.lit(MONDAY + dt.timedelta(weeks=26))
    fitted = forecast.fit_weekly_model(features.where(~later), ForecastSettings(gbt_rounds=20, series_encoding=encoding))
    label = F.log1p(F.col("quantity").cast("double"))
    mean = features.where(~later).agg(F.avg(label)).first()[0]
    errors = fitted.model.transform(fitted.encoder.transform(features.where(later))).agg(
        F.avg((F.col("prediction") - label) ** 2), F.avg((F.lit(mean) - label) ** 2)).first()
    assert errors[0] < 0.5 * errors[1]


def stored_history(spark, folder: str, rows: list[tuple]) -> str:
    """A folder with ``shipment_history`` (item, warehouse, date, quantity) and ``cluster_map``."""
    lines = [(n, day, item, quantity, None, warehouse, None, None, quantity * 2 if quantity else None) for n, (item, warehouse, day, quantity) in enumerate(rows)]
    typed = spark.createDataFrame(lines, "row_no long, ship_date date, item_id string, quantity long, product_amount decimal(18,2), "
                                         "warehouse_id string, postal_code long, cluster string, sales long")
    typed.withColumn("sales", F.col("sales").cast(schemas.SALES)).write.parquet(f"{folder}/shipment_history.parquet")
    spark.createDataFrame([("North", "W1", 1), ("South", "W2", 2)], "cluster string, wh1 string, seq long").write.parquet(f"{folder}/cluster_map.parquet")
    return folder


def test_accuracy_on_held_out_weeks(spark, scratch):
    rows = [(item, warehouse, day + dt.timedelta(days=n % 5), quantity + n % 2) for n, (item, c, day, quantity) in enumerate(weekly_rows())
            for warehouse in ("W1", " W2")]
    # The last line is a Wednesday, so the last complete week ends on the Sunday before it.
    end = MONDAY + dt.timedelta(weeks=30, days=2)
    rows += [("I9", "W1", end, 5), ("I9", "W1", None, 70), (None, "W1", end, 70), ("I9", "W1", end - dt.timedelta(days=9), None)]
    settings = ForecastSettings(gbt_rounds=10)
    first = MONDAY + dt.timedelta(weeks=26)
    changed = [(item, warehouse, day, quantity * 50 if quantity and day and day >= first else quantity) for item, warehouse, day, quantity in rows]
    one = series.forecast_accuracy_holdout(spark, stored_history(spark, f"{scratch}/a", rows), settings=settings).orderBy("week_start").collect()
    two = series.forecast_accuracy_holdout(spark, stored_history(spark, f"{scratch}/b", changed), settings=settings).orderBy("week_start").collect()
    assert [r.week_start for r in one] == [first + dt.timedelta(weeks=w) for w in range(4)]
    for a, b in zip(one, two, strict=True):
        assert a.series_count == b.series_count > 0 and a.predicted_units == b.predicted_units
        assert b.actual_units == 50 * a.actual_units > 0
        assert abs(a.predicted_units - a.actual_units) <= a.series_count * a.model_error + 1e-6
        assert a.run_rate_error < b.run_rate_error


def test_accuracy_without_series(spark, scratch):
    one = stored_history(spark, f"{scratch}/a", [("I1", "W1", MONDAY, 3)])
    assert [tuple(r)[1:] for r in series.forecast_accuracy_holdout(spark, one).collect()] == [(0, 0, 0, None, None)] * 4
    none = stored_history(spark, f"{scratch}/b", [("I1", "W1", None, 3)])
    assert series.forecast_accuracy_holdout(spark, none).count() == 0


def test_demand_follows_from_scores(spark):
    rows = planning.weekly_plan_scores(spark, tables(), periods=2, settings=ForecastSettings(gbt_rounds=5)).collect()
    for r in rows:
        assert r.stock_to_send == max(0, r.predicted_demand - r.stock_available)
        if r.category == "Majority":
            exact = math.exp(1.6 * r.score) - 1
            assert r.predicted_demand in {2 * max(0, round(exact + shift)) for shift in (-1e-6, 1e-6)}
        else:
            assert r.score is None
    assert {r.category for r in rows} == {"Majority", "Minority"}
