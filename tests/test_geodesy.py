"""The distance column against a brute-force ellipsoidal geodesic (Vincenty's iteration)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from stockpilot.functions.geo import WGS84_A_KM, WGS84_F, ellipsoid_km


def vincenty_km(lat1, lon1, lat2, lon2):
    """Inverse geodesic on WGS-84 by Vincenty's iteration, in plain Python."""
    a, f = WGS84_A_KM, WGS84_F
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sinl, cosl = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cosU2 * sinl, cosU1 * sinU2 - sinU1 * cosU2 * cosl)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = sinU1 * sinU2 + cosU1 * cosU2 * cosl
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cosU1 * cosU2 * sinl / sin_sigma
        cos2_alpha = 1 - sin_alpha ** 2
        cos2sm = cos_sigma - 2 * sinU1 * sinU2 / cos2_alpha if cos2_alpha else 0.0
        C = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        prev = lam
        lam = L + (1 - C) * f * sin_alpha * (sigma + C * sin_sigma * (cos2sm + C * cos_sigma * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = cos2_alpha * (a ** 2 - b ** 2) / b ** 2
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_sigma * (cos2sm + B / 4 * (cos_sigma * (-1 + 2 * cos2sm ** 2) - B / 6 * cos2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos2sm ** 2)))
    return b * A * (sigma - ds)


def test_matches_vincenty_within_tolerance(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(8, 35), rnd.uniform(68, 97), rnd.uniform(8, 35), rnd.uniform(68, 97)) for _ in range(400)]
    pts += [(20.0, 77.0, 22.705, 77.0), (20.0, 77.0, 20.0, 77.0), (12.9, 77.6, 12.9000001, 77.6)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(ellipsoid_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for (a, b, c, d), km in zip(pts, got):
        exact = vincenty_km(a, b, c, d)
        assert km == pytest.approx(exact, abs=max(0.01, 0.002 * exact))


def test_null_coordinates_give_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(ellipsoid_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None
