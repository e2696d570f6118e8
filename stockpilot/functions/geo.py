"""Geodesic distance on the WGS-84 ellipsoid as Spark columns.

Lambert's formula for long lines on the ellipsoid: the central angle is taken
on reduced latitudes and corrected for flattening. Over the distances the
forecast works with it stays within a few metres of the exact geodesic, where
a spherical haversine can be off by more than a kilometre near a 300 km
threshold.

The work is split so that nothing is computed twice: ``point_terms`` once per
point (reduced latitude, longitude in radians, cosine of the reduced
latitude), ``pair_terms`` once per pair, and ``km_from_terms`` last. Each
stage reads the previous stage's values by name, which keeps expressions small
both in projections and inside higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
# Haversine beyond which points are on opposite sides of the globe.
FAR_SIDE = 0.9


def point_terms(lat: Column, lon: Column) -> dict[str, Column]:
    """Per-point terms: reduced latitude ``beta``, ``lam`` and ``cos_beta``."""
    beta = F.atan((1 - WGS84_F) * F.tan(F.radians(lat)))
    return {"beta": beta, "lam": F.radians(lon), "cos_beta": F.cos(beta)}


def pair_terms(b1: Column, l1: Column, cb1: Column, b2: Column, l2: Column, cb2: Column) -> dict[str, Column]:
    """Per-pair terms from two points' terms.

    ``hav`` is the haversine of the central angle on reduced latitudes, so
    ``sin^2(sigma/2) = hav`` and ``cos^2(sigma/2) = 1 - hav``; the others are
    the squared sines and cosines of ``P = (b1+b2)/2`` and ``Q = (b2-b1)/2``.
    """
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    return {
        "hav": F.pow(F.sin(q), 2) + cb1 * cb2 * F.pow(F.sin((l2 - l1) / 2), 2),
        "sp2": F.pow(F.sin(p), 2),
        "cp2": F.pow(F.cos(p), 2),
        "sq2": F.pow(F.sin(q), 2),
        "cq2": F.pow(F.cos(q), 2),
    }


def km_from_terms(hav: Column, sp2: Column, cp2: Column, sq2: Column, cq2: Column) -> Column:
    """Distance in km from pair terms; 0 for equal points, null for null input.

    The correction for flattening fails for points on opposite sides of the
    globe. Over about 16,000 km it is left out, at an error of 0.6 % at most.
    """
    sigma = 2 * F.asin(F.least(F.lit(1.0), F.sqrt(hav)))
    sin_sigma = F.sin(sigma)
    x = (sigma - sin_sigma) * sp2 * cq2 / (F.lit(1.0) - hav)
    y = (sigma + sin_sigma) * cp2 * sq2 / hav
    km = WGS84_A_KM * (sigma - WGS84_F / 2 * (x + y))
    return (
        F.when(hav.isNull(), F.lit(None).cast("double"))
        .when(hav <= 0, F.lit(0.0))
        .when(hav >= FAR_SIDE, WGS84_A_KM * sigma)
        .otherwise(km)
    )


def ellipsoid_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points in degrees, as one expression."""
    a = point_terms(lat1, lon1)
    b = point_terms(lat2, lon2)
    t = pair_terms(a["beta"], a["lam"], a["cos_beta"], b["beta"], b["lam"], b["cos_beta"])
    return km_from_terms(t["hav"], t["sp2"], t["cp2"], t["sq2"], t["cq2"])
