"""Geodesy as column expressions: haversine distance and unit vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.parsing import col_of

# Mean Earth radius (km) for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    phi, lmb = F.radians(col_of(lat)), F.radians(col_of(lon))
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance through the unit sphere for a surface distance."""
    return 2.0 * math.sin(min(math.pi, km / EARTH_RADIUS_KM) / 2.0)
