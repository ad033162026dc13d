"""Distances and speeds between trip coordinates.

Two distance formulas are offered.  ``legacy`` is the historical trip-speed
formula: it feeds degree values to the trigonometric functions as if they were
radians and omits haversine's factor of two, so its unit is not kilometres, but
published speed rankings depend on it.  ``haversine`` is the true great-circle
distance in kilometres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _clamp_unit(h: Column) -> Column:
    # sqrt of a tiny negative rounding error would be NaN, and NaN sorts above
    # every number; clamp with CASE so that null stays null.
    return F.when(h < 0.0, F.lit(0.0)).when(h > 1.0, F.lit(1.0)).otherwise(h)


def _haversine_term(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    s_lat = F.sin((lat2 - lat1) / 2.0)
    s_lon = F.sin((lon2 - lon1) / 2.0)
    return _clamp_unit(s_lat * s_lat + F.cos(lat1) * F.cos(lat2) * s_lon * s_lon)


def _central_angle_half(h: Column) -> Column:
    return F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def legacy_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Historical trip distance: degrees used as radians, ``6371 * atan2(sqrt(h), sqrt(1-h))``."""
    return F.lit(EARTH_RADIUS_KM) * _central_angle_half(_haversine_term(lon1, lat1, lon2, lat2))


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    h = _haversine_term(F.radians(lon1), F.radians(lat1), F.radians(lon2), F.radians(lat2))
    return F.lit(2.0 * EARTH_RADIUS_KM) * _central_angle_half(h)


def trip_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column, formula: str = "legacy") -> Column:
    """Distance by ``formula``: ``"legacy"`` or ``"haversine"``."""
    if formula == "legacy":
        return legacy_distance(lon1, lat1, lon2, lat2)
    if formula == "haversine":
        return haversine_km(lon1, lat1, lon2, lat2)
    raise ValueError(f"unknown distance formula {formula!r}")


def speed_per_minute(distance: Column, minutes: Column) -> Column:
    """Distance per minute; exactly 0.0 for a zero-length trip, negative for a negative one."""
    return F.when(minutes == 0.0, F.lit(0.0)).otherwise(distance / minutes)


def within_radius(lon: Column, lat: Column, centre_lon: float, centre_lat: float, radius_km: float) -> Column:
    """True when (lon, lat) lies within ``radius_km`` great-circle kilometres of the centre.

    Compares the haversine term with a precomputed bound instead of taking
    arc functions per row: ``d <= r`` is ``h <= sin(r / 2R)^2``.
    """
    if radius_km >= math.pi * EARTH_RADIUS_KM:
        return lon.isNotNull() & lat.isNotNull()
    bound = math.sin(radius_km / (2.0 * EARTH_RADIUS_KM)) ** 2
    h = _haversine_term(F.radians(F.lit(centre_lon)), F.radians(F.lit(centre_lat)), F.radians(lon), F.radians(lat))
    return h <= F.lit(bound)
