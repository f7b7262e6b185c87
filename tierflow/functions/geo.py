"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude to a struct of Earth-centred Cartesian coordinates ``x``, ``y``, ``z`` in km.

    This representation needs no special handling at the antimeridian or the poles.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *[
            (coord * EARTH_RADIUS_KM).alias(axis)
            for axis, coord in zip(AXES, unit_vector, strict=True)
        ]
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions, accurate from coincident to antipodal points."""
    diff_norm_sq = sum((a[axis] - b[axis]) ** 2 for axis in AXES)
    sum_norm_sq = sum((a[axis] + b[axis]) ** 2 for axis in AXES)
    return F.atan2(F.sqrt(diff_norm_sq), F.sqrt(sum_norm_sq)) * (2 * EARTH_RADIUS_KM)
