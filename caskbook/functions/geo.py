"""Geospatial expressions based on a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_POINT = r"\APOINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)\z"


def point_coordinates(location: str) -> dict[str, Column]:
    """Extract ``lon`` and ``lat`` from WKT. Both are null unless it is exactly ``POINT (lon lat)`` in plain decimals."""
    lon, lat = (
        F.regexp_extract(location, _POINT, group).try_cast("double") for group in (1, 2)
    )
    return {"lon": lon, "lat": lat}


def has_valid_coordinates() -> Column:
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``lon`` and ``lat`` to Earth-centred coordinates in km, avoiding pole and antimeridian edge cases."""
    lon, lat = F.radians("lon"), F.radians("lat")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return {axis: EARTH_RADIUS_KM * value for axis, value in zip(AXES, unit_vector)}


def distance_km_sql(a: str, b: str) -> str:
    """Compute the haversine great-circle distance between two structs with ``lon`` and ``lat`` fields."""
    lon_term = f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    haversine = f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + {lon_term}"
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))"


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def grid_cell_sql(cell_size: str) -> str:
    """Return the cubic grid cell, with edge length ``cell_size``, that contains the point ``x``, ``y``, ``z``."""
    return (
        "struct("
        + ", ".join(f"floor({axis} / {cell_size}) AS {axis}" for axis in AXES)
        + ")"
    )
