"""Geospatial functions on a spherical Earth. Coordinates are in degrees and distances are in kilometres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
# Prevents floating-point error from excluding points that lie exactly on a radius boundary.
BOUNDARY_TOLERANCE_KM = 1e-11


def is_valid_point(lon: ColumnLike = "lon", lat: ColumnLike = "lat") -> Column:
    """Return true if both coordinates are non-null and in range; false or null otherwise."""
    return as_column(lon).between(-180, 180) & as_column(lat).between(-90, 90)


def haversine_km(
    lon_a: ColumnLike, lat_a: ColumnLike, lon_b: ColumnLike, lat_b: ColumnLike
) -> Column:
    """Compute the great-circle distance between two points; null if any coordinate is null."""
    sin_half_dlat = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return chord_to_arc_km(half_chord * (2 * EARTH_RADIUS_KM))


def to_cartesian_km(
    lon: ColumnLike = "lon", lat: ColumnLike = "lat"
) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    xy_radius = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": F.sin(F.radians(lat)) * EARTH_RADIUS_KM,
    }


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length (straight-line distance) to a great-circle distance."""
    sin_half_angle = chord / (2 * EARTH_RADIUS_KM)
    return F.asin(F.when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle)) * (
        2 * EARTH_RADIUS_KM
    )


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length (straight-line distance)."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / (2 * EARTH_RADIUS_KM), math.pi / 2))
