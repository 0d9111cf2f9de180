"""Geospatial expressions on a spherical Earth model.

Spatial searches use 3D Cartesian coordinates, in kilometres from the Earth's centre. Euclidean
distance increases monotonically with great-circle distance, and the poles and the antimeridian need
no special handling. A bounding box is a struct of the minimum and maximum coordinate on each axis.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether `longitude` and `latitude` are in range."""
    return expr("longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90")


def site() -> Column:
    """Combine `longitude` and `latitude` into a struct."""
    return struct("longitude", "latitude")


def distance_km(a: str, b: str) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{coord} - {a}.{coord}) / 2), 2)"
        for coord in ("latitude", "longitude")
    )
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {haversine})))")


def to_cartesian(site_column: str) -> dict[str, Column]:
    """Convert a site to Cartesian coordinates, keyed by axis."""
    lon, lat = (
        f"radians({site_column}.{coord})" for coord in ("longitude", "latitude")
    )
    unit_vector = (
        f"cos({lat}) * cos({lon})",
        f"cos({lat}) * sin({lon})",
        f"sin({lat})",
    )
    return {
        axis: expr(f"{EARTH_RADIUS_KM}D * {component}")
        for axis, component in zip(AXES, unit_vector)
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def bounding_box() -> Column:
    """Aggregate a group of points into its bounding box."""
    bounds = (f"min({axis}) AS min_{axis}, max({axis}) AS max_{axis}" for axis in AXES)
    return expr(f"struct({', '.join(bounds)})")


def point_bounding_box() -> Column:
    """Return the zero-size bounding box of the current row's point."""
    bounds = (f"{axis} AS min_{axis}, {axis} AS max_{axis}" for axis in AXES)
    return expr(f"struct({', '.join(bounds)})")


def min_box_distance(a: str, b: str) -> Column:
    """Return a lower bound on the distance between any point in box `a` and any in box `b`."""
    gaps = (
        f"greatest({a}.min_{v} - {b}.max_{v}, {b}.min_{v} - {a}.max_{v}, 0D)"
        for v in AXES
    )
    return expr(f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)})")


def max_box_distance(a: str, b: str) -> Column:
    """Return an upper bound on the distance between any point in box `a` and any in box `b`."""
    spans = (
        f"greatest({a}.max_{v} - {b}.min_{v}, {b}.max_{v} - {a}.min_{v})" for v in AXES
    )
    return expr(f"sqrt({' + '.join(f'pow({span}, 2)' for span in spans)})")
