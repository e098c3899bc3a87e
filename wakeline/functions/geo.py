"""Spherical geometry as SQL expressions. A position is a (longitude, latitude) pair of expressions in degrees."""

from __future__ import annotations

import math

EARTH_RADIUS_NM = 3440.065
NM_PER_DEGREE = 60

Position = tuple[str, str]


def position(prefix: str = "") -> Position:
    """Return the column names ``<prefix>longitude`` and ``<prefix>latitude``."""
    return f"{prefix}longitude", f"{prefix}latitude"


ROW_POSITION = position()


def distance_nm(start: Position, end: Position) -> str:
    """Compute the haversine great-circle distance in nautical miles, which is accurate even over a few metres."""
    (lon1, lat1), (lon2, lat2) = start, end
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_NM}D * nanvl(asin(sqrt({haversine})), pi() / 2))"


def bearing(start: Position, end: Position) -> str:
    """Compute the initial great-circle bearing from ``start`` to ``end``, in degrees in [0, 360)."""
    (lon1, lat1), (lon2, lat2) = start, end
    east = f"sin(radians({lon2} - {lon1})) * cos(radians({lat2}))"
    north = (
        f"cos(radians({lat1})) * sin(radians({lat2})) "
        f"- sin(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon2} - {lon1}))"
    )
    return f"pmod(degrees(atan2({east}, {north})), 360)"


def destination(start: Position, course: str, distance: str) -> Position:
    """Compute the position ``distance`` nautical miles along the great circle with initial bearing ``course``."""
    lon, lat = start
    arc = f"(({distance}) / {EARTH_RADIUS_NM}D)"
    heading = f"radians({course})"
    phi = f"radians({lat})"
    z = f"(sin({phi}) * cos({arc}) + cos({phi}) * sin({arc}) * cos({heading}))"
    x = f"(cos({phi}) * cos({arc}) - sin({phi}) * sin({arc}) * cos({heading}))"
    y = f"(sin({arc}) * sin({heading}))"
    return (
        wrap_degrees(f"{lon} + degrees(atan2({y}, {x}))"),
        f"degrees(atan2({z}, hypot({x}, {y})))",
    )


def wrap_degrees(angle: str) -> str:
    """Wrap an angle to [-180, 180). Angles already in range are preserved exactly."""
    return f"(({angle}) + CASE WHEN ({angle}) >= 180 THEN -360 WHEN ({angle}) < -180 THEN 360 ELSE 0 END)"


def wraparound_direction(start: str, end: str) -> str:
    """Return 1 if the shortest rotation between two angles wraps past the upper bound, -1 if the lower, else 0."""
    return f"CASE WHEN {end} - {start} < -180 THEN 1 WHEN {end} - {start} > 180 THEN -1 ELSE 0 END"


def angle_between(start: str, end: str) -> str:
    """Compute the shortest signed angle from one longitude or course to another."""
    return f"({end} - {start} + 360 * {wraparound_direction(start, end)})"


def unit_vector(point: Position) -> dict[str, str]:
    """Convert a position to unit-sphere ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    lon, lat = point
    return {
        "x": f"(cos(radians({lat})) * cos(radians({lon})))",
        "y": f"(cos(radians({lat})) * sin(radians({lon})))",
        "z": f"sin(radians({lat}))",
    }


def chord_length(distance: float) -> float:
    """Convert a great-circle ``distance`` in nautical miles to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance / EARTH_RADIUS_NM, math.pi) / 2)


def grid_cell(cells_per_degree: float = 1) -> dict[str, str]:
    """Compute ``cell_x`` and ``cell_y`` for a row's position on a longitude-latitude grid."""
    return {
        "cell_x": f"CAST(floor(longitude * {cells_per_degree}D) AS INT)",
        "cell_y": f"CAST(floor(latitude * {cells_per_degree}D) AS INT)",
    }
