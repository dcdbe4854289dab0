"""Positions and distances on a spherical Earth."""

import math

from haulwatch.functions.columns import Sql, double

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = EARTH_RADIUS_KM * 1000 * math.pi / 180


def is_valid_position(lat: Sql = "latitude", lon: Sql = "longitude") -> Sql:
    """Check that both coordinates are in range. Null and NaN evaluate to false, never null."""
    return (
        f"({lat} IS NOT NULL AND {lon} IS NOT NULL"
        f" AND {lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"
    )


def great_circle_km(from_lat: Sql, from_lon: Sql, to_lat: Sql, to_lon: Sql) -> Sql:
    """Return the haversine distance between valid positions, or null if a coordinate is null."""
    half_chord = f"""sqrt(
        pow(sin(radians({to_lat} - {from_lat}) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat}))
          * pow(sin(radians({to_lon} - {from_lon}) / 2), 2))"""
    # For antipodal points, rounding can push the half chord just above 1, where asin returns NaN.
    return f"({double(2 * EARTH_RADIUS_KM)} * nanvl(asin({half_chord}), pi() / 2))"


def cube(lat: Sql, lon: Sql, radius_km: float) -> Sql:
    """Return the join key of the 3D grid cube, of side twice ``radius_km``, containing a position.

    Joining it to :func:`nearby_cube_keys` matches each position within ``radius_km`` exactly once,
    plus some false positives. The grid has no discontinuity at the poles or the antimeridian.
    """
    x, y, z = _cube_coordinates(lat, lon, radius_km)
    return f"named_struct('x', floor({x}), 'y', floor({y}), 'z', floor({z}))"


def nearby_cube_keys(lat: Sql, lon: Sql, radius_km: float) -> Sql:
    """Return the keys of the eight cubes covering all points within ``radius_km`` of a position."""
    xs, ys, zs = (
        f"transform(array(0, 1), step -> floor({coord} - 0.5D) + step)"
        for coord in _cube_coordinates(lat, lon, radius_km)
    )
    return f"""flatten(flatten(
        transform({xs}, cube_x -> transform({ys}, cube_y -> transform({zs}, cube_z ->
            named_struct('x', cube_x, 'y', cube_y, 'z', cube_z))))))"""


def _cube_coordinates(lat: Sql, lon: Sql, radius_km: float) -> tuple[Sql, Sql, Sql]:
    # Pad the cube size slightly so that floating-point error cannot drop pairs at the boundary.
    scale = double(EARTH_RADIUS_KM / (2.001 * radius_km))
    return (
        f"{scale} * cos(radians({lat})) * cos(radians({lon}))",
        f"{scale} * cos(radians({lat})) * sin(radians({lon}))",
        f"{scale} * sin(radians({lat}))",
    )
