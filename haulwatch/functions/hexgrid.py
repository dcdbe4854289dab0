"""A hexagonal grid that turns point-in-zone tests into an equi-join on an integer cell id."""

import math
from dataclasses import dataclass

from haulwatch.functions.columns import Sql, double
from haulwatch.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_km,
    is_valid_position,
)

# A cell id packs the axial coordinates (q, r), offset to be positive, into 26 bits each.
AXIS_SIZE = 2**26
AXIS_SHIFT = 2**25

# Validity limits of the planar projection: distance from the origin and cell width distortion.
_REGION_KM = 1000
_MAX_DISTORTION = 0.1


@dataclass(frozen=True)
class HexGrid:
    """Pointy-top hexagons on a plane that is true to scale at the origin's latitude.

    The default edge gives cells of about 0.1 sq km: wide enough to absorb GPS noise and narrow
    enough to distinguish neighbouring sites. The default origin is the centre of Paris.
    """

    edge_m: float = 200.0
    origin_lat: float = 48.8566
    origin_lon: float = 2.3522

    def __post_init__(self) -> None:
        if not self.edge_m >= 1:
            raise ValueError("edge_m must be at least 1, or cell ids would collide")

    @property
    def metres_per_lon_degree(self) -> float:
        return METRES_PER_DEGREE * math.cos(math.radians(self.origin_lat))

    @property
    def column_m(self) -> float:
        """Distance between the centres of adjacent cells in a row."""
        return math.sqrt(3) * self.edge_m

    @property
    def row_m(self) -> float:
        """Distance between the centre lines of adjacent rows."""
        return 1.5 * self.edge_m

    def stretch_at(self, lat: float) -> float:
        """Return the ratio of the cell width at ``lat`` to the cell width at the origin."""
        return math.cos(math.radians(lat)) / math.cos(math.radians(self.origin_lat))

    def is_far(self, lat: Sql, lon: Sql) -> Sql:
        """Check whether a position lies outside the region where the projection is valid."""
        distance_km = great_circle_km(
            lat, lon, double(self.origin_lat), double(self.origin_lon)
        )
        scale = f"cos(radians({lat})) * {double(self.stretch_at(0))}"
        return f"({distance_km} > {_REGION_KM} OR abs({scale} - 1) > {double(_MAX_DISTORTION)})"

    def mean_position(self, lat: Sql, lon: Sql) -> dict[str, Sql]:
        """Return mean ``lat`` and ``lon`` aggregates, defaulting to the origin for empty input."""
        return {
            "lat": f"nvl(avg({lat}), {double(self.origin_lat)})",
            "lon": f"nvl(avg({lon}), {double(self.origin_lon)})",
        }

    def x(self, lon: Sql) -> Sql:
        """Convert a longitude to metres east of the origin."""
        return f"(({lon} - {double(self.origin_lon)}) * {double(self.metres_per_lon_degree)})"

    def y(self, lat: Sql) -> Sql:
        """Convert a latitude to metres north of the origin."""
        return f"(({lat} - {double(self.origin_lat)}) * {double(METRES_PER_DEGREE)})"

    def lon_at(self, x: Sql) -> Sql:
        """Return the longitude at ``x``; the inverse of :meth:`x`."""
        return (
            f"({double(self.origin_lon)} + {x} / {double(self.metres_per_lon_degree)})"
        )

    def lat_at(self, y: Sql) -> Sql:
        """Return the latitude at ``y``; the inverse of :meth:`y`."""
        return f"({double(self.origin_lat)} + {y} / {double(METRES_PER_DEGREE)})"

    def cell(self, lat: Sql = "latitude", lon: Sql = "longitude") -> Sql:
        """Return the id of the hexagon with the nearest centre, or null for an invalid position.

        Three families of parallel lines divide every hexagon into six triangles. The point's
        strip index in each family identifies its triangle, and therefore its hexagon.
        """
        east = f"{self.x(lon)} / {double(self.column_m)}"
        north = f"{self.y(lat)} / {double(self.edge_m)}"
        rising_strip = f"floor({east} - {north})"
        falling_strip = f"floor({east} + {north})"
        vertical_strip = f"floor(-2 * {east})"
        q = f"floor(({rising_strip} - {vertical_strip} + 1) / 3)"
        r = f"floor(({falling_strip} - {rising_strip} + 1) / 3)"
        return f"if({is_valid_position(lat, lon)}, {pack_cell(q, r)}, NULL)"

    def cover(self, lat: Sql, lon: Sql, cell: Sql, steps: Sql | int) -> Sql:
        """Return the array of cells within ``steps`` of a position located in ``cell``."""
        return disk(cell, steps)

    def cover_size(self, steps: int) -> int:
        """Return the number of cells produced by :meth:`cover`."""
        return disk_size(steps)

    def row_lat(self, r: Sql) -> Sql:
        """Return the latitude of the cell centres in row ``r``."""
        return self.lat_at(f"{double(self.row_m)} * {r}")

    def centre_lat(self, cell: Sql) -> Sql:
        return self.row_lat(cell_r(cell))

    def centre_lon(self, cell: Sql) -> Sql:
        return self.lon_at(
            f"{double(self.column_m)} * ({cell_q(cell)} + {cell_r(cell)} / 2)"
        )


DEFAULT_GRID = HexGrid()


def pack_cell(q: Sql, r: Sql) -> Sql:
    return f"(({q} + {AXIS_SHIFT}L) * {AXIS_SIZE}L + {r} + {AXIS_SHIFT}L)"


def cell_q(cell: Sql) -> Sql:
    return f"({cell} div {AXIS_SIZE}L - {AXIS_SHIFT}L)"


def cell_r(cell: Sql) -> Sql:
    return f"(({cell} & {AXIS_SIZE - 1}L) - {AXIS_SHIFT}L)"


def block(cell: Sql) -> Sql:
    """Return the id of the 8x8 block of cells containing ``cell``."""
    return f"({cell} & ~{7 * AXIS_SIZE + 7}L)"


def bit_in_block(cell: Sql) -> Sql:
    """Return the cell's bitmask, so that a set of cells in one block fits in a 64-bit integer."""
    return f"shiftleft(1L, int(({cell} div {AXIS_SIZE}L & 7) * 8 + ({cell} & 7)))"


def grid_distance(cell: Sql, other_cell: Sql) -> Sql:
    """Return the distance between two cells in grid steps."""
    dq = f"({cell_q(cell)} - {cell_q(other_cell)})"
    dr = f"({cell_r(cell)} - {cell_r(other_cell)})"
    return f"greatest(abs({dq}), abs({dr}), abs({dq} + {dr}))"


def disk(cell: Sql, steps: Sql | int) -> Sql:
    """Return the array of all cells within ``steps`` of ``cell``, including ``cell`` itself."""
    return f"""flatten(transform(sequence(-({steps}), {steps}), dq ->
        transform(
            sequence(-({steps}) - least(dq, 0), {steps} - greatest(dq, 0)),
            dr -> {cell} + dq * {AXIS_SIZE}L + dr)))"""


def disk_size(steps: int) -> int:
    """Return the number of cells produced by :func:`disk`."""
    return 3 * steps * (steps + 1) + 1
