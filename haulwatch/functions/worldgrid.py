"""A global grid that keeps its cell size at any latitude and wraps around the antimeridian."""

import math
from dataclasses import dataclass

from haulwatch.functions.columns import Sql, double
from haulwatch.functions.geo import (
    METRES_PER_DEGREE,
    great_circle_km,
    is_valid_position,
)
from haulwatch.functions.hexgrid import HexGrid, cell_q, cell_r, pack_cell


@dataclass(frozen=True)
class WorldGrid:
    """A grid of equal-height latitude rows, each divided into as many cells as fit around it.

    A cell has the area of a hexagon with edge ``edge_m``, so counts and thresholds mean the same as
    on the hex grid. The default cell is 300 by 346 metres. Cells never exceed their nominal size,
    and are noticeably narrower only within a few kilometres of a pole.
    """

    edge_m: float = 200.0

    def __post_init__(self) -> None:
        if not self.edge_m >= 1:
            raise ValueError("edge_m must be at least 1, or cell ids would collide")

    @property
    def n_rows(self) -> int:
        return math.ceil(180 * METRES_PER_DEGREE / (1.5 * self.edge_m))

    @property
    def row_degrees(self) -> float:
        return 180 / self.n_rows

    @property
    def column_m(self) -> float:
        """The maximum cell width in metres."""
        return math.sqrt(3) * self.edge_m

    def n_columns(self, row: Sql) -> Sql:
        """Return the number of cells in a row. Columns are numbered east from the antimeridian."""
        widest_lat = (
            f"greatest(abs({self._row_lat(row)}) - {double(self.row_degrees / 2)}, 0)"
        )
        n_equator_columns = double(360 * METRES_PER_DEGREE / self.column_m)
        return f"ceil({n_equator_columns} * cos(radians({widest_lat})))"

    def cell(self, lat: Sql = "latitude", lon: Sql = "longitude") -> Sql:
        """Return the id of the cell containing the position, or null if the position is invalid."""
        row = self._row(lat)
        return f"if({is_valid_position(lat, lon)}, {self._cell_in_row(row, lon)}, NULL)"

    def centre_lat(self, cell: Sql) -> Sql:
        return self._row_lat(cell_r(cell))

    def centre_lon(self, cell: Sql) -> Sql:
        return f"(({cell_q(cell)} + 0.5D) * 360 / {self.n_columns(cell_r(cell))} - 180)"

    def reach_km(self, steps: Sql | int) -> Sql:
        """Return the radius of a circle with the same area as all hexagons within ``steps`` rings."""
        cell_km2 = self.column_m * 1.5 * self.edge_m / 1e6
        return (
            f"sqrt((3 * ({steps}) * ({steps} + 1) + 1) * {double(cell_km2 / math.pi)})"
        )

    def cover(self, lat: Sql, lon: Sql, cell: Sql, steps: Sql | int) -> Sql:
        """Return an array of the position's ``cell`` and all cells centred within :meth:`reach_km`.

        Column indices wrap around, so a cover can extend across the antimeridian or a pole.
        """
        centre = self.centre_lat("near"), self.centre_lon("near")
        within_radius = (
            f"{great_circle_km(lat, lon, *centre)} <= {self.reach_km(steps)}"
        )
        # Near a pole, a row can stay inside the circle for up to three radii in each direction.
        column_offsets = f"sequence(-3 * ({steps}) - 5, 3 * ({steps}) + 5)"
        rows = f"""sequence(greatest({cell_r(cell)} - ({steps}) - 1, 0),
            least({cell_r(cell)} + ({steps}) + 1, {self.n_rows - 1}))"""
        candidate_cells = f"""flatten(transform({rows}, row_no ->
            transform({column_offsets}, shift -> {self._cell_in_row("row_no", lon, "shift")})))"""
        return f"filter(array_distinct({candidate_cells}), near -> near = {cell} OR {within_radius})"

    def cover_size(self, steps: int) -> int:
        """Return an upper bound on the number of cells that :meth:`cover` produces."""
        return (2 * steps + 3) * (6 * steps + 11)

    def is_far(self, lat: Sql, lon: Sql) -> Sql:
        """Return whether a position is outside the supported region. Always false for this grid."""
        return "false"

    def mean_position(self, lat: Sql, lon: Sql) -> dict[str, Sql]:
        """Return aggregate expressions for the mean ``lat`` and ``lon``, both 0 on empty input.

        Longitude uses a circular mean, so 179 and -179 average to 180 rather than 0.
        """
        mean_lon = f"degrees(atan2(avg(sin(radians({lon}))), avg(cos(radians({lon})))))"
        return {"lat": f"nvl(avg({lat}), 0)", "lon": f"nvl({mean_lon}, 0)"}

    def _row(self, lat: Sql) -> Sql:
        return f"least(floor(({lat} + 90) / {double(self.row_degrees)}), {self.n_rows - 1})"

    def _row_lat(self, row: Sql) -> Sql:
        return f"(({row} + 0.5D) * {double(self.row_degrees)} - 90)"

    def _cell_in_row(self, row: Sql, lon: Sql, column_offset: Sql = "0") -> Sql:
        n_columns = self.n_columns(row)
        column = f"pmod(floor(({lon} + 180) / 360 * {n_columns}) + {column_offset}, {n_columns})"
        return pack_cell(column, row)


# Grid types that support zone lookups and can therefore be used for detection.
Grid = HexGrid | WorldGrid
