import math

import numpy as np
import pytest

from haulwatch import HexGrid
from haulwatch.functions import hexgrid
from haulwatch.functions.geo import (
    METRES_PER_DEGREE,
    cube,
    nearby_cube_keys,
    great_circle_km,
)
from haulwatch.operators.enrich import index_cells
from tests.support import make_df, rows

POSITION_SCHEMA = "latitude double, longitude double"


@pytest.mark.parametrize("grid", [HexGrid(), HexGrid(2000), HexGrid(35, -33.9, 151.2)])
def test_position_maps_to_cell_with_nearest_centre(spark, grid):
    rng = np.random.default_rng(1)
    nearby = rng.normal([grid.origin_lat, grid.origin_lon], 0.05, (3000, 2))
    worldwide = rng.uniform([-90, -180], [90, 180], (3000, 2))
    edge_cases = [(90, 180), (-90, -180), (0, 0), (grid.origin_lat, grid.origin_lon)]
    positions = make_df(
        spark, np.vstack([nearby, worldwide, edge_cases]).tolist(), POSITION_SCHEMA
    )
    indexed = index_cells(positions, grid).toPandas()

    x = (indexed.longitude - grid.origin_lon) * grid.metres_per_lon_degree
    y = (indexed.latitude - grid.origin_lat) * METRES_PER_DEGREE

    def distance_to_centre(dq, dr):
        q, r = indexed.q + dq, indexed.r + dr
        return np.hypot(
            x - grid.edge_m * math.sqrt(3) * (q + r / 2), y - 1.5 * grid.edge_m * r
        )

    for offset in [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]:
        assert (distance_to_centre(0, 0) <= distance_to_centre(*offset) + 1e-6).all()


def test_invalid_positions_have_null_cells(spark):
    invalid = [
        (None, 2.0),
        (48.0, None),
        (math.nan, 2.0),
        (90.001, 2.0),
        (48.0, -math.inf),
    ]
    cells = index_cells(make_df(spark, invalid, POSITION_SCHEMA)).select(
        "q", "r", "cell"
    )
    assert rows(cells) == [(None, None, None)] * len(invalid)


@pytest.mark.parametrize(
    ("steps", "size"), [(0, 1), (1, 7), (2, 19), (3, 37), (20, 1261)]
)
def test_disk_contains_each_cell_within_radius_once(spark, steps, size):
    centre = hexgrid.pack_cell("-3", "5")
    cells = spark.sql(f"SELECT explode({hexgrid.disk(centre, steps)}) AS cell")
    summary = cells.selectExpr(
        "count(*)",
        f"count(DISTINCT {hexgrid.block('cell')}, {hexgrid.bit_in_block('cell')})",
        f"max({hexgrid.grid_distance('cell', centre)})",
    )
    assert rows(summary) == [(size, size, steps)]
    assert hexgrid.disk_size(steps) == size


def test_rejects_edge_length_below_minimum():
    with pytest.raises(ValueError, match="edge_m"):
        HexGrid(edge_m=0.1)


def test_great_circle_distances(spark):
    legs = [
        (1, 48.9123, 2.3567, 48.892, 2.238),
        (2, 12.3, 45.6, -12.3, -134.4),
        (3, None, 1, 1, 1),
    ]
    df = make_df(spark, legs, "n int, a double, b double, c double, d double")
    assert rows(df.selectExpr("n", great_circle_km(*"abcd"))) == [
        (1, pytest.approx(8.965, abs=5e-4)),
        (2, pytest.approx(math.pi * 6371)),
        (3, None),
    ]


def test_nearby_cube_keys_cover_all_points_within_radius(spark):
    rng = np.random.default_rng(2)
    origins = rng.uniform([-89.99, -180], [89.99, 180], (5000, 2))
    pairs = np.hstack([origins, origins + rng.uniform(-0.002, 0.002, origins.shape)])
    nearby_pairs = make_df(
        spark, pairs.tolist(), "a double, b double, c double, d double"
    ).where(f"{great_circle_km(*'abcd')} <= 0.2")
    is_candidate = (
        f"array_contains({nearby_cube_keys('a', 'b', 0.2)}, {cube('c', 'd', 0.2)})"
    )
    assert nearby_pairs.where(is_candidate).count() == nearby_pairs.count() > 1000
