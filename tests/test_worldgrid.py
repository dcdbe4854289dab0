"""Tests validating the worldwide grid against pairwise great-circle distances."""

import numpy as np
import pandas as pd
import pytest

from haulwatch import WorldGrid
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.features import truck_day_features
from haulwatch.operators.zones import (
    ZoneIndex,
    explode_place_cells,
    select_valid_places,
)
from tests.support import at, make_df, rows

GRID = WorldGrid()
CENTRES = [
    (0, 30),
    (48.8566, 2.3522),
    (65, 25),
    (-17, 180),
    (-17.1, -179.999),
    (84, 179.99),
]
POLES = [(90, 0), (-89.996, 77)]
ZONE_KINDS = {
    3: ("depot", None),
    2: ("restricted_zones", 1.0),
    1: ("restricted_zones", 0.5),
}


def to_unit_vectors(lat, lon) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def great_circle_metres(vectors_a: np.ndarray, vectors_b: np.ndarray) -> np.ndarray:
    return 2 * 6_371_000 * np.arcsin(np.linalg.norm(vectors_a - vectors_b, axis=-1) / 2)


def places(spark, centres, steps):
    kind, radius = ZONE_KINDS[steps]
    zone_rows = [
        (i, 1, kind, f"zone {i}", "depot", *centre, radius)
        for i, centre in enumerate(centres)
    ]
    return select_valid_places(make_df(spark, zone_rows, "zones"))


@pytest.fixture(scope="module")
def scattered(spark):
    """Generate random positions within about 2 km of each centre, with their distance from it."""
    centres = np.repeat(to_unit_vectors(*np.array(CENTRES + POLES).T), 3000, axis=0)
    jittered = (
        centres
        + np.random.default_rng(0).uniform(-1, 1, centres.shape) * 2000 / 6_371_000
    )
    x, y, z = jittered.T
    lat, lon = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    distances = great_circle_metres(to_unit_vectors(lat, lon), centres)
    return spark.createDataFrame(
        pd.DataFrame({"latitude": lat, "longitude": lon, "m": distances})
    )


def test_cell_diameter_is_at_most_460_metres(scattered):
    points_pdf = scattered.selectExpr("*", f"{GRID.cell()} AS cell").toPandas()
    for _, cell_pdf in points_pdf.groupby("cell"):
        vectors = to_unit_vectors(cell_pdf.latitude, cell_pdf.longitude)
        assert great_circle_metres(vectors[:, None], vectors).max() <= 460


@pytest.mark.parametrize(("steps", "radius_m"), [(1, 481), (2, 793), (3, 1106)])
def test_zone_radius_is_consistent_worldwide(spark, scattered, steps, radius_m):
    index = ZoneIndex.build(places(spark, CENTRES + POLES, steps), grid=GRID)
    in_zone = "nvl(authorized_id, restricted_id) IS NOT NULL"
    bound_exprs = (
        f"max(m) FILTER (WHERE {in_zone})",
        f"min(m) FILTER (WHERE NOT {in_zone})",
    )
    max_inside_m, min_outside_m = (
        index.locate(scattered).selectExpr(*bound_exprs).first()
    )
    assert radius_m - 230 <= min_outside_m and max_inside_m <= radius_m + 230


def test_mean_cells_per_zone_matches_hexagonal_k_ring(spark):
    rng = np.random.default_rng(1)
    centres = zip(rng.uniform(-89, 89, 600), rng.uniform(-180, 180, 600))
    assert explode_place_cells(
        places(spark, centres, 3), grid=GRID
    ).count() == pytest.approx(22_200, 0.01)


def test_zones_span_antimeridian_and_invalid_positions_have_null_cell(spark):
    positions = [
        (-17, 180),
        (-17, -180),
        (-17, 179.997),
        (-17, -179.995),
        (91, 0),
        (0, None),
    ]
    pings_df = make_df(
        spark,
        [("T", at("08:00"), *position, 0.0) for position in positions],
        "gps_pings",
    )
    enriched_df = enrich_pings(
        pings_df, ZoneIndex.build(places(spark, [(-17, 179.999)], 3), grid=GRID)
    )
    assert rows(enriched_df.selectExpr("cell IS NULL", "zone").distinct()) == [
        (False, "depot:zone 0"),
        (True, "unknown"),
    ]
    features_df = truck_day_features(enriched_df).select(
        "unique_cells_visited", "dwell_unknown_pings"
    )
    assert rows(features_df) == [(3, 2)]
