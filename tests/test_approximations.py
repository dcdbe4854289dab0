"""Brute-force checks that approximate and heuristic results stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from haulwatch import HexGrid
from haulwatch.functions.columns import aliased_columns
from haulwatch.functions.geo import METRES_PER_DEGREE
from haulwatch.operators import similarity
from haulwatch.operators.shared_ids import split_shared_tracks
from haulwatch.operators.sizing import SLICE_ROWS
from haulwatch.plans.fleet import Fleet
from haulwatch.plans.registry import get_duckdb_queries
from tests.support import at, rows, run_sql, seconds, settings

DAY_KEY = ["truck_id", "date"]


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir / request.param


def run_reference_query(input_dir, query_name) -> pd.DataFrame:
    return run_sql(input_dir, get_duckdb_queries()[query_name]).to_pandas()


def chord_error(points: np.ndarray) -> float:
    """Return the maximum distance from any point to the segment joining the first and last.

    Points are represented as complex numbers.
    """
    offsets = points - points[0]
    chord = points[-1] - points[0]
    fractions = np.clip(
        (offsets * chord.conjugate()).real / (abs(chord) ** 2 or 1), 0, 1
    )
    return np.abs(offsets - fractions * chord).max()


def min_points_required(points: np.ndarray) -> int:
    counts = [1]
    for end in range(1, len(points)):
        starts = sorted(range(end), key=counts.__getitem__)
        counts.append(
            1
            + next(counts[s] for s in starts if chord_error(points[s : end + 1]) <= 50)
        )
    return counts[-1]


def path(truck_id, points):
    lats = points.imag / METRES_PER_DEGREE
    lons = points.real / HexGrid().metres_per_lon_degree
    return [
        (truck_id, at("00:00") + seconds(n), *pos)
        for n, pos in enumerate(zip(lats, lons))
    ]


def test_finds_best_match_among_thousands_of_similar_days(spark):
    # All days share 30 locations. Anomalous day 0 has no others, day 1 has one, and the rest two.
    extra = (
        "CASE id WHEN 0 THEN array() WHEN 1 THEN array(30) ELSE array(31, 40 + id) END"
    )
    days = spark.range(3000).selectExpr(
        "id", "string(id) AS truck_id", "DATE '2025-03-17' AS date"
    )
    tracks = days.selectExpr(
        "*", f"explode(concat(sequence(0L, 29), {extra})) AS n"
    ).select(
        "truck_id",
        *aliased_columns(
            ts="date::timestamp_ntz", latitude="n div 60 / 5", longitude="n % 60 / 5"
        ),
    )
    matches = similarity.similar_normal_days(
        tracks, days.selectExpr("*", "id = 0 AS is_anomaly")
    )
    assert rows(matches.select("match_no", "match_truck_id")) == [
        (1, "1"),
        (2, "10"),
        (3, "100"),
    ]


def test_splits_trucks_sharing_an_id_regardless_of_slice_size(spark, data_dir):
    pings = Fleet(spark, data_dir / "sf0.01").tracks.where(
        "truck_id RLIKE '^TRK-00000.$'"
    )
    shared_id_pings = pings.selectExpr(
        "'shared' AS truck_id", "* EXCEPT (truck_id, n_copies)"
    )
    ground_truth = pings.selectExpr("truck_id AS sender", "ts", "latitude", "longitude")
    result = split_shared_tracks(shared_id_pings)
    with settings(spark, {SLICE_ROWS: 125}):
        assert rows(split_shared_tracks(shared_id_pings)) == rows(result)
    result = result.join(ground_truth, ["ts", "latitude", "longitude"]).toPandas()
    assert len(result) == pings.count()

    result = result.sort_values("ts").assign(date=result.ts.dt.date)

    def compute_agreement(group_col: str, label_col: str) -> float:
        next_labels = result.groupby([group_col, "date"])[label_col].shift(-1).dropna()
        return (next_labels == result[label_col][next_labels.index]).mean()

    assert compute_agreement("vehicle_id", "sender") >= 0.95
    assert compute_agreement("sender", "vehicle_id") >= 0.95


def test_split_preserves_all_pings_when_vehicles_report_simultaneously(spark):
    sender, ping_index = "(id div 12)", "(id % 12)"
    pings = spark.range(600 * 12).select(
        *aliased_columns(
            truck_id="'shared'",
            ts=f"TIMESTAMP_NTZ '2025-03-17 08:00' + {ping_index} * INTERVAL 5 MINUTES",
            latitude=f"40 + {sender} / 20",
            longitude="2D",
            speed_kmh="0D",
            received_at="ts + pmod(hash(id), 600) * INTERVAL 1 SECOND",
        )
    )
    with settings(spark, {SLICE_ROWS: 1000}):
        result = split_shared_tracks(pings)
    vehicles = result.groupBy("vehicle_id", "latitude").count()
    assert rows(
        vehicles.groupBy("count").agg(*aliased_columns(n_vehicles="count(*)"))
    ) == [(12, 600)]


def test_split_assigns_unique_ids_to_60k_staggered_vehicles(spark):
    # Every other vehicle drives north at 60 km/h, so many of them cross tile boundaries.
    sender = "(id div 4)"
    ping_index = "(id % 4)"
    moving = "(id div 4 % 2)"
    offset_seconds = f"{sender} * 7919 % 50000 + {ping_index} * (300 - 180 * {moving})"
    pings = spark.range(60_000 * 4).select(
        *aliased_columns(
            truck_id="'shared'",
            ts=f"TIMESTAMP_NTZ '2025-03-17 06:00' + ({offset_seconds}) * INTERVAL 1 SECOND",
            latitude=f"{sender} div 300 / 2.5D + {moving} * {ping_index} * 2000 / {METRES_PER_DEGREE}D",
            longitude=f"{sender} % 300 / 2",
            speed_kmh=f"60D * {moving}",
            received_at="ts",
        )
    )
    vehicles = split_shared_tracks(pings).groupBy("vehicle_id")
    stats = vehicles.agg(
        *aliased_columns(n_fixes="count(*)", width="max(longitude) - min(longitude)")
    )
    assert rows(stats.groupBy("n_fixes", "width").count()) == [(4, 0.0, 60_000)]


def test_split_handles_boundary_and_nonstandard_reporting_intervals(spark):
    intervals = [57, 63, 116, 123, 150, 177, 183, 184]
    sender, ping_index = "int(id div 15)", "(id % 15)"
    elapsed = f"({ping_index} * array({', '.join(map(str, intervals))})[{sender}])"
    pings = spark.range(len(intervals) * 15).select(
        *aliased_columns(
            truck_id="'shared'",
            ts=f"TIMESTAMP_NTZ '2025-03-17 08:00' + ({sender} + {elapsed}) * INTERVAL 1 SECOND",
            latitude=f"48 + {elapsed} * 10 / {METRES_PER_DEGREE}D",
            longitude=f"double({sender})",
            speed_kmh="36D",
            received_at="ts",
        )
    )
    vehicles = split_shared_tracks(pings).groupBy("vehicle_id", "longitude").count()
    assert rows(vehicles.drop("vehicle_id")) == [
        (float(n), 15) for n in range(len(intervals))
    ]
