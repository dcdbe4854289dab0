"""Tests for route alignment against a reference dynamic time warping (DTW) implementation."""

import datetime
import math
import random

import pytest

from haulwatch.operators.alignment import align_routes
from haulwatch.operators.routes import current_plans
from haulwatch.operators.tracks import build_clean_tracks
from haulwatch.plans import movement, movement_sql
from haulwatch.plans.common_sql import plane_x, plane_y
from tests.support import at, records, run_sql

DATE = datetime.date(2025, 3, 17)
SEQUENCES_SQL = f"""
SELECT plan_id, pings, points FROM ({movement_sql.ROUTE_DEVIATION})
JOIN (SELECT truck_id, ts::DATE AS date,
             list([{plane_x("longitude")}, {plane_y("latitude")}] ORDER BY ts) AS pings
      FROM ({movement_sql.CLEAN_TRACKS}) GROUP BY ALL) USING (truck_id, date)
JOIN (SELECT plan_id, list([{plane_x("lon")}, {plane_y("lat")}] ORDER BY leg_no, point_no) AS points
      FROM ({movement_sql.ROUTE_DENSIFY}) GROUP BY ALL) USING (plan_id)"""


def min_alignment_cost(pings, points):
    prev_row = [0] + [math.inf] * len(points)
    for ping in pings:
        row = [math.inf]
        for j, point in enumerate(points):
            row.append(
                math.dist(ping, point) + min(row[j], prev_row[j], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


def assert_optimal_alignment(spark, folder, align_fn=movement.route_alignment):
    result = align_fn(spark, folder)
    actual = {row["plan_id"]: list(row.values())[3:] for row in records(result)}
    truck_days = records(run_sql(folder, SEQUENCES_SQL))
    assert len(actual) == len(truck_days) > 0
    for plan_id, pings, points in map(dict.values, truck_days):
        cost = min_alignment_cost(pings, points)
        lengths = [len(pings), len(points)]
        expected = [
            *lengths,
            cost,
            min_alignment_cost(pings, points[::-1]),
            cost / sum(lengths),
        ]
        assert actual[plan_id] == pytest.approx(expected, rel=1e-9)
    return result


def test_alignment_is_optimal_on_sample_and_edge_case_data(
    spark, data_dir, awkward_dir
):
    assert_optimal_alignment(spark, data_dir / "sf0.001")
    assert_optimal_alignment(spark, awkward_dir)
