"""Tests comparing optimised spatial searches with brute-force reference implementations."""

import itertools
import math
import random

import pytest

from haulwatch.operators import routes, stops
from haulwatch.operators.sizing import SLICE_ROWS
from haulwatch.operators.zones import select_valid_places
from tests.support import at, make_df, rows, seconds, settings

STOPS_SCHEMA = "truck_id string, started_at timestamp_ntz, ended_at timestamp_ntz, lat double, lon double"


def km(point_a, point_b) -> float:
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def test_finds_each_encounter_once_in_dense_cluster(spark):
    rng, stop_rows = random.Random(8), []
    for truck_index in range(700):
        start = at("08:20") + seconds(60 * rng.randrange(12))
        duration = seconds(60 * rng.choice([4, 10, 12, 200]))
        position = (48.8 + rng.gauss(0, 0.001), 2.3 + rng.gauss(0, 0.001))
        stop_rows.append((f"T{truck_index:03}", start, start + duration, *position))
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(stop_rows, 2)
        if min(a[2], b[2]) - max(a[1], b[1]) >= seconds(300) and km(a[3:], b[3:]) <= 0.2
    ]
    encounters_df = stops.truck_encounters(make_df(spark, stop_rows, STOPS_SCHEMA))
    assert rows(encounters_df.select("truck_a", "truck_b")) == expected


def test_finds_nearest_zone_at_any_distance(spark):
    rng = random.Random(9)
    centres = [(48 + rng.random(), 2 + rng.random()) for _ in range(40)] * 2
    zone_rows = [
        (n, 1, "depot", "yard", "depot", *centre) for n, centre in enumerate(centres)
    ]
    positions = [
        (48.5 + rng.uniform(-3, 1) * spread, 2.5 + rng.uniform(-4, 4) * spread)
        for spread in (0.05, 0.5, 4, 40)
        for _ in range(50)
    ]
    positions_df = make_df(spark, positions, "lat double, lon double")
    places_df = select_valid_places(make_df(spark, zone_rows, "zones"))

    actual = rows(stops.with_nearest_zone(positions_df, places_df))
    assert len(actual) == len(positions)
    for *position, zone_id, _, distance in actual:
        nearest = min((km(position, centre), n) for n, centre in enumerate(centres))
        assert (distance, zone_id) == pytest.approx(nearest)

    unmatched_df = stops.with_nearest_zone(positions_df, places_df.limit(0))
    assert unmatched_df.filter("zone_id IS NULL").count() == len(positions)


@pytest.mark.parametrize("slice_rows", [100, 500_000])
def test_in_order_stop_count_matches_longest_common_subsequence(spark, slice_rows):
    """Places are 400 m apart along a line, so a ping also matches waypoints at adjacent places."""
    rng = random.Random(10)
    plans = []
    pings = []
    expected = []

    def get_position(place):
        return (48.8 + 0.0036 * place, 2.3)

    for plan_id in range(30):
        planned, visited = (
            rng.choices(range(14), k=rng.randint(1, n)) for n in (25, 40)
        )
        waypoints = [("stop", *get_position(place)) for place in planned]
        plans.append((plan_id, str(plan_id), at("00:00").date(), waypoints))
        lcs_lengths = [0] * (len(planned) + 1)
        for step, place in enumerate(visited):
            pings.append(
                (
                    str(plan_id),
                    at("07:00") + seconds(600 * step),
                    *get_position(place),
                    0.0,
                )
            )
            prev_lengths = list(lcs_lengths)
            for j, waypoint in enumerate(planned):
                is_match = abs(waypoint - place) <= 1
                lcs_lengths[j + 1] = max(
                    lcs_lengths[j], prev_lengths[j + 1], prev_lengths[j] + is_match
                )
        expected.append((plan_id, lcs_lengths[-1]))

    current_plans_df = routes.current_plans(make_df(spark, plans, "route_plans"))
    with settings(spark, {SLICE_ROWS: slice_rows}):
        adherence_df = routes.plan_adherence(
            make_df(spark, pings, "gps_pings"), current_plans_df
        )
    assert rows(adherence_df.select("plan_id", "n_in_order")) == expected
