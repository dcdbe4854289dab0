"""Tests for restricted-zone passages interpolated between consecutive pings."""

import datetime
import math
from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from haulwatch.plans import episodes
from haulwatch.plans.common_sql import plane_x, plane_y
from haulwatch.plans.movement_sql import CLEAN_TRACKS
from haulwatch.plans.zones_sql import PLACES
from tests.support import at, rows, run_sql

TRACKS_SQL = f"SELECT truck_id, ts, {plane_x('longitude')}, {plane_y('latitude')} FROM ({CLEAN_TRACKS})"
RESTRICTED_ZONES_SQL = f"""SELECT zone_id, zone_name, {plane_x("lon")}, {plane_y("lat")}, radius_km * 1000
    FROM ({PLACES}) WHERE restricted AND isfinite(radius_km) AND radius_km >= 0"""


def find_intervals_in_zone(track, centre, radius):
    """Yield (entry time, exit time, minimum distance to the centre) for each segment in the zone.

    Times are in seconds, relative to the same origin as ``track``.
    """
    for (start, a), (end, b) in pairwise(track):
        offset = a - centre
        delta = b - a
        duration = end - start
        if duration > 900 or abs(delta) / duration * 3.6 > 150:
            continue
        proj = -(offset / delta).real if delta else 0
        min_dist = abs(offset + min(max(proj, 0), 1) * delta)
        if min_dist <= radius:
            half_chord = (
                math.sqrt(radius**2 - abs(offset + proj * delta) ** 2) / abs(delta)
                if delta
                else 1
            )
            entry_s = start + (proj - half_chord) * duration
            exit_s = start + (proj + half_chord) * duration
            yield max(entry_s, start), (
                end if proj + half_chord >= 1 else exit_s
            ), min_dist


def brute_force_passages(folder):
    zones = rows(run_sql(folder, RESTRICTED_ZONES_SQL))
    for truck_id, pings in groupby(rows(run_sql(folder, TRACKS_SQL)), itemgetter(0)):
        pings = list(pings)
        base_ts = pings[0][1].replace(microsecond=0)
        track = [
            ((ts - base_ts).total_seconds(), complex(x, y)) for _, ts, x, y in pings
        ]
        for zone_id, name, x, y, radius in zones:
            merged = []
            for start, end, min_dist in find_intervals_in_zone(
                track, complex(x, y), radius
            ):
                if merged and merged[-1][1] == start:
                    start, _, prev_min_dist = merged.pop()
                    min_dist = min(min_dist, prev_min_dist)
                merged.append((start, end, min_dist))
            for start, end, min_dist in merged:
                entry_ts = base_ts + datetime.timedelta(seconds=int(start))
                n_pings = sum(start <= time <= end for time, _ in track)
                if end - start >= 1:
                    yield truck_id, zone_id, entry_ts, name, (
                        end - start
                    ) / 60, n_pings, min_dist


def assert_passages(spark, folder, expected):
    actual = rows(episodes.restricted_passages(spark, folder))
    assert [row[:4] for row in actual] == [row[:4] for row in expected] != []
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], abs=1e-6) for row in expected
    ]


def test_passages_match_brute_force_on_sample_data(spark, data_dir):
    assert_passages(
        spark, data_dir / "sf0.001", sorted(brute_force_passages(data_dir / "sf0.001"))
    )


def test_passages_match_brute_force_on_edge_cases_with_small_slices(
    spark, awkward_dir, as_if_huge
):
    assert_passages(spark, awkward_dir, sorted(brute_force_passages(awkward_dir)))
