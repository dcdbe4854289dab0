import math

import pytest

from haulwatch import Rules
from haulwatch.operators import zones
from haulwatch.operators.enrich import enrich_pings, with_ping_flags
from haulwatch.operators.features import truck_day_features
from tests.support import at, make_df, records, rows

HERE = (48.8, 2.3)
THERE = (48.9, 2.5)
NOWHERE = (47.0, 1.0)
NOON = at("12:00")


def places(spark, *zone_specs):
    """Build zones from (list_name, name, position, radius) tuples, assigning IDs in order."""
    zone_rows = [
        (zone_id, 1, list_name, name, "kind", *position, radius)
        for zone_id, (list_name, name, position, radius) in enumerate(zone_specs)
    ]
    return zones.select_valid_places(make_df(spark, zone_rows, "zones"))


def enrich(spark, pings, *zone_specs):
    index = zones.ZoneIndex.build(places(spark, *zone_specs))
    return enrich_pings(make_df(spark, pings, "gps_pings"), index)


def test_first_authorized_and_last_restricted_zone_take_precedence(spark):
    enriched = enrich(
        spark,
        [("T", NOON, *HERE)],
        ("quarries", "lesser id, later list", HERE, None),
        ("depot", "a: first", HERE, None),
        ("depot", "second", HERE, None),
        ("restricted_zones", "earlier", HERE, 0.5),
        ("restricted_zones", "last", HERE, 0.5),
    )
    assert rows(enriched.select("zone", "zone_type", "restricted_violation")) == [
        ("kind:a: first", "kind", "last")
    ]


@pytest.mark.parametrize(
    ("radius_km", "cells"),
    [(0.99, 7), (1.0, 19), (50.0, 19), (None, 19), (math.nan, 19)],
)
def test_restricted_cover_has_one_or_two_rings_depending_on_radius(
    spark, radius_km, cells
):
    zone = places(spark, ("restricted_zones", "park", HERE, radius_km))
    assert zones.build_restricted_cover(zone).count() == cells


def test_authorized_cover_ring_count_is_configurable(spark):
    zone = places(spark, ("depot", "yard", HERE, 9.0))
    assert zones.build_authorized_cover(zone).count() == 37
    assert zones.build_authorized_cover(zone, steps=5).count() == 91


def test_preserves_incomplete_pings_and_extra_columns(spark):
    pings = make_df(spark, [(None, None, math.nan, 2.3, math.inf)], "gps_pings")
    extended = pings.selectExpr("*", "7 AS zone_id", "'x' AS `fuel.level`")
    index = zones.ZoneIndex.build(places(spark))
    assert rows(enrich_pings(extended, index)) == [
        (
            None,
            None,
            None,
            2.3,
            None,
            None,
            7,
            "x",
            None,
            "unknown",
            "unknown",
            "",
            None,
            None,
        )
    ]


def test_off_hours_flag_at_working_hour_boundaries(spark):
    times = ["06:59:59", "07:00:00", "18:59:59", "19:00:00"]
    enriched = enrich(spark, [("T", at(time)) for time in times])

    def get_off_hours_flags(rules):
        flagged = with_ping_flags(enriched, rules)
        return [
            is_off_hours
            for _, is_off_hours in rows(flagged.select("ts", "is_off_hours"))
        ]

    assert get_off_hours_flags(Rules()) == [True, False, False, True]
    assert get_off_hours_flags(Rules(first_work_hour=6, last_work_hour=17)) == [
        False,
        False,
        True,
        True,
    ]


def test_unknown_dwell_requires_low_speed_outside_authorized_zones(spark):
    pings = [(str(speed), NOON, *NOWHERE, speed) for speed in (4.9, 5.0, -1.0, None)]
    enriched = enrich(
        spark, [*pings, ("parked", NOON, *HERE, 0.0)], ("depot", "yard", HERE, None)
    )
    dwell_pings = with_ping_flags(enriched).filter("is_unknown_dwell")
    assert rows(dwell_pings.select("truck_id")) == [("-1.0",), ("4.9",)]


def test_features_aggregate_restricted_pings_across_zones_per_calendar_day(spark):
    pings = [
        ("T", NOON, *HERE, 0.1),
        ("T", NOON, *HERE, 0.2),
        ("T", at("23:59"), *THERE, None),
    ]
    enriched = enrich(
        spark,
        [*pings, ("T", at("2025-03-18 00:01"), None, None, -0.25)],
        ("restricted_zones", "z", THERE, 0.5),
        ("restricted_zones", "a", HERE, 0.5),
    )
    monday, tuesday = records(
        truck_day_features(enriched).orderBy("date").drop("truck_id", "date")
    )
    assert list(monday.values()) == [3, "z", 3, 1, 2, 2, 1, 0.2]
    assert list(tuesday.values()) == [1, None, 0, 1, 1, 0, 1, -0.3]
