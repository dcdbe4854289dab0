"""Sessionize tracks into episodes: incidents, stops, visits and off-hours trips.

Unlike the daily ping counts, episodes have a start time and a duration, and can span midnight.
"""

from pyspark.sql import DataFrame

from haulwatch.functions.clock import minutes_between
from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.enrich import ZONE_LABEL, is_off_hours, is_stationary
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.operators.slices import find_state_runs
from haulwatch.operators.tracks import MAX_GAP_MINUTES, POSITION_COLUMNS
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules

MIN_STAY_MINUTES = 10

_DURATION = minutes_between("started_at", "ended_at")


def restricted_incidents(
    tracks: DataFrame, index: ZoneIndex, places: DataFrame
) -> DataFrame:
    """Return one row per continuous stay in a restricted zone, with a message for the operator."""
    message = f"""format_string('Entered %s at %s for %.0f min',
        zone_name, substr(string(started_at), 1, 16), {_DURATION})"""
    incidents = find_state_runs(index.locate(tracks), "restricted_id", MAX_GAP_MINUTES)
    return _with_zone(incidents, places.filter("restricted")).selectExpr(
        "truck_id",
        "started_at AS entered_at",
        "ended_at AS left_at",
        "zone_id",
        "zone_name",
        f"{_DURATION} AS minutes",
        "n_pings",
        f"{message} AS message",
    )


def unknown_stops(
    tracks: DataFrame,
    index: ZoneIndex,
    min_minutes: int = MIN_STAY_MINUTES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each sustained stop outside all authorized zones, with its mean ping position."""
    stop_state = f"if(authorized_id IS NULL AND {is_stationary(rules)}, true, NULL)"
    return find_state_runs(
        index.locate(tracks), stop_state, MAX_GAP_MINUTES, min_minutes, POSITION_COLUMNS
    ).selectExpr(
        "truck_id",
        "started_at",
        "ended_at",
        f"{_DURATION} AS minutes",
        "n_pings",
        "latitude / n_pings AS lat",
        "longitude / n_pings AS lon",
    )


def zone_visits(
    tracks: DataFrame,
    index: ZoneIndex,
    places: DataFrame,
    min_minutes: int = MIN_STAY_MINUTES,
) -> DataFrame:
    """Return authorized-zone visits lasting at least ``min_minutes``, numbered per truck.

    A truck's visits have a minimum duration and never overlap, so their count is bounded by the
    time range regardless of ping volume. A window partitioned only by truck is therefore safe.
    """
    visits = find_state_runs(
        index.locate(tracks), "authorized_id", MAX_GAP_MINUTES, min_minutes
    )
    return _with_zone(visits, places.filter("NOT restricted")).selectExpr(
        "truck_id",
        "started_at AS arrived_at",
        "ended_at AS left_at",
        "bigint(row_number() OVER (PARTITION BY truck_id ORDER BY started_at)) AS visit_no",
        "zone_id",
        "zone_name",
        "zone_type",
        f"{_DURATION} AS minutes",
        "n_pings",
    )


def off_hours_trips(
    tracks: DataFrame,
    index: ZoneIndex,
    max_gap_minutes: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group pings outside working hours into trips, ignoring stationary pings."""
    moving_pings = tracks.filter(
        f"{is_off_hours('hour(ts)', rules)} AND NOT {is_stationary(rules)}"
    )
    trip_pings = index.locate(moving_pings).select(
        "truck_id", "ts", *POSITION_COLUMNS, *aliased_columns(zone=ZONE_LABEL)
    )
    return (
        find_state_runs(
            trip_pings, "true", max_gap_minutes, ends=["zone"], with_km=True
        )
        .filter(f"n_pings > {rules.max_off_hours_pings}")
        .selectExpr(
            "truck_id",
            "started_at",
            "ended_at",
            "n_pings",
            "km",
            "first_zone AS start_zone",
            "last_zone AS end_zone",
        )
    )


def _with_zone(zone_runs: DataFrame, places: DataFrame) -> DataFrame:
    zone_lookup = places.select("zone_id", "zone_name", "zone_type")
    keyed_runs = zone_runs.withColumnRenamed("state", "zone_id")
    return lookup_join(
        keyed_runs, zone_lookup, ["zone_id"], is_small=fits_broadcast(zone_lookup)
    )
