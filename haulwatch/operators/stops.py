"""Analysis of stops at unknown locations: truck encounters, nearest zones and site clusters."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from haulwatch.functions.clock import minutes, minutes_between, period_index
from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.geo import (
    EARTH_RADIUS_KM,
    cube,
    nearby_cube_keys,
    great_circle_km,
)
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, disk
from haulwatch.operators.graphs import connected_components
from haulwatch.operators.joins import many_to_many_join, lookup_join
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.sources.workspace import materialize

# Performance tuning only; these values do not affect the results.
_MEETING_PERIOD_MINUTES = 30
_FIRST_SEARCH_KM = 8.0
_SEARCH_GROWTH = 2


def truck_encounters(
    stops: DataFrame, max_km: float = 0.2, min_minutes: int = 5
) -> DataFrame:
    """Find pairs of stops by different trucks that are close together and overlap in time.

    The join key is the spatial and time bucket of the later arrival, so each pair is found once
    and a stop is compared only with nearby, concurrent stops. Skewed keys are split into shards.
    """
    stops = materialize(
        stops.filter(f"ended_at - started_at >= {minutes(min_minutes)}").selectExpr(
            "struct(truck_id, started_at, ended_at, lat, lon) AS stop"
        ),
        "stops",
    )
    arrivals = stops.select(
        *aliased_columns(
            later="stop",
            cube=cube("stop.lat", "stop.lon", max_km),
            period=period_index("stop.started_at", _MEETING_PERIOD_MINUTES),
        )
    )
    period_bounds = ", ".join(
        period_index(ts_expr, _MEETING_PERIOD_MINUTES)
        for ts_expr in ("stop.started_at", f"stop.ended_at - {minutes(min_minutes)}")
    )
    candidate_stops = stops.selectExpr(
        "stop", f"explode({nearby_cube_keys('stop.lat', 'stop.lon', max_km)}) AS cube"
    ).selectExpr(
        "stop AS earlier", "cube", f"explode(sequence({period_bounds})) AS period"
    )

    overlap_end = "least(earlier.ended_at, later.ended_at)"
    return (
        many_to_many_join(arrivals, candidate_stops, ["cube", "period"], "later")
        .filter(f"""earlier.truck_id != later.truck_id
            AND (earlier.started_at, earlier.truck_id) < (later.started_at, later.truck_id)
            AND {overlap_end} - later.started_at >= {minutes(min_minutes)}""")
        .select(
            *aliased_columns(
                truck_a="least(earlier, later).truck_id",
                started_a="least(earlier, later).started_at",
                truck_b="greatest(earlier, later).truck_id",
                started_b="greatest(earlier, later).started_at",
                met_at="later.started_at",
                overlap_minutes=minutes_between("later.started_at", overlap_end),
                distance_km=great_circle_km(
                    "earlier.lat", "earlier.lon", "later.lat", "later.lon"
                ),
            )
        )
        .filter(f"distance_km <= {double(max_km)}")
    )


def encounter_groups(encounters: DataFrame) -> DataFrame:
    """Return one row per truck in the encounter graph, with its connected component."""
    edges = materialize(
        encounters.groupBy(*aliased_columns(a="truck_a", b="truck_b")).agg(
            *aliased_columns(meetings="count(*)")
        ),
        "meetings",
    )
    # Assign each edge's encounters to one endpoint to avoid double counting in group totals.
    members = (
        edges.selectExpr("stack(2, a, meetings, b, 0L) AS (truck_id, meetings)")
        .groupBy("truck_id")
        .agg(*aliased_columns(meetings="sum(meetings)", n_partners="count(*)"))
        .join(connected_components(edges).toDF("truck_id", "group_id"), "truck_id")
    )
    group_stats = members.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*)", group_encounters="sum(meetings)")
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        "truck_id", "group_id", "group_size", "group_encounters", "n_partners"
    )


def site_clusters(
    stops: DataFrame, min_stops: int = 2, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Find recurring stop locations by clustering adjacent cells that contain stops."""
    return summarise_clusters(with_cluster_ids(stops, grid), min_stops)


def with_cluster_ids(stops: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Add each stop's ``cell`` and ``cluster_id``, the smallest cell id in its cluster."""
    stops = materialize(
        stops.select("*", *aliased_columns(cell=grid.cell("lat", "lon"))), "stops"
    )
    cells = stops.select("cell").distinct()
    edges = (
        cells.selectExpr("cell AS a", f"explode({disk('cell', 1)}) AS b")
        .filter("a < b")
        .join(cells.toDF("b"), "b", "left_semi")
    )
    components = connected_components(edges).toDF("cell", "patch")
    clustered_stops = lookup_join(stops, components, ["cell"], "left")
    return clustered_stops.selectExpr(
        "* EXCEPT (patch)", "nvl(patch, cell) AS cluster_id"
    )


def summarise_clusters(clustered_stops: DataFrame, min_stops: int = 2) -> DataFrame:
    """Compute the size, usage and centroid of each cluster with at least ``min_stops`` stops."""
    return (
        clustered_stops.groupBy("cluster_id")
        .agg(
            *aliased_columns(
                n_cells="count(DISTINCT cell)",
                n_stops="count(*)",
                n_trucks="count(DISTINCT truck_id)",
                n_dates="count(DISTINCT date(started_at))",
                total_minutes="sum(minutes)",
                lat="avg(lat)",
                lon="avg(lon)",
            )
        )
        .filter(f"n_stops >= {min_stops}")
    )


def with_nearest_zone(stops: DataFrame, places: DataFrame) -> DataFrame:
    """Add the nearest authorized zone's ``zone_id``, ``zone_name`` and ``distance_km``.

    Each stop is first compared with the zones within a small radius. Unmatched stops are retried
    with a growing radius that eventually covers the globe, so the result is exact.
    """
    zones = places.filter("NOT restricted")
    can_broadcast = fits_broadcast(zones, fan_out=8)
    distance_expr = great_circle_km("lat", "lon", "zone.lat", "zone.lon")
    nearest_expr = f"""array_min(transform(nearby, zone ->
        struct({distance_expr} AS distance_km, zone.zone_id, zone.zone_name)))"""
    unmatched_stops = stops
    radius_km = _FIRST_SEARCH_KM
    matched_dfs = []
    while True:
        zones_by_cube = (
            zones.selectExpr(
                "*", f"explode({nearby_cube_keys('lat', 'lon', radius_km)}) AS cube"
            )
            .groupBy("cube")
            .agg(
                *aliased_columns(
                    nearby="collect_list(struct(zone_id, zone_name, lat, lon))"
                )
            )
        )
        indexed_stops = unmatched_stops.select(
            "*", *aliased_columns(cube=cube("lat", "lon", radius_km))
        )
        candidates = materialize(
            lookup_join(indexed_stops, zones_by_cube, ["cube"], "left", can_broadcast)
            .select(*stops.columns, *aliased_columns(nearest=nearest_expr))
            .select(
                *stops.columns,
                "nearest.zone_id",
                "nearest.zone_name",
                "nearest.distance_km",
            ),
            "nearest",
        )
        within_radius = f"(distance_km <= {double(radius_km)}) IS TRUE"
        unmatched_stops = candidates.filter(f"NOT ({within_radius})").select(
            *stops.columns
        )
        if radius_km >= math.pi * EARTH_RADIUS_KM or unmatched_stops.isEmpty():
            return reduce(DataFrame.unionByName, matched_dfs, candidates)
        matched_dfs.append(candidates.filter(within_radius))
        radius_km *= _SEARCH_GROWTH
