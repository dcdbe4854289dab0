"""Planned route legs, route deviation and plan adherence metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.geo import great_circle_km, is_valid_position
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.operators.enrich import is_stationary
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.slices import with_time_slices
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY

# Planning assumptions: mean urban speed, ping interval, and minimum duration and pings per leg.
PLANNING_KMH = 35
MINUTES_PER_PING = 2
MIN_LEG_MINUTES = 10
MIN_LEG_PINGS = 5

# Approximate per-ping cost of the longest common subsequence (LCS) update, relative to a sort.
_LCS_ROW_COST = 25


def current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest plan per truck and date, with the ``waypoints`` at valid positions."""
    recency_rank = (
        "row_number() OVER (PARTITION BY truck_id, plan_date ORDER BY plan_id DESC)"
    )
    waypoints = f"nvl(filter(stops, stop -> {is_valid_position('stop.lat', 'stop.lon')}), array())"
    return (
        plans.select("*", *aliased_columns(age=recency_rank))
        .filter("age = 1")
        .select(
            "plan_id", "truck_id", "plan_date", *aliased_columns(waypoints=waypoints)
        )
    )


def with_leg_estimates(legs: DataFrame) -> DataFrame:
    """Add ``km``, ``expected_minutes`` and ``expected_pings`` based on each leg's endpoints."""
    return legs.selectExpr(
        "*",
        f"{great_circle_km('from_lat', 'from_lon', 'to_lat', 'to_lon')} AS km",
        f"int(greatest({MIN_LEG_MINUTES}, floor(km / {PLANNING_KMH} * 60))) AS expected_minutes",
        f"greatest({MIN_LEG_PINGS}, int(expected_minutes / {MINUTES_PER_PING})) AS expected_pings",
    )


def route_legs(latest_plans: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive waypoints in a plan, with endpoints and estimates."""
    waypoint_pairs = """arrays_zip(
        slice(waypoints, 1, size(waypoints) - 1), slice(waypoints, 2, size(waypoints) - 1))"""
    legs = (
        latest_plans.filter("size(waypoints) > 1")
        .selectExpr(
            "plan_id",
            "truck_id",
            "plan_date",
            f"posexplode({waypoint_pairs}) AS (pos, ends)",
        )
        .selectExpr(
            "plan_id",
            "pos + 1 AS leg_no",
            "truck_id",
            "plan_date",
            "ends.`0`.zone_name AS origin",
            "ends.`1`.zone_name AS destination",
            "ends.`0`.lat AS from_lat",
            "ends.`0`.lon AS from_lon",
            "ends.`1`.lat AS to_lat",
            "ends.`1`.lon AS to_lon",
        )
    )
    return with_leg_estimates(legs)


def densify_legs(legs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Interpolate ``expected_pings`` evenly spaced points per leg, including both endpoints."""
    progress = "(point_no / greatest(expected_pings - 1, 1))"
    return (
        legs.filter("expected_pings > 0")
        .selectExpr("*", "explode(sequence(0, expected_pings - 1)) AS point_no")
        .selectExpr(
            *keep,
            "plan_id",
            "leg_no",
            "point_no",
            f"from_lat + {progress} * (to_lat - from_lat) AS lat",
            f"from_lon + {progress} * (to_lon - from_lon) AS lon",
        )
    )


def route_deviation(
    tracks: DataFrame,
    latest_plans: DataFrame,
    off_route_m: float = 2000,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Aggregate the distance from each ping to the nearest planned leg, per planned truck-day.

    Each plan's legs are held in a single array, so pings are joined once with no row fan-out.
    """
    vertices = f"transform(waypoints, w -> struct({grid.x('w.lon')} AS x, {grid.y('w.lat')} AS y))"
    legs = """array_distinct(transform(slice(corners, 2, size(corners)), (corner, i) ->
        struct(corner.x, corner.y,
               corners[i].x - corner.x AS dx, corners[i].y - corner.y AS dy)))"""
    routes = (
        latest_plans.filter("size(waypoints) > 1")
        .select(
            "plan_id", "truck_id", *aliased_columns(date="plan_date", corners=vertices)
        )
        .select("plan_id", *DAY_KEY, *aliased_columns(legs=legs))
    )
    leg_fraction = """least(1, greatest(0, try_divide(
        (x - leg.x) * leg.dx + (y - leg.y) * leg.dy, leg.dx * leg.dx + leg.dy * leg.dy)))"""
    squared_distance = f"pow(x - leg.x - {leg_fraction} * leg.dx, 2) + pow(y - leg.y - {leg_fraction} * leg.dy, 2)"
    is_off_route = f"deviation > {double(off_route_m)}"
    projected = tracks.select(
        "truck_id",
        "ts",
        *aliased_columns(date="date(ts)", x=grid.x("longitude"), y=grid.y("latitude")),
    )
    return (
        lookup_join(projected, routes, DAY_KEY)
        .select(
            "*",
            *aliased_columns(
                deviation=f"sqrt(array_min(transform(legs, leg -> {squared_distance})))"
            ),
        )
        .groupBy(*DAY_KEY, "plan_id")
        .agg(
            *aliased_columns(
                n_pings="count(*)",
                off_route_pings=f"count_if({is_off_route})",
                first_off_route_at=f"min(ts) FILTER (WHERE {is_off_route})",
                mean_deviation_m="avg(deviation)",
                max_deviation_m="max(deviation)",
            )
        )
    )


def plan_adherence(
    tracks: DataFrame,
    latest_plans: DataFrame,
    visit_radius_km: float = 0.5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the waypoints the truck stopped at per plan, both in total and in planned order.

    The in-order count is the length of the longest common subsequence (LCS) of waypoints and
    stationary pings. To avoid processing a large truck-day in one task, each time slice is reduced
    to a small matrix, where ``gains[i][j]`` is the slice's LCS length for waypoints i to j - 1.
    Merging the matrices in time order gives the exact result.
    """
    plans = latest_plans.filter("size(waypoints) > 0").selectExpr(
        "plan_id",
        "truck_id",
        "plan_date",
        "waypoints",
        "size(waypoints) AS n_waypoints",
    )
    progress = _merge_slices(
        _with_gains(_waypoint_hits_per_slice(tracks, plans, visit_radius_km, rules))
    )
    status = """CASE WHEN n_pings = 0 THEN 'silent'
        WHEN n_in_order = n_waypoints THEN 'followed' ELSE 'departed' END"""
    return (
        plans.drop("waypoints")
        .join(progress.drop("n_waypoints"), "plan_id", "left")
        .fillna(0, ["n_pings", "n_reached", "n_in_order"])
        .select("*", *aliased_columns(status=status))
    )


def _waypoint_hits_per_slice(
    tracks: DataFrame, plans: DataFrame, visit_radius_km: float, rules: Rules
) -> DataFrame:
    """Collect waypoint indices near each stationary ping into ordered ``calls`` per plan and slice."""
    is_nearby = f"{great_circle_km('latitude', 'longitude', 'w.lat', 'w.lon')} <= {double(visit_radius_km)}"
    waypoint_hits = f"""if({is_stationary(rules)},
        array_compact(transform(waypoints, (w, i) -> if({is_nearby}, i, NULL))), NULL)"""
    ordered_hits = "sort_array(collect_list(struct(ts, served)) FILTER (WHERE size(served) > 0)).served"
    sliced = with_time_slices(tracks, period_minutes=24 * 60, row_cost=_LCS_ROW_COST)
    dated_pings = sliced.withColumn("plan_date", to_date("ts"))
    return (
        lookup_join(dated_pings, plans, ["truck_id", "plan_date"])
        .select(
            "plan_id",
            "n_waypoints",
            "slice_no",
            "ts",
            *aliased_columns(served=waypoint_hits),
        )
        .groupBy("plan_id", "n_waypoints", "slice_no")
        .agg(*aliased_columns(n_pings="count(*)", calls=ordered_hits))
    )


def _with_gains(slices: DataFrame) -> DataFrame:
    # chain[j] is the LCS length for waypoints start to j - 1, or null when j < start.
    lcs_update = """transform(chain, (longest, j) -> greatest(longest,
        array_max(transform(served, waypoint -> if(waypoint < j, chain[waypoint] + 1, NULL)))))"""
    lcs_from_start = f"""aggregate(calls,
        transform(sequence(0, n_waypoints), j -> if(j >= start, 0, NULL)),
        (chain, served) -> {lcs_update})"""
    # A plan's first slice has no predecessor, so it only needs LCS lengths from waypoint 0.
    is_first = "slice_no = min(slice_no) OVER (PARTITION BY plan_id)"
    gains = f"transform(sequence(0, if(is_first, 0, n_waypoints)), start -> {lcs_from_start})"
    return slices.select("*", *aliased_columns(is_first=is_first)).select(
        "*", *aliased_columns(gains=gains)
    )


def _merge_slices(slices: DataFrame) -> DataFrame:
    merged_lcs_lengths = """aggregate(
        sort_array(collect_list(struct(slice_no, gains))).gains,
        array_repeat(0, n_waypoints + 1),
        (chain, gains) -> transform(chain, (longest, j) ->
            array_max(transform(gains, (gain, start) -> chain[start] + gain[j]))))"""
    reached_waypoints = (
        "array_distinct(flatten(collect_list(array_distinct(flatten(calls)))))"
    )
    return slices.groupBy("plan_id", "n_waypoints").agg(
        *aliased_columns(
            n_pings="sum(n_pings)",
            n_reached=f"size({reached_waypoints})",
            n_in_order=f"array_max({merged_lcs_lengths})",
        )
    )
