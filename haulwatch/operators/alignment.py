"""Align tracks to plans with dynamic time warping (DTW). Unlike route distance, it uses order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr

from haulwatch.functions import warping
from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.routes import densify_legs, route_legs
from haulwatch.operators.sizing import shuffle_partitions
from haulwatch.operators.slices import with_time_slices
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

# Approximate cost of aligning a ping, relative to sorting it.
_ALIGNMENT_ROW_COST = 10
# Building a crossing table costs one alignment pass over its pings per this many plan points,
# and its size is quadratic in the number of plan points.
_POINTS_PER_PASS = 8
_MAX_TABLE_POINTS = 500

_SLICE_KEY = ["plan_id", "slice_no"]


def align_routes(
    tracks: DataFrame,
    current_plans: DataFrame,
    grid: HexGrid = DEFAULT_GRID,
    fan_in: int = 32,
) -> DataFrame:
    """Compute the DTW cost between pings and plan points for each planned truck-day with pings.

    The cost is the total distance over all aligned pairs, computed for the forward and reversed
    plan. A route driven backwards has a lower ``reverse_cost_m``, and skipped or extra rounds raise
    both costs. ``deviation_m`` is the forward cost divided by the total number of pings and plan
    points. The warping window is unconstrained.

    High-volume days are split into time slices. Where it is faster, the slices are reduced in
    parallel to crossing cost tables, which are tree-merged ``fan_in`` at a time. This bounds how
    much of such a day any task processes, regardless of its ping count.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    plans = materialize(_planned_points(current_plans, grid), "planned-points")
    sliced = with_time_slices(
        tracks, period_minutes=24 * 60, row_cost=_ALIGNMENT_ROW_COST
    )
    pings = _collect_sorted_points("ts", grid.x("longitude"), grid.y("latitude"))
    pings_by_slice = sliced.groupBy(
        "truck_id", *aliased_columns(date="date(ts)"), "slice_no"
    ).agg(*aliased_columns(n_pings="count(*)", pings=pings))
    days = plans.drop("points")
    slices = materialize(pings_by_slice.join(days, DAY_KEY).drop(*DAY_KEY), "stretches")
    header_rows = plans.select("plan_id", "points").join(slices, "plan_id", "left_semi")
    costs = (
        header_rows.unionByName(
            _with_crossing_tables(slices, plans, fan_in), allowMissingColumns=True
        )
        .repartition(shuffle_partitions(tracks), "plan_id")
        .sortWithinPartitions("plan_id", asc_nulls_first("slice_no"))
        .mapInArrow(warping.fold_stretches, warping.COSTS_SCHEMA)
    )
    return days.join(costs, "plan_id").selectExpr(
        *DAY_KEY,
        "plan_id",
        "n_pings",
        "n_plan_points",
        "forward_cost_m",
        "reverse_cost_m",
        "forward_cost_m / (n_pings + n_plan_points) AS deviation_m",
    )


def _planned_points(current_plans: DataFrame, grid: HexGrid) -> DataFrame:
    points = _collect_sorted_points("leg_no, point_no", grid.x("lon"), grid.y("lat"))
    return (
        densify_legs(route_legs(current_plans), keep=["truck_id", "plan_date"])
        .groupBy("truck_id", "plan_date", "plan_id")
        .agg(*aliased_columns(n_plan_points="count(*)", points=points))
        .withColumnRenamed("plan_date", "date")
    )


def _collect_sorted_points(order_by: Sql, x: Sql, y: Sql) -> Sql:
    return f"sort_array(collect_list(struct({order_by}, struct({x} AS x, {y} AS y) AS at))).at"


def _with_crossing_tables(
    slices: DataFrame, plans: DataFrame, fan_in: int
) -> DataFrame:
    """Replace a day's slices with at most ``fan_in`` crossing tables where that is faster."""
    skewed_plans = (
        slices.filter(f"n_plan_points <= {_MAX_TABLE_POINTS}")
        .groupBy("plan_id", "n_plan_points")
        .agg(*aliased_columns(n_stretches="count(*)"))
        .filter(f"n_stretches > greatest(n_plan_points / {_POINTS_PER_PASS}, 1)")
    )
    n_tables = skewed_plans.agg(F.max("n_stretches")).first()[0]
    if not n_tables:
        return slices
    points = materialize(
        plans.select("plan_id", "points").join(skewed_plans, "plan_id", "semi"), "busy"
    )
    skewed_slices, other_slices = (
        lookup_join(slices, points.select("plan_id"), ["plan_id"], how)
        for how in ("left_semi", "left_anti")
    )
    slice_index = "row_number() OVER (PARTITION BY plan_id ORDER BY slice_no) - 1L"
    numbered = skewed_slices.join(
        skewed_slices.select(*_SLICE_KEY, *aliased_columns(number=slice_index)),
        _SLICE_KEY,
    )
    n_partitions = shuffle_partitions(slices)
    tables = (
        lookup_join(numbered, points, ["plan_id"])
        .selectExpr("plan_id", "number AS slice_no", "n_pings", "pings", "points")
        .repartition(n_partitions, *_SLICE_KEY)
        .mapInArrow(warping.crossing_tables, warping.COST_TABLES_SCHEMA)
    )
    while n_tables > fan_in:
        merge_keys = {
            "order": col("slice_no"),
            "slice_no": expr(f"slice_no div {fan_in}"),
        }
        tables = (
            tables.withColumns(merge_keys)
            .repartition(n_partitions, *_SLICE_KEY)
            .sortWithinPartitions(*_SLICE_KEY, "order")
            .mapInArrow(warping.join_tables, warping.COST_TABLES_SCHEMA)
        )
        n_tables = math.ceil(n_tables / fan_in)
    return other_slices.unionByName(tables, allowMissingColumns=True)
