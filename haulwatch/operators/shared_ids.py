"""Separate the tracks of multiple trackers that share one id. Units are metres and seconds.

Each GPS fix has two endpoints: a *tail*, which links to the vehicle's next fix, and a *head*, which
links to the previous one. A tail and a head are linked if they are each other's best match.
Short-range, high-confidence links are made first, and the search widens only for unmatched
endpoints. Fixes are partitioned into overlapping spatiotemporal blocks, so no result depends on a
row count. Candidate links are scored within each block and are never shuffled or materialized.

Trackers report at regular intervals, so the first passes search only the few seconds in which the
next fix is expected, within the distance the vehicle could have covered. This prunes most
candidates.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from haulwatch.functions import linking
from haulwatch.functions.clock import EPOCH, seconds_between
from haulwatch.functions.columns import Sql, double, finite_or_null, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.functions.linking import (
    BLOCK_KEY,
    CLOCK_JITTER,
    LONGEST_DRIVING_BEAT,
    MAX_PACE,
    POSITION_NOISE,
    SHORTEST_BEAT,
    STANDING_BEAT,
    SearchWindow,
)
from haulwatch.operators.graphs import find_chain_roots
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import task_count
from haulwatch.operators.slices import with_time_slices
from haulwatch.operators.tracks import (
    MAX_PLAUSIBLE_KMH,
    POSITION_COLUMNS,
    IS_TRACKABLE,
    leg_distance_km,
)
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

_FIX_KEY = ["truck_id", "ts", *POSITION_COLUMNS]
_FIX_COLUMNS = [*_FIX_KEY, "speed_kmh", "date"]
_POINT_COLUMNS = ["ts", *POSITION_COLUMNS]
_NODE_ID_EXPR = f"substr(unhex(md5(concat_ws('/', {', '.join(_FIX_KEY)}))), 1, 12)"

_MAX_STEP_DISTANCE = 4600
_BLOCK_SIZES = {"second": 3600, "x": 100_000, "y": 100_000}


def _interval_window(interval: int, stationary: bool) -> SearchWindow:
    radius = min(
        POSITION_NOISE + MAX_PACE * (interval + CLOCK_JITTER), _MAX_STEP_DISTANCE
    )
    return SearchWindow(
        interval - CLOCK_JITTER - 1, interval + CLOCK_JITTER, radius, stationary
    )


_DRIVING_INTERVALS = range(SHORTEST_BEAT, LONGEST_DRIVING_BEAT + 1, SHORTEST_BEAT)
_INTERVAL_WINDOWS = [
    *(_interval_window(interval, False) for interval in _DRIVING_INTERVALS),
    _interval_window(STANDING_BEAT, True),
]
# (search windows, max cost) per pass. The interval pass runs twice to retry endpoints that lost
# their best candidate.
_LINKING_PASSES = [
    ([_INTERVAL_WINDOWS[-1]._replace(reach=200)], 4),
    (_INTERVAL_WINDOWS, 10),
    (_INTERVAL_WINDOWS, 10),
    ([SearchWindow(0, 330, _MAX_STEP_DISTANCE)], 10),
    ([SearchWindow(0, 1000, 25_000)], 15),
]


def shared_days(
    legs: DataFrame, min_jumps: int = 6, min_jump_ratio: float = 0.15
) -> DataFrame:
    """Return truck-days with more implausible jumps than a few GPS outliers could explain.

    Accepts either one row per leg with ``implied_kmh``, or pre-aggregated ``n_legs`` and ``n_jumps``.
    """
    if "n_legs" not in legs.columns:
        jump_flag = f"int(implied_kmh > {double(MAX_PLAUSIBLE_KMH)} IS TRUE)"
        legs = legs.select(*DAY_KEY, *aliased_columns(n_jumps=jump_flag, n_legs="1"))
    return (
        legs.groupBy(*DAY_KEY)
        .agg(*aliased_columns(n_jumps="sum(n_jumps)", n_legs="sum(n_legs)"))
        .filter(
            f"n_jumps >= {min_jumps} AND n_jumps >= {double(min_jump_ratio)} * n_legs"
        )
        .select(*DAY_KEY)
    )


def split_shared_tracks(pings: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Assign each distinct fix a ``vehicle_id`` and flag whether its id was ``shared`` that day.

    On unshared days ``vehicle_id`` equals ``truck_id``. On shared days it identifies a chain of
    linked fixes. These generated ids are valid for that day only, and change after a long outage.
    """
    fixes = materialize(_deduplicate_fixes(pings), "fixes")
    shared_day_keys = materialize(
        shared_days(_count_legs_and_jumps(fixes)), "shared-days"
    )
    shared_fixes = lookup_join(
        fixes.select(*_FIX_COLUMNS), shared_day_keys, DAY_KEY, "left_semi"
    )
    vehicle_id = "concat_ws('/', truck_id, string(date), lower(hex(start)))"
    split_fixes = _with_chain_roots(_link_fixes(shared_fixes, grid), grid).select(
        "truck_id",
        *aliased_columns(vehicle_id=vehicle_id, shared="true"),
        *_POINT_COLUMNS,
        "speed_kmh",
    )
    unshared_fixes = lookup_join(
        fixes.select(*_FIX_COLUMNS), shared_day_keys, DAY_KEY, "left_anti"
    ).select(
        "truck_id",
        *aliased_columns(vehicle_id="truck_id", shared="false"),
        *_POINT_COLUMNS,
        "speed_kmh",
    )
    return unshared_fixes.unionByName(split_fixes)


def _deduplicate_fixes(pings: DataFrame) -> DataFrame:
    """Deduplicate fixes with a single shuffle by truck and time slice.

    Among fixes with the same timestamp, ``on_track`` marks the one ``build_clean_tracks`` keeps.
    ``jumps`` is true if the leg to it from the previous such fix in the slice is implausibly fast.
    """
    sliced = with_time_slices(
        pings.filter(IS_TRACKABLE).select(*_FIX_KEY, "speed_kmh", "received_at")
    )
    window = f"PARTITION BY slice_no, truck_id ORDER BY ts, delay, {', '.join(POSITION_COLUMNS)}"
    prev_fix = f"""last(if(on_track, struct({", ".join(_POINT_COLUMNS)}), NULL), true)
        OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        # The delay gives the same sort order as received_at and compresses better.
        sliced.selectExpr("* EXCEPT (received_at)", "received_at - ts AS delay")
        .repartition(task_count(pings), "slice_no", "truck_id")
        .groupBy("slice_no", *_FIX_KEY)
        .agg(
            *aliased_columns(
                speed_kmh=f"min({finite_or_null('speed_kmh')})",
                delay="if(any(delay IS NULL), NULL, min(delay))",
            )
        )
        .select(
            "*",
            *aliased_columns(
                date="date(ts)", on_track=f"NOT ts <=> lag(ts) OVER ({window})"
            ),
        )
        .select("*", *aliased_columns(prev=prev_fix))
        .select(
            *_FIX_COLUMNS,
            "slice_no",
            "on_track",
            *aliased_columns(jumps=_is_jump("prev.", "", "on_track")),
        )
    )


def _is_jump(start_prefix: str, end_prefix: str, is_leg: Sql = "true") -> Sql:
    kmh = f"{leg_distance_km(start_prefix, end_prefix)} / {seconds_between(f'{start_prefix}ts', f'{end_prefix}ts')} * 3600"
    return f"if({is_leg} AND {start_prefix}ts IS NOT NULL, {kmh} > {double(MAX_PLAUSIBLE_KMH)}, false)"


def _count_legs_and_jumps(fixes: DataFrame) -> DataFrame:
    """Count the legs ending in each slice and the jumps among them. No slice spans midnight."""

    def boundary_fix(agg_func: str) -> Sql:
        return f"struct({', '.join(f'{agg_func}({name}, ts) AS {name}' for name in _POINT_COLUMNS)})"

    over_slices = f"OVER (PARTITION BY {', '.join(DAY_KEY)} ORDER BY slice_no)"
    return (
        fixes.filter("on_track")
        .groupBy(*DAY_KEY, "slice_no")
        .agg(
            *aliased_columns(n_fixes="count(*)", n_jumps="count_if(jumps)"),
            *aliased_columns(
                earliest=boundary_fix("min_by"), latest=boundary_fix("max_by")
            ),
        )
        .select("*", *aliased_columns(prev=f"lag(latest) {over_slices}"))
        .select(
            *DAY_KEY,
            *aliased_columns(
                n_legs="n_fixes - int(prev IS NULL)",
                n_jumps=f"n_jumps + int({_is_jump('prev.', 'earliest.')})",
            ),
        )
    )


def _link_fixes(fixes: DataFrame, grid: HexGrid) -> DataFrame:
    """Link each fix to its vehicle's ``previous`` fix, if any, and add a ``has_next`` flag."""
    pending = fixes.select(
        *_FIX_COLUMNS, *aliased_columns(previous="binary(NULL)", has_next="false")
    )
    schema = pending.schema.toNullable()
    is_fully_linked = "previous IS NOT NULL AND has_next"
    completed = []
    for windows, max_cost in _LINKING_PASSES:
        # The overlap must cover the candidates for a block's own fixes, and any competing fixes.
        spatial_margin = 2 * max(window.reach for window in windows) + 1
        time_margin = max(window.latest for window in windows) + 1
        blocks = _assign_blocks(
            pending,
            grid,
            {"second": time_margin, "x": spatial_margin, "y": spatial_margin},
        )
        linked = materialize(
            blocks.mapInArrow(
                partial(linking.link, windows, max_cost, _FIX_COLUMNS), schema
            ),
            "linked",
        )
        completed.append(linked.filter(is_fully_linked))
        pending = linked.filter(f"NOT ({is_fully_linked})")
    return reduce(DataFrame.union, completed, pending)


def _with_chain_roots(linked: DataFrame, grid: HexGrid) -> DataFrame:
    """Add ``start``, the root of each fix's chain. Only cross-block links are resolved by joins."""
    schema = (
        f"{linked.select(*_FIX_COLUMNS).schema.toDDL()}, origin binary, leaves boolean"
    )
    blocks = _assign_blocks(linked, grid, dict.fromkeys(_BLOCK_SIZES, 0))
    traced = materialize(
        blocks.mapInArrow(partial(linking.trace, _FIX_COLUMNS), schema), "traced"
    )
    block_exits = traced.filter("leaves").select(
        *aliased_columns(node=_NODE_ID_EXPR, previous="origin")
    )
    roots = find_chain_roots(
        materialize(block_exits.filter("node != previous"), "exits")
    )
    return traced.join(
        roots.withColumnRenamed("node", "origin"), "origin", "left"
    ).select(*_FIX_COLUMNS, *aliased_columns(start="nvl(start, origin)"))


def _assign_blocks(
    fixes: DataFrame, grid: HexGrid, margins: Mapping[str, int]
) -> DataFrame:
    """Assign each fix to its block (``is_own``) and replicate it to others within ``margins``."""
    coordinates = {
        "second": seconds_between(EPOCH, "ts"),
        "x": grid.x("longitude"),
        "y": grid.y("latitude"),
    }

    def block_index(axis: str, direction: int = 0) -> Sql:
        return f"floor(({coordinates[axis]} + {direction * margins[axis]}) / {_BLOCK_SIZES[axis]})"

    replicated = fixes
    for axis in coordinates:
        nearby_blocks = f"explode(sequence({block_index(axis, -1)}, {block_index(axis, 1)})) AS block_{axis}"
        replicated = replicated.selectExpr("*", nearby_blocks)
    is_own = " AND ".join(f"block_{axis} = {block_index(axis)}" for axis in coordinates)
    speed_mps = f"if(speed_kmh BETWEEN 0 AND {double(MAX_PLAUSIBLE_KMH)}, speed_kmh / 3.6D, NULL)"
    return (
        replicated.repartition(task_count(fixes), *BLOCK_KEY)
        .select(
            "*",
            *aliased_columns(
                node=_NODE_ID_EXPR, is_own=is_own, pace=speed_mps, **coordinates
            ),
        )
        .sortWithinPartitions(*BLOCK_KEY, "node")
    )
