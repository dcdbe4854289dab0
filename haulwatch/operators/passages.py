"""Detect restricted-zone passages, interpolating between pings to catch brief crossings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from haulwatch.functions.clock import EPOCH, minutes
from haulwatch.functions.columns import Sql, double, finite_or_null, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.operators.slices import with_neighbours, with_time_slices
from haulwatch.operators.tracks import MAX_GAP_MINUTES, MAX_PLAUSIBLE_KMH

# The tile width at level n is _FINEST_TILE_M * _TILE_GROWTH ** n metres.
_FINEST_TILE_M = 4000
_TILE_GROWTH = 8
# Upper bound on the distance between projected positions, so radii can safely be capped at it.
_WHOLE_PLANE_M = 1e8
_MICROS_PER_SECOND = 1_000_000
_TRUCK_ZONE_KEY = ["truck_id", "zone_id", "zone_name"]


def restricted_passages(
    tracks: DataFrame,
    places: DataFrame,
    min_seconds: float = 1,
    grid: HexGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return each continuous interval that a truck spent within a restricted place's radius.

    Positions are linearly interpolated between pings, skipping legs with too long a gap or an
    implausible speed. Each passage has its entry time truncated to seconds, its duration in
    ``minutes``, its ping count (possibly zero) and its minimum distance to the centre.
    """
    discs = places.filter(f"restricted AND {finite_or_null('radius_km')} >= 0").select(
        "zone_id",
        "zone_name",
        *aliased_columns(
            centre_x=grid.x("lon"),
            centre_y=grid.y("lat"),
            radius=f"least(radius_km * 1000, {double(_WHOLE_PLANE_M)})",
        ),
    )
    projected = tracks.select(
        "truck_id", "ts", *aliased_columns(x=grid.x("longitude"), y=grid.y("latitude"))
    )
    legs = (
        with_time_slices(with_neighbours(projected, ["x", "y"]))
        .filter(_is_leg("", "next."))
        .selectExpr("* EXCEPT (prev)", f"{_is_leg('prev.', '')} IS TRUE AS follows_leg")
    )
    entered_at = (
        f"{EPOCH} + floor(since / {_MICROS_PER_SECOND}BD)::bigint * INTERVAL 1 SECOND"
    )
    return (
        _merge_intervals(_pieces(_join_nearby_discs(legs, discs)))
        .filter(f"micros >= {double(min_seconds * _MICROS_PER_SECOND)}")
        .selectExpr(
            "truck_id",
            "zone_id",
            f"{entered_at} AS entered_at",
            "zone_name",
            f"micros / {60 * _MICROS_PER_SECOND} AS minutes",
            "n_pings",
            "closest_m",
        )
    )


def _micros(start: Sql, end: Sql) -> Sql:
    return f"bigint(cast({end} - {start} AS decimal(18, 6)) * {_MICROS_PER_SECOND})"


def _is_leg(start: str, end: str) -> Sql:
    distance_m = f"hypot({end}x - {start}x, {end}y - {start}y)"
    max_distance_m = (
        f"{double(MAX_PLAUSIBLE_KMH / 3.6e6)} * {_micros(f'{start}ts', f'{end}ts')}"
    )
    return f"({end}ts - {start}ts <= {minutes(MAX_GAP_MINUTES)} AND {distance_m} <= {max_distance_m})"


def _join_nearby_discs(legs: DataFrame, discs: DataFrame) -> DataFrame:
    """Spatially join legs and discs whose bounding boxes share a tile, returning each pair once.

    Discs are indexed at a tile level based on their radius, and legs at every level in use. Pairs
    are deduplicated by keeping only the match in their first shared tile.
    """
    level = (
        f"int(ceil(log({_TILE_GROWTH}, greatest(radius / {2 * _FINEST_TILE_M}, 1))))"
    )
    discs_with_level = discs.select("*", *aliased_columns(level=level))
    levels = discs_with_level.agg(collect_set("level")).first()[0] or [0]

    def explode_tiles(df: DataFrame, prefix: str, low: Sql, high: Sql) -> DataFrame:
        for axis in "xy":
            first, last = (
                f"floor(({bound.format(axis)}) / ({_FINEST_TILE_M} * pow({_TILE_GROWTH}, level)))"
                for bound in (low, high)
            )
            tiles = f"posexplode(sequence({first}, {last})) AS ({prefix}_{axis}, tile_{axis})"
            df = df.selectExpr("*", tiles)
        return df

    disc_tiles = explode_tiles(
        discs_with_level, "in_disc", "centre_{} - radius", "centre_{} + radius"
    )
    legs_with_level = legs.withColumn("level", explode(lit(levels)))
    leg_tiles = explode_tiles(
        legs_with_level, "in_leg", "least({0}, next.{0})", "greatest({0}, next.{0})"
    )
    return lookup_join(
        leg_tiles,
        disc_tiles,
        ["level", "tile_x", "tile_y"],
        is_small=fits_broadcast(disc_tiles),
    ).filter("least(in_disc_x, in_leg_x) = 0 AND least(in_disc_y, in_leg_y) = 0")


def _pieces(pairs: DataFrame) -> DataFrame:
    """Clip each leg to its disc, setting ``opens`` if the resulting interval starts a passage.

    Endpoint containment is computed from that ping alone, so that adjacent legs agree on it.
    """
    projection = "nvl(try_divide(-(ax * dx + ay * dy), dx * dx + dy * dy), 0)"
    clamped = "least(greatest(along, 0), 1)"
    line_distance_sq = "pow(ax + along * dx, 2) + pow(ay + along * dy, 2)"
    half_chord = f"sqrt(try_divide(greatest(radius * radius - ({line_distance_sq}), 0), dx * dx + dy * dy))"
    return (
        pairs.select(
            *_TRUCK_ZONE_KEY,
            "slice_no",
            "ts",
            "follows_leg",
            "radius",
            *aliased_columns(
                ax="x - centre_x", ay="y - centre_y", dx="next.x - x", dy="next.y - y"
            ),
            *aliased_columns(to_end="hypot(next.x - centre_x, next.y - centre_y)"),
            *aliased_columns(duration=_micros("ts", "next.ts")),
        )
        .select("*", *aliased_columns(to_start="hypot(ax, ay)", along=projection))
        .select(
            "*",
            *aliased_columns(
                closest_m=f"least(to_end, hypot(ax + {clamped} * dx, ay + {clamped} * dy))",
                enters=f"if(to_start <= radius, 0, least(greatest(along - {half_chord}, 0), 1))",
                leaves=f"if(to_end <= radius, 1, least(greatest(along + {half_chord}, 0), 1))",
                opens="to_start > radius OR NOT follows_leg",
            ),
        )
        .filter("closest_m <= radius")
        .selectExpr(
            *_TRUCK_ZONE_KEY,
            "slice_no",
            "ts",
            "opens",
            f"{_micros(EPOCH, 'ts')} + floor(enters * duration) AS since",
            "(leaves - enters) * duration AS micros",
            "bigint(to_end <= radius) + bigint(opens AND to_start <= radius) AS n_pings",
            "closest_m",
        )
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals within time slices, then merge each slice's first and last across slices."""
    aggregations = aliased_columns(
        ts="min(ts)",
        opens="any(opens)",
        since="min(since)",
        micros="sum(micros)",
        n_pings="sum(n_pings)",
        closest_m="min(closest_m)",
    )
    slice_window = f"PARTITION BY {', '.join(_TRUCK_ZONE_KEY)}, slice_no"

    def merge_within_slices(df: DataFrame) -> DataFrame:
        run_no = expr(f"count_if(opens) OVER ({slice_window} ORDER BY ts)")
        numbered = df.withColumn("run_no", run_no)
        return numbered.groupBy(*_TRUCK_ZONE_KEY, "slice_no", "run_no").agg(
            *aggregations
        )

    is_complete = f"opens AND run_no < max(run_no) OVER ({slice_window})"
    merge_key = expr(f"if({is_complete}, slice_no, NULL)")
    return merge_within_slices(
        merge_within_slices(intervals).withColumn("slice_no", merge_key)
    )
