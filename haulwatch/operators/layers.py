"""Build styled map layers as DataFrames that any viewer can render."""

import datetime
from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, when

from haulwatch.functions.columns import Sql, double, finite_or_null, aliased_columns
from haulwatch.functions.geo import is_valid_position
from haulwatch.functions.hexgrid import DEFAULT_GRID
from haulwatch.functions.worldgrid import Grid
from haulwatch.operators.enrich import with_ping_flags
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.reports import beside, first_high_days
from haulwatch.operators.trajectories import path_points, path_segments
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY

# Icon and colour for each authorized zone type, and the colour for restricted zones.
ZONE_MARKERS = {
    "depot": ("home", "blue"),
    "site": ("wrench", "green"),
    "quarry": ("industry", "darkgreen"),
    "disposal": ("trash", "gray"),
}
OTHER_MARKER = ("info-sign", "gray")
RESTRICTED_COLOR = "#d32f2f"

# Colour, weight and opacity of each kind of path.
HIGH_LINE = ("#c62828", 4, 0.85)
FLAGGED_LINE = ("#ef6c00", 3, 0.85)
NORMAL_LINE = ("#2e7d32", 2, 0.6)
DRILLDOWN_LINE = ("#c62828", 4, 0.9)

# Fill opacity and outline weight of circles, the radius of start markers, and each map's zoom.
CIRCLE_STYLE = {"fill_opacity": 0.25, "outline_weight": 2}
START_RADIUS_PX = 4
OVERVIEW_ZOOM, DRILLDOWN_ZOOM = 10, 12

_DAY_TITLE = "concat(truck_id, ' on ', string(date))"
_DECISION_SUMMARY = (
    "concat('score ', format_number(final_score, 2), ', ', primary_reason)"
)


def zone_layer(places: DataFrame) -> DataFrame:
    """Return a marker for each authorized place and a to-scale circle for each restricted one."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN array{style}" for kind, style in ZONE_MARKERS.items()
    )
    marker = f"(CASE zone_type {when_clauses} ELSE array{OTHER_MARKER} END)"
    return places.selectExpr(
        "zone_id",
        "zone_name",
        "lat",
        "lon",
        "if(restricted, 'circle', 'marker') AS shape",
        f"if(restricted, NULL, {marker}[0]) AS icon",
        f"if(restricted, '{RESTRICTED_COLOR}', {marker}[1]) AS color",
        f"if(restricted, {finite_or_null('radius_km * 1000')}, NULL) AS radius_m",
        "concat(zone_name, ' (', if(restricted, 'restricted', zone_type), ')') AS tooltip",
    )


def with_circle_style(zones: DataFrame) -> DataFrame:
    """Add the columns of :data:`CIRCLE_STYLE` to a zone layer; they are null for markers."""
    is_circle = col("shape") == "circle"
    return zones.withColumns(
        {name: when(is_circle, v) for name, v in CIRCLE_STYLE.items()}
    )


def manifest(
    centre: DataFrame, zoom: int, shapes: Sequence[tuple[str, str]], features: DataFrame
) -> DataFrame:
    """Build a map's manifest: its initial centre, zoom and layers, with the normal layer hidden.

    ``shapes`` holds ``(layer, shape)`` pairs. Each is listed with its style and its row count in
    ``features``, which must have ``layer`` and ``shape`` columns.
    """

    def build_shape_struct(layer: str, shape: str) -> Sql:
        return f"""struct('{layer}' AS layer, '{shape}' AS shape,
            count_if(layer = '{layer}' AND shape = '{shape}') AS n_features,
            {layer != "normal"} AS visible,
            if({shape == "circle"}, {double(CIRCLE_STYLE["fill_opacity"])}, NULL) AS fill_opacity,
            if({shape == "circle"}, {CIRCLE_STYLE["outline_weight"]}, NULL) AS outline_weight,
            if({shape == "start"}, {START_RADIUS_PX}, NULL) AS radius_px)"""

    layers = dict.fromkeys(layer for layer, _ in shapes)
    layer_structs = ", ".join(
        f"struct('{x}' AS layer, {x != 'normal'} AS visible)" for x in layers
    )
    shape_summary = features.selectExpr(
        f"array({', '.join(starmap(build_shape_struct, shapes))}) AS shapes"
    )
    initial_view = centre.selectExpr(
        "lat AS center_lat",
        "lon AS center_lon",
        f"{zoom} AS zoom",
        f"array({layer_structs}) AS layers",
    )
    return beside(initial_view, shape_summary)


def truck_day_pings(
    enriched: DataFrame, truck_id: str, date: datetime.date
) -> DataFrame:
    """Filter pings to one truck and date. Both filters are pushed down to stored ping scans."""
    return enriched.filter((col("truck_id") == truck_id) & (col("date") == date))


def flagged_day_pings(
    enriched: DataFrame, decisions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all pings from flagged days, with the day's severity and the per-ping rule flags."""
    flagged_days = decisions.filter("is_anomaly").select(*DAY_KEY, "severity")
    return with_ping_flags(lookup_join(enriched, flagged_days, DAY_KEY), rules)


def normal_days(enriched: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the unflagged truck-days that have pings, including those with no decision yet."""
    observed_days = enriched.select(*DAY_KEY).dropna().distinct()
    return observed_days.join(decisions.filter("is_anomaly"), DAY_KEY, "left_anti")


def with_undecided_days(decisions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Union flagged decisions with all :func:`normal_days`, marking undecided days as unflagged."""
    unflagged = normal_days(enriched, decisions).join(decisions, DAY_KEY, "left")
    return decisions.filter("is_anomaly").unionByName(
        unflagged.fillna({"is_anomaly": False})
    )


def normal_day_sample(decisions: DataFrame, size: int = 8, seed: int = 1) -> DataFrame:
    """Return a deterministic sample of unflagged decisions, with ``draw_no`` and ``pool_size``.

    The days with the lowest seeded hashes are selected, so the result is independent of row order
    and partitioning, and each task emits at most ``size`` rows.
    """
    unflagged = decisions.filter("NOT is_anomaly")
    sample_hash = f"md5(concat_ws(':', '{int(seed)}', truck_id, string(date)))"
    sample = (
        unflagged.select(
            *aliased_columns(ticket=sample_hash),
            *DAY_KEY,
            struct("*").alias("decision"),
        )
        .orderBy("ticket", *DAY_KEY)
        .limit(size)
        .agg(*aliased_columns(draws="sort_array(collect_list(struct(*))).decision"))
        .selectExpr("posexplode(draws) AS (pos, decision)")
        .selectExpr("decision.*", "pos + 1 AS draw_no")
    )
    return beside(sample, unflagged.agg(*aliased_columns(pool_size="count(*)")))


def overview_days(
    decisions: DataFrame, sample_size: int = 8, seed: int = 1
) -> DataFrame:
    """Select and style the overview map's days: all flagged days and a sample of normal ones."""
    outcomes = decisions.select(
        *DAY_KEY, "is_anomaly", "severity", "final_score", "primary_reason"
    )
    sample = normal_day_sample(outcomes, sample_size, seed).select(*outcomes.columns)
    summary = f"if(is_anomaly, concat(severity, ' severity, ', {_DECISION_SUMMARY}), 'normal')"
    return with_line_style(
        outcomes.filter("is_anomaly").unionByName(sample)
    ).selectExpr(
        *DAY_KEY,
        "layer",
        "severity",
        "final_score",
        "primary_reason",
        "color",
        "weight",
        "opacity",
        f"concat({_DAY_TITLE}, ': ', {summary}) AS tooltip",
    )


def with_line_style(days: DataFrame) -> DataFrame:
    """Add ``layer``, ``color``, ``weight`` and ``opacity`` based on each day's decision."""
    style = f"""CASE WHEN NOT is_anomaly THEN {_line_style(NORMAL_LINE)}
        WHEN severity = 'high' THEN {_line_style(HIGH_LINE)}
        ELSE {_line_style(FLAGGED_LINE)} END"""
    styled = days.select(
        "*",
        *aliased_columns(layer="if(is_anomaly, 'anomalies', 'normal')", style=style),
    )
    return styled.selectExpr("* EXCEPT (style)", "style.*")


def drilldown_days(decisions: DataFrame) -> DataFrame:
    """Select and style all high-severity days for the drill-down map."""
    return (
        decisions.filter("severity = 'high'")
        .select("*", *aliased_columns(style=_line_style(DRILLDOWN_LINE)))
        .selectExpr(
            *DAY_KEY,
            "final_score",
            "primary_reason",
            "style.*",
            f"concat({_DAY_TITLE}, ': ', {_DECISION_SUMMARY}) AS tooltip",
        )
    )


def _line_style(style: tuple[str, int, float]) -> Sql:
    color, weight, opacity = style
    return (
        f"struct('{color}' AS color, {weight} AS weight, {double(opacity)} AS opacity)"
    )


def styled_paths(enriched: DataFrame, days: DataFrame) -> DataFrame:
    """Build path segments for the given days and join each day's columns onto them."""
    pings = lookup_join(enriched, days.select(*DAY_KEY), DAY_KEY, "left_semi")
    return lookup_join(path_segments(path_points(pings)), days, DAY_KEY)


def start_markers(segments: DataFrame) -> DataFrame:
    """Return a marker at the first point of each high-severity path."""
    return segments.filter("severity = 'high' AND segment_no = 0").selectExpr(
        *DAY_KEY,
        "color",
        f"{START_RADIUS_PX} AS radius_px",
        f"concat('Start of ', {_DAY_TITLE}) AS tooltip",
        "points[0].latitude AS lat",
        "points[0].longitude AS lon",
    )


def describe_paths(segments: DataFrame) -> DataFrame:
    """Return one row per styled path with its day's columns, point count and start position."""
    day_columns = [
        c for c in segments.columns if c not in ("segment_no", "n_points", "points")
    ]
    return segments.groupBy(*day_columns).agg(
        *aliased_columns(
            n_points="sum(size(points) - 1) + 1",
            start_lat="min_by(points[0].latitude, segment_no)",
            start_lon="min_by(points[0].longitude, segment_no)",
        )
    )


def describe_overview(segments: DataFrame) -> DataFrame:
    """Return one row per overview path. The start position is null unless severity is high."""
    return describe_paths(segments).selectExpr(
        "* EXCEPT (start_lat, start_lon, tooltip)",
        "if(severity = 'high', start_lat, NULL) AS start_lat",
        "if(severity = 'high', start_lon, NULL) AS start_lon",
        "tooltip",
    )


def describe_drilldown(segments: DataFrame, centre: DataFrame) -> DataFrame:
    """Return one row per drill-down path, each with the map's centre."""
    map_centre = centre.selectExpr("lat AS center_lat", "lon AS center_lon")
    path_columns = [
        *DAY_KEY,
        "final_score",
        "primary_reason",
        "n_points",
        "color",
        "weight",
        "opacity",
    ]
    return beside(describe_paths(segments), map_centre).select(
        *path_columns, *map_centre.columns, "tooltip"
    )


def drilldown_centre(
    enriched: DataFrame, decisions: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return the first high-severity day and its mean position, defaulting to the grid origin.

    The result is empty if there are no high-severity days.
    """
    first_day = first_high_days(decisions, 1).select(*DAY_KEY)
    mean_position = (
        enriched.filter(is_valid_position())
        .join(broadcast(first_day), DAY_KEY, "left_semi")
        .agg(*aliased_columns(**grid.mean_position("latitude", "longitude")))
    )
    return beside(first_day, mean_position)
