"""Geofencing with exact circles and hand-drawn polygons instead of cell-ring approximations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from haulwatch.functions.columns import Sql, double, finite_or_null, aliased_columns
from haulwatch.functions.geo import (
    EARTH_RADIUS_KM,
    METRES_PER_DEGREE,
    great_circle_km,
    is_valid_position,
)
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, pack_cell, grid_distance
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.operators.tracks import IS_TRACKABLE
from haulwatch.operators.zones import cover_ring_count

# The tile width at level n is _FINEST_TILE_DEGREES * _TILE_GROWTH ** n degrees.
_FINEST_TILE_DEGREES = 1 / 32
_TILE_GROWTH = 8
_MAX_BANDS = 128

_FENCE_INVALID_REASON = f"""CASE WHEN ring IS NULL OR size(ring) < 3 THEN 'too_few_vertices'
    WHEN NOT forall(ring, vertex -> {is_valid_position("vertex.lat", "vertex.lon")})
    THEN 'bad_vertex' END"""


def unusable_fences(fences: DataFrame) -> DataFrame:
    """Return fences with invalid geometry, along with the rejection ``reason``."""
    return fences.select(
        "fence_id", "zone_id", *aliased_columns(reason=_FENCE_INVALID_REASON)
    ).dropna(subset="reason")


def valid_fences(fences: DataFrame) -> DataFrame:
    """Return fences that have at least three vertices, all valid, with their bounding boxes."""
    return fences.filter(f"{_FENCE_INVALID_REASON} IS NULL").select(
        "*",
        *aliased_columns(
            south="array_min(ring.lat)",
            north="array_max(ring.lat)",
            west="array_min(ring.lon)",
            east="array_max(ring.lon)",
        ),
    )


def pings_in_boxes(pings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join pings with valid positions to the bounding boxes that contain them.

    Each box (``south``, ``north``, ``west``, ``east``) is indexed by the few tiles it intersects,
    at a level suited to its size. Each ping looks up its tile at every level in use, so a large
    box costs no more than a small one.
    """
    tiles_across = (
        f"greatest(north - south, east - west) / {double(_FINEST_TILE_DEGREES)}"
    )
    level = (
        f"int(ceil(log({_TILE_GROWTH}, greatest({tiles_across} / {_TILE_GROWTH}, 1))))"
    )
    boxes_with_level = boxes.select("*", *aliased_columns(level=level))
    levels = boxes_with_level.agg(collect_set("level")).first()[0] or [0]

    def tile_index(degrees: Sql) -> Sql:
        return f"floor({degrees} / ({double(_FINEST_TILE_DEGREES)} * pow({_TILE_GROWTH}, level)))"

    tiled_boxes = boxes_with_level.selectExpr(
        "*",
        f"explode(sequence({tile_index('south')}, {tile_index('north')})) AS tile_row",
    ).selectExpr(
        "*",
        f"explode(sequence({tile_index('west')}, {tile_index('east')})) AS tile_column",
    )
    tile_key = ["level", "tile_row", "tile_column"]
    tiled_pings = pings.withColumn("level", explode(lit(levels))).select(
        "*",
        *aliased_columns(
            tile_row=tile_index("latitude"), tile_column=tile_index("longitude")
        ),
    )
    return (
        lookup_join(
            tiled_pings, tiled_boxes, tile_key, is_small=fits_broadcast(tiled_boxes)
        )
        .filter("latitude BETWEEN south AND north AND longitude BETWEEN west AND east")
        .drop(*tile_key)
    )


def pings_in_fences(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Join pings with valid positions to the valid fences containing them, by the even-odd rule.

    Each fence is split into latitude bands, and the point-in-polygon test checks only the edges in
    the ping's band. This makes a polygon with thousands of vertices about as cheap as a triangle.
    """
    polygons = valid_fences(fences).filter("north > south")
    banded = polygons.select(
        "*",
        *aliased_columns(
            band_degrees=f"(north - south) / least(size(ring), {_MAX_BANDS})"
        ),
    )

    def band_index(lat: Sql) -> Sql:
        return f"floor(({lat} - south) / band_degrees)"

    indexed_edges = _edges(banded).selectExpr(
        "fence_id",
        "edge",
        f"explode(sequence({band_index('edge.low.lat')}, {band_index('edge.high.lat')})) AS band",
    )
    bands = indexed_edges.groupBy("fence_id", "band").agg(
        *aliased_columns(edges="collect_list(edge)")
    )
    boxes = banded.select(
        "fence_id", "zone_id", "south", "north", "west", "east", "band_degrees"
    )
    crossings = f"size(filter(edges, edge -> longitude < {_crossing_lon('latitude')}))"
    candidates = pings_in_boxes(pings.filter(is_valid_position()), boxes).withColumn(
        "band", expr(band_index("latitude"))
    )
    return (
        lookup_join(
            candidates,
            bands,
            ["fence_id", "band"],
            is_small=fits_broadcast(indexed_edges),
        )
        .filter(f"{crossings} & 1 = 1")
        .select("fence_id", "zone_id", *pings.columns)
    )


def fence_hits(pings: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the ping count and the first and last timestamps per fence and truck-day."""
    return (
        pings_in_fences(pings.filter(IS_TRACKABLE), fences)
        .groupBy("fence_id", "truck_id", *aliased_columns(date="date(ts)"), "zone_id")
        .agg(
            *aliased_columns(n_pings="count(*)", first_ts="min(ts)", last_ts="max(ts)")
        )
    )


def fence_cover(fences: DataFrame, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Return, for each valid fence, the cells whose centre is inside it or that contain a vertex.

    A scanline fill generates the cells between successive edge crossings, so the cost scales
    with the fence's area rather than its bounding box.
    """
    polygons = valid_fences(fences)
    fence_key = ["fence_id", "zone_id"]
    first_row = f"floor({grid.y('edge.low.lat')} / {double(grid.row_m)})"
    last_row = f"ceil({grid.y('edge.high.lat')} / {double(grid.row_m)})"
    # The q coordinate of the first cell centre at or east of the crossing.
    next_q = f"ceil({grid.x(_crossing_lon(grid.row_lat('r')))} / {double(grid.column_m)} - r / 2)"
    spans = """flatten(transform(bounds, (q, i) ->
        if(i & 1 = 0 AND q < get(bounds, i + 1), sequence(q, get(bounds, i + 1) - 1), array())))"""
    interior_cells = (
        _edges(polygons)
        .selectExpr(
            *fence_key, "edge", f"explode(sequence({first_row}, {last_row})) AS r"
        )
        .groupBy(*fence_key, "r")
        .agg(*aliased_columns(bounds=f"sort_array(collect_list({next_q}))"))
        .selectExpr(*fence_key, "r", f"explode({spans}) AS q")
        .select(
            *fence_key, *aliased_columns(cell=pack_cell("q", "r"), centre_inside="true")
        )
    )
    vertex_cells = polygons.selectExpr(*fence_key, "inline(ring)").select(
        *fence_key,
        *aliased_columns(cell=grid.cell("lat", "lon"), centre_inside="false"),
    )
    return (
        interior_cells.unionByName(vertex_cells)
        .groupBy("fence_id", "cell", "zone_id")
        .agg(*aliased_columns(centre_inside="any(centre_inside)"))
    )


def _edges(polygons: DataFrame) -> DataFrame:
    """Explode each ring into ``edge`` rows, with ``low`` and ``high`` endpoints by latitude."""
    edges = """zip_with(ring, concat(slice(ring, 2, size(ring)), array(ring[0])),
        (a, b) -> struct(least(a, b) AS low, greatest(a, b) AS high))"""
    return polygons.selectExpr("* EXCEPT (ring)", f"explode({edges}) AS edge")


def _crossing_lon(lat: Sql) -> Sql:
    """Return the longitude where ``edge`` crosses ``lat``, or null. Excludes the high endpoint."""
    fraction = f"({lat} - edge.low.lat) / (edge.high.lat - edge.low.lat)"
    return f"""if({lat} >= edge.low.lat AND {lat} < edge.high.lat,
        edge.low.lon + {fraction} * (edge.high.lon - edge.low.lon), NULL)"""


def radius_audit(
    pings: DataFrame, places: DataFrame, grid: HexGrid = DEFAULT_GRID
) -> DataFrame:
    """Compare ping counts in each restricted zone's exact circle and cell-ring approximation."""
    circles = places.filter(f"restricted AND {finite_or_null('radius_km')} >= 0")
    count_aggs = {
        "n_both": "count_if(in_circle AND in_cells)",
        "n_circle_only": "count_if(in_circle AND NOT in_cells)",
        "n_cells_only": "count_if(in_cells AND NOT in_circle)",
    }
    zone_counts = (
        pings_in_boxes(
            pings.filter(is_valid_position()), _with_search_box(circles, grid)
        )
        .withColumn("cell", expr(grid.cell()))
        .select(
            "zone_id",
            *aliased_columns(
                in_circle=f"{great_circle_km('latitude', 'longitude', 'lat', 'lon')} <= radius_km",
                in_cells=f"{grid_distance('cell', 'centre')} <= steps",
            ),
        )
        .groupBy("zone_id")
        .agg(*aliased_columns(**count_aggs))
    )
    return (
        circles.select("zone_id", "zone_name", "radius_km")
        .join(zone_counts, "zone_id", "left")
        .fillna(0, list(count_aggs))
        .selectExpr("*", "try_divide(n_both, n_both + n_circle_only) AS cell_recall")
    )


def _with_search_box(circles: DataFrame, grid: HexGrid) -> DataFrame:
    """Add each zone's ``centre`` cell, ``steps`` and a bounding box around its circle and cells."""
    angle = f"(radius_km / {double(EARTH_RADIUS_KM)})"
    cells_m = f"(steps + 1) * {double(grid.column_m)}"
    cells_height = f"{cells_m} / {double(METRES_PER_DEGREE)}"
    cells_width = f"{cells_m} / {double(grid.metres_per_lon_degree)}"
    # A circle that contains a pole or crosses the antimeridian needs the full longitude range.
    circle_width = f"""if(abs(lat) + degrees({angle}) >= 89.99, 360,
        degrees(asin(sin({angle}) / cos(radians(lat)))))"""
    return circles.select(
        "zone_id",
        "lat",
        "lon",
        "radius_km",
        *aliased_columns(
            centre=grid.cell("lat", "lon"),
            steps=cover_ring_count(),
            height=f"1.001D * greatest(degrees({angle}), {cells_height})",
            width=f"1.001D * greatest({circle_width}, {cells_width})",
            south="greatest(lat - height, -90)",
            north="least(lat + height, 90)",
            west="if(abs(lon) + width > 180, -180, lon - width)",
            east="if(abs(lon) + width > 180, 180, lon + width)",
        ),
    )
