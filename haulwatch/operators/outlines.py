"""Dissolve sets of grid cells into polygons with holes.

An edge shared by two cells of a layer occurs once in each direction and is dropped. The remaining
edges form rings. Their vertices are numbered by pointer jumping, so no task traverses a whole ring.
"""

from pyspark.sql import DataFrame

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID, HexGrid, cell_q, cell_r, pack_cell
from haulwatch.functions.worldgrid import Grid, WorldGrid
from haulwatch.operators.graphs import connected_components, cycle_positions
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.zones import resolve_cell_zones
from haulwatch.parallel import run_in_parallel
from haulwatch.sources.workspace import materialize

AREA_KEY = ["layer", "area_id"]

# Hexagon vertices as (east, north) offsets, counter-clockwise from the southernmost vertex.
_CORNERS = [(0, -2), (1, -1), (1, 1), (0, 2), (-1, 1), (-1, -1)]


def cover_cells(places: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return the highest-priority zone per ``cell`` and ``layer`` (authorized or restricted)."""
    unpivot_expr = """stack(2, 'authorized', authorized_id, authorized_label,
        'restricted', restricted_id, restricted_name) AS (layer, zone_id, zone)"""
    return (
        resolve_cell_zones(places, grid=grid)
        .selectExpr("cell", unpivot_expr)
        .filter("zone_id IS NOT NULL")
    )


def dissolve(
    cells: DataFrame, grid: Grid = DEFAULT_GRID
) -> tuple[DataFrame, DataFrame]:
    """Dissolve the output of :func:`cover_cells` into areas and their ring vertices.

    An area is a connected component of one layer's cells, and its ``area_id`` is its minimum cell
    id. It has ``n_cells``, ``n_zones`` and the zone names in ``zones``. Cells must share an edge to
    be connected, and never connect across the antimeridian, where GeoJSON polygons should be split.

    Vertices are ordered south to north, then west to east. ``vertex_no`` starts at a ring's first
    vertex and proceeds with the area on the left; ``ring_no`` orders rings by that first vertex.
    Ring 0 is therefore the exterior ring and runs counter-clockwise, while holes run clockwise.
    """
    cells = materialize(cells, "cells")
    trace_boundaries = (
        _trace_rectangles if isinstance(grid, WorldGrid) else _trace_hexagons
    )
    components, boundary_vertices = trace_boundaries(cells, grid)
    areas = (
        _with_area_key(
            cells.selectExpr("*", "struct(layer, cell) AS owner"), components
        )
        .groupBy(*AREA_KEY, "zone_id", "zone")
        .agg(*aliased_columns(n_cells="count(*)"))
        .groupBy(*AREA_KEY)
        .agg(
            *aliased_columns(
                n_cells="sum(n_cells)",
                n_zones="count(*)",
                zones="sort_array(collect_list(zone))",
            )
        )
    )
    vertices = materialize(_with_area_key(boundary_vertices, components), "corners")
    ring_no = (
        f"row_number() OVER (PARTITION BY {', '.join(AREA_KEY)} ORDER BY start) - 1"
    )
    ring_numbers = vertices.filter("position = 0").select(
        "start", *aliased_columns(ring_no=ring_no)
    )
    return areas, lookup_join(vertices, ring_numbers, ["start"]).selectExpr(
        *AREA_KEY, "ring_no", "int(position) AS vertex_no", "lat", "lon"
    )


def polygons(areas: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each area with its ``rings``, exterior first, as arrays of ``lat`` and ``lon``."""
    ring = (
        "sort_array(collect_list(struct(vertex_no, struct(lat, lon) AS corner))).corner"
    )
    return (
        vertices.groupBy(*AREA_KEY, "ring_no")
        .agg(*aliased_columns(ring=ring))
        .groupBy(*AREA_KEY)
        .agg(
            *aliased_columns(
                rings="sort_array(collect_list(struct(ring_no, ring))).ring"
            )
        )
        .join(areas, AREA_KEY)
    )


def _with_area_key(df: DataFrame, components: DataFrame) -> DataFrame:
    key_columns = aliased_columns(layer="owner.layer", area_id="nvl(patch, owner).cell")
    joined = df.join(components.toDF("owner", "patch"), "owner", "left")
    return joined.drop("layer").select("*", *key_columns)


def _boundary_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("size(sides) = 1").selectExpr("inline(sides)")


def _adjacent_cell_pairs(edges: DataFrame) -> DataFrame:
    return edges.filter("size(sides) = 2").selectExpr(
        "sides[0].owner AS a", "sides[1].owner AS b"
    )


def _trace_hexagons(cells: DataFrame, grid: HexGrid) -> tuple[DataFrame, DataFrame]:
    """Return connected components, and boundary vertices with their ``owner`` and ring position.

    Vertices use integer coordinates (half columns east, half edges north) so that they match
    exactly between adjacent cells. Three edges meet at each vertex, so rings never touch or branch.
    """
    edges = materialize(_edges(cells), "edges")
    components, rings = run_in_parallel(
        cells.sparkSession,
        lambda: connected_components(_adjacent_cell_pairs(edges)),
        lambda: cycle_positions(_boundary_edges(edges).select("node", "previous")),
    )
    coordinates = aliased_columns(
        lat=grid.lat_at(f"node.north * {grid.edge_m / 2!r}D"),
        lon=grid.lon_at(f"node.east * {grid.column_m / 2!r}D"),
    )
    return components, _boundary_edges(edges).join(rings, "node").select(
        "*", *coordinates
    )


def _edges(cells: DataFrame) -> DataFrame:
    """Return each edge's one or two half-edges as ``sides``.

    A half-edge runs from ``previous`` to ``node``, with its ``owner`` cell on the left.
    """

    def build_vertex(east: int, north: int) -> Sql:
        q, r = cell_q("cell"), cell_r("cell")
        return (
            f"struct(layer, 3 * {r} + {north} AS north, 2 * {q} + {r} + {east} AS east)"
        )

    endpoints = ", ".join(
        f"{build_vertex(*_CORNERS[i - 1])}, {build_vertex(*end)}"
        for i, end in enumerate(_CORNERS)
    )
    return (
        cells.selectExpr(
            "struct(layer, cell) AS owner", f"stack(6, {endpoints}) AS (previous, node)"
        )
        .groupBy(
            *aliased_columns(
                one_end="least(previous, node)", other_end="greatest(previous, node)"
            )
        )
        .agg(*aliased_columns(sides="collect_list(struct(owner, previous, node))"))
        .select("sides")
    )


def _trace_rectangles(cells: DataFrame, grid: WorldGrid) -> tuple[DataFrame, DataFrame]:
    """Trace boundaries like :func:`_trace_hexagons`, for cells that don't align between grid rows.

    Only west and east edges can cancel. The remaining endpoints are paired in order along each
    parallel to form the horizontal edges. Where an area touches itself at a vertex, the west edge
    is paired first, so that two rings meet there and neither visits the vertex twice.
    """
    indexed_cells = cells.select(
        *aliased_columns(
            owner="struct(layer, cell)", row_no=cell_r("cell"), column_no=cell_q("cell")
        )
    ).select(
        "*",
        *aliased_columns(
            n_here=grid.n_columns("row_no"), n_above=grid.n_columns("row_no + 1")
        ),
    )
    vertical_edges = materialize(_meridian_edges(indexed_cells), "edges")
    components = connected_components(
        _adjacent_cell_pairs(vertical_edges).union(
            _vertical_neighbour_pairs(indexed_cells)
        )
    )
    vertical_boundary = materialize(
        _with_area_key(_boundary_edges(vertical_edges), components), "sides"
    )

    window = f"OVER (PARTITION BY {', '.join(AREA_KEY)}, at.north ORDER BY at)"
    paired_endpoint = (
        f"if(row_number() {window} % 2 = 1, lead(at) {window}, lag(at) {window})"
    )
    horizontal_boundary = (
        vertical_boundary.selectExpr(
            *AREA_KEY, "owner", "stack(2, previous, true, node, false) AS (at, opens)"
        )
        .selectExpr("owner", f"{paired_endpoint} AS previous", "at AS node", "opens")
        .filter("opens AND previous != node")
        .drop("opens")
    )
    boundary = materialize(
        horizontal_boundary.unionByName(
            vertical_boundary.select(*horizontal_boundary.columns)
        ),
        "border",
    )
    coordinates = aliased_columns(
        lat=f"node.north * 180D / {grid.n_rows} - 90", lon="node.east * 360 - 180"
    )
    rings = cycle_positions(boundary.select("node", "previous"))
    return components, boundary.join(rings, "node").select("*", *coordinates)


def _meridian_edges(indexed_cells: DataFrame) -> DataFrame:
    """Return the ``sides`` of each meridian edge, with longitude as a fraction of 360 degrees.

    Equal fractions give equal doubles, so vertices from different grid rows match exactly.
    """

    def build_vertex(east: int, north: int) -> Sql:
        return f"""struct(owner.layer AS layer, row_no + {north} AS north,
            (column_no + {east}) / n_here AS east, {east} AS side)"""

    west_edge = f"{build_vertex(0, 1)}, {build_vertex(0, 0)}"
    east_edge = f"{build_vertex(1, 0)}, {build_vertex(1, 1)}"
    return (
        indexed_cells.selectExpr(
            "owner", "row_no", f"stack(2, {west_edge}, {east_edge}) AS (previous, node)"
        )
        .groupBy("node.layer", "row_no", "node.east")
        .agg(*aliased_columns(sides="collect_list(struct(owner, previous, node))"))
        .select("sides")
    )


def _vertical_neighbour_pairs(indexed_cells: DataFrame) -> DataFrame:
    """Pair each cell ``a`` with the cells ``b`` in the row above that share more than a vertex."""
    first = "column_no * n_above div n_here"
    last = "((column_no + 1) * n_above - 1) div n_here"
    cell_above = (
        f"struct(owner.layer AS layer, {pack_cell('above', 'row_no + 1')} AS cell)"
    )
    return (
        indexed_cells.selectExpr("*", f"explode(sequence({first}, {last})) AS above")
        .select(*aliased_columns(a="owner", b=cell_above))
        .join(indexed_cells.selectExpr("owner AS b"), "b", "left_semi")
        .select("a", "b")
    )
