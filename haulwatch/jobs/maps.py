"""Jobs that export stored detection output as GeoJSON layers.

Each map is a directory of layers plus a manifest of display settings. A path of more than about
two thousand points is split into consecutive line features, identified by ``segment_no``. On the
worldwide grid, paths are split at the antimeridian and the overview is centred on the zones.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.hexgrid import DEFAULT_GRID
from haulwatch.functions.worldgrid import Grid, WorldGrid
from haulwatch.operators import layers, outlines
from haulwatch.operators.catalogs import catalog_places
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.reports import decision_summary
from haulwatch.parallel import run_in_parallel
from haulwatch.sources import geojson
from haulwatch.sources.catalog_files import read_catalog
from haulwatch.sources.datasets import (
    DECISIONS,
    DEFAULT_INPUT_NAMES,
    ENRICHED_PINGS,
    InputNames,
)
from haulwatch.sources.folders import join_path, glob_paths
from haulwatch.sources.tables import replacing_writer
from haulwatch.sources.workspace import materialize

# The (layer, shape) pairs in each map.
_ZONE_SHAPES = [("zones", "marker"), ("zones", "circle")]
OVERVIEW_SHAPES = [
    *_ZONE_SHAPES,
    ("normal", "path"),
    ("anomalies", "path"),
    ("anomalies", "start"),
]
DRILLDOWN_SHAPES = [*_ZONE_SHAPES, ("anomalies", "path")]

_MANIFEST_SCHEMA = """zoom int, center_lat double, center_lon double,
    shapes array<struct<layer string, shape string, n_features bigint, visible boolean,
        fill_opacity double, outline_weight int, radius_px int>>"""


def export_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    output_format: str = "csv",
    sample_size: int = 8,
    seed: int = 1,
    input_names: InputNames = DEFAULT_INPUT_NAMES,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write all flagged paths, a sample of normal ones, start markers, zones and totals.

    Overwrites any existing export in ``output_dir/overview_map``. ``output_format`` is the format
    of the stored detection output. Returns one row per exported path.
    """
    zones_path = join_path(data_dir, input_names.catalog)
    zones, enriched, decisions = _read_inputs(
        spark, zones_path, output_dir, output_format
    )
    map_dir = join_path(output_dir, "overview_map")
    observed_days = layers.with_undecided_days(decisions, enriched)
    days = materialize(
        layers.overview_days(observed_days, sample_size, seed), "map-days"
    )
    centre = _overview_centre(zones, grid)
    totals = decision_summary(decisions).selectExpr(
        "n_decisions AS n_truck_days", "n_flagged", "n_high"
    )
    segments = materialize(layers.styled_paths(enriched, days), "segments")
    _, *layer_files = run_in_parallel(
        spark,
        lambda: replacing_writer(totals).json(join_path(map_dir, "totals.json")),
        lambda: geojson.write_points(zones, map_dir, "zones"),
        lambda: geojson.write_lines(
            segments, map_dir, "paths", isinstance(grid, WorldGrid)
        ),
        lambda: geojson.write_points(layers.start_markers(segments), map_dir, "starts"),
    )
    features = _read_exported_features(spark, *layer_files)
    manifest = layers.manifest(centre, layers.OVERVIEW_ZOOM, OVERVIEW_SHAPES, features)
    replacing_writer(manifest).json(join_path(map_dir, "manifest.json"))
    return layers.describe_overview(segments)


def export_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    output_format: str = "csv",
    input_names: InputNames = DEFAULT_INPUT_NAMES,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Write all high-severity paths, the zones and the map's centre.

    Output goes to ``output_dir/drilldown_map``; nothing is written if there are no high-severity
    days. Returns one row per exported path.
    """
    zones_path = join_path(data_dir, input_names.catalog)
    zones, enriched, decisions = _read_inputs(
        spark, zones_path, output_dir, output_format
    )
    map_dir = join_path(output_dir, "drilldown_map")
    days = layers.drilldown_days(decisions)
    segments, centre = run_in_parallel(
        spark,
        lambda: materialize(layers.styled_paths(enriched, days), "segments"),
        lambda: materialize(
            layers.drilldown_centre(enriched, decisions, grid), "centre"
        ),
    )
    if not centre.isEmpty():
        _, *layer_files = run_in_parallel(
            spark,
            lambda: geojson.write_points(centre, map_dir, "centre"),
            lambda: geojson.write_points(zones, map_dir, "zones"),
            lambda: geojson.write_lines(
                segments, map_dir, "paths", isinstance(grid, WorldGrid)
            ),
        )
        features = _read_exported_features(spark, *layer_files)
        manifest = layers.manifest(
            centre, layers.DRILLDOWN_ZOOM, DRILLDOWN_SHAPES, features
        )
        replacing_writer(manifest).json(join_path(map_dir, "manifest.json"))
    return layers.describe_drilldown(segments, centre)


def read_manifests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per exported map, layer and shape, with the settings needed to display it.

    If the overview has no high-severity days, any existing drill-down is stale and is excluded.
    """
    totals = spark.read.json(
        join_path(output_dir, "overview_map", "totals.json"), "n_high bigint"
    )
    has_current_drilldown = totals.first().n_high and glob_paths(
        spark, output_dir, "drilldown_map/manifest.json"
    )
    manifests = (
        spark.read.json(
            join_path(output_dir, f"{name}_map", "manifest.json"), _MANIFEST_SCHEMA
        ).selectExpr(
            f"'{name}' AS map", "inline(shapes)", "zoom", "center_lat", "center_lon"
        )
        for name in (
            ["overview", "drilldown"] if has_current_drilldown else ["overview"]
        )
    )
    return reduce(DataFrame.union, manifests)


def export_outlines(
    places: DataFrame, output_dir: str, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Write polygons of the areas that detection actually treats as authorized or restricted.

    Overwrites any existing export at ``output_dir/cover_outlines.geojsonl``. Each polygon includes
    its layer and zones. Returns one row per vertex of each ring.
    """
    areas, vertices = outlines.dissolve(outlines.cover_cells(places, grid), grid)
    geojson.write_polygons(
        outlines.polygons(areas, vertices), output_dir, "cover_outlines"
    )
    return lookup_join(vertices, areas.drop("zones"), outlines.AREA_KEY)


def _overview_centre(zones: DataFrame, grid: Grid) -> DataFrame:
    if isinstance(grid, WorldGrid):
        return zones.agg(*aliased_columns(**grid.mean_position("lat", "lon")))
    origin = aliased_columns(lat=double(grid.origin_lat), lon=double(grid.origin_lon))
    return zones.sparkSession.range(1).select(*origin)


def _read_exported_features(
    spark: SparkSession, zones_file: str, paths_file: str, *marker_files: str
) -> DataFrame:
    """Return the ``layer`` and ``shape`` of each feature. A multi-segment path counts once."""

    def read_layer(path: str) -> DataFrame:
        return geojson.read_properties(
            spark, path, "layer string, shape string, segment_no bigint"
        )

    lines = (
        read_layer(paths_file)
        .filter("segment_no = 0")
        .selectExpr("nvl(layer, 'anomalies')", "'path'")
    )
    markers = [
        read_layer(path).selectExpr("'anomalies'", "'start'") for path in marker_files
    ]
    zones = read_layer(zones_file).selectExpr("'zones' AS layer", "shape")
    return reduce(DataFrame.union, [zones, lines, *markers])


def _read_inputs(
    spark: SparkSession, zones_path: str, output_dir: str, output_format: str
) -> list[DataFrame]:
    """Read the zone layer, the enriched pings and the decisions in parallel."""

    def read_zone_layer() -> DataFrame:
        layer = layers.zone_layer(catalog_places(read_catalog(spark, zones_path)))
        return layers.with_circle_style(layer.drop("zone_id"))

    return run_in_parallel(
        spark,
        read_zone_layer,
        lambda: ENRICHED_PINGS.read(
            spark, ENRICHED_PINGS.path(output_dir, output_format)
        ),
        lambda: DECISIONS.read(spark, DECISIONS.path(output_dir, output_format)),
    )
