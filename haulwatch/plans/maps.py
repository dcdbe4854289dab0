"""Plans for trajectories, map layers and the pings that support anomaly decisions."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.worldgrid import WorldGrid
from haulwatch.jobs import maps
from haulwatch.jobs.detection import run_detection
from haulwatch.jobs.tiles import export_tiles
from haulwatch.operators import layers
from haulwatch.operators import trajectories as paths
from haulwatch.operators.catalogs import nest_catalogs
from haulwatch.operators.enrich import ping_flags
from haulwatch.operators.tiles import path_lengths
from haulwatch.parallel import run_in_parallel
from haulwatch.plans.fleet import Fleet
from haulwatch.sources import geojson
from haulwatch.sources.catalog_files import write_catalog
from haulwatch.sources.schemas import DAY_KEY, FIX_COLUMNS
from haulwatch.sources.tables import table_path
from haulwatch.sources.workspace import new_scratch_path


def trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each truck-day's pings as numbered path points for maps and replay."""
    return paths.path_points(Fleet(spark, tables_dir).pings)


def trajectory_simplify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplify each trajectory with a tolerance of 50 metres."""
    return paths.simplify_paths(trajectories(spark, tables_dir))


def paths_through_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all paths through GeoJSON and return their point counts and start positions."""
    segments = paths.path_segments(trajectories(spark, tables_dir))
    geojson_path = geojson.write_lines(
        segments, new_scratch_path(spark, "paths"), "paths"
    )
    properties_schema = "truck_id string, date date, segment_no bigint"
    return layers.describe_paths(
        geojson.read_lines(spark, geojson_path, properties_schema)
    )


def zone_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all zones as styled markers and circles."""
    return layers.zone_layer(Fleet(spark, tables_dir).places)


def normal_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the observed truck-days that are not flagged as anomalies."""
    fleet = Fleet(spark, tables_dir)
    return layers.normal_days(fleet.enriched, fleet.decisions)


def normal_day_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically sample eight unflagged truck-days to display alongside flagged ones."""
    decisions = Fleet(spark, tables_dir).decisions.select(
        *DAY_KEY, "is_anomaly", "severity"
    )
    return layers.normal_day_sample(decisions).select(
        *DAY_KEY, "draw_no", "severity", "pool_size"
    )


def flagged_day_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pings of all flagged truck-days with their evidence flags."""
    fleet = Fleet(spark, tables_dir)
    pings = layers.flagged_day_pings(fleet.enriched, fleet.decisions)
    return pings.select(*DAY_KEY, *FIX_COLUMNS[1:], "zone", "severity", *ping_flags())


def drilldown_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first high-severity truck-day and its mean position, the drill-down map centre."""
    fleet = Fleet(spark, tables_dir)
    return layers.drilldown_centre(fleet.enriched, fleet.decisions)


def overview_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build styled paths for flagged and sampled normal truck-days directly from the tables."""
    fleet = Fleet(spark, tables_dir)
    truck_days = layers.overview_days(fleet.decisions)
    return layers.describe_overview(layers.styled_paths(fleet.enriched, truck_days))


def drilldown_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build styled paths for all high-severity truck-days directly from the tables."""
    fleet = Fleet(spark, tables_dir)
    segments = layers.styled_paths(
        fleet.enriched, layers.drilldown_days(fleet.decisions)
    )
    centre = layers.drilldown_centre(fleet.enriched, fleet.decisions)
    return layers.describe_drilldown(segments, centre)


def overview_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection, export the overview map from its output, and summarize each path."""
    output_dir = _run_detection_job(spark, tables_dir)
    return maps.export_overview(spark, output_dir, output_dir, "parquet")


def drilldown_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection, export the drill-down map from its output, and summarize each path."""
    output_dir = _run_detection_job(spark, tables_dir)
    return maps.export_drilldown(spark, output_dir, output_dir, "parquet")


def map_layer_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection, export both maps, and read back their layer manifests."""
    output_dir = _run_detection_job(spark, tables_dir)
    run_in_parallel(
        spark,
        lambda: maps.export_overview(spark, output_dir, output_dir, "parquet"),
        lambda: maps.export_drilldown(spark, output_dir, output_dir, "parquet"),
    )
    return maps.read_manifests(spark, output_dir)


def path_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run detection, clip all paths to map tiles, and return each path's length per tile."""
    detection_dir = _run_detection_job(spark, tables_dir)
    return path_lengths(
        export_tiles(spark, detection_dir, new_scratch_path(spark, "tiles"), "parquet")
    )


def cover_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the authorized and restricted cells as polygons with holes and return the vertices."""
    return maps.export_outlines(
        Fleet(spark, tables_dir).places, new_scratch_path(spark, "outlines")
    )


def worldwide_cover_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the polygons that detection uses on the worldwide grid and return the vertices."""
    places = Fleet(spark, tables_dir).places
    output_dir = new_scratch_path(spark, "outlines")
    return maps.export_outlines(places, output_dir, WorldGrid())


def _run_detection_job(spark: SparkSession, tables_dir: str) -> str:
    output_dir = new_scratch_path(spark, "maps")
    zones_path = write_catalog(
        nest_catalogs(Fleet(spark, tables_dir).places), output_dir
    )
    run_detection(
        spark, table_path(tables_dir, "gps_pings"), zones_path, output_dir, "parquet"
    )
    return output_dir
