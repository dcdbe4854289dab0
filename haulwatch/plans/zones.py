"""Plans for zones, zone catalogs and geofences."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs import catalogs
from haulwatch.operators import geofences, zones
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.tables import write_table
from haulwatch.sources.workspace import new_scratch_path


def authorized_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cells covering authorized zones, assigning overlaps to the first listed zone."""
    return zones.build_authorized_cover(Fleet(spark, tables_dir).places)


def restricted_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cells covering restricted zones, assigning overlaps to the last listed zone."""
    return zones.build_restricted_cover(Fleet(spark, tables_dir).places)


def authorized_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all depots, sites, quarries and disposal zones, numbered by precedence."""
    return zones.authorized_locations(Fleet(spark, tables_dir).places)


def zone_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find zone pairs with overlapping cells, where one shadows or conflicts with the other."""
    return zones.find_zone_overlaps(Fleet(spark, tables_dir).places)


def publish_zone_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the zone registry as one JSON catalog per fleet and return the entries written."""
    places = Fleet(spark, tables_dir).places
    return catalogs.publish_catalogs(places, new_scratch_path(spark, "catalogs"))


def load_zone_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the fleets' catalog snapshots into validated entries."""
    snapshots = Fleet(spark, tables_dir).table("zone_catalogs")
    return catalogs.load_catalogs(snapshots, new_scratch_path(spark, "catalogs"))


def zone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all catalog snapshots into a history of zone versions and their validity periods."""
    history = catalogs.ZoneHistory(spark, new_scratch_path(spark, "history"))
    history.merge(Fleet(spark, tables_dir).table("zone_catalogs"))
    return history.read()


def radius_geofence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the pings each restricted zone's cell cover misses or adds versus its exact radius."""
    fleet = Fleet(spark, tables_dir)
    return geofences.radius_audit(fleet.pings, fleet.places)


def polygon_geofence_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return polygon geofence hits per truck-day and write invalid fences to a separate table."""
    fleet = Fleet(spark, tables_dir)
    fences = fleet.table("geofences")
    invalid_fences = geofences.unusable_fences(fences)
    write_table(invalid_fences, new_scratch_path(spark, "fences"), "unusable_fences")
    return geofences.fence_hits(fleet.pings, fences)


def polygon_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the grid cells covering each polygon geofence."""
    return geofences.fence_cover(Fleet(spark, tables_dir).table("geofences"))
