"""Plans for GPS tracks, driven legs and planned routes."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.loading import store_tracks
from haulwatch.operators import alignment, behaviour, cells, routes, tracks
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.workspace import new_scratch_path


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return pings with valid positions, deduplicated by truck and timestamp."""
    pings = Fleet(spark, tables_dir).pings
    return store_tracks(pings, new_scratch_path(spark, "tracks")).drop("date")


def ping_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute distance, duration and implied speed between consecutive pings per truck-day."""
    return tracks.build_ping_legs(Fleet(spark, tables_dir).tracks)


def gps_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect single-fix GPS outliers where the position jumps and immediately returns."""
    return tracks.detect_gps_spikes(Fleet(spark, tables_dir).tracks)


def track_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample all tracks to aligned five-minute intervals."""
    return tracks.resample_tracks(Fleet(spark, tables_dir).tracks)


def truck_day_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each truck-day's distance and its driving, stationary and unobserved time."""
    return tracks.compute_truck_day_utilization(ping_legs(spark, tables_dir))


def truck_habit_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each day's distance against the truck's median and flag outliers."""
    return tracks.score_distance_outliers(truck_day_utilization(spark, tables_dir))


def route_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return current route plan legs with distance, expected minutes and expected ping count."""
    legs = routes.route_legs(Fleet(spark, tables_dir).plans)
    return legs.drop("from_lat", "from_lon", "to_lat", "to_lon")


def route_densify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate the expected ping positions along each planned leg."""
    return routes.densify_legs(routes.route_legs(Fleet(spark, tables_dir).plans))


def route_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each truck's deviation from its planned route to reveal unauthorized trips."""
    fleet = Fleet(spark, tables_dir)
    return routes.route_deviation(fleet.tracks, fleet.plans)


def plan_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the planned stops each truck made, in total and in the planned order."""
    fleet = Fleet(spark, tables_dir)
    return routes.plan_adherence(fleet.tracks, fleet.plans)


def route_rarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each truck-day's route rarity by how few other trucks visit the same cells."""
    fleet = Fleet(spark, tables_dir)
    return cells.route_rarity(fleet.tracks, fleet.index)


def route_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how well each truck-day's track aligns with its plan, in forward and reverse order."""
    fleet = Fleet(spark, tables_dir)
    return alignment.align_routes(fleet.tracks, fleet.plans)


def driving_behavior_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each truck's rates of off-hours driving and speeding relative to same-cell peers."""
    return behaviour.driving_scores(Fleet(spark, tables_dir).tracks)
