"""Plans for incidents, stops, zone visits and the analyses derived from them."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.jobs.proposals import build_draft_catalog
from haulwatch.operators import episodes, passages, stops, visits
from haulwatch.plans.fleet import Fleet
from haulwatch.sources.workspace import new_scratch_path


def restricted_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each restricted-zone incident with its zone, entry time and duration."""
    fleet = Fleet(spark, tables_dir)
    return episodes.restricted_incidents(fleet.tracks, fleet.index, fleet.places)


def restricted_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return intervals inside a restricted zone's radius, including those between two pings."""
    fleet = Fleet(spark, tables_dir)
    return passages.restricted_passages(fleet.tracks, fleet.places)


def off_hours_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize driving outside working hours into trips."""
    fleet = Fleet(spark, tables_dir)
    return episodes.off_hours_trips(fleet.tracks, fleet.index)


def unknown_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return stops of at least ten minutes outside all authorized zones."""
    return Fleet(spark, tables_dir).stops


def nearest_zone_to_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each unknown stop's nearest authorized zone, to distinguish gate queues from misuse."""
    fleet = Fleet(spark, tables_dir)
    stop_locations = fleet.stops.select(
        "truck_id", "started_at", "minutes", "lat", "lon"
    )
    return stops.with_nearest_zone(stop_locations, fleet.places).drop("lat", "lon")


def unknown_site_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster recurring stops at locations that are not in any zone catalog."""
    return stops.site_clusters(Fleet(spark, tables_dir).stops)


def review_zone_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose zones from dismissed alerts and return their impact on each decision."""
    fleet = Fleet(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "proposals")
    return build_draft_catalog(
        fleet.pings, fleet.places, fleet.table("alert_reviews"), scratch_dir
    ).changes


def truck_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find truck pairs stopped together at an unknown location (possible fuel or load transfers)."""
    return stops.truck_encounters(Fleet(spark, tables_dir).stops)


def encounter_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group trucks into connected components linked by encounters at unknown locations."""
    return stops.encounter_groups(truck_encounters(spark, tables_dir))


def zone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return authorized-zone visits lasting at least ten minutes."""
    return Fleet(spark, tables_dir).visits


def zone_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute visit duration statistics per authorized zone, including zones with no visits."""
    fleet = Fleet(spark, tables_dir)
    return visits.compute_zone_turnaround(fleet.visits, fleet.places)


def zone_occupancy_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the peak concurrent truck count per zone and date, to identify queues."""
    return visits.compute_peak_occupancy(Fleet(spark, tables_dir).visits)


def haul_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the visit sequence and load counts for each truck-day."""
    return visits.summarize_haul_cycles(Fleet(spark, tables_dir).visits)


def zone_transit_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute transit counts and travel times per origin-destination zone pair."""
    fleet = Fleet(spark, tables_dir)
    return visits.build_transit_matrix(visits.transits(fleet.visits), fleet.places)


def depot_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the shortest path by observed travel time from each depot to every reachable zone."""
    places = Fleet(spark, tables_dir).places
    return visits.compute_depot_travel_times(
        zone_transit_matrix(spark, tables_dir), places
    )
