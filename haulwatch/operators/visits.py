"""Zone usage, transit and haul cycle metrics derived from visits to authorized zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.clock import minutes, minutes_between, period_index
from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.graphs import shortest_paths
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.ranking import exact_percentiles, with_running_total
from haulwatch.operators.routes import with_leg_estimates
from haulwatch.operators.sizing import fits_broadcast
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize


def compute_zone_turnaround(visits: DataFrame, places: DataFrame) -> DataFrame:
    """Compute visit durations and overlong counts per authorized zone, including unvisited zones.

    A visit is overlong if it takes more than twice the zone's median.
    """
    visits = materialize(
        visits.select("zone_id", "truck_id", "arrived_at", "minutes"), "visits"
    )
    percentiles = exact_percentiles(
        visits, ["zone_id"], "minutes", p50_minutes=50, p90_minutes=90
    )
    # A half-microsecond tolerance stops float error flagging a visit of exactly twice the median.
    is_overlong = "minutes > 2 * p50_minutes + 0.5D / 60e6"
    zone_stats = (
        lookup_join(visits, percentiles, ["zone_id"])
        .groupBy("zone_id")
        .agg(
            *aliased_columns(
                n_visits="count(*)",
                n_trucks="count(DISTINCT truck_id)",
                p50_minutes="max(p50_minutes)",
                p90_minutes="max(p90_minutes)",
                n_overlong=f"count_if({is_overlong})",
                last_visit_at="max(arrived_at)",
            )
        )
    )
    zones = places.filter("NOT restricted").select("zone_id", "zone_name")
    return zones.join(zone_stats, "zone_id", "left").fillna(
        0, ["n_visits", "n_trucks", "n_overlong"]
    )


def transits(visits: DataFrame, max_minutes: int = 180) -> DataFrame:
    """Return one row per trip between a truck's consecutive visits to different zones."""
    truck_window = "OVER (PARTITION BY truck_id ORDER BY arrived_at)"
    return (
        visits.selectExpr(
            "truck_id",
            "left_at AS departed_at",
            "zone_id AS from_zone_id",
            f"lead(zone_id) {truck_window} AS to_zone_id",
            f"lead(arrived_at) {truck_window} AS reached_at",
        )
        .filter(
            f"to_zone_id != from_zone_id AND reached_at - departed_at <= {minutes(max_minutes)}"
        )
        .select(
            "*", *aliased_columns(minutes=minutes_between("departed_at", "reached_at"))
        )
    )


def with_zone_distance(df: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``km`` and ``expected_minutes`` between ``from_zone_id`` and ``to_zone_id``."""
    centres = places.filter("NOT restricted").select("zone_id", "lat", "lon")
    joined = df
    can_broadcast = fits_broadcast(centres)
    for prefix in ("from", "to"):
        endpoints = centres.toDF(f"{prefix}_zone_id", f"{prefix}_lat", f"{prefix}_lon")
        joined = lookup_join(
            joined, endpoints, [f"{prefix}_zone_id"], is_small=can_broadcast
        )
    return with_leg_estimates(joined).select(*df.columns, "km", "expected_minutes")


def build_transit_matrix(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Build an origin-destination matrix of traffic and observed and expected travel times."""
    route_key = ["from_zone_id", "to_zone_id"]
    trips = materialize(trips.select(*route_key, "truck_id", "minutes"), "transits")
    traffic = trips.groupBy(*route_key).agg(
        *aliased_columns(n_transits="count(*)", n_trucks="count(DISTINCT truck_id)")
    )
    travel_times = exact_percentiles(
        trips, route_key, "minutes", median_minutes=50, p90_minutes=90
    )
    return with_zone_distance(traffic.join(travel_times, route_key), places)


def compute_depot_travel_times(
    transit_matrix: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the fastest path over observed transits from each depot to each reachable zone."""
    edges = materialize(
        transit_matrix.selectExpr(
            "from_zone_id AS src", "to_zone_id AS dst", "median_minutes AS cost"
        ),
        "links",
    )
    depots = places.filter("list_name = 'depot'").selectExpr("zone_id AS origin")
    return (
        shortest_paths(edges, depots)
        .filter("node != origin")
        .join(edges, expr("origin = src AND node = dst"), "left")
        .selectExpr(
            "origin AS depot_zone_id",
            "node AS zone_id",
            "distance AS minutes",
            "cost AS direct_minutes",
            "previous AS previous_zone_id",
        )
    )


def summarize_haul_cycles(visits: DataFrame) -> DataFrame:
    """Summarize each truck-day's visit sequence and load counts, and flag standard haul cycles.

    The standard cycle is depot, site, one or more (quarry, site) pairs, disposal, depot.
    """
    day_window = "OVER (PARTITION BY truck_id, date ORDER BY arrived_at)"
    deduped_visits = (
        visits.select("*", *aliased_columns(date="date(arrived_at)"))
        .select(
            "*", *aliased_columns(is_return=f"zone_id <=> lag(zone_id) {day_window}")
        )
        .filter("NOT is_return")
        .select("*", *aliased_columns(came_from=f"lag(zone_type) {day_window}"))
    )
    zone_types = "sort_array(collect_list(struct(arrived_at, zone_type))).zone_type"
    standard_cycle = """concat(
        array('depot', 'site'),
        flatten(array_repeat(array('quarry', 'site'), int(greatest((count(*) - 4) div 2, 1)))),
        array('disposal', 'depot'))"""
    return deduped_visits.groupBy(*DAY_KEY).agg(
        *aliased_columns(
            n_calls="int(count(*))",
            pattern=f"array_join({zone_types}, '>')",
            quarry_loads="int(count_if(came_from = 'quarry' AND zone_type = 'site'))",
            disposal_loads="int(count_if(came_from = 'site' AND zone_type = 'disposal'))",
            is_standard=f"{zone_types} = {standard_cycle}",
        )
    )


def compute_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Compute the arrival count and the peak truck count at any arrival, per zone and date.

    Uses a running total of arrivals and departures to avoid a self-join on visits.
    """
    events_expr = """inline(array(
        struct(arrived_at AS at, 1 AS arrivals, 0 AS departures, minutes),
        struct(left_at AS at, 0 AS arrivals, 1 AS departures, 0D AS minutes)))"""
    event_totals = (
        visits.selectExpr("zone_id", events_expr)
        .groupBy("zone_id", "at")
        .agg(
            *aliased_columns(
                arrivals="sum(arrivals)",
                departures="sum(departures)",
                minutes="sum(minutes)",
            )
        )
        .select("*", *aliased_columns(hour_no=period_index("at", 60)))
    )
    occupancy = with_running_total(
        materialize(event_totals, "moves"),
        ["zone_id"],
        "hour_no",
        ["at"],
        "arrivals - departures",
    )
    return (
        occupancy.filter("arrivals > 0")
        .groupBy("zone_id", *aliased_columns(date="date(at)"))
        .agg(
            *aliased_columns(
                n_arrivals="sum(arrivals)",
                peak_trucks="max(before + arrivals)",
                peak_at="min(struct(-(before + arrivals), at)).at",
                truck_minutes="sum(minutes)",
            )
        )
    )
