"""Build deduplicated truck tracks from GPS pings and derive movement metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from haulwatch.functions.clock import EPOCH, minutes, period_index, seconds_between
from haulwatch.functions.columns import Sql, double, finite_or_null, aliased_columns
from haulwatch.functions.geo import great_circle_km, is_valid_position
from haulwatch.operators.slices import with_neighbours
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources.schemas import DAY_KEY

MAX_PLAUSIBLE_KMH = 150.0
# The truck's position is treated as unknown during longer gaps between pings.
MAX_GAP_MINUTES = 15

IS_TRACKABLE = f"truck_id IS NOT NULL AND ts IS NOT NULL AND {is_valid_position()}"
POSITION_COLUMNS = ["latitude", "longitude"]

# Deduplication keeps the minimum of this struct: the earliest received ping, with the remaining
# fields as tie-breakers so that the result doesn't depend on row order.
DEDUP_ORDER = f"""struct(received_at, latitude, longitude,
    {finite_or_null("speed_kmh")} IS NULL AS lacks_speed, {finite_or_null("speed_kmh")} AS speed_kmh)"""


def build_clean_tracks(pings: DataFrame) -> DataFrame:
    """Deduplicate valid pings by truck and timestamp, with the original count in ``n_copies``."""
    return (
        pings.filter(IS_TRACKABLE)
        # This aggregation sorts by its keys, and pings are already nearly sorted by time.
        .groupBy("ts", "truck_id")
        .agg(*aliased_columns(fix=f"min({DEDUP_ORDER})", n_copies="count(*)"))
        .selectExpr(
            "truck_id",
            "ts",
            "fix.latitude",
            "fix.longitude",
            "fix.speed_kmh",
            "fix.received_at",
            "n_copies",
        )
    )


def find_untrackable_pings(pings: DataFrame) -> DataFrame:
    """Return the pings excluded from tracks, with the rejection ``reason``."""
    reason = """CASE WHEN truck_id IS NULL THEN 'no_truck_id'
        WHEN ts IS NULL THEN 'no_time' ELSE 'bad_position' END"""
    return pings.filter(f"NOT ({IS_TRACKABLE})").select(
        "*", *aliased_columns(reason=reason)
    )


def leg_distance_km(start: str, end: str) -> Sql:
    """Return SQL for the distance between two pings, given as prefixes like ``'prev.'`` or ``''``."""
    return great_circle_km(
        f"{start}latitude", f"{start}longitude", f"{end}latitude", f"{end}longitude"
    )


def _leg_speed_kmh(start: str, end: str) -> Sql:
    return f"{leg_distance_km(start, end)} / {seconds_between(f'{start}ts', f'{end}ts')} * 3600"


def build_ping_legs(tracks: DataFrame) -> DataFrame:
    """Compute distance, duration and implied speed for each pair of consecutive same-day pings."""
    legs = (
        with_neighbours(tracks, POSITION_COLUMNS)
        .filter("date(next.ts) = date(ts)")
        .select(
            "truck_id",
            *aliased_columns(
                start_ts="ts",
                end_ts="next.ts",
                date="date(ts)",
                seconds=seconds_between("ts", "next.ts"),
                km=leg_distance_km("", "next."),
            ),
        )
    )
    return legs.selectExpr("*", "km / seconds * 3600 AS implied_kmh")


def detect_gps_spikes(
    tracks: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Find pings whose implied inbound and outbound speeds both exceed ``max_kmh``.

    A ping is a spike only if the direct speed between its two neighbours is within the limit.
    """
    speed_limit = double(max_kmh)
    return (
        with_neighbours(tracks, POSITION_COLUMNS)
        .select(
            "truck_id",
            "ts",
            *POSITION_COLUMNS,
            *aliased_columns(
                kmh_in=_leg_speed_kmh("prev.", ""),
                kmh_out=_leg_speed_kmh("", "next."),
                kmh_skipped=_leg_speed_kmh("prev.", "next."),
            ),
        )
        .filter(
            f"kmh_in > {speed_limit} AND kmh_out > {speed_limit} AND kmh_skipped <= {speed_limit}"
        )
    )


def resample_tracks(
    tracks: DataFrame, interval_minutes: int = 5, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Resample tracks at epoch-aligned intervals, interpolating gaps up to ``max_gap_minutes``.

    Each ping produces the samples from its own timestamp (inclusive) to the next ping (exclusive).
    """
    range_end = f"if(next.ts - ts <= {minutes(max_gap_minutes)}, next.ts, ts)"
    sample_indices = f"sequence({period_index('ts', interval_minutes)}, {period_index('reach', interval_minutes)})"
    fraction = (
        f"{seconds_between('ts', 'mark_ts')} / {seconds_between('ts', 'next.ts')}"
    )
    position_exprs = {
        c: f"if(mark_ts = ts, {c}, {c} + (next.{c} - {c}) * {fraction})"
        for c in POSITION_COLUMNS
    }
    return (
        with_neighbours(tracks, POSITION_COLUMNS)
        .select("*", *aliased_columns(reach=range_end))
        .selectExpr("*", f"explode({sample_indices}) AS mark_no")
        .select(
            "*",
            *aliased_columns(
                mark_ts=f"{EPOCH} + mark_no * {minutes(interval_minutes)}"
            ),
        )
        .filter("mark_ts = ts OR (mark_ts > ts AND mark_ts < reach)")
        .select(
            "truck_id",
            "mark_ts",
            *aliased_columns(**position_exprs, interpolated="mark_ts != ts"),
        )
    )


def compute_truck_day_utilization(
    legs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute distance driven and driving, standing and unobserved minutes per truck-day.

    A leg is unobserved if it spans an outage or implies an impossible speed.
    """
    activity_expr = f"""CASE
        WHEN seconds > {MAX_GAP_MINUTES * 60} OR implied_kmh > {double(MAX_PLAUSIBLE_KMH)}
            THEN 'unobserved'
        WHEN implied_kmh < {double(rules.standing_kmh)} THEN 'standing'
        ELSE 'driving' END"""
    duration_aggs = {
        f"{name}_minutes": f"sum(if(activity = '{name}', seconds, 0)) / 60"
        for name in ("driving", "standing", "unobserved")
    }
    return (
        legs.withColumn("activity", expr(activity_expr))
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                first_ts="min(start_ts)",
                last_ts="max(end_ts)",
                km_driven="sum(if(activity = 'driving', km, 0))",
                **duration_aggs,
            )
        )
    )


def score_distance_outliers(
    utilization: DataFrame, min_days: int = 5, max_z: float = 3.5
) -> DataFrame:
    """Flag outliers in each truck's daily distance using a robust (median/MAD) z-score."""
    # A truck has one row per date, so window partition size is bounded by the number of dates.
    truck_window = "OVER (PARTITION BY truck_id)"
    # 0.6745 is the median absolute deviation of the standard normal distribution.
    z_score = "0.6745D * (km_driven - median_km) / greatest(mad_km, 1)"
    return (
        utilization.selectExpr(
            *DAY_KEY,
            "km_driven",
            f"count(*) {truck_window} AS n_days",
            f"median(km_driven) {truck_window} AS median_km",
        )
        .select(
            "*",
            *aliased_columns(
                mad_km=f"median(abs(km_driven - median_km)) {truck_window}"
            ),
        )
        .select(
            "*", *aliased_columns(robust_z=f"if(n_days >= {min_days}, {z_score}, NULL)")
        )
        .select(
            "*", *aliased_columns(is_outlier=f"abs(robust_z) > {double(max_z)} IS TRUE")
        )
    )
