"""Data quality profiling of raw telemetry, for tracker maintenance."""

from pyspark.sql import DataFrame

from haulwatch.functions.clock import minutes, seconds_between
from haulwatch.functions.columns import double, aliased_columns
from haulwatch.functions.geo import is_valid_position
from haulwatch.operators.tracks import MAX_PLAUSIBLE_KMH, POSITION_COLUMNS


def ping_profile(pings: DataFrame) -> DataFrame:
    """Return a single row with counts of pings, distinct truck ids and distinct dates."""
    return (
        pings.groupBy("truck_id", *aliased_columns(date="date(ts)"))
        .count()
        .agg(
            *aliased_columns(
                n_pings="nvl(sum(count), 0)",
                n_trucks="count(DISTINCT truck_id)",
                n_days="count(DISTINCT date)",
            )
        )
    )


def telemetry_quality(
    pings: DataFrame, trucks: DataFrame, late_minutes: int = 10
) -> DataFrame:
    """Count invalid, duplicate and late pings for each reporting or registered truck.

    Pings with a null truck id are grouped into a separate row.
    """
    valid_filter = f"FILTER (WHERE {is_valid_position()})"
    is_plausible_speed = f"(speed_kmh BETWEEN 0 AND {double(MAX_PLAUSIBLE_KMH)})"
    timestamp_stats = pings.groupBy("truck_id", "ts").agg(
        *aliased_columns(
            n_pings="count(*)",
            n_bad_position=f"count_if(NOT {is_valid_position()})",
            n_bad_speed=f"count_if({is_plausible_speed} IS NOT TRUE)",
            n_late=f"count_if(received_at - ts > {minutes(late_minutes)})",
            last_received="max(received_at)",
            conflict=" OR ".join(
                f"min({c}) {valid_filter} != max({c}) {valid_filter}"
                for c in POSITION_COLUMNS
            ),
        )
    )
    count_exprs = {
        "n_pings": "sum(n_pings)",
        "n_no_time": "sum(if(ts IS NULL, n_pings, 0))",
        "n_bad_position": "sum(n_bad_position)",
        "n_bad_speed": "sum(n_bad_speed)",
        "n_repeats": "sum(if(ts IS NULL, 0, n_pings - 1))",
        "n_conflicts": "count_if(conflict AND ts IS NOT NULL)",
        "n_late": "sum(n_late)",
    }
    max_delay = f"max({seconds_between('ts', 'last_received')})"
    return (
        timestamp_stats.groupBy("truck_id")
        .agg(*aliased_columns(**count_exprs, max_delay_seconds=max_delay))
        .join(
            trucks.selectExpr("truck_id", "true AS listed", "tracker_model"),
            "truck_id",
            "full",
        )
        .selectExpr(
            "truck_id",
            "listed IS TRUE AS registered",
            "tracker_model",
            *(f"nvl({name}, 0) AS {name}" for name in count_exprs),
            "max_delay_seconds",
        )
    )
