"""Propose missing zones based on the alerts that operators dismiss."""

from pyspark.sql import DataFrame

from haulwatch.functions.columns import aliased_columns
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.stops import summarise_clusters
from haulwatch.operators.zones import AUTHORIZED_LISTS
from haulwatch.sources.schemas import DAY_KEY

PROPOSED_LIST = "proposed"


def cluster_days(clustered_stops: DataFrame) -> DataFrame:
    """Return the distinct truck-days on which each cluster's stops start."""
    days = clustered_stops.selectExpr(
        "cluster_id", "truck_id", "date(started_at) AS date"
    )
    return days.distinct()


def propose_zones(clustered_stops: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the stop clusters whose truck-days have more dismissed than confirmed alerts."""
    verdict_counts = (
        lookup_join(cluster_days(clustered_stops), alerts, DAY_KEY)
        .groupBy("cluster_id")
        .agg(
            *aliased_columns(
                n_dismissed="count_if(review_status = 'false_positive')",
                n_confirmed="count_if(review_status = 'true_positive')",
            )
        )
        .filter("n_dismissed > n_confirmed")
    )
    return summarise_clusters(clustered_stops).join(verdict_counts, "cluster_id")


def with_proposals(places: DataFrame, proposals: DataFrame) -> DataFrame:
    """Append proposals to the registered places as authorized zones with the lowest priority."""
    proposed_places = proposals.selectExpr(
        "cluster_id AS zone_id",
        f"'{PROPOSED_LIST}' AS list_name",
        "concat('Proposed site ', cluster_id) AS zone_name",
        "'site' AS zone_type",
        "lat",
        "lon",
        "false AS restricted",
        f"{len(AUTHORIZED_LISTS) + 1} AS list_rank",
    )
    return places.unionByName(proposed_places, allowMissingColumns=True)


def decision_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each truck-day's dwell, severity and anomaly flag under two zone catalogs."""

    def select_with_suffix(decisions: DataFrame, suffix: str) -> DataFrame:
        columns = {
            "dwell": "dwell_unknown_pings",
            "severity": "severity",
            "flagged": "is_anomaly",
        }
        return decisions.select(
            *DAY_KEY,
            *aliased_columns(**{f"{n}_{suffix}": c for n, c in columns.items()}),
        )

    flag_change = """CASE WHEN flagged_before = flagged_after THEN 'same'
        WHEN flagged_after THEN 'raised' ELSE 'cleared' END"""
    joined = select_with_suffix(before, "before").join(
        select_with_suffix(after, "after"), DAY_KEY
    )
    comparison_columns = [
        "dwell_before",
        "dwell_after",
        "severity_before",
        "severity_after",
    ]
    return joined.select(
        *DAY_KEY, *comparison_columns, *aliased_columns(flag_change=flag_change)
    )
