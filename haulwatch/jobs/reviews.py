"""Maintain the operators' review queue of alerts and their current review status."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.operators.joins import lookup_join
from haulwatch.operators.reviews import KNOWN_VERDICT, clean_reviews, reviewed_alerts
from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path
from haulwatch.sources.incremental import (
    DatePartitionedTable,
    KeyedTable,
    collect_partition_dates,
)
from haulwatch.sources.schemas import DAY_KEY
from haulwatch.sources.workspace import materialize

_COUNTED_REVIEWS_SCHEMA = (
    "review_id bigint, truck_id string, date date, verdict string, reviewer string,"
    " reviewed_at timestamp_ntz"
)
_ALERTS_SCHEMA = (
    "truck_id string, date date, is_anomaly boolean, severity string, primary_reason string,"
    " review_status string, reviewer string, reviewed_at timestamp_ntz, n_reviews bigint,"
    " contested boolean"
)


class AlertStore:
    """Stores alerts and the reviews that determine their status.

    A truck-day's status is always recomputed from all its stored reviews, so merges are
    idempotent and independent of order and batching.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.alerts = DatePartitionedTable(
            spark,
            join_path(store_dir, "alerts"),
            _ALERTS_SCHEMA,
            DAY_KEY,
            "review_status IS NOT NULL",
        )
        self.reviews = DatePartitionedTable(
            spark,
            join_path(store_dir, "reviews"),
            _COUNTED_REVIEWS_SCHEMA,
            ["review_id", "date"],
        )
        self.quarantine = KeyedTable(
            spark,
            join_path(store_dir, "quarantined_reviews"),
            schemas.REVIEWS,
            ["review_id"],
        )

    def raise_alerts(self, decisions: DataFrame) -> None:
        """Update the alerts for the truck-days in ``decisions``, leaving other days unchanged.

        A flagged day is pending unless it has already been reviewed. A day that is no longer
        flagged is retained only if it has been reviewed.
        """
        decision_struct = "struct(is_anomaly, severity, primary_reason)"
        stored_alerts = self.alerts.read().selectExpr(
            *DAY_KEY, f"{decision_struct} AS stored"
        )
        has_changed = (
            f"if(stored IS NULL, is_anomaly, NOT stored <=> {decision_struct})"
        )
        changed_decisions = materialize(
            decisions.join(stored_alerts, DAY_KEY, "left").filter(has_changed), "moved"
        )
        self._refresh(changed_decisions, changed_decisions)

    def merge_reviews(self, reviews: DataFrame, decisions: DataFrame) -> None:
        """Upsert reviews, quarantine those without a known verdict, and refresh affected alerts."""
        self.quarantine.upsert(reviews.filter(f"NOT ({KNOWN_VERDICT})").distinct())
        valid_reviews = clean_reviews(reviews)
        self.reviews.upsert(valid_reviews.distinct())
        self._refresh(valid_reviews, decisions)

    def _refresh(self, updates: DataFrame, decisions: DataFrame) -> None:
        affected_days = updates.select(*DAY_KEY).distinct()
        current_alerts = reviewed_alerts(
            decisions.join(affected_days, DAY_KEY, "left_semi"),
            lookup_join(
                self.reviews.read(dates=collect_partition_dates(updates)),
                affected_days,
                DAY_KEY,
                "left_semi",
            ),
        )
        # A day without a current alert is upserted as nulls, which acts as a tombstone.
        self.alerts.upsert(affected_days.join(current_alerts, DAY_KEY, "left"))
