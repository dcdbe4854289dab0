"""Merge tracker memory dumps into the stored tracks and rescore the changed truck-days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulwatch.functions.columns import aliased_columns
from haulwatch.operators import scoring
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.features import truck_day_features
from haulwatch.operators.ingest import parse_ping_lines
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path
from haulwatch.sources.incremental import (
    BatchLog,
    DatePartitionedTable,
    collect_partition_dates,
)
from haulwatch.sources.schemas import DAY_KEY, FIX_COLUMNS
from haulwatch.sources.workspace import materialize, scratch_scope

_DAY_SCHEMA = "truck_id string, date date"
_PING_KEY = [*DAY_KEY, "ts"]
_FIX_STRUCT = "struct(latitude, longitude, speed_kmh)"
# Uploaded pings also store their source line ID and the live fix they replaced, if any.
_STORED_TRACKS_SCHEMA = (
    f"{schemas.FIX}, line_id bigint,"
    " live struct<latitude:double,longitude:double,speed_kmh:double>, date date"
)


class TrackStore:
    """Stores date-partitioned tracks that uploads can backfill and correct."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.table = DatePartitionedTable(
            spark, join_path(store_dir, "tracks"), _STORED_TRACKS_SCHEMA, _PING_KEY
        )
        # Written before each batch of tracks, with the same batch ID.
        self.changed_days = BatchLog(
            spark, join_path(store_dir, "changed_days"), _DAY_SCHEMA
        )

    def start(self, tracks: DataFrame) -> None:
        """Initialize the store with the live tracks. Does nothing if it is already initialized."""
        if not self.table.exists():
            self.table.upsert(tracks.selectExpr(*FIX_COLUMNS, "date(ts) AS date"))

    def merge_uploads(self, lines: DataFrame) -> None:
        """Upsert valid lines that have a position, keeping the latest per truck and timestamp.

        Only the latest lines are written, and merging the same lines again has no effect.
        """
        latest_uploads = materialize(
            parse_ping_lines(lines)
            .groupBy("ts", "truck_id")
            .agg(
                expr(
                    """max(struct(line_id, latitude, longitude, speed_kmh))
                    FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS winner"""
                )
            )
            .filter("winner IS NOT NULL")
            .selectExpr("truck_id", "ts", "winner.*", "date(ts) AS date"),
            "uploads",
        )
        stored_pings = self.table.read(
            dates=collect_partition_dates(latest_uploads)
        ).select(
            *_PING_KEY,
            *aliased_columns(
                stored_line="line_id",
                stored=_FIX_STRUCT,
                live=f"if(line_id IS NULL, {_FIX_STRUCT}, live)",
            ),
        )
        is_newer = "stored_line IS NULL OR line_id > stored_line"
        joined = latest_uploads.join(stored_pings, _PING_KEY, "left")
        updates = materialize(
            joined.filter(is_newer), "newer", replacing=latest_uploads
        )
        batch_id = self.table.log.next_number()
        changed_days = (
            updates.filter(f"NOT stored <=> {_FIX_STRUCT}").select(*DAY_KEY).distinct()
        )
        self.changed_days.write(changed_days, batch_id)
        self.table.upsert(updates.drop("stored_line", "stored"), batch_id)

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """Read the stored pings, optionally filtered by date, with each ping's upload ``outcome``.

        The outcome is ``inserted``, ``updated``, ``confirmed`` or ``untouched``, relative to the
        live tracks.
        """
        outcome_expr = f"""CASE WHEN line_id IS NULL THEN 'untouched' WHEN live IS NULL THEN 'inserted'
            WHEN live <=> {_FIX_STRUCT} THEN 'confirmed' ELSE 'updated' END"""
        return self.table.read(dates=dates).select(
            *FIX_COLUMNS, *aliased_columns(outcome=outcome_expr), "date"
        )


class DecisionStore:
    """Stores decisions and their baseline. Rescoring does not change the baseline."""

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        zone_index: ZoneIndex,
        rules: Rules = DEFAULT_RULES,
    ):
        self.decisions = DatePartitionedTable(
            spark, join_path(store_dir, "decisions"), schemas.DECISIONS, DAY_KEY
        )
        self.corrections = DatePartitionedTable(
            spark,
            join_path(store_dir, "corrections"),
            f"{_DAY_SCHEMA}, n_inserted bigint, n_updated bigint",
            DAY_KEY,
            present="n_inserted + n_updated > 0",
        )
        self.baseline = BatchLog(
            spark, join_path(store_dir, "baseline"), schemas.BASELINE
        )
        self._index = zone_index
        self._rules = rules

    def start(self, tracks: DataFrame) -> None:
        """Initialize an empty store with the baseline and decisions computed from ``tracks``."""
        if not self.decisions.exists():
            features = materialize(self._measure(tracks), "features")
            self.baseline.write(scoring.fleet_baseline(features), 0)
            self.decisions.upsert(self._decide(features))

    def rescore(self, track_store: TrackStore) -> DataFrame:
        """Rescore the truck-days that uploads have changed since the last run.

        Returns the days that now differ from their live track, with their original and current
        decisions side by side.
        """
        # Decisions are stored under the ID of the latest track batch they reflect.
        first_pending_id = max(self.decisions.log.next_number(), 1)
        pending_ids = [
            batch_id
            for batch_id in track_store.table.log.numbers()
            if batch_id >= first_pending_id
        ]
        if pending_ids:
            changed_days = track_store.changed_days.read(pending_ids).drop("batch")
            with scratch_scope(changed_days.sparkSession):
                self._rescore_days(changed_days, track_store, pending_ids[-1])

        corrections = self.corrections.read()
        dates = collect_partition_dates(corrections)
        flag_change_expr = """CASE WHEN after.is_anomaly AND before.is_anomaly IS NOT TRUE THEN 'raised'
            WHEN before.is_anomaly AND NOT after.is_anomaly THEN 'cleared' ELSE 'same' END"""
        return (
            corrections.join(
                self.decisions.read(0, dates).alias("before"), DAY_KEY, "left"
            )
            .join(self.decisions.read(dates=dates).alias("after"), DAY_KEY)
            .selectExpr(
                *corrections.columns,
                "before.severity AS severity_before",
                "before.final_score AS score_before",
                "after.severity AS severity_after",
                "after.final_score AS score_after",
                "after.primary_reason AS reason_after",
                f"{flag_change_expr} AS flag_change",
            )
        )

    def _rescore_days(
        self, days: DataFrame, track_store: TrackStore, batch_id: int
    ) -> None:
        pings = lookup_join(
            track_store.read(collect_partition_dates(days)),
            days.distinct(),
            DAY_KEY,
            "left_semi",
        )
        outcome_predicates = {
            "n_inserted": "outcome = 'inserted'",
            "n_updated": "outcome = 'updated'",
        }
        features = materialize(self._measure(pings, outcome_predicates), "features")
        self.corrections.upsert(
            features.select(*DAY_KEY, *outcome_predicates), batch_id
        )
        self.decisions.upsert(self._decide(features), batch_id)

    def _measure(
        self, tracks: DataFrame, extra_counts: dict[str, str] | None = None
    ) -> DataFrame:
        return truck_day_features(
            enrich_pings(tracks, self._index), self._rules, extra_counts
        )

    def _decide(self, features: DataFrame) -> DataFrame:
        baseline = self.baseline.read_latest()
        return scoring.audit_trail(
            scoring.score_truck_days(features, baseline, self._rules)
        )
