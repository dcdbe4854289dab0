"""Incremental nightly detection job that reads only the pings received since its last run."""

import datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.operators import scoring
from haulwatch.operators.enrich import enrich_pings
from haulwatch.operators.features import truck_day_features
from haulwatch.operators.joins import lookup_join
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources import schemas
from haulwatch.sources.folders import join_path
from haulwatch.sources.incremental import (
    BatchLog,
    DatePartitionedLog,
    DatePartitionedTable,
    collect_partition_dates,
)
from haulwatch.sources.schemas import DAY_KEY

_ARRIVALS_SCHEMA = "n_batches bigint, last_batch date"


class NightlyDetection:
    """Incrementally updates decisions from batches of pings, one batch per ``received_at`` date.

    Every table is written under the run ID. The ledger of processed batches is written last and
    commits the run. If a run fails before that, the next one reuses its ID and overwrites its
    partial output.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, rules: Rules = DEFAULT_RULES
    ):
        def table_path(name: str) -> str:
            return join_path(store_dir, name)

        features_schema = (
            f"truck_id string, date date, {schemas.FEATURES}, {_ARRIVALS_SCHEMA}"
        )
        enriched_schema = f"{schemas.PINGS}, {schemas.ENRICHMENT}"
        self._pings = DatePartitionedLog(
            spark, table_path("enriched_pings"), enriched_schema
        )
        self._measures = DatePartitionedTable(
            spark, table_path("measures"), features_schema, DAY_KEY
        )
        self._baselines = BatchLog(spark, table_path("baseline"), schemas.BASELINE)
        self._decisions = BatchLog(
            spark, table_path("decisions"), f"{schemas.DECISIONS}, {_ARRIVALS_SCHEMA}"
        )
        self._ledger = BatchLog(
            spark, table_path("ledger"), "arrival_date date, n_pings bigint"
        )
        self._rules = rules

    def decisions(self) -> DataFrame:
        """Return the decisions from the last committed run."""
        return self._decisions.read_latest(up_to=self._ledger.next_number() - 1)

    def baseline(self) -> DataFrame:
        """Return the baseline from the last committed run."""
        return self._baselines.read_latest(up_to=self._ledger.next_number() - 1)

    def pending_batches(self, pings: DataFrame) -> list[datetime.date]:
        """Return the arrival dates not yet processed by a committed run, oldest first."""
        processed_dates = [row.arrival_date for row in self._ledger.read().collect()]
        pending_pings = pings.filter(f"NOT ({_received_date_filter(processed_dates)})")
        return pending_pings.selectExpr(
            "sort_array(collect_set(date(received_at)))"
        ).first()[0]

    def run(
        self, pings: DataFrame, zone_index: ZoneIndex, complete_until: datetime.date
    ) -> list[datetime.date]:
        """Process the pending batches up to the last complete date, and return their dates.

        Each date is processed only once, so all pings received on or before ``complete_until``
        must already be present. Features are recomputed only for truck-days with new pings, using
        ``zone_index`` for the entire day. All days are then rescored, since the baseline may have
        changed.
        """
        batch_dates = [
            date for date in self.pending_batches(pings) if date <= complete_until
        ]
        if not batch_dates:
            return batch_dates
        run_id = self._ledger.next_number()

        self._pings.write(
            enrich_pings(pings.filter(_received_date_filter(batch_dates)), zone_index),
            run_id,
        )
        new_pings = self._pings.read([run_id])
        self._measures.upsert(
            self._measure_touched_days(new_pings, zone_index, run_id), run_id
        )

        features = self._measures.read()
        self._baselines.write(scoring.fleet_baseline(features), run_id)
        decisions = scoring.score_truck_days(
            features, self._baselines.read([run_id]), self._rules
        )
        self._decisions.write(
            scoring.audit_trail(decisions, "n_batches", "last_batch"), run_id
        )

        by_arrival_date = new_pings.groupBy(
            *aliased_columns(arrival_date="date(received_at)")
        )
        self._ledger.write(
            by_arrival_date.agg(*aliased_columns(n_pings="count(*)")), run_id
        )
        return batch_dates

    def _measure_touched_days(
        self, new_pings: DataFrame, zone_index: ZoneIndex, run_id: int
    ) -> DataFrame:
        affected_days = new_pings.select(*DAY_KEY).distinct()
        stored_pings = self._pings.read_dates(
            collect_partition_dates(new_pings), up_to=run_id - 1
        )
        # Re-enrich the stored pings, as the zones may have changed since they were classified.
        earlier_pings = enrich_pings(
            lookup_join(stored_pings, affected_days, DAY_KEY, "left_semi"), zone_index
        )
        full_day_pings = new_pings.unionByName(earlier_pings)
        arrival_stats = full_day_pings.groupBy(*DAY_KEY).agg(
            *aliased_columns(
                n_batches="count(DISTINCT date(received_at))",
                last_batch="date(max(received_at))",
            )
        )
        return truck_day_features(full_day_pings, self._rules).join(
            arrival_stats, DAY_KEY
        )


def _received_date_filter(dates: list[datetime.date]) -> Sql:
    """Build a range predicate on ``received_at``, so scans can skip the files of other dates."""
    predicates = ["false"]
    for _, group in groupby(
        enumerate(sorted(dates)), lambda item: item[1].toordinal() - item[0]
    ):
        days = [date for _, date in group]
        start = f"TIMESTAMP_NTZ '{days[0]}'"
        end = f"TIMESTAMP_NTZ '{days[-1]} 23:59:59.999999'"
        predicates.append(f"(received_at >= {start} AND received_at <= {end})")
    return " OR ".join(predicates)
