"""Streaming jobs that need each truck's pings in event-time order, despite out-of-order arrival.

Keyed state would send all of a hot truck's pings to one task, and delay results until the
watermark passes. These jobs instead keep recent rows in a state table between batches, process
it with the same time-sliced operators as the batch jobs, and emit results immediately. A result
is updated until no on-time ping can change it, and is then finalized.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from haulwatch.functions.clock import minutes, minutes_between, period_index
from haulwatch.functions.columns import Sql, aliased_columns
from haulwatch.operators.enrich import enrich_pings, ping_flags
from haulwatch.operators.slices import with_neighbours
from haulwatch.operators.tracks import IS_TRACKABLE, build_clean_tracks
from haulwatch.operators.zones import ZoneIndex
from haulwatch.rules import DEFAULT_RULES, Rules
from haulwatch.sources import schemas
from haulwatch.sources.incremental import BatchLog
from haulwatch.sources.schemas import FIX_COLUMNS
from haulwatch.sources.workspace import cached
from haulwatch.streaming.base import (
    MAX_OUT_OF_ORDER_MINUTES,
    ON_TIME_CONDITION,
    StreamJob,
    filter_on_time_pings,
    deduplicate_pings,
)


class _SequenceJob(StreamJob):
    """Base class for jobs that merge pings into the ``recent`` state table and derive results.

    A state row has ``ts``, the time of its latest ping, and is retained until the watermark passes
    its ``needed_until``. Likewise, a result is updated until the watermark passes its ``final_at``.
    In both columns, null means no cutoff yet. Rows arriving behind the watermark go to ``late``.
    """

    table_name: str
    schema: str
    recent_schema: str

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        index: ZoneIndex,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, store_dir)
        self.index = index
        self.rules = rules
        self.results = BatchLog(
            spark, self.path(self.table_name), f"{self.schema}, final boolean"
        )
        self.recent = BatchLog(
            spark,
            self.path("recent"),
            f"{self.recent_schema}, needed_until timestamp_ntz",
        )
        self.late = BatchLog(spark, self.path("late"), self.recent_schema)

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Compute the new state from the union of the retained state and the current batch."""

    @abstractmethod
    def derive(self, state: DataFrame, max_ts: Sql) -> DataFrame:
        """Compute results and their ``final_at``, given ``max_ts``, the latest ping time so far."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev_state = self.recent.read_latest(up_to=batch_id - 1)
        prev_max_ts = _latest_timestamp_literal(prev_state)
        retained = prev_state.filter(
            f"NOT {_is_before_watermark('needed_until', prev_max_ts)}"
        )
        is_late = expr(_is_before_watermark("ts", prev_max_ts))
        if n_late := batch.filter(is_late).count():
            self.late.write(batch.filter(is_late), batch_id)
            self.late_rows_by_batch[batch_id] = n_late
        combined = retained.select(*batch.columns).unionByName(batch.filter(~is_late))
        self.recent.write(self.fold(combined), batch_id)

        state = self.recent.read([batch_id])
        max_ts = _latest_timestamp_literal(state)
        results = self.derive(state, max_ts).filter(
            f"NOT {_is_before_watermark('final_at', prev_max_ts)}"
        )
        self.results.write(
            results.select(
                "*", *aliased_columns(final=_is_before_watermark("final_at", max_ts))
            ).drop("final_at"),
            batch_id,
        )

    def result(self) -> DataFrame:
        batch_ids = self.results.numbers()
        is_current = f"final OR batch = {max(batch_ids, default=0)}"
        return self.results.read(batch_ids).filter(is_current).drop("final", "batch")


def _latest_timestamp_literal(state: DataFrame) -> Sql:
    max_ts = state.selectExpr("string(max(ts))").first()[0]
    return f"TIMESTAMP_NTZ '{max_ts}'" if max_ts else "cast(NULL AS timestamp_ntz)"


def _is_before_watermark(ts: Sql, max_ts: Sql) -> Sql:
    return f"({ts} < {max_ts} - {minutes(MAX_OUT_OF_ORDER_MINUTES)} IS TRUE)"


class ZoneCrossings(_SequenceJob):
    """Detects zone entries and exits in event-time order.

    Authorized and restricted zones are separate layers. Both events of a crossing use the
    timestamp of the first ping after it.
    """

    table_name = "zone_crossings"
    schema = (
        "truck_id string, ts timestamp_ntz, layer string, event string, zone_id bigint"
    )
    recent_schema = (
        f"{schemas.PINGS}, authorized_id bigint, restricted_id bigint,"
        " prev struct<authorized_id:bigint,restricted_id:bigint>"
    )

    def transform(self, pings: DataFrame) -> DataFrame:
        return pings.filter(f"{ON_TIME_CONDITION} AND {IS_TRACKABLE}").select(
            *FIX_COLUMNS, "received_at"
        )

    def fold(self, df: DataFrame) -> DataFrame:
        located = self.index.locate(build_clean_tracks(df)).select(
            *df.columns, "authorized_id", "restricted_id"
        )
        # Retain a ping while an out-of-order ping could still become its immediate successor.
        linked = with_neighbours(located, ["authorized_id", "restricted_id"])
        return linked.selectExpr("* EXCEPT (next)", "next.ts AS needed_until")

    def derive(self, state: DataFrame, max_ts: Sql) -> DataFrame:
        events = ", ".join(
            f"struct('{layer}', '{event}', nullif({zone}, {other_zone}))"
            for layer in ("authorized", "restricted")
            for event, zone, other_zone in (
                ("exit", f"prev.{layer}_id", f"{layer}_id"),
                ("enter", f"{layer}_id", f"prev.{layer}_id"),
            )
        )
        return state.selectExpr(
            "truck_id",
            "ts",
            f"inline(array({events})) AS (layer, event, zone_id)",
            "ts AS final_at",
        ).filter("zone_id IS NOT NULL")


class SignalGaps(_SequenceJob):
    """Detects tracker signal gaps that start outside a depot.

    An ongoing gap is reported with its duration measured up to the fleet's latest ping. Its
    ``resumed_at`` is set when the truck reports again.
    """

    table_name = "signal_gaps"
    schema = "truck_id string, silent_from timestamp_ntz, resumed_at timestamp_ntz, minutes double"
    recent_schema = (
        "truck_id string, since timestamp_ntz, ts timestamp_ntz, parked boolean"
    )
    max_silence_minutes = 20

    def transform(self, pings: DataFrame) -> DataFrame:
        return enrich_pings(pings.filter(ON_TIME_CONDITION), self.index).selectExpr(
            "truck_id", "ts AS since", "ts", "zone_type = 'depot' AS parked"
        )

    def fold(self, df: DataFrame) -> DataFrame:
        # A gap is longer than one period, so only each period's first and last timestamps matter.
        period = expr(period_index("ts", self.max_silence_minutes))
        return (
            df.groupBy("truck_id", period)
            .agg(*aliased_columns(since="min(since)", last="max(struct(ts, parked))"))
            .selectExpr(
                "truck_id",
                "since",
                "last.*",
                "lead(since) OVER (PARTITION BY truck_id ORDER BY since) AS needed_until",
            )
        )

    def derive(self, state: DataFrame, max_ts: Sql) -> DataFrame:
        gap_end = f"nvl(needed_until, {max_ts})"
        is_gap = f"NOT parked AND {gap_end} - ts > {minutes(self.max_silence_minutes)}"
        return state.filter(is_gap).selectExpr(
            "truck_id",
            "ts AS silent_from",
            "needed_until AS resumed_at",
            f"{minutes_between('ts', gap_end)} AS minutes",
            "needed_until AS final_at",
        )


class DwellSessions(_SequenceJob):
    """Sessionizes stationary pings at unknown locations, splitting on time gaps, not movement."""

    table_name = "dwell_sessions"
    schema = (
        "truck_id string, started_at timestamp_ntz, ended_at timestamp_ntz, minutes double,"
        " n_pings bigint, n_cells bigint"
    )
    # One row per session and cell, so that sessions can merge and still count distinct cells.
    recent_schema = "truck_id string, since timestamp_ntz, ts timestamp_ntz, cell bigint, n_pings bigint"
    max_pause_minutes = 15
    min_pings = 3

    def transform(self, pings: DataFrame) -> DataFrame:
        dwell_pings = enrich_pings(filter_on_time_pings(pings), self.index).filter(
            f"cell IS NOT NULL AND {ping_flags(self.rules)['is_unknown_dwell']}"
        )
        return deduplicate_pings(dwell_pings).selectExpr(
            "truck_id", "ts AS since", "ts", "cell", "1L AS n_pings"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            super().write_batch(batch, batch_id)

    def fold(self, df: DataFrame) -> DataFrame:
        # Rows that start in the same period share a session, so only the periods need sorting.
        max_gap = minutes(self.max_pause_minutes)
        df = df.withColumn(
            "period", expr(period_index("since", self.max_pause_minutes))
        )
        truck_window = "PARTITION BY truck_id ORDER BY period"
        prev_end = f"max(ts) OVER ({truck_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        over_session = "OVER (PARTITION BY truck_id, session_no)"
        sessions = (
            df.groupBy("truck_id", "period")
            .agg(*aliased_columns(since="min(since)", ts="max(ts)"))
            .select(
                "*", *aliased_columns(after_pause=f"since - {prev_end} > {max_gap}")
            )
            .select(
                "*",
                *aliased_columns(
                    session_no=f"count_if(after_pause) OVER ({truck_window})"
                ),
            )
            .selectExpr(
                "truck_id",
                "period",
                f"min(since) {over_session} AS since",
                f"max(ts) {over_session} AS ts",
            )
        )
        return (
            df.drop("since", "ts")
            .join(sessions, ["truck_id", "period"])
            .groupBy("truck_id", "since", "ts", "cell")
            .agg(
                *aliased_columns(n_pings="sum(n_pings)", needed_until=f"ts + {max_gap}")
            )
        )

    def derive(self, state: DataFrame, max_ts: Sql) -> DataFrame:
        return (
            state.groupBy(
                "truck_id",
                *aliased_columns(
                    started_at="since", ended_at="ts", final_at="needed_until"
                ),
            )
            .agg(*aliased_columns(n_pings="sum(n_pings)", n_cells="count(*)"))
            .filter(f"n_pings >= {self.min_pings}")
            .select(
                "*", *aliased_columns(minutes=minutes_between("started_at", "ended_at"))
            )
        )
