"""Reconciles the message feed with the live pings to find records missing from either source."""

from pyspark.sql import DataFrame, SparkSession

from haulwatch.functions.clock import (
    EPOCH,
    event_time,
    minutes,
    period_index,
    seconds_between,
)
from haulwatch.functions.columns import Sql, finite_or_null, aliased_columns
from haulwatch.operators.ingest import parse_ping_messages
from haulwatch.sources.incremental import DatePartitionedTable
from haulwatch.sources.workspace import cached
from haulwatch.streaming.base import (
    MAX_OUT_OF_ORDER_MINUTES,
    ON_TIME_CONDITION,
    StreamJob,
)

# The position is a struct so that it can be part of a key even when its coordinates are null.
_FIXES_SCHEMA = (
    "truck_id string, ts timestamp_ntz, position struct<latitude:double,longitude:double>,"
    " status string, live_received_at timestamp_ntz, feed_received_at timestamp_ntz,"
    " message_id bigint, lag_seconds double, date date"
)
_REJECTED_COUNTS_SCHEMA = "hour timestamp_ntz, n_live bigint, n_feed bigint, date date"


class FeedReconciliation(StreamJob):
    """Records which sources delivered each fix (live, feed or both), and its first arrival in each.

    This is a stream-stream full outer join, implemented as an aggregation over their union. Partial
    aggregation collapses duplicates before the shuffle, and a fix is written immediately and
    updated when its match arrives, whereas a join would buffer it for hours. Each stream has its
    own watermark, and state is evicted only once both have passed it, so either may lag by any
    amount. After a restart, eviction resumes once both streams have received a row.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, store_dir: str):
        super().__init__(spark, store_dir)
        self.fixes = DatePartitionedTable(
            spark,
            self.path("fixes"),
            _FIXES_SCHEMA,
            ["truck_id", "ts", "position", "date"],
        )
        self._set_aside = DatePartitionedTable(
            spark, self.path("set_aside"), _REJECTED_COUNTS_SCHEMA, ["hour", "date"]
        )

    def transform(self, pings: DataFrame, messages: DataFrame) -> DataFrame:
        live = _add_reconciliation_key(pings, "received_at AS live")
        # A rejected message has no truck ID or timestamp, so it fails the on-time check.
        feed = _add_reconciliation_key(
            parse_ping_messages(messages), "struct(received_at, message_id) AS feed"
        )
        return (
            live.unionByName(feed, allowMissingColumns=True)
            .groupBy("event_time", "truck_id", "ts", "latitude", "longitude")
            .agg(
                *aliased_columns(live="min(live)", feed="min(feed)"),
                *aliased_columns(n_live="count(live)", n_feed="count(feed)"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        status = """CASE WHEN feed IS NULL THEN 'live_only'
            WHEN live IS NULL THEN 'feed_only' ELSE 'both' END"""
        columns = aliased_columns(
            position="struct(latitude, longitude)",
            status=status,
            live_received_at="live",
            feed_received_at="feed.received_at",
            message_id="feed.message_id",
            lag_seconds=seconds_between("live", "feed.received_at"),
            date="date(ts)",
        )
        with cached(batch):
            fixes = batch.filter("truck_id IS NOT NULL")
            rejected_counts = batch.filter("truck_id IS NULL")
            self.fixes.upsert(fixes.select("truck_id", "ts", *columns), batch_id)
            self._set_aside.upsert(
                rejected_counts.selectExpr(
                    "ts AS hour", "n_live", "n_feed", "date(ts) AS date"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        non_key_columns = "* EXCEPT (truck_id, ts, position, date)"
        return self.fixes.read().selectExpr(
            "truck_id", "ts", "position.*", non_key_columns
        )

    def set_aside(self) -> dict[str, int]:
        """Count each stream's rows rejected so far as not on time or invalid, duplicates included."""
        totals = aliased_columns(live="nvl(sum(n_live), 0)", feed="nvl(sum(n_feed), 0)")
        return self._set_aside.read().agg(*totals).first().asDict()


def _add_reconciliation_key(df: DataFrame, arrival_expr: Sql) -> DataFrame:
    """Key on-time rows by fix. Other rows get a null truck ID and are keyed by arrival hour."""
    arrival_hour = f"{EPOCH} + {period_index('received_at', 60)} * {minutes(60)}"
    # State keys are compared bitwise, so add zero to normalize -0.0 to 0.0.
    position = (
        f"if(timely, {finite_or_null(c)} + 0, NULL) AS {c}"
        for c in ("latitude", "longitude")
    )
    return (
        df.selectExpr("*", f"{ON_TIME_CONDITION} AS timely")
        .selectExpr(
            "if(timely, truck_id, NULL) AS truck_id",
            f"if(timely, ts, {arrival_hour}) AS ts",
            *position,
            arrival_expr,
        )
        .selectExpr("*", f"{event_time('ts')} AS event_time")
        .withWatermark("event_time", f"{MAX_OUT_OF_ORDER_MINUTES} minutes")
    )
