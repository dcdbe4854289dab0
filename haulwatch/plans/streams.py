"""Plans that run the streaming jobs by replaying stored tables in arrival order."""

import logging

from pyspark.sql import DataFrame, SparkSession

from haulwatch.plans.fleet import Fleet
from haulwatch.sources.schemas import DAY_KEY, FEATURE_COLUMNS, VERDICT_COLUMNS
from haulwatch.sources.workspace import new_scratch_path
from haulwatch.streaming.aggregates import LastPosition, LiveDetection, ZoneTraffic
from haulwatch.streaming.alerts import AlertFollowups, RuleAlerts
from haulwatch.streaming.base import StreamJob
from haulwatch.streaming.ingest import FeedIngest, PingEnrichment
from haulwatch.streaming.reconciliation import FeedReconciliation
from haulwatch.streaming.replay import ReplaySource, replay
from haulwatch.streaming.sequences import DwellSessions, SignalGaps, ZoneCrossings

log = logging.getLogger(__name__)


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each JSON feed message exactly once, with its status and, if accepted, its ping."""
    messages = Fleet(spark, tables_dir).table("feed_messages")
    return replay(
        FeedIngest(spark, new_scratch_path(spark, "stream")), [ReplaySource(messages)]
    )


def stream_enrich_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate on-time pings and classify them by zone as they arrive."""
    return _replay_pings(PingEnrichment, spark, tables_dir)


def stream_detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each truck-day's features and live decision using the default baseline."""
    decisions = _replay_pings(LiveDetection, spark, tables_dir)
    return decisions.select(*DAY_KEY, *VERDICT_COLUMNS, *FEATURE_COLUMNS)


def stream_rule_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert per truck-day and violated hard rule, timestamped by the triggering ping."""
    return _replay_pings(RuleAlerts, spark, tables_dir)


def stream_dwell_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize dwell at unknown locations, including sessions that are still open."""
    return _replay_pings(DwellSessions, spark, tables_dir)


def stream_zone_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate traffic per authorized zone over a one-hour sliding window."""
    return _replay_pings(ZoneTraffic, spark, tables_dir)


def stream_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each truck's latest position and zone for a live map."""
    return _replay_pings(LastPosition, spark, tables_dir)


def stream_signal_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect signal gaps that start outside a depot, including gaps that are still open."""
    return _replay_pings(SignalGaps, spark, tables_dir)


def stream_zone_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit entry and exit events for authorized and restricted zones."""
    return _replay_pings(ZoneCrossings, spark, tables_dir)


def stream_alert_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join each live alert to its first review within 48 hours."""
    fleet = Fleet(spark, tables_dir)
    job = AlertFollowups(spark, new_scratch_path(spark, "stream"), fleet.index.stored())
    reviews = ReplaySource(fleet.table("alert_reviews"), arrival="reviewed_at")
    return replay(job, [ReplaySource(fleet.pings), reviews])


def stream_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile on-time GPS fixes, labelling each by source: live stream, message feed or both."""
    fleet = Fleet(spark, tables_dir)
    job = FeedReconciliation(spark, new_scratch_path(spark, "stream"))
    fixes = replay(
        job, [ReplaySource(fleet.pings), ReplaySource(fleet.table("feed_messages"))]
    )
    log.info("Rows set aside: %s", job.set_aside())
    return fixes


def _replay_pings(
    job_class: type[StreamJob], spark: SparkSession, tables_dir: str
) -> DataFrame:
    fleet = Fleet(spark, tables_dir)
    job = job_class(spark, new_scratch_path(spark, "stream"), fleet.index.stored())
    return replay(job, [ReplaySource(fleet.pings)])
