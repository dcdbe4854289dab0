"""Tests for incremental processing and failure recovery in streaming jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulwatch.sources import schemas
from haulwatch.streaming import aggregates, alerts, ingest, sequences
from haulwatch.streaming.base import read_stream
from tests.awkward_fleet import DEPOT, PARK, SITE, YARD
from tests.support import (
    make_arrow_table,
    at,
    make_df,
    rows,
    run_checks_in_parallel,
    crash_before_write,
)

PING_JOBS = {
    "stream_enrich_pings": ingest.PingEnrichment,
    "stream_detect_anomalies": aggregates.LiveDetection,
    "stream_zone_traffic": aggregates.ZoneTraffic,
    "stream_last_position": aggregates.LastPosition,
    "stream_rule_alerts": alerts.RuleAlerts,
    "stream_dwell_sessions": sequences.DwellSessions,
    "stream_signal_gaps": sequences.SignalGaps,
    "stream_zone_crossings": sequences.ZoneCrossings,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch of rows to the input, run the job and return its cumulative result."""

    def run(job, batch, table="gps_pings"):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, batch, table).write.mode("append").parquet(input_dir)
        job.start(
            read_stream(spark, input_dir, schemas.TABLE_SCHEMAS[table])
        ).awaitTermination()
        return job.result()

    return run


def ping(truck_id, event_time, position, received_at=None):
    return (truck_id, at(event_time), *position, 0.0, at(received_at or event_time))


def test_deduplicates_redelivered_messages_regardless_of_delay(
    spark, deliver, tmp_path
):
    job = ingest.FeedIngest(spark, tmp_path / "store")
    valid_message = (
        1,
        at("08:00"),
        '{"truck_id": "T", "timestamp": "2025-03-17 08:00:00"}',
    )
    malformed_message = (2, at("08:01"), "{")
    with pytest.raises(StreamingQueryException), crash_before_write("dead_letters"):
        deliver(job, [valid_message, valid_message, malformed_message], "feed_messages")
    deliver(job, [(3, at("2026-01-01 00:00"), None)], "feed_messages")
    result_df = deliver(job, [malformed_message, valid_message], "feed_messages")
    assert rows(result_df.select("message_id", "status")) == [
        (1, "accepted"),
        (2, "bad_json"),
        (3, "bad_json"),
    ]
    assert rows(job.dead_letters.read().select("payload")) == [(None,), ("{",)]


def test_quarantines_clock_skewed_pings_without_dropping_valid_pings(
    spark, fleet, deliver, tmp_path
):
    job = ingest.PingEnrichment(spark, tmp_path / "store", fleet.index)
    deliver(
        job,
        [
            ping("wild", "2030-01-01", YARD, "14:00"),
            ping("early", "14:15", YARD, "14:00"),
        ],
    )
    late_pings = [
        ping("late", "08:00", YARD, "14:00"),
        ping("too late", "07:59:59", YARD, "14:00"),
    ]
    assert rows(deliver(job, late_pings).select("truck_id")) == [("early",), ("late",)]
    assert rows(job.untimely.read().select("truck_id")) == [("too late",), ("wild",)]


def test_late_file_is_stored_or_reported_as_dropped(spark, fleet, tmp_path, caplog):
    input_dir = str(tmp_path / "inbox")
    first_ping = ping("T", "08:00", YARD)
    enrichment_job = ingest.PingEnrichment(spark, tmp_path / "pings", fleet.index)
    detection_job = aggregates.LiveDetection(spark, tmp_path / "decisions", fleet.index)
    dropped_flags = []
    latest_ping = ping("T", "2025-03-20 08:00", YARD)
    late_ping = ping("T", "09:00", YARD)
    for batch in ([first_ping, latest_ping], [], [first_ping, late_ping]):
        make_df(spark, batch, "gps_pings").write.mode("append").parquet(input_dir)
        stream_df = read_stream(spark, input_dir, schemas.PINGS)
        dropped_flags.append(
            [
                job.run(stream_df, partitions=1) > 0
                for job in (enrichment_job, detection_job)
            ]
        )
    assert enrichment_job.result().count() == 3
    assert (
        dropped_flags == [[False, False], [False, False], [False, True]]
        and "late" in caplog.text
    )


def test_crossing_and_gap_jobs_quarantine_and_count_late_pings(spark, fleet, tmp_path):
    def check_job(name):
        job = PING_JOBS[name](spark, tmp_path / name, fleet.index)
        input_dir = f"{tmp_path / name}-in"
        late_pings = [ping("T", "09:00", SITE), ping("U", "09:05", PARK)]
        late_counts = []
        for batch in ([ping("T", "2025-03-20 08:00", YARD)], late_pings):
            make_df(spark, batch, "gps_pings").write.mode("append").parquet(input_dir)
            late_counts.append(job.run(read_stream(spark, input_dir, schemas.PINGS)))
        assert late_counts == [0, 2] and job.result().isEmpty()
        assert rows(job.late.read().select("truck_id", "ts")) == [
            row[:2] for row in late_pings
        ]

    run_checks_in_parallel(check_job, ["stream_zone_crossings", "stream_signal_gaps"])


def test_running_job_evicts_state_for_days_behind_watermark(spark, fleet, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = aggregates.LiveDetection(spark, tmp_path / "store", fleet.index)
    original_conf = spark.conf.getAll
    query = job.start(
        read_stream(spark, input_dir, schemas.PINGS), interval="1 second", partitions=2
    )
    try:
        for day in (17, 18, 19):
            duplicate_pings = [ping("T", f"2025-03-{day} 08:00", YARD)] * 30_000
            pq.write_table(
                make_arrow_table(duplicate_pings, schemas.PINGS),
                tmp_path / "next.parquet",
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{day}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 3
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsRemoved for operator in state_operators) >= 1
    assert spark.conf.getAll == original_conf


def test_raises_alert_in_batch_that_reaches_rule_threshold(
    spark, fleet, deliver, tmp_path
):
    job = alerts.RuleAlerts(spark, tmp_path / "store", fleet.index)
    assert deliver(job, [ping("T", "08:00", PARK)] * 2).isEmpty()
    alerts_df = deliver(
        job, [ping("T", "07:00", PARK, "09:05"), ping("T", "09:00", PARK)]
    )
    assert rows(alerts_df.select("kind", "alerted_at")) == [
        ("restricted_violation", at("09:00"))
    ]
    assert deliver(job, [ping("T", "10:00", PARK)] * 9).count() == 1


def test_live_decisions_use_the_supplied_baseline(spark, fleet, deliver, tmp_path):
    baseline = {"dwell_unknown_p90": 1.0}
    job = aggregates.LiveDetection(
        spark, tmp_path / "store", fleet.index, baseline=baseline
    )
    assert rows(deliver(job, [ping("T", "08:00", YARD)] * 2).select("severity")) == [
        ("low",)
    ]
    assert rows(deliver(job, [ping("T", "09:00", YARD)]).select("severity")) == [
        ("medium",)
    ]


def test_signal_gap_opens_closes_and_is_retracted_by_late_ping(
    spark, fleet, deliver, tmp_path
):
    job = sequences.SignalGaps(spark, tmp_path / "store", fleet.index)
    first_batch = [
        ping("T", "08:00", YARD),
        ping("parked", "08:00", DEPOT),
        ping("U", "08:25", DEPOT),
    ]
    assert rows(deliver(job, first_batch)) == [("T", at("08:00"), None, 25.0)]
    assert rows(deliver(job, [ping("T", "08:30", YARD)])) == [
        ("T", at("08:00"), at("08:30"), 30.0)
    ]
    assert rows(deliver(job, [ping("T", "08:15", YARD, "13:00")])) == []


def test_late_ping_merges_two_sessions(spark, fleet, deliver, tmp_path):
    job = sequences.DwellSessions(spark, tmp_path / "store", fleet.index)
    event_times = ["08:00", "08:01", "08:02", "08:32", "08:33", "08:34"]
    assert (
        deliver(
            job, [ping("T", event_time, YARD) for event_time in event_times]
        ).count()
        == 2
    )
    merged_df = deliver(
        job, [ping("T", "08:17", PARK, "12:00"), ping("T", "08:00", YARD, "12:00")]
    )
    assert rows(merged_df) == [("T", at("08:00"), at("08:34"), 34.0, 7, 2)]


def test_late_ping_updates_zone_crossing_time(spark, fleet, deliver, tmp_path):
    def deliver_and_get_entry_times(batch):
        entries_df = deliver(job, batch).filter(
            "layer = 'authorized' AND event = 'enter'"
        )
        return rows(entries_df.select("ts"))

    job = sequences.ZoneCrossings(spark, tmp_path / "store", fleet.index)
    assert deliver_and_get_entry_times(
        [ping("T", "08:00", YARD), ping("T", "08:10", SITE)]
    ) == [(at("08:10"),)]
    assert deliver_and_get_entry_times([ping("T", "08:05", SITE, "11:00")]) == [
        (at("08:05"),)
    ]


def test_older_ping_does_not_overwrite_last_position(spark, fleet, deliver, tmp_path):
    job = aggregates.LastPosition(spark, tmp_path / "store", fleet.index)
    deliver(job, [ping("T", "09:00", DEPOT, "2025-04-01 00:00")])
    positions_df = deliver(
        job, [ping("T", "08:00", YARD), ping("T", "10:00", (None, None))]
    )
    assert rows(positions_df.select("ts", "zone")) == [(at("09:00"), "depot:twin")]
