"""Tests for reconciling the message feed with live pings, using valid and malformed synthetic messages."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulwatch.sources import schemas
from haulwatch.streaming.base import read_stream
from haulwatch.streaming.reconciliation import FeedReconciliation
from tests.support import make_arrow_table, at, rows, crash_before_write

TABLES = ["gps_pings", "feed_messages"]


def live(truck_id, event_time, received_at, lat=1.0):
    return truck_id, at(event_time), lat, 2.0, 30.0, at(received_at)


def make_feed_message(message_id, truck_id, event_time, received_at, lat=1.0):
    payload = {
        "truck_id": truck_id,
        "timestamp": str(at(event_time)),
        "latitude": lat,
        "longitude": 2,
    }
    return message_id, at(received_at), json.dumps(payload)


@pytest.fixture
def job(spark, tmp_path):
    return FeedReconciliation(spark, tmp_path / "store")


@pytest.fixture
def deliver(spark, job, tmp_path):
    """Add one file per stream, restart the job and return the number of evicted state rows."""

    def run(*batches):
        for table, batch in zip(TABLES, batches):
            (tmp_path / table).mkdir(exist_ok=True)
            path = (
                tmp_path / table / f"{len(list((tmp_path / table).iterdir()))}.parquet"
            )
            pq.write_table(make_arrow_table(batch, schemas.TABLE_SCHEMAS[table]), path)
        streams = [
            read_stream(spark, tmp_path / name, schemas.TABLE_SCHEMAS[name])
            for name in TABLES
        ]
        query = job.start(*streams, partitions=2)
        query.awaitTermination()
        return sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )

    return run


def test_writes_fix_immediately_and_keeps_state_until_both_watermarks_pass(
    job, deliver
):
    first_batch = [live("A", "08:00", "08:01", -0.0), live("A", "08:00", "08:02", 0.0)]
    first_batch += [live("B", "08:00", "08:03", math.nan), live(None, "08:00", "08:04")]
    deliver(first_batch, [(1, at("08:00"), "{")] * 2)
    assert rows(job.result().select("truck_id", "status")) == [
        (t, "live_only") for t in "AB"
    ]

    days_later = "2025-03-20 08:00"
    with pytest.raises(StreamingQueryException), crash_before_write("set_aside"):
        deliver([live("C", days_later, days_later), live("C", "08:00", days_later)], [])
    delayed_messages = [
        make_feed_message(i, "A", "08:00", "14:00", 0) for i in (5, 4, 4)
    ]
    delayed_messages += [
        make_feed_message(6, "B", "08:00", "08:02", None),
        make_feed_message(7, "B", "08:00", "08:05"),
    ]
    assert (
        deliver([], [*delayed_messages, make_feed_message(8, "D", "08:00", "14:00:01")])
        == 0
    )

    deliver(
        [live("C", days_later, days_later)],
        [make_feed_message(9, "C", days_later, days_later)],
    )
    assert deliver([], []) >= 3
    assert rows(job.result().drop("ts", "longitude")) == [
        ("A", 0.0, "both", at("08:01"), at("14:00"), 4, 21_540),
        ("B", None, "both", at("08:03"), at("08:02"), 6, -60),
        ("B", 1.0, "feed_only", None, at("08:05"), 7, None),
        ("C", 1.0, "both", at(days_later), at(days_later), 9, 0),
    ]
    assert job.set_aside() == {"live": 2, "feed": 3}
