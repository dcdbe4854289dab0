import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from haulwatch.jobs.retention import apply_retention
from haulwatch.sources import ping_store
from haulwatch.sources.ping_store import PingStore
from tests.support import (
    SimulatedCrash,
    at,
    make_df,
    rows,
    run_checks_in_parallel,
    snapshot,
)

TODAY = datetime.date(2025, 4, 3)
ALERTS_SCHEMA = "truck_id string, date date, review_status string"


def march_date(day):
    return datetime.date(2025, 3, day)


def ping(truck_id, day, timed=True):
    ts = at(f"2025-03-{day} 08:00")
    return truck_id, ts if timed else None, 48.8, None, 1.5, ts


EXPIRED_PINGS = [
    ping("A", 17),
    ping("dismissed", 18),
    ping("open ", 18),
    ping("open", 18, timed=False),
]
EXPIRED_PINGS += [ping(None, 18)]
RETAINED_PINGS = [
    ping("open", 18),
    ping("open", 18),
    ping("confirmed", 19),
    ping("A", 20),
]
RETAINED_PINGS += [ping("B", 21), ping(None, 21, timed=False)]
ALERT_STATUSES = [
    ("open", march_date(18), "pending"),
    ("dismissed", march_date(18), "false_positive"),
]
ALERT_STATUSES += [("confirmed", march_date(19), "true_positive")] * 2


def make_populated_store(spark, store_dir) -> PingStore:
    store = PingStore(spark, store_dir)
    pings = EXPIRED_PINGS + RETAINED_PINGS
    for batch in (pings[::2], pings[1::2]):
        store.append(make_df(spark, batch, "gps_pings").coalesce(1))
    return store


def read_all_parquet_pings(root_dir) -> list:
    """Read pings from every Parquet file under a directory, including files the store ignores."""
    tables = [pq.ParquetFile(path).read() for path in root_dir.rglob("*.parquet")]
    return sorted((row for table in tables for row in rows(table)), key=str)


def test_deletes_expired_pings_from_disk_except_alert_evidence(spark, tmp_path):
    store = make_populated_store(spark, tmp_path)
    alerts_df = make_df(spark, ALERT_STATUSES, ALERTS_SCHEMA)
    unaffected_partitions = [
        tmp_path / "pings" / f"date=2025-03-{day}" for day in (19, 20)
    ]
    original_snapshots = list(map(snapshot, unaffected_partitions))
    assert rows(apply_retention(store, alerts_df, TODAY)) == [
        (march_date(17), 1, 1, 0, 0),
        (march_date(18), 6, 4, 2, 2),
        (march_date(19), 1, 0, 1, 1),
        (march_date(20), 1, 0, 0, 1),
        (march_date(21), 2, 0, 0, 2),
    ]
    assert read_all_parquet_pings(tmp_path) == sorted(RETAINED_PINGS, key=str)
    assert len(list(tmp_path.glob("pings/date=2025-03-21/*.parquet"))) == 1
    assert list(map(snapshot, unaffected_partitions)) == original_snapshots

    first_run_snapshot = snapshot(tmp_path)
    assert (
        apply_retention(store, alerts_df, TODAY).filter("n_before != n_after").isEmpty()
    )
    assert snapshot(tmp_path) == first_run_snapshot


def test_crash_at_any_write_causes_no_data_loss_or_duplicates(spark, tmp_path):
    original_writer = ping_store.replacing_writer
    crash_schedules = {}

    def make_crashing_writer(df, *options):
        """Simulate a crash after a write clears its target but before it writes any rows."""

        def write(file_format, path):
            for suffix, schedule in list(crash_schedules.items()):
                if path.endswith(suffix) and next(schedule, False):
                    getattr(original_writer(df.limit(0), *options), file_format)(path)
                    raise SimulatedCrash
            getattr(original_writer(df, *options), file_format)(path)

        return mock.Mock(
            parquet=lambda p: write("parquet", p), text=lambda p: write("text", p)
        )

    crash_points = {
        "staging": ("rewrite/rows", [True]),
        "listing": ("rewrite/dates", [True]),
        "copying": ("pings/date=2025-03-18", [True]),
        "unlisting": ("rewrite/dates", [False, True]),
    }

    def check_recovery(name):
        store_dir, (target, schedule) = tmp_path / name, crash_points[name]
        store = make_populated_store(spark, store_dir)
        alerts_df = make_df(spark, ALERT_STATUSES, ALERTS_SCHEMA)
        crash_schedules[f"/{name}/{target}"] = iter(schedule)
        with pytest.raises(SimulatedCrash):
            apply_retention(store, alerts_df, TODAY)
        assert store.read().filter("truck_id = 'open' AND ts IS NOT NULL").count() == 2
        store.append(make_df(spark, [ping("open", 18)], "gps_pings"))
        apply_retention(store, alerts_df, TODAY)
        assert read_all_parquet_pings(store_dir) == sorted(
            [*RETAINED_PINGS, ping("open", 18)], key=str
        )

    with mock.patch.object(ping_store, "replacing_writer", make_crashing_writer):
        run_checks_in_parallel(check_recovery, crash_points)


def test_compacts_large_partition_into_multiple_files(spark, tmp_path):
    store = PingStore(spark, tmp_path)
    store.append(
        make_df(spark, [ping(str(i), 21) for i in range(120)], "gps_pings").repartition(
            20
        )
    )
    apply_retention(store, make_df(spark, [], ALERTS_SCHEMA), TODAY, rows_per_file=30)
    assert (
        1 < len(list(tmp_path.glob("pings/*/*.parquet"))) <= 4
        and len(read_all_parquet_pings(tmp_path)) == 120
    )


def test_rejects_directory_that_is_not_a_ping_store(spark, tmp_path):
    (tmp_path / "pings").mkdir()
    with pytest.raises(ValueError, match="not a ping store"):
        apply_retention(
            PingStore(spark, tmp_path), make_df(spark, [], ALERTS_SCHEMA), TODAY
        )
    with pytest.raises(ValueError, match="neither empty"):
        PingStore(spark, tmp_path).append(make_df(spark, RETAINED_PINGS, "gps_pings"))
