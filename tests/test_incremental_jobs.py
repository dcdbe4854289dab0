"""Tests that stored tables reach the same state regardless of batching, replays or failures."""

import datetime
import json

import pytest

from haulwatch.jobs import catalogs, loading
from haulwatch.jobs.nightly import NightlyDetection
from haulwatch.jobs.reviews import AlertStore
from haulwatch.jobs.uploads import DecisionStore, TrackStore
from haulwatch.operators.zones import ZoneIndex
from haulwatch.sources.incremental import DatePartitionedTable, KeyedTable
from tests.awkward_fleet import DEPOT, PARK
from tests.support import assert_tables_equal, at, make_df, rows


def test_keyed_table_keeps_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "k int, v int", ["k"], compact_after=3)
    assert rows(table.read()) == []
    expected = {}
    for version in range(8):
        changes = {version: version, version // 2: version}
        table.upsert(make_df(spark, changes.items(), "k int, v int"))
        expected |= changes
        assert dict(rows(table.read())) == expected
    assert rows(table.read(up_to=1)) == [(0, 1), (1, 1)]
    assert all(
        "batch=6" in path or "batch=7" in path for path in table.read().inputFiles()
    )


def test_uncommitted_batch_is_ignored_then_overwritten(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "k int, v int", ["k"])
    table.upsert(make_df(spark, [(1, 1)], "k int, v int"))
    table.upsert(make_df(spark, [(1, 2), (2, 2)], "k int, v int"))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(1, 1)]
    table.upsert(make_df(spark, [(3, 3)], "k int, v int"))
    assert rows(table.read()) == [(1, 1), (3, 3)]


DATED_ROWS_SCHEMA = "date date, k int, v int"
MONDAY = datetime.date(2025, 3, 17)
TUESDAY = datetime.date(2025, 3, 18)


def test_upsert_does_not_rewrite_other_date_partitions(spark, tmp_path):
    table = DatePartitionedTable(spark, tmp_path, DATED_ROWS_SCHEMA, ["date", "k"])
    table.upsert(
        make_df(
            spark, [(MONDAY, 0, 0), (MONDAY, 9, 0), (TUESDAY, 0, 0)], DATED_ROWS_SCHEMA
        )
    )
    for version in range(1, 26):
        table.upsert(
            make_df(spark, [(MONDAY, version % 2, version)], DATED_ROWS_SCHEMA)
        )
    assert rows(table.read()) == [
        (MONDAY, 0, 24),
        (MONDAY, 1, 25),
        (MONDAY, 9, 0),
        (TUESDAY, 0, 0),
    ]
    assert [path.parent.name for path in tmp_path.glob(f"batch=*/date={TUESDAY}")] == [
        "batch=0"
    ]
    assert len(table.read(dates=[str(MONDAY)]).inputFiles()) == 6


def test_partitions_from_uncommitted_batch_are_discarded(spark, tmp_path):
    table = DatePartitionedTable(spark, tmp_path, DATED_ROWS_SCHEMA, ["date", "k"])
    table.upsert(make_df(spark, [(MONDAY, 1, 1)], DATED_ROWS_SCHEMA))
    (tmp_path / "batch=0" / "_SUCCESS").unlink()
    assert rows(table.read()) == []
    table.upsert(make_df(spark, [(TUESDAY, 2, 2)], DATED_ROWS_SCHEMA))
    assert rows(table.read()) == [(TUESDAY, 2, 2)]


def test_zone_renamed_between_nightly_runs_is_counted_once(spark, fleet, tmp_path):
    ping_rows = [
        ("T", at("08:00"), *DEPOT, 0.0, at(f"{day} 08:00")) for day in (MONDAY, TUESDAY)
    ]
    pings = make_df(spark, ping_rows, "gps_pings")
    job = NightlyDetection(spark, tmp_path)
    assert job.run(pings, fleet.index, MONDAY) == [MONDAY]
    renamed_zones = fleet.places.selectExpr(
        "* EXCEPT (zone_name)", "'new name' AS zone_name"
    )
    job.run(pings, ZoneIndex.build(renamed_zones), TUESDAY)
    metrics = job.decisions().select(
        "n_pings", "unique_cells_visited", "unique_zones_visited"
    )
    assert rows(metrics) == [(2, 1, 1)]


def test_reverting_upload_clears_anomaly_flag(spark, fleet, tmp_path):
    times = [
        f"{day} 08:0{minute}:00" for day in (MONDAY, TUESDAY) for minute in range(3)
    ]
    tracks = TrackStore(spark, tmp_path)
    store = DecisionStore(spark, tmp_path, fleet.index)
    tracks.start(
        make_df(spark, [("T", at(time), *DEPOT, 9.0) for time in times], "gps_pings")
    )
    store.start(tracks.read())

    def upload_and_rescore(first_line_id, times, position):
        lines = [f"T,{time},{position[0]},{position[1]},9" for time in times]
        upload_rows = [
            (n, "dump", n, line) for n, line in enumerate(lines, first_line_id)
        ]
        tracks.merge_uploads(make_df(spark, upload_rows, "upload_lines"))
        return rows(store.rescore(tracks).select("date", "flag_change"))

    assert upload_and_rescore(0, times, PARK) == [
        (MONDAY, "raised"),
        (TUESDAY, "raised"),
    ]
    assert upload_and_rescore(10, times[:3], DEPOT) == [(TUESDAY, "raised")]
    decisions = store.decisions.read().select(
        "date", "severity", "restricted_ping_count"
    )
    assert rows(decisions) == [(MONDAY, "none", 0), (TUESDAY, "high", 3)]
    assert rows(store.decisions.log.read([2]).select("date")) == [(MONDAY,)]


def test_cleared_alert_is_retained_only_if_reviewed(spark, tmp_path):
    def make_decisions(is_anomaly, severity, trucks):
        schema = "truck_id string, date date, is_anomaly boolean, severity string"
        days = make_df(
            spark, [(truck, MONDAY, is_anomaly, severity) for truck in trucks], schema
        )
        return days.selectExpr("*", "severity AS primary_reason")

    store = AlertStore(spark, tmp_path)
    initial_decisions = make_decisions(True, "high", "ABC")
    store.raise_alerts(initial_decisions)
    review = (1, "B", MONDAY, "unclear", "desk", at("20:00"))
    store.merge_reviews(make_df(spark, [review], "alert_reviews"), initial_decisions)
    store.raise_alerts(make_decisions(False, "low", "ABD"))
    alerts = store.alerts.read()
    assert rows(
        alerts.select("truck_id", "is_anomaly", "severity", "review_status")
    ) == [
        ("B", False, "low", "unclear"),
        ("C", True, "high", "pending"),
    ]


def test_invalid_records_are_quarantined(spark, fleet, tmp_path):
    def read_quarantine(name):
        return spark.read.parquet(str(tmp_path / f"quarantined_{name}.parquet"))

    labels = loading.store_labels(fleet.table("day_labels"), tmp_path)
    assert (
        labels.count() + read_quarantine("labels").count()
        == fleet.table("day_labels").count()
    )

    n_loaded = (
        loading.store_tracks(fleet.pings, tmp_path)
        .selectExpr("sum(n_copies)")
        .first()[0]
    )
    counts_by_reason = dict(rows(read_quarantine("pings").groupBy("reason").count()))
    assert set(counts_by_reason) == {"no_truck_id", "no_time", "bad_position"}
    assert n_loaded + sum(counts_by_reason.values()) == fleet.pings.count()
    assert (tmp_path / "tracks.parquet" / "date=2025-03-30").is_dir()

    lines = fleet.table("upload_lines")
    rejected = loading.ingest_upload_lines(lines, tmp_path).filter(
        "status != 'accepted'"
    )
    assert_tables_equal(
        read_quarantine("lines"),
        lines.join(rejected.select("line_id", "status"), "line_id"),
    )

    catalogs.load_catalogs(fleet.table("zone_catalogs"), tmp_path)
    assert rows(read_quarantine("catalogs").select("catalog_id")) == [
        (2,),
        (9,),
        (10,),
        (11,),
    ]


def test_publishing_overwrites_all_existing_catalogs(fleet, tmp_path):
    catalogs.publish_catalogs(fleet.places, tmp_path)
    catalogs.publish_catalogs(fleet.places.filter("fleet_id = 4"), tmp_path)
    [catalog_file] = tmp_path.glob("fleet_catalogs/*/part-*")
    catalog = json.loads(catalog_file.read_text())
    assert catalog["depot"] is None
    assert catalog["quarries"] == catalog["authorized_locations"] == []
    assert catalog["restricted_zones"] == [
        {"name": "point", "lat": 10.0, "lon": 10.0, "type": "park", "radius_km": 0.0}
    ]
