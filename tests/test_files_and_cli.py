"""Tests for file-based jobs, run through the CLI and verified with non-Spark readers."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulwatch.cli import main
from haulwatch.jobs.maps import read_manifests
from haulwatch.operators import layers
from haulwatch.plans.registry import plans
from haulwatch.sources.datasets import DECISIONS, PINGS
from tests.support import at, rows

CATALOG = {
    "authorized_locations": [
        {"name": "yard", "lat": 48.8, "lon": 2.3, "type": "depot"}
    ],
    "restricted_zones": [
        {
            "name": 'parc "É", est ',
            "lat": 48.9,
            "lon": 2.5,
            "radius_km": 1,
            "type": "park",
        }
    ],
}
PINGS_CSV = """fuel,timestamp,truck_id,latitude,longitude,speed_kmh
90,2025-03-17 08:00:00,B,48.9,2.5,20.0
89,2025-03-17 08:02:00,B,48.9003,2.5,20.0
88,2025-03-17T08:04:00,B,48.9006,2.5,
70,2025-03-17 08:00:00,A,48.8,2.3,0.0
70,2025-03-17 08:05:00,A,48.8,2.3,ERR
"""
LABELS_CSV = """truck_id,date,is_anomaly,anomaly_type
A,2025-03-17,False,
B,2025-03-17 00:00:00,True,restricted_zone
"""


@pytest.fixture
def data(tmp_path) -> Path:
    folder = tmp_path / "data"
    folder.mkdir()
    (folder / "catalog.json").write_text(json.dumps(CATALOG, indent=2))
    (folder / "pings.csv").write_text(PINGS_CSV)
    (folder / "labels.csv").write_text(LABELS_CSV)
    return folder


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def cli(spark, capsys):
    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def read_csv_rows(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("part-*"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def read_json_lines(folder: Path) -> list[dict]:
    part_files = sorted(folder.glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_days_without_decisions_are_assigned_to_normal_layer(fleet):
    all_days = layers.with_undecided_days(fleet.decisions.limit(0), fleet.enriched)
    assert rows(layers.overview_days(all_days, 2).select("layer")) == [("normal",)] * 2


def test_decisions_reader_accepts_timestamps_in_date_column(spark, tmp_path):
    header = ",".join(spark.createDataFrame([], DECISIONS.schema).columns)
    (tmp_path / "d.csv").write_text(
        f"{header}\nA,2025-03-17 00:00:00,True,high{',' * 13}\n"
    )
    decisions = DECISIONS.read(spark, tmp_path / "d.csv")
    assert rows(decisions.select("date", "is_anomaly")) == [(at("00:00").date(), True)]


def test_single_large_csv_file_is_read_in_parallel(spark, tmp_path):
    header, line = PINGS_CSV.splitlines()[:2]
    (tmp_path / "p.csv").write_text("\n".join([header] + [line] * 300_000))
    assert PINGS.read(spark, tmp_path / "p.csv").rdd.getNumPartitions() > 1
