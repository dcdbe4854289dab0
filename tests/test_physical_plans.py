"""Tests for physical plan properties that affect execution on a cluster."""

import datetime
import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from haulwatch.jobs.loading import store_enriched_pings
from haulwatch.operators.layers import truck_day_pings
from haulwatch.plans.registry import plans
from haulwatch.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.support import settings


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_day_lookup_uses_predicate_pushdown_and_partition_pruning(
    fleet, explain, tmp_path
):
    stored_pings = store_enriched_pings(fleet.pings, fleet.index, tmp_path)
    plan = explain(truck_day_pings(stored_pings, "TRK-1", datetime.date(2025, 3, 20)))
    assert "EqualTo(truck_id,TRK-1)" in plan
    assert re.search(r"PartitionFilters: \[[^]]*2025-03-20", plan)


def test_intermediate_tables_are_deleted_on_replacement_and_scope_exit(spark):
    def all_exist(files):
        return all(Path(urlparse(file).path).exists() for file in files)

    with scratch_scope(spark):
        original = materialize(spark.range(3), "numbers")
        replacement = materialize(original, "numbers", replacing=original)
        assert all_exist(replacement.inputFiles()) and not all_exist(
            original.inputFiles()
        )
    assert not all_exist(replacement.inputFiles())


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_cluster_without_checkpoint_dir_raises_error():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark, "anything")
