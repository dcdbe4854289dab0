import os
from pathlib import Path

import pytest

from haulwatch.operators.sizing import BROADCAST_ROWS, SLICE_ROWS
from haulwatch.plans.fleet import Fleet
from haulwatch.plans.registry import get_duckdb_queries
from haulwatch.session import get_session
from tests import awkward_fleet
from tests.support import run_sql, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST gap on 2025-03-30, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def fleet(spark, awkward_dir) -> Fleet:
    return Fleet(spark, awkward_dir)


@pytest.fixture(scope="session")
def expected(awkward_dir):
    """Return a function that runs a plan's DuckDB reference query on the edge-case dataset."""
    return lambda name: run_sql(awkward_dir, get_duckdb_queries()[name])


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    thresholds = {
        BROADCAST_ROWS: 0,
        SLICE_ROWS: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield
