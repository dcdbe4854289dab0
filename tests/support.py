"""Helpers for building small test tables and comparing results regardless of row order."""

import datetime
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch.sources import schemas
from haulwatch.sources.incremental import BatchLog


def at(text: str) -> datetime.datetime:
    """Parse an ISO timestamp. If only a time is given, the date is Monday, 2025-03-17."""
    return datetime.datetime.fromisoformat(
        text if "-" in text else f"2025-03-17 {text}"
    )


def seconds(count: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=count)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily set Spark configs. They are unset on exit, so must start at their defaults."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def traffic(spark: SparkSession):
    """Yield shuffle and output metrics for the jobs run in the block, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages are evicted from the status store first, so they may be missing.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics["rows_shuffled"] += stage.shuffleWriteRecords()
            metrics["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_write(table_name: str):
    """Return a patch that raises ``SimulatedCrash`` just before a write to the given table."""
    original_write = BatchLog.write

    def write_or_crash(log, batch_df, batch_id):
        if log.path.endswith(table_name):
            raise SimulatedCrash
        original_write(log, batch_df, batch_id)

    return mock.patch.object(BatchLog, "write", write_or_crash)


def snapshot(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def make_arrow_table(data, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def make_df(spark: SparkSession, data, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls.

    ``schema`` is a DDL string or the name of an input table.
    """
    schema = schemas.TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def write_tables(folder: Path, **tables) -> Path:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def run_sql(folder: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in a sort order that is robust to floating-point error."""
    return sorted((tuple(record.values()) for record in records(result)), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, comparing floats with a tolerance of 1e-9."""
    is_dataframe = isinstance(expected, DataFrame)
    schema = (
        expected.schema if is_dataframe else from_arrow_schema(expected.schema, True)
    )
    assert (
        actual.schema.simpleString() == schema.simpleString()
    ), f"{actual.schema}, not {schema}"
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_is_close, actual_row, expected_row)):
            raise AssertionError(f"got {actual_row}\nnot {expected_row}")
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, not {len(expected_rows)}"


def run_checks_in_parallel(check: Callable[[str], None], names: Iterable[str]) -> None:
    """Run ``check`` for each name in a thread pool and report all failures."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    errors = {name: future.exception() for name, future in futures.items()}
    failures = [
        f"{name}: {type(e).__name__}: {e!s:.800}" for name, e in errors.items() if e
    ]
    if failures:
        pytest.fail("\n".join(failures), pytrace=False)


def _sort_key(row: tuple):
    exact_keys = [
        (v is not None, repr(v) if isinstance(v, (dict, list)) else v) for v in row
    ]
    return (
        [(True, 0) if isinstance(v, float) else key for v, key in zip(row, exact_keys)],
        [
            math.inf if math.isnan(v) else round(v, 6)
            for v in row
            if isinstance(v, float)
        ],
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
