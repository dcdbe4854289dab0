"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from haulwatch.sources.folders import join_path, make_temporary, remove_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_session_folder = functools.cache(make_temporary)
# The path of each table written by `materialize`. No other path is ever deleted.
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_paths: ContextVar[list[str]] = ContextVar("scope_paths")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that all executors can access for the lifetime of the application.

    The checkpoint directory is required except in local mode, which falls back to a temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    base_dir = checkpoint_dir or Path(tempfile.gettempdir()).as_uri()
    return join_path(_session_folder(spark, base_dir), f"{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame, label: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet table that survives executor loss, and read it back.

    This truncates lineage in loops and avoids rescanning the pings when a small result feeds
    several branches. Downstream joins are also planned from the table's actual size. If
    ``replacing`` came from an earlier call, its table is deleted after the write.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    _scope_paths.get([]).append(path)
    rows.write.parquet(path)
    if replacing is not None and replacing in _table_paths:
        remove_folder(spark, _table_paths.pop(replacing))
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the ``with`` block when it exits."""
    paths = []
    token = _scope_paths.set(paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in paths:
            remove_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse inside the ``with`` block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
