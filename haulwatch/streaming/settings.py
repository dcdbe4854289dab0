"""Default Spark settings for streaming queries. Values set on the session take precedence."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE = "spark.sql.streaming.stateStore"
_DEFAULTS = {
    # Store state off-heap, and upload only the changelog on each commit.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": True,
    # Counting state rows for progress metrics would add a read to every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": False,
    # No output waits on the watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}
_START_LOCK = threading.Lock()


@contextmanager
def query_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Temporarily apply the streaming settings to the session, for a query to copy at startup."""
    with _START_LOCK:
        overrides = {
            name: v
            for name, v in _DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = partitions
        original_settings = {name: spark.conf.get(name, None) for name in overrides}
        try:
            _apply_settings(spark, overrides)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: dict) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
