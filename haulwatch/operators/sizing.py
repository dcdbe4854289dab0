"""Size limits and estimates used to choose physical execution strategies."""

from pyspark.sql import DataFrame

from haulwatch.sources.tables import count_stored_rows

BROADCAST_ROWS = "spark.haulwatch.maxBroadcastRows"
SLICE_ROWS = "spark.haulwatch.rowsPerSlice"
_DEFAULTS = {BROADCAST_ROWS: 1_000_000, SLICE_ROWS: 500_000}

# Hot key lists are broadcast, so their length is capped. Any key beyond the cap holds under
# 1/100,000 of the rows and is processed without splitting, like a regular key.
MAX_HOT_KEYS = 100_000
# Number of rows sampled per slice to detect hot keys.
PROBES_PER_SLICE = 100

# Approximate size of a ping in Parquet, and how many duplicates compress into the same space.
_BYTES_PER_ROW = 32
_COPIES_PER_ROW = 1000
# Spark reports Long.MaxValue bytes for inputs of unknown size.
_UNKNOWN_ROWS = (2**63 - 1) // _BYTES_PER_ROW
_ROWS_PER_TASK = 400_000


def size_setting(df: DataFrame, config_key: str) -> int:
    """Read ``BROADCAST_ROWS`` or ``SLICE_ROWS`` from the session config, or return its default."""
    return int(df.sparkSession.conf.get(config_key, str(_DEFAULTS[config_key])))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly prevents Spark from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, fan_out: int = 1) -> bool:
    """Check if row count times ``fan_out`` fits the broadcast limit, without counting past it."""
    return df.select().offset(size_setting(df, BROADCAST_ROWS) // fan_out).isEmpty()


def estimated_rows(df: DataFrame) -> int:
    """Estimate the input row count from file sizes, assuming ping-sized rows. Runs no Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return input_bytes // _BYTES_PER_ROW


def task_count(df: DataFrame, row_cost: int = 1) -> int:
    """Return a task count that uses every core and lets each task sort without spilling.

    ``row_cost`` scales the count by the number of rows produced per input row. Runs no Spark job.
    """
    n_rows = estimated_rows(df)
    if n_rows >= _UNKNOWN_ROWS:
        return shuffle_partitions(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * (n_rows * row_cost // (n_cores * _ROWS_PER_TASK) + 1)


def fits_one_task(df: DataFrame, max_rows: int) -> bool:
    """Check if the source data of ``df`` has at most ``max_rows`` rows, so no key needs splitting.

    Near-duplicate rows compress very well, so Parquet input that looks small is also counted.
    """
    estimate = estimated_rows(df)
    return estimate <= max_rows and (
        estimate * _COPIES_PER_ROW <= max_rows or count_stored_rows(df) <= max_rows
    )
