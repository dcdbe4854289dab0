"""Utilities for running vectorized code on executors in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from haulwatch.llm.ragged import lengths_to_offsets, find_runs

# Bytes of text a task processes at once. Its working arrays use about 20x as much memory.
BLOCK_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to one block, unless a limit is already configured.

    Each task holds several copies of a batch, off-heap and in its Python worker. The setting is
    left in place because results are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def _block_ranges(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    _, bounds = find_runs(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // block_bytes
    )
    return zip(bounds[:-1], np.diff(bounds))


def _release_unused_memory() -> None:
    """Release pooled memory so that reused workers do not retain the previous stage's peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose ``text`` exceeds ``block_bytes`` by less than their last row's text."""
    _release_unused_memory()
    for batch in batches:
        for start, length in _block_ranges(batch["text"], block_bytes):
            yield batch.slice(start, length)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``function`` to blocks of whole texts, returning a column with one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for texts in batches:
            for start, length in _block_ranges(texts, block_bytes):
                yield function(texts.slice(start, length))

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in each
    # filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(sanitized_text())


class BroadcastObject:
    """An object built lazily from plain broadcast data, once per Python worker.

    The object and its memoized state are shared by all of that worker's tasks in a stage.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._box = spark.sparkContext.broadcast({"data": data})

    def get(self):
        cache = self._box.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Jobs that depend on it must not run again."""
        self._box.destroy()
