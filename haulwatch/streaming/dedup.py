"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``keys`` (all columns by default), which must include the watermark column.

    Unlike an aggregation, streaming ``dropDuplicates`` shuffles every row, so all duplicates of a
    hot key would go to one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """
    keys = list(keys or stream.columns)
    return stream.mapInArrow(
        partial(_deduplicate_batches, keys), stream.schema
    ).dropDuplicates(keys)


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_table = pa.Table.from_batches([batch]).select(keys).flatten()
        indexed = key_table.append_column("_row", pa.array(np.arange(len(key_table))))
        groups = indexed.group_by(key_table.column_names, use_threads=False)
        yield batch.take(
            groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
        )
