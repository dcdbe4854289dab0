"""Select the exact k-th smallest key of a DataFrame without a global sort or shuffle.

Each partition reports the median and count of its remaining keys. The weighted median of those
medians is the pivot, with at least a quarter of all remaining keys on either side (Saukas and
Song, 1998). One side is discarded, and the next pass processes the other.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from haulwatch.sources.workspace import materialize, scratch_scope

Key = tuple[int, ...]

# Partitions with more keys than this are processed in multiple batches.
_KEYS_PER_BATCH = 1 << 20
# Rematerialize the remaining keys once their count has shrunk by this factor.
_REDUCTION_FACTOR = 16
_BELOW, _EQUAL, _ABOVE = -1, 0, 1


class Median(NamedTuple):
    """The lower median of ``size`` keys."""

    key: Key
    size: int


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based), ordered lexicographically by all columns.

    Columns must be non-null integers. Duplicate rows are counted separately. The input is scanned
    several times, so it should be materialized. Raises ``ValueError`` if ``k`` is out of range.
    """
    key_columns = [f"part_{i}" for i in range(len(keys.columns))]
    materialized = keys.toDF(*key_columns).select(
        *(col(name).cast("long") for name in key_columns)
    )
    key = struct(*key_columns)
    medians = _partition_medians(materialized, lit(_ABOVE))[_ABOVE]
    remaining = materialized
    n_materialized = _total_size(medians)
    if not 1 <= k <= n_materialized:
        raise ValueError(f"There is no place {k} among {n_materialized} keys")
    with scratch_scope(keys.sparkSession):
        while True:
            pivot = weighted_median(medians)
            pivot_col = key_literal(pivot, key_columns)
            medians_by_side = _partition_medians(
                remaining, (key > pivot_col).cast("int") - (key < pivot_col).cast("int")
            )
            n_below, n_equal = _total_size(medians_by_side[_BELOW]), _total_size(
                medians_by_side[_EQUAL]
            )
            if k <= n_below:
                remaining, medians = (
                    remaining.filter(key < pivot_col),
                    medians_by_side[_BELOW],
                )
            elif k <= n_below + n_equal:
                return pivot
            else:
                remaining, medians = (
                    remaining.filter(key > pivot_col),
                    medians_by_side[_ABOVE],
                )
                k -= n_below + n_equal
            if _total_size(medians) * _REDUCTION_FACTOR <= n_materialized:
                remaining = materialized = materialize(
                    remaining, "keys", replacing=materialized
                )
                n_materialized = _total_size(medians)


def weighted_median(medians: Iterable[Median]) -> Key:
    """Return the smallest median at which the cumulative size reaches half of the total."""
    sorted_medians = sorted(medians)
    total = _total_size(sorted_medians)
    cumulative_sizes = accumulate(median.size for median in sorted_medians)
    return next(
        median.key
        for median, size in zip(sorted_medians, cumulative_sizes)
        if 2 * size >= total
    )


def key_literal(key: Key, field_names: Iterable[str]) -> Column:
    """Convert a key to a struct literal with the given field names, for row comparisons."""
    return struct(
        *(lit(value).cast("long").alias(name) for value, name in zip(key, field_names))
    )


def _total_size(medians: Iterable[Median]) -> int:
    return sum(median.size for median in medians)


def _partition_medians(keys: DataFrame, side: Column) -> dict[int, list[Median]]:
    """Compute each partition's median on each side of the pivot.

    A single pass provides both the counts for this pivot and the medians for choosing the next.
    """
    sort_keys = [(name, "ascending") for name in keys.columns]

    def compute_medians(batches):
        for table in _coalesce_batches(batches):
            for side_value in table["side"].unique():
                side_rows = table.filter(pc.equal(table["side"], side_value))
                median_index = pc.sort_indices(side_rows, sort_keys)[
                    (len(side_rows) - 1) // 2
                ].as_py()
                yield from side_rows.take([median_index]).append_column(
                    "size", [[len(side_rows)]]
                ).to_batches()

    keys_with_side = keys.withColumn("side", side)
    summaries = keys_with_side.mapInArrow(
        compute_medians, f"{keys_with_side.schema.toNullable().toDDL()}, size long"
    )
    medians_by_side = {_BELOW: [], _EQUAL: [], _ABOVE: []}
    for *key, side_value, size in summaries.collect():
        medians_by_side[side_value].append(Median(tuple(key), size))
    return medians_by_side


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_keys = [], 0
    for batch in batches:
        buffer.append(batch)
        n_keys += len(batch)
        if n_keys >= _KEYS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, n_keys = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
