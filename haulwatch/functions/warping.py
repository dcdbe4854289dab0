"""Dynamic time warping against a fixed sequence of points, forward and reversed in one pass.

The only state carried between pings is the *frontier*: for each point, the minimum cost of an
alignment that ends there. Points and pings are complex numbers.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSTS_SCHEMA = (
    "plan_id bigint, n_pings bigint, forward_cost_m double, reverse_cost_m double"
)
COST_TABLES_SCHEMA = (
    "plan_id bigint, slice_no bigint, n_pings bigint, table array<double>"
)

_PAIRS_PER_BATCH = 1 << 16


def starts(n_points: int, n_starts: int = 1) -> np.ndarray:
    """Return initial frontiers for both directions, each with cost 0 at one start position.

    Position 0 is before the first point.
    """
    return np.where(np.eye(n_starts, n_points + 1), 0, np.inf)[None].repeat(2, axis=0)


def advance_frontiers(
    frontiers: np.ndarray, pings: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the frontiers after aligning ``pings``.

    Each ping adds a row to the cost matrix. A warping path enters that row vertically or
    diagonally and then moves horizontally. Subtracting the row's cumulative distances reduces the
    search for the cheapest entry to a cumulative minimum.
    """
    frontiers = frontiers.copy()
    points_by_direction = np.stack([points, points[::-1]])[:, None]
    batch_size = max(_PAIRS_PER_BATCH // len(points), 1)
    for offset in range(0, len(pings), batch_size):
        distances = np.abs(
            pings[offset : offset + batch_size, None, None, None] - points_by_direction
        )
        prefix_sums = np.insert(distances, 0, 0, axis=-1).cumsum(axis=-1)
        for exclusive_sums, inclusive_sums in zip(
            prefix_sums[..., :-1], prefix_sums[..., 1:]
        ):
            entry_costs = np.minimum(frontiers[..., 1:], frontiers[..., :-1])
            entry_costs -= exclusive_sums
            np.add(
                np.minimum.accumulate(entry_costs, axis=-1),
                inclusive_sums,
                out=frontiers[..., 1:],
            )
            frontiers[..., 0] = np.inf
    return frontiers


def crossing_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a table for each slice of ``pings``, with the minimum cost between any two positions."""
    for row in _iter_rows(batches):
        points = _to_complex(row["points"])
        table = advance_frontiers(
            starts(len(points), len(points) + 1), _to_complex(row["pings"]), points
        )
        yield _build_cost_table_row(*_slice_key(row), row["n_pings"].as_py(), table)


def join_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive :data:`COST_TABLES_SCHEMA` rows with the same ``plan_id`` and ``slice_no``.

    Tables are combined by a min-plus product, which picks the cheapest intermediate position.
    Alignments never move backward, so only the upper triangle is computed.
    """
    for slice_key, slice_rows in groupby(_iter_rows(batches), _slice_key):
        first_row = next(slice_rows)
        table = _read_cost_table(first_row)
        n_pings = first_row["n_pings"].as_py()
        for row in slice_rows:
            left = table
            right = _read_cost_table(row)
            table = np.full(table.shape, np.inf)
            for via in range(table.shape[-1]):
                min_costs = table[:, : via + 1, via:]
                np.minimum(
                    min_costs,
                    left[:, : via + 1, via, None] + right[:, None, via, via:],
                    min_costs,
                )
            n_pings += row["n_pings"].as_py()
        yield _build_cost_table_row(*slice_key, n_pings, table)


def fold_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each plan's slices to one :data:`COSTS_SCHEMA` row.

    Each plan must start with a row holding its ``points``, followed by its slices in order. A slice
    holds either its ``pings`` or its precomputed cost ``table``. Only the frontier is kept in memory.
    """
    results = []
    for plan_id, plan_rows in groupby(
        _iter_rows(batches), lambda row: row["plan_id"].as_py()
    ):
        points = _to_complex(next(plan_rows)["points"])
        n_pings = 0
        frontiers = starts(len(points))
        for slice_row in plan_rows:
            n_pings += slice_row["n_pings"].as_py()
            if slice_row["pings"].is_valid:
                frontiers = advance_frontiers(
                    frontiers, _to_complex(slice_row["pings"]), points
                )
            else:
                frontiers = (
                    frontiers.swapaxes(1, 2) + _read_cost_table(slice_row)
                ).min(axis=1, keepdims=True)
        results.append((plan_id, n_pings, *frontiers[:, 0, -1]))
    if results:
        column_names = [column.split()[0] for column in COSTS_SCHEMA.split(",")]
        yield pa.record_batch(dict(zip(column_names, zip(*results))))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _slice_key(stretch: pa.StructScalar) -> tuple[int, int]:
    return stretch["plan_id"].as_py(), stretch["slice_no"].as_py()


def _read_cost_table(stretch: pa.StructScalar) -> np.ndarray:
    costs = stretch["table"].values.to_numpy()
    return costs.reshape(2, math.isqrt(len(costs) // 2), -1)


def _build_cost_table_row(
    plan_id: int, slice_no: int, n_pings: int, table: np.ndarray
) -> pa.RecordBatch:
    row = {
        "plan_id": plan_id,
        "slice_no": slice_no,
        "n_pings": n_pings,
        "table": table.ravel(),
    }
    return pa.RecordBatch.from_pylist([row])


def _to_complex(positions: pa.ListScalar) -> np.ndarray:
    xs, ys = (column.to_numpy() for column in positions.values.flatten())
    return xs + 1j * ys
