"""Vectorized linking of GPS fixes within spatiotemporal blocks.

Units are metres and seconds. Input is sorted by block and ``node``, and ties between equal-cost
matches are broken in favour of the earlier row.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEY = ["block_second", "block_x", "block_y", "truck_id", "date"]

MAX_PACE, STANDING_PACE = 25, 1.4
POSITION_NOISE, CLOCK_JITTER = 60, 3
# Trackers report at regular intervals: one to three minutes when driving, five when stationary.
SHORTEST_BEAT = 60
LONGEST_DRIVING_BEAT = 180
STANDING_BEAT = 300

_PAIRS_PER_BATCH = 1 << 17
# Cell indices wrap at this value. The distance check filters out the resulting collisions.
_CELLS_PER_AXIS = 512


class SearchWindow(NamedTuple):
    """Search bounds for a successor: (``earliest``, ``latest``] seconds later, within ``reach``.

    ``stands`` limits it to stationary (True) or moving (False) fixes, plus those of unknown speed.
    """

    earliest: int
    latest: int
    reach: int
    stands: bool | None = None


def link(
    windows: Sequence[SearchWindow],
    max_cost: float,
    kept: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Set ``previous`` and ``has_next`` for mutual best matches; yield each block's own fixes."""
    for fixes in _align_batches_to_blocks(batches):
        n_fixes = len(fixes)
        best_costs = np.full((2, n_fixes + 1), np.inf)
        best_matches = np.full((2, n_fixes + 1), n_fixes)
        for src, dst, cost in _find_candidate_links(fixes, windows, max_cost):
            _update_best_matches(best_costs[0], best_matches[0], src, dst, cost)
            _update_best_matches(best_costs[1], best_matches[1], dst, src, cost)
        (next_idx, prev_idx), row_idx = best_matches, np.arange(n_fixes)
        prev_nodes = fixes["node"].take(
            pa.array(prev_idx[row_idx], mask=next_idx[prev_idx[row_idx]] != row_idx)
        )
        link_columns = {
            "previous": pc.coalesce(fixes["previous"], prev_nodes),
            "has_next": _to_numpy(fixes["has_next"])
            | (prev_idx[next_idx[row_idx]] == row_idx),
        }
        yield pa.record_batch(
            {name: fixes[name] for name in kept} | link_columns
        ).filter(fixes["is_own"])


def trace(
    kept: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each fix with its ``origin``: the earliest node of its chain known within its block.

    ``leaves`` is true if the fix's successor is in another block.
    """
    for fixes in _align_batches_to_blocks(batches):
        row_idx = np.arange(len(fixes))
        prev_idx = _to_numpy(
            pc.index_in(fixes["previous"], fixes["node"]).fill_null(-1)
        )
        block_ids = _block_numbers(fixes)
        has_prev_in_block = (prev_idx >= 0) & (block_ids[prev_idx] == block_ids)
        roots = np.where(has_prev_in_block, prev_idx, row_idx)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        chain_columns = {
            "origin": pc.coalesce(fixes["previous"], fixes["node"]).take(roots),
            "leaves": _to_numpy(fixes["has_next"])
            & ~np.isin(row_idx, prev_idx[has_prev_in_block]),
        }
        yield pa.record_batch({name: fixes[name] for name in kept} | chain_columns)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _block_numbers(fixes: pa.RecordBatch) -> np.ndarray:
    key_changes = [
        _to_numpy(pc.not_equal(fixes[name][1:], fixes[name][:-1])) for name in BLOCK_KEY
    ]
    return np.append(0, np.any(key_changes, axis=0).cumsum())


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no block is split across batches."""
    buffer = []
    for batch in filter(len, batches):
        if last_block_start := int(_block_numbers(batch).argmax()):
            yield _concat_batches([*buffer, batch[:last_block_start]])
            buffer = []
        buffer.append(batch[last_block_start:])
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def _find_candidate_links(
    fixes: pa.RecordBatch, windows: Sequence[SearchWindow], max_cost: float
) -> Iterator:
    """Yield the sources, destinations and costs of links within a window and below ``max_cost``."""
    seconds, x, y, speed = (
        _to_numpy(fixes[name]) for name in ("second", "x", "y", "pace")
    )
    is_stationary = speed < STANDING_PACE
    block_ids = _block_numbers(fixes)
    is_src = ~_to_numpy(fixes["has_next"])
    is_dst = _to_numpy(fixes["previous"].is_null())
    for window in windows:
        is_eligible = window.stands is None or np.isnan(speed) | (
            is_stationary == window.stands
        )
        for src, dst in _iter_nearby_pairs(
            block_ids, seconds, x, y, is_src & is_eligible, is_dst, window
        ):
            elapsed = seconds[dst] - seconds[src]
            distance = np.hypot(x[dst] - x[src], y[dst] - y[src])
            # A vehicle that drove between two stops would have reported en route.
            max_distance = np.where(
                is_stationary[src] & is_stationary[dst],
                5 * POSITION_NOISE,
                POSITION_NOISE + MAX_PACE * elapsed,
            )
            is_feasible = (elapsed > window.earliest) & (elapsed <= window.latest)
            is_feasible &= distance <= np.minimum(window.reach, max_distance)
            src, dst, elapsed, distance = (
                column[is_feasible] for column in (src, dst, elapsed, distance)
            )
            cost = _link_cost(elapsed, distance, speed[src], speed[dst])
            yield tuple(column[cost < max_cost] for column in (src, dst, cost))


def _iter_nearby_pairs(
    block_ids: np.ndarray,
    seconds: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    is_src: np.ndarray,
    is_dst: np.ndarray,
    window: SearchWindow,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each source with destinations in its time window and four nearest cells, in chunks."""

    def get_cell_keys(row_idx: np.ndarray, *offsets: float) -> np.ndarray:
        cell = block_ids[row_idx]
        for coords, offset in zip((x, y), offsets):
            bucket = np.floor(coords[row_idx] / (2 * window.reach) + offset)
            cell = cell * _CELLS_PER_AXIS + bucket.astype(np.int64) % _CELLS_PER_AXIS
        return cell * len(seconds)

    time_order = np.argsort(seconds)
    src = time_order[is_src[time_order]]
    dst = time_order[is_dst[time_order]]
    # Pad the window slightly so that floating-point error cannot drop pairs at its boundaries.
    time_bounds = np.array([[window.earliest - 0.001], [window.latest + 0.001]])
    dst_ranges = seconds[dst].searchsorted(seconds[src] + time_bounds)
    keys = np.sort(get_cell_keys(dst, 0, 0) + np.arange(len(dst)))
    dst = dst[keys % len(seconds)]
    for corner in product((-0.5, 0.5), repeat=2):
        starts, stops = keys.searchsorted(get_cell_keys(src, *corner) + dst_ranges)
        chunk_ids = np.cumsum(stops - starts) // _PAIRS_PER_BATCH
        for chunk in np.split(
            np.arange(len(src)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            counts = stops[chunk] - starts[chunk]
            match_idx = np.repeat(stops[chunk] - np.cumsum(counts), counts) + np.arange(
                counts.sum()
            )
            yield np.repeat(src[chunk], counts), dst[match_idx]


def _link_cost(
    elapsed: np.ndarray,
    distance: np.ndarray,
    src_speed: np.ndarray,
    dst_speed: np.ndarray,
) -> np.ndarray:
    """Compute the cost of each link as a heavy-tailed negative log-likelihood."""
    is_stationary = src_speed < STANDING_PACE
    interval = np.where(is_stationary, STANDING_BEAT, SHORTEST_BEAT)
    jitter_cost = np.log1p(
        np.abs(elapsed - interval * np.maximum(np.rint(elapsed / interval), 1))
        / CLOCK_JITTER
    )
    lateness = (
        elapsed / np.where(is_stationary, STANDING_BEAT, LONGEST_DRIVING_BEAT) - 1
    )
    # Deviating from the reporting interval is costly, but cheaper than skipping a fix to match it.
    timing_cost = np.where(
        lateness > 0, jitter_cost + 2 * lateness, 3 * np.minimum(jitter_cost, 1)
    )
    # Penalize long gaps; otherwise a link could skip one of the vehicle's own fixes for free.
    gap_cost = 3 * np.log(np.maximum(elapsed / interval, 1))
    speed_errors = (
        np.log1p(np.abs(distance - speed * elapsed) / (POSITION_NOISE + distance / 10))
        for speed in (src_speed, dst_speed)
    )
    speed_cost = (
        sum(
            np.where(np.isnan(error), 1, np.minimum(error, 2)) for error in speed_errors
        )
        / 2
    )
    return timing_cost + gap_cost + np.log1p(distance / 1000) + speed_cost


def _update_best_matches(
    best_costs: np.ndarray,
    best_matches: np.ndarray,
    row_idx: np.ndarray,
    candidates: np.ndarray,
    cost: np.ndarray,
) -> None:
    """Update each row's minimum cost and best match in place, breaking ties by lowest index."""
    best_matches[row_idx[cost < best_costs[row_idx]]] = len(best_matches) - 1
    np.minimum.at(best_costs, row_idx, cost)
    is_best = cost == best_costs[row_idx]
    np.minimum.at(best_matches, row_idx[is_best], candidates[is_best])
