"""Ragged arrays stored as one flat array, where list ``i`` spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode an array, returning the value of each run and the run offsets."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_run_start)
    return sorted_values[starts], np.append(starts, len(sorted_values))


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``limit`` by less than their last item."""
    _, bounds = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return list(map(slice, bounds[:-1], bounds[1:]))


def locate(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def to_list_array(values, offsets=None) -> pa.ListArray:
    """Build an Arrow list array. Without offsets, all values form a single list."""
    offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def pack(values: np.ndarray, offsets=None) -> pa.BinaryArray:
    """Encode each list of non-negative integers as varints, with seven data bits per byte."""
    offsets = [0, len(values)] if offsets is None else offsets
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        remaining = np.flatnonzero(has_more)
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and offsets."""
    packed = encoded.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(packed), np.uint8)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    widths = np.diff(starts)
    values = (data[starts[:-1]] & 127).astype(np.int64)
    for byte_index in range(1, widths.max(initial=0)):
        remaining = np.flatnonzero(widths > byte_index)
        values[remaining] |= (data[starts[remaining] + byte_index] & 127).astype(
            np.int64
        ) << 7 * byte_index
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    return values, np.searchsorted(starts, lengths_to_offsets(sizes))
