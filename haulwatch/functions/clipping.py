"""Vectorized clipping of path segments to map tile boundaries.

Each edge (a pair of consecutive points) is clipped only to the tiles it crosses: first by tile
column, then by tile row within each. Coordinates are in tile units, in arrays of shape (2, n).
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_PX = 256
CLIPPED_SCHEMA = """zoom int, tile_x int, tile_y int, length_px double,
    lines array<array<struct<x: double, y: double>>>"""

# The Web Mercator map is square, so it excludes the poles.
_MAX_LATITUDE = 85.05
_PIECES_PER_BATCH = 1 << 18


def clip(
    zooms: Sequence[int], wrap: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each ``lats``/``lons`` line into a row per tile, adding :data:`CLIPPED_SCHEMA`."""
    for batch, zoom in ((batch, zoom) for batch in batches for zoom in zooms):
        row_idx = np.repeat(np.arange(len(batch)), batch["lats"].value_lengths())
        points = to_web_mercator(
            *(batch[name].flatten().to_numpy() for name in ("lats", "lons"))
        )
        points *= 2**zoom
        edges = np.flatnonzero(np.diff(row_idx) == 0)
        deltas = np.diff(points)
        if wrap:
            deltas[0] -= np.round(deltas[0] / 2**zoom) * 2**zoom
        # An edge to a GPS outlier can cross thousands of tiles, so chunk by pieces, not by edges.
        chunk_ids = (
            np.cumsum(np.abs(deltas[:, edges]).sum(axis=0) + 1) // _PIECES_PER_BATCH
        )
        for chunk in np.split(edges, np.flatnonzero(np.diff(chunk_ids)) + 1):
            if len(chunk):
                source_rows, tile_columns = _group_by_tile(
                    points, deltas, row_idx, chunk, zoom, wrap
                )
                passthrough = batch.drop_columns(["lats", "lons"]).take(source_rows)
                yield pa.record_batch(
                    dict(zip(passthrough.column_names, passthrough.columns))
                    | tile_columns
                )


def to_web_mercator(lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Project positions onto the Web Mercator unit square, with the origin at the top left."""
    northings = np.arcsinh(np.tan(np.radians(lats.clip(-_MAX_LATITUDE, _MAX_LATITUDE))))
    return np.stack([(lons + 180) / 360, (1 - northings / np.pi) / 2])


def _pieces(
    points: np.ndarray, deltas: np.ndarray, edges: np.ndarray, n_tiles: int, wrap: bool
) -> tuple:
    """Split edges by tile and return each piece's edge, entry and exit fractions, and tile.

    With ``wrap``, tile column indices can extend past the left and right borders of the map.
    """
    t_enter, t_exit, tiles = np.zeros(len(edges)), np.ones(len(edges)), []
    for starts, slopes, margin in zip(points, deltas, (n_tiles if wrap else 0, 0)):
        endpoints = starts[edges] + slopes[edges] * np.stack([t_enter, t_exit])
        tile_range = np.floor(np.sort(endpoints, axis=0)).astype(np.int32)
        first, last = tile_range.clip(-margin, n_tiles - 1 + margin)
        counts = last - first + 1
        parent_idx = np.repeat(np.arange(len(edges)), counts)
        tile = (
            last[parent_idx]
            + np.arange(1, len(parent_idx) + 1)
            - np.cumsum(counts)[parent_idx]
        )
        start = starts[edges[parent_idx]]
        slope = slopes[edges[parent_idx]]
        # An edge parallel to the tile boundaries gives NaN here, which fmax and fmin ignore.
        t_bounds = (np.stack([tile, tile + 1]) - start) / np.where(
            slope == 0, np.nan, slope
        )
        t_enter = np.fmax(t_enter[parent_idx], t_bounds.min(0))
        t_exit = np.fmin(t_exit[parent_idx], t_bounds.max(0))
        columns = (
            edges[parent_idx],
            t_enter,
            t_exit,
            *(axis_tiles[parent_idx] for axis_tiles in tiles),
            tile,
        )
        has_length = t_exit > t_enter
        edges, t_enter, t_exit, *tiles = (column[has_length] for column in columns)
    return edges, t_enter, t_exit, np.stack(tiles)


def _group_by_tile(
    points: np.ndarray,
    deltas: np.ndarray,
    row_idx: np.ndarray,
    edges: np.ndarray,
    zoom: int,
    wrap: bool,
) -> tuple[np.ndarray, dict]:
    """Group clipped pieces by input row and tile, merging contiguous pieces into lines."""
    pieces = _pieces(points, deltas, edges, 2**zoom, wrap)
    tile_order = np.lexsort(pieces[-1] % 2**zoom)
    edges, t_enter, t_exit, tiles = (column[..., tile_order] for column in pieces)
    starts = (points[:, edges] - tiles) * TILE_PX
    deltas = deltas[:, edges] * TILE_PX
    entry_px = starts + deltas * t_enter
    exit_px = starts + deltas * t_exit
    tiles = tiles % 2**zoom

    is_new_tile = np.diff(np.vstack([row_idx[edges], tiles]), prepend=-1).any(axis=0)
    # At zoom 0, a line can exit the only tile on one side and re-enter it on the other.
    wraps_around = np.abs(entry_px[0] - np.roll(exit_px[0], 1)) > TILE_PX / 2
    is_new_line = (
        is_new_tile | wraps_around | (edges + t_enter != np.roll(edges + t_exit, 1))
    )
    tile_offsets = np.flatnonzero(is_new_tile)
    line_offsets = np.flatnonzero(is_new_line)

    vertices = np.insert(exit_px, line_offsets, entry_px[:, is_new_line], axis=1)
    lines = _to_list_array(
        pa.StructArray.from_arrays(vertices, ["x", "y"]),
        line_offsets + np.arange(len(line_offsets)),
    )
    return row_idx[edges[tile_offsets]], {
        "zoom": np.full(len(tile_offsets), zoom, np.int32),
        **dict(
            zip(
                ["tile_x", "tile_y"], tiles[:, tile_offsets].astype(np.int32, order="C")
            )
        ),
        "length_px": np.add.reduceat(
            (t_exit - t_enter) * np.hypot(*deltas), tile_offsets
        ),
        "lines": _to_list_array(lines, line_offsets.searchsorted(tile_offsets)),
    }


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )
