"""Line simplification, a formula that built-in functions cannot express. Points are complex."""

import sys
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf

# Ship this module's code with the task, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What becomes of a vertex, unless it is simply dropped. Where a line is one part of a longer one,
# the kept ends of its first and last chord are anchors, and the convex hull of the vertices under
# those chords is their outline.
KEPT, ANCHOR, OUTLINE = 1, 2, 3

_VERTICES_PER_BATCH = 2000
_DIRECTIONS = np.exp(2j * np.pi * np.arange(64) / 64)


def vertex_roles_udf(tolerance: float):
    """An Arrow UDF from a line's x and y arrays, and whether it is a part, to vertices' roles."""

    @arrow_udf("array<tinyint>")
    def vertex_roles(xs: pa.Array, ys: pa.Array, is_part: pa.Array) -> pa.Array:
        vertices, bounds = _flatten_lines(xs, ys)
        roles = np.zeros(len(vertices), np.int8)
        _, firsts = np.unique(bounds[:-1] // _VERTICES_PER_BATCH, return_index=True)
        for first, last in pairwise([*firsts, len(xs)]):
            some = slice(bounds[first], bounds[last])
            own = bounds[first : last + 1] - bounds[first]
            roles[some] = KEPT * select_min_vertices(vertices[some], own, tolerance)
        for line in np.flatnonzero(is_part.to_numpy(zero_copy_only=False)):
            kept = bounds[line] + np.flatnonzero(roles[bounds[line] : bounds[line + 1]])
            for start, end in (kept[:2], kept[-2:]):
                roles[_convex_hull(vertices, range(start, end + 1))] = OUTLINE
                roles[[start, end]] = ANCHOR
        return pa.ListArray.from_arrays(bounds.astype(np.int32), roles)

    return vertex_roles


def vertex_lower_bound_udf(tolerance: float):
    """An Arrow UDF from the same arguments to :func:`least_needed` of each part, else 0."""

    @arrow_udf("bigint")
    def lower_bounds(xs: pa.Array, ys: pa.Array, is_part: pa.Array) -> pa.Array:
        vertices, bounds = _flatten_lines(xs, ys)
        lines = zip(np.split(vertices, bounds[1:-1]), is_part.to_pylist())
        return pa.array(
            [vertex_lower_bound(line, tolerance) if part else 0 for line, part in lines]
        )

    return lower_bounds


def required_boundaries_udf(tolerance: float):
    """An Arrow UDF from consecutive parts' anchors and outlines to the seams that have to stay."""

    @arrow_udf("array<boolean>")
    def needed_seams(
        xs: pa.Array, ys: pa.Array, roles: pa.Array, is_seam: pa.Array
    ) -> pa.Array:
        vertices, bounds = _flatten_lines(xs, ys)
        needed = np.array(is_seam.flatten().to_pylist(), bool)
        start, under = 0, []
        for anchor, end in pairwise(
            np.flatnonzero(roles.flatten().to_numpy() == ANCHOR)
        ):
            if needed[anchor]:
                under = _convex_hull(vertices, [*under, *range(anchor, end)])
                offsets = vertices[under] - vertices[start]
                chord = vertices[end] - vertices[start]
                if _distance_to_chord(offsets, chord).max() <= tolerance:
                    needed[anchor] = False
                    continue
            start, under = anchor, list(range(anchor, end))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), needed)

    return needed_seams


def select_min_vertices(
    vertices: np.ndarray, bounds: np.ndarray, tolerance: float
) -> np.ndarray:
    """Which vertices to keep, for all the lines between ``bounds`` at once.

    They form a shortest path over the chords that stay within the tolerance of the vertices under
    them, which are those whose rays from both ends do (Chan and Chin, 1996).
    """
    hops = np.zeros(len(vertices), int)
    previous = np.full(len(vertices), -1)
    for end, starts in enumerate(_iter_chord_starts(vertices, bounds, tolerance)):
        if len(starts):
            best = previous[end] = starts[hops[starts].argmin()]
            hops[end] = hops[best] + 1
    keep = np.zeros(len(vertices), bool)
    reached = bounds[1:] - 1
    while len(reached):
        keep[reached] = True
        reached = previous[reached][hops[reached] > 0]
    return keep


def vertex_lower_bound(vertices: np.ndarray, tolerance: float) -> int:
    """How many of these, the last aside, must be kept in any longer line that they are part of.

    The first kept one needs a close ray back over all before it, and the last over all after it.
    """
    if _width_lower_bound(vertices) <= 2 * tolerance:
        return 0
    may_open = _has_ray_to_end(vertices[::-1], tolerance)[::-1]
    may_close = _has_ray_to_end(vertices, tolerance)
    n_kept = np.ones(len(vertices), int)
    bounds = np.array([0, len(vertices)])
    for end, starts in enumerate(_iter_chord_starts(vertices, bounds, tolerance)):
        if not may_open[end]:
            n_kept[end] += n_kept[starts].min()
    return int(n_kept[:-1][may_close[:-1]].min())


class _Cones:
    """For some ``starts``, the directions of the rays that pass close by all vertices so far."""

    def __init__(self, n_vertices: int, tolerance: float):
        self.tolerance = tolerance
        self.axis = np.zeros(n_vertices, complex)
        self.low = np.full(n_vertices, -np.inf)
        self.high = np.full(n_vertices, np.inf)

    def narrow(
        self, starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Take in each start's next vertex. Gives those whose cone held it, and those left open."""
        axis = self.axis[starts]
        low = self.low[starts]
        high = self.high[starts]
        is_free, lengths = axis == 0, np.abs(offsets)
        turns = np.where(is_free, 0, np.angle(offsets * axis.conj()))
        holds = is_free | (lengths > 0) & (low <= turns) & (turns <= high)
        spreads = _angular_tolerances(lengths, self.tolerance)
        self.axis[starts] = np.where(
            is_free & (lengths > self.tolerance), offsets, axis
        )
        self.low[starts] = low = np.maximum(low, turns - spreads)
        self.high[starts] = high = np.minimum(high, turns + spreads)
        return starts[holds], starts[low <= high]


def _angular_tolerances(lengths: np.ndarray, tolerance: float) -> np.ndarray:
    """By what angle a ray may miss vertices that are this far off."""
    spreads = np.full(len(lengths), np.inf)
    binds = lengths > tolerance
    spreads[binds] = np.arcsin(tolerance / lengths[binds])
    return spreads


def _sweep_cones(
    vertices: np.ndarray, line_ends: np.ndarray, tolerance: float
) -> Iterator[tuple]:
    """For each lag, the vertices with a close ray that far ahead, and those still open after it."""
    cones = _Cones(len(vertices), tolerance)
    starts = np.arange(len(vertices))
    for lag in count(1):
        starts = starts[starts + lag <= line_ends[starts]]
        close, starts = cones.narrow(starts, vertices[starts + lag] - vertices[starts])
        yield lag, close, starts
        if not len(starts):
            return


def _has_ray_to_end(vertices: np.ndarray, tolerance: float) -> np.ndarray:
    """Whether some ray from each vertex passes within the tolerance of all later ones."""
    last = len(vertices) - 1
    sees = np.arange(len(vertices)) == last
    for lag, _, starts in _sweep_cones(
        vertices, np.full(len(vertices), last), tolerance
    ):
        sees[starts[starts + lag == last]] = True
    return sees


def _iter_chord_starts(
    vertices: np.ndarray, bounds: np.ndarray, tolerance: float
) -> Iterator:
    """For each vertex, the earlier ones from which a chord to it stays within the tolerance."""
    n, lengths = len(vertices), np.diff(bounds)
    if lengths.max() > _VERTICES_PER_BATCH + 1:
        for first, last in pairwise(bounds):
            yield from (
                first + own
                for own in _iter_long_line_chord_starts(vertices[first:last], tolerance)
            )
        return
    ahead = _sweep_cones(vertices, np.repeat(bounds[1:] - 1, lengths), tolerance)
    back = _sweep_cones(
        vertices[::-1], np.repeat(n - 1 - bounds[:-1], lengths)[::-1], tolerance
    )
    chords = np.intersect1d(
        np.concatenate([(close + lag) * n + close for lag, close, _ in ahead]),
        np.concatenate([(n - 1 - close) * (n + 1) - lag for lag, close, _ in back]),
        assume_unique=True,
    )
    starts = chords % n
    by_end = chords.searchsorted(np.arange(n + 1) * n).tolist()
    yield from (starts[first:last] for first, last in pairwise(by_end))


def _iter_long_line_chord_starts(
    vertices: np.ndarray, tolerance: float
) -> Iterator[np.ndarray]:
    """The same for one line that is too long to hold all its chords. Those not needed may lack."""
    starts = np.zeros(0, int)
    if (
        _distance_to_chord(vertices - vertices[0], vertices[-1] - vertices[0]).max()
        <= tolerance
    ):
        yield from [starts] * (len(vertices) - 1) + [np.zeros(1, int)]
        return
    cones = _Cones(len(vertices), tolerance)
    yield starts
    for end in range(1, len(vertices)):
        starts = np.append(starts, end - 1)
        close, starts = cones.narrow(starts, vertices[end] - vertices[starts])
        offsets = vertices[close[0] : end][::-1] - vertices[end]
        yield close[_rays_within_tolerance(offsets, tolerance)[end - 1 - close]]


def _rays_within_tolerance(offsets: np.ndarray, tolerance: float) -> np.ndarray:
    """Whether the ray to each offset passes within the tolerance of all those before it."""
    lengths = np.abs(offsets)
    binds = lengths > tolerance
    spreads = _angular_tolerances(lengths, tolerance)
    turns = np.angle(offsets * offsets[binds.argmax()].conjugate())
    low = np.maximum.accumulate(turns - spreads)
    high = np.minimum.accumulate(turns + spreads)
    return ~np.logical_or.accumulate(binds) | (lengths > 0) & (low <= turns) & (
        turns <= high
    )


def _width_lower_bound(vertices: np.ndarray) -> float:
    """The width of a polygon of outermost vertices, which is at most that of them all."""
    corners = vertices[
        [(vertices * direction).real.argmax() for direction in _DIRECTIONS]
    ]
    edges = np.diff(corners, append=corners[0])
    edges = edges[edges != 0][:, None]
    return min(np.ptp((corners * edges.conj()).imag / np.abs(edges), axis=1), default=0)


def _flatten_lines(xs: pa.Array, ys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum(xs.value_lengths().to_numpy())])
    return xs.flatten().to_numpy() + 1j * ys.flatten().to_numpy(), bounds


def _convex_hull(vertices: np.ndarray, numbers) -> list[int]:
    """The numbers of the convex hull's corners. No other vertex is further from any chord."""
    ordered = sorted(numbers, key=lambda i: (vertices[i].real, vertices[i].imag))
    corners = set()
    for sweep in (ordered, ordered[::-1]):
        chain = []
        for number in sweep:
            while len(chain) > 1:
                a, b, c = vertices[[*chain[-2:], number]]
                if ((b - a).conjugate() * (c - b)).imag > 0:
                    break
                chain.pop()
            chain.append(number)
        corners.update(chain)
    return sorted(corners)


def _distance_to_chord(offsets: np.ndarray, chord: complex) -> np.ndarray:
    along = (offsets / chord).real.clip(0, 1) if chord else 0
    return np.abs(offsets - along * chord)
