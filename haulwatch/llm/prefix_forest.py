"""Build a single LSH forest shard and search it with batches of queries.

Each tree is a sorted array of hashes whose bits record which side of a random hyperplane a vector
lies on. A query descends to its longest matching prefix, then ascends all trees in lockstep,
computing the exact distance to each candidate. Each level doubles the work, so the last level is
expanded in only as many trees as the target recall requires.
"""

import functools

import numpy as np
import pyarrow as pa

from haulwatch.llm.ragged import split_by_size, to_list_array, ranges, find_runs
from haulwatch.llm.top_k import TopKCollector

FOREST_SCHEMA = (
    "vec_ids array<long>, centre array<double>, vectors binary, labels binary"
)

# A label packs the tree number, the hash bits and the vector's row index into one long.
_BITS, _ROW_BITS = 40, 16
MAX_TREES, MAX_ROWS = 126, 1 << _ROW_BITS
# Probing stops once a query's ranges average this many labels per tree.
_PROBED_LABELS = 2
_VALUES_PER_BATCH = 1 << 17
_LABELS_PER_BATCH = 1 << 19
_FLAGS_PER_BATCH = 1 << 23


def build_forest(
    ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int
) -> pa.RecordBatch:
    """Index up to :data:`MAX_ROWS` vectors as a single row matching :data:`FOREST_SCHEMA`.

    The hyperplanes pass through the centroid. Vectors are stored as float32 when that is lossless.
    """
    centre = vectors.mean(axis=0)
    labels = _labels(vectors, centre, n_trees, seed) | np.arange(len(ids))[:, None]
    with np.errstate(over="ignore"):
        downcast = vectors.astype("<f4")
    stored = downcast if np.array_equal(downcast, vectors) else vectors.astype("<f8")
    return pa.record_batch(
        {
            "vec_ids": to_list_array(ids),
            "centre": to_list_array(centre),
            "vectors": [stored.tobytes()],
            "labels": [np.sort(labels, axis=None).astype("<i8").tobytes()],
        }
    )


@functools.lru_cache(maxsize=2)
def _random_hyperplanes(width: int, n_trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, n_trees * _BITS))


def _labels(
    vectors: np.ndarray, centre: np.ndarray, n_trees: int, seed: int
) -> np.ndarray:
    """Compute each vector's label in each tree, leaving the row index bits as 0."""
    labels = np.zeros((len(vectors), n_trees, 8), np.uint8)
    labels[:, :, 0] = np.arange(1, n_trees + 1)
    step = _LABELS_PER_BATCH // (n_trees * _BITS)
    for start in range(0, len(vectors), step):
        rows = slice(start, start + step)
        bits = (vectors[rows] - centre) @ _random_hyperplanes(
            len(centre), n_trees, seed
        ) > 0
        labels[rows, :, 1 : 1 + _BITS // 8] = np.packbits(bits).reshape(
            len(bits), n_trees, -1
        )
    return labels.view(">i8")[:, :, 0].astype(np.int64)


class Forest:
    """A deserialized shard, with all trees concatenated into one sorted array."""

    def __init__(self, row: pa.RecordBatch, seed: int):
        self._ids = row["vec_ids"].flatten().to_numpy()
        self._seed = seed
        self._centre = row["centre"].flatten().to_numpy()
        self.width = len(self._centre)
        buffer = row["vectors"][0].as_buffer()
        dtype = f"<f{buffer.size // (len(self._ids) * self.width)}"
        self._vectors = (
            np.frombuffer(buffer, dtype).reshape(-1, self.width).astype(np.float64)
        )
        norms = np.linalg.norm(self._vectors - self._centre, axis=1)
        self._reaches = norms.min(), norms.max()
        labels = np.frombuffer(row["labels"][0].as_buffer(), "<i8")
        self._n_trees = len(labels) // len(self._ids)
        # Add a sentinel label at each end so that every range has two neighbours.
        self._labels = np.concatenate(
            [[0], labels, [(self._n_trees + 1) << _BITS + _ROW_BITS]]
        )

    def search(
        self,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        top_k: TopKCollector,
        recall: float | None,
    ) -> int:
        """Offer each query's candidates to ``top_k``, except self-matches, and return their count.

        Without ``recall``, only probe the longest prefix matches. With it, skip those and continue
        until a vector within the query's distance limit would be found with that probability.
        """
        step = min(
            _FLAGS_PER_BATCH // len(self._ids), _LABELS_PER_BATCH // self._n_trees
        )
        return sum(
            self._ascend(query_idx[i : i + step], vectors[i : i + step], top_k, recall)
            for i in range(0, len(query_idx), step)
        )

    def _ascend(
        self,
        query_idx: np.ndarray,
        vectors: np.ndarray,
        top_k: TopKCollector,
        recall: float | None,
    ) -> int:
        labels = _labels(vectors, self._centre, self._n_trees, self._seed)
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        low = high = np.searchsorted(self._labels, labels)
        active, visited = np.arange(len(query_idx)), np.zeros(
            len(query_idx) * len(self._ids), bool
        )
        query_ids = top_k.names["query_id"].to_numpy()[query_idx]
        n_scored = 0
        while len(active):
            # The ranges already contain every label whose common prefix is longer than this depth.
            closest = np.minimum(
                self._labels[low - 1] ^ labels, self._labels[high] ^ labels
            )
            depths = _BITS - np.frexp(closest.min(axis=1) >> _ROW_BITS)[1].astype(
                np.int64
            )
            is_probing = (high - low).sum(axis=1) < _PROBED_LABELS * self._n_trees
            expand = is_probing[:, None]
            if recall is not None:
                p_miss = self._miss_chances(
                    depths, norms[active], top_k.limits[query_idx[active]]
                )
                expand = expand | ~(p_miss < 1 - recall)
            remaining = np.flatnonzero(expand[:, 0] & (depths >= 0))
            active, labels, low, high, expand = (
                array[remaining] for array in (active, labels, low, high, expand)
            )
            should_score = np.zeros(len(query_idx), bool)
            should_score[active] = is_probing[remaining] == (recall is None)

            widths = 1 << (_BITS + _ROW_BITS - depths[remaining, None])
            prefixes = labels & -widths
            new_low = np.where(expand, np.searchsorted(self._labels, prefixes), low)
            new_high = np.where(
                expand, np.searchsorted(self._labels, prefixes + widths), high
            )
            starts = np.hstack([new_low, high])
            lengths = np.hstack([low - new_low, new_high - high])
            for batch in split_by_size(lengths.sum(axis=1), _LABELS_PER_BATCH):
                queries, rows = self._meet(
                    active[batch], starts[batch], lengths[batch], visited
                )
                mask = should_score[queries] & (self._ids[rows] != query_ids[queries])
                queries, rows = queries[mask], rows[mask]
                distances = self._distances(vectors, queries, rows)
                top_k.offer(query_idx[queries], self._ids[rows], distances)
                n_scored += len(rows)
            active, labels, low, high = (
                array[expand[:, -1]] for array in (active, labels, new_low, new_high)
            )
        return n_scored

    def _meet(
        self,
        queries: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        visited: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unvisited (query, row) pairs in these ranges and mark them in ``visited``."""
        rows = self._labels[ranges(starts.ravel(), lengths.ravel())] & (MAX_ROWS - 1)
        pairs = np.repeat(queries * len(self._ids), lengths.sum(axis=1)) + rows
        pairs, _ = find_runs(np.sort(pairs[~visited[pairs]].astype(np.int32)))
        visited[pairs] = True
        return np.divmod(pairs, len(self._ids))

    def _distances(
        self, vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(rows))
        step = max(_VALUES_PER_BATCH // self.width, 1)
        for start in range(0, len(rows), step):
            batch = slice(start, start + step)
            diffs = self._vectors.take(rows[batch], axis=0)
            diffs -= vectors.take(queries[batch], axis=0)
            squared_distances[batch] = np.square(diffs, out=diffs).sum(axis=1)
        return np.sqrt(squared_distances)

    def _miss_chances(
        self, depth: np.ndarray, norm: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return per-query upper bounds on the probability of missing a vector within ``radius``.

        Column ``j`` applies once the first ``j`` trees have moved from ``depth + 1`` to ``depth``.
        ``norm`` is the query's distance from the centre. The bound uses the largest angle at the
        centre that any shard vector within the radius could make with the query.
        """
        with np.errstate(all="ignore"):
            other_norm = np.clip(
                np.sqrt(np.maximum(norm**2 - radius**2, 0)), *self._reaches
            )
            cosine = (norm**2 + other_norm**2 - radius**2) / (2 * norm * other_norm)
            p_collision = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
            p_collision = np.where(norm * other_norm > 0, p_collision, 0)
            p_miss_before = np.where(depth < _BITS, 1 - p_collision ** (depth + 1), 1)[
                :, None
            ]
            p_miss_after = (1 - p_collision**depth)[:, None]
            n_expanded = np.arange(self._n_trees)
            return p_miss_after**n_expanded * p_miss_before ** (
                self._n_trees - n_expanded
            )
