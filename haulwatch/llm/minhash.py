"""Shingling, MinHash signatures and exact Jaccard similarity for a bounded set of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulwatch.llm.ragged import lengths_to_offsets, owners, ranges, find_runs
from haulwatch.llm.words import split_on_space

# Each trie level is keyed by 16 bits of one MinHash value.
DIGIT_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_PER_BATCH = 1 << 17
_SHINGLES_PER_PRODUCT = 1024
_ROUNDING_MARGIN = 1 - 1e-9


@dataclass(frozen=True)
class MinHashForest:
    """Similarity criteria and LSH forest parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of lowercased ``width``-word shingles have a Jaccard
    similarity of at least ``threshold``. Each of the ``n_trees`` tries indexes a text by ``depth``
    MinHash values. ``recall`` is the minimum probability of finding any given near-duplicate pair.
    """

    threshold: float = 0.8
    width: int = 5
    recall: float = 0.999999
    n_trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if min(self.width, self.n_trees, self.depth) < 1 or not 0 < self.threshold <= 1:
            raise ValueError("Sizes must be positive, and the threshold in (0, 1]")
        if self.match_chance(self.threshold, 1) < self.recall:
            raise ValueError("That recall needs more trees at this threshold")

    def match_chance(self, similarity: float, prefix_len: int) -> float:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_len) ** self.n_trees

    def prefix_for_recall(self) -> int:
        """Return the longest prefix length that meets the target recall at or above the threshold.

        This ignores pairs already found: high-similarity matches don't offset a missed weaker one.
        """
        for prefix_len in range(self.depth, 1, -1):
            if self.match_chance(self.threshold, prefix_len) >= self.recall:
                return prefix_len
        return 1

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit shingle hashes and offsets. Texts under ``width`` words get one shingle."""
        words, width = split_on_space(texts), self.width
        hashes = (
            words._replace(vocabulary=pc.utf8_lower(words.vocabulary))
            .hashes()
            .view(np.uint64)
        )
        padded = np.insert(hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            window_hashes += padded[i : i + len(window_hashes)]
            window_hashes *= _HASH_MULTIPLIER
        counts = np.maximum(words.lengths - width + 1, 1)
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        return window_hashes[ranges(starts, counts)], lengths_to_offsets(counts)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures as an array of shape (texts, trees, depth)."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        step = max(_HASHES_PER_BATCH // len(values), 1)
        minima = [
            np.minimum.reduceat(
                self._multipliers[i : i + step] * values, offsets[:-1], axis=1
            )
            for i in range(0, len(self._multipliers), step)
        ]
        return (
            np.vstack(minima)
            .T.astype(DIGIT_DTYPE, order="C")
            .reshape(-1, self.n_trees, self.depth)
        )

    def pivot(self, texts: pa.Array) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts, in ascending order."""
        shingles, offsets = self.shingles(texts)
        shingle_sets = [
            np.unique(hashes) for hashes in np.split(shingles, offsets[1:-1])
        ]
        distinct, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        return distinct[2 * doc_freqs > len(texts)]

    def is_core(self, shingles: np.ndarray, pivot: np.ndarray) -> bool:
        """Check if a text is close enough to the pivot to guarantee a match with all core texts.

        Two texts that lack m and m' of the pivot's p shingles, and have e and e' extra shingles,
        have a similarity of at least (p - m - m') / (p + e + e').
        """
        distinct = np.unique(shingles)
        n_shared = len(np.intersect1d(distinct, pivot, assume_unique=True))
        deviation = len(pivot) - n_shared + self.threshold * (len(distinct) - n_shared)
        return 2 * deviation < (1 - self.threshold) * len(pivot) * _ROUNDING_MARGIN

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (self.n_trees * self.depth, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )


class SortedTries:
    """Signature tries stored as sorted paths, so that each node is a contiguous range."""

    def __init__(self, signatures: np.ndarray):
        paths = signatures.transpose(1, 0, 2)
        self._trees = np.arange(len(paths))[:, None]
        self._order = np.lexsort(signatures.T[::-1])
        ordered = paths[self._trees, self._order]
        self._shared = np.zeros(self._order.shape, np.int32)
        self._shared[:, 1:] = np.cumprod(ordered[:, 1:] == ordered[:, :-1], axis=2).sum(
            axis=2
        )

    def matching(
        self, prefix_len: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of ``left``/``right`` pairs sharing a prefix of this length in any tree."""
        node_ids = np.empty(self._order.shape, np.int32)
        node_ids[self._trees, self._order] = np.cumsum(
            self._shared < prefix_len, axis=1
        )
        matches = np.zeros((len(left), len(right)), bool)
        step = max(_HASHES_PER_BATCH // matches.size, 1)
        for i in range(0, len(node_ids), step):
            batch = node_ids[i : i + step]
            matches |= (batch[:, left, None] == batch[:, None, right]).any(axis=0)
        return matches


def jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact ``left``/``right`` Jaccard similarities. Self-pair values are not valid."""
    n_texts = len(offsets) - 1
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    pair_keys, _ = find_runs(np.sort(shingle_ids * n_texts + owners(offsets)))
    shingle_ids, text_ids = np.divmod(pair_keys, n_texts)
    sizes = np.bincount(text_ids, minlength=n_texts)
    freqs = np.bincount(shingle_ids)
    text_ids = text_ids[freqs[shingle_ids] > 1]
    starts = lengths_to_offsets(freqs[freqs > 1])
    intersection = np.zeros((len(left), len(right)))
    for i in range(0, len(starts) - 1, _SHINGLES_PER_PRODUCT):
        batch_offsets = starts[i : i + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((n_texts, len(batch_offsets) - 1), np.float32)
        incidence[
            text_ids[batch_offsets[0] : batch_offsets[-1]], owners(batch_offsets)
        ] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def least_connected(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label a small graph's connected components by minimum node id. Pass each edge both ways."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
