"""Inverted index shards and a vectorized block-max WAND search (Ding and Suel, 2011).

Each query scans the shard's documents in order, using its current k-th best score as a threshold.
It evaluates only *pivots*: documents whose score upper bound reaches the threshold. The bound is
the sum of the block maxima of the long posting lists and the exact scores from the short lists,
which rarely have two postings in a block. Long lists account for nearly all the work, so they are
read only for blocks that contain a pivot. Each hit raises the threshold.

Block boundaries are the same in all lists, so a batch of queries can advance one block at a time
instead of moving cursors one posting at a time. A query skips the shard if the sum of its lists'
maxima is below its threshold. The others accumulate scores only for blocks that may have a pivot.
"""

import numpy as np
import pyarrow as pa

from haulwatch.llm.linear import build_count_matrix
from haulwatch.llm.ragged import (
    split_by_size,
    to_list_array,
    locate,
    lengths_to_offsets,
    owners,
    pack,
    ranges,
    find_runs,
    unpack,
)
from haulwatch.llm.top_k import TopKCollector
from haulwatch.llm.words import split_terms

SHARD_SCHEMA = (
    "doc_ids array<long>, doc_lengths binary, n_words long, terms array<long>, "
    "list_lengths array<int>, postings binary, repeats binary"
)

_BLOCK_DOCS = 16
_LONG_LISTS = 384
# Approximate total number of upper bounds and weights per query batch.
_BOUNDS_PER_BATCH = 500_000
_POSTINGS_PER_BATCH = 60_000
# Round scores so that floating-point summation order can't break ties between shards.
_DECIMALS = 6


def index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build an inverted index of the documents as a single :data:`SHARD_SCHEMA` row.

    Documents are numbered by descending length. Adjacent documents then have similar scores, which
    keeps block maxima tight, and likely hits come first, which raises thresholds early.
    """
    words = split_terms(docs["text"])
    by_length = np.argsort(-words.lengths, kind="stable")
    doc_indices = np.repeat(np.argsort(by_length), words.lengths)
    hashes, term_indices = np.unique(words.hashes(), return_inverse=True)
    postings = build_count_matrix(
        term_indices[words.codes], doc_indices, (len(hashes), docs.num_rows)
    )
    terms, offsets = find_runs(postings.rows)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"].take(by_length)),
            "doc_lengths": pack(words.lengths[by_length]),
            "n_words": [len(words.codes)],
            "terms": to_list_array(hashes[terms]),
            "list_lengths": to_list_array(np.diff(offsets).astype(np.int32)),
            "postings": pack(postings.columns),
            "repeats": pack(postings.values),
        }
    )


class QueryBlock:
    """A block of queries built from ``query_no``, ``query_id``, ``term`` and ``weight`` rows."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("query_no")
        _, offsets = find_runs(rows["query_no"].to_numpy())
        self.owners = owners(offsets)
        self.names = rows.select(["query_no", "query_id"]).take(offsets[:-1])
        self.vocabulary, self.terms = np.unique(
            rows["term"].to_numpy(), return_inverse=True
        )
        self.weights = rows["weight"].to_numpy()

    def __len__(self) -> int:
        return self.names.num_rows


class TopHitsCollector:
    """Collects each query's top-k hits across shards, subject to an optional score cutoff."""

    def __init__(self, queries: QueryBlock, k: int, cutoffs: pa.Table | None = None):
        self._leaders = TopKCollector(queries.names, k, cutoffs, sign=-1)

    def thresholds(self, query_indices: np.ndarray | slice) -> np.ndarray:
        """Return the unrounded score a hit must exceed to be a top-k candidate for each query."""
        return np.maximum(-self._leaders.limits[query_indices] - 10.0**-_DECIMALS, 0)

    def offer(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top hits from a score matrix with one row per given query."""
        rows, cols = np.nonzero(scores > self.thresholds(query_indices)[:, None])
        self._leaders.offer(
            query_indices[rows], doc_ids[cols], scores[rows, cols].round(_DECIMALS)
        )

    def as_batch(self) -> pa.RecordBatch:
        return self._leaders.hits("doc_id")


class Shard:
    """A loaded shard, with BM25 posting impacts based on the corpus's mean document length."""

    def __init__(self, row: pa.RecordBatch, mean_length: float, k1: float, b: float):
        self._doc_ids = row["doc_ids"].flatten().to_numpy()
        self._terms = row["terms"].flatten().to_numpy()
        # Append an empty posting list as a sentinel for terms missing from the shard.
        self._lengths = np.append(row["list_lengths"].flatten().to_numpy(), 0)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._postings = unpack(row["postings"])[0]
        term_freqs = unpack(row["repeats"])[0]
        length_norms = k1 * (1 - b + b * unpack(row["doc_lengths"])[0] / mean_length)
        self._impacts = (
            term_freqs * (k1 + 1) / (term_freqs + length_norms[self._postings])
        )
        self._maxima = np.maximum.reduceat(np.append(self._impacts, 0), self._starts)

        long_list_ids = np.argsort(self._lengths)[-_LONG_LISTS:]
        self._long_numbers = np.full(len(self._lengths), -1)
        self._long_numbers[long_list_ids] = np.arange(len(long_list_ids))
        n_blocks = -(-len(self._doc_ids) // _BLOCK_DOCS)
        impacts = np.zeros((n_blocks * _BLOCK_DOCS, len(long_list_ids)))
        posting_indices = ranges(
            self._starts[long_list_ids], self._lengths[long_list_ids]
        )
        long_cols = np.repeat(
            np.arange(len(long_list_ids)), self._lengths[long_list_ids]
        )
        impacts[self._postings[posting_indices], long_cols] = self._impacts[
            posting_indices
        ]
        self._blocks = impacts.reshape(n_blocks, _BLOCK_DOCS, len(long_list_ids))
        self._block_maxima = self._blocks.max(axis=1)
        # Flat index of each posting in a (_BLOCK_DOCS, n_blocks) matrix.
        self._slots = (
            self._postings % _BLOCK_DOCS * n_blocks + self._postings // _BLOCK_DOCS
        )

    def __len__(self) -> int:
        return len(self._doc_ids)

    def search(self, queries: QueryBlock, collector: TopHitsCollector) -> float:
        """Pass all top-k candidates to ``collector`` and return the fraction of blocks skipped."""
        list_ids = locate(self._terms, queries.vocabulary)[queries.terms]
        upper_bounds = np.bincount(
            queries.owners, queries.weights * self._maxima[list_ids], len(queries)
        )
        is_active = upper_bounds > collector.thresholds(slice(None))
        active_terms = np.flatnonzero(is_active[queries.owners] & (list_ids >= 0))
        active_queries, offsets = find_runs(queries.owners[active_terms])
        batch_size = max(_BOUNDS_PER_BATCH // (len(self._blocks) + _LONG_LISTS), 1)
        n_scored = 0
        for start in range(0, len(active_queries), batch_size):
            batch = active_queries[start : start + batch_size]
            batch_offsets = offsets[start : start + batch_size + 1]
            terms = active_terms[batch_offsets[0] : batch_offsets[-1]]
            n_scored += self._advance(
                batch,
                owners(batch_offsets),
                list_ids[terms],
                queries.weights[terms],
                collector,
            )
        return 1 - n_scored / max(len(queries) * len(self._blocks), 1)

    def _advance(
        self,
        batch: np.ndarray,
        query_rows: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        collector: TopHitsCollector,
    ) -> int:
        """Score a query batch's pivot blocks and return the number of (query, block) pairs scored.

        ``query_rows`` maps each entry of ``list_ids`` to the position of its query in ``batch``.
        """
        long_cols = self._long_numbers[list_ids]
        long_weights = np.zeros((len(batch), self._blocks.shape[2]))
        long_weights[query_rows[long_cols >= 0], long_cols[long_cols >= 0]] = weights[
            long_cols >= 0
        ]
        long_bounds = long_weights @ self._block_maxima.T
        short_terms = (
            column[long_cols < 0] for column in (query_rows, list_ids, weights)
        )
        cells, bounds, short_scores = self._pivot_blocks(
            *short_terms, long_bounds, collector.thresholds(batch)
        )
        query_rows, blocks = np.divmod(cells, len(self._blocks))
        by_block = np.argsort(blocks, kind="stable")
        n_scored = 0
        block_ids, offsets = find_runs(blocks[by_block])
        for block_id, pivots in zip(block_ids, np.split(by_block, offsets[1:-1])):
            pivots = pivots[
                bounds[pivots] > collector.thresholds(batch[query_rows[pivots]])
            ]
            doc_ids = self._doc_ids[
                block_id * _BLOCK_DOCS : (block_id + 1) * _BLOCK_DOCS
            ]
            scores = (
                short_scores[pivots]
                + long_weights[query_rows[pivots]] @ self._blocks[block_id].T
            )
            collector.offer(
                batch[query_rows[pivots]], doc_ids, scores[:, : len(doc_ids)]
            )
            n_scored += len(pivots)
        return n_scored

    def _pivot_blocks(
        self,
        query_rows: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        long_bounds: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each pivot block's flat ``long_bounds`` index, bound and short-list scores."""
        n_queries, n_blocks = long_bounds.shape
        lengths, results = self._lengths[list_ids], []
        query_costs = (
            np.bincount(query_rows, lengths, n_queries).astype(np.int64) + n_blocks
        )
        for chunk in split_by_size(query_costs, _POSTINGS_PER_BATCH):
            term_slice = slice(*np.searchsorted(query_rows, [chunk.start, chunk.stop]))
            above_threshold = long_bounds[chunk] > thresholds[chunk, None]
            terms = (
                query_rows[term_slice] - chunk.start,
                list_ids[term_slice],
                weights[term_slice],
            )
            cells, sums = self._short_sums(*terms, above_threshold)
            cells += chunk.start * n_blocks
            bounds = long_bounds.ravel()[cells] + sums.max(axis=1)
            pivots = np.nonzero(bounds > thresholds[cells // n_blocks])
            results.append(
                (cells[pivots], bounds[pivots], sums[pivots[0], :, pivots[1]])
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _short_sums(
        self,
        query_rows: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        above_threshold: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the short-list scores per document for the relevant (query, block) cells.

        Returns a matrix of flat indices into ``above_threshold`` and the matching scores, with
        documents on an extra middle axis. Cells that are above the threshold or have a posting are
        always included. The dense path, which includes every cell, needs at least as many postings
        as cells, so the work never exceeds a constant multiple of what the queries match.
        """
        lengths = self._lengths[list_ids]
        n_blocks = above_threshold.shape[1]
        posting_indices = ranges(self._starts[list_ids], lengths)
        scores = self._impacts.take(posting_indices)
        slots = self._slots.take(posting_indices)
        scores *= np.repeat(weights, lengths)
        if len(posting_indices) >= above_threshold.size:
            cells = np.arange(above_threshold.size).reshape(above_threshold.shape)
            slots += np.repeat(query_rows * n_blocks * _BLOCK_DOCS, lengths)
        else:
            posting_cells = np.repeat(query_rows * n_blocks, lengths) + slots % n_blocks
            cells = np.union1d(posting_cells, np.flatnonzero(above_threshold))[None]
            slots = slots // n_blocks * cells.size + np.searchsorted(
                cells[0], posting_cells
            )
        sums = np.bincount(slots, scores, _BLOCK_DOCS * cells.size)
        return cells, sums.reshape(len(cells), _BLOCK_DOCS, cells.shape[1])
