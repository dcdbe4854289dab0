"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each vector is indexed once, in materialized shards of bounded size. A query first probes its
longest prefix matches in all shards and uses the k-th smallest distance as its search radius. It
then shortens the prefix until any vector within that radius is found with the target probability.
As the table grows, the radius and the fraction of vectors scored shrink. Candidates are not capped.
"""

import functools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    exists,
    forall,
    monotonically_increasing_id,
    size,
)

from haulwatch.llm.prefix_forest import (
    FOREST_SCHEMA,
    MAX_ROWS,
    MAX_TREES,
    Forest,
    build_forest,
)
from haulwatch.llm.tasks import BroadcastObject
from haulwatch.llm.top_k import TopKCollector, search_in_blocks
from haulwatch.sources.workspace import materialize

_SHARD_VALUES = 2_000_000


@dataclass(frozen=True)
class ForestIndex:
    """Materialized LSH forest shards and the parameters that generated their hyperplanes."""

    shards: DataFrame
    n_trees: int
    seed: int

    @classmethod
    def build(
        cls, vectors: DataFrame, n_trees: int = 64, seed: int = 0
    ) -> "ForestIndex":
        """Index every valid ``embedding`` by its ``vec_id``, without a shuffle."""
        if not 0 < n_trees <= MAX_TREES:
            raise ValueError(f"n_trees must be from 1 to {MAX_TREES}")

        def index_partition(batches):
            return (
                build_forest(ids, matrix, n_trees, seed)
                for ids, matrix in _iter_shards(batches, n_trees)
            )

        return cls(
            materialize(
                _filter_valid_vectors(vectors).mapInArrow(
                    index_partition, FOREST_SCHEMA
                ),
                "forest",
            ),
            n_trees,
            seed,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        values_per_block: int = 4_000_000,
        measured: Accumulator | None = None,
    ) -> DataFrame:
        """See :func:`nearest_neighbours`. ``measured`` counts the distance computations."""
        if not 0 < recall <= 1:
            raise ValueError("recall must be in (0, 1]")
        seed = self.seed

        def search_shards(
            pass_recall: float | None, block: BroadcastObject, cutoffs: BroadcastObject
        ) -> DataFrame:
            def search_partition(batches):
                query_keys, by_dim = block.get()
                top_k = TopKCollector(query_keys, k, cutoffs.get())
                for batch in batches:
                    for i in range(batch.num_rows):
                        forest = Forest(batch.slice(i, 1), seed)
                        if forest.width in by_dim:
                            n_scored = forest.search(
                                *by_dim[forest.width], top_k, pass_recall
                            )
                            if measured is not None:
                                measured.add(n_scored)
                yield top_k.hits("vec_id")

            hit_schema = "query_no long, query_id long, vec_id long, score double"
            return self.shards.mapInArrow(search_partition, hit_schema)

        indexed_queries = _filter_valid_vectors(queries).withColumn(
            "query_no", monotonically_increasing_id()
        )
        hits = search_in_blocks(
            materialize(
                indexed_queries.withColumnRenamed("vec_id", "query_id"), "queries"
            ),
            size("embedding") + self.n_trees + k,
            values_per_block,
            _read_queries,
            [
                functools.partial(search_shards, pass_recall)
                for pass_recall in (None, recall)
            ],
            [asc("score"), asc("vec_id")],
            k,
        )
        return hits.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    n_trees: int = 64,
    seed: int = 0,
    values_per_block: int = 4_000_000,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance in
    double precision, with ties broken by the smaller id. Each true neighbour is found with
    probability at least ``recall``; a recall of 1 makes the search exhaustive.

    A query never matches its own id or vectors of another dimension. Rows are ignored if the id is
    null, or the vector is null, all zeros or has a null or non-finite component. Duplicate vectors
    and queries are not deduplicated. If either input is empty, the result is empty.
    """
    return ForestIndex.build(vectors, n_trees, seed).search(
        queries, k, recall, values_per_block
    )


def measure_recall(approx_hits: DataFrame, exact_hits: DataFrame) -> float:
    """Return the fraction of ``exact_hits`` found in ``approx_hits``, or 1 if there are none."""
    missed = exact_hits.join(approx_hits, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(exact_hits.count(), 1)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    typed = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed.dropna().filter(is_finite & exists("embedding", lambda x: x != 0))


def _group_by_dimension(
    embeddings: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to the row indices and matrix of its vectors."""
    dims = embeddings.value_lengths().to_numpy()
    indices_by_dim = {int(dim): np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (indices, embeddings.take(indices).flatten().to_numpy().reshape(-1, dim))
        for dim, indices in indices_by_dim.items()
    }


def _read_queries(rows: pa.Table) -> tuple[pa.Table, dict]:
    rows = rows.sort_by("query_no")
    return rows.select(["query_no", "query_id"]), _group_by_dimension(
        rows["embedding"].combine_chunks()
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], n_trees: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffer vectors by dimension and yield them as ``(ids, matrix)`` shards of bounded size."""
    buffers, n_buffered = defaultdict(list), 0

    def flush():
        while buffers:
            ids, matrix = map(np.concatenate, zip(*buffers.popitem()[1]))
            n_shards = math.ceil(len(ids) / MAX_ROWS)
            yield from zip(
                np.array_split(ids, n_shards), np.array_split(matrix, n_shards)
            )

    for batch in batches:
        for dim, (indices, matrix) in _group_by_dimension(batch["embedding"]).items():
            buffers[dim].append((batch["vec_id"].to_numpy()[indices], matrix))
            n_buffered += (dim + n_trees) * len(indices)
        if n_buffered >= _SHARD_VALUES:
            yield from flush()
            n_buffered = 0
    yield from flush()
