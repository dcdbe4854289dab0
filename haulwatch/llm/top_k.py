"""Run any number of queries against all index shards and merge the per-shard top-k hits.

A search runs in passes that return disjoint hits. After each pass, each query's k-th best score
across all shards becomes its *threshold*, so the next pass prunes as an unsharded index would.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from haulwatch.llm.ragged import locate, find_runs
from haulwatch.llm.tasks import BroadcastObject
from haulwatch.sources.workspace import materialize, new_scratch_path, scratch_scope

# Takes a block of queries and their score thresholds (None on the first pass) and returns hits.
SearchPass = Callable[[BroadcastObject, BroadcastObject], DataFrame]


def search_in_blocks(
    queries: DataFrame,
    query_size: Column,
    block_size: int,
    prepare: Callable[[pa.Table], object],
    passes: Sequence[SearchPass],
    order_by: Sequence[Column],
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits per query according to ``order_by``, with a 1-based ``rank``.

    ``queries`` must be materialized and have a ``query_no`` column. It is hash-partitioned into
    blocks whose total ``query_size`` is about ``block_size``. Blocks are broadcast and searched one
    at a time, so the index is never shuffled or copied. Each pass must return hits with
    ``query_no`` and ``score`` columns.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    n_blocks = math.ceil((queries.agg(F.sum(query_size)).first()[0] or 1) / block_size)
    rank = row_number().over(Window.partitionBy("query_no").orderBy(*order_by))
    output_path = new_scratch_path(spark, "hits")

    def merge_top_k(hits: DataFrame, previous_hits: DataFrame | None) -> DataFrame:
        hits = (
            hits
            if previous_hits is None
            else hits.unionByName(previous_hits.drop("rank"))
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)

    for block_index in range(n_blocks):
        block_queries = queries.filter(
            pmod(xxhash64("query_no"), lit(n_blocks)) == block_index
        )
        block = BroadcastObject(spark, prepare, block_queries.toArrow())
        thresholds = BroadcastObject(spark, _identity, None)
        top_hits = None
        with scratch_scope(spark):
            for search_pass in passes[:-1]:
                top_hits = materialize(
                    merge_top_k(search_pass(block, thresholds), top_hits), "best-so-far"
                )
                thresholds.release()
                kth_scores = top_hits.filter(col("rank") == k).select(
                    "query_no", "score"
                )
                thresholds = BroadcastObject(spark, _identity, kth_scores.toArrow())
            top_hits = merge_top_k(passes[-1](block, thresholds), top_hits).drop(
                "query_no"
            )
            top_hits.write.mode("append").parquet(output_path)
        block.release()
        thresholds.release()
    return spark.read.schema(top_hits.schema).parquet(output_path)


def _identity(value):
    return value


class TopKCollector:
    """Collect the ``k`` lowest-cost hits per query, breaking ties by smallest ID.

    ``query_keys`` must be sorted by ascending ``query_no``. A hit's cost is its score times
    ``sign``, and ``limits`` holds the highest cost per query that can still enter the merged result.
    """

    def __init__(
        self,
        query_keys: pa.Table,
        k: int,
        thresholds: pa.Table | None = None,
        sign: int = 1,
    ):
        self.names = query_keys
        self._k = k
        self._sign = sign
        self._costs = np.full((query_keys.num_rows, k), np.nan)
        self._ids = np.zeros((query_keys.num_rows, k), np.int64)
        self.limits = np.full(query_keys.num_rows, np.inf)
        if thresholds is not None:
            query_indices = locate(
                query_keys["query_no"].to_numpy(), thresholds["query_no"].to_numpy()
            )
            self.limits[query_indices] = sign * thresholds["score"].to_numpy()

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top-k with a batch of candidate hits, each with its query's row index."""
        costs = self._sign * scores
        eligible = np.flatnonzero(costs <= self.limits[query_indices])
        if not len(eligible):
            return
        affected_queries = np.unique(query_indices[eligible])
        query_indices = np.append(
            np.repeat(affected_queries, self._k), query_indices[eligible]
        )
        ids = np.append(self._ids[affected_queries], ids[eligible])
        costs = np.append(self._costs[affected_queries], costs[eligible])
        order = np.lexsort((ids, costs, query_indices))
        top_indices = order[
            find_runs(query_indices[order])[1][:-1, None] + np.arange(self._k)
        ]
        self._ids[affected_queries], self._costs[affected_queries] = (
            ids[top_indices],
            costs[top_indices],
        )
        self.limits[affected_queries] = np.fmin(
            self.limits[affected_queries], self._costs[affected_queries, -1]
        )

    def hits(self, id_column: str) -> pa.RecordBatch:
        filled_slots = np.nonzero(~np.isnan(self._costs))
        query_keys = self.names.take(filled_slots[0])
        query_columns = {
            name: query_keys[name].combine_chunks() for name in query_keys.column_names
        }
        hit_columns = {
            id_column: self._ids[filled_slots],
            "score": self._sign * self._costs[filled_slots],
        }
        return pa.record_batch(query_columns | hit_columns)
