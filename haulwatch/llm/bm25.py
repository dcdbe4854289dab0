"""Exact BM25 top-k search over a sharded inverted index.

The index is partitioned by document, and each shard is searched independently with block-max WAND.
All shards score with corpus-wide document frequencies and mean document length, so merging their
top hits gives the same result as a single index. An eighth of the shards are probed first, and
their merged hits provide a high initial pruning threshold for the rest.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    desc,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from haulwatch.llm.linear import build_count_matrix
from haulwatch.llm.ragged import owners
from haulwatch.llm.tasks import BroadcastObject, text_blocks, sanitized_text
from haulwatch.llm.top_k import search_in_blocks
from haulwatch.llm.wand import (
    SHARD_SCHEMA,
    TopHitsCollector,
    QueryBlock,
    Shard,
    index_shard,
)
from haulwatch.llm.words import split_terms
from haulwatch.sources.workspace import materialize

_SHARDS_PER_PROBE = 8


@dataclass(frozen=True)
class Bm25Index:
    """Materialized index shards, each ``term``'s document frequency ``df``, and corpus totals."""

    shards: DataFrame
    frequencies: DataFrame
    n_docs: int
    n_words: int

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = 12 << 20) -> "Bm25Index":
        """Index each document's full text as lowercase alphanumeric tokens.

        No text is shuffled. Rows with a null ID are dropped, duplicate rows are indexed
        separately, and null or empty texts count as documents that match nothing.
        """

        def index_partition(batches):
            return map(index_shard, text_blocks(batches, shard_bytes))

        texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        shards = materialize(
            texts.dropna(subset="doc_id").mapInArrow(index_partition, SHARD_SCHEMA),
            "shards",
        )
        frequencies = (
            shards.select(inline(arrays_zip("terms", "list_lengths")))
            .groupBy(col("terms").alias("term"))
            .agg(F.sum("list_lengths").alias("df"))
        )
        n_docs, n_words = shards.agg(F.sum(size("doc_ids")), F.sum("n_words")).first()
        return cls(
            shards, materialize(frequencies, "frequencies"), n_docs or 0, n_words or 0
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        terms_per_block: int = 1_000_000,
        scored: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits per query, with their ``rank``, ``doc_id`` and ``score``.

        Queries have ``query_id`` and ``text`` columns. Each term is weighted by its frequency in
        the query times an IDF of ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores have six decimal
        places, and ties are broken by the smaller ``doc_id``. A hit must share a term with the
        query, so null or empty queries have none. Each query row is processed independently, even
        if its ID is null or duplicated. An empty index or query table produces no rows. The
        ``scored`` accumulator counts the query-document pairs that had to be fully scored.
        """
        avg_doc_length = max(self.n_words, 1) / max(self.n_docs, 1)

        def search_shards(
            shard_filter: Column,
            query_block: BroadcastObject,
            thresholds: BroadcastObject,
        ) -> DataFrame:
            def search_partition(batches):
                collector = TopHitsCollector(query_block.get(), k, thresholds.get())
                for batch in batches:
                    for i in range(batch.num_rows):
                        shard = Shard(batch.slice(i, 1), avg_doc_length, k1, b)
                        skipped_fraction = shard.search(query_block.get(), collector)
                        if scored is not None:
                            scored.add(
                                round(
                                    (1 - skipped_fraction)
                                    * len(shard)
                                    * len(query_block.get())
                                )
                            )
                yield collector.as_batch()

            hit_schema = "query_no long, query_id long, doc_id long, score double"
            return self.shards.filter(shard_filter).mapInArrow(
                search_partition, hit_schema
            )

        is_probe_shard = pmod(xxhash64("doc_ids"), lit(_SHARDS_PER_PROBE)) == 0
        passes = [
            functools.partial(search_shards, shard_filter)
            for shard_filter in (is_probe_shard, ~is_probe_shard)
        ]
        sort_cols = [desc("score"), asc("doc_id")]
        terms = self._weighted_terms(queries)
        hits = search_in_blocks(
            terms, lit(1), terms_per_block, QueryBlock, passes, sort_cols, k
        )
        return hits.select("query_id", "rank", "doc_id", "score")

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Compute the ``weight`` of each query ``term`` that occurs in the corpus."""
        numbered_queries = queries.select(
            monotonically_increasing_id().alias("query_no"),
            col("query_id").cast("long"),
            sanitized_text().alias("text"),
        )
        term_schema = "query_no long, query_id long, term long, repeats long"
        terms = materialize(
            numbered_queries.mapInArrow(_count_query_terms, term_schema), "query-terms"
        )
        idf = log1p((self.n_docs - col("df") + 0.5) / (col("df") + 0.5))
        weighted_terms = terms.join(self.frequencies, "term").select(
            "query_no", "query_id", "term", (col("repeats") * idf).alias("weight")
        )
        return materialize(weighted_terms, "query-weights")


def _count_query_terms(batches):
    for block in text_blocks(batches):
        tokens = split_terms(block["text"])
        shape = (block.num_rows, len(tokens.vocabulary))
        counts = build_count_matrix(owners(tokens.offsets), tokens.codes, shape)
        terms = block.drop_columns("text").take(counts.rows)
        terms = terms.append_column("term", pa.array(tokens.hashes()[counts.columns]))
        yield terms.append_column("repeats", pa.array(counts.values))
