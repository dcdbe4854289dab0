import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from haulwatch.llm.bm25 import Bm25Index
from haulwatch.llm.queries import bm25_search, read
from haulwatch.llm.wand import TopHitsCollector, QueryBlock, Shard, index_shard
from haulwatch.llm.words import split_terms
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_tables_equal, make_df

QUERIES_SCHEMA = "query_id long, text string"
HITS_SCHEMA = "query_id long, rank int, doc_id long, score double"


def brute_force_bm25(docs, queries, k):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").replace("İ", "i").lower()))

    term_freqs = [
        (doc_id, count_terms(text)) for doc_id, text, *_ in docs if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)

    def score(query, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        odds = {
            t: (len(term_freqs) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5)
            for t in query
            if t in tf
        }
        return sum(
            query[t] * math.log1p(odds[t]) * tf[t] * 2.2 / (tf[t] + length_norm)
            for t in odds
        )

    for query_id, text, *_ in queries:
        query = count_terms(text)
        hits = sorted(
            (-round(s, 6), doc_id)
            for doc_id, tf in term_freqs
            if (s := score(query, tf))
        )
        for rank, (neg_score, doc_id) in enumerate(hits[:k], start=1):
            yield query_id, rank, doc_id, -neg_score


@pytest.mark.parametrize(
    "shard_bytes, terms_per_block", [(16 << 20, 10**6), (9000, 5000)]
)
def test_search_matches_brute_force(spark, shard_bytes, terms_per_block):
    docs = [
        (i, generate_text(i, 1 + i % 150)) for i in range(300)
    ] + EDGE_CASE_DOCUMENTS
    docs += [(i, "Tied, for first place!") for i in range(1000, 1150)]
    queries = [
        *docs[:300:20],
        *EDGE_CASE_DOCUMENTS,
        (1, "tied"),
        (2, "unheard"),
        (3, "an an be"),
    ]
    index = Bm25Index.build(documents(spark, docs), shard_bytes)
    actual = index.search(
        make_df(spark, queries, QUERIES_SCHEMA), k=7, terms_per_block=terms_per_block
    )
    assert_tables_equal(
        actual, make_df(spark, brute_force_bm25(docs, queries, 7), HITS_SCHEMA)
    )


def test_rare_term_queries_match_brute_force(spark):
    docs = [
        (i, f"{generate_text(i, 10)} a{i % 450} b{i % 701} c{i}") for i in range(2000)
    ]
    queries = [(i, f"b{i} c{3 * i} c{5 * i}" + f" a{i}" * (i % 2)) for i in range(20)]
    index = Bm25Index.build(documents(spark, docs))
    n_scored = spark.sparkContext.accumulator(0)
    actual = index.search(make_df(spark, queries, QUERIES_SCHEMA), k=3, scored=n_scored)
    assert_tables_equal(
        actual, make_df(spark, brute_force_bm25(docs, queries, 3), HITS_SCHEMA)
    )
    assert 0 < n_scored.value < 0.1 * len(queries) * len(docs)


def test_blocks_without_a_pivot_are_skipped():
    texts = ["rare common " * 20] * 3 + [
        f"common {generate_text(i, 20)}" for i in range(800)
    ]
    row = index_shard(pa.record_batch({"doc_id": range(len(texts)), "text": texts}))
    terms = split_terms(pa.array(["rare common"])).hashes()
    queries = QueryBlock(
        pa.table(
            {
                "query_no": [0, 0],
                "query_id": [0, 0],
                "term": terms,
                "weight": [5.0, 0.1],
            }
        )
    )
    collector = TopHitsCollector(queries, k=3)
    assert Shard(row, mean_length=21, k1=1.2, b=0.75).search(queries, collector) > 0.9
    assert collector.as_batch()["doc_id"].to_pylist() == [0, 1, 2]


def test_cross_shard_threshold_prunes_shard_but_keeps_ties():
    row = index_shard(pa.record_batch({"doc_id": range(40), "text": ["word"] * 40}))
    term = split_terms(pa.array(["word"])).hashes()
    queries = QueryBlock(
        pa.table({"query_no": [5], "query_id": [0], "term": term, "weight": [2.0]})
    )
    for threshold, skipped_fraction, doc_ids in [(2.0, 0, [0, 1]), (2.001, 1, [])]:
        collector = TopHitsCollector(
            queries, 2, pa.table({"query_no": [5], "score": [threshold]})
        )
        assert (
            Shard(row, mean_length=1, k1=1.2, b=0.75).search(queries, collector)
            == skipped_fraction
        )
        assert collector.as_batch()["doc_id"].to_pylist() == doc_ids


def test_sample_corpus_matches_brute_force(spark, data_dir):
    docs = read(spark, data_dir / "sf0.01").select("doc_id", "text").collect()
    expected = brute_force_bm25(
        docs, [doc for doc in docs if doc.doc_id % 100 == 0], 10
    )
    assert_tables_equal(
        bm25_search(spark, data_dir / "sf0.01"), make_df(spark, expected, HITS_SCHEMA)
    )


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, None)], []), ([(1, "a")], [])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, docs, queries):
    assert (
        Bm25Index.build(documents(spark, docs))
        .search(make_df(spark, queries, QUERIES_SCHEMA))
        .isEmpty()
    )
