import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulwatch.llm import queries
from haulwatch.llm.importance import HashedNgrams, draw, fit_importance, resample, weigh
from haulwatch.llm.selection import Median, kth_smallest, weighted_median
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
    sha256,
)
from tests.support import make_df, records, rows

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_importance(
    docs, targets, ngram_sizes, n_buckets, percent, min_words, seed
):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = [
            " ".join(words[i : i + n])
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text, *_ in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scored, eligible = [], []
    for doc_id, text, *_ in docs:
        doc_hash = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}")[:8], 16)
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((doc_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        if len(tokenize(text)) >= min_words:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize(("percent", "min_words"), [(40, 3), (100, 0)])
def test_edge_case_documents_match_brute_force(spark, percent, min_words):
    docs = [
        (i, generate_text(i % 40, i % 9).title() + " İ_É\xa0x") for i in range(60)
    ] + EDGE_CASE_DOCUMENTS
    targets = [generate_text(1, 300), None, "the same row"]
    docs_df = documents(spark, docs, 3)
    model = fit_importance(
        docs_df, documents(spark, enumerate(targets)), HashedNgrams(1, 3, 97)
    )
    actual = draw(weigh(docs_df, model), percent, min_words, seed=5).toArrow()
    expected = brute_force_importance(
        docs, targets, [1, 2, 3], 97, percent, min_words, 5
    )
    assert Counter(rows(actual.select(COLUMNS))) == expected
    assert extra_columns_preserved(
        [record | {"rank": "rank"} for record in records(actual)]
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    docs = rows(
        pq.read_table(sample_dir / "documents.parquet", columns=["doc_id", "text"])
    )
    targets = pq.read_table(sample_dir / "benchmark.parquet")["text"].to_pylist()
    expected = brute_force_importance(docs, targets, [1], 10_000, 10, 20, 2024)
    assert Counter(rows(queries.importance_sample(spark, sample_dir))) == expected


def test_sample_size_is_exact_with_ties_at_cutoff(spark):
    docs_df = documents(spark, [(7, "all alike")] * 30, 3)
    assert sorted(row["rank"] for row in records(resample(docs_df, docs_df, 10))) == [
        1,
        2,
        3,
    ]


def test_resample_selects_documents_similar_to_target(spark):
    target_syllables = ["zy", "qu", "xo", "wa"]
    docs = [
        (
            i,
            (
                generate_text(i, 50, target_syllables)
                if i % 10 == 0
                else generate_text(i, 50)
            ),
        )
        for i in range(200)
    ]
    sampled_df = resample(
        documents(spark, docs),
        documents(spark, [(0, generate_text(0, 20_000, target_syllables))]),
        10,
    )
    assert sorted(sampled_df["doc_id", "text"].collect()) == docs[::10]


def test_empty_corpus_or_target(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    assert resample(empty_df, docs_df, 50).count() == 0
    assert resample(docs_df, empty_df, 49).count() == 0


def test_kth_smallest_matches_sorted_order(spark):
    rng = random.Random(0)
    keys = sorted(
        (rng.choice([0, 0, 0, -(2**63), i]), rng.randrange(3)) for i in range(200)
    )
    keys_df = make_df(spark, keys, "a long, b int").coalesce(3)
    assert [kth_smallest(keys_df, k) for k in (1, 100, 190)] == [
        keys[0],
        keys[99],
        keys[189],
    ]
    with pytest.raises(ValueError, match="no place 201"):
        kth_smallest(keys_df, 201)


@given(st.lists(st.lists(st.integers(0, 50), min_size=1), min_size=1))
def test_pivot_has_at_least_a_quarter_of_keys_on_each_side(partitions):
    medians = [
        Median((sorted(partition)[(len(partition) - 1) // 2],), len(partition))
        for partition in partitions
    ]
    (pivot,), keys = weighted_median(medians), sum(partitions, [])
    side_counts = sum(key <= pivot for key in keys), sum(key >= pivot for key in keys)
    assert 4 * min(side_counts) >= len(keys)
