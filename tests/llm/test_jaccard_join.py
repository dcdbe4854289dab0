import random
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from haulwatch.llm import jaccard_join, queries
from haulwatch.llm.jaccard_join import drop_near_duplicates, assign_jaccard_classes
from haulwatch.llm.minhash import MinHashForest
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import make_df, records, rows


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_jaccard_join(docs, threshold=0.8):
    """Yield (doc_id, class_id, n_links) for each document by comparing all pairs."""
    tokenized = [(text or "").lower().split() for _, text, *_ in docs]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]

    def similarity(a, b):
        return len(a & b) / (len(a) + len(b) - len(a & b))

    adjacency = [
        {j for j, b in enumerate(shingles) if similarity(a, b) >= threshold}
        for a in shingles
    ]
    for (doc_id, *_), neighbours in zip(docs, adjacency):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[j] for j in component))
        ) != component:
            component = expanded
        ids = [docs[j][0] for j in component if docs[j][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbours) - 1


def corpus():
    words = [f"w{i}" for i in range(200)]
    texts = [
        *(generate_text(i, 60) for i in range(20)),
        *(apply_random_edits(generate_text(100, 120), i, i % 4) for i in range(120)),
        *[generate_text(101, 30)] * 40,
        generate_text(101, 30).upper().replace(" ", "\n"),
        # A chain in which only adjacent texts meet the similarity threshold.
        *(" ".join(words[start : start + 64]) for start in range(0, 100, 5)),
        # One pair exactly at the threshold (8 of 10 shingles) and one just below it.
        *(" ".join("abcdefghijklmn"[:n]) for n in (14, 12, 10)),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (None, generate_text(101, 30)), *EDGE_CASE_DOCUMENTS]


def assert_matches_brute_force(spark, docs, forest, chunk_size):
    actual = assign_jaccard_classes(
        documents(spark, docs), forest, chunk_size
    ).toArrow()
    expected = make_df(
        spark,
        brute_force_jaccard_join(docs, forest.threshold),
        "a long, b long, c long",
    )
    assert rows(actual.select(["doc_id", "class_id", "n_links"])) == rows(expected)
    assert extra_columns_preserved(records(actual))


def test_classes_and_links_are_exact_when_clusters_span_many_tiles(spark):
    assert_matches_brute_force(spark, corpus(), MinHashForest(), chunk_size=16)


def test_low_threshold_matches_brute_force(spark, as_if_huge):
    docs = [
        (i, apply_random_edits(generate_text(i // 2, 100), i, 3)) for i in range(60)
    ]
    assert_matches_brute_force(
        spark, docs, MinHashForest(threshold=0.5), chunk_size=128
    )


def test_dense_cluster_does_not_mask_pair_at_threshold(spark):
    forest = MinHashForest()

    def make_threshold_pair(seed):
        return [" ".join(f"p{seed}w{i}" for i in range(n)) for n in (14, 12)]

    def shares_leaf(texts):
        left, right = forest.signatures(*forest.shingles(pa.array(texts)))
        return (left == right).all(axis=1).any()

    pair = next(
        pair
        for pair in map(make_threshold_pair, range(10_000))
        if not shares_leaf(pair)
    )
    cluster = [f"{generate_text(0, 200)} end{i}" for i in range(120)]
    assert_matches_brute_force(
        spark, list(enumerate(pair + cluster)), forest, chunk_size=256
    )


@pytest.mark.parametrize("n_close", [2000, 8000])
def test_verification_input_grows_linearly_with_cluster_size(spark, n_close):
    base_text = generate_text(7, 200)
    texts = [
        apply_random_edits(base_text, i, 1 if i < n_close else 4)
        for i in range(n_close + 9)
    ]
    with mock.patch.object(
        jaccard_join, "_verify", wraps=jaccard_join._verify
    ) as verify_spy:
        classes_df = assign_jaccard_classes(documents(spark, enumerate(texts)))
    assert classes_df.filter(
        f"doc_id < {n_close} AND n_links < {n_close - 1}"
    ).isEmpty()
    assert (
        sum(call.args[0].count() for call in verify_spy.call_args_list) < 1.1 * n_close
    )


def test_deduplication_keeps_one_row_per_class(spark):
    docs = [
        (i, apply_random_edits(generate_text(i % 3, 200), i, 1)) for i in range(9)
    ] + EDGE_CASE_DOCUMENTS
    deduplicated = records(drop_near_duplicates(documents(spark, docs)))
    expected_ids = [0, 1, 2, 9001, None, 9004, 9005, 9005, -9006, 9007, 9008]
    assert sorted(str(row["doc_id"]) for row in deduplicated) == sorted(
        map(str, expected_ids)
    )
    assert extra_columns_preserved(deduplicated)


def test_sample_corpus_classes_and_links_match_brute_force(spark, data_dir):
    docs = rows(
        pq.read_table(data_dir / "sf0.01/documents.parquet", columns=["doc_id", "text"])
    )
    actual = queries.near_duplicate_classes(spark, data_dir / "sf0.01")
    expected = list(brute_force_jaccard_join(docs))
    assert rows(actual.select("doc_id", "class_id", "n_links")) == expected
    assert any(
        dict(docs)[doc_id] != dict(docs)[class_id] for doc_id, class_id, _ in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_jaccard_classes(documents(spark, [])).count() == 0


def test_signature_match_rate_approximates_jaccard_similarity():
    forest = MinHashForest(n_trees=500)
    words = [f"w{i}" for i in range(104)]
    texts = pa.array([" ".join(words), " ".join(words[:84])])
    left, right = forest.signatures(*forest.shingles(texts))
    assert (left == right).mean() == pytest.approx(0.8, abs=0.02)
    assert (left == right)[:, :5].all(axis=1).mean() == pytest.approx(0.8**5, abs=0.06)


def test_prefix_length_shrinks_to_meet_recall_at_threshold():
    assert MinHashForest(recall=0.9999, threshold=0.97).prefix_for_recall() == 8
    assert MinHashForest(recall=0.9999).prefix_for_recall() == 6
    assert MinHashForest().prefix_for_recall() == 4
    with pytest.raises(ValueError, match="more trees"):
        MinHashForest(threshold=0.1, n_trees=4)
