import math
from collections import Counter, defaultdict
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulwatch.llm.mixing import emit_copies, plan_mix, word_count
from haulwatch.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, extra_columns_preserved
from tests.support import make_df, records, rows


def group_by_source(plan_df):
    groups = defaultdict(list)
    for row in records(plan_df):
        groups[row["source"]].append(row)
    return groups


def assert_near_targets(groups):
    for group in groups.values():
        size = sum(row["size"] for row in group)
        target = group[0]["target"]
        sampling_rate = target / size if size else 0
        assert {(row["source_size"], row["target"]) for row in group} == {
            (size, target)
        }
        assert {row["copies"] for row in group} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row["copies"] for row in group) - sampling_rate * len(group)) < 1
        sampled_words = sum(row["size"] * row["copies"] for row in group)
        assert abs(sampled_words - target) <= max(row["size"] for row in group)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [(1, None), (2, ""), (3, " a\tb\x0bc\r\n"), (4, "a b c")]
    counts_df = make_df(spark, texts, "n int, text string").select("n", word_count())
    assert rows(counts_df) == [(1, 0), (2, 0), (3, 3), (4, 1)]


def test_redistributes_excess_from_capped_sources_deterministically(spark):
    # 6000 words are allocated to sources of size 100, 1000, 2000 and 900, weighted 5, 2, 1 and 5.
    # "B" hits its cap first, then the null source, then "a", leaving 2000 words for "é".
    counts = {"B": 20, "a": 200, "é": 400, None: 180}
    docs = [
        (1000 * n + i, "w " * (1 + 8 * (i % 2)), source)
        for n, (source, count) in enumerate(counts.items())
        for i in range(count)
    ]
    first_df, second_df = (
        plan_mix(documents(spark, docs, n), [5, 2, 1], volume=1.5) for n in (1, 4)
    )
    groups = group_by_source(first_df)
    targets = {source: group[0]["target"] for source, group in groups.items()}
    assert targets == pytest.approx({"B": 200, "a": 2000, "é": 2000, None: 1800})
    assert_near_targets(groups)
    assert rows(first_df) == rows(second_df)


def test_handles_skewed_source_and_edge_case_rows(spark, as_if_huge):
    docs = (
        [(i, "w " * (i % 37), "hot") for i in range(600)]
        + [(7, "w w", "twins")] * 50
        + EDGE_CASE_DOCUMENTS
    )
    weights = {"hot": 10, "twins": 0.05, "c": 1, None: 1}
    plan_df = plan_mix(documents(spark, docs), weights, volume=0.2)
    groups = group_by_source(plan_df)
    assert_near_targets(groups)
    assert sum(map(len, groups.values())) == len(docs) and extra_columns_preserved(
        groups["hot"]
    )
    assert {row["copies"] for row in groups["twins"]} == {0, 1}
    assert {row["copies"] for row in groups["hot"]} == {1, 2}
    assert {row["copies"] for row in groups["b"] + groups[None]} == {0}
    assert emit_copies(plan_df).count() == plan_df.agg(F.sum("copies")).first()[0]


def test_accepts_empty_input_and_rejects_negative_weights(spark):
    assert emit_copies(plan_mix(documents(spark, []), [1])).count() == 0
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [1, -1])


def test_copy_counts_match_sequential_prefix_sum(spark):
    docs = [(i, "w " * (i * i % 17 + 1), "aabc"[i % 4]) for i in range(300)]
    plan_df = plan_mix(
        documents(spark, docs, 3), (5, 2, 1), volume=1.5, seed=3
    ).selectExpr(
        "*",
        "xxhash64(3, doc_id) AS draw",
        "pmod(xxhash64(3, source), 1000000000) AS shift",
    )
    for group in group_by_source(plan_df).values():
        prefix_sum = group[0]["shift"] / 10**9
        sampling_rate = group[0]["target"] / group[0]["source_size"]
        for row in sorted(group, key=lambda row: (row["size"], row["draw"])):
            assert row["copies"] == math.floor(prefix_sum + sampling_rate) - math.floor(
                prefix_sum
            )
            prefix_sum += sampling_rate


def test_sample_corpus_sizes_targets_and_sampled_words_match_reference(spark, data_dir):
    docs = records(pq.read_table(data_dir / "sf0.01/documents.parquet"))
    totals = Counter()
    for doc in docs:
        doc["size"] = len((doc["text"] or "").encode().split())
        totals[doc["source"]] += doc["size"]
    weights = dict(
        zip(
            sorted(totals, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    low, high = 0, 2 * totals.total()
    for _ in range(80):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * totals[source])
            for source in totals
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * totals.total()
            else (low, scale)
        )

    actual = {
        row.doc_id: row for row in source_mix(spark, data_dir / "sf0.01").collect()
    }
    assert len(actual) == len(docs)
    for source, target in targets.items():
        group = [
            (actual[doc["doc_id"]], doc["size"])
            for doc in docs
            if doc["source"] == source
        ]
        for row, size in group:
            assert row[1:4] == (size, totals[source], pytest.approx(target))
            assert row.taken in (0, size, 2 * size)
        assert abs(sum(row.taken for row, _ in group) - target) <= max(
            size for _, size in group
        )
