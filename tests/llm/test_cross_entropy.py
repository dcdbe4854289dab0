import math
from collections import Counter

import numpy as np
import pytest

from haulwatch.llm import queries
from haulwatch.llm.cross_entropy import (
    NgramSettings,
    _encode_ngrams,
    cross_entropy_difference,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_tables_equal, make_df

SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
N_SHAPES = 16


def shape(word):
    def is_symbol(char):
        return not char.isalnum() and char not in ".,"

    predicates = str.islower, str.isupper, str.isnumeric, is_symbol
    return tuple(any(map(predicate, word)) for predicate in predicates)


def brute_force_cross_entropy(docs, target, settings):
    word_counts = Counter(
        word for _, text, *_ in target for word in (text or "").split()
    )
    vocab = {word for word, n in word_counts.items() if n >= settings.min_count}

    def extract_ngrams(text):
        tokens = [
            "<s>",
            *(w if w in vocab else shape(w) for w in (text or "").split()),
            "<s>",
        ]
        return [
            tuple(tokens[max(i - settings.order, 0) : i])
            for i in range(2, len(tokens) + 1)
        ]

    def count_ngrams(texts):
        ngrams = [
            ngram[i:]
            for text in texts
            for ngram in extract_ngrams(text)
            for i in range(len(ngram))
        ]
        return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)

    def compute_loss(ngrams, counts, excluded_counts, scale=1):
        def estimate_prob(ngram):
            count, context_count = (
                scale * (counts[g] - excluded_counts[g])
                for g in (ngram, (*ngram[:-1], None))
            )
            if len(ngram) == 1:
                return (count + 1) / (context_count + len(vocab) + N_SHAPES + 1)
            prior = settings.prior_strength
            return (count + prior * estimate_prob(ngram[1:])) / (context_count + prior)

        return -sum(math.log2(estimate_prob(ngram)) for ngram in ngrams) / len(ngrams)

    target_counts, corpus_counts = (
        count_ngrams(row[1] for row in corpus) for corpus in (target, docs)
    )
    target_doc_ngrams = [extract_ngrams(row[1]) for row in target]
    for doc_id, text, *_ in docs:
        scale = min(target_counts[None,] / corpus_counts[None,], 1)
        ngrams = extract_ngrams(text)
        excluded = count_ngrams([text] if ngrams in target_doc_ngrams else [])
        losses = compute_loss(ngrams, target_counts, excluded), compute_loss(
            ngrams, corpus_counts, count_ngrams([text]), scale
        )
        yield doc_id, len(ngrams), *losses, losses[0] - losses[1]


@pytest.mark.parametrize("settings", [NgramSettings(), NgramSettings(3, 1, 5.0)])
def test_losses_match_brute_force(spark, settings):
    docs = [(i, generate_text(i, 5 * i)) for i in range(40)] + EDGE_CASE_DOCUMENTS
    target = docs[10:25] + EDGE_CASE_DOCUMENTS[:8]
    actual = cross_entropy_difference(
        documents(spark, docs), documents(spark, target), settings, block_bytes=2000
    )
    assert_tables_equal(
        actual,
        make_df(
            spark, brute_force_cross_entropy(docs, target, settings), SCORES_SCHEMA
        ),
    )


@pytest.mark.parametrize("fan_out", [2, 5])
def test_losses_are_independent_of_fan_out(spark, fan_out):
    docs = [(i, generate_text(i, 5 * i)) for i in range(40)] + EDGE_CASE_DOCUMENTS
    target = docs[10:25] + EDGE_CASE_DOCUMENTS[:8]
    actual = cross_entropy_difference(
        documents(spark, docs),
        documents(spark, target),
        block_bytes=2000,
        fan_out=fan_out,
    )
    assert_tables_equal(
        actual,
        make_df(
            spark,
            brute_force_cross_entropy(docs, target, NgramSettings()),
            SCORES_SCHEMA,
        ),
    )


@pytest.mark.parametrize(
    "docs, target", [([], [(1, "a a")]), ([(1, "a b"), (2, None)], [])]
)
def test_empty_corpus_or_target(spark, docs, target):
    actual = cross_entropy_difference(documents(spark, docs), documents(spark, target))
    assert_tables_equal(
        actual,
        make_df(
            spark,
            brute_force_cross_entropy(docs, target, NgramSettings()),
            SCORES_SCHEMA,
        ),
    )


def test_blocks_without_words(spark):
    docs = [(1, None), (2, ""), (3, " ")]
    target = [(1, "")]
    actual = cross_entropy_difference(documents(spark, docs), documents(spark, target))
    assert_tables_equal(
        actual,
        make_df(
            spark,
            brute_force_cross_entropy(docs, target, NgramSettings()),
            SCORES_SCHEMA,
        ),
    )


@pytest.mark.parametrize("order", [2, 3])
def test_large_vocabulary_includes_every_word_seen_twice(spark, order):
    n_texts = 2200
    n_words = 1000
    settings = NgramSettings(order)
    words_expr = (
        f"transform(sequence(1, {n_words}), i -> concat('w', id % {n_texts}, 'x', i))"
    )
    target_df = spark.range(2 * n_texts).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') text"
    )
    actual = cross_entropy_difference(
        target_df.filter("doc_id < 3"), target_df, settings
    ).collect()

    def smooth(count, context_count, lower_order_prob):
        return (count + settings.prior_strength * lower_order_prob) / (
            context_count + settings.prior_strength
        )

    n_other_docs = 2 * n_texts - 1
    total = n_other_docs * (n_words + 1) + n_texts * n_words + N_SHAPES + 1
    first_prob = smooth(1, n_other_docs, 2 / total)
    middle_prob = 2 / total
    end_prob = (n_other_docs + 1) / total
    for _ in range(order - 1):
        middle_prob = smooth(1, 1, middle_prob)
        end_prob = smooth(1, 1, end_prob)
    expected_loss = -(
        math.log2(first_prob * end_prob) + (n_words - 1) * math.log2(middle_prob)
    ) / (n_words + 1)
    assert [row.target_loss for row in actual] == pytest.approx(
        [expected_loss] * 3, rel=1e-9
    )


@pytest.mark.parametrize("radix", [2**21, 2**22, 2**40])
def test_ngram_ids_do_not_collide_for_large_token_ids(radix):
    tokens = np.random.default_rng(0).choice([2, 3, 2 + radix // 2, radix - 1], 2000)
    ngrams = _encode_ngrams(tokens, 3, radix)
    assert ngrams.min() > 0 and len(np.unique(ngrams)) == 4 + 4**2 + 4**3


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_scores_separate_held_out_documents_by_quality(spark, data_dir, sample):
    labels_df = queries.read(spark, data_dir / sample, "labels").filter(
        queries.is_held_out()
    )
    scored_rows = (
        queries.quality_likeness(spark, data_dir / sample)
        .join(labels_df, "doc_id")
        .collect()
    )
    good_scores, bad_scores = (
        [row.score for row in scored_rows if row.quality == q] for q in (1, 0)
    )
    assert (
        sum(a < b for a in good_scores for b in bad_scores)
        / len(good_scores)
        / len(bad_scores)
        > 0.8
    )


def test_high_quality_target_and_held_out_documents_score_similarly(spark, data_dir):
    high_quality_df = queries.read(spark, data_dir / "sf0.01", "labels").filter(
        "quality = 1"
    )
    scored_df = queries.quality_likeness(spark, data_dir / "sf0.01").join(
        high_quality_df, "doc_id"
    )
    medians = dict(
        scored_df.groupBy(queries.is_held_out()).agg({"score": "median"}).collect()
    )
    assert medians[False] == pytest.approx(medians[True], abs=0.1)
