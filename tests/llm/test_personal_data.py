"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import hashlib
import math
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm import queries
from haulwatch.llm.identifiers import find_base_spans
from haulwatch.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    fit_span_model,
)
from haulwatch.llm.span_labelers import PII_TYPES, find_candidates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    extra_columns_preserved,
    generate_text,
)
from tests.support import records


def passes_luhn_check(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def match_reference_rules(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


TEXT_FRAGMENTS = [
    *"a@._+- (😀٣",
    "b.c",
    "@x.y",
    "1.2",
    ".255",
    ".256",
    ".0007",
    "4111",
    "1111" * 3,
    "+33 1",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_rules(text):
    assert list(find_base_spans(text)) == match_reference_rules(text)


def test_long_repetitive_inputs_take_linear_time():
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6 + ".1.1.1",
        "@a" * 10**5,
        "+1" + " " * 10**6,
    ):
        assert list(find_base_spans(text)) == []


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (30_000, 1))
    votes = np.where(rng.random((30_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(estimated - accuracies).max() < 0.02


PII_EXAMPLES = [
    ("email", "write to ", "kim [at] example [dot] org"),
    ("ip", "login from ", "2001:db8::8a2e:370:7334"),
    ("card", "amex ", "3782 822463 10005"),
    ("phone", "call ", "(202) 555-0143"),
    ("national_id", "SSN ", "219-09-9999"),
    ("iban", "IBAN ", "GB82 WEST 1234 5698 7654 32"),
    ("secret", "token = ", "0123456789abcdef" * 2),
    ("name", "Dear ", "Sophie Dubois"),
    ("address", "lives at ", "12 Maple Street"),
]
NON_PII_EXAMPLES = [
    "order 1234567890123456",
    "commit " + "fedcba9876543210" * 2,
    "dated 2025-03-17 at 10:30:15",
    "near the Central Park",
    "see it at example.com",
    "in Chapter 12",
]


def test_detects_obfuscated_and_additional_pii_types_without_false_positives(spark):
    def embed_in_text(seed, phrase):
        return f"{generate_text(seed, 8)} {phrase} {generate_text(-seed, 8)}"

    phrases = [cue + span for _, cue, span in PII_EXAMPLES] + NON_PII_EXAMPLES
    train_docs = [
        (i, embed_in_text(i, phrase)) for i, phrase in enumerate(phrases * 8, start=100)
    ]
    model = fit_span_model(documents(spark, train_docs + EDGE_CASE_DOCUMENTS))
    held_out_docs = [(i, embed_in_text(i, phrase)) for i, phrase in enumerate(phrases)]
    actual = records(
        find_personal_data(documents(spark, held_out_docs + EDGE_CASE_DOCUMENTS), model)
    )
    assert len(actual) == len(
        held_out_docs + EDGE_CASE_DOCUMENTS
    ) and extra_columns_preserved(actual)
    detected = {
        (
            row["doc_id"],
            span["kind"],
            row["text"][span["start"] : span["end"]],
            span["is_base"],
        )
        for row in actual
        for span in row["spans"]
    }
    assert detected == {
        (i, kind, span, False) for i, (kind, _, span) in enumerate(PII_EXAMPLES)
    }


def brute_force_model_spans(text, model, threshold=0.7):
    """Score all candidates independently, then greedily select non-overlapping spans by score."""

    def score(span, votes, features):
        accuracies = model.reliabilities[span.kind].values()
        log_odds = sum(
            vote * math.log(a / (1 - a)) for vote, a in zip(votes, accuracies)
        )
        weights, (log_odds_weight, intercept) = model.weights[:-2], model.weights[-2:]
        logit = sum(
            weights[zlib.crc32(feature.encode()) % len(weights)] for feature in features
        )
        return 1 / (1 + math.exp(-logit - log_odds_weight * log_odds - intercept))

    def is_disjoint(span):
        return all(
            span.end <= start or end <= span.start
            for _, start, end in [*base_spans, *model_spans]
        )

    scores = {
        candidate.span: score(*candidate)
        for kind in PII_TYPES
        for candidate in find_candidates(text, kind)
    }
    base_spans = match_reference_rules(text)
    model_spans = {}
    while remaining := [
        (s, span) for span, s in scores.items() if s >= threshold and is_disjoint(span)
    ]:
        best_score, span = max(remaining)
        model_spans[tuple(span)] = best_score
    return model_spans


def test_model_spans_match_brute_force_even_when_all_scores_tie(spark):
    rng = random.Random(0)
    phrases = [
        part for _, cue, span in PII_EXAMPLES for part in (cue, span, cue + span)
    ] + NON_PII_EXAMPLES
    phrases += [
        "Anna Maria Smith Jones",
        "mail a@b.org",
        "+33 1 23 45 67 89",
        "😀",
        "\n",
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 6))) for _ in range(400)]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    fitted_model = fit_span_model(docs_df)
    constant_model = replace(
        fitted_model, weights=np.append(np.zeros(len(fitted_model.weights) - 1), 2.0)
    )
    for model in (fitted_model, constant_model):
        kinds = set()
        for row in find_personal_data(docs_df, model).select("text", "spans").collect():
            model_spans = {
                span[:3]: span.score for span in row.spans if not span.is_base
            }
            assert model_spans == pytest.approx(
                brute_force_model_spans(row.text or "", model)
            )
            kinds |= {kind for kind, *_ in model_spans}
        assert kinds == {kind.name for kind in PII_TYPES}


def test_sample_corpus_model_detects_unlisted_names_from_context(spark, data_dir):
    model = fit_span_model(queries.read(spark, data_dir / "sf0.1"))
    names = {
        "Dear ": "Sophie Dubois",
        "patient name: ": "Kevin Nguyen",
        "signed, ": "Oyelar Quist",
    }
    texts = [cue + name for cue, name in names.items()] + [
        "Blue Lagoon",
        "near the Grand Hotel",
    ]
    actual = find_personal_data(documents(spark, enumerate(texts)), model).collect()
    detected = {
        (span.kind, row.text[span.start : span.end])
        for row in actual
        for span in row.spans
    }
    assert detected == {("name", name) for name in names.values()}


def test_model_fitted_on_empty_input_keeps_base_spans(spark):
    model = fit_span_model(documents(spark, []))
    assert find_personal_data(documents(spark, []), model).count() == 0
    [row] = find_personal_data(
        documents(spark, [(1, "😀 a@b.c Anna Smith")]), model
    ).collect()
    assert [tuple(span) for span in row.spans] == [("email", 2, 7, 1.0, True)]


def test_sample_corpus_counts_and_digests_match_reference(spark, data_dir):
    spans_df = queries.personal_data_spans(spark, data_dir / "sf0.01")
    actual = {row.doc_id: row for row in spans_df.collect()}
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        row, spans = actual[doc["doc_id"]], match_reference_rules(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert ("secret:" in row.spans) == ('token = "' in doc["text"].lower())
        assert re.search("[0-9@]", doc["text"]) or not row.spans
