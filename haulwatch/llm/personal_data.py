"""Detect personal data (PII) with weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Expectation-maximisation estimates each
labeler's accuracy from how often they agree (Dawid and Skene, 1979; Ratner et al., 2016). The
weighted votes then label the training set for a span classifier. Its features include the votes'
log-odds as well as the span's shape and context, so it also respects vote patterns that are rare in
the corpus. Its predictions are added to the rule-based identifiers, which are always retained.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from haulwatch.llm.frames import bounded_sample
from haulwatch.llm.identifiers import find_base_spans
from haulwatch.llm.linear import (
    SparseRows,
    build_count_matrix,
    fit_softmax_regression,
    sigmoid,
)
from haulwatch.llm.ragged import lengths_to_offsets, owners
from haulwatch.llm.span_labelers import (
    PII_TYPES,
    LABELERS,
    Candidate,
    PiiType,
    find_candidates,
)
from haulwatch.llm.tasks import map_texts, text_blocks, sanitized_text
from haulwatch.sources.workspace import materialize

_N_FEATURES = 1 << 15
# The prior on labeler accuracy is equivalent to 17 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "score": pa.float64(),
        "is_base": pa.bool_(),
    }
)
_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, score: double, is_base: boolean>>"
)
_VOTES_SCHEMA = "kind string, votes array<long>, features array<long>, place long"


@dataclass(frozen=True)
class SpanModel:
    """Span classifier weights and each labeler's estimated accuracy per PII type."""

    reliabilities: dict[str, dict[str, float]]
    weights: np.ndarray

    def scores(self, candidates: Sequence[Candidate]) -> np.ndarray:
        accuracies = {
            kind: np.array([*acc.values()]) for kind, acc in self.reliabilities.items()
        }
        logits = [
            log_odds(np.array(votes), accuracies[span.kind])
            for span, votes, _ in candidates
        ]
        features = _build_feature_matrix(
            [_hash_features(candidate.features) for candidate in candidates], logits
        )
        return sigmoid(features.times(self.weights) + self.weights[-1])


def fit_span_model(docs: DataFrame, max_examples: int = 20_000) -> SpanModel:
    """Fit a span model on unlabelled texts. If there are no candidates, the model adds no spans.

    Labeler accuracies are estimated from all candidates, aggregated by vote pattern. The classifier
    is fitted on at most ``max_examples`` candidates, with an equal quota for each PII type.
    """
    texts = docs.select(
        sanitized_text().alias("text"), xxhash64("doc_id", "text").alias("row")
    )
    candidates = materialize(texts.mapInArrow(_apply_labelers, _VOTES_SCHEMA), "votes")
    pattern_counts = sorted(candidates.groupBy("kind", "votes").count().collect())
    accuracies, sample_fraction = {}, lit(0.0)
    for kind in PII_TYPES:
        votes = np.array([row.votes for row in pattern_counts if row.kind == kind.name])
        counts = np.array(
            [row["count"] for row in pattern_counts if row.kind == kind.name]
        )
        accuracies[kind.name] = estimate_accuracies(
            votes.reshape(-1, len(LABELERS)), counts
        )
        fraction = max_examples / len(PII_TYPES) / max(int(counts.sum()), 1)
        sample_fraction = when(col("kind") == kind.name, fraction).otherwise(
            sample_fraction
        )

    examples = bounded_sample(candidates, max_examples, sample_fraction).collect()
    logits = [log_odds(np.array(row.votes), accuracies[row.kind]) for row in examples]
    features = _build_feature_matrix([row.features for row in examples], logits)
    labels = sigmoid(np.array(logits))
    neg_weights, pos_weights = fit_softmax_regression(
        features, np.stack([1 - labels, labels]), penalty=0.1
    )
    reliabilities = {
        kind: dict(zip(LABELERS, acc.tolist())) for kind, acc in accuracies.items()
    }
    return SpanModel(reliabilities, pos_weights - neg_weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end``, ``score`` and ``is_base`` of each PII span.

    Spans are sorted by kind and start; offsets are in code points, and the end is exclusive. Base
    spans score 1. Predicted spans scoring at least ``threshold`` are added unless they overlap a
    base span or a higher-ranked span, ranked by descending score, then kind, then start. Null and
    empty texts have no spans. No shuffle is required.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans = [()] * len(texts)
        for row, text, kinds in _prefilter_texts(texts):
            spans[row] = _detect_spans(text, kinds, model, threshold)
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    return docs.withColumn("spans", map_texts(detect_batch, _SPANS_TYPE))


def log_odds(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return a span's log-odds of being PII, assuming independent labelers and a uniform prior."""
    return votes @ np.log(accuracies / (1 - accuracies))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns and their counts.

    Accuracies are floored at 0.5 to prevent label switching between the two classes.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(500):
        posterior = sigmoid(log_odds(votes, accuracies))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        n_votes = counts @ (votes != 0)
        updated = np.maximum(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (n_votes + _PRIOR_VOTES), 0.5
        )
        if np.abs(updated - accuracies).max() < 1e-7:
            break
        accuracies = updated
    return accuracies


def _hash_features(features: list[str]) -> list[int]:
    return [zlib.crc32(feature.encode()) % _N_FEATURES for feature in features]


def _build_feature_matrix(rows: list[list[int]], logits: list[float]) -> SparseRows:
    """Build a sparse matrix of hashed feature counts, with the vote log-odds as the last column."""
    columns = np.array([column for row in rows for column in row], np.int64)
    lengths = np.array([len(row) for row in rows], np.int64)
    counts = build_count_matrix(
        owners(lengths_to_offsets(lengths)), columns, (len(rows), _N_FEATURES + 1)
    )
    last_column = np.arange(len(rows)), np.full(len(rows), _N_FEATURES), logits
    return SparseRows(*map(np.append, counts[:3], last_column), counts.shape)


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str, list[PiiType]]]:
    """Yield the row index, text and candidate PII types of each text that matches a hint regex."""
    hint_pattern = "|".join(kind.hint for kind in PII_TYPES)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, hint_pattern))
    texts = texts.take(rows)
    hint_masks = [
        pc.match_substring_regex(texts, kind.hint).to_pylist() for kind in PII_TYPES
    ]
    for row, text, *matches in zip(rows.to_pylist(), texts.to_pylist(), *hint_masks):
        yield row, text, [
            kind for kind, is_match in zip(PII_TYPES, matches) if is_match
        ]


def _apply_labelers(batches) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        row_hashes = block["row"].to_pylist()
        records = [
            {
                "kind": kind.name,
                "votes": votes,
                "features": _hash_features(features),
                "place": row_hashes[row] ^ span.start,
            }
            for row, text, kinds in _prefilter_texts(block["text"])
            for kind in kinds
            for span, votes, features in find_candidates(text, kind)
        ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _detect_spans(
    text: str, kinds: list[PiiType], model: SpanModel, threshold: float
) -> list[tuple]:
    spans = [(*span, 1.0, True) for span in find_base_spans(text)]
    covered = np.zeros(len(text), bool)
    for _, start, end, *_ in spans:
        covered[start:end] = True
    candidates = [
        candidate for kind in kinds for candidate in find_candidates(text, kind)
    ]
    scored = zip(
        model.scores(candidates).tolist(), (candidate.span for candidate in candidates)
    )
    for score, span in sorted(
        (pair for pair in scored if pair[0] >= threshold), reverse=True
    ):
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            spans.append((*span, score, False))
    kind_order = [kind.name for kind in PII_TYPES]
    return sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
