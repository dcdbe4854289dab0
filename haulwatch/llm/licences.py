"""Detect licence notices with a trained paragraph classifier.

A logistic regression on a paragraph's unigrams and bigrams predicts a licence family or *unknown*.
It is trained on augmented templates embedded in prose from the corpus, with the prose alone as
negative examples. Its temperature and the bias of *unknown* are then calibrated on held-out
examples. A prediction is confirmed only if the paragraph is similar to a template of the predicted
family, and matches that family better than any other.
"""

import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from haulwatch.llm import licence_templates as known
from haulwatch.llm.frames import bounded_sample
from haulwatch.llm.linear import (
    SparseRows,
    class_logits,
    build_count_matrix,
    fit_softmax_regression,
    log_softmax,
    minimize,
)
from haulwatch.llm.ragged import to_list_array, locate, owners
from haulwatch.llm.tasks import map_texts
from haulwatch.llm.words import Words, split_terms

UNKNOWN = "unknown"

_EXAMPLES_PER_FAMILY = 240
_PREFIX_CHARS = 8
# Longer lines are assumed not to be hard-wrapped, so their newline ends the paragraph.
_MAX_WRAP_WIDTH = 200
# Out-of-vocabulary separator that prevents adjacent words from forming a bigram.
_FILLER = "ø"
# Partial template matches are scored as if the paragraph had at least this many bigrams.
_MIN_PAIRS = 8
_NOTICES_TYPE = (
    "array<struct<paragraph: long, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


class NgramFeatures:
    """Binary unigram and bigram features, with a vocabulary built from the given phrases."""

    def __init__(self, phrases: Sequence[str]):
        words = split_terms(pa.array(phrases))
        self._vocabulary = words.vocabulary
        self._pairs = np.unique(self._known(words)[-1])

    def of(self, words: Words) -> SparseRows:
        rows, word_ids, bigram_rows, bigrams = self._known(words)
        bigram_indices = locate(self._pairs, bigrams)
        n_words = len(self._vocabulary)
        counts = build_count_matrix(
            np.append(rows, bigram_rows[bigram_indices >= 0]),
            np.append(word_ids, n_words + bigram_indices[bigram_indices >= 0]),
            (len(words.lengths), n_words + len(self._pairs)),
        )
        return counts._replace(values=np.ones(len(counts.rows)))

    def condensed(self, paragraphs: pa.Array) -> pa.Array:
        """Reduce each paragraph to a bounded-length text that lists each of its features once."""
        features = self.of(split_terms(paragraphs))
        vocabulary = self._vocabulary
        bigram_words = vocabulary.take(self._pairs >> 32), vocabulary.take(
            self._pairs & 0xFFFFFFFF
        )
        feature_names = pa.concat_arrays(
            [vocabulary, pc.binary_join_element_wise(*bigram_words, " ")]
        )
        offsets = features.rows.searchsorted(np.arange(len(paragraphs) + 1))
        return pc.binary_join(
            to_list_array(feature_names.take(features.columns), offsets), f" {_FILLER} "
        )

    def _known(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the paragraph indices and IDs of in-vocabulary words, then of their bigrams."""
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((word_ids >= 0)[words.codes])
        rows = owners(words.offsets)[positions]
        word_ids = word_ids[words.codes[positions]].astype(np.int64)
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        return (
            rows,
            word_ids,
            rows[starts],
            word_ids[starts] << 32 | word_ids[starts + 1],
        )


class NoticeTemplates:
    """The known notices of each family, stored as bigram sets."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self._pairs = {
            family: _extract_bigrams(pa.array(texts))
            for family, texts in notices.items()
        }
        self._all_pairs = set().union(
            *(bigrams for templates in self._pairs.values() for bigrams in templates)
        )

    def similarity(self, bigrams: set, family: str) -> float:
        """Return the highest overlap coefficient between a paragraph and the family's templates."""
        effective_size = max(len(bigrams), _MIN_PAIRS)
        return max(
            len(bigrams & template) / min(len(template) or 1, effective_size)
            for template in self._pairs[family]
        )

    def is_closest(self, bigrams: set, family: str) -> bool:
        """Return whether a paragraph matches this family's templates better than any other's."""
        effective_size = max(len(bigrams), _MIN_PAIRS)
        bigrams = bigrams & self._all_pairs
        scores = {
            name: max(
                len(bigrams & template) ** 2 / min(len(template) or 1, effective_size)
                for template in templates
            )
            for name, templates in self._pairs.items()
        }
        return scores.pop(family) > max(scores.values(), default=0)

    def resembles_any(self, bigrams: set) -> bool:
        return len(bigrams & self._all_pairs) > 1 and any(
            self.similarity(bigrams, family) > 0.5 for family in self._pairs
        )


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated weights (*unknown*, then each family) and templates for confirming predictions."""

    families: list[str]
    features: NgramFeatures
    weights: np.ndarray
    templates: NoticeTemplates

    def chances(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row for *unknown* followed by one per family."""
        features = self.features.of(split_terms(paragraphs))
        return np.exp(log_softmax(class_logits(features, self.weights)))


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train on each family's ``notices`` and at most ``max_paragraphs`` corpus paragraphs.

    Sampled paragraphs that resemble a notice are excluded; the rest are labelled *unknown*.
    """
    notices = notices or known.templates()
    templates = NoticeTemplates(notices)
    rng = random.Random(seed)
    phrases = [text for texts in notices.values() for text in texts]
    features = NgramFeatures(phrases + known.HARD_NEGATIVES + known.NEGATION_TEMPLATES)
    sampled = _sample_paragraphs(docs, features, max_paragraphs)
    is_prose = [
        not templates.resembles_any(bigrams) for bigrams in _extract_bigrams(sampled)
    ]
    prose = list(compress(sampled.to_pylist(), is_prose))
    examples = list(_generate_examples(notices, prose + known.HARD_NEGATIVES, rng))
    rng.shuffle(examples)

    def vectorize(subset: list[tuple[str, int]]) -> tuple[SparseRows, np.ndarray]:
        texts, labels = zip(*subset)
        return (
            features.of(split_terms(pa.array(texts))),
            np.eye(len(notices) + 1)[:, labels],
        )

    n_holdout = len(examples) // 4
    weights = fit_softmax_regression(*vectorize(examples[n_holdout:]), penalty=0.1)
    weights = _calibrate_weights(weights, *vectorize(examples[:n_holdout]))
    return LicenceModel(list(notices), features, weights, templates)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.7
) -> DataFrame:
    """Classify every paragraph of every text, and add the ``notices`` and ``licence`` columns.

    Wrapped lines are joined into paragraphs. ``notices`` lists the paragraphs that are more likely
    a notice than *unknown*. Each entry has the zero-based starting line (``paragraph``), the most
    likely ``family``, its ``probability``, and the ``similarity`` to that family's templates. It is
    ``confirmed`` if the probability exceeds 0.5, the similarity is at least ``min_similarity``, and
    the family is the closest match.

    ``licence`` is the most likely confirmed family, with ties going to the name that sorts last.
    It is ``unknown`` if none is confirmed, including for null or empty text. Duplicate rows get the
    same result, and empty input returns no rows. No shuffle is required.
    """

    def scan(texts: pa.Array) -> pa.Array:
        paragraphs, offsets, first_lines = _split_paragraphs(texts)
        class_probs = model.chances(paragraphs)
        candidates = np.flatnonzero(class_probs[0] < 0.5)
        families = [
            model.families[best] for best in class_probs[1:, candidates].argmax(axis=0)
        ]
        bigrams = _extract_bigrams(paragraphs.take(candidates))
        probabilities = class_probs[1:, candidates].max(axis=0)
        similarities = np.fromiter(
            map(model.templates.similarity, bigrams, families), float
        )
        # Also score each line, so a partial notice on its own line isn't diluted by the others.
        lines = pc.split_pattern(paragraphs.take(candidates), "\n")
        for i, line_bigrams in zip(
            owners(lines.offsets.to_numpy()), _extract_bigrams(lines.flatten())
        ):
            similarities[i] = max(
                similarities[i], model.templates.similarity(line_bigrams, families[i])
            )
        is_closest = np.fromiter(
            map(model.templates.is_closest, bigrams, families), bool
        )
        notices = {
            "paragraph": first_lines[candidates],
            "family": pa.array(families, pa.string()),
            "probability": probabilities,
            "similarity": similarities,
            "confirmed": (probabilities > 0.5)
            & (similarities >= min_similarity)
            & is_closest,
        }
        return to_list_array(
            pa.record_batch(notices).to_struct_array(), candidates.searchsorted(offsets)
        )

    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    best = array_max(transform(confirmed, lambda n: struct(n.probability, n.family)))
    scanned = docs.withColumn("notices", map_texts(scan, _NOTICES_TYPE))
    return scanned.withColumn("licence", coalesce(best.family, lit(UNKNOWN)))


def _extract_bigrams(texts: pa.Array) -> list[set[tuple[str, str]]]:
    return [
        set(pairwise(text.split())) for text in split_terms(texts).joined().to_pylist()
    ]


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all paragraphs, the per-text offsets, and each paragraph's starting line in its text.

    A paragraph ends at a line that exceeds ``_MAX_WRAP_WIDTH`` or has no letters or digits.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    has_words = pc.match_substring_regex(lines, r"[\pL\pN]").to_numpy(
        zero_copy_only=False
    )
    is_wrapped = has_words & (pc.utf8_length(lines).to_numpy() <= _MAX_WRAP_WIDTH)
    bounds = np.union1d(offsets, np.flatnonzero(~is_wrapped) + 1)
    first_lines = bounds[:-1] - offsets[owners(offsets)[bounds[:-1]]]
    paragraphs = pc.binary_join(to_list_array(lines, bounds), "\n")
    return paragraphs, bounds.searchsorted(offsets), first_lines


def _sample_paragraphs(
    docs: DataFrame, features: NgramFeatures, limit: int
) -> pa.Array:
    """Collect one paragraph of any length per sampled document, condensed on the executors."""

    def select_paragraphs(texts: pa.Array) -> pa.Array:
        paragraphs, offsets, _ = _split_paragraphs(texts)
        indices = offsets[:-1] + pc.binary_length(texts).to_numpy() % np.diff(offsets)
        return features.condensed(paragraphs.take(indices))

    is_sampled = pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < limit
    examples = docs.filter(is_sampled).select(
        "doc_id", map_texts(select_paragraphs, "string").alias("paragraph")
    )
    sample = bounded_sample(examples, limit, share=lit(1.0))
    return pa.array([row.paragraph for row in sample.collect()], pa.string())


def _generate_examples(
    notices: Mapping[str, Sequence[str]], prose: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, label) training examples, where label 0 is *unknown*."""
    family_texts = ["\n".join(texts) for texts in notices.values()]

    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 15 and rng.random() < 0.5:
            start = rng.randrange(len(words) - 11)
            excerpt = words[start : start + 12]
            # An excerpt shared with other families is ambiguous, so keep the full notice instead.
            words = (
                excerpt
                if sum(" ".join(excerpt) in family_text for family_text in family_texts)
                <= 1
                else words
            )
        prefix = rng.choice(
            ["", "", rng.choice(known.NOTICE_PREFIXES), rng.choice(prose)]
        )
        suffix = rng.choice(
            ["", "", rng.choice(known.NOTICE_SUFFIXES), rng.choice(prose)]
        )
        return " ".join([prefix, *words, suffix])

    # Downweight the many generic templates so that family-specific notices are sampled enough.
    prefix_counts = Counter(
        text[:_PREFIX_CHARS] for texts in notices.values() for text in texts
    )
    for label, texts in enumerate(notices.values(), start=1):
        weights = [prefix_counts[text[:_PREFIX_CHARS]] ** -0.5 for text in texts]
        for notice in rng.choices(texts, weights, k=_EXAMPLES_PER_FAMILY):
            yield augment(notice), label
    other_notices = [
        template.format(name)
        for template in known.NOTICE_TEMPLATES
        for name in known.OTHER_LICENCE_NAMES
    ]
    for text in rng.choices(
        other_notices + known.HARD_NEGATIVES + [""], k=4 * _EXAMPLES_PER_FAMILY
    ):
        yield augment(text), 0
    names = [name for aliases in known.LICENCE_NAMES.values() for name in aliases]
    for negation in rng.choices(known.NEGATION_TEMPLATES, k=4 * _EXAMPLES_PER_FAMILY):
        yield negation.format(rng.choice(names)), 0
    for text in prose:
        yield text, 0


def _calibrate_weights(
    weights: np.ndarray, features: SparseRows, targets: np.ndarray
) -> np.ndarray:
    """Scale all logits and shift the *unknown* logit to minimize log loss on held-out examples."""
    logits = class_logits(features, weights)
    is_unknown = np.eye(len(weights))[:, :1]
    # Smooth the labels as in Platt scaling, so that perfect accuracy doesn't imply certainty.
    n_examples = targets.shape[1]
    targets = (targets * n_examples + 1 / len(weights)) / (n_examples + 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_softmax(params[0] * logits + params[1] * is_unknown)
        errors = np.exp(log_probs) - targets
        return -(targets * log_probs).sum(), np.array(
            [(errors * logits).sum(), errors[0].sum()]
        )

    scale, shift = minimize(objective, np.array([1.0, 0.0]))
    weights = weights * scale
    weights[0, -1] += shift
    return weights
