"""Score text toxicity after deobfuscation.

Toxicity is driven by a few words, regardless of inflection, so the model learns a small lexicon of
stems (word prefixes) with sparse, non-negative weights. The log-odds grow logarithmically with a
text's weighted match count, so the first match contributes the most. There is no built-in word
list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from haulwatch.functions.columns import unique_column_name
from haulwatch.llm.deobfuscation import (
    Decoder,
    SpellingCounts,
    count_spellings,
    restore_texts,
)
from haulwatch.llm.frames import bounded_sample
from haulwatch.llm.linear import SparseRows, build_count_matrix, minimize, sigmoid
from haulwatch.llm.ragged import to_list_array, lengths_to_offsets, owners
from haulwatch.llm.tasks import BroadcastObject, map_texts, text_blocks
from haulwatch.llm.words import Words, split_on_space
from haulwatch.sources.workspace import materialize

# Stems are prefixes of these lengths, taken from a word plus a trailing space.
_STEM_LENGTHS = range(3, 9)
_TYPICAL_WORD_COUNT = 200
_LOG_ODDS_SCALE = 9
_STEM_PENALTY, _INTERCEPT_PENALTY = 0.3, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Spelling counts for deobfuscation and regression coefficients for word stems."""

    spellings: SpellingCounts
    stem_weights: dict[str, float]
    intercept: float

    def score(self, words: Words) -> np.ndarray:
        counts = _stem_counts(words, pa.array(self.stem_weights.keys(), pa.string()))
        weights = np.fromiter(self.stem_weights.values(), float)
        return sigmoid(
            _log_odds(
                _normalize_counts(counts, words.lengths).times(weights), self.intercept
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Count spellings across all ``docs`` and train on at most ``max_examples`` labeled rows.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. Labels with nulls or no matching
    document are ignored, and an ID with conflicting labels is treated as toxic. With no training
    examples, every score is 0.5.
    """
    spellings = count_spellings(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(
        bounded_sample(materialize(valid_labels, "verdicts"), max_examples)
    )
    # Keep one text per ID so that duplicate IDs cannot push the sample over its limit.
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    restored = restore_texts(texts, spellings).selectExpr(
        "doc_id", "toxic", "restored AS text"
    )
    examples = materialize(restored, "examples")
    stems = _select_candidate_stems(examples)
    weights, intercept = _fit_regression(*_collect_training_data(examples, stems))
    stem_weights = {
        stem: float(w) for stem, w in zip(stems.to_pylist(), weights) if w > 1e-3
    }
    return ToxicityModel(spellings, stem_weights, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add the probability that each full text is toxic. Null and empty texts score lowest."""
    broadcast_model = BroadcastObject(
        docs.sparkSession, _load, *model.spellings, model.stem_weights, model.intercept
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        decoder, scorer = broadcast_model.get()
        return pa.array(scorer.score(decoder.restore(texts)))

    return docs.withColumn(output_column, map_texts(score_texts, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_column = unique_column_name("score", docs)
    return (
        score_toxicity(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def _load(trigrams, words, *regression) -> tuple[Decoder, ToxicityModel]:
    return Decoder(trigrams, words), ToxicityModel(
        SpellingCounts(trigrams, words), *regression
    )


def _stems(vocabulary: pa.Array) -> pa.Array:
    """Return all words' stems, grouped by ascending length, with null where a word is too short."""
    padded_words = pc.binary_join_element_wise(vocabulary, "", " ")
    lengths = pc.utf8_length(padded_words).to_numpy()
    prefixes = {n: pc.utf8_slice_codeunits(padded_words, 0, n) for n in _STEM_LENGTHS}
    return pa.concat_arrays(
        [pc.if_else(lengths >= n, stems, None) for n, stems in prefixes.items()]
    )


def _stem_counts(words: Words, lexicon: pa.Array) -> SparseRows:
    """Count the words per text that start with each lexicon stem, ignoring duplicate bigrams."""
    stem_ids = pc.index_in(_stems(words.vocabulary), lexicon).fill_null(-1).to_numpy()
    stem_ids = stem_ids.reshape(len(_STEM_LENGTHS), -1)
    text_indices, codes = _deduplicate_bigrams(
        words, np.flatnonzero((stem_ids >= 0).any(axis=0)[words.codes])
    )
    matches = stem_ids[:, codes]
    text_indices = np.broadcast_to(text_indices, matches.shape)
    return build_count_matrix(
        text_indices[matches >= 0],
        matches[matches >= 0],
        (len(words.lengths), len(lexicon)),
    )


def _deduplicate_bigrams(
    words: Words, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and word codes at ``positions``, once per distinct preceding word.

    Otherwise, repeated words or passages would turn one spurious match into many.
    """
    text_indices = owners(words.offsets)[positions]
    previous_codes = np.where(
        positions > words.offsets[text_indices], words.codes[positions - 1], -1
    )
    bigrams = pa.table(
        {"text": text_indices, "code": words.codes[positions], "before": previous_codes}
    )
    distinct = bigrams.group_by(bigrams.column_names, use_threads=False).aggregate([])
    return distinct["text"].to_numpy(), distinct["code"].to_numpy()


def _normalize_counts(counts: SparseRows, lengths: np.ndarray) -> SparseRows:
    """Apply sublinear length normalization so that matches weigh less in longer texts."""
    length_norm = np.sqrt(1 + lengths[counts.rows] / _TYPICAL_WORD_COUNT)
    return counts._replace(values=counts.values / length_norm)


def _log_odds(matches: np.ndarray, intercept: float) -> np.ndarray:
    return _LOG_ODDS_SCALE * np.log1p(matches) + intercept


def _select_candidate_stems(examples: DataFrame) -> pa.Array:
    """Return stems at least twice as common in toxic examples, as candidate regression features."""

    def count_doc_frequencies(batches):
        for block in text_blocks(batches):
            words = split_on_space(block["text"])
            stems = _stems(words.vocabulary).drop_null().unique()
            counts = _stem_counts(words, stems)
            is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
            yield pa.record_batch(
                {
                    "stem": stems,
                    "toxic": np.bincount(
                        counts.columns[is_toxic], minlength=len(stems)
                    ),
                    "clean": np.bincount(
                        counts.columns[~is_toxic], minlength=len(stems)
                    ),
                }
            )

    n_toxic, n_clean = examples.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    lift = (F.sum("toxic") / max(n_toxic, 1)) / ((F.sum("clean") + 1) / (n_clean + 2))
    candidates = (
        examples.mapInArrow(
            count_doc_frequencies, "stem string, toxic long, clean long"
        )
        .groupBy("stem")
        .agg(lift.alias("lift"))
        .filter("lift >= 2")
    )
    return candidates.toArrow()["stem"].combine_chunks().sort()


def _collect_training_data(
    examples: DataFrame, stems: pa.Array
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels to the driver. The limit on examples bounds their size."""

    def extract_features(batches):
        for block in text_blocks(batches):
            words = split_on_space(block["text"])
            features = _normalize_counts(_stem_counts(words, stems), words.lengths)
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=block.num_rows)
            )
            rows = block.drop_columns("text")
            rows = rows.append_column("stems", to_list_array(features.columns, offsets))
            yield rows.append_column("values", to_list_array(features.values, offsets))

    schema = f"{examples.drop('text').schema.toDDL()}, stems array<long>, values array<double>"
    table = examples.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    rows = owners(lengths_to_offsets(pc.list_value_length(table["stems"]).to_numpy()))
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("stems", "values")
    )
    return (
        SparseRows(rows, columns, values, (len(table), len(stems))),
        table["toxic"].to_numpy(),
    )


def _fit_regression(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the stem weights and intercept.

    Weights are parameterized as squares, so a ridge penalty on the parameters acts as a lasso
    penalty on the weights.
    """
    features_by_stem = features.transposed()
    penalties = np.append(np.full(features.shape[1], _STEM_PENALTY), _INTERCEPT_PENALTY)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, intercept = params[:-1], params[-1]
        matches = features.times(sqrt_weights**2)
        logits = _log_odds(matches, intercept)
        errors = sigmoid(logits) - labels
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalties @ params**2
        weight_gradient = features_by_stem.times(
            errors * _LOG_ODDS_SCALE / (1 + matches)
        )
        return (
            loss,
            np.append(2 * sqrt_weights * weight_gradient, errors.sum())
            + 2 * penalties * params,
        )

    fitted_params = minimize(
        objective, np.append(np.full(features.shape[1], 0.1), 0.0), steps=300
    )
    return fitted_params[:-1] ** 2, float(fitted_params[-1])
