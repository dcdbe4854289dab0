"""Select documents that match a target distribution by importance resampling (Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. The log-ratios of the two models fit in a
small array and are summed to give each document's importance weight. Adding Gumbel noise and taking
the top scores gives a weighted sample without replacement. Only the score cutoff is computed over
all documents, and only the selected rows are sorted.

Logarithms are stored as integer thousandths, so sums don't depend on the order of their terms.
"""

import math
import string
import zlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from haulwatch.llm.frames import with_fields
from haulwatch.llm.ragged import lengths_to_offsets, ranges
from haulwatch.llm.selection import key_literal, kth_smallest
from haulwatch.llm.tasks import map_texts, text_blocks, sanitized_text
from haulwatch.operators.ranking import with_rank
from haulwatch.sources.workspace import materialize

_UNITS_PER_NAT = 1000
_BLOCK_BYTES = 1 << 20

# UTF-8 byte translation table: lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters + string.digits else " ")
    for byte in range(128)
) + bytes(range(128, 256))


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of length ``shortest`` to ``longest``, hashed into buckets by CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    The words of an n-gram are joined with a single space.
    """

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or self.n_buckets < 1:
            raise ValueError(
                "Sizes must be positive, and shortest may not exceed longest"
            )

    @property
    def widths(self) -> range:
        return range(self.shortest, self.longest + 1)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Tokenize the texts and return a flat array of words with per-text offsets."""
        normalized = [
            text.translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        tokens = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        return (
            tokens.flatten().filter(is_word),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    def buckets(
        self, words: pa.Array, offsets: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket of each n-gram of ``width`` words, with per-text offsets."""
        counts = np.maximum(np.diff(offsets) - width + 1, 0)
        if width > 1:
            starts = ranges(offsets[:-1], counts)
            shifted_words = (words.take(starts + shift) for shift in range(width))
            words = pc.binary_join_element_wise(*shifted_words, " ")
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        checksums = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
        return (checksums % self.n_buckets)[
            encoded.indices.to_numpy()
        ], lengths_to_offsets(counts)


@dataclass(frozen=True)
class ImportanceModel:
    """Importance model whose ``gains`` are the target-to-corpus log-ratios of each bucket."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = self.features.words(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for width in self.features.widths:
            buckets, ngram_offsets = self.features.buckets(words, offsets, width)
            n_features += np.diff(ngram_offsets)
            weights += np.diff(lengths_to_offsets(self.gains[buckets])[ngram_offsets])
        columns = {
            "n_words": np.diff(offsets),
            "n_features": n_features,
            "weight": weights,
        }
        return pa.record_batch(columns).to_struct_array()


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit the model on the full text of every row in both DataFrames, with add-one smoothing.

    Duplicate rows are each counted. A DataFrame with no features gives a uniform distribution.
    """
    corpus_counts, target_counts = (
        _bucket_counts(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    log_ratios = [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(features, np.array(log_ratios, np.int64))


def weigh(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the feature log-ratios.

    All three are 0 for a null or empty text. No shuffle is required.
    """
    schema = "n_words long, n_features long, weight long"
    return with_fields(docs, map_texts(model.weigh, schema, _BLOCK_BYTES))


def draw(
    weighted: DataFrame, percent: float, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add a noisy ``score`` to the output of :func:`weigh`, and a ``rank`` for sampled rows.

    Among rows with at least ``min_words`` words, the top ``percent`` (rounded down) are sampled and
    ranked from 1. Ties are broken by ascending ``doc_id``, nulls last. The noise depends only on
    ``seed`` and the ID, so duplicate rows tie and are taken individually until the sample is full.
    Empty input returns no rows. The rows are materialized once, so drop the text column first if
    it isn't needed.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    scored = weighted.drop("rank").withColumn(
        "score", col("weight") + _gumbel_noise(seed)
    )
    # Materializing keeps the generated row IDs stable, so they can break ties between duplicates.
    sort_columns = {
        "deficit": -col("score"),
        "is_unnamed": col("doc_id").isNull(),
        "id": coalesce("doc_id", lit(0)),
        "row_no": monotonically_increasing_id(),
    }
    sort_key = struct(
        *(column.cast("long").alias(name) for name, column in sort_columns.items())
    )
    keyed = materialize(
        scored.select(
            struct("*").alias("row"),
            when(col("n_words") >= min_words, sort_key).alias("key"),
        ),
        "scored",
    )
    keys = keyed.filter("key IS NOT NULL").select("key.*")
    unranked = keyed.withColumn("rank", lit(None).cast("long"))
    if not (sample_size := keys.count() * Fraction(str(percent)) // 100):
        return unranked.select("row.*", "rank")
    is_sampled = (
        col("key") <= key_literal(kth_smallest(keys, sample_size), sort_columns)
    ).eqNullSafe(True)
    sampled = with_rank(
        keyed.filter(is_sampled), [f"key.{name}" for name in sort_columns]
    ).drop("total")
    return sampled.unionByName(unranked.filter(~is_sampled)).select("row.*", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float,
    features: HashedNgrams = HashedNgrams(),
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled to match ``target``, with :func:`weigh` and :func:`draw` columns."""
    weighted = weigh(docs, fit_importance(docs, target, features))
    return draw(weighted, percent, min_words, seed).filter("rank IS NOT NULL")


def _bucket_counts(df: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket, pre-aggregating in each task so frequent words cause no skew."""

    def count_partition(batches):
        counts = np.zeros(features.n_buckets, np.int64)
        for block in text_blocks(batches, _BLOCK_BYTES):
            words = features.words(block["text"])
            for width in features.widths:
                counts += np.bincount(
                    features.buckets(*words, width)[0], minlength=len(counts)
                )
        yield pa.record_batch({"bucket": np.arange(len(counts)), "n": counts}).filter(
            counts > 0
        )

    partial = df.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))
    )
    hash_value = conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return floor(-_UNITS_PER_NAT * ln(-ln((hash_value + 0.5) / 2**32)))
