"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same order, smoothing and vocabulary are trained, one on the target
texts and one on the whole corpus. The lower a document's target loss is relative to its background
loss, the more it resembles the target. To keep the models comparable, the counts of a larger corpus
are scaled down to the target's size, and a document's own counts are excluded from each model
trained on it (leave-one-out).

The vocabulary and n-gram tables grow with the input, so they are always sharded. Each block of
documents sends its words to the shards that own them and receives their token IDs. It then sends
its n-grams and local counts and receives the global counts. Words and n-grams are deduplicated
within each block before sending. Document hashes are sent along with the n-gram keys to detect
documents that also occur in the target. For a large corpus, relays pre-aggregate the per-block
counts; see :mod:`.key_routing`.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from haulwatch.llm.key_routing import (
    FAN_OUT,
    REQUEST_SCHEMA,
    KeyRouter,
    read_keys,
    build_replies,
)
from haulwatch.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    owners,
    pack,
    find_runs,
    unpack,
)
from haulwatch.llm.tasks import BLOCK_BYTES, text_blocks, sanitized_text
from haulwatch.llm.words import split_on_space
from haulwatch.operators.sizing import shuffle_partitions
from haulwatch.sources.workspace import materialize

# A word's shape is a bitmask of its character classes: lowercase, uppercase, digits and symbols.
_SHAPE_PATTERNS = (r"\p{Ll}", r"\p{Lu}", r"\pN", r"[^\pL\pM\pN.,]")
# Token ID 0 is unused so that n-grams of different lengths get different keys.
_BOUNDARY, _FIRST_SHAPE = 1, 2
_FIRST_WORD_TOKEN = _FIRST_SHAPE + 2 ** len(_SHAPE_PATTERNS)
_KEYS_PER_SHARD = 2_000_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WORD_BLOCK_SCHEMA = (
    "is_target boolean, doc_ids array<long>, n_words long, words binary, shapes binary,"
    " codes binary, lengths binary"
)
_TOKEN_BLOCK_SCHEMA = (
    "block long, is_target boolean, doc_ids array<long>, tokens binary, n_tokens long,"
    " top_token long, n_known long"
)
_LOSSES_SCHEMA = (
    "doc_id long, n_tokens long, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains all words that occur at least ``min_count`` times in the target. Other
    words map to shape tokens, so all-caps text and symbol strings aren't mistaken for rare words.
    Each order is smoothed towards the next lower one, weighted as ``prior_strength`` occurrences
    of the context. Unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    prior_strength: float = 100.0

    def __post_init__(self):
        if self.order not in (2, 3) or self.prior_strength <= 0:
            raise ValueError("order must be 2 or 3, and prior_strength positive")


@dataclass(frozen=True)
class _CorpusStats:
    """Target and corpus token counts, vocabulary size, radix (max token ID + 1) and block count."""

    target: int
    corpus: int
    vocabulary: int
    radix: int
    n_blocks: int


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: NgramSettings = NgramSettings(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token, and ``score`` is ``target_loss - background_loss``. Tokens are
    unnormalized, whitespace-separated words plus an end marker; a null or empty text has only the
    marker. Duplicate rows are each counted and scored. ``target`` needs only a ``text`` column.
    If it is empty, every word maps to its shape token. ``block_bytes`` and ``fan_out`` affect only
    how the work is distributed.
    """
    word_blocks = materialize(
        _build_word_blocks(docs, False, block_bytes)
        .union(
            _build_word_blocks(target.withColumn("doc_id", lit(0)), True, block_bytes)
        )
        .withColumn("block", monotonically_increasing_id()),
        "word-blocks",
    )
    token_blocks = materialize(
        _build_token_blocks(word_blocks, settings.min_count, fan_out),
        "token-blocks",
        word_blocks,
    )
    stats = _compute_corpus_stats(token_blocks)
    n_shards = _n_shards(
        (stats.target + stats.corpus) * settings.order, shuffle_partitions(docs)
    )
    routes = KeyRouter(stats.n_blocks, n_shards, _ngram_partition_hash, fan_out)
    build_requests = functools.partial(
        _build_ngram_requests, settings.order, stats.radix, routes
    )

    def score_group(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_block(block, replies, stats, settings, routes)

    requests = token_blocks.mapInArrow(build_requests, REQUEST_SCHEMA)
    totals = routes.ask(
        requests, _aggregate_shard_counts, ["in_target", "in_corpus"]
    ).drop("tally")
    return (
        token_blocks.filter("NOT is_target")
        .select(col("block").alias("number"), "doc_ids", "tokens")
        .groupBy("number")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_group, _LOSSES_SCHEMA)
        .withColumn("score", col("target_loss") - col("background_loss"))
    )


def _n_shards(n_keys: int, n_partitions: int) -> int:
    return n_partitions * max(math.ceil(n_keys / _KEYS_PER_SHARD / n_partitions), 1)


def _build_word_blocks(docs: DataFrame, is_target: bool, block_bytes: int) -> DataFrame:
    """Return one row per block: distinct word hashes, word shapes and dictionary-encoded texts."""

    def encode_blocks(batches):
        for block in text_blocks(batches, block_bytes):
            words = split_on_space(block["text"])
            yield pa.record_batch(
                {
                    "is_target": [is_target],
                    "doc_ids": to_list_array(block["doc_id"]),
                    "n_words": [len(words.vocabulary)],
                    "words": [words.hashes().tobytes()],
                    "shapes": pack(_shape_tokens(words.vocabulary)),
                    "codes": pack(words.codes),
                    "lengths": pack(words.lengths),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(encode_blocks, _WORD_BLOCK_SCHEMA)


def _shape_tokens(words: pa.Array) -> np.ndarray:
    """Return the shape token ID of each word."""
    tokens = np.full(len(words), _FIRST_SHAPE)
    for bit, pattern in enumerate(_SHAPE_PATTERNS):
        tokens += (
            pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
            * 2**bit
        )
    return tokens


def _build_token_blocks(
    word_blocks: DataFrame, min_count: int, fan_out: int
) -> DataFrame:
    """Return one row per block of concatenated tokens, with a boundary after each document."""
    n_blocks, n_words = word_blocks.agg(count("*"), F.sum("n_words")).first()
    n_shards = _n_shards(n_words or 0, shuffle_partitions(word_blocks))
    routes = KeyRouter(n_blocks, n_shards, _word_partition_hash, fan_out)

    def assign_ids(requests: pa.Table) -> pa.Table:
        return _assign_token_ids(requests, min_count, routes.n_owners)

    words = word_blocks.select("block", "is_target", "words", "codes")
    requests = words.mapInArrow(
        functools.partial(_build_word_requests, routes), REQUEST_SCHEMA
    )
    replies = routes.ask(requests, assign_ids, ["tokens"])
    return (
        word_blocks.mapInArrow(_index_block_words, word_blocks.schema)
        .withColumnsRenamed({"block": "number", "words": "places"})
        .groupBy("number")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(_tokenize_block, _TOKEN_BLOCK_SCHEMA)
    )


def _word_partition_hash(hashes: np.ndarray) -> np.ndarray:
    """Partition on the high bits so that shard replies come back in hash order."""
    return hashes.view(np.uint64) >> np.uint64(31)


def _sort_word_hashes(hashes: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted word keys and the index into them for each dictionary code."""
    return np.unique(
        np.frombuffer(hashes.as_py(), np.int64) & (2**63 - 1), return_inverse=True
    )


def _index_block_words(batches) -> Iterator[pa.RecordBatch]:
    """Replace the hashes in ``words`` with their sorted indices, which suffice to read replies."""
    for batch in batches:
        indices = pa.concat_arrays(
            [pack(_sort_word_hashes(hashes)[1]) for hashes in batch["words"]]
        )
        yield batch.set_column(batch.schema.get_field_index("words"), "words", indices)


def _build_word_requests(routes: KeyRouter, batches) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct word hashes and their counts in the target."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys, key_indices = _sort_word_hashes(batch["words"][i])
            counts = np.zeros(len(keys), np.int64)
            is_target = batch["is_target"][i].as_py()
            if is_target:
                codes, _ = unpack(batch["codes"].slice(i, 1))
                counts = np.bincount(key_indices[codes], minlength=len(keys))
            yield routes.request(batch["block"][i].as_py(), is_target, keys, counts)


def _assign_token_ids(requests: pa.Table, min_count: int, n_shards: int) -> pa.Table:
    """Return each block's token IDs (0 if out of vocabulary) and the shard's vocabulary size.

    More frequent words get lower IDs.
    """
    _, word_indices, offsets = read_keys(requests)
    counts = np.bincount(word_indices, unpack(requests["counts"])[0])
    vocab = np.flatnonzero(counts >= max(min_count, 1))
    ranked = vocab[np.argsort(-counts[vocab], kind="stable")]
    tokens = np.zeros(len(counts), np.int64)
    tokens[ranked] = (
        _FIRST_WORD_TOKEN
        + requests["shard"][0].as_py()
        + n_shards * np.arange(len(vocab))
    )
    return build_replies(
        requests, len(vocab), tokens=pack(tokens[word_indices], offsets)
    )


def _tokenize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
    """Map each word to its token ID, falling back to its shape token if out of vocabulary."""
    token_by_code, codes, lengths = (
        unpack(block[name])[0] for name in ("shapes", "codes", "lengths")
    )
    word_tokens = unpack(replies.sort_by("shard")["tokens"])[0][
        unpack(block["places"])[0]
    ]
    token_by_code[word_tokens > 0] = word_tokens[word_tokens > 0]
    tokens = np.insert(token_by_code[codes], np.cumsum(lengths), _BOUNDARY)
    return pa.table(
        {
            "block": block["number"],
            "is_target": block["is_target"],
            "doc_ids": block["doc_ids"],
            "tokens": pack(tokens),
            "n_tokens": [len(tokens)],
            "top_token": [tokens.max()],
            "n_known": [sum(replies["tally"].to_pylist())],
        }
    )


def _compute_corpus_stats(token_blocks: DataFrame) -> _CorpusStats:
    totals = token_blocks.selectExpr(
        "sum(n_tokens) FILTER (WHERE is_target)",
        "sum(n_tokens) FILTER (WHERE NOT is_target)",
        "sum(n_known)",
        "max(top_token)",
        "count(*)",
    )
    n_target, n_corpus, n_known, max_token, n_blocks = (n or 0 for n in totals.first())
    return _CorpusStats(
        n_target, n_corpus, n_known + _FIRST_WORD_TOKEN - 1, max_token + 1, n_blocks
    )


def _iter_blocks(batches) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            tokens, _ = unpack(batch["tokens"].slice(i, 1))
            yield batch["block"][i].as_py(), batch["is_target"][i].as_py(), tokens


def _encode_ngrams(tokens: np.ndarray, order: int, radix: int) -> np.ndarray:
    """Return the key of the n-gram ending at each token, with one row per n from 1 to ``order``.

    Tokens are packed as base-``radix`` digits if they fit in 63 bits; otherwise the context is
    hashed. N-grams whose context would cross a document boundary get key 0.
    """
    ngrams = [tokens]
    for n in range(2, order + 1):
        contexts = np.roll(ngrams[-1], 1)
        prefixes = contexts * radix if radix**n <= 2**63 else _splitmix64(contexts)
        ngrams.append((prefixes + tokens) & (2**63 - 1))
    if order == 3:
        ngrams[2][np.roll(tokens, 1) == _BOUNDARY] = 0
    return np.stack(ngrams)


def _ngram_and_doc_keys(tokens: np.ndarray, order: int, radix: int) -> np.ndarray:
    """Return the flattened :func:`_encode_ngrams` keys, then a hash of each document's tokens."""
    offsets = _text_offsets(tokens)
    positions = np.arange(len(tokens)) - offsets[owners(offsets)]
    doc_hashes = np.add.reduceat(_splitmix64(positions * radix + tokens), offsets[:-1])
    return np.append(_encode_ngrams(tokens, order, radix), doc_hashes & (2**63 - 1))


def _text_offsets(tokens: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero(tokens == _BOUNDARY) + 1)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the 64-bit SplitMix64 hash of each value."""
    mixed = values.view(np.uint64) * _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return mixed.view(np.int64)


def _ngram_partition_hash(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)


def _build_ngram_requests(
    order: int, radix: int, routes: KeyRouter, batches
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-gram and document keys with their counts."""
    for block, is_target, tokens in _iter_blocks(batches):
        keys, run_offsets = find_runs(
            np.sort(_ngram_and_doc_keys(tokens, order, radix))
        )
        yield routes.request(block, is_target, keys, np.diff(run_offsets))


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Return the target and corpus counts of each corpus block's n-grams, in request order."""
    _, key_indices, offsets = read_keys(requests)
    lengths = np.diff(offsets)
    counts = unpack(requests["counts"])[0]
    needs_reply = ~requests["is_target"].to_numpy()
    from_corpus = np.repeat(needs_reply, lengths)
    requested, offsets = key_indices[from_corpus], lengths_to_offsets(
        lengths[needs_reply]
    )
    columns = {
        name: pack(
            np.bincount(key_indices, counts * mask).astype(np.int64)[requested], offsets
        )
        for name, mask in (("in_target", ~from_corpus), ("in_corpus", from_corpus))
    }
    return build_replies(
        requests.select(["shard", "block"]).filter(needs_reply), **columns
    )


def _score_block(
    block: pa.Table,
    replies: pa.Table,
    stats: _CorpusStats,
    settings: NgramSettings,
    routes: KeyRouter,
) -> pa.Table:
    tokens, _ = unpack(block["tokens"])
    keys = _ngram_and_doc_keys(tokens, settings.order, stats.radix)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    reply_indices = routes.places(unique_keys)
    ngram_indices, doc_key_indices = np.split(
        reply_indices[inverse], [settings.order * len(tokens)]
    )
    ngram_indices, offsets = ngram_indices.reshape(settings.order, -1), _text_offsets(
        tokens
    )
    doc_indices, lengths, replies = (
        owners(offsets),
        np.diff(offsets),
        replies.sort_by("shard"),
    )
    target_counts, corpus_counts = (
        unpack(replies[name])[0] for name in ("in_target", "in_corpus")
    )
    doc_counts = np.stack(
        [_within_doc_counts(row, doc_indices) for row in ngram_indices]
    )

    def mean_loss(counts: np.ndarray, n_tokens: int, scale: float) -> np.ndarray:
        is_member = (counts[doc_key_indices] > 0)[doc_indices]
        adjusted_counts = scale * (counts[ngram_indices] - doc_counts * is_member)
        total = scale * (n_tokens - lengths[doc_indices] * is_member) + stats.vocabulary
        return (
            np.bincount(
                doc_indices, _token_losses(tokens, adjusted_counts, total, settings)
            )
            / lengths
        )

    scale = min(stats.target / stats.corpus, 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "target_loss": mean_loss(target_counts, stats.target, 1),
            "background_loss": mean_loss(corpus_counts, stats.corpus, scale),
        }
    )


def _within_doc_counts(values: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count how often the value at each position occurs in the same document."""
    keys = np.sort(values << 32 | np.arange(len(values)))
    positions = keys & 0xFFFFFFFF
    run_lengths = np.diff(find_runs(keys - positions + doc_indices[positions])[1])
    counts = np.empty(len(values), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _token_losses(
    tokens: np.ndarray, counts: np.ndarray, total, settings: NgramSettings
) -> np.ndarray:
    """Return per-token loss in bits. ``counts[n - 1]`` counts the n-gram ending at each token."""
    strength = settings.prior_strength
    context_counts = np.roll(counts[:-1], 1, axis=1)
    # Counts vary by document, so each uses its own end boundary as the context of its first token.
    offsets = _text_offsets(tokens)
    context_counts[:, offsets[:-1]] = counts[:-1, offsets[1:] - 1]
    prob = (counts[1] + strength * (counts[0] + 1) / total) / (
        context_counts[0] + strength
    )
    if settings.order == 3:
        trigram_prob = (counts[2] + strength * prob) / (context_counts[1] + strength)
        prob = np.where(np.roll(tokens, 1) == _BOUNDARY, prob, trigram_prob)
    return -np.log2(prob)
