"""Deobfuscate words with a noisy-channel model.

The model assumes that plain words were obfuscated by replacing letters with look-alikes, spacing
them out or repeating them. Each observed character therefore has a few candidates, which form a
lattice. Viterbi decoding finds the most likely path under the channel costs and a character
trigram model trained on the corpus. That model favours short words, so an alphabetic token is
replaced only if the decoded word is frequent enough in the corpus, relative to the token, to
offset the channel cost.

Every occurrence of every alphabetic word is counted, using fixed-size tables.
"""

import functools
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from haulwatch.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack,
    ranges,
    find_runs,
    unpack,
)
from haulwatch.llm.tasks import BroadcastObject, map_texts, text_blocks, sanitized_text
from haulwatch.llm.words import Words, split_on_space

# Maps digits, symbols and Cyrillic letters to the Latin letters they can replace.
LOOKALIKES = {
    **dict(zip("02345789", "ozeastbg")),
    **dict(zip("@$!+€(", "asitec")),
    **dict(zip("аеіорсух", "aeiopcyx")),
    "1": "il",
    "6": "bg",
    "|": "il",
    "*": "aeiou",
}

# Channel costs, as negative natural logarithms.
_SUBSTITUTION_COST = 1.0
_DOUBLED, _STRETCHED = 3.0, 0.2
_LIKELY_GAP, _UNLIKELY_GAP = 0.1, 2.5
_SYMBOL_AS_GAP_COST = 12.0
_LITERAL_DIGIT_COST = math.log(10)

_OPENERS, _CLOSERS = "\"'“‘«¿¡([{<#&%*_-", "\"'”’»)]}>.,;:!?…#&%*_-"
_MIN_SPACED_LETTERS = 3
_SPACED_LETTERS_PATTERN = re.compile(r"(?:.[\W_]){2,}.")

# Symbols of the character model. Letters outside a-z map to the last 64 symbols by code point
# modulo 64, so letters from the same alphabet don't collide.
_PLAIN = " " + string.ascii_lowercase
_N_SHARED = 64
_SYMBOLS = _PLAIN + "".join(chr(0xC0 + i) for i in range(_N_SHARED))
_TRIGRAM_SHAPE = (len(_SYMBOLS),) * 3
_N_TRIGRAMS = math.prod(_TRIGRAM_SHAPE)
_WORD_BUCKETS = 1 << 21
_COUNTS_PER_ROW = 1 << 15

CharCandidates = list[tuple[str, float]]


class SpellingCounts(NamedTuple):
    """Counts of symbol ``trigrams``, and of whole ``words`` by hash bucket."""

    trigrams: dict[str, int]
    words: np.ndarray | None = None


def count_spellings(docs: DataFrame) -> SpellingCounts:
    """Count alphabetic words and their space-padded character trigrams across all texts."""

    def count_partition(batches):
        counts = np.zeros(_N_TRIGRAMS + _WORD_BUCKETS, np.int64)
        for block in text_blocks(batches):
            words = split_on_space(block["text"])
            tokens = _normalize_tokens(words.vocabulary)
            freqs = np.bincount(words.codes, minlength=len(tokens)) * _to_numpy_mask(
                pc.utf8_is_alpha(tokens)
            )
            code_points, word_indices = _code_points(tokens)
            symbols = _symbol_indices(code_points)
            trigram_ids = np.ravel_multi_index(
                (symbols[:-2], symbols[1:-1], symbols[2:]), _TRIGRAM_SHAPE
            )
            np.add.at(
                counts,
                trigram_ids,
                freqs[word_indices[1:-1]] * (code_points[1:-1] != ord(" ")),
            )
            buckets = words._replace(vocabulary=tokens).hashes() % _WORD_BUCKETS
            np.add.at(counts, _N_TRIGRAMS + buckets, freqs)
        return _counts_to_batches(counts)

    partial = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "first long, counts binary"
    )
    totals = partial.repartition("first").mapInArrow(
        lambda b: _counts_to_batches(_sum_counts(b)), partial.schema
    )
    trigram_counts, word_counts = np.split(
        _sum_counts(totals.toArrow().to_batches()), [_N_TRIGRAMS]
    )
    seen = np.flatnonzero(trigram_counts)
    trigrams = (
        "".join(_SYMBOLS[i] for i in indices)
        for indices in zip(*np.unravel_index(seen, _TRIGRAM_SHAPE))
    )
    return SpellingCounts(
        dict(zip(trigrams, trigram_counts[seen].tolist())),
        word_counts.astype(np.float32),
    )


def restore_texts(docs: DataFrame, spellings: SpellingCounts) -> DataFrame:
    """Add a ``restored`` column with the deobfuscated text, lowercased and without punctuation."""
    decoder = BroadcastObject(docs.sparkSession, Decoder, *spellings)
    restored = map_texts(lambda texts: decoder.get().restore(texts).joined(), "string")
    return docs.withColumn("restored", restored)


class CharacterModel:
    """Within-word character trigram model with Witten-Bell interpolation."""

    def __init__(self, trigrams: dict[str, int]):
        self._after = defaultdict(Counter)
        for (a, b, c), n in trigrams.items():
            for context in (a + b, b, ""):
                self._after[context][c] += n
            if a == " ":
                self._after[" "][b] += n
                self._after[""][b] += n
        self._totals = {
            context: counts.total() for context, counts in self._after.items()
        }

    def chance(self, context: str, char: str) -> float:
        backoff_prob = self.chance(context[1:], char) if context else 1 / 256
        if context not in self._totals:
            return backoff_prob
        counts = self._after[context]
        return (counts[char] + len(counts) * backoff_prob) / (
            self._totals[context] + len(counts)
        )

    def step(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the next context and transition cost for a letter, space or empty string."""
        if not candidate or context == candidate == " ":
            return context, 0.0
        symbol = _SYMBOLS[_symbol_indices(ord(candidate))]
        next_context = " " if symbol == " " else context[-1] + symbol
        return next_context, -math.log(self.chance(context, symbol))


def build_lattice(token: str) -> Iterator[CharCandidates]:
    """Yield each character's candidates (a letter, space or deletion) with their channel costs."""
    is_spaced = _SPACED_LETTERS_PATTERN.fullmatch(token)
    join_cost, split_cost = (
        (_LIKELY_GAP, _UNLIKELY_GAP) if is_spaced else (_UNLIKELY_GAP, _LIKELY_GAP)
    )
    for i, char in enumerate(token):
        candidates = [
            (letter, _SUBSTITUTION_COST) for letter in LOOKALIKES.get(char, "")
        ]
        if unicodedata.category(char)[0] in "LM":
            candidates.append((char, 0.0))
        elif candidates and not (is_spaced and i % 2):
            candidates.append((" ", _SYMBOL_AS_GAP_COST))
        else:
            candidates += [("", join_cost), (" ", split_cost)]
        if i and token[i - 1] == char:
            is_stretched = char * 3 in token[max(i - 2, 0) : i + 2]
            candidates.append(("", _STRETCHED if is_stretched else _DOUBLED))
        yield candidates


def _literal_cost(token: str) -> float:
    """Return the cost of treating a token without letters as literal digits or symbols."""
    total = 0.0
    for char, candidates in zip(token, build_lattice(token)):
        cost = min(cost for candidate, cost in candidates if not candidate.isalpha())
        total += min(cost, _LITERAL_DIGIT_COST) if char.isdigit() else cost
    return total


class Decoder:
    """Deobfuscates batches of texts, decoding each distinct token once and skipping plain ones."""

    def __init__(self, trigrams: dict[str, int], words: np.ndarray | None = None):
        self._step = functools.lru_cache(1 << 17)(CharacterModel(trigrams).step)
        self._words = words

    def decode(self, token: str) -> str:
        """Return the most likely decoding, which may be the token itself or several words."""
        decoded, cost, channel_cost = self.cheapest_path(token)
        if not any(map(str.isalpha, token)) and _literal_cost(token) <= cost:
            return token
        if self._words is None or decoded == token:
            return decoded
        if token.isalpha():
            return decoded if self._outweighs(decoded, token, channel_cost) else token
        # A one-letter word is indistinguishable from the letters of a spaced-out word after it.
        if token[1:2] == " " and self._outweighs(decoded[1:], decoded, _UNLIKELY_GAP):
            return f"{decoded[0]} {decoded[1:].lstrip()}"
        return decoded

    def cheapest_path(self, token: str) -> tuple[str, float, float]:
        """Return the decoded text, total cost and channel cost of the Viterbi path.

        Paths are linked lists of ``(previous path, candidate, channel cost)`` tuples.
        """
        states = {" ": (0.0, None)}
        for candidates in build_lattice(token):
            states = self._extend(states, candidates)
        cost, path = self._extend(states, [(" ", 0.0)])[" "]
        chars, total_channel_cost = [], 0.0
        while path:
            path, candidate, channel_cost = path
            chars.append(candidate)
            total_channel_cost += channel_cost
        return " ".join("".join(reversed(chars)).split()), cost, total_channel_cost

    def _outweighs(self, word: str, other: str, cost: float) -> bool:
        buckets = [
            xxhash.xxh3_64_intdigest(w.encode()) % _WORD_BUCKETS for w in (word, other)
        ]
        word_count, other_count = self._words[buckets]
        return word_count >= max(other_count, 1) * math.exp(cost)

    def _extend(self, states: dict, candidates: CharCandidates) -> dict:
        next_states = {}
        for context, (path_cost, path) in states.items():
            for candidate, channel_cost in candidates:
                next_context, language_cost = self._step(context, candidate)
                cost = path_cost + channel_cost + language_cost
                if (
                    next_context not in next_states
                    or cost < next_states[next_context][0]
                ):
                    next_states[next_context] = cost, (path, candidate, channel_cost)
        return next_states

    def restore(self, texts: pa.Array) -> Words:
        words = _join_spaced_letters(split_on_space(texts))
        tokens = _normalize_tokens(words.vocabulary)
        needs_decoding = self._may_be_disguised(tokens)
        decoded = pa.array(
            map(self.decode, tokens.filter(needs_decoding).to_pylist()), pa.string()
        )
        return words.rewritten(pc.replace_with_mask(tokens, needs_decoding, decoded))

    def _may_be_disguised(self, tokens: pa.Array) -> np.ndarray:
        """Flag tokens that contain non-letters, mixed scripts or a doubled character."""
        pattern = r"[^\pL\pM]|[a-z]\p{Cyrillic}|\p{Cyrillic}[a-z]"
        mask = _to_numpy_mask(pc.match_substring_regex(tokens, pattern))
        code_points, word_indices = _code_points(tokens)
        mask[word_indices[1:][code_points[1:] == code_points[:-1]]] = True
        return mask


def _symbol_indices(code_points: np.ndarray | int) -> np.ndarray:
    """Map each code point to its index in ``_SYMBOLS``."""
    is_ascii_lower = (code_points >= ord("a")) & (code_points <= ord("z"))
    indices = np.where(
        is_ascii_lower,
        code_points - ord("a") + 1,
        len(_PLAIN) + code_points % _N_SHARED,
    )
    return indices * (code_points != ord(" "))


def _counts_to_batches(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split the counts into chunks so that multiple tasks can sum them in parallel."""
    for start in range(0, len(counts), _COUNTS_PER_ROW):
        if (chunk := counts[start : start + _COUNTS_PER_ROW]).any():
            yield pa.record_batch({"first": [start], "counts": pack(chunk)})


def _sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(_N_TRIGRAMS + _WORD_BUCKETS, np.int64)
    for batch in batches:
        for i, start in enumerate(batch["first"].to_pylist()):
            totals[start : start + _COUNTS_PER_ROW] += unpack(
                batch["counts"].slice(i, 1)
            )[0]
    return totals


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return np.array(flags.to_numpy(zero_copy_only=False))


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    return pc.utf8_ltrim(pc.utf8_rtrim(pc.utf8_lower(tokens), _CLOSERS), _OPENERS)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the space-padded words and the word index of each code point."""
    text = (
        f" {pc.binary_join(to_list_array(words), ' ')[0].as_py()} "
        if len(words)
        else " "
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64), np.append(
        0, word_indices
    )


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of single-character tokens into one token, keeping the spaces."""
    is_single_char = (
        pc.utf8_length(pc.utf8_rtrim(words.vocabulary, _CLOSERS)).to_numpy() <= 1
    )
    positions = np.flatnonzero(is_single_char[words.codes])
    text_indices = words.offsets.searchsorted(positions, "right")
    # This run key is constant across adjacent single-character tokens in the same text.
    _, run_offsets = find_runs(positions - np.arange(len(positions)) + text_indices)
    is_long = np.diff(run_offsets) >= _MIN_SPACED_LETTERS
    starts = positions[run_offsets[:-1]][is_long]
    lengths = np.diff(run_offsets)[is_long]
    letters = words.vocabulary.take(words.codes[ranges(starts, lengths)])
    tokens = pc.binary_join(to_list_array(letters, lengths_to_offsets(lengths)), " ")
    codes = words.codes.copy()
    merged_positions = ranges(starts + 1, lengths - 1)
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    return Words(
        pa.concat_arrays([words.vocabulary, tokens]),
        np.delete(codes, merged_positions),
        words.offsets - merged_positions.searchsorted(words.offsets),
    )
