"""Byte-level BPE encoder that runs in linear time by searching for the final tokens directly.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that encoding the pair's bytes yields the same two tokens (van Antwerpen and
Neubeck, "So many tokens, so little time"). The encoder greedily takes the longest matching token.
If the pair is incompatible, it tries shorter tokens or backtracks to the previous one.

Bytes are stored as Latin-1 strings, one character per byte, for the Aho-Corasick automaton.
"""

import base64
import functools
import math
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from haulwatch.llm.frames import with_fields
from haulwatch.llm.ragged import to_list_array, lengths_to_offsets
from haulwatch.llm.tasks import BroadcastObject, map_texts

# Pre-tokenization regex. It splits text into pieces, and merges never cross a piece boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters, followed by the numbers, added to Unicode after version 16.0.
# The regex package recognizes them, but tiktoken splits them as unassigned code points.
_NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_PATTERN = (
    "[" + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CHARACTERS).split()) + "]"
)
_NONCHARACTER = "\uffff"

CACHE_BYTES = 160 << 20
_BYTES_PER_CACHE_ENTRY = 140
# Texts are encoded one at a time, so larger blocks would use more memory with no speedup.
_BLOCK_BYTES = 512 << 10


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    memo_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column. Null or empty text yields no tokens.

    Special token strings are encoded as ordinary text. No shuffle is required. Each Python worker
    caches up to ``memo_bytes``, which trades memory for speed without affecting the output.
    """
    codec = _share_codec(docs, ranks, pattern, memo_bytes)
    token_ids = map_texts(
        lambda texts: codec.get().encode(texts), "array<int>", _BLOCK_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into binary ``decoded``; null for a null list or a null/unknown id."""
    codec = _share_codec(df, ranks)

    def to_bytes(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn("decoded", arrow_udf(to_bytes, "binary")("token_ids"))


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode` in a single Python UDF."""
    codec = _share_codec(docs, ranks, pattern)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        encode_and_decode, "token_ids array<int>, decoded binary", _BLOCK_BYTES
    )
    return with_fields(docs, result)


def _share_codec(
    df: DataFrame, ranks: dict[bytes, int], *codec_args
) -> BroadcastObject:
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return BroadcastObject(df.sparkSession, Codec, ranks, *codec_args)


class _MergeStep(NamedTuple):
    """A token's next merge rank (infinity if none) and its first and last parts before merging."""

    rank: float
    head: str
    tail: str


class Codec:
    """Batch encoder and decoder for a vocabulary in which each token's rank is also its id."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        memo_bytes: int = CACHE_BYTES,
    ):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._max_length = max(map(len, self._ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )
        self._merges = functools.cache(self._merge_steps)
        self._followers = _BoundedCache(self._longest_compatible, memo_bytes * 2 // 5)
        self._pieces = _BoundedCache(self._encode_piece, memo_bytes * 3 // 5)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in self._cut(texts)
        ]
        ids = np.frombuffer(b"".join(encoded), np.intc)
        return to_list_array(
            ids, lengths_to_offsets([len(buf) // ids.itemsize for buf in encoded])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        token_lists = to_list_array(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(token_lists, b""), None)

    def _cut(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text, masking characters newer than Unicode 16.0 while matching."""
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_PATTERN)
        for text, needs_mask in zip(texts.to_pylist(), has_newer_chars.to_pylist()):
            if needs_mask:
                masked = pc.replace_substring_regex(
                    text, _NEWER_PATTERN, _NONCHARACTER
                ).as_py()
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                yield self._pattern.findall(text, concurrent=False)

    def _encode_piece(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._backtrack(latin1_piece)
        )
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _backtrack(self, piece: str) -> list[str]:
        """Find the unique compatible token sequence for ``piece`` by backtracking.

        At most one compatible sequence reaches each position, so a dead end is never revisited.
        """
        longest_prefix = self._automaton.longest_prefix
        next_token_cache = self._followers
        tokens, dead_ends, pos = [""], set(), 0
        match = piece[: longest_prefix(piece[: self._max_length])]
        while True:
            token = next_token_cache[tokens[-1], match]
            if not token:
                dead_ends.add(pos)
                pos -= len(tokens[-1])
                match = tokens.pop()[:-1]
            elif pos + len(token) in dead_ends:
                match = token[:-1]
            else:
                tokens.append(token)
                pos += len(token)
                if not (lookahead := piece[pos : pos + self._max_length]):
                    return tokens[1:]
                match = lookahead[: longest_prefix(lookahead)]

    def _longest_compatible(self, pair: tuple[str, str]) -> str:
        """Return the match's longest prefix token compatible with the previous token, or ``""``."""
        prev_token, match = pair
        while match and not (
            match in self._ranks and self._stay_apart(prev_token, match)
        ):
            match = match[:-1]
        return match

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``right`` can follow ``left``, which is empty at the start of a piece.

        Replays both tokens' merges in rank order to detect a merge across their boundary.
        """
        right_steps = self._merges(right)
        if right_steps[-1].head != right:
            return False
        if not left:
            return True
        left_steps, i, j = self._merges(left), 0, 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = left_steps[i], right_steps[j]
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _merge_steps(self, token: str) -> list[_MergeStep]:
        """Return the merge steps for a token's bytes, lowest rank first and leftmost on ties."""
        parts, steps = list(token), []
        while True:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in pairwise(parts)]
            min_rank = min(ranks, default=math.inf)
            steps.append(_MergeStep(min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return steps
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class _BoundedCache(dict):
    """Memoization cache that is cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(self, function: Callable, max_bytes: int):
        self._function = function
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key):
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._function(key)
        self._bytes += _BYTES_PER_CACHE_ENTRY + len(key) + len(value)
        return value
