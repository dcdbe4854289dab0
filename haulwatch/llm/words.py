"""Batch tokenization, dictionary-encoded so that each distinct word is processed once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haulwatch.llm.ragged import to_list_array, lengths_to_offsets, ranges


class Words(NamedTuple):
    """Tokenized texts, where text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each vocabulary word."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = map(xxhash.xxh3_64_intdigest, word_bytes)
        return np.fromiter(digests, np.uint64, len(word_bytes)).view(np.int64)

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary word with the zero or more words of its replacement text."""
        tokens = split_on_space(replacements)
        lengths = tokens.lengths[self.codes]
        codes = tokens.codes[ranges(tokens.offsets[self.codes], lengths)]
        return Words(
            tokens.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes), self.offsets), " "
        )


def split_on_space(texts: pa.Array) -> Words:
    """Split the texts on whitespace, dropping empty tokens."""
    token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = token_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def strip_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each run of non-alphanumeric characters with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+", " ")


def split_terms(texts: pa.Array) -> Words:
    """Tokenize the texts into lowercase alphanumeric terms."""
    words = split_on_space(texts)
    return words.rewritten(strip_punctuation(words.vocabulary))
