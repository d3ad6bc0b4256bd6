"""Character-level word features: hashed affixes and character n-grams."""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersync.llm import arrays

MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3

# Distinct odd multipliers, so the same letters hash differently as an n-gram, prefix or suffix.
_NGRAM = 0x9E3779B97F4A7C15
_PREFIX = 0xC2B2AE3D27D4EB4F
_SUFFIX = 0x165667B19E3779F9


class NormalisedWords:
    """The words in a batch of texts, lowercased and stripped of non-letter characters.

    ``offsets`` and ``codes`` list the words that contain a letter, and ``positions`` gives each
    one's index among all words of its text. Codes index a vocabulary of ``n_kinds`` distinct words.
    """

    def __init__(self, texts: pa.StringArray):
        words = arrays.split_words(texts)
        lower_vocab = pc.utf8_lower(words.vocabulary)
        utf32_bytes = (
            arrays.utf8_bytes(lower_vocab)[1].tobytes().decode().encode("utf-32-le")
        )
        codepoints = np.frombuffer(utf32_bytes, "<u4")
        is_letter = _letter_table()[codepoints]
        codepoint_offsets = arrays.sizes_to_offsets(
            pc.utf8_length(lower_vocab).to_numpy()
        )
        self._letter_offsets = arrays.filter_offsets(codepoint_offsets, is_letter)
        self._letters = codepoints[is_letter].astype(np.uint64)
        has_letter = (np.diff(self._letter_offsets) > 0)[words.codes]
        self.n_kinds = len(lower_vocab)
        self.offsets = arrays.filter_offsets(words.offsets, has_letter)
        self.codes = words.codes[has_letter]
        self.positions = arrays.positions_in_list(words.offsets)[has_letter]

    def identities(self) -> np.ndarray:
        """Return a 64-bit hash of the letters of each vocabulary word."""
        positions = arrays.positions_in_list(self._letter_offsets).astype(np.uint64)
        letter_hashes = arrays.mix64(positions << 32 | self._letters)
        return arrays.list_sums(self._letter_offsets, letter_hashes).view(np.int64)

    def features(self, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word codes and their feature indices below ``2 ** bits``, per feature template."""
        starts = self._letter_offsets[:-1]
        ends = self._letter_offsets[1:]
        word_codes = arrays.parent_indices(self._letter_offsets)
        remaining = ends[word_codes] - np.arange(len(word_codes))
        ngram_hashes = np.zeros_like(self._letters)

        def hash_features(selection: np.ndarray, multiplier: int) -> np.ndarray:
            return (ngram_hashes[selection] * multiplier >> (64 - bits)).view(np.int64)

        for width in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = arrays.mix64(
                ngram_hashes + np.roll(self._letters, 1 - width)
            )
            eligible_codes = np.flatnonzero(ends - starts >= width)
            yield eligible_codes, hash_features(starts[eligible_codes], _PREFIX)
            yield eligible_codes, hash_features(ends[eligible_codes] - width, _SUFFIX)
            if width <= MAX_NGRAM_LENGTH:
                fits_in_word = remaining >= width
                yield word_codes[fits_in_word], hash_features(fits_in_word, _NGRAM)


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
