"""Vectorized word tokenization for batches of texts, without creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxloom.llm.arrays import (
    lengths_to_bounds,
    unflatten_bytes,
    flatten_bytes,
    bounds_to_segment_ids,
)


def _build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Tokenization modes. A word is a maximal run of bytes of the same nonzero class. All non-ASCII
# characters count as letters, so splitting on bytes is equivalent to splitting on characters.
_LETTER_OR_DIGIT = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = _build_byte_classes(_LETTER_OR_DIGIT)
NON_WHITESPACE = _build_byte_classes(_NOT_SPACE)
WORDS_AND_PUNCTUATION = _build_byte_classes(_LETTER_OR_DIGIT, _NOT_SPACE)

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return bounds_to_segment_ids(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def coded_as(self, terms: pa.Array) -> np.ndarray:
        """Return each word's index in ``terms``, or -1 if it is not found."""
        return pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy()[self.ids]


def find_word_spans(
    data: bytes, bounds: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each word in a buffer of concatenated texts."""
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[run_bounds[:-1]] != 0)
    starts = run_bounds[word_runs]
    return starts, run_bounds[word_runs + 1] - starts


def split_words(texts: pa.Array, byte_classes: bytes) -> TokenizedTexts:
    """Tokenize full texts into ASCII-lowercased words. A null text yields no words."""
    data, bounds = flatten_bytes(texts)
    starts, lengths = find_word_spans(data, bounds, byte_classes)
    separators = bytes(byte for byte in range(256) if not byte_classes[byte])
    words = unflatten_bytes(
        data.translate(_LOWERCASE_TABLE, separators), lengths_to_bounds(lengths)
    )
    words = words.dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, bounds)
    )
