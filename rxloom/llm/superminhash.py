"""Shingle sets, SuperMinHash signatures, and LSH band keys for bucketing similar texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxloom.llm import arrays
from rxloom.llm.words import NON_WHITESPACE, split_words

_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Batch size that bounds memory use, since each element needs a signature-length permutation.
_ELEMENTS_AT_ONCE = 2**16


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of a batch of texts, sorted within each text."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of hashed ``width``-word shingles.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, NON_WHITESPACE)
    word_counts = words.counts()
    # Zero-pad each text to complete short shingles and keep shingles from spanning two texts.
    padded = np.insert(
        words.vocabulary_hashes()[words.ids], np.repeat(words.bounds[1:], width), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = arrays.mix64(hashes + padded[offset : offset + len(hashes)])
    starts = arrays.lengths_to_bounds(word_counts + width)[:-1]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = [
        arrays.distinct(hashes[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    return ShingleSets(
        np.concatenate(sets),
        arrays.lengths_to_bounds([len(shingles) for shingles in sets]),
    )


def compute_signatures(sets: ShingleSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set, one per row.

    Two signatures match in any given slot with probability equal to the sets' Jaccard similarity.

    Implements Ertl's "SuperMinHash" (2017). Each element assigns the ranks 0 to ``size - 1``, each
    plus a random fraction, to the slots using its own permutation, and each slot keeps its minimum.
    Because an element uses each rank only once, the estimate has lower variance than plain MinHash.
    Ranks are assigned in ascending order, so a set finishes early once no slot can improve.
    Each value packs the rank into its upper 16 bits and the fraction into the rest.
    """
    signatures = np.full((len(sets.bounds) - 1, size), 2**64 - 1, np.uint64)
    all_set_ids = arrays.bounds_to_segment_ids(sets.bounds)
    slots = np.arange(size, dtype=np.min_scalar_type(size - 1))
    for start in range(0, len(sets.hashes), _ELEMENTS_AT_ONCE):
        elements = sets.hashes[start : start + _ELEMENTS_AT_ONCE]
        set_ids = all_set_ids[start : start + _ELEMENTS_AT_ONCE]
        permutations = np.tile(slots, len(elements))
        perm_offsets = np.arange(len(elements)) * size
        active_sets = arrays.distinct(set_ids)
        for rank in range(size):
            # One step of a Fisher-Yates shuffle, seeded by the element.
            random_bits = arrays.mix64(
                elements + np.uint64((rank + 1) * _GOLDEN_RATIO % 2**64)
            )
            swap_indices = (
                perm_offsets
                + rank
                + (random_bits % np.uint64(size - rank)).view(np.int64)
            )
            slot = permutations[swap_indices]
            permutations[swap_indices] = permutations[perm_offsets + rank]
            value = np.uint64(rank << 48) | random_bits >> np.uint64(16)
            np.minimum.at(signatures.ravel(), set_ids * size + slot, value)

            can_improve = signatures[active_sets].max(axis=1) >> np.uint64(48) > rank
            if not can_improve.any():
                break
            if not can_improve.all():
                active_sets = active_sets[can_improve]
                is_active = np.isin(set_ids, active_sets)
                elements = elements[is_active]
                set_ids = set_ids[is_active]
                perm_offsets = perm_offsets[is_active]
    return signatures


def choose_rows_per_band(
    size: int, similarity: float, max_false_negative_rate: float
) -> int:
    """Return the largest band size that meets ``max_false_negative_rate`` at ``similarity``."""
    for rows in range(size, 0, -1):
        if (1 - similarity**rows) ** (size // rows) <= max_false_negative_rate:
            return rows
    raise ValueError(
        f"a signature of {size} values is too short for a similarity of {similarity}"
    )


def compute_band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """Hash each signature's bands of ``rows`` values into LSH keys, seeded by band number."""
    n_bands = values.shape[1] // rows
    keys = arrays.mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(rows):
        keys = arrays.mix64(keys + values[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)
