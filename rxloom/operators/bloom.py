"""Bloom filters that drop non-matching rows before a join's shuffle.

Spark injects a runtime Bloom filter only when the other side is a small, filtered scan, and only
if the settings at execution time allow it. This filter is an explicit part of the DataFrame's
plan. Each key sets one bit in every word of a single block (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). The filter is therefore a table of blocks, built
with one aggregation and probed with one broadcast join, using ten bits per key.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.operators.joins import BROADCAST_MAX_ROWS
from rxloom.sources.scratch import materialize

# The false positive rate is about 1% at the default size and one in three at the minimum.
BITS_PER_KEY = 10
MIN_BITS_PER_KEY = 4

# Session config: maximum size in bytes of a filter's bit array on the driver and each executor.
FILTER_BYTES_SETTING = "spark.rxloom.bloomFilterBytes"
DEFAULT_FILTER_BYTES = 2**28

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def selective_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left_semi"] = "inner",
) -> DataFrame:
    """Join wide ``rows`` to a narrow, selective lookup, pruning unmatched rows before any shuffle.

    ``lookup`` is materialized eagerly and broadcast if small. Otherwise, a Bloom filter of its
    keys is broadcast to prefilter ``rows``.
    """
    lookup = materialize(lookup)
    if (size := lookup.count()) <= BROADCAST_MAX_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return apply_bloom_filter(rows, lookup.select(*keys), size).join(
        lookup, list(keys), how
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, plus some false positives.

    ``size`` is the approximate number of keys. If the largest allowed filter would be too small
    to be selective, ``rows`` is returned unfiltered.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        raise TypeError(f"equal keys hash alike only if both tables have {keys.dtypes}")
    max_bytes = int(
        rows.sparkSession.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    )
    if size * MIN_BITS_PER_KEY > max_bytes * 8:
        return rows
    n_blocks = max(min(size * BITS_PER_KEY, max_bytes * 8) // _BLOCK_BITS, 1)
    block_id = F.pmod(F.xxhash64(*keys.columns), n_blocks)
    masks = _compute_bit_masks(keys.columns)
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    blocks = keys.groupBy(block_id.alias("_block")).agg(*word_aggs)
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return rows.join(
        F.broadcast(blocks), (block_id == F.col("_block")) & all_bits_set, "left_semi"
    )


def _compute_bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word of a block, derived from a second hash."""
    hash_expr = f"xxhash64(1, {', '.join(f'`{name}`' for name in key)})"
    return {
        f"_word_{index}": F.expr(
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"
        )
        for index in range(_WORDS_PER_BLOCK)
    }
