"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for many short strings.

Implements the column-wise construction of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
construction for next-generation sequencing datasets" (2012). Step ``j`` inserts the suffix of
length ``j`` of every string into the sorted suffixes. Only two values are stored per suffix: the
preceding symbol (the BWT) and the length of the prefix it shares with the previous suffix (the
LCP). Both are stored in one file, which each step reads and rewrites sequentially.
"""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from rxloom.llm.arrays import lengths_to_bounds

# Number of suffixes that a step holds in memory at once.
BLOCK_SUFFIXES = 2**18

# Sentinel symbol preceding each string. Byte values map to symbols from 1, preserving their order.
START = 0


class BurrowsWheelerTransform(NamedTuple):
    """BWT and LCP arrays with one entry per sorted suffix, starting with the empty suffixes."""

    bwt: np.ndarray
    lcp: np.ndarray


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one step, in ascending order."""

    strings: np.ndarray
    places: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray


def build_transform(
    data: bytes,
    bounds: np.ndarray,
    limit: int,
    fs: FileSystem,
    block_size: int = BLOCK_SUFFIXES,
) -> BurrowsWheelerTransform:
    """Build the transform of the strings delimited by ``bounds``, capping LCP values at ``limit``.

    Ties between equal suffixes are broken by string index. Intermediate files are written to a
    temporary directory on ``fs``, which is deleted afterwards.
    """
    byte_values = np.frombuffer(data, np.uint8)
    byte_to_symbol = np.cumsum(np.bincount(byte_values, minlength=256) > 0)
    alphabet_size = int(byte_to_symbol[-1]) + 1
    field_dtype = np.min_scalar_type(max(alphabet_size, limit))
    entry_dtype = np.dtype(
        [(name, field_dtype) for name in BurrowsWheelerTransform._fields]
    )
    symbols = np.insert(
        byte_to_symbol.astype(field_dtype)[byte_values], bounds[:-1], START
    )
    string_ids = np.arange(len(bounds) - 1)
    last_positions = bounds[1:] + string_ids

    temp_dir = uuid4().hex
    fs.create_dir(temp_dir)
    try:
        fs.open_output_stream(f"{temp_dir}/0").close()
        column = _SuffixColumn(
            string_ids, string_ids, np.zeros_like(string_ids), np.zeros_like(string_ids)
        )
        suffix_length = size = 0
        while len(column.strings):
            prev_symbols = symbols[last_positions[column.strings] - suffix_length]
            size += len(prev_symbols)
            scanner = _InsertionScanner(len(prev_symbols), alphabet_size, limit)
            with (
                fs.open_input_stream(f"{temp_dir}/{suffix_length}") as source,
                fs.open_output_stream(f"{temp_dir}/{suffix_length + 1}") as target,
            ):
                for merged, is_new in _merge_blocks(
                    source, entry_dtype, column, prev_symbols, size, block_size
                ):
                    target.write(merged.view(np.uint8))
                    scanner.read(_fields(merged), is_new)
            fs.delete_file(f"{temp_dir}/{suffix_length}")
            column = scanner.next_column(column.strings, prev_symbols, len(string_ids))
            suffix_length += 1
        with fs.open_input_stream(f"{temp_dir}/{suffix_length}") as source:
            return _fields(np.frombuffer(source.read(), entry_dtype))
    finally:
        fs.delete_dir(temp_dir)


def compute_repeat_lengths(
    transform: BurrowsWheelerTransform, bounds: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each byte of each string.

    A suffix's longest match is one of its two neighbours in sorted order. Each string's suffixes
    are located by following the last-to-first (LF) mapping backwards from the end of the string.
    """
    bwt, lcp = transform
    max_lcp = lcp.copy()
    np.maximum(max_lcp[:-1], lcp[1:], out=max_lcp[:-1])
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)

    repeat_lengths = np.zeros(bounds[-1], lcp.dtype)
    suffix_ranks = np.arange(len(bounds) - 1)
    starts = bounds[1:]
    while len(suffix_ranks):
        is_active = bwt[suffix_ranks] != START
        suffix_ranks = lf_mapping[suffix_ranks[is_active]]
        starts = starts[is_active] - 1
        repeat_lengths[starts] = max_lcp[suffix_ranks]
    return repeat_lengths


def _merge_blocks(
    source: NativeFile,
    entry_dtype: np.dtype,
    column: _SuffixColumn,
    symbols: np.ndarray,
    size: int,
    block_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ``column`` into the stored entries, yielding each block and a mask of new entries."""
    for start in range(0, size, block_size):
        stop = min(start + block_size, size)
        new_slice = slice(*np.searchsorted(column.places, [start, stop]))
        prev_slice = slice(*np.searchsorted(column.places, [start - 1, stop - 1]))
        positions = column.places[new_slice] - start
        is_existing = np.ones(stop - start, bool)
        is_existing[positions] = False
        # Copying entries as packed integers is much faster than copying them field by field.
        packed = np.empty(stop - start, f"u{entry_dtype.itemsize}")
        stored_bytes = source.read(
            (len(packed) - len(positions)) * entry_dtype.itemsize
        )
        packed[is_existing] = np.frombuffer(stored_bytes, packed.dtype)
        merged = packed.view(entry_dtype)
        merged["bwt"][positions] = symbols[new_slice]
        merged["lcp"][positions] = column.with_previous[new_slice]
        merged["lcp"][column.places[prev_slice] + 1 - start] = column.with_next[
            prev_slice
        ]
        yield merged, ~is_existing


class _InsertionScanner:
    """Computes the next step's insertion positions while streaming the current step's entries.

    A suffix extended by symbol ``c`` has the same rank among suffixes starting with ``c`` as that
    ``c`` has among its occurrences in the BWT. Its neighbours extend the suffixes at the previous
    and next ``c``, and its LCP with each is one plus the minimum LCP over the range between them.
    """

    def __init__(self, size: int, alphabet_size: int, limit: int):
        self._limit = limit
        self._done = 0
        # State per new entry. The extra last slot absorbs writes when no entry is pending.
        self._rank = np.zeros(size, np.int64)
        self._to_previous = np.zeros(size, np.int64)
        self._to_next = np.full(size + 1, -1)
        # State per symbol: count, minimum LCP since its last occurrence, and any new entry there.
        self._seen = np.zeros(alphabet_size, np.int64)
        self._since = np.full(alphabet_size, -1)
        self._waiting = np.full(alphabet_size, -1)

    def read(self, block: BurrowsWheelerTransform, is_new: np.ndarray) -> None:
        order = np.argsort(block.bwt, kind="stable")
        alphabet = np.arange(len(self._seen) + 1, dtype=block.bwt.dtype)
        bucket_starts = np.searchsorted(block.bwt, alphabet, sorter=order)
        lcp = np.append(block.lcp, block.lcp.dtype.type(self._limit))

        block_symbols = np.flatnonzero(np.diff(bucket_starts))
        head_minima = _range_minima(
            lcp, np.zeros_like(block_symbols), order[bucket_starts[block_symbols]] + 1
        )
        self._to_next[self._waiting[block_symbols]] = np.minimum(
            self._since[block_symbols], head_minima
        )
        self._waiting[block_symbols] = -1

        ranks = np.flatnonzero(is_new.take(order))
        positions = order[ranks]
        symbols = block.bwt[positions].astype(np.int64)
        entry_ids = np.empty_like(positions)
        entry_ids[np.argsort(positions)] = self._done + np.arange(len(positions))
        self._rank[entry_ids] = self._seen[symbols] + ranks - bucket_starts[symbols]

        is_first = ranks == bucket_starts[symbols]
        is_last = ranks + 1 == bucket_starts[symbols + 1]
        prev_lcp = _range_minima(
            lcp, np.where(is_first, 0, order[ranks - 1] + 1), positions + 1
        )
        prev_lcp[is_first] = np.minimum(
            prev_lcp[is_first], self._since[symbols[is_first]]
        )
        self._to_previous[entry_ids] = prev_lcp
        next_lcp = _range_minima(
            lcp, positions[~is_last] + 1, order[ranks[~is_last] + 1] + 1
        )
        self._to_next[entry_ids[~is_last]] = next_lcp
        self._waiting[symbols[is_last]] = entry_ids[is_last]

        tail_starts = order[bucket_starts[block_symbols + 1] - 1] + 1
        self._since = np.minimum(self._since, lcp.min())
        self._since[block_symbols] = _range_minima(
            lcp, tail_starts, np.full_like(block_symbols, len(order))
        )
        self._seen += np.diff(bucket_starts)
        self._done += len(positions)

    def next_column(
        self, string_ids: np.ndarray, symbols: np.ndarray, n_strings: int
    ) -> _SuffixColumn:
        bucket_starts = (
            n_strings + lengths_to_bounds(self._seen)[symbols] - self._seen[START]
        )
        positions = bucket_starts + self._rank
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == START) :]
        lcps = (
            np.minimum(lcp[order] + 1, self._limit)
            for lcp in (self._to_previous, self._to_next)
        )
        return _SuffixColumn(string_ids[order], positions[order], *lcps)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. An empty range returns the value at its start."""
    # reduceat also reduces from each stop to the next start; descending order avoids that work.
    descending_order = np.argsort(starts)[::-1]
    bounds = np.column_stack(
        [starts[descending_order], stops[descending_order]]
    ).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[descending_order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _fields(entries: np.ndarray) -> BurrowsWheelerTransform:
    return BurrowsWheelerTransform(
        *(entries[name].copy() for name in BurrowsWheelerTransform._fields)
    )
