"""Find all periodic runs with at least three repetitions using string synchronizing sets.

At scale ``s``, a position is synchronizing if the first or last of the ``s + 1`` consecutive
windows of length ``s`` starting there has the minimum hash (Kempa and Kociumaka, "String
synchronizing sets", 2019). This depends only on the position's context, the next ``2 s`` symbols,
so identical substrings select the same positions. Highly periodic windows (period at most
``s / 3``) are excluded because they would all tie.

For a run with a period in ``[1.5 s, 3 s)``, the first two periods are not highly periodic, so they
contain a full synchronizing context, which recurs one period later. Pairs of equal contexts at
these distances therefore produce a candidate for every run, and the scale doubles until all
periods are covered. Periods too short for the initial scale are found by comparing nearby symbols.
At each scale, the runs found so far identify the highly periodic regions.

Hashes only generate candidates. Every run is verified against the symbols, so the result is exact.
"""

from itertools import count

import numpy as np

from rxloom.llm import arrays

INITIAL_SCALE = 4
MIN_REPEATS = 3

_SENTINEL_HASH = np.uint64(2**64 - 1)


def find_runs(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one (start, stop, smallest period) row per run, sorted by start and period.

    ``symbols`` holds concatenated sequences delimited by ``bounds`` and must be non-negative.
    """
    # Surround each sequence with unique sentinels so matches stop at its boundaries.
    padded = np.insert(symbols.astype(np.int64), bounds, -1 - np.arange(len(bounds)))
    runs = find_short_period_runs(padded, INITIAL_SCALE * 3 // 2)
    hashes = arrays.mix64(padded.view(np.uint64))
    scale = 1
    while MIN_REPEATS * scale * 3 // 2 <= np.diff(bounds).max(initial=0):
        contexts = arrays.mix64(
            hashes[:-scale] * np.uint64(3) + hashes[scale:] + np.uint64(scale)
        )
        if scale >= INITIAL_SCALE:
            positions = build_synchronizing_set(hashes, scale, runs)
            candidates = _find_equal_context_pairs(
                positions, contexts[positions], scale * 3 // 2, scale * 3
            )
            runs = np.concatenate([runs, _extend_candidate_runs(padded, *candidates)])
        hashes, scale = contexts, scale * 2

    # Deduplicate, since a long run is also detected at multiples of its period.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[arrays.find_run_starts(runs[:, 0], runs[:, 1])]
    runs[:, :2] -= np.searchsorted(bounds + np.arange(len(bounds)), runs[:, :1])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_short_period_runs(symbols: np.ndarray, limit: int) -> np.ndarray:
    """Find runs with a period below ``limit`` by comparing nearby symbols directly."""
    runs = []
    for period in range(1, limit):
        is_match = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, stops = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
        runs.append(
            _filter_by_min_repeats(starts, stops + period, np.full(len(starts), period))
        )
    return np.concatenate(runs)


def build_synchronizing_set(
    hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Return the synchronizing positions, given the window hashes and shorter-period runs."""
    starts, stops, periods = runs.T
    is_region = (3 * periods <= scale) & (stops - starts >= scale)
    is_periodic = arrays.range_coverage_mask(
        starts[is_region], stops[is_region] - scale + 1, len(hashes)
    )
    ranks = np.where(is_periodic, _SENTINEL_HASH, hashes >> np.uint64(1))
    min_ranks = arrays.sliding_minimum(ranks, scale + 1)
    is_endpoint_min = (min_ranks == ranks[:-scale]) | (min_ranks == ranks[scale:])
    return np.flatnonzero(is_endpoint_min & (min_ranks != _SENTINEL_HASH))


def _find_equal_context_pairs(
    positions: np.ndarray, contexts: np.ndarray, min_distance: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first position and distance of each pair of equal contexts.

    Only distances in ``[min_distance, limit)`` are included. A context that is not highly periodic
    occurs at most nine times within that limit.
    """
    order = np.argsort(contexts, kind="stable")
    positions = positions[order]
    contexts = contexts[order]
    first_positions, distances = [], []
    for lag in count(1):
        gaps = positions[lag:] - positions[:-lag]
        is_nearby_match = (contexts[lag:] == contexts[:-lag]) & (gaps < limit)
        pair_indices = np.flatnonzero(is_nearby_match & (gaps >= min_distance))
        first_positions.append(positions[pair_indices])
        distances.append(gaps[pair_indices])
        if not is_nearby_match.any():
            return np.concatenate(first_positions), np.concatenate(distances)


def _extend_candidate_runs(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend candidates in both directions into maximal runs, deduplicated by start and period."""
    backward_lengths = _compute_match_lengths(
        symbols, positions - 1, periods, -1, periods
    )
    # A candidate that matches a full period backward duplicates the one a period earlier.
    candidates = np.column_stack([positions - backward_lengths, periods])[
        backward_lengths < periods
    ]
    starts, periods = np.unique(candidates, axis=0).T
    forward_lengths = _compute_match_lengths(
        symbols, starts, periods, 1, np.full(len(starts), len(symbols))
    )
    return _filter_by_min_repeats(starts, starts + forward_lengths + periods, periods)


def _compute_match_lengths(
    symbols: np.ndarray,
    positions: np.ndarray,
    periods: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count the consecutive symbols from each position that match those one period later.

    Each scan stops at a mismatch or after the stride that reaches its limit.
    """
    match_lengths = np.zeros(len(positions), np.int64)
    active, stride = np.arange(len(positions)), 8
    while len(active):
        indices = positions[active, None] + direction * (
            match_lengths[active, None] + np.arange(stride)
        )
        shifted_indices = indices + periods[active, None]
        is_mismatch = symbols.take(indices, mode="clip") != symbols.take(
            shifted_indices, mode="clip"
        )
        has_mismatch = is_mismatch.any(axis=1)
        match_lengths[active] += np.where(
            has_mismatch, is_mismatch.argmax(axis=1), stride
        )
        active = active[~has_mismatch & (match_lengths[active] < limits[active])]
        stride = stride * 2
    return match_lengths


def _filter_by_min_repeats(
    starts: np.ndarray, stops: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return np.column_stack([starts, stops, periods])[
        stops - starts >= MIN_REPEATS * periods
    ]
