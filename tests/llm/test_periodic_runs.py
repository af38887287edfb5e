"""Compare periodic run detection with a brute-force search. All texts are synthetic."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxloom.llm import arrays, synchronizing
from rxloom.llm.jobs import run_report
from rxloom.llm.periodic_runs import collapse_runs
from tests.llm.support import (
    BETWEEN_SPACES,
    texts_by_id,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.support import executed_plan, create_df, to_sorted_tuples


def brute_force_runs(
    words: list, min_words: int = 0, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each run by checking every period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.flatnonzero(
            np.r_[True, symbols[period:] != symbols[:-period], True]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(breaks[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def kept_words(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def expected_report_row(doc_id: int, words: list[str]) -> tuple:
    runs = brute_force_runs(words, 24)
    most_repeated = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    run_stats = (
        (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
        if most_repeated
        else (None,) * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        kept_words(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def random_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested, randomly truncated repeats, using a small alphabet so that runs overlap."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 4))]
    pattern = random_nested_repeats(rng, depth - 1) + random_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (pattern * 6)[: rng.randint(len(pattern), 5 * len(pattern))][:1500]


def assert_finds_all_runs(sequences: list[list[int]]) -> None:
    bounds = arrays.lengths_to_bounds([len(sequence) for sequence in sequences])
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    assert synchronizing.find_runs(symbols, bounds).tolist() == [
        [offset + start, offset + start + length, period]
        for offset, sequence in zip(bounds, sequences)
        for start, length, period in brute_force_runs(sequence)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=80), max_size=4))
def test_finds_all_runs_in_short_sequences(sequences):
    assert_finds_all_runs(sequences)


@pytest.mark.parametrize("seed", range(40))
def test_finds_nested_and_overlapping_runs(seed):
    rng = random.Random(seed)
    assert_finds_all_runs(
        [random_nested_repeats(rng, rng.randint(1, 5)) for _ in range(6)]
    )


def test_finds_every_period_at_exactly_three_repeats_including_near_constant_patterns():
    for period in range(1, 200):
        patterns = (
            list(range(period)),
            [0] * (period - 1) + [1],
            [1] + [0] * (period - 1),
        )
        assert_finds_all_runs(
            [
                (pattern * 3)[: 3 * period - trim]
                for pattern in patterns
                for trim in (0, 1)
            ]
        )


def test_finds_runs_at_every_scale_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 4000:
        previous, word = word, word + previous
    assert_finds_all_runs([word])


def test_synchronizing_set_is_sparse_and_locally_consistent():
    hashes = np.tile(
        np.random.default_rng(1).integers(2**63, size=5000).astype(np.uint64), 2
    )
    positions = synchronizing.build_synchronizing_set(
        hashes, 32, np.empty((0, 3), np.int64)
    )
    assert np.diff(positions).max() <= 32 and len(positions) < 3 * len(hashes) / 32
    assert (positions[positions < 5000 - 32] + 5000).tolist() == positions[
        positions >= 5000
    ].tolist()
    nonperiodic_positions = synchronizing.build_synchronizing_set(
        hashes, 32, np.array([[100, 900, 2]])
    )
    assert not [
        position for position in nonperiodic_positions if 100 <= position <= 900 - 64
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    nested_repeats = (
        " ".join(map(str, random_nested_repeats(rng, 4))) for _ in range(30)
    )
    page = random_text(rng, 700)
    edge_cases = "Ja ja " * 12, "ja " * 23, "\tja\n" * 24, "é\u00a0è " * 30 + "end "
    tied_runs = "a b " * 15 + "c d " * 15
    return with_edge_case_rows(
        [
            *nested_repeats,
            f"intro {page} {page} {page} outro",
            *edge_cases,
            tied_runs,
            page,
        ]
    )


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (5, 4)])
def test_collapse_runs_removes_only_repeated_periods(
    spark, rows, min_words, min_repeats
):
    results = collapse_runs(
        create_documents_df(spark, rows), min_words, min_repeats
    ).collect()
    texts = texts_by_id(rows)
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        words = re.findall(BETWEEN_SPACES, texts[row.doc_id])
        runs = brute_force_runs(words, min_words, min_repeats)
        expected_words = kept_words(words, runs)
        assert [tuple(run) for run in row.runs] == runs
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert re.findall(BETWEEN_SPACES, row.text) == expected_words
        assert runs or row.text == texts[row.doc_id]


def test_report_selects_first_run_with_most_repeats(spark, rows):
    expected = [
        expected_report_row(n, re.findall(BETWEEN_SPACES, text))
        for n, text in texts_by_id(rows).items()
    ]
    assert to_sorted_tuples(run_report(create_documents_df(spark, rows))) == sorted(
        expected
    )


def test_processes_long_text_without_truncation_or_shuffle(spark):
    page = random_text(random.Random(2), 60_000)
    text = f"first\n{page} {page} {page}\n\n{'no ' * 200_000}last"
    result_df = collapse_runs(create_df(spark, "doc_id long, text string", [(1, text)]))
    (row,) = result_df.collect()
    assert [tuple(run) for run in row.runs] == [
        (1, 180_000, 60_000),
        (180_001, 200_000, 1),
    ]
    assert row.text == f"first\n{page}\n\nno last"
    assert "Exchange" not in executed_plan(result_df)


def test_handles_empty_input_and_rejects_min_repeats_below_three(spark):
    assert run_report(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 repeats"):
        collapse_runs(create_documents_df(spark, []), min_repeats=2)
