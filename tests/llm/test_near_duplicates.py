import random
from itertools import combinations

import numpy as np
import pytest

from rxloom.llm import arrays, superminhash
from rxloom.llm.near_duplicates import near_duplicates
from rxloom.llm.superminhash import (
    ShingleSets,
    choose_rows_per_band,
    compute_signatures,
)
from tests.llm.support import (
    BETWEEN_SPACES,
    texts_by_id,
    connected_components,
    create_documents_df,
    random_text,
    with_edge_case_rows,
    tokenize,
)
from tests.support import to_sorted_tuples


def to_shingle_sets(*sets: np.ndarray) -> ShingleSets:
    return ShingleSets(
        np.concatenate(sets),
        arrays.lengths_to_bounds([len(shingles) for shingles in sets]),
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def brute_force_near_duplicates(rows, width: int, percent: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts_by_id(rows).items():
        tokens = tokenize(text, BETWEEN_SPACES)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + width]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)
    ]
    components = connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in shingle_sets
    )


def test_early_termination_preserves_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    sets = [rng.integers(2**64, size=n, dtype=np.uint64) for n in (1, 2, 9, 0, 70, 500)]
    for signature, elements in zip(
        compute_signatures(to_shingle_sets(*sets), 32), sets
    ):
        # A singleton set cannot terminate early because its element must assign every rank.
        singleton_signatures = compute_signatures(
            ShingleSets(elements, np.arange(len(elements) + 1)), 32
        )
        assert (np.sort(singleton_signatures >> np.uint64(48)) == np.arange(32)).all()
        assert (signature == singleton_signatures.min(axis=0, initial=2**64 - 1)).all()


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(2**64, size=(2_000, 30), dtype=np.uint64)
    left, right = (
        compute_signatures(to_shingle_sets(*subsets), 64)
        for subsets in (unions[:, :20], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_maximizes_rows_per_band_within_false_negative_limit():
    assert (
        choose_rows_per_band(192, 0.85, 1e-6),
        choose_rows_per_band(192, 0.8, 1e-6),
    ) == (6, 5)
    with pytest.raises(ValueError, match="too short"):
        choose_rows_per_band(4, 0.5, 1e-6)


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 85, 2**16), (5, 80, 700)]
)
def test_components_match_brute_force(spark, width, percent, block_shingles):
    rng = random.Random(width)
    base_text = random_text(rng, 100)
    boilerplate = random_text(rng, 80)
    long_text = random_text(rng, 200_000)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(80)),
        *(f"{boilerplate} {random_text(rng, rng.randint(5, 25))}" for _ in range(40)),
        *edit_chain,
        *(long_text, apply_random_edits(rng, long_text, 50)),
        *("two words", "TWO\twords ", "words two", "la " * 50, "la " * 9, "", " "),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    settings = {
        "shingle_words": width,
        "percent": percent,
        "block_shingles": block_shingles,
    }
    result_df = near_duplicates(create_documents_df(spark, rows), **settings)
    assert to_sorted_tuples(result_df) == brute_force_near_duplicates(
        rows, width, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix: str, length: int) -> str:
        return " ".join(f"{prefix}{number}" for number in range(length))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    result_df = near_duplicates(
        create_documents_df(spark, list(enumerate(texts))), shingle_words=1, percent=85
    )
    assert to_sorted_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not to_sorted_tuples(near_duplicates(create_documents_df(spark, [])))
