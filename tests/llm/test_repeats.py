import os
import random
from collections import Counter

import numpy as np
import pytest

from rxloom.llm import arrays, repeats
from rxloom.llm.bwt import build_transform, compute_repeat_lengths
from rxloom.llm.repeats import remove_repeats
from rxloom.llm.task_files import open_folder
from tests.llm.support import (
    texts_by_id,
    create_documents_df,
    random_text,
    positions_to_spans,
    with_edge_case_rows,
)
from tests.support import to_sorted_tuples


def common_prefix_length(left: bytes, right: bytes, limit: int) -> int:
    return min(len(os.path.commonprefix([left, right])), limit)


def brute_force_repeats(rows, length: int) -> list[tuple]:
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}
    counts = Counter(
        t[n : n + length] for t in texts.values() for n in range(len(t) - length + 1)
    )
    result = []
    for doc_id, text in sorted(texts.items()):
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                is_removed[start : start + length] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        result.append(
            (
                doc_id,
                len(text),
                positions_to_spans(np.flatnonzero(is_removed).tolist()),
                retained_bytes,
            )
        )
    return result


@pytest.mark.parametrize("seed", range(25))
def test_bwt_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\x00ab\xff"])
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(8)]
    strings += [bytes(range(256))] * (seed == 0)
    limit = rng.choice([3, 255, 300])
    block_size = rng.choice([1, 7, 1_000]) if seed else 100
    bounds = arrays.lengths_to_bounds([len(string) for string in strings])
    data = b"".join(strings)
    transform = build_transform(
        data, bounds, limit, open_folder(tmp_path.as_uri()), block_size
    )

    positions = [
        (i, start) for i, s in enumerate(strings) for start in range(len(s) + 1)
    ]
    suffix_array = sorted((strings[i][start:], i, start) for i, start in positions)
    symbols = {byte: rank for rank, byte in enumerate(sorted(set(data)), start=1)}
    suffixes = [suffix for suffix, _, _ in suffix_array]
    assert list(transform.bwt) == [
        start and symbols[strings[i][start - 1]] for _, i, start in suffix_array
    ]
    assert list(transform.lcp) == [
        common_prefix_length(a, b, limit) for a, b in zip([b"", *suffixes], suffixes)
    ]
    assert list(compute_repeat_lengths(transform, bounds)) == [
        max(
            common_prefix_length(strings[i][start:], other[0], limit)
            for other in suffix_array
            if other[1:] != (i, start)
        )
        for i, start in positions
        if start < len(strings[i])
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("length", "max_group"), [(1, 2_000), (12, 3), (200, 2_000), (200, 2)]
)
def test_removes_exactly_the_repeated_bytes(spark, monkeypatch, length, max_group):
    monkeypatch.setattr(repeats, "COLLECTION_BYTES", 3_000)
    rng = random.Random(length)
    passage = random_text(rng, 120)
    texts = [
        *(f"{random_text(rng, 60)} {passage} {random_text(rng, 60)}" for _ in range(6)),
        *(
            f"{random_text(rng, 9)}<{passage[40 : 40 + n]}>{random_text(rng, 9)}"
            for n in (199, 200)
        ),
        *("".join(rng.choices("ab", k=150)) for _ in range(4)),
        "x" * 200,
        "y" * 201,
        "né" * 700,
        random_text(rng, 25) * 3,
        random_text(rng, 70) + passage[:150],
        passage[150:300] + random_text(rng, 70),
    ]
    rows = with_edge_case_rows(texts)
    result_df = remove_repeats(
        create_documents_df(spark, rows), length, max_group
    ).drop("text")
    assert to_sorted_tuples(result_df) == brute_force_repeats(rows, length)


def test_finds_repeats_throughout_very_long_text(spark):
    long_text = random_text(random.Random(1), 110_000, vocabulary=10**5)
    rows = [
        (1, long_text),
        (2, long_text[-300:]),
        (3, long_text[2**18 - 150 : 2**18 + 250]),
    ]
    assert to_sorted_tuples(
        remove_repeats(create_documents_df(spark, rows)).drop("text")
    ) == brute_force_repeats(rows, 200)


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    result_df = remove_repeats(
        create_documents_df(spark, [(1, "abcé!"), (2, "abcè?")]), length=4
    )
    assert to_sorted_tuples(result_df, "kept", "text") == [
        (b"\xa8?", "�?"),
        (b"\xa9!", "�!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not to_sorted_tuples(remove_repeats(create_documents_df(spark, [])))
