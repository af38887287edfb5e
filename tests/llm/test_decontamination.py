import random

import pytest

from rxloom.llm.decontamination import benchmark_overlap, overlap_in_index
from rxloom.llm.positional_index import find_phrases, build_index_rows, get_word_counts
from rxloom.operators import joins
from rxloom.sources.scratch import materialize
from tests.llm.support import (
    ALPHANUMERIC,
    texts_by_id,
    create_documents_df,
    random_text,
    positions_to_spans,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from tests.support import create_df, to_sorted_tuples

ROWS = with_edge_case_rows(
    random_text(random.Random(n), n, vocabulary=5) for n in range(60, 0, -1)
)


@pytest.fixture(scope="module")
def index(spark):
    return materialize(
        build_index_rows(create_documents_df(spark, ROWS), segment_bytes=1_000)
    )


def items(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def contains_subsequence(tokens: list[str], terms: list[str]) -> bool:
    remaining = iter(tokens)
    return all(term in remaining for term in terms)


def test_index_has_word_counts_for_every_document(index):
    assert index.filter("term IS NULL").count() > 5
    word_counts = [
        (doc_id, len(tokenize(text, ALPHANUMERIC)))
        for doc_id, text in texts_by_id(ROWS).items()
    ]
    assert to_sorted_tuples(get_word_counts(index)) == sorted(word_counts)


@pytest.mark.parametrize(("slop", "broadcast_rows"), [(0, 1_000), (1, 2), (4, 1_000)])
def test_finds_all_minimal_phrase_matches(
    spark, index, monkeypatch, slop, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", broadcast_rows)
    rng = random.Random(slop)
    phrases = {random_text(rng, rng.randint(1, 5), vocabulary=5) for _ in range(25)}
    phrases |= {"w1 w1 w1", "w1 missing", "École École strasse", ""}
    expected = []
    for doc_id, text in texts_by_id(ROWS).items():
        tokens = tokenize(text, ALPHANUMERIC)
        for phrase in phrases:
            terms = phrase.split(" ")
            for start in range(len(tokens)):
                for stop in range(
                    start + 1, min(start + len(terms) + slop, len(tokens)) + 1
                ):
                    window = tokens[start:stop]
                    has_shorter_match = contains_subsequence(
                        window[1:], terms
                    ) or contains_subsequence(window[:-1], terms)
                    if contains_subsequence(window, terms) and not has_shorter_match:
                        expected.append((phrase, doc_id, start, stop))
    phrases_df = create_df(
        spark, "phrase string", [(phrase,) for phrase in [*phrases, *phrases, None]]
    )
    assert to_sorted_tuples(find_phrases(index, phrases_df, slop)) == sorted(expected)


def test_reports_contaminated_spans_and_benchmark_item_ids(spark):
    rng = random.Random(1)
    # Synthetic benchmark items.
    long_item = random_text(rng, 30)
    short_item = "Who? Me!"
    benchmark = [(10, long_item), (9, long_item), (9, short_item), (9, short_item)]
    benchmark += [(None, "no id"), (3, "?"), (4, None)]
    item_words = long_item.split()
    rows = with_edge_case_rows(
        [
            f"before {long_item.upper()} after",
            " ".join(item_words[:9]),
            " ".join(item_words[9:18]),
            ", ".join([*item_words[:10], "and", *item_words[15:27]]),
            f"{random_text(rng, 300_000)} who me",
            "there is no id",
        ]
    )
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        tokens = tokenize(text, ALPHANUMERIC)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    expected = []
    for doc_id, text in sorted(texts_by_id(rows).items()):
        tokens = tokenize(text, ALPHANUMERIC)
        hit_positions = set()
        item_ids = set()
        for length in (2, 10):
            for start in range(len(tokens) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    hit_positions |= set(range(start, start + length))
                    item_ids |= matched_ids - {None}
        expected.append(
            (
                doc_id,
                len(tokens),
                positions_to_spans(hit_positions),
                len(hit_positions),
                sorted(item_ids),
            )
        )
    assert (
        to_sorted_tuples(
            benchmark_overlap(create_documents_df(spark, rows), items(spark, benchmark))
        )
        == expected
    )


def test_slop_matches_phrase_with_inserted_word(spark):
    index_df = materialize(
        build_index_rows(create_documents_df(spark, [(1, "so one two um three four")]))
    )
    benchmark_df = items(spark, [(7, "one two three four")])
    assert to_sorted_tuples(overlap_in_index(index_df, benchmark_df), "n_hit") == [(0,)]
    assert to_sorted_tuples(
        overlap_in_index(index_df, benchmark_df, slop=1), "n_hit", "item_ids"
    ) == [(5, [7])]


def test_empty_inputs_return_no_hits(spark):
    assert not to_sorted_tuples(
        benchmark_overlap(create_documents_df(spark, []), items(spark, [(1, "a")]))
    )
    result_df = benchmark_overlap(
        create_documents_df(spark, [(1, "a"), (2, None)]), items(spark, [])
    )
    assert to_sorted_tuples(result_df) == [(1, 1, [], 0, []), (2, 0, [], 0, [])]
