"""Test the prefix trie against a reference built turn by turn. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256
from os.path import commonprefix

import pytest

from rxloom.llm import prefix_trie
from rxloom.llm.digests import compute_id_list_digests
from rxloom.llm.jobs import build_trie_report
from rxloom.llm.prefix_trie import build_prefix_trie, count_shared_turns
from rxloom.operators.sequences import HOT_KEY_ROWS_SETTING
from tests.llm.support import BETWEEN_SPACES, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

Conversations = Mapping[int, Sequence[tuple[str, str]]]


def checksum(ids) -> str:
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def expected_trie_rows(conversations: Conversations) -> list[tuple]:
    """Compute the expected report rows from a dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        n_words = len(re.findall(BETWEEN_SPACES, prefix[-1][1])) if prefix else 0
        n_leaves = sum(child[0] for child in child_stats) or 1
        words_saved = sum(child[1] for child in child_stats) + (len(ids) - 1) * n_words
        parent = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        ends_digest = checksum(n for n in ids if len(conversations[n]) == len(prefix))
        rows.append(
            (
                min(ids),
                len(prefix),
                parent,
                len(ids),
                len(child_stats),
                n_leaves,
                words_saved,
                ends_digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, words_saved))
    return sorted(rows)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def to_turn_rows(conversations: Conversations) -> list[tuple]:
    return [
        (conv_id, 10 * position - 7, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]


def random_branching_conversations(
    rng: random.Random, size: int, max_turns: int
) -> Conversations:
    """Generate conversations that each add zero or more turns to a prefix of an earlier one."""
    conversations = [[("user", "go on")] * max_turns]
    for _ in range(size):
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        extra_turns = range(rng.randint(0, max_turns - len(prefix)))
        conversations.append(
            prefix + [(rng.choice("ab"), "so " * rng.randrange(3)) for _ in extra_turns]
        )
    return dict(
        zip(rng.sample(range(-20_000, 20_000), len(conversations)), conversations)
    )


@pytest.mark.parametrize("longest", [0, 1, 4, 21])
def test_trie_matches_reference(spark, longest):
    conversations = random_branching_conversations(random.Random(longest), 120, longest)
    conv_ids_df = create_df(
        spark, "conv_id long", [(n,) for n in [*conversations, *conversations, None]]
    )
    report_df = build_trie_report(
        create_turns_df(spark, to_turn_rows(conversations)), conv_ids_df
    )
    assert to_sorted_tuples(report_df) == expected_trie_rows(conversations)
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {"bigint"}


def test_hot_key_conversation_takes_logarithmic_rounds(spark, configure, monkeypatch):
    configure({HOT_KEY_ROWS_SETTING: 50})
    step_sizes, original_cuts = [], prefix_trie._cuts
    monkeypatch.setattr(
        prefix_trie,
        "_cuts",
        lambda *args: step_sizes.append(args[1]) or original_cuts(*args),
    )
    turns = [("user", f"turn {n % 7}") for n in range(200)]
    conversations = {
        1: turns,
        2: turns[:129] + [("user", "bye")],
        3: turns[:128],
        4: turns[:3],
    }
    assert to_sorted_tuples(
        build_trie_report(create_turns_df(spark, to_turn_rows(conversations)))
    ) == expected_trie_rows(conversations)
    assert step_sizes == [128, 64, 32, 16, 8, 4, 2, 1]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        *[
            (1, 5, "user", "late"),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", "late"),
        ],
        *[(3, 0, "user", "again")] * 2,
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc"), (None, 0, "user", "nobody")],
        *[
            (2**63 - 1, 0, "user", long_text),
            (-(2**63), 0, "user", long_text),
            (6, 0, "user", long_text + "!"),
        ],
        *[(n, 0, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2, 100)],
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1] or 0):
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]
    assert to_sorted_tuples(
        build_trie_report(create_turns_df(spark, rows))
    ) == expected_trie_rows(conversations)


def test_tied_turns_sort_deterministically_and_nodes_link_to_parents(spark):
    tied_turns = [(0, "user", "one"), (0, "user", "two words"), (0, "bot", "one")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    nodes_df, ends_df = build_prefix_trie(create_turns_df(spark, rows))
    path = nodes_df.orderBy("depth").collect()
    assert [(node.n_convs, node.n_ends) for node in path] == [(2, 0)] * 3 + [(2, 2)]
    assert [node.parent for node in path] == [None] + [node.node for node in path[:-1]]
    assert to_sorted_tuples(ends_df) == [(1, path[-1].node, 3), (2, path[-1].node, 3)]


def test_shared_turn_counts_match_pairwise_comparison(spark):
    conversations = random_branching_conversations(random.Random(6), 150, 6) | {
        30_000: []
    }
    expected = []
    for conv_id, turns in sorted(conversations.items()):
        prefix_lengths = {
            n: len(commonprefix([turns, other])) for n, other in conversations.items()
        }
        earlier_ids = [n for n in sorted(prefix_lengths) if n < conv_id]
        closest_id = max(earlier_ids, key=prefix_lengths.get, default=None)
        n_shared = prefix_lengths.get(closest_id, 0)
        n_new_words = sum(len(text.split()) for _, text in turns[n_shared:])
        containing_ids = (n for n in prefix_lengths if prefix_lengths[n] == len(turns))
        is_contained = any(
            n < conv_id or len(conversations[n]) > len(turns) for n in containing_ids
        )
        match_id = closest_id if n_shared else None
        expected.append(
            (conv_id, len(turns), n_shared, match_id, n_new_words, is_contained)
        )
    conv_ids_df = create_df(spark, "conv_id long", [(n,) for n in conversations])
    trie = build_prefix_trie(
        create_turns_df(spark, to_turn_rows(conversations)), conv_ids_df
    )
    assert to_sorted_tuples(count_shared_turns(trie)) == expected


def test_empty_input_has_no_root(spark):
    assert build_trie_report(create_turns_df(spark, [])).isEmpty()


def test_long_id_list_is_hashed_incrementally(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rows = spark.range(-30_000, 30_000).selectExpr(
        "binary(string(id % 9 = 0)) AS node", "id"
    )
    ids = range(-30_000, 30_000)
    assert to_sorted_tuples(compute_id_list_digests(rows, "node", "id")) == [
        (b"false", checksum(n for n in ids if n % 9)),
        (b"true", checksum(n for n in ids if n % 9 == 0)),
    ]
