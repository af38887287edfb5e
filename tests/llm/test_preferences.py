"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

import pytest

from rxloom.llm import jobs
from rxloom.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_preference_turns,
)
from rxloom.operators.sequences import HOT_KEY_ROWS_SETTING
from tests.llm.support import with_conflicting_columns
from tests.support import executed_plan, create_df, to_sorted_tuples

PLAIN_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="|")


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_df(spark, schema, rows))


def get_ordered_turns(rows, conv_id: int) -> list[tuple[str, str]]:
    unique_turns = {
        (n is not None, n, r or "unknown", text or "")
        for c, n, r, text in rows
        if c == conv_id
    }
    return [(role, text) for _, _, role, text in sorted(unique_turns)]


def spelled(turns) -> str:
    return "".join(f"[{role}]{text}|" for role, text in turns)


def test_uses_common_prefix_as_prompt_and_scores_only_assistant_turns(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 🙂")]
    final_turns = [(1, 3, "user", "Bye"), (1, 4, "assistant", "Bye!")]
    chosen_df = create_turns_df(
        spark, [*prompt_turns, (1, 2, "assistant", "Hello 🙂"), *final_turns]
    )
    rejected_df = create_turns_df(spark, [*prompt_turns, (1, 2, "assistant", "No")])
    formatted_df = format_preferences(chosen_df, rejected_df)
    (row,) = formatted_df.collect()
    assert row.prompt == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 🙂<|im_end|>\n"
    )
    assert row.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"
    assert (row.prompt_turns, row.chosen_turns, row.rejected_turns) == (2, 3, 1)
    scored_texts = [row.chosen[start:stop] for start, stop in row.chosen_mask]
    assert scored_texts == ["Hello 🙂<|im_end|>\n", "Bye!<|im_end|>\n"]
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow")
        if operator in executed_plan(formatted_df)
    ]


@pytest.mark.parametrize(("seed", "hot_key_rows"), [(1_024, 50_000), (3, 20)])
def test_splits_pairs_at_first_differing_turn(spark, configure, seed, hot_key_rows):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    rng = random.Random(seed)
    roles = ["user", "assistant", "assistant", None]
    texts = ["a", "b", "é🙂", "", None]
    chosen = [
        (conv_id, rng.choice([n, n, n, 0, None]), rng.choice(roles), rng.choice(texts))
        for conv_id in [None, *range(40)]
        for n in range(60 if conv_id == 0 else rng.randrange(10))
    ]
    chosen += [
        *chosen[::7],
        (41, 0, "assistant", "long " * 100_000),
        *[(42, 0, "user", "")] * 50,
    ]
    rejected = [row for row in chosen if row[0] != 41 and rng.random() < 0.93]
    rejected += [
        (conv_id, 6, "assistant", "other") for conv_id in range(30, 45) if conv_id != 41
    ]

    input_dfs = create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    rows = format_preferences(*input_dfs, PLAIN_TEMPLATE).collect()
    assert sorted(row.conv_id for row in rows) == sorted(
        {r[0] for r in chosen + rejected} - {None}
    )
    for row in rows:
        turns_by_side = {
            "chosen": get_ordered_turns(chosen, row[0]),
            "rejected": get_ordered_turns(rejected, row[0]),
        }
        prefix_length = [
            *(left == right for left, right in zip(*turns_by_side.values())),
            False,
        ].index(False)
        assert (row.prompt, row.prompt_turns) == (
            spelled(turns_by_side["chosen"][:prefix_length]),
            prefix_length,
        )
        for side, all_turns in turns_by_side.items():
            completion_turns = all_turns[prefix_length:]
            scored_texts = [
                row[side][start:stop] for start, stop in row[f"{side}_mask"]
            ]
            assert (row[side], row[f"{side}_turns"]) == (
                spelled(completion_turns),
                len(completion_turns),
            )
            assert scored_texts == [
                f"{text}|" for role, text in completion_turns if role == "assistant"
            ]


def test_job_formats_short_and_long_pairs_consistently(spark, tmp_path):
    for table, answer in (("conversations", "Yes"), ("rejected_conversations", "No")):
        rows = [
            (n_turns, n, "user", "and?")
            for n_turns in (4, 1_026)
            for n in range(n_turns - 1)
        ]
        rows += [(n_turns, n_turns, "assistant", answer) for n_turns in (4, 1_026)]
        create_turns_df(spark, rows).write.parquet(f"{tmp_path}/{table}.parquet")
    short_pair, long_pair = to_sorted_tuples(
        jobs.preference_examples(spark, str(tmp_path))
    )
    assert long_pair[:3] == (1_026, "<|im_start|>user\nand?<|im_end|>\n" * 1_025, 1_025)
    assert long_pair[3:] == short_pair[3:] and short_pair[4] == short_pair[7] == 1


def test_per_turn_rows_include_offsets(spark):
    prompt_turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    chosen_df = create_turns_df(
        spark, [*prompt_turns, (1, 2, "user", "c"), (1, 3, "assistant", "d")]
    )
    assert to_sorted_tuples(
        format_preference_turns(
            chosen_df, create_turns_df(spark, prompt_turns), PLAIN_TEMPLATE
        )
    ) == [
        (1, "chosen", 2, "[user]c|", 0, []),
        (1, "chosen", 3, "[assistant]d|", 8, [{"start": 19, "stop": 21}]),
        (1, "prompt", 0, "[user]a|", 0, []),
        (1, "prompt", 1, "[assistant]b|", 8, []),
    ]


def test_empty_inputs_return_no_examples(spark):
    assert not to_sorted_tuples(
        format_preferences(create_turns_df(spark, []), create_turns_df(spark, []))
    )
