"""Tests for the as-of join against a brute-force reference implementation."""

import random
from datetime import date, datetime, timedelta

import pytest

from rxloom.operators.asof_join import asof_join
from rxloom.operators.sequences import HOT_KEY_ROWS_SETTING
from tests.support import assert_same_rows, executed_plan, create_df, to_sorted_tuples

TIME_COLUMNS = {"at": "at", "other_at": "quoted"}

# How each direction ranks a candidate by its signed distance; None excludes the candidate.
RANK_BY_DIRECTION = {
    "backward": lambda gap: -gap if gap <= 0 else None,
    "forward": lambda gap: gap if gap >= 0 else None,
    "nearest": lambda gap: (abs(gap), gap),
    "backward_first": lambda gap: (gap > 0, abs(gap)),
}


def random_rows(seed: int) -> tuple[list, list]:
    """Generate rows skewed toward key 1, and quotes sparse enough that some slices have none."""
    rng = random.Random(seed)
    keys = [1] * 6 + [2, 3, None]
    times = [*range(-200, 200), None]
    rows = [(rng.choice(keys), rng.choice(times)) for _ in range(900)]
    quote_times = [-190, -20, -10, -10, 0, 4, 150, None]
    quotes = [
        (rng.choice([1, 2, 4, None]), rng.choice(quote_times), n, n % 3)
        for n in range(60)
    ]
    return rows + [(key, at) for key, at, *_ in quotes], quotes + quotes[:5]


def brute_force_asof_join(
    rows, quotes, direction: str, tolerance=None, include_equal=True
) -> list[tuple]:
    joined_rows = []
    for key, at in rows:
        candidates = [
            (rank, -grade, -price, (quoted, price, grade))
            for other_key, quoted, price, grade in quotes
            if None not in (key, at, quoted) and other_key == key
            if abs(quoted - at) <= (1e9 if tolerance is None else tolerance)
            if include_equal or quoted != at
            if (rank := RANK_BY_DIRECTION[direction](quoted - at)) is not None
        ]
        joined_rows.append(
            (key, at, *(min(candidates)[-1] if candidates else (None,) * 3))
        )
    return joined_rows


def to_dataframes(
    spark, rows, quotes, expected, time_type: str = "long", convert_time=int
):
    def build_df(schema: str, records: list[tuple], *time_indexes: int):
        typed_records = (
            tuple(
                convert_time(v) if n in time_indexes and v is not None else v
                for n, v in enumerate(record)
            )
            for record in records
        )
        return create_df(spark, schema, list(typed_records))

    quote_schema = f"quoted {time_type}, price int, grade int"
    return (
        build_df(f"k int, at {time_type}", rows, 1),
        build_df(f"k int, {quote_schema}", quotes, 1),
        build_df(f"k int, at {time_type}, {quote_schema}", expected, 1, 2),
    )


@pytest.mark.parametrize("direction", RANK_BY_DIRECTION)
@pytest.mark.parametrize(
    ("hot_key_rows", "options"),
    [
        (10_000, {"tolerance": 5, "include_equal": False}),
        (150, {}),
        (150, {"tolerance": 90}),
    ],
)
def test_asof_join_matches_brute_force(
    spark, configure, direction, hot_key_rows, options
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    inputs = random_rows(hot_key_rows)
    left_df, quotes_df, expected_df = to_dataframes(
        spark, *inputs, brute_force_asof_join(*inputs, direction, **options)
    )
    join_options = {
        "keys": ["k"],
        "direction": direction,
        "prefer": ["grade"],
        **TIME_COLUMNS,
        **options,
    }
    joined_df = asof_join(left_df, quotes_df, **join_options)
    assert_same_rows(joined_df, expected_df)
    assert ("_slice" in executed_plan(joined_df)) == (hot_key_rows == 150)


@pytest.mark.parametrize(
    ("kind", "value", "tolerance"),
    [
        ("date", lambda n: date(2018, 11, 4) + timedelta(n), 7),
        (
            "timestamp_ntz",
            lambda n: datetime(2021, 1, 1) + timedelta(0, 0, n),
            timedelta(0, 0, 7),
        ),
        ("double", lambda n: n / 4, 1.75),
    ],
)
def test_tolerance_is_exact_for_each_time_column_type(spark, kind, value, tolerance):
    inputs = random_rows(1)
    left_df, quotes_df, expected_df = to_dataframes(
        spark, *inputs, brute_force_asof_join(*inputs, "nearest", 7), kind, value
    )
    join_options = {
        "keys": ["k"],
        "direction": "nearest",
        "prefer": ["grade"],
        "tolerance": tolerance,
    }
    assert_same_rows(
        asof_join(left_df, quotes_df, how="inner", **join_options, **TIME_COLUMNS),
        expected_df.dropna(),
    )


def test_join_without_keys_avoids_single_partition(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 100})
    quotes_df = create_df(spark, "quoted long, price int", [(10, 1), (9_990, 2)])
    joined_df = asof_join(
        spark.range(10_000).toDF("at"), quotes_df, direction="forward", **TIME_COLUMNS
    )
    assert to_sorted_tuples(joined_df.groupBy("price").count()) == [
        (None, 9),
        (1, 11),
        (2, 9_980),
    ]
    assert "SinglePartition" not in executed_plan(joined_df)


def test_empty_right_side_keeps_all_rows_and_invalid_arguments_raise(spark):
    inputs = random_rows(2)[0], []
    left_df, quotes_df, expected_df = to_dataframes(
        spark, *inputs, brute_force_asof_join(*inputs, "backward")
    )
    assert_same_rows(
        asof_join(left_df, quotes_df, keys=["k"], **TIME_COLUMNS), expected_df
    )
    with pytest.raises(ValueError, match="direction"):
        asof_join(left_df, quotes_df, keys=["k"], direction="sideways", **TIME_COLUMNS)
    with pytest.raises(ValueError, match="both tables"):
        asof_join(left_df, quotes_df, **TIME_COLUMNS)
