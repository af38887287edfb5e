import hashlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from rxloom.functions import parsing, text
from rxloom.functions.numbers import rounded_product
from tests.support import day, create_df, to_sorted_tuples


def evaluate_on_values(spark, function, values) -> dict:
    df = create_df(spark, "value string", [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.clean, {" opt  ": " OPT", "é\t": "É\t", "straße": "STRASSE", None: None}),
        (text.is_missing, {None: True, "": True, "  ": True, "\t": False, "0": False}),
        (lambda c: text.zero_pad(c, 5), {"42": "00042", "": "00000", "123456": None}),
        (
            text.pack_code,
            {"1": "00000000001", "9912345678901": "12345678901", "": "0" * 10},
        ),
        (
            lambda c: text.pack_code(c, strip_hyphens=True),
            {"123-4567-89": "00123456789"},
        ),
        (text.last_name_part, {"[a].[b].[c]": "c", "plain": "plain", "a.": ""}),
        (
            parsing.parse_quantity,
            {" -1.5 ": Decimal("-1.5"), "+007": 7, "": 0, "  ": 0}
            | dict.fromkeys(
                [None, "1e2", "1.", ".5", "1.23456", "1" * 13, "5\n", "٣", "1,000"]
            ),
        ),
        (parsing.parse_number, {"": None, "2": 2}),
        (
            parsing.looks_numeric,
            dict.fromkeys(["00001003", "1,043", "1053E2", "-$5.5", ".5"], True)
            | dict.fromkeys([None, "", "-", "12B", "5.", "NaN"], False),
        ),
        (
            parsing.parse_date,
            {"2020-02-29": date(2020, 2, 29), "0001-01-01": date.min}
            | dict.fromkeys(
                ["2021-02-29", "2021-6-1", "2021-06-01 ", "0000-01-01", "2021"]
            ),
        ),
        (
            parsing.parse_period,
            {"01152021": day("01-15")}
            | dict.fromkeys(["02302021", "1152021", "2021-01-15"]),
        ),
        (
            parsing.parse_month_end,
            {"202002": date(2020, 2, 29)}
            | dict.fromkeys(["202013", "20201", "2020-01-15"]),
        ),
    ],
)
def test_text_function(spark, function, expected):
    assert evaluate_on_values(spark, function, expected) == expected


def test_fingerprint_distinguishes_field_boundaries_only_with_separator(spark):
    splits = [("ab", "c"), ("A", "BC"), (None, "abc"), ("abc", "")]
    df = create_df(spark, "a string, b string", splits)
    no_separator_df = df.select(text.fingerprint(["a", "b"])).distinct()
    assert to_sorted_tuples(no_separator_df) == [(hashlib.sha256(b"ABC").hexdigest(),)]
    assert (
        df.select(text.fingerprint(["a", "b"], separator="|")).distinct().count() == 4
    )


def test_rounded_product_avoids_double_rounding_across_decimal_range(spark):
    amounts = [
        "0.000049999999",
        "0.00005",
        "-0.00005",
        "12345678901234567890123.333349999999",
    ]
    pairs = [
        (Decimal(a), Decimal(f))
        for a in amounts
        for f in ("1", "-0.3333", "99999999.9999")
    ]
    df = create_df(spark, "amount decimal(38,12), factor decimal(12,4)", pairs)
    for amount, factor, actual in df.select(
        "*", rounded_product("amount", "factor")
    ).collect():
        with localcontext() as context:
            context.prec = 60
            assert actual == (amount * factor).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
