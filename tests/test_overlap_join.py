"""Test the interval overlap join against a brute-force join, and test the jobs that use it."""

import random
from datetime import date, timedelta

import pytest

from rxloom.operators.range_join import overlap_join
from rxloom.plans.inventory.jobs import stockout_unreported_days
from rxloom.plans.patients.jobs import concurrent_therapies
from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    executed_plan,
    create_df,
    plan_metrics,
    to_sorted_tuples,
)

SPAN_COLUMNS = {"span": ("a", "b"), "other_span": ("low", "high")}


def random_spans(seed: int, convert=int) -> list[tuple]:
    """Generate short, long, unbounded, empty and duplicate keyed spans, often with equal starts."""
    rng, spans = random.Random(seed), []
    for _ in range(100):
        start = 4 * rng.randint(-40, 40)
        bounds = start, start + rng.choice([-4, 0, 1, 3, 4, 8, 64, 600])
        key = rng.choice([1, 1, 2, None])
        spans.append(
            (key, *(None if rng.random() < 0.1 else convert(bound) for bound in bounds))
        )
    return spans + spans[:10]


def brute_force_overlap_join(rows, right_df, how: str, operator: str = "<="):
    predicates = [
        f"({s} {operator} {e}) IS NOT FALSE"
        for s in ("a", "low")
        for e in ("b", "high")
    ]
    condition = " AND ".join(predicates + ["r.k = o.k"] * ("k" in right_df.columns))
    columns = "r.*, low, high" if how in ("inner", "left") else "r.*"
    join_clause = f"{{rows}} r {how.replace('_', ' ')} JOIN {{others}} o ON {condition}"
    return rows.sparkSession.sql(
        f"SELECT {columns} FROM {join_clause}", rows=rows, others=right_df
    )


@pytest.mark.parametrize("include_end", [True, False])
def test_matches_brute_force_for_adjacent_unbounded_and_empty_spans(spark, include_end):
    def to_date(epoch_days: int) -> date:
        return date(1970, 1, 1) + timedelta(epoch_days)

    left_df = create_df(spark, "k int, a date, b date", random_spans(1, to_date))
    right_df = create_df(spark, "k int, low date, high date", random_spans(2, to_date))
    joined = overlap_join(
        left_df,
        right_df,
        keys=["k"],
        how="left",
        include_end=include_end,
        **SPAN_COLUMNS,
    )
    assert_same_rows(
        joined,
        brute_force_overlap_join(
            left_df, right_df, "left", "<=" if include_end else "<"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_without_keys_avoids_nested_loop(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    left_df = create_df(spark, "k int, a long, b long", random_spans(3))
    right_df = create_df(
        spark, "k int, low long, high long", random_spans(4)[:30]
    ).drop("k")
    joined = overlap_join(left_df, right_df, how=how, bin_width=3, **SPAN_COLUMNS)
    assert_same_rows(joined, brute_force_overlap_join(left_df, right_df, how))
    assert "NestedLoop" not in executed_plan(
        joined
    ) and "Cartesian" not in executed_plan(joined)


def test_hot_key_join_cost_scales_with_overlap_count(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # A third of the rows share one span, which precedes all others.
    left_df = spark.range(60_000).selectExpr(
        "1 AS k", "if(id % 3 = 0, -99, 10 * id) a", "a + 7 AS b"
    )
    right_df = spark.range(60_000).selectExpr(
        "1 AS k", "10 * id + 5 AS low", "low + 5 AS high"
    )
    counts = (
        overlap_join(left_df, right_df, keys=["k"], bin_width=8, **SPAN_COLUMNS)
        .groupBy("k")
        .count()
    )
    assert counts.collect() == [(1, 80_000)]
    assert max(plan_metrics(counts, "numOutputRows")) < 1_000_000


@pytest.mark.parametrize("empty", [0, 1])
def test_handles_empty_input_on_either_side(spark, empty):
    schemas = "k int, a long, b long", "k int, low long, high long"
    inputs = [create_df(spark, schema, random_spans(5)) for schema in schemas]
    inputs[empty] = inputs[empty].limit(0)
    joined = overlap_join(*inputs, keys=["k"], how="left", **SPAN_COLUMNS)
    assert_same_rows(joined, brute_force_overlap_join(*inputs, "left"))


def test_shipments_distinguish_duplicate_supply_from_unclosed_transfer(spark, tables):
    # Synthetic patients: unclosed transfer, duplicate supply, same-day transfer, next-day restart.
    journeys = {
        1: [
            "KRN Shipped 01-05",
            "OPT Shipped 03-01",
            "OPT Shipped 04-01",
            "OPT Stop 07-10",
        ],
        2: [
            "KRN Shipped 01-05",
            "OPT Shipped 01-10",
            *["KRN Shipped 02-05"] * 2,
            "KRN Stop 02-09",
        ],
        3: ["KRN Shipped 01-05", "KRN Stop 02-01", "OPT Shipped 02-01"],
        4: ["KRN Shipped 01-05", "KRN Stop 02-01", "OPT Shipped 02-02"],
    }
    fields = ("patient_id", "pharmacy", "status", "status_date")
    log = [
        dict(zip(fields, (patient_id, *event.replace("Stop", "Discontinued").split())))
        for patient_id, events in journeys.items()
        for event in events
    ]
    data_dir = tables(status_log=log)
    overlaps = concurrent_therapies(spark, data_dir).toArrow()
    assert to_sorted_tuples(overlaps) == [
        (1, "KRN", 1, "OPT", 1, day("03-01"), day("06-30"), 122, True, 0, 2, False),
        (2, "KRN", 1, "OPT", 1, day("01-10"), day("02-09"), 31, False, 1, 1, True),
        (3, "KRN", 1, "OPT", 1, day("02-01"), day("02-01"), 1, False, 0, 1, False),
    ]
    assert_same_rows(overlaps, run_sql_definition("concurrent_therapies", data_dir))


def test_stockout_counts_days_without_a_site_report(spark, tables):
    on_hand = {
        "A": {"03-01": 0, "03-15": 0, "03-16": 0, "03-30": 5, "06-01": 0},
        "B": {"06-28": 0, "06-29": 0, "06-30": 1},
    }
    reports = [
        {
            "site": site,
            "product_code": "P",
            "inv_date": str(day(inv_date)),
            "qty_on_hand": str(qty),
        }
        for site, qty_by_date in on_hand.items()
        for inv_date, qty in qty_by_date.items()
    ]
    data_dir = tables(site_inventory=reports)
    stockouts = stockout_unreported_days(spark, data_dir).toArrow()
    assert to_sorted_tuples(
        stockouts, "site", "start_date", "gaps", "unreported_days", "reported_days"
    ) == [
        ("A", day("03-01"), 2, 26, 3),
        ("A", day("06-01"), 1, 28, 1),
        ("B", day("06-28"), 0, 0, 2),
    ]
    assert_same_rows(
        stockouts, run_sql_definition("stockout_unreported_days", data_dir)
    )
