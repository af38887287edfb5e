import random
from collections import Counter
from math import inf, log

import pytest

from rxloom.llm import jobs
from rxloom.llm.corpus import uniform_draw
from rxloom.llm.mixing import assign_round_robin_weights, measure_documents, plan_mix
from tests.llm.support import (
    BETWEEN_SPACES,
    texts_by_id,
    create_documents_df,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
    tokenize,
)
from tests.support import create_df, to_sorted_tuples


def create_sizes_df(spark, rows):
    schema = "doc_id long, source string, size long, quality double"
    return with_conflicting_columns(create_df(spark, schema, rows))


def weights(spark, *rows):
    return create_df(spark, "source string, weight double", rows)


def test_measures_documents_without_truncation(spark):
    rows = with_edge_case_rows(["a-b ##", random_text(random.Random(1), 300_000)])
    sizes_df = measure_documents(
        create_documents_df(spark, rows).selectExpr("*", "NULL AS source")
    )
    word_counts = [
        (n, len(tokenize(text, BETWEEN_SPACES)))
        for n, text in sorted(texts_by_id(rows).items())
    ]
    assert to_sorted_tuples(sizes_df, "doc_id", "size") == word_counts
    assert to_sorted_tuples(sizes_df, "doc_id", "quality")[1:4] == [
        (0, 0.4),
        (1, 1),
        (2, 0),
    ]


def test_assigns_weights_round_robin_in_code_point_order_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "ｚ", "🙂", None]
    sizes_df = create_sizes_df(
        spark, [(n, source, 1, 1.0) for n, source in enumerate(sources[::-1] * 2)]
    )
    assert dict(
        to_sorted_tuples(assign_round_robin_weights(sizes_df, [1, 2, 3]))
    ) == dict(zip(sources, [1, 2, 3] * 3))


def test_redistributes_excess_budget_and_allocates_full_epochs_first(spark):
    doc_counts = {"tiny": 2, "small": 19, None: 40, "hot": 139, "unwanted": 10}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, source, 5, 1.0) for n, source in enumerate(sources)]
    rows += [
        rows[0],
        (None, "hot", 9, 1.0),
        (900, "hot", None, None),
        (901, "mute", 0, 1.0),
    ]
    weights_df = weights(
        spark,
        *((source, 1) for source in ("tiny", "small", None, "hot", "mute", "gone")),
    )
    plan = to_sorted_tuples(
        plan_mix(create_sizes_df(spark, rows), weights_df),
        "source",
        "target",
        "size",
        "repeats",
    )

    # With a 1,050-word budget, "tiny" is capped immediately and "small" only after redistribution.
    targets = {
        "tiny": 30,
        "small": 285,
        None: 367.5,
        "hot": 367.5,
        "unwanted": 0,
        "mute": 0,
    }
    assert {source: target for source, target, _, _ in plan} == targets
    assert Counter((source, repeats) for source, _, size, repeats in plan if size) == {
        ("tiny", 3): 2,
        ("small", 3): 19,
        (None, 2): 33,
        (None, 1): 7,
        ("hot", 1): 73,
        ("hot", 0): 66,
        ("unwanted", 0): 10,
    }
    assert [repeats for _, _, size, repeats in plan if not size] == [0, 0]


def test_sampling_is_proportional_to_quality_and_deterministic(spark):
    sizes_df = create_sizes_df(
        spark, [(n, "a", 1, (3.0, 1.0, 0.0, None)[n % 4]) for n in range(20_000)]
    )
    plan = to_sorted_tuples(
        plan_mix(sizes_df, weights(spark, ("a", 1)), budget_share=0.025)
    )
    sample_counts = Counter(row[0] % 4 for row in plan if row[-1])
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 500
    assert sample_counts[0] / 500 == pytest.approx(0.75, abs=0.06)
    assert (
        to_sorted_tuples(
            plan_mix(sizes_df.coalesce(1), weights(spark, ("a", 7)), budget_share=0.025)
        )
        == plan
    )


def test_samples_lowest_exponential_keys_per_source_and_breaks_ties_by_id(spark):
    rng = random.Random(2)
    qualities = {"a": [0.2, 1.0, 5.0], "b": [0.5, 2.0, 0.0], "tied": [0.0, None]}
    rows = [
        (n, source, rng.randint(1, 50), rng.choice(qualities[source]))
        for n, source in enumerate(rng.choices(list(qualities), k=300))
    ]
    uniform_draws = dict(
        to_sorted_tuples(create_sizes_df(spark, rows).select("doc_id", uniform_draw(4)))
    )
    source_weights = {"a": 0.55, "b": 0.3, "tied": 0.15}
    expected = {}
    for source, weight in source_weights.items():
        source_docs = [
            (-log(uniform_draws[n]) / q if q else inf, n, size)
            for n, s, size, q in rows
            if s == source
        ]
        epochs, remaining_budget = divmod(
            weight * sum(row[2] for row in rows), sum(row[2] for row in source_docs)
        )
        for _, doc_id, size in sorted(source_docs):
            expected[doc_id] = epochs + (size / 2 < remaining_budget)
            remaining_budget -= size
    plan_df = plan_mix(
        create_sizes_df(spark, rows), weights(spark, *source_weights.items()), seed=4
    )
    assert dict(to_sorted_tuples(plan_df, "doc_id", "repeats")) == expected


def test_mix_plan_uses_provided_quality_scores(spark):
    rows = [(n, "one word") for n in range(60)]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "if(doc_id < 30, 'a', 'b') AS source"
    )
    quality_df = spark.range(10, 30).selectExpr("id AS doc_id", "1D AS quality")
    plan_df = jobs.mix_plan(docs_df, quality_df).filter("source = 'a'")
    assert to_sorted_tuples(plan_df, "doc_id", "repeats") == [
        (n, int(n >= 10)) for n in range(30)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = measure_documents(
        create_documents_df(spark, []).selectExpr("*", "'a' AS source")
    )
    assert not to_sorted_tuples(
        plan_mix(empty_df, assign_round_robin_weights(empty_df, [1, 2, 3]))
    )
