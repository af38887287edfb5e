import pytest

from rxloom.operators import bloom
from rxloom.operators.bloom import FILTER_BYTES_SETTING, apply_bloom_filter
from rxloom.plans.trade import jobs
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    plan_metrics,
    to_sorted_tuples,
)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins for id lists of any size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(bloom, "BROADCAST_MAX_ROWS", -1)


@pytest.mark.parametrize(
    ("most_bytes", "strays"), [(2**20, 0.02), (10_000, 0.4), (9_999, 1)]
)
def test_no_false_negatives_and_false_positive_rate_depends_on_filter_size(
    spark, configure, most_bytes, strays
):
    configure({FILTER_BYTES_SETTING: most_bytes})
    df = spark.range(-100_000, 100_000).selectExpr(
        "id", "string(id) AS name", "id % 10 = 0 hit"
    )
    filtered_df = apply_bloom_filter(df, df.filter("hit").drop("hit"), 20_000)
    counts = dict(to_sorted_tuples(filtered_df.groupBy("hit").count()))
    assert counts[True] == 20_000 and strays / 4 < counts[False] / 180_000 <= strays


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="hash alike"):
        apply_bloom_filter(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), 3
        )


def test_superseded_versions_are_filtered_before_shuffle(spark, tables, no_broadcasts):
    history = [{"src_id": n % 1000, "brand": str(n)} for n in range(20_000)]
    overrides = [{"src_id": 0, "ref_history_id": 1}]
    result_df = jobs.restated_history(
        spark, tables(trade_history=history, trade_overrides=overrides)
    )
    assert sorted(row.history_id for row in result_df.collect()) == [
        1,
        *range(19_001, 20_001),
    ]
    block_count, id_count, version_count = sorted(
        plan_metrics(result_df, "shuffleRecordsWritten")
    )
    assert (
        block_count < 20 and id_count == 1001 and version_count < 1001 + 0.03 * 19_000
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_bloom_filter_does_not_change_restated_history(
    spark, tables, no_broadcasts, is_empty
):
    data_dir = tables(**({} if is_empty else EdgeCaseTables(seed=6).tables()))
    expected = run_sql_definition("restated_history", data_dir)
    assert_same_rows(jobs.restated_history(spark, data_dir), expected)
