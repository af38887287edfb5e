from pathlib import Path

import pytest

from rxloom.plans.sales import fact, jobs
from rxloom.plans.sales.rules import SalesRules
from rxloom.sources.bucketed import BucketedTable, BucketLayout
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    executed_plan,
    plan_metrics,
    to_sorted_tuples,
)


@pytest.fixture
def opened(spark, output_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda name, database="kept": BucketedTable(
        Warehouse(spark, output_dir), database, name
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bucketed_join_matches_regular_join_without_shuffle(
    spark, opened, output_dir, kind
):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 400 END"
    left_df = spark.range(6_000).selectExpr(f"{kind}({key_expr}) AS k", "id")
    lookup_df = spark.range(500).selectExpr(
        f"{kind}(nullif(id % 300, 1)) AS k", "id AS label"
    )
    layout = BucketLayout.fitted_to(left_df, "k", 6)
    assert sorted(map(str, layout.hot_keys)) == ["7", "None"]
    opened("rows").replace(left_df, layout)
    opened("lookup").replace(lookup_df, layout)
    for how in ("left", "inner", "left_anti"):
        joined_df = opened("rows").lookup_join(opened("lookup"), how)
        assert sorted(map(str, joined_df.collect())) == sorted(
            map(str, left_df.join(lookup_df, "k", how).collect())
        )
        assert not plan_metrics(joined_df, "shuffleRecordsWritten")

    assert len(list(Path(output_dir).glob("rows/is_hot=false/*.parquet"))) == 6
    assert len(list(Path(output_dir).glob("rows/is_hot=true/*.parquet"))) >= 6
    assert_same_rows(opened("rows").stored.read(), left_df)


def test_layout_change_requires_both_tables_and_persists_outside_catalog(spark, opened):
    left_df = spark.range(100)
    lookup_df = spark.range(50, 200)
    for name, df in (("rows", left_df), ("lookup", lookup_df)):
        opened(name).replace(df, BucketLayout("id", 4, []))
    assert opened("rows").lookup_join(opened("lookup"), "inner").count() == 50
    opened("rows").replace(left_df, BucketLayout("id", 3, [60]))
    with pytest.raises(ValueError, match="not stored in the layout"):
        opened("rows").lookup_join(opened("lookup"))
    opened("lookup").replace(lookup_df, opened("rows").layout())
    for database in ("kept", "fresh"):
        joined_df = opened("rows", database).lookup_join(
            opened("lookup", database), "inner"
        )
        assert joined_df.count() == 50


def test_sales_fact_is_unchanged_by_bucketed_buyer_join(
    spark, tables, output_dir, opened
):
    data_dir = tables(**EdgeCaseTables(seed=9).tables())
    published_df = jobs.sales_fact_load(
        spark, data_dir, output_dir=output_dir, buckets=5
    )
    assert_same_rows(published_df, run_sql_definition("sales_fact_load", data_dir))
    enriched_df = opened("conformed_sales").lookup_join(opened("buyers"))
    rebuilt_df = fact.build_labelled_fact(
        enriched_df, read_table(spark, data_dir, "lookups"), SalesRules()
    )
    assert len(rebuilt_df.collect()) == published_df.count()
    assert "Bucketed: true" in executed_plan(rebuilt_df)
    assert not plan_metrics(rebuilt_df, "shuffleRecordsWritten")


def test_relabel_reads_source_feed_only_when_stored_sales_are_stale(
    spark, tables, output_dir
):
    def run_job(job, parent_id: int, quantities: list[int], **options) -> list[tuple]:
        entities = [{"entity_id": 1, "entity_type": 2, "parent_id": parent_id}]
        sales = [{"entity_id": 1, "qty": qty} for qty in quantities]
        data_dir = tables(staged_sales=sales, entity_master=entities)
        return to_sorted_tuples(
            job(spark, data_dir, output_dir=output_dir, **options), "qty", "parent_id"
        )

    assert run_job(jobs.sales_fact_load, 10, [5], buckets=2) == [(5, 10)]
    assert run_job(jobs.sales_fact_relabel, 20, []) == [(5, 20)]
    assert run_job(jobs.sales_fact_load, 20, [5, 6]) == [(5, 20), (6, 20)]
    assert run_job(jobs.sales_fact_relabel, 30, [5, 6]) == [(5, 30), (6, 30)]
