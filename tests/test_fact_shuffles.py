"""Tests for the shuffle volume of the sales fact jobs when the buyers table can't be broadcast."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rxloom.plans import refresh
from rxloom.plans.sales import fact, jobs
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    plan_metrics,
    to_sorted_tuples,
)

SALES, BUYERS = 900, 100
MONTHS = ("01-01", "02-01", None)


def count_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    return sum(plan_metrics(df, "shuffleRecordsWritten"))


@pytest.fixture
def data_dir(tables) -> str:
    sales = [
        {"entity_id": n % BUYERS, "transaction_date": MONTHS[n % len(MONTHS)], "qty": 1}
        for n in range(SALES)
    ]
    entities = [
        {"entity_id": n, "entity_type": 2, "parent_id": -n} for n in range(BUYERS)
    ]
    return tables(staged_sales=sales, entity_master=entities)


@pytest.fixture
def moved(monkeypatch, configure) -> dict[str, int]:
    """Record the number of rows shuffled by each fact table write, keyed by table name."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_write = DataFrameWriter.parquet
    shuffle_counts = {}

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        if (table_name := Path(path).parent.parent.name).startswith("sales_fact"):
            shuffle_counts[table_name] = count_shuffled_rows(writer._df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return shuffle_counts


def test_refresh_shuffles_each_sale_once(spark, data_dir, moved):
    summary_df = refresh.warehouse_refresh(spark, data_dir, jobs=["sales_fact_load"])
    assert to_sorted_tuples(summary_df) == [("sales_fact_load", "succeeded", SALES)]
    assert moved == {"sales_fact": SALES + BUYERS}


def test_reconciliation_adds_no_shuffle_to_fact_write(spark, data_dir, moved):
    totals_df = jobs.sales_fact_reconciliation(spark, data_dir)
    assert to_sorted_tuples(totals_df, "fact_rows", "fact_qty") == [(SALES, SALES)]
    assert moved == {"sales_fact": SALES + BUYERS}


def test_control_totals_size_is_independent_of_buyer_count(spark, tables):
    id_exprs = (f"1L AS {dimension.id_column}" for dimension in fact.DIMENSIONS)
    sales_df = spark.range(SALES, numPartitions=2).selectExpr(
        "nullif(id, 0) entity_id", "2 qty", *id_exprs
    )
    buyers_df = spark.range(4).selectExpr("if(id = 0, 8L, 7L) AS entity_id")
    data_dir = tables(lookups=[{"list_name": "product", "product_id": 1}] * 2)
    totals_df = fact.aggregate_with_fanout(
        sales_df, buyers_df, read_table(spark, data_dir, "lookups")
    )
    assert count_shuffled_rows(totals_df) < 20
    assert to_sorted_tuples(
        totals_df, "row_count", "qty", "label_copies", "copies"
    ) == [
        (1, 2, 2, 6),
        (SALES - 1, 2 * (SALES - 1), 2, 2),
    ]


def test_load_partitions_sales_by_month_with_one_shuffle(
    spark, data_dir, output_dir, moved
):
    published_df = jobs.sales_fact_load(spark, data_dir, output_dir=output_dir)
    assert_same_rows(published_df, run_sql_definition("sales_fact_load", data_dir))
    stored_df = spark.read.parquet(f"{output_dir}/sales_fact")
    assert stored_df.filter("sale_month <=> transaction_date").count() == SALES
    assert moved == {"sales_fact": SALES + BUYERS}

    table = Warehouse(spark, output_dir).table("sales_fact")
    table.rewrite(table.read())
    assert len(table.read().inputFiles()) == len(MONTHS)
    assert table.read().count() == SALES


def test_single_parent_fact_shuffles_each_sale_once(spark, data_dir, moved):
    published_df = jobs.sales_fact_single_parent(spark, data_dir)
    assert_same_rows(
        published_df, run_sql_definition("sales_fact_single_parent", data_dir)
    )
    assert moved == {"sales_fact_single_parent": SALES + BUYERS}


def test_catalog_publish_shuffles_each_sale_once(spark, data_dir, output_dir, moved):
    databases = {"database": "moved_reporting", "source_database": "moved_sources"}
    refresh.catalog_publish(spark, data_dir, output_dir=output_dir, **databases)
    published_df = spark.table("moved_reporting.sales_fact_load")
    assert_same_rows(published_df, run_sql_definition("sales_fact_load", data_dir))
    assert moved == {"sales_fact": SALES + BUYERS}


def test_relabel_avoids_shuffle_and_coalesces_small_buckets(
    spark, data_dir, configure, moved
):
    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": 3 * cores})
    published_df = jobs.sales_fact_relabel(spark, data_dir)
    assert_same_rows(published_df, run_sql_definition("sales_fact_relabel", data_dir))
    assert moved == {"sales_fact": 0}
    assert len(published_df.inputFiles()) <= cores * len(MONTHS)
