"""Tests for sales fact task and file sizes when there are too few shuffle partitions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from rxloom.plans import refresh
from rxloom.plans.sales import jobs
from rxloom.session import MAX_TASK_BYTES, bounded_tasks
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql_definition,
    local_files,
    write_tables,
)

NUM_SALES = 4000
PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def data_dir(tmp_path, configure) -> str:
    """Write far more sales than two shuffle partitions should hold, a third of them for one buyer."""
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.files.maxPartitionBytes": "1m",
            PARTITION_SIZE_CONF: "4k",
        }
    )
    sales = [
        {
            "entity_id": n % 100 if n % 3 else 0,
            "transaction_date": ("01-01", "02-01")[n % 2],
            "feed_id": n % 7,
            "qty": n,
        }
        for n in range(NUM_SALES)
    ]
    entities = [{"entity_id": n, "entity_type": 2, "parent_id": -n} for n in range(100)]
    return write_tables(
        tmp_path / "data", files=8, staged_sales=sales, entity_master=entities
    )


def max_rows_per_task(published_df: DataFrame) -> int:
    rows_per_task = Counter()
    for file in local_files(published_df):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return max(rows_per_task.values())


@pytest.mark.parametrize(
    "given, used",
    [("1g", MAX_TASK_BYTES), ("8MB", 8 * 2**20), ("100b", 100), ("5000", 5000)],
)
def test_bounded_tasks_caps_partition_size_and_restores_config(
    spark, configure, given, used
):
    configure({PARTITION_SIZE_CONF: given})
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), bounded_tasks(spark):
        assert spark.conf.get(PARTITION_SIZE_CONF) == str(used)
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf


def test_load_writes_sorted_compressed_files_from_small_tasks(spark, data_dir):
    published_df = jobs.sales_fact_load(spark, data_dir)
    assert_same_rows(published_df, run_sql_definition("sales_fact_load", data_dir))
    assert max_rows_per_task(published_df) < NUM_SALES / 6
    for file in map(pq.ParquetFile, local_files(published_df)):
        feed_ids = file.read(["feed_id"])["feed_id"].to_pylist()
        assert feed_ids == sorted(feed_ids)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_single_parent_fact_is_written_by_small_tasks(spark, data_dir):
    published_df = jobs.sales_fact_single_parent(spark, data_dir)
    assert_same_rows(
        published_df, run_sql_definition("sales_fact_single_parent", data_dir)
    )
    assert max_rows_per_task(published_df) < NUM_SALES / 6


def test_catalog_publish_caps_task_size_for_every_load(spark, tables, monkeypatch):
    original_run = refresh._run_unless_done
    partition_sizes = []

    def run_and_record_size(*args) -> None:
        original_run(*args)
        partition_sizes.append(spark.conf.get(PARTITION_SIZE_CONF))

    monkeypatch.setattr(refresh, "_run_unless_done", run_and_record_size)
    data_dir = tables(staged_sales=[{"transaction_date": "01-01", "qty": 1}])
    original_size = spark.conf.get(PARTITION_SIZE_CONF)
    refresh.catalog_publish(
        spark, data_dir, database="sized", source_database="sized_sources"
    )
    assert partition_sizes == [str(MAX_TASK_BYTES)] * 6
    assert spark.conf.get(PARTITION_SIZE_CONF) == original_size
    published_df = spark.table("sized.sales_fact_load")
    assert_same_rows(published_df, run_sql_definition("sales_fact_load", data_dir))
