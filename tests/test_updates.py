"""Tests that updates and deletes match a Python reference and rewrite only affected partitions."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxloom.plans.patients.jobs import pharmacy_merger_update
from rxloom.plans.sales import jobs
from rxloom.sources.stored import StoredTable
from rxloom.sources.updates import UpdateResult, update_and_delete, update_from
from rxloom.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    run_sql_definition,
    create_df,
    only_partitions_with,
    to_sorted_tuples,
)

SCHEMA = "part string, k int, a int, b int"
# Spark has to escape some of these values in partition directory names.
PARTITION_VALUES = ("plain", "a/b", "50% = é", "two words", None)


@pytest.fixture
def stored(spark, output_dir):
    """Return a factory that creates the ``pairs`` table from rows matching ``SCHEMA``."""

    def create_table(rows, partition_by: str | None = "part") -> StoredTable:
        table = Warehouse(spark, output_dir).table("pairs", partition_by)
        table.replace(create_df(spark, SCHEMA, rows), note="first load")
        return table

    return create_table


def list_parquet_files(folder: object) -> set[Path]:
    return set(Path(str(folder)).glob("*/*.parquet"))


def get_rewritten_partitions(files_before: set[Path], folder: object) -> set[str]:
    """Return the values of partitions in which a Parquet file was added or removed."""
    return {
        path.parent.name.partition("=")[2]
        for path in files_before ^ list_parquet_files(folder)
    }


@pytest.mark.parametrize("partition_by", ["part", None])
def test_update_from_matches_python_reference(spark, configure, stored, partition_by):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(1)
    keys = [None, *range(12), *[0] * 6]
    rows = [
        (rng.choice(PARTITION_VALUES), rng.choice(keys), n % 3 or None, n % 7)
        for n in range(300)
    ]
    source_rows = [
        (rng.choice(keys[:8]), rng.choice([None, 1, 2]), n) for n in range(14)
    ]
    expected_rows = []
    for part, k, a, b in rows:
        matches = [row[1:] for row in source_rows if k is not None and row[0] == k]
        new_a, extra = max(
            matches, key=lambda match: (match[0] or 0, match[1]), default=(a, None)
        )
        expected_rows.append((part, k, new_a, k + extra if matches else b))

    table = stored(rows, partition_by)
    source_df = create_df(spark, "k int, a long, extra int", source_rows)

    def run_update() -> UpdateResult:
        return update_from(
            table, source_df, ["k"], lambda match: {"b": F.col("k") + match["extra"]}
        )

    assert run_update()[:2] == (
        sum(old != new for old, new in zip(rows, expected_rows)),
        0,
    )
    assert_same_rows(table.read(), create_df(spark, SCHEMA, expected_rows))
    assert (run_update(), table.version(), table.note()) == (
        UpdateResult(),
        2,
        "first load",
    )


def test_rewrites_only_partitions_with_changed_rows(spark, stored):
    table = stored([(part, n, 1, 1) for n, part in enumerate(PARTITION_VALUES)] * 2)
    files_before = list_parquet_files(table.path)
    source_df = create_df(spark, "k int, a int", [(0, None), (1, 1), (4, 5), (99, 5)])
    assert update_from(table, source_df, ["k"]) == UpdateResult(updated=4, partitions=2)
    assert get_rewritten_partitions(files_before, table.path) == {
        "plain",
        "__HIVE_DEFAULT_PARTITION__",
    }
    assert to_sorted_tuples(table.read(), "k", "a")[::2] == [
        (0, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 5),
    ]


def test_update_with_partition_filter_prunes_other_partitions(stored):
    table = stored(
        [(part, n, 1, b) for n, part in enumerate(PARTITION_VALUES) for b in (2, 3)]
    )
    assignments = {"a": F.col("b"), "b": F.col("a")}
    predicate = F.expr("part = 'plain' AND b = 2")
    with only_partitions_with("k", 0, str(table.path)):
        assert update_and_delete(table, assignments, where=predicate) == UpdateResult(
            updated=1, partitions=1
        )
    assert to_sorted_tuples(table.read().filter("k = 0 OR a <> 1"), "a", "b") == [
        (1, 3),
        (2, 1),
    ]


def test_delete_drops_empty_partitions_and_preserves_schema(spark, stored):
    table = stored(
        [(part, n, None if n == 0 else 1, 1) for n, part in enumerate(PARTITION_VALUES)]
    )
    assert update_and_delete(table, {}, delete_if=F.col("a") == 1) == UpdateResult(
        deleted=4, partitions=4
    )
    assert table.path.names() == ["part=plain"]
    assert update_and_delete(table, {"b": F.lit(2)}, delete_if=True) == UpdateResult(
        deleted=1, partitions=1
    )
    parquet_df = spark.read.parquet(str(table.path))
    assert (parquet_df.count(), parquet_df.columns) == (0, ["k", "a", "b", "part"])
    assert update_and_delete(table, {"b": F.lit(2)}) == UpdateResult()


@pytest.mark.parametrize("after_recording", [False, True])
def test_interrupted_update_and_delete_is_atomic(
    spark, output_dir, stored, stop_at, after_recording
):
    table = stored([(part, n, 1, 1) for n, part in enumerate(PARTITION_VALUES)])
    stop_at("00000002.json", after=after_recording)
    with pytest.raises(SimulatedCrash):
        update_and_delete(
            table, {"a": F.lit(2)}, update_if=F.col("k") < 3, delete_if=F.col("k") == 1
        )
    actual = dict(
        to_sorted_tuples(Warehouse(spark, output_dir).table("pairs").read(), "k", "a")
    )
    assert actual == (
        {0: 2, 2: 2, 3: 1, 4: 1} if after_recording else dict.fromkeys(range(5), 1)
    )


def test_update_rejects_partition_column_unknown_column_and_keyed_table(
    spark, output_dir, stored
):
    table = stored([("plain", 1, 1, 1)])
    for column_name in ("part", "unknown"):
        with pytest.raises(ValueError, match="can't be set"):
            update_and_delete(table, {column_name: F.lit("other")})
    keyed_table = Warehouse(spark, output_dir).table("keyed")
    keyed_table.upsert(table.read(), ["k"])
    with pytest.raises(ValueError, match="stored by key"):
        update_and_delete(keyed_table, {"a": F.lit(2)})


def test_price_correction_and_late_sale_rewrite_only_affected_months(
    spark, tables, output_dir
):
    def make_trade_record(src_id: int, month_day: str, amount: str) -> dict:
        sale = {
            "sale_date": f"2021-{month_day}",
            "qty_units": "1",
            "amount_historic": amount,
        }
        return {"src_id": src_id, "product_code": "7", **sale}

    def run_revaluation(sale_dates: list[str], trade_records: list[dict]) -> list:
        sales = [
            {"product_code": "007", "transaction_date": sale_date, "qty": 2}
            for sale_date in sale_dates
        ]
        data_dir = tables(staged_sales=sales, trade_history=trade_records)
        valued_df = jobs.sales_revaluation(spark, data_dir, output_dir=output_dir)
        return [
            amount
            for _, amount in to_sorted_tuples(valued_df, "transaction_date", "amount")
        ]

    sale_dates = ["01-15", "03-15", "05-15"]
    table_dir = Path(output_dir, "valued_sales")
    trade_records = [
        make_trade_record(1, "01-10", "10"),
        make_trade_record(2, "03-10", "20"),
        make_trade_record(3, "05-10", "30"),
    ]
    assert run_revaluation(sale_dates, trade_records) == [20, 40, 60]
    files_before = list_parquet_files(table_dir)
    # One correction changes a price; the other leaves a sale with no matching price.
    trade_records += [
        make_trade_record(2, "03-10", "25"),
        make_trade_record(3, "07-10", "30"),
    ]
    assert run_revaluation([*sale_dates, "07-15"], trade_records) == [20, 50, None, 60]
    assert get_rewritten_partitions(files_before, table_dir) == {
        "2021-03-01",
        "2021-05-01",
        "2021-07-01",
    }


@pytest.mark.parametrize("is_awkward", [False, True])
def test_incremental_revaluation_matches_full_recompute(
    spark, tables, data_root, output_dir, is_awkward
):
    data_dir = (
        tables(**EdgeCaseTables(seed=2).tables())
        if is_awkward
        else str(data_root / "sf0.01")
    )
    jobs.sales_revaluation(
        spark, data_dir, output_dir=output_dir, known_on=date(2021, 3, 31)
    )
    table = Warehouse(spark, output_dir).table("valued_sales")
    files_before = list_parquet_files(table.path)
    revalued_df = jobs.sales_revaluation(spark, data_dir, output_dir=output_dir)
    assert_same_rows(revalued_df, run_sql_definition("sales_valuation", data_dir))
    assert (
        is_awkward
        or 0
        < len(get_rewritten_partitions(files_before, table.path))
        < len(files_before) / 2
    )


def test_pharmacy_merger_rewrites_only_affected_months(
    spark, tables, output_dir, stop_at
):
    status_events = [
        ("KRN", "2021-01-05"),
        ("dip", "2021-02-05"),
        ("OPT", "2021-03-05"),
    ]
    data_dir = tables(
        status_log=[
            {"pharmacy": code, "loaded_at": loaded_at}
            for code, loaded_at in status_events
        ]
    )
    stop_at("00000002.json")
    with pytest.raises(SimulatedCrash):
        pharmacy_merger_update(spark, data_dir, output_dir=output_dir)
    table = Warehouse(spark, output_dir).table("status_log")
    files_before = list_parquet_files(table.path)
    for _ in range(2):
        pharmacy_merger_update(spark, data_dir, output_dir=output_dir)
        assert (
            get_rewritten_partitions(files_before, table.path),
            table.version(),
        ) == ({str(day("02-01"))}, 2)


def test_exclusion_update_with_unchanged_rules_writes_nothing(
    spark, data_root, output_dir
):
    for _ in range(2):
        jobs.weekly_exclusion_update(
            spark, str(data_root / "sf0.001"), output_dir=output_dir
        )
        assert Warehouse(spark, output_dir).table("weekly_sales").version() == 2
