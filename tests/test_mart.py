"""Test the distributor star schema against hand-computed results. All records are synthetic."""

import pytest

from rxloom.plans.trade import mart
from rxloom.plans.trade.jobs import distributor_sales_mart
from rxloom.sources.warehouse import Warehouse
from tests.support import SimulatedCrash, day, to_sorted_tuples

JUNE = {"loaded_at": "2021-06-10"}
JULY = {"loaded_at": "2021-07-10"}
RECORDS = [
    {"src_id": 1, "poc_id": "m", "poc_name": "Old name", "qty_units": " 2.5 "},
    {"src_id": 2, "poc_id": "gone", "poc_name": "Closed"},
    {"src_id": 2, "poc_id": "a", "poc_name": "New", "qty_units": "", **JUNE},
    {"src_id": 3, "poc_id": "M ", "poc_name": "Renamed", "qty_units": "two", **JUNE},
    {"src_id": 4, "poc_id": " ", "poc_name": "Nobody", **JUNE},
]
MEMBER_COLUMNS = ("poc_key", "poc_id", "poc_name")


def read_stored_rows(warehouse: Warehouse) -> list[list[tuple]]:
    table_names = [mart.FACT, *(dimension.table for dimension in mart.DIMENSIONS)]
    return [to_sorted_tuples(warehouse.table(name).read()) for name in table_names]


def test_surrogate_keys_are_stable_across_crashes_reruns_and_later_loads(
    spark, tables, output_dir, stop_at
):
    warehouse = Warehouse(spark, output_dir)
    data_dir = tables(trade_history=RECORDS)
    stop_at(f"{mart.FACT}/versions/00000002.json")
    with pytest.raises(SimulatedCrash):
        distributor_sales_mart(spark, data_dir, output_dir=output_dir)
    committed_sales = mart.read_denormalized_sales(warehouse)
    assert to_sorted_tuples(committed_sales, "history_id", "poc_id") == [
        (1, "M"),
        (2, "GONE"),
    ]

    sales = distributor_sales_mart(spark, data_dir, output_dir=output_dir)
    assert to_sorted_tuples(
        sales, "history_id", "qty_units", *MEMBER_COLUMNS, "poc_first_load"
    ) == [
        (1, 2.5, 2, "M", "Renamed", 1),
        (3, 0, 3, "A", "New", 2),
        (4, None, 2, "M", "Renamed", 1),
        (5, None, 0, None, None, None),
    ]
    rows_before_rerun = read_stored_rows(warehouse)
    distributor_sales_mart(spark, data_dir, output_dir=output_dir)
    assert read_stored_rows(warehouse) == rows_before_rerun

    updated_dir = tables(trade_history=[*RECORDS, {"src_id": 5, "poc_id": "0", **JULY}])
    distributor_sales_mart(
        spark, updated_dir, output_dir=output_dir, as_of=day("07-31")
    )
    assert to_sorted_tuples(
        warehouse.table("points_of_care").read(), *MEMBER_COLUMNS, "first_load"
    ) == [
        (0, None, None, None),
        (1, "GONE", "Closed", 1),
        (2, "M", "Renamed", 1),
        (3, "A", "New", 2),
        (4, "0", None, 3),
    ]
