"""Star schema of current distributor sales, with surrogate keys that are stable across loads."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.parsing import parse_date, parse_quantity
from rxloom.functions.text import clean, is_missing
from rxloom.operators.joins import lookup_join
from rxloom.operators.ordering import with_row_number
from rxloom.parallel import run_in_parallel
from rxloom.sources.schemas import TRADE_PAYLOAD
from rxloom.sources.scratch import dropping_work_tables, materialize
from rxloom.sources.warehouse import Warehouse

FACT = "distributor_sales"

# Surrogate key of each dimension's unknown member, used for sales with no natural key.
UNKNOWN_KEY = 0

_MEASURE_COLUMNS = ("qty_units", "amount_current", "amount_historic")


def _fields(first: str, last: str) -> Sequence[str]:
    return TRADE_PAYLOAD[TRADE_PAYLOAD.index(first) : TRADE_PAYLOAD.index(last) + 1]


class Dimension(NamedTuple):
    """A dimension's table name, surrogate ``key``, natural key (``member_id``) and fields."""

    table: str
    key: str
    member_id: str
    fields: Sequence[str]

    def attributes(self) -> Column:
        return F.struct(*(name for name in self.fields if name != self.member_id))


DIMENSIONS = (
    Dimension(
        "distribution_centres", "dc_key", "dc_id", _fields("ship_from_id", "dc_zip")
    ),
    Dimension(
        "points_of_care", "poc_key", "poc_id", _fields("ship_to_id", "is_clinic")
    ),
    Dimension(
        "packs", "pack_key", "product_code", _fields("business_unit", "product_code")
    ),
)


@dropping_work_tables()
def load_mart(warehouse: Warehouse, sales: DataFrame, name: str) -> None:
    """Upsert the dimensions from ``sales``, then overwrite the fact table.

    Loads are numbered from 1. Reusing the last load's ``name`` keeps its number, and is idempotent
    for the same sales. An interrupted load leaves the previous fact table with all its keys valid.
    """
    fact = warehouse.table(FACT)
    last_load_name, last_load_number = fact.note() or (None, 0)
    load_number = last_load_number + (name != last_load_name)
    sales = materialize(sales)
    upserts = (
        partial(_upsert_dimension, warehouse, dim, sales, load_number)
        for dim in DIMENSIONS
    )
    run_in_parallel(warehouse.spark, *upserts)

    for table, key, member_id, _ in DIMENSIONS:
        key_lookup = warehouse.table(table).read().select(member_id, key)
        sales = lookup_join(
            sales.withColumn(member_id, clean(member_id)), key_lookup, member_id
        )
        sales = sales.withColumn(key, F.coalesce(key, F.lit(UNKNOWN_KEY)))
    parsed_columns = {"sale_date": parse_date("sale_date")} | {
        c: parse_quantity(c) for c in _MEASURE_COLUMNS
    }
    keys = (dim.key for dim in DIMENSIONS)
    measures = _fields("transaction_type", _MEASURE_COLUMNS[-1])
    fact_rows = sales.withColumns(parsed_columns).select(
        "history_id", "src_id", *keys, *measures
    )
    fact.replace(fact_rows, note=[name, load_number])


def read_denormalized_sales(warehouse: Warehouse) -> DataFrame:
    """Read the fact table joined to the main attributes of its three dimensions."""
    dim_columns = {
        "dc_key": ("dc_id", "distributor"),
        "poc_key": ("poc_id", "poc_name", "poc_trade_class", "poc_state", "first_load"),
        "pack_key": ("product_code", "brand"),
    }
    sales = warehouse.table(FACT).read()
    columns = ["history_id", "src_id", "sale_date", *_MEASURE_COLUMNS]
    for table, key, *_ in DIMENSIONS:
        sales = lookup_join(
            sales, warehouse.table(table).read().select(key, *dim_columns[key]), key
        )
        columns += [key, *dim_columns[key]]
    return sales.select(*columns).withColumnRenamed("first_load", "poc_first_load")


def _upsert_dimension(
    warehouse: Warehouse, dimension: Dimension, sales: DataFrame, load: int
) -> None:
    """Upsert members from their latest sale (SCD Type 1); new ones get the next surrogate keys."""
    table = warehouse.table(dimension.table)
    key = dimension.key
    member_id = dimension.member_id
    if not table.exists():
        null_fields = (f"string(NULL) AS {name}" for name in dimension.fields)
        unknown_member = sales.sparkSession.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
        )
        table.upsert(
            unknown_member.selectExpr(
                f"id AS {key}", *null_fields, "int(NULL) AS first_load"
            ),
            [key],
        )
    target = table.read()
    existing = target.select(
        member_id, key, "first_load", dimension.attributes().alias("old")
    )
    changed = materialize(
        sales.filter(~is_missing(member_id))
        .groupBy(clean(member_id).alias(member_id))
        .agg(F.max_by(dimension.attributes(), "history_id").alias("new"))
        .join(existing, member_id, "left")
        .filter("NOT new <=> old")
        .select(key, member_id, "new.*", "first_load")
    )
    inserts = with_row_number(changed.filter(F.isnull(key)).drop(key), [member_id], key)
    max_key = target.agg(F.max(key)).first()[0]
    inserts = inserts.withColumns(
        {key: F.col(key) + max_key, "first_load": F.lit(load)}
    )
    table.upsert(
        inserts.unionByName(changed.filter(F.isnotnull(key))).select(target.columns),
        [key],
    )
