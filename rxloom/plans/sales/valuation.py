"""Sales valuation using an as-of join to distributor prices for the same pack."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.parsing import parse_date, parse_quantity
from rxloom.functions.text import clean, is_missing, pack_code
from rxloom.operators.asof_join import asof_join
from rxloom.plans.sales.reload import (
    MONTH_COLUMN,
    find_months_with_new_rows,
    in_months,
    with_month,
)
from rxloom.sources.scratch import materialize
from rxloom.sources.stored import StoredTable
from rxloom.sources.updates import update_from

# As-of join tolerance: a quote more than this many days from a sale is not a reliable price.
PRICE_DAYS = 30


def build_price_quotes(records: DataFrame) -> DataFrame:
    """Derive the unit list price on the sale date of each record with positive units and amount."""
    units = parse_quantity("qty_units")
    amount = parse_quantity("amount_historic")
    return records.filter((units > 0) & (amount > 0)).select(
        _normalize_pack_code(),
        F.col("history_id").alias("price_history_id"),
        parse_date("sale_date").alias("price_date"),
        "distributor",
        F.try_divide(amount, units).cast("decimal(20,4)").alias("unit_price"),
    )


def valued_sales(
    sales: DataFrame, quotes: DataFrame, tolerance_days: int = PRICE_DAYS
) -> DataFrame:
    """Join each sale to a price quote for its pack and compute its ``amount``.

    Uses the latest quote on or before the sale, falling back to the next one, both within
    ``tolerance_days``. Same-day ties go to the newest record. Unmatched sales are kept with nulls.
    """
    sales = sales.select(
        "row_id",
        "feed_id",
        "entity_id",
        _normalize_pack_code(),
        "transaction_date",
        "qty",
    )
    return _with_quote(sales, quotes, tolerance_days).withColumn(
        "amount", _amount(F.col("unit_price"))
    )


def refresh_valuation(
    table: StoredTable,
    sales: DataFrame,
    quotes: DataFrame,
    tolerance_days: int = PRICE_DAYS,
) -> None:
    """Store :func:`valued_sales` results, writing only the changed month partitions.

    Months with new sales are recomputed. In the other months, each distinct pack and date is priced
    once, regardless of its sales count, and the stored sales are updated from those prices.
    """
    if not table.exists():
        table.replace(with_month(valued_sales(sales, quotes, tolerance_days)))
        return
    if reload_months := find_months_with_new_rows(table, sales):
        reload_sales = sales.filter(in_months("transaction_date", reload_months))
        table.replace_partitions(
            with_month(valued_sales(reload_sales, quotes, tolerance_days))
        )
    keys = ["product_code", "transaction_date"]
    in_other_months = ~in_months(MONTH_COLUMN, reload_months)
    pack_dates = materialize(
        table.read().filter(in_other_months).select(*keys).distinct()
    )
    prices = _with_quote(pack_dates, quotes, tolerance_days)
    update_from(
        table,
        prices,
        keys,
        lambda source: {"amount": _amount(source["unit_price"])},
        in_other_months,
    )


def _with_quote(sales: DataFrame, quotes: DataFrame, tolerance_days: int) -> DataFrame:
    return asof_join(
        sales,
        quotes,
        at="transaction_date",
        other_at="price_date",
        keys=["product_code"],
        direction="backward_first",
        tolerance=tolerance_days,
        prefer=["price_history_id"],
    )


def _amount(unit_price: Column) -> Column:
    return (F.col("qty") * unit_price).cast("decimal(38,8)")


def _normalize_pack_code() -> Column:
    code = pack_code(clean("product_code"), strip_hyphens=True)
    return F.when(~is_missing("product_code"), code).alias("product_code")
