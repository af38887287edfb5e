"""Streaming queries over staged sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxloom.functions.columns import not_null
from rxloom.functions.numbers import total
from rxloom.operators.joins import lookup_join
from rxloom.plans.organizations.attribution import IS_ORGANIZATION_SALE, get_entities
from rxloom.sources.streams import build_file_writer, build_table_writer
from rxloom.sources.tables import get_code_list
from rxloom.sources.warehouse import Warehouse

# Staged sales columns passed through to the enriched output.
OUTPUT_COLUMNS = (
    "row_id",
    "feed_id",
    "product_id",
    "transaction_date",
    "qty",
    "entity_id",
)

# A week closes this many days after its Monday, at the start of the day.
WEEK_CLOSES_AFTER_DAYS = 14


def enriched_sales(
    sales: DataFrame, warehouse: Warehouse, entity_master: DataFrame, lookups: DataFrame
) -> DataStreamWriter:
    """Append each sale once to ``enriched_sales``, adding product name and organization tiers."""
    product_names_df = (
        get_code_list(lookups, "product")
        .groupBy("product_id")
        .agg(F.min("label").alias("name"))
    )
    enriched_df = (
        lookup_join(
            lookup_join(sales, get_entities(entity_master), "entity_id"),
            product_names_df,
            "product_id",
        )
        .selectExpr("*", f"if({IS_ORGANIZATION_SALE}, own_tiers, NULL) AS tiers")
        .selectExpr(*OUTPUT_COLUMNS, "name AS product_name", "tiers.*")
    )
    return build_file_writer(enriched_df, warehouse, "enriched_sales")


def weekly_totals(sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert separate on-time and late sales totals per product and week into ``weekly_totals``.

    Lateness is derived from each row's ``loaded_at``. A watermark would make it depend on batch
    boundaries, and would drop late rows instead of counting them.
    """
    group_keys = ("week_start", "product_id")
    totals_df = (
        _with_week(sales.filter(not_null("transaction_date")))
        .groupBy(*group_keys)
        .agg(
            F.expr("count_if(NOT is_late) AS row_count"),
            total(F.expr("if(is_late, NULL, qty)")).alias("qty"),
            F.expr("count_if(is_late) AS late_rows"),
            total(F.expr("if(is_late, qty, NULL)")).alias("late_qty"),
        )
    )
    return build_table_writer(totals_df, warehouse, "weekly_totals", group_keys)


def set_aside_sales(sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Quarantine late and undated sales in the ``set_aside_sales`` directory, with the reason."""
    quarantined_df = (
        _with_week(sales)
        .filter("is_late IS NOT FALSE")
        .selectExpr(*sales.columns, "if(is_late, 'late', 'undated') AS reason")
    )
    return build_file_writer(quarantined_df, warehouse, "set_aside_sales")


def _with_week(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*",
        "trunc(transaction_date, 'week') AS week_start",
        f"datediff(date(loaded_at), week_start) >= {WEEK_CLOSES_AFTER_DAYS} AS is_late",
    )
