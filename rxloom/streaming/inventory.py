"""Streaming queries over site inventory reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxloom.functions.columns import expressions
from rxloom.plans.inventory.typed import get_valid_rows
from rxloom.sources.streams import build_table_writer
from rxloom.sources.warehouse import Warehouse


def monthly_inventory(
    site_inventory: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert whole-bottle totals per site and month into ``monthly_inventory``, late rows included."""
    monthly_totals_df = (
        get_valid_rows(site_inventory)
        .withColumn("report_month", F.trunc("inv_date", "month"))
        .groupBy("site", "report_month")
        .agg(
            *expressions(
                "sum(bigint(qty_sold)) AS bottles_sold",
                "sum(bigint(qty_received)) AS bottles_received",
                "sum(bigint(qty_on_hand)) AS bottles_on_hand",
                "count(*) AS reports",
                "max(inv_date) AS last_report_date",
            )
        )
    )
    # The month is the leading key column, so a batch rewrites only months near its report dates.
    return build_table_writer(
        monthly_totals_df, warehouse, "monthly_inventory", ["report_month", "site"]
    )
