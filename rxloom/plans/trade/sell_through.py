"""Reconciliation of distributor sales with reported outlet and pharmacy receipts, by pack."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.numbers import safe_divide, total
from rxloom.functions.parsing import (
    parse_date,
    parse_month_end,
    parse_period,
    parse_quantity,
)
from rxloom.functions.text import clean, is_missing, pack_code
from rxloom.operators.bloom import selective_join
from rxloom.plans.trade.current import current_versions

# The precision is low enough that Spark preserves all eight decimal places on subtraction.
_UNITS_TYPE = "decimal(35,8)"


def get_effective_versions(history: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the history rows for current versions and manual overrides, without duplicates."""
    current = current_versions(history).select("src_id", "history_id")
    effective_keys = current.union(
        overrides.select("src_id", "ref_history_id")
    ).distinct()
    return selective_join(
        history, effective_keys, ["history_id", "src_id"], "left_semi"
    )


def compute_sell_through(
    distributor_sales: DataFrame,
    site_inventory: DataFrame,
    pack_feed: DataFrame,
    indication_feed: DataFrame,
) -> DataFrame:
    """Compute each pack's monthly units by reporter, and the gap between units sold and received.

    Rows without a pack code or a valid date are ignored. No lookup is joined, so there is no row
    loss or fan-out from one.
    """
    allocated_units = F.col("units") * F.col("indication_share")
    reports = (
        _select_reported_units(
            distributor_sales,
            "distributor",
            parse_date("sale_date"),
            parse_quantity("qty_units"),
        ),
        _select_reported_units(
            site_inventory,
            "pharmacy",
            parse_date("inv_date"),
            parse_quantity("qty_received"),
        ),
        _select_reported_units(
            pack_feed,
            "outlet",
            parse_period(F.rtrim("time_period")),
            F.col("pack_units"),
        ),
        _select_reported_units(
            indication_feed,
            "outlet",
            parse_month_end(F.rtrim("month_id")),
            allocated_units,
        ),
    )
    monthly_units = (
        reduce(DataFrame.union, reports)
        .groupBy("product_code", "sale_month")
        .agg(
            *(
                total(F.expr(f"if(reporter = '{name}', units, NULL)"), 8)
                .cast(_UNITS_TYPE)
                .alias(name)
                for name in ("distributor", "pharmacy", "outlet")
            )
        )
    )
    received_units = F.col("pharmacy") + F.col("outlet")
    gap = (F.col("distributor") - received_units).cast("decimal(38,8)")
    cumulative_window = Window.partitionBy("product_code").orderBy("sale_month")
    return monthly_units.select(
        "product_code",
        "sale_month",
        F.col("distributor").cast("decimal(38,4)").alias("distributor_units"),
        F.col("pharmacy").cast("decimal(38,4)").alias("pharmacy_units"),
        F.col("outlet").cast("decimal(38,8)").alias("outlet_units"),
        gap.alias("gap_units"),
        F.sum(gap).over(cumulative_window).alias("gap_to_date"),
        F.when(
            F.col("distributor") > 0, safe_divide(received_units, "distributor")
        ).alias("capture_rate"),
    )


def _select_reported_units(
    rows: DataFrame, reporter: str, event_date: Column, units: Column
) -> DataFrame:
    return rows.filter(~is_missing("product_code") & event_date.isNotNull()).select(
        pack_code(clean("product_code"), strip_hyphens=True).alias("product_code"),
        F.trunc(event_date, "month").alias("sale_month"),
        F.lit(reporter).alias("reporter"),
        units.cast(_UNITS_TYPE).alias("units"),
    )
