"""Entry points for the inventory jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxloom.parallel import run_in_parallel
from rxloom.plans.inventory import report, stock, typed
from rxloom.plans.patients.statuses import read_statuses
from rxloom.settings import AS_OF, SERIES_START
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse


def inventory_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the site-by-month inventory report.

    The published table has one column per month. The result is returned in long format so that
    its schema doesn't depend on the data.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("inventory_report", as_of):
        inventory = read_table(spark, data_dir, "site_inventory")
        months = report.get_report_months(inventory, as_of)
        wide_df = warehouse.table("inventory_report").replace(
            report.build_wide_report(inventory, months)
        )
        return report.unpivot_report(wide_df, months)


def inventory_report_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the latest month of the inventory report as up to 250,000 numbered rows."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("inventory_report_extract", as_of):
        extract_df = report.build_report_extract(
            read_table(spark, data_dir, "site_inventory"), as_of
        )
        return warehouse.table("inventory_report_extract").replace(
            extract_df.orderBy("line_number")
        )


def inventory_measure_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = ("Bottles Received", "Bottles Sold", "Bottles On Hand"),
    as_of: date = AS_OF,
) -> DataFrame:
    """Pivot the selected inventory report measures into one column per month."""
    inventory = read_table(spark, data_dir, "site_inventory")
    return report.build_wide_report(
        inventory, report.get_report_months(inventory, as_of), measures
    )


def inventory_hidden_sites(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the sites hidden from the report, to reconcile its detail rows with its totals."""
    inventory = read_table(spark, data_dir, "site_inventory")
    return report.summarize_hidden_sites(
        inventory, list(report.get_report_months(inventory, as_of))
    )


def inventory_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot bottles sold per site and year into twelve month columns, with totals."""
    return report.build_year_pivot(typed.read_valid_rows(spark, data_dir))


def inventory_typed_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load valid stock reports as typed rows, and quarantine invalid ones as raw strings.

    Returns all rows with parsed types, each with its validation errors in ``faults``.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("inventory_typed_load"):
        checked_df = typed.with_validation_errors(
            read_table(spark, data_dir, "site_inventory")
        )
        valid_df = typed.parse_inventory_rows(checked_df.filter("faults = ''"))
        invalid_df = checked_df.filter("faults <> ''")
        loaded_df, quarantined_df = run_in_parallel(
            spark,
            lambda: warehouse.table("typed_inventory").replace(valid_df),
            lambda: warehouse.table("inventory_quarantine").replace(invalid_df),
        )
    return loaded_df.unionByName(typed.parse_inventory_rows(quarantined_df))


def trailing_weeks_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weeks on hand per site and report date from trailing four-week sales."""
    return stock.trailing_weeks_on_hand(typed.read_valid_rows(spark, data_dir))


def inventory_rollforward_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock reports that don't reconcile with the previous report."""
    return stock.rollforward_breaks(typed.read_valid_rows(spark, data_dir))


def stockout_spells(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the stockout periods for each site and pack."""
    return stock.stockout_spells(typed.read_valid_rows(spark, data_dir), as_of)


def stock_shelf_time(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each delivery's shelf time and remaining quantity using FIFO aging."""
    return stock.shelf_times(typed.read_valid_rows(spark, data_dir), as_of)


def month_end_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SERIES_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each site's closing stock for every month."""
    return stock.month_end_stock(typed.read_valid_rows(spark, data_dir), start, as_of)


def inventory_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_silent_days: int = stock.MIN_SILENT_BUSINESS_DAYS,
) -> DataFrame:
    """Find site reporting gaps of at least ``min_silent_days`` business days (default five)."""
    return stock.reporting_gaps(
        typed.read_valid_rows(spark, data_dir), as_of, min_silent_days
    )


def stockout_unreported_days(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    min_silent_days: int = stock.MIN_SILENT_BUSINESS_DAYS,
) -> DataFrame:
    """Measure how much of each stockout falls in a reporting gap and is therefore only inferred."""
    valid_df = typed.read_valid_rows(spark, data_dir)
    return stock.unreported_stockout_days(valid_df, as_of, min_silent_days)


def inventory_vs_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pharmacy's bottles sold with its patient shipments by month."""
    statuses = read_statuses(spark, data_dir)
    return stock.sales_vs_shipments(typed.read_valid_rows(spark, data_dir), statuses)
