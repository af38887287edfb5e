"""Entry points for the calendar jobs."""

from pyspark.sql import DataFrame, SparkSession

from rxloom.plans.calendars import business_days
from rxloom.sources.tables import get_code_list, read_table
from rxloom.sources.warehouse import Warehouse


def business_calendar(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the date dimension with US holidays and business days."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("business_calendar"):
        dates = get_code_list(read_table(spark, data_dir, "lookups"), "calendar")
        return warehouse.table("business_calendar").replace(
            business_days.business_calendar(dates)
        )


def sales_per_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly sales per business day so that months are comparable."""
    return business_days.compute_sales_per_business_day(
        read_table(spark, data_dir, "staged_sales")
    )
