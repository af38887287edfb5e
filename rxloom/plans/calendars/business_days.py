"""Add holiday and business-day flags to any DataFrame with a date column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.holidays import (
    US_HOLIDAYS,
    HolidayRules,
    business_days_between,
    holiday_name,
    is_weekend,
)
from rxloom.functions.numbers import safe_divide, total


def with_business_days(
    rows: DataFrame, date_col: str, rules: HolidayRules = US_HOLIDAYS
) -> DataFrame:
    """Add ``holiday`` and ``business_day`` flags and a ``holiday_name`` column."""
    with_holidays = rows.withColumn("holiday_name", holiday_name(date_col, rules))
    is_holiday = not_null("holiday_name")
    return with_holidays.select(
        *rows.columns,
        is_holiday.cast("int").alias("holiday"),
        (~is_holiday & ~is_weekend(date_col)).cast("int").alias("business_day"),
        "holiday_name",
    )


def business_calendar(dates: DataFrame, rules: HolidayRules = US_HOLIDAYS) -> DataFrame:
    """Build the date dimension: one row per ``date_value``, with its weekday name and flags."""
    distinct_dates = (
        dates.filter(not_null("date_value")).select("date_value").distinct()
    )
    with_day_names = distinct_dates.withColumn(
        "day_name", F.date_format("date_value", "EEEE")
    )
    return with_business_days(with_day_names, "date_value", rules)


def compute_sales_per_business_day(
    sales: DataFrame, rules: HolidayRules = US_HOLIDAYS
) -> DataFrame:
    """Compute sales per business day by product and month, with holiday and weekend totals."""
    # Pre-aggregate by day so the holiday rules are evaluated on fewer rows.
    daily_sales = (
        sales.filter(not_null("transaction_date"))
        .groupBy("product_id", "transaction_date")
        .agg(F.sum("qty").alias("qty"))
    )
    month_bounds = (F.date_sub("sale_month", 1), F.last_day("sale_month"))
    return (
        with_business_days(daily_sales, "transaction_date", rules)
        .groupBy("product_id", F.trunc("transaction_date", "month").alias("sale_month"))
        .agg(
            total("qty").alias("qty"),
            total(F.expr("if(holiday = 1, qty, NULL)")).alias("holiday_qty"),
            total(F.expr("if(holiday = 0 AND business_day = 0, qty, NULL)")).alias(
                "weekend_qty"
            ),
        )
        .withColumn("business_days", business_days_between(*month_bounds, rules))
        .withColumn("qty_per_business_day", safe_divide("qty", "business_days"))
    )
