"""Detect staged sales that may be double-counted in an outlet feed's weekly or monthly totals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.numbers import total
from rxloom.operators.range_join import range_join

# Feed rows are dated at period end. These feeds are monthly; all others are weekly.
MONTHLY_FEEDS = ("indication_feed",)

_PURCHASE_KEY = ("entity_id", "product_id")


def aggregate_feed_periods(**conformed_feeds: DataFrame) -> DataFrame:
    """Count rows and sum units by buyer, product and period for each feed, keyed by table name."""
    feed_dfs = (
        sales.select(
            F.lit(table_name).alias("source_table"),
            *_PURCHASE_KEY,
            "transaction_date",
            "qty"
        )
        for table_name, sales in conformed_feeds.items()
    )
    end = F.col("transaction_date")
    is_monthly = F.col("source_table").isin(*MONTHLY_FEEDS)
    start = F.when(is_monthly, F.trunc(end, "month")).otherwise(F.date_sub(end, 6))
    return (
        reduce(DataFrame.union, feed_dfs)
        .filter(not_null(*_PURCHASE_KEY, "transaction_date"))
        .groupBy(
            *_PURCHASE_KEY,
            "source_table",
            start.alias("period_start"),
            end.alias("period_end")
        )
        .agg(F.count("*").alias("feed_rows"), total("qty", scale=8).alias("feed_qty"))
    )


def join_sales_to_periods(staged_sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Range join each staged sale, by buyer and product, to every period containing its date."""
    return range_join(
        staged_sales.select(
            "row_id", "feed_id", *_PURCHASE_KEY, "transaction_date", "qty"
        ),
        periods,
        at="transaction_date",
        start="period_start",
        end="period_end",
        keys=_PURCHASE_KEY,
        bin_width=16,
    )
