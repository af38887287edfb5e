"""Load late-arriving sales into a table partitioned by month.

Sales have no merge key, so any month partition that receives new rows is fully reloaded from the
source. This makes the reload idempotent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.numbers import total
from rxloom.sources.files import SharedPath
from rxloom.sources.scratch import materialize
from rxloom.sources.stored import StoredTable

MONTH_COLUMN = "sale_month"


def with_month(sales: DataFrame) -> DataFrame:
    """Add the month partition column, which is null for sales without a date."""
    return sales.withColumn(MONTH_COLUMN, F.trunc("transaction_date", "month"))


def write_by_month(sales: DataFrame, folder: SharedPath) -> None:
    """Write evenly distributed sales without a shuffle, as one file per task and month partition."""
    # This replaces the writer's own sort by month and clusters the labels for run-length encoding.
    # The remaining data is mostly ids, which Snappy compresses poorly.
    sorted_sales = sales.sortWithinPartitions(MONTH_COLUMN, "feed_id", "product_id")
    sorted_sales.write.parquet(
        str(folder), partitionBy=MONTH_COLUMN, compression="zstd"
    )


def reload_months(
    table: StoredTable, sales: DataFrame, new_sales: DataFrame
) -> DataFrame:
    """Reload the partitions affected by ``new_sales`` from ``sales``, and report on every month."""
    affected_months = [
        month for (month,) in new_sales.select(MONTH_COLUMN).distinct().collect()
    ]
    counts_before = materialize(table.read().groupBy(MONTH_COLUMN).count())
    updated_sales = table.replace_partitions(
        sales.filter(in_months("transaction_date", affected_months))
    )
    return (
        updated_sales.selectExpr(MONTH_COLUMN, "0L AS before", "1 AS after", "qty")
        .union(counts_before.selectExpr(MONTH_COLUMN, "count", "0", "NULL"))
        .groupBy(MONTH_COLUMN)
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            total("qty").alias("qty_after"),
        )
        .withColumn(
            "reloaded",
            F.coalesce(in_months(MONTH_COLUMN, affected_months), F.lit(False)),
        )
    )


def find_months_with_new_rows(
    table: StoredTable, sales: DataFrame
) -> list[date | None]:
    """Return the months with rows not yet in ``table``, assuming ``sales`` is append-only."""
    source_counts, target_counts = (
        df.groupBy(MONTH_COLUMN).count() for df in (with_month(sales), table.read())
    )
    return [month for month, _ in source_counts.subtract(target_counts).collect()]


def in_months(date_col: str, months: Sequence[date | None]) -> Column:
    """Build a date range predicate for ``months``, so the scan can skip other months' files."""
    predicates = (
        (
            f"{date_col} >= DATE '{month}' AND {date_col} <= last_day('{month}')"
            if month
            else f"{date_col} IS NULL"
        )
        for month in months
    )
    return F.expr(" OR ".join(["false", *predicates]))
