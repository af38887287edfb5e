"""Period-over-period comparison of each product's units and buyers in standard reporting periods.

The periods overlap, so a sale can fall in several, and distinct buyer counts aren't additive. Sales
are therefore pre-aggregated to a buyer bitmap per product and day. Only these bitmaps are joined to
the periods, then unioned and compared with bitwise operations.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import safe_divide, total
from rxloom.operators.bitmaps import (
    BITS,
    WORD,
    count_ids,
    bitmap_difference,
    bitmap_union_agg,
    with_id_bit,
)
from rxloom.operators.range_join import range_join
from rxloom.sources.scratch import materialize

ROLLING_WEEKS = (4, 13, 26, 52)


class Period(NamedTuple):
    """A named date range and its prior comparison range. All bounds are inclusive."""

    period: str
    period_start: date
    period_end: date
    prior_start: date
    prior_end: date


def build_reporting_periods(
    as_of: date, rolling_weeks: Sequence[int] = ROLLING_WEEKS
) -> list[Period]:
    """Build rolling-week periods (vs. the preceding weeks) and MTD, QTD and YTD (vs. prior year)."""
    periods = []
    for weeks in rolling_weeks:
        length = timedelta(weeks=weeks)
        start = as_of - length + timedelta(days=1)
        periods.append(
            Period(f"last_{weeks}_weeks", start, as_of, start - length, as_of - length)
        )
    for unit, months in (("month", 1), ("quarter", 3), ("year", 12)):
        bounds = date(as_of.year, as_of.month - (as_of.month - 1) % months, 1), as_of
        periods.append(Period(f"{unit}_to_date", *bounds, *map(_subtract_year, bounds)))
    return periods


def compute_period_growth(sales: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return a row per product and period with non-excluded sales in the current or prior period.

    ``growth`` is the relative change in units, and is null unless the prior units are positive.
    ``gained_buyers`` bought only in the current period and ``lost_buyers`` only in the prior one.
    Product returns count like any other sale, and sales without a buyer contribute only to units.
    """
    if not periods:
        raise ValueError("at least one period is needed")
    period_structs = [
        F.struct(*map(F.lit, period)) for period in dict.fromkeys(periods)
    ]
    periods_df = (
        sales.sparkSession.range(1)
        .select(F.inline(F.array(*period_structs)))
        .toDF(*Period._fields)
    )
    date_ranges = periods_df.selectExpr(
        "*",
        """stack(2, false, period_start, period_end, true, prior_start, prior_end)
            AS (is_prior, first_day, last_day)""",
    )
    bounds = [day for period in periods for day in period[1:]]
    sales_in_range = sales.filter(
        F.col("transaction_date").between(min(bounds), max(bounds))
    )
    daily_bitmaps = materialize(_build_daily_buyer_bitmaps(sales_in_range))
    return (
        range_join(
            daily_bitmaps,
            date_ranges,
            at="transaction_date",
            start="first_day",
            end="last_day",
        )
        .groupBy("product_id", *Period._fields, WORD)
        .agg(
            *expressions(
                "sum(qty) FILTER (WHERE NOT is_prior) AS qty",
                "sum(qty) FILTER (WHERE is_prior) AS prior_qty",
            ),
            bitmap_union_agg(F.expr(f"if(is_prior, 0L, {BITS})")).alias("now"),
            bitmap_union_agg(F.expr(f"if(is_prior, {BITS}, 0L)")).alias("before"),
        )
        .groupBy("product_id", *Period._fields)
        .agg(
            total("qty").alias("qty"),
            total("prior_qty").alias("prior_qty"),
            count_ids("now").alias("buyers"),
            count_ids("before").alias("prior_buyers"),
            count_ids(bitmap_difference("now", "before")).alias("gained_buyers"),
            count_ids(bitmap_difference("before", "now")).alias("lost_buyers"),
        )
        .withColumn(
            "growth",
            F.when(
                F.col("prior_qty") > 0,
                safe_divide(F.expr("qty - prior_qty"), "prior_qty"),
            ),
        )
    )


def _build_daily_buyer_bitmaps(sales: DataFrame) -> DataFrame:
    included_sales = sales.filter(not_null("product_id")).filter("is_excluded = 0")
    grouped = with_id_bit(included_sales, "entity_id").groupBy(
        "product_id", "transaction_date", WORD
    )
    return grouped.agg(bitmap_union_agg().alias(BITS), F.sum("qty").alias("qty"))


def _subtract_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
