"""Tests for unit and buyer metrics across overlapping reporting periods."""

import pytest

from rxloom.plans.sales.periods import (
    Period,
    compute_period_growth,
    build_reporting_periods,
)
from rxloom.sources.tables import read_table
from tests.support import day, to_sorted_tuples

METRIC_COLUMNS = (
    "qty",
    "prior_qty",
    "buyers",
    "prior_buyers",
    "gained_buyers",
    "lost_buyers",
    "growth",
)


def sale(entity_id, sale_date, qty=1, product=1, is_excluded=0):
    columns = ("entity_id", "transaction_date", "qty", "product_id", "is_excluded")
    return dict(zip(columns, (entity_id, sale_date, qty, product, is_excluded)))


def test_periods_ending_on_leap_day_compare_with_end_of_prior_february():
    periods = {
        name: list(map(str, bounds))
        for name, *bounds in build_reporting_periods(day("2020-02-29"))
    }
    assert periods["last_4_weeks"] == [
        "2020-02-02",
        "2020-02-29",
        "2020-01-05",
        "2020-02-01",
    ]
    assert periods["month_to_date"] == [
        "2020-02-01",
        "2020-02-29",
        "2019-02-01",
        "2019-02-28",
    ]
    assert periods["quarter_to_date"] == periods["year_to_date"]


def test_counts_distinct_buyers_in_each_overlapping_period(spark, tables):
    rows = [
        *(
            sale(1, sale_date)
            for sale_date in ("01-31", "02-01", "02-28", "03-01", "03-31", "04-01")
        ),
        sale(65, "02-10", 2),
        sale(-7, "03-10", 3),
        sale(None, "03-10"),
        sale(2, "03-10", 50, is_excluded=1),
        sale(2, None),
        sale(1, "02-10", -4, product=2),
    ]
    march = Period("march", *map(day, ("03-01", "03-31", "02-01", "02-28")))
    widened = Period("widened", *map(day, ("02-01", "03-31", "02-01", "02-28")))
    sales_df = read_table(spark, tables(staged_sales=rows), "staged_sales")
    growth_df = compute_period_growth(sales_df, [march, widened, march])
    assert to_sorted_tuples(growth_df, "product_id", "period", *METRIC_COLUMNS) == [
        (1, "march", 6, 4, 2, 2, 1, 1, 0.5),
        (1, "widened", 10, 4, 3, 2, 1, 0, 1.5),
        (2, "march", 0, -4, 0, 1, 0, 1, None),
        (2, "widened", -4, -4, 1, 1, 0, 0, None),
    ]
    with pytest.raises(ValueError, match="at least one period"):
        compute_period_growth(sales_df, [])
