from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxloom.functions.holidays import (
    FixedDate,
    add_business_days,
    business_days_between,
)
from rxloom.plans.calendars import jobs
from rxloom.plans.calendars.business_days import business_calendar
from tests.support import day, create_df, to_sorted_tuples


def create_dates_df(spark, first_year, last_year):
    date_range = F.sequence(
        F.lit(date(first_year, 1, 1)), F.lit(date(last_year, 12, 31))
    )
    return spark.range(1).select(F.explode(date_range).alias("date_value"))


@pytest.fixture(scope="module")
def holidays(spark) -> dict[date, str]:
    calendar_df = business_calendar(create_dates_df(spark, 2010, 2030))
    return dict(
        to_sorted_tuples(
            calendar_df.filter("holiday = 1"), "date_value", "holiday_name"
        )
    )


def test_2021_has_twelve_holidays_and_251_business_days(spark, holidays):
    observed_dates = (
        "01-01 01-18 01-20 02-15 05-31 06-19 07-05 09-06 10-11 11-11 11-25 12-25"
    )
    assert [d for d in holidays if d.year == 2021] == [
        day(date_str) for date_str in observed_dates.split()
    ]
    assert (
        business_calendar(create_dates_df(spark, 2021, 2021))
        .filter("business_day = 1")
        .count()
        == 251
    )


def test_later_rule_takes_precedence_when_holidays_coincide(holidays):
    assert (
        holidays[date(2013, 1, 21)] == holidays[date(2025, 1, 20)] == "Inauguration Day"
    )


def test_only_the_observed_day_is_a_holiday(holidays):
    assert holidays[date(2023, 11, 10)] == "Veterans Day"
    non_holidays = {
        date(2023, 11, 11),
        date(2023, 1, 2),
        date(2020, 7, 3),
        date(2020, 6, 19),
    }
    assert not non_holidays & set(holidays)


def test_holiday_can_be_observed_in_previous_year(spark):
    rules = [FixedDate("New Year", 1, 1, saturday_shift=-1)]
    calendar_df = business_calendar(create_dates_df(spark, 2021, 2022), rules)
    assert to_sorted_tuples(calendar_df.filter("holiday = 1"), "date_value") == [
        (day("01-01"),),
        (day("12-31"),),
    ]
    last_week_count = business_days_between(
        F.lit(day("12-26")), F.lit(day("12-31")), rules
    )
    assert to_sorted_tuples(spark.range(1).select(last_week_count)) == [(4,)]


@pytest.mark.parametrize("days", [1, 10, 300])
def test_business_day_arithmetic_matches_numpy(spark, holidays, days):
    result_df = create_dates_df(spark, 2012, 2025).select(
        "date_value",
        add_business_days("date_value", days),
        business_days_between("date_value", F.date_add("date_value", days)),
    )
    calendar = np.busdaycalendar(holidays=list(holidays))
    for start_date, due_date, day_count in result_df.collect():
        assert due_date == np.busday_offset(
            start_date, days, roll="backward", busdaycal=calendar
        )
        next_date = start_date + timedelta(days=1)
        assert day_count == np.busday_count(
            next_date, next_date + timedelta(days=days), busdaycal=calendar
        )


def test_business_days_between_works_without_calendar_table(spark):
    df = create_df(
        spark, "a date, b date", [(date(1899, 12, 31), date(1900, 1, 31)), (None, None)]
    )
    assert to_sorted_tuples(df.select(business_days_between("a", "b"))) == [
        (None,),
        (21,),
    ]


def test_sale_on_weekend_holiday_counts_as_holiday_sale(spark, tables):
    sales = [
        {"product_id": 1, "transaction_date": date_str, "qty": qty}
        for date_str, qty in [("06-18", 38), ("06-19", 4), ("06-20", 2)]
    ]
    result_df = jobs.sales_per_business_day(spark, tables(staged_sales=sales))
    assert to_sorted_tuples(result_df) == [(1, day("06-01"), 44, 4, 2, 22, 2.0)]
