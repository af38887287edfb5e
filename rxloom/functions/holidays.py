"""Holiday and business day calculations using date arithmetic.

No calendar table is needed, so these functions work for any date and apply directly to fact tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, as_column

_SATURDAY, _SUNDAY = 5, 6


@dataclass(frozen=True)
class FixedDate:
    """A fixed-date holiday, optionally shifted off weekends or limited to certain years."""

    name: str
    month: int
    day: int
    saturday_shift: int = 0
    sunday_shift: int = 0
    first_year: int | None = None
    # (n, r): observed only when year % n == r.
    year_cycle: tuple[int, int] | None = None

    def observed(self, year: Column) -> Column:
        """Return the observed date for ``year``, or null if the holiday doesn't apply that year."""
        if self.first_year is not None:
            year = F.when(year >= self.first_year, year)
        if self.year_cycle is not None:
            year = F.when(F.pmod(year, self.year_cycle[0]) == self.year_cycle[1], year)
        nominal_date = F.make_date(year, F.lit(self.month), F.lit(self.day))
        if not (self.saturday_shift or self.sunday_shift):
            return nominal_date
        shifts = F.expr(
            f"array(0, 0, 0, 0, 0, {self.saturday_shift}, {self.sunday_shift})"
        )
        return F.date_add(nominal_date, F.get(shifts, F.weekday(nominal_date)))


@dataclass(frozen=True)
class NthWeekday:
    """A holiday on the n-th occurrence of a weekday in a month; ``n = -1`` means the last."""

    name: str
    month: int
    weekday: str
    n: int

    def observed(self, year: Column) -> Column:
        """Return the observed date for ``year``."""
        month_start = F.make_date(year, F.lit(self.month), F.lit(1))
        if self.n > 0:
            return F.next_day(
                F.date_add(month_start, 7 * (self.n - 1) - 1), self.weekday
            )
        return F.next_day(F.date_add(F.last_day(month_start), 7 * self.n), self.weekday)


HolidayRules = Sequence[FixedDate | NthWeekday]

# US holidays as observed by the company. If two share a date, the later rule's name is used.
US_HOLIDAYS: HolidayRules = (
    FixedDate("New Year's Day", 1, 1),
    NthWeekday("Martin Luther King's Day", 1, "Monday", 3),
    FixedDate("Inauguration Day", 1, 20, sunday_shift=1, year_cycle=(4, 1)),
    NthWeekday("Presidents' Day", 2, "Monday", 3),
    NthWeekday("Memorial Day", 5, "Monday", -1),
    FixedDate("Emancipation Day", 6, 19, sunday_shift=1, first_year=2021),
    FixedDate("Independence Day", 7, 4, sunday_shift=1),
    NthWeekday("Labor Day", 9, "Monday", 1),
    NthWeekday("Columbus Day", 10, "Monday", 2),
    FixedDate("Veterans Day", 11, 11, saturday_shift=-1, sunday_shift=1),
    NthWeekday("Thanksgiving Day", 11, "Thursday", 4),
    FixedDate("Christmas Day", 12, 25),
)


def is_weekend(day: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day).isin(_SATURDAY, _SUNDAY)


def holiday_name(day: ColumnOrName, rules: HolidayRules = US_HOLIDAYS) -> Column:
    """Return the name of the holiday observed on ``day``, or null if there is none."""
    day = as_column(day)
    # A weekend shift can move a January or December holiday into the adjacent year.
    year_by_month = {1: F.year(F.add_months(day, 1)), 12: F.year(F.add_months(day, -1))}
    calendar_year = F.year(day)
    names = [
        F.when(
            rule.observed(year_by_month.get(rule.month, calendar_year)) == day,
            rule.name,
        )
        for rule in reversed(rules)
    ]
    return F.coalesce(*names, F.lit(None).cast("string"))


def business_days_between(
    start: ColumnOrName, end: ColumnOrName, rules: HolidayRules = US_HOLIDAYS
) -> Column:
    """Count the business days from ``start`` (exclusive) to a later ``end`` (inclusive)."""
    start, end = as_column(start), as_column(end)
    n_weekdays = weekdays_between(start, end)
    return n_weekdays - F.array_size(_get_weekday_holidays(start, end, rules))


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays in ``(start, end]``, a cheap upper bound on :func:`business_days_between`."""
    return (_to_weekday_ordinal(end) - _to_weekday_ordinal(start)).cast("int")


def add_business_days(
    day: ColumnOrName, days: int, rules: HolidayRules = US_HOLIDAYS
) -> Column:
    """Return the date ``days`` business days after ``day``."""
    if days < 1:
        raise ValueError(f"days must be positive, not {days}")
    day = as_column(day)
    # Look far enough ahead even if every holiday falls on a weekday in each year spanned.
    max_weekdays = days + len(rules) * (days // 200 + 2)
    holidays = _get_weekday_holidays(
        day, F.date_add(day, 7 * (max_weekdays // 5 + 1)), rules
    )
    # In date order, each holiday on or before the target advances it by one weekday.
    return F.aggregate(
        F.transform(F.sort_array(holidays), _to_weekday_ordinal),
        _to_weekday_ordinal(day) + days,
        lambda target, holiday: target + (holiday <= target).cast("long"),
        _from_weekday_ordinal,
    )


def _get_weekday_holidays(start: Column, end: Column, rules: HolidayRules) -> Column:
    """Return an array of the distinct holiday dates in ``(start, end]``, excluding weekends."""
    years = F.sequence(F.year(F.date_sub(start, 7)), F.year(F.date_add(end, 7)))
    dates_by_year = F.transform(
        years,
        lambda year: F.array(*(rule.observed(year) for rule in rules)).cast(
            "array<date>"
        ),
    )
    return F.array_distinct(
        F.filter(
            F.flatten(dates_by_year),
            lambda day: (day > start) & (day <= end) & ~is_weekend(day),
        )
    )


def _to_weekday_ordinal(day: ColumnOrName) -> Column:
    """Convert a date to a consecutive weekday ordinal. Weekends map to the preceding Friday."""
    week = F.floor((F.unix_date(day) + 3) / 7)
    return week * 5 + F.least(F.weekday(day), F.lit(4))


def _from_weekday_ordinal(ordinal: Column) -> Column:
    """Convert an ordinal from :func:`_to_weekday_ordinal` back to a weekday date."""
    return F.date_from_unix_date(
        (F.floor(ordinal / 5) * 7 + F.pmod(ordinal, 5) - 3).cast("int")
    )
