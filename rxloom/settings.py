"""Reporting dates shared across jobs. Every job that uses one accepts it as an argument."""

from datetime import date

# The as-of date for reports, also used as the end date of open intervals.
AS_OF = date(2021, 6, 30)

# The start date of the daily and monthly time series.
SERIES_START = date(2019, 1, 1)
