"""Strict parsers for numeric and date strings. Malformed input returns null.

Spark's casts accept formats that are invalid in the source feeds (``1e3``, ``2021-7``), so each
parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, as_column
from rxloom.functions.text import fully_matches

QUANTITY_TYPE = "decimal(18,4)"

_NUMBER_PATTERN = " *[+-]?[0-9]{1,12}([.][0-9]{1,4})? *"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LENIENT_NUMBER_PATTERN = "[+-]?[$]?[0-9,]*[.]?[0-9]+([Ee][+-]?[0-9]+)?"


def parse_number(column: ColumnOrName) -> Column:
    """Parse a decimal with up to 12 integer and 4 fractional digits, ignoring space padding."""
    return F.when(
        fully_matches(column, _NUMBER_PATTERN),
        as_column(column).try_cast(QUANTITY_TYPE),
    )


def parse_quantity(column: ColumnOrName) -> Column:
    """Parse like :func:`parse_number`, but treat a blank string as zero."""
    return F.when(F.rtrim(column) == "", 0).otherwise(parse_number(column))


def looks_numeric(column: ColumnOrName) -> Column:
    """Check if a spreadsheet would read the string as a number (``1,043``, ``1053E2``, ``$5``)."""
    return F.coalesce(fully_matches(column, _LENIENT_NUMBER_PATTERN), F.lit(False))


def parse_date(column: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(
        fully_matches(column, _ISO_DATE_PATTERN), as_column(column).try_cast("date")
    )


def parse_period(column: ColumnOrName) -> Column:
    """Parse a valid date in strict ``MMddyyyy`` format."""
    iso_date = F.regexp_replace(column, "(..)(..)(....)", "$3-$1-$2")
    return F.when(F.length(column) == 8, parse_date(iso_date))


def parse_month_end(column: ColumnOrName) -> Column:
    """Parse a month in strict ``yyyyMM`` format and return its last day."""
    iso_date = F.regexp_replace(column, "(....)(..)", "$1-$2-01")
    return F.when(F.length(column) == 6, F.last_day(parse_date(iso_date)))
