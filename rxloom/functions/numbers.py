"""Exact sums, products and ratios of decimal quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, as_column


def total(column: ColumnOrName, scale: int = 4) -> Column:
    """Aggregate to an exact ``decimal(38, scale)`` sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(f"decimal(38,{scale})")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def rounded_product(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply a ``decimal(38,12)`` amount by a ``decimal(12,4)`` factor, rounding once to scale 4.

    Direct multiplication exceeds 38 digits of precision, so Spark would first round to scale 6,
    and double rounding could push a value just below the midpoint upward. The integer and
    fractional parts are multiplied separately because each of those products fits.
    """
    amount = as_column(amount)
    factor = as_column(factor).cast("decimal(12,4)")
    integer_part = F.when(amount < 0, F.ceil(amount)).otherwise(F.floor(amount))
    fractional_part = (amount % 1).cast("decimal(12,12)")
    return (integer_part * factor + F.round(fractional_part * factor, 4)).cast(
        "decimal(38,4)"
    )
