"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def expressions(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods like ``agg`` that don't accept SQL."""
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


def not_null(*column_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))
