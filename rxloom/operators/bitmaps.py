"""Sparse bitmaps for storing, merging and comparing exact sets of integer IDs.

A set has one row per non-empty ``word`` of 64 consecutive IDs, with ``bits`` as the membership
mask. Unions group by word, which distributes a large set across tasks. A single-ID set takes 16
bytes, compared with 4,096 for Spark's ``bitmap_construct_agg``. Unlike distinct counts, stored
bitmaps give exact cardinalities for rollups and for intersections between groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, as_column

WORD, BITS = "word", "bits"


def with_id_bit(rows: DataFrame, id_column: str) -> DataFrame:
    """Add the ``word`` index and ``bits`` mask for each row's ID; both are null for a null ID."""
    id_expr = f"bigint(`{id_column}`)"
    word = f"shiftright({id_expr}, 6)"
    bits = f"shiftleft(1L, int({id_expr} & 63))"
    return rows.withColumns({WORD: F.expr(word), BITS: F.expr(bits)})


def bitmap_union_agg(bits: ColumnOrName = BITS) -> Column:
    """Aggregate bitmaps into their union. The grouping keys must include ``word``."""
    return F.zeroifnull(F.bit_or(bits))


def bitmap_intersection(bits: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the intersection of two bitmasks for the same word."""
    return as_column(bits).bitwiseAND(as_column(other))


def bitmap_difference(bits: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the bits set in ``bits`` but not in ``other``, for the same word."""
    return bitmap_intersection(bits, F.bitwise_not(other))


def count_ids(bits: ColumnOrName = BITS) -> Column:
    """Aggregate a bitmap into its cardinality. Each group must have one row per ``word``."""
    return F.zeroifnull(F.sum(F.bit_count(bits)))
