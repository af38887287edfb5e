"""Range partitioning by key, so that an update rewrites only the affected ranges.

IDs and dates increase over time, and most updates target recent values. Hash bucketing would
scatter those across the table, while range partitioning colocates them. A key starts a new range
if its hash is a multiple of the target range size. Ranges therefore split automatically as the
table grows, regardless of key distribution and without counting rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

# The partition column, which holds the inclusive lower bound of each row's range.
KEY_RANGE = "key_range"
FIRST_RANGE = -(2**63)

# Session setting for the average number of keys per range. Safe to change at any time.
KEYS_PER_RANGE_SETTING = "spark.rxloom.keysPerRange"
DEFAULT_KEYS_PER_RANGE = 100_000


def with_key_range(
    rows: DataFrame, key_cols: Sequence[str], range_starts: Sequence[int]
) -> DataFrame:
    """Add a column with the greatest range start at or below each row's key ordinal.

    Uses binary search, so ``range_starts`` must be sorted in ascending order.
    """
    if len(range_starts) == 1:
        return rows.withColumn(KEY_RANGE, F.lit(range_starts[0]).cast("long"))
    ordinal = _key_ordinal(rows, key_cols)
    bounds = F.split(F.lit(",".join(map(str, range_starts))), ",").cast("array<long>")

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= ordinal, index + step).otherwise(
            index
        )

    steps = F.lit(
        [2**power for power in reversed(range(len(range_starts).bit_length()))]
    )
    return rows.withColumn(
        KEY_RANGE, F.get(bounds, F.aggregate(steps, F.lit(0), advance_index))
    )


def find_affected_ranges(
    rows: DataFrame, key_cols: Sequence[str], range_starts: Sequence[int]
) -> tuple[set[int], set[int]]:
    """Return the starts of the existing ranges containing ``rows``, and the rows' split points."""
    keys_per_range = int(
        rows.sparkSession.conf.get(KEYS_PER_RANGE_SETTING, str(DEFAULT_KEYS_PER_RANGE))
    )
    split_point = F.when(
        F.xxhash64(*key_cols) % keys_per_range == 0, _key_ordinal(rows, key_cols)
    )
    ranges = (
        with_key_range(rows, key_cols, range_starts)
        .select(KEY_RANGE, split_point)
        .distinct()
        .collect()
    )
    return {start for start, _ in ranges}, {split for _, split in ranges} - {None}


def _key_ordinal(rows: DataFrame, key_cols: Sequence[str]) -> Column:
    """Map the first key column to a long.

    Integers and dates keep their sort order, with nulls first. Other types are hashed.
    """
    data_type = rows.schema[key_cols[0]].dataType
    if not isinstance(data_type, IntegralType | DateType):
        return F.xxhash64(key_cols[0])
    ordinal = (
        F.unix_date(key_cols[0])
        if isinstance(data_type, DateType)
        else F.col(key_cols[0])
    )
    return F.coalesce(ordinal.cast("long"), F.lit(FIRST_RANGE))
