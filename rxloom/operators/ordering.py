"""Global row numbers and running totals without a single-partition window.

Rows are sorted into range partitions and materialized. One aggregate per partition is then
collected to the driver to compute the partition offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName
from rxloom.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a global, 1-based row number as the first column, ordered by ``order_by``.

    The remaining columns break ties, so the result is deterministic.
    """
    tiebreakers = [
        column for column in rows.columns if column not in map(str, order_by)
    ]
    sorted_df = _sort_into_partitions(rows, [*order_by, *tiebreakers])
    offset, _ = _compute_partition_offsets(sorted_df, F.count("*"), "bigint")
    row_number = offset + F.col("_index") + 1
    return sorted_df.select(row_number.alias(name), "*").drop("_part", "_index")


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    *,
    before: str,
    overall: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows (``before``) and all rows (``overall``).

    ``value_col`` must have an exact numeric type.
    """
    sum_type = rows.agg(F.sum(value_col)).dtypes[0][1]
    sorted_df = _sort_into_partitions(rows, order_by)
    offset, grand_total = _compute_partition_offsets(
        sorted_df, F.sum(value_col), sum_type
    )
    window = Window.partitionBy("_part").orderBy("_index")
    local_sum = F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    sums = {
        before: (offset + F.zeroifnull(local_sum)).cast(sum_type),
        overall: grand_total,
    }
    return sorted_df.withColumns(sums).drop("_part", "_index")


def _sort_into_partitions(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    # Use the source partition ID as the last sort key to spread identical rows across tasks.
    sorted_df = rows.withColumn("_part", F.spark_partition_id()).orderBy(
        *order_by, "_part"
    )
    index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return materialize(
        sorted_df.withColumns({"_part": F.spark_partition_id(), "_index": index})
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, size: Column, size_type: str
) -> tuple[Column, Column]:
    """Return each row's offset (``size`` summed over preceding partitions) and the grand total."""
    sizes = dict(sorted_df.groupBy("_part").agg(size).collect())
    ordered_sizes = (
        sizes.get(part_id) or 0 for part_id in range(max(sizes, default=0) + 1)
    )
    offsets_sql = ", ".join(
        f"'{offset}'" for offset in accumulate(ordered_sizes, initial=0)
    )
    offsets = F.expr(f"CAST(array({offsets_sql}) AS array<{size_type}>)")
    return F.get(offsets, "_part"), F.element_at(offsets, -1)
