"""Ordered window functions for skewed data, where a key may be too large for one task.

A standard window sends all rows for a key to one task. :func:`apply_ordered_windows` detects hot
keys and range-partitions their rows into consecutive slices. Each function is evaluated within a
slice, then combined with a carry-over value computed from one summary row per slice. The results
match those of a standard window::

    def get_state_changes(rows, windows):
        rows = windows(rows, before=lag_struct("state"))
        return windows(rows.where("state <> before.state"), earlier_changes=count_before())

    changes = apply_ordered_windows(events, ["account"], ["event_id"], get_state_changes)
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rxloom.operators.joins import lookup_join
from rxloom.sources.scratch import materialize

# Session config: keys with more rows than this threshold are split into slices.
HOT_KEY_ROWS_SETTING = "spark.rxloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SLICE_COLUMN = "_slice"


class WindowFunction(NamedTuple):
    """A window function that can be computed per slice and merged across a key's slices."""

    value: Column
    # Evaluates the function, both over a slice's rows and over a key's slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice into its summary, given the value and the sort key.
    summarize: Callable[[Column, Column], Column]
    # Merges the within-slice result with the cross-slice result, which may be null.
    combine: Callable[[Column, Column], Column]
    # Spark recomputes unbounded-following frames for every row, so reverse the sort instead.
    direction: Callable[[str], Column] = F.asc

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(*map(self.direction, order_by))


@dataclass(frozen=True)
class Windows:
    """Adds one column per named window function, partitioned by ``keys`` and any extra keys."""

    keys: Sequence[str]
    order: Sequence[str]

    def __call__(
        self, rows: DataFrame, /, *extra_keys: str, **functions: WindowFunction
    ) -> DataFrame:
        keys = [*self.keys, *extra_keys]
        null_col = F.lit(None)
        return rows.withColumns(
            {
                name: f.combine(f.over(f.value, f.window(keys, self.order)), null_col)
                for name, f in functions.items()
            }
        )


class _SlicedWindows(Windows):
    def __call__(
        self, rows: DataFrame, /, *extra_keys: str, **functions: WindowFunction
    ) -> DataFrame:
        slice_keys = [*self.keys, *extra_keys, _SLICE_COLUMN]
        carry_cols, results = {}, {}
        for name, f in functions.items():
            slice_window = f.window(slice_keys, self.order)
            summary_window = f.window(slice_keys[:-1], [_SLICE_COLUMN])
            summary = f.summarize(f.value, F.struct(*self.order))
            carry_cols[f"_carried_{name}"] = f.over(summary, summary_window)
            results[name] = f.combine(
                f.over(f.value, slice_window), F.col(f"_carried_{name}")
            )
        summaries = rows.groupBy(*slice_keys).agg(
            *(c.alias(name) for name, c in carry_cols.items())
        )
        # Materialize the summaries, or each subsequent window would double the query plan's size.
        return (
            rows.join(materialize(summaries), slice_keys)
            .withColumns(results)
            .drop(*carry_cols)
        )


def lag_struct(*columns: str) -> WindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the key's first row."""
    return WindowFunction(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def lead_struct(*columns: str) -> WindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the key's last row."""
    return WindowFunction(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def last_before(column: str) -> WindowFunction:
    """Return the last non-null value of ``column`` in the key's preceding rows."""
    return _nearest_value(column, F.max_by, F.asc)


def first_after(column: str) -> WindowFunction:
    """Return the first non-null value of ``column`` in the key's following rows."""
    return _nearest_value(column, F.min_by, F.desc)


def _nearest_value(
    column: str, agg_func: Callable, direction: Callable
) -> WindowFunction:
    frame = (Window.unboundedPreceding, -1)
    return WindowFunction(
        F.col(column),
        lambda value, window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(*frame)
        ),
        lambda value, sort_key: agg_func(value, F.when(value.isNotNull(), sort_key)),
        F.coalesce,
        direction,
    )


def sum_before(value: Column) -> WindowFunction:
    """Sum ``value`` over the key's preceding rows, returning 0 if there are none."""
    return WindowFunction(
        value,
        lambda col, window: F.sum(col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda col, _: F.sum(col),
        lambda local_sum, offset: F.zeroifnull(local_sum) + F.zeroifnull(offset),
    )


def sum_all(value: Column) -> WindowFunction:
    """Sum ``value`` over all rows for the key."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        value,
        lambda col, window: F.sum(col).over(window.rowsBetween(*frame)),
        lambda col, _: F.sum(col),
        lambda local_sum, key_total: F.coalesce(key_total, local_sum),
    )


def count_before() -> WindowFunction:
    """Count the key's preceding rows."""
    return sum_before(F.lit(1))


def count_all() -> WindowFunction:
    """Count all rows for the key."""
    return sum_all(F.lit(1))


def apply_ordered_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, Windows], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with windows partitioned by ``keys`` and sorted by ``order_by``.

    Keys must be non-null. The ordering is ascending and must have no ties. Between windows,
    ``transform`` may filter rows and add columns, but must not drop columns. One Spark job runs
    up front to detect hot keys.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    hot_keys = (
        rows.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)
    )

    def apply_unsliced(df: DataFrame) -> DataFrame:
        # Partitioning by the keys alone lets all the windows share one shuffle.
        return transform(df.repartition(*keys), Windows(keys, order_by))

    if hot_keys.isEmpty():
        return apply_unsliced(rows)
    hot_keys = materialize(hot_keys)
    sliced = _assign_slices(
        lookup_join(rows, hot_keys, keys, "left_semi"), [*keys, *order_by]
    )
    hot_results = transform(sliced, _SlicedWindows(keys, order_by)).drop(_SLICE_COLUMN)
    return apply_unsliced(lookup_join(rows, hot_keys, keys, "left_anti")).unionByName(
        hot_results
    )


def _assign_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    n_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning scans its input twice and resamples its boundaries on every evaluation,
    # so materialize both the input and the output.
    partitioned = materialize(rows).repartitionByRange(n_slices, *order_by)
    return materialize(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
