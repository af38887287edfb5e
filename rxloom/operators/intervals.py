"""Operators for dated events and the intervals between them.

These use standard windows with no skew handling, so callers should pre-aggregate to a few rows per
key and day. Window partition size is then bounded by the date range rather than the event count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_day_when(condition: Column, date_col: str, keys: Sequence[str]) -> Column:
    """Return the key's earliest date on or after the current row's where ``condition`` is true.

    Equivalent to a forward as-of self-join, but computed in a single window pass in descending
    date order.
    """
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    return F.min(F.when(condition, F.col(date_col))).over(desc_window)


def with_run_number(
    rows: DataFrame, keys: Sequence[str], start: str, end: str, name: str
) -> DataFrame:
    """Number each key's runs of consecutive days, starting at 1 (gaps and islands).

    Interval bounds are inclusive. Overlapping or adjacent intervals get the same number.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_run = F.when(F.datediff(start, prev_max_end) <= 1, 0).otherwise(1)
    return rows.withColumn(name, is_new_run).withColumn(
        name, F.sum(name).over(window).cast("int")
    )


def sum_by_period(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str], n_periods: int
) -> DataFrame:
    """Sum the measures of active intervals per key and ``period``, from 0 to ``n_periods - 1``.

    Each row covers ``[from_period, to_period)``; a null ``to_period`` is open-ended. Totals are a
    running sum of deltas, added at each interval's start and subtracted at its end, so the cost is
    independent of interval length.
    """
    # The zero-sign event ensures that every key's series starts at period 0.
    boundary_events = F.expr(f"""inline(array(
            named_struct('period', 0, '_sign', 0),
            named_struct('period', greatest(from_period, 0), '_sign', 1),
            named_struct('period', greatest(coalesce(to_period, {n_periods}), 0), '_sign', -1)
        ))""")
    deltas = (
        intervals.select(*keys, *measures, boundary_events)
        .filter(F.col("period") < n_periods)
        .groupBy(*keys, "period")
        .agg(
            *(
                F.expr(f"sum(coalesce(`{name}`, 0) * _sign) AS `{name}`")
                for name in measures
            )
        )
    )
    window = Window.partitionBy(*keys).orderBy("period")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(window) for name in measures}
        | {"_next_change": F.lead("period", default=n_periods).over(window)}
    )
    exploded_periods = F.expr("explode(sequence(period, _next_change - 1)) AS period")
    return running_totals.select(*keys, exploded_periods, *measures)
