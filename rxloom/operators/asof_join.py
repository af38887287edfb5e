"""As-of join: match each row to the nearest row in time from another DataFrame.

To avoid generating candidate pairs, the timestamps of both sides are unioned into one timeline per
key, and right-side rows are forward- and back-filled along it. A timeline too large for one task is
split into slices, each seeded with the nearest row outside it (:mod:`rxloom.operators.sequences`).
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.operators.joins import validate_join_columns, lookup_join
from rxloom.operators.sequences import (
    Windows,
    first_after,
    apply_ordered_windows,
    last_before,
)
from rxloom.sources.scratch import materialize

Direction = Literal["backward", "forward", "nearest", "backward_first"]


def asof_join(
    rows: DataFrame,
    others: DataFrame,
    *,
    at: str,
    other_at: str,
    keys: Sequence[str] = (),
    direction: Direction = "backward",
    tolerance: float | timedelta | None = None,
    include_equal: bool = True,
    prefer: Sequence[str] = (),
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Add the columns of each row's as-of match in ``others`` on ``keys``, or nulls if unmatched.

    ``direction`` selects the latest match at or before ``at`` (backward), the earliest at or after
    it (forward), the closer of the two with ties going to the earlier (nearest), or the backward
    match with a forward fallback (backward_first). Matches more than ``tolerance`` away are
    excluded; it is a number of days for dates and a ``timedelta`` for timestamps.

    Right-side rows with the same timestamp are ranked by the ``prefer`` columns, then the remaining
    columns, and the greatest is used. Null keys and timestamps never match. The join never fans
    out, and all rows with the same keys and timestamp share a single lookup.
    """
    if direction not in Direction.__args__:
        raise ValueError(
            f"the direction must be one of {Direction.__args__}, not {direction!r}"
        )
    validate_join_columns(rows, others, keys)
    value_cols = [name for name in others.columns if name not in keys]
    right_rows = others.filter(not_null(*keys, other_at)).select(
        *keys,
        F.col(other_at).alias(at),
        F.struct(*dict.fromkeys([*prefer, *value_cols])).alias("_other"),
    )
    left_keys = rows.filter(not_null(*keys, at)).select(*keys, at).distinct()
    grouped = right_rows.unionByName(left_keys, allowMissingColumns=True).groupBy(
        *keys, at
    )
    timeline = grouped.agg(
        *expressions(
            "max(_other) AS _other", "bool_or(_other IS NULL) AS _is_asked", "0 AS _all"
        )
    )

    def fill_timeline(timeline: DataFrame, windows: Windows) -> DataFrame:
        return windows(
            timeline, _before=last_before("_other"), _after=first_after("_other")
        )

    def distance(other: Column) -> Column:
        is_date = dict(rows.dtypes)[at] == "date"
        return F.abs(
            F.datediff(other[other_at], at) if is_date else other[other_at] - F.col(at)
        )

    def get_candidate(name: str) -> Column:
        other = F.coalesce("_other", name) if include_equal else F.col(name)
        return (
            other if tolerance is None else F.when(distance(other) <= tolerance, other)
        )

    before = get_candidate("_before")
    after = get_candidate("_after")
    by_direction = {
        "backward": before,
        "forward": after,
        "backward_first": F.coalesce(before, after),
    }
    after_if_closer = F.when(distance(after) < distance(before), after)
    best_match = by_direction.get(direction, F.coalesce(after_if_closer, before, after))

    filled = apply_ordered_windows(
        materialize(timeline), keys or ["_all"], [at], fill_timeline
    )
    matches = filled.withColumn("_other", best_match).filter(
        "_is_asked AND _other IS NOT NULL"
    )
    matches = matches.select(
        *keys, at, *(F.col("_other")[name].alias(name) for name in value_cols)
    )
    return lookup_join(rows, matches, [*keys, at], how)
