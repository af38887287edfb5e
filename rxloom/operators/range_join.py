"""Point-in-interval and interval overlap joins between two large tables.

For a ``BETWEEN`` condition, Spark compares every point with every interval that shares its join
key, or with all intervals if there is no key. This module instead divides the axis into a
hierarchy of bins, like a segment tree. Each interval is decomposed into the fewest bins that make
it up, and each point probes one bin per level, which turns the range join into an equi-join. Each
candidate pair appears at most once, and false positives occur only in the finest bin at either end
of an interval.

Two intervals overlap if and only if one contains the other's start, so an overlap join is
implemented as two point-in-interval joins.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.operators.joins import validate_join_columns, lookup_join
from rxloom.parallel import run_in_parallel
from rxloom.sources.scratch import materialize

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Each bin contains 2**_LEVEL_BITS child bins.
_LEVEL_BITS = 3
_MAX_BIN = 2.0**56


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    *,
    at: str,
    start: str,
    end: str,
    keys: Sequence[str] = (),
    how: JoinType = "inner",
    include_end: bool = True,
    bin_width: float = 1,
) -> DataFrame:
    """Join points to intervals on ``keys`` where ``start <= at <= end``.

    The three columns must be numbers, dates or timestamps. A null start or end makes the interval
    unbounded on that side. Null keys and points never match. Overlapping intervals and duplicate
    rows are allowed.

    ``bin_width`` is in days for dates and seconds for timestamps, and only affects performance.
    Set it close to the length of the shorter intervals; the cost of longer ones is logarithmic in
    their length. Points are deduplicated on ``keys`` and ``at``, so each is looked up only once.
    """
    _validate_join_args(points, intervals, keys, bin_width)
    distinct_points, intervals = run_in_parallel(
        points.sparkSession,
        lambda: materialize(
            points.filter(not_null(*keys, at)).select(*keys, at).distinct()
        ),
        lambda: materialize(intervals),
    )
    matches = _join_containing_intervals(
        distinct_points, intervals, at, (start, end), keys, include_end, bin_width
    )
    return lookup_join(points, matches, [*keys, at], how)


def overlap_join(
    rows: DataFrame,
    others: DataFrame,
    *,
    span: tuple[str, str],
    other_span: tuple[str, str],
    keys: Sequence[str] = (),
    how: JoinType = "inner",
    include_end: bool = True,
    bin_width: float = 1,
) -> DataFrame:
    """Join ``rows`` to ``others`` on ``keys`` where their intervals overlap.

    Each span is a pair of start and end column names. A null makes the interval unbounded on that
    side, and empty intervals never match. Intervals that share only an endpoint overlap only if
    ``include_end`` is set. Rows with the same keys and span are looked up once. See
    :func:`range_join` for the remaining behaviour.
    """
    _validate_join_args(rows, others, keys, bin_width)
    start, other_start = span[0], other_span[0]
    spans, others = run_in_parallel(
        rows.sparkSession,
        lambda: materialize(
            rows.filter(_is_within_upper_bound(*span, include_end))
            .select(*keys, *span)
            .distinct()
        ),
        lambda: materialize(
            others.filter(_is_within_upper_bound(*other_span, include_end))
        ),
    )

    def join_on_start(
        df: DataFrame, at: str, intervals: DataFrame, bounds: tuple
    ) -> DataFrame:
        points = df.filter(not_null(*keys, at)).select(*keys, at).distinct()
        start_matches = _join_containing_intervals(
            points, intervals, at, bounds, keys, include_end, bin_width
        )
        return lookup_join(df, start_matches, [*keys, at], "inner")

    def filter_null_start(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("_is_open", F.isnull(name)).filter("_is_open")

    starts_in_others, starts_in_spans = run_in_parallel(
        rows.sparkSession,
        partial(join_on_start, spans, start, others, other_span),
        partial(join_on_start, others, other_start, spans, span),
    )
    unbounded_dfs = filter_null_start(spans, start), filter_null_start(
        others, other_start
    )
    match_dfs = (
        starts_in_others,
        # Exclude pairs with equal starts, which the first join already found.
        starts_in_spans.filter(
            _is_within_upper_bound(start, other_start, include_end=False)
        ),
        lookup_join(*unbounded_dfs, [*keys, "_is_open"], "inner").drop("_is_open"),
    )
    # Wrap the bounds in a struct so the join is null-safe for unbounded intervals.
    span_key = {"_span": F.struct(*span)}
    matches = reduce(DataFrame.unionByName, match_dfs).withColumns(span_key)
    matches = matches.select("_span", *others.columns)
    return lookup_join(rows.withColumns(span_key), matches, [*keys, "_span"], how).drop(
        "_span"
    )


def _validate_join_args(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], bin_width: float
) -> None:
    if bin_width <= 0:
        raise ValueError(f"the width of a bin must be positive, not {bin_width}")
    validate_join_columns(rows, others, keys)


def _is_within_upper_bound(value_col: str, end: str, include_end: bool) -> Column:
    """Return whether ``value_col`` is within the upper bound ``end``; true if either is null."""
    return F.expr(
        f"(`{value_col}` {'<=' if include_end else '<'} `{end}`) IS NOT FALSE"
    )


def _join_containing_intervals(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    span: tuple[str, str],
    keys: Sequence[str],
    include_end: bool,
    bin_width: float,
) -> DataFrame:
    """Join distinct ``points`` to the materialized ``intervals`` that contain them."""
    start, end = span
    points = points.withColumn("_bin", _compute_bin(points, at, bin_width))
    min_bin, max_bin = (
        bin_id or 0 for bin_id in points.agg(F.min("_bin"), F.max("_bin")).first()
    )
    # Clamp intervals to the points' bin range so unbounded ones need no special handling.
    spans = intervals.withColumns(
        {
            "_from": F.greatest(
                _compute_bin(intervals, start, bin_width), F.lit(min_bin)
            ),
            "_to": F.least(_compute_bin(intervals, end, bin_width), F.lit(max_bin)) + 1,
        }
    ).filter("_from < _to")
    max_length = spans.agg(F.expr("max(_to - _from)")).first()[0] or 1
    # Each level is identified by the right shift applied to the finest-level bin index.
    shifts = list(range(0, max_length.bit_length(), _LEVEL_BITS))

    probes = points.withColumn("_shift", F.explode(F.lit(shifts)))
    probes = probes.withColumn("_bin", F.expr("shiftright(_bin, _shift)"))
    interval_bins = _split_spans_into_bins(spans, shifts, min_bin, max_bin)
    candidates = lookup_join(probes, interval_bins, [*keys, "_shift", "_bin"], "inner")
    matches = candidates.filter(
        _is_within_upper_bound(start, at, include_end=True)
        & _is_within_upper_bound(at, end, include_end)
    )
    return matches.select(at, *intervals.columns)


def _split_spans_into_bins(
    spans: DataFrame, shifts: list[int], min_bin: int, max_bin: int
) -> DataFrame:
    """Explode each span into the fully covered bins whose parent bin is not fully covered.

    No points lie outside ``min_bin`` to ``max_bin``, so a span that reaches either limit can
    safely be extended to the boundary of a top-level bin.
    """
    fanout = 2**_LEVEL_BITS
    max_width = 2 ** shifts[-1]
    spans_by_level = spans.withColumn("_shift", F.explode(F.lit(shifts))).selectExpr(
        "*",
        f"-shiftright(if(_from > {min_bin}, 0, pmod(_from, {max_width})) - _from, _shift) AS _first",
        f"shiftright(if(_to <= {max_bin}, 0, pmod(-_to, {max_width})) + _to, _shift) AS _stop",
        f"""if(_shift = {shifts[-1]}, _stop, least(_first + pmod(-_first, {fanout}), _stop))
            AS _wider_first""",
        f"greatest(_stop - pmod(_stop, {fanout}), _wider_first) AS _wider_stop",
    )
    edges_expr = "stack(2, _first, _wider_first, _wider_stop, _stop) AS (_edge_first, _edge_stop)"
    edge_ranges = spans_by_level.selectExpr("*", edges_expr).filter(
        "_edge_first < _edge_stop"
    )
    return edge_ranges.selectExpr(
        "*", "explode(sequence(_edge_first, _edge_stop - 1)) AS _bin"
    )


def _compute_bin(rows: DataFrame, name: str, width: float) -> Column:
    """Return a value's finest-level bin index. Rounding is safe because it is monotonic."""
    numeric_exprs = {
        "date": f"unix_date(`{name}`)",
        "timestamp_ntz": f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', `{name}`)",
    }
    numeric_value = F.expr(
        numeric_exprs.get(dict(rows.dtypes)[name], f"`{name}`")
    ).cast("double")
    clamped = F.greatest(
        F.least(numeric_value / width, F.lit(_MAX_BIN)), F.lit(-_MAX_BIN)
    )
    return F.when(not_null(name), F.floor(clamped))
