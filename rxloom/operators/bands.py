"""Compute ring chart bands and point coordinates from category weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.operators.range_join import JoinType, range_join

# Default ring radii and point density. Each ring has (radius - 1) * density angular steps.
RING_RADII = range(5, 11)
RING_DENSITY = 11

_DEGREES_EXPR = "360 * step / _steps AS degrees"
_POSITION_EXPRS = (
    "round(radius * cos(radians(degrees)), 6) AS x",
    "round(radius * sin(radians(degrees)), 6) AS y",
)


def with_bands(
    shares: DataFrame, chart_keys: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Assign each chart's categories consecutive angular bands proportional to their weights.

    ``shares`` has one row per chart and category. Band boundaries are added both in degrees and
    as exact cumulative weights: ``start_weight`` and ``end_weight`` out of ``chart_weight``.
    """
    chart_window = Window.partitionBy(*chart_keys)
    end_weight = F.sum(weight_col).over(chart_window.orderBy(order_col))
    return shares.withColumns(
        {
            "start_weight": end_weight - F.col(weight_col),
            "end_weight": end_weight,
            "chart_weight": F.sum(weight_col).over(chart_window),
        }
    ).selectExpr(
        "*",
        "try_divide(360 * start_weight, chart_weight) AS start_degrees",
        "try_divide(360 * end_weight, chart_weight) AS end_degrees",
    )


def generate_ring_points(
    bands: DataFrame, radii: Sequence[int] = RING_RADII, density: int = RING_DENSITY
) -> DataFrame:
    """Explode bands with integer weights into points: ``radius, step, degrees, x, y``.

    Each band generates only its own steps, using integer arithmetic. This avoids a join to a grid
    and guarantees that a point on the boundary between two bands belongs to both.
    """
    return (
        _with_rings(bands.filter("chart_weight > 0"), radii, density)
        .selectExpr(
            "*",
            "int((_steps * start_weight + chart_weight - 1) div chart_weight) AS _first",
            "int((_steps * end_weight) div chart_weight) AS _last",
        )
        .filter("_first <= _last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS step")
        .selectExpr("*", _DEGREES_EXPR)
        .selectExpr("*", *_POSITION_EXPRS)
        .drop("_steps", "_first", "_last")
    )


def generate_ring_grid(
    charts: DataFrame, radii: Sequence[int] = RING_RADII, density: int = RING_DENSITY
) -> DataFrame:
    """Explode each chart into a full ``radius, step, degrees`` grid from 0 to 360 degrees."""
    steps = _with_rings(charts, radii, density).selectExpr(
        "*", "explode(sequence(0, _steps)) step"
    )
    return steps.selectExpr("*", _DEGREES_EXPR).drop("_steps")


def join_points_to_bands(
    points: DataFrame,
    bands: DataFrame,
    chart_keys: Sequence[str] = (),
    how: JoinType = "inner",
) -> DataFrame:
    """Range join polar points (``radius``, ``degrees``) to bands and add ``x`` and ``y``.

    A band covers ``start_degrees`` to ``end_degrees`` inclusive, wrapping around 0 if its end is
    less than its start. Bands may overlap or leave gaps. Without ``chart_keys``, all points share
    the same bands. Use ``how="left"`` to keep unmatched points.
    """
    wraps_around = "coalesce(end_degrees < start_degrees, false)"
    arcs = bands.filter(
        "start_degrees IS NOT NULL AND end_degrees IS NOT NULL"
    ).selectExpr(
        "*",
        f"""stack(2,
            true, double(start_degrees), if({wraps_around}, NULL, double(end_degrees)),
            {wraps_around}, NULL, double(end_degrees)
        ) AS (_exists, _arc_start, _arc_end)""",
    )
    bounds = {"start": "_arc_start", "end": "_arc_end"}
    joined = range_join(
        points, arcs.filter("_exists"), at="degrees", keys=chart_keys, how=how, **bounds
    )
    return joined.drop("_exists", *bounds.values()).selectExpr("*", *_POSITION_EXPRS)


def _with_rings(rows: DataFrame, radii: Sequence[int], density: int) -> DataFrame:
    if min(radii) < 2:
        raise ValueError("a ring needs a radius of at least 2")
    rings = rows.withColumn("radius", F.explode(F.lit(list(radii))))
    return rings.withColumn("_steps", (F.col("radius") - 1) * density)
