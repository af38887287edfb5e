"""Build ring charts that classify sales and referrals into four status colours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.text import clean
from rxloom.operators.bands import (
    join_points_to_bands,
    generate_ring_grid,
    generate_ring_points,
    with_bands,
)
from rxloom.plans.patients.statuses import REFERRAL_KEY
from rxloom.sources.scratch import materialize

# Indexed by color_code, which also determines the band order around the ring.
COLORS = ("Gray", "Red", "Yellow", "Green")


def build_confidence_rings(sales: DataFrame) -> DataFrame:
    """Build ring chart points for each product, coloured by sales confidence level."""
    color_codes = (
        sales.filter(not_null("product_id"))
        .withColumn("level", clean("confidence_level"))
        .selectExpr(
            "product_id",
            """CASE level WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END
               AS color_code""",
        )
    )
    points = generate_ring_points(_build_color_bands(color_codes, "product_id"))
    return points.select("product_id", "radius", "step", "degrees", "x", "y", "color")


def build_outcome_bands(statuses: DataFrame) -> DataFrame:
    """Build ring chart bands for each pharmacy from the latest dated status of each referral."""
    color_code_expr = """CASE WHEN status = 'SHIPPED' THEN 3
                         WHEN status IN ('PENDING', 'APPROVED') THEN 2
                         WHEN status IN ('DENIED', 'CANCELLED', 'DISCONTINUED') THEN 1
                         ELSE 0 END"""
    referrals = statuses.groupBy(*REFERRAL_KEY).agg(
        F.expr(
            f"max_by({color_code_expr}, struct(status_date, status_id)) AS color_code"
        )
    )
    return _build_color_bands(referrals, "pharmacy").selectExpr(
        "pharmacy",
        "color_code",
        "color",
        "count AS referrals",
        "start_degrees",
        "end_degrees",
    )


def generate_band_points(bands: DataFrame, chart_key: str) -> DataFrame:
    """Generate chart points for bands with ``color``, ``start_degrees`` and ``end_degrees``."""
    bands = materialize(
        bands.select(chart_key, "color", "start_degrees", "end_degrees")
    )
    points = join_points_to_bands(
        generate_ring_grid(bands.select(chart_key).distinct()), bands, [chart_key]
    )
    return points.select(chart_key, "radius", "step", "degrees", "x", "y", "color")


def _build_color_bands(rows: DataFrame, chart_key: str) -> DataFrame:
    bands = with_bands(
        rows.groupBy(chart_key, "color_code").count(),
        [chart_key],
        "color_code",
        "count",
    )
    return bands.withColumn("color", F.get(F.lit(list(COLORS)), "color_code"))
