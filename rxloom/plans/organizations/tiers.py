"""Yearly sales and exact distinct buyer counts at every tier, from one stored summary table.

The summary stores each organization's buyers per year as a bitmap. Parent, grandparent and total
tiers are bitmap unions, and year-over-year comparisons are bitwise, so sales are never rescanned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import total
from rxloom.operators.bitmaps import (
    BITS,
    WORD,
    count_ids,
    bitmap_intersection,
    bitmap_difference,
    bitmap_union_agg,
    with_id_bit,
)
from rxloom.plans.organizations.attribution import TIERS, with_credited_organization

_ROLLUP_COLUMNS = ("sale_year", *reversed(TIERS))


def build_buyer_bitmaps(sales: DataFrame, all_buyers: DataFrame) -> DataFrame:
    """Build buyer bitmaps by year and organization, with ``row_count`` and ``qty`` per word."""
    sales_by_buyer = (
        sales.filter(not_null("transaction_date"))
        .groupBy(
            F.year("transaction_date").alias("sale_year"), "entity_id", "entity_type"
        )
        .agg(*expressions("count(*) AS row_count", "sum(qty) AS qty"))
    )
    credited_sales = with_id_bit(
        with_credited_organization(sales_by_buyer, all_buyers), "entity_id"
    )
    return credited_sales.groupBy(*_ROLLUP_COLUMNS, WORD).agg(
        bitmap_union_agg().alias(BITS), *_volume_aggregates()
    )


def compute_tier_totals(bitmaps: DataFrame) -> DataFrame:
    """Compute yearly sales and distinct buyers by organization, parent, grandparent and overall."""
    grouped_by_tier = _rollup_by_tier(
        bitmaps, [bitmap_union_agg().alias(BITS), *_volume_aggregates()]
    )
    return grouped_by_tier.agg(*_volume_aggregates(), count_ids().alias("buyers"))


def compute_buyer_retention(bitmaps: DataFrame, last_year: int) -> DataFrame:
    """Compare each year's ``buyers`` with the previous year's at every tier.

    ``retained`` counts buyers in both years, ``gained`` those only in the current year and ``lost``
    those only in the previous one. A group has a row for each year up to ``last_year`` in which
    any of the three is nonzero.
    """
    stacked_bitmaps = bitmaps.filter(not_null(WORD)).selectExpr(
        *TIERS,
        WORD,
        f"stack(2, sale_year, {BITS}, 0L, sale_year + 1, 0L, {BITS}) AS (sale_year, now, before)",
    )
    union_aggregates = [
        bitmap_union_agg(name).alias(name) for name in ("now", "before")
    ]
    return _rollup_by_tier(
        stacked_bitmaps.filter(F.col("sale_year") <= last_year), union_aggregates
    ).agg(
        count_ids("now").alias("buyers"),
        count_ids(bitmap_intersection("now", "before")).alias("retained"),
        count_ids(bitmap_difference("now", "before")).alias("gained"),
        count_ids(bitmap_difference("before", "now")).alias("lost"),
    )


def _rollup_by_tier(
    bitmaps: DataFrame, word_aggregates: Sequence[Column]
) -> GroupedData:
    """Roll up each bitmap word with ``word_aggregates``, then group the result by year and tier."""
    # Only grouping() can distinguish a rolled-up tier from a null id.
    tier_expr = """CASE WHEN grouping(organization_id) = 0 THEN 'organization'
                   WHEN grouping(parent_id) = 0 THEN 'parent'
                   WHEN grouping(grandparent_id) = 0 THEN 'grandparent'
                   ELSE 'total' END AS tier"""
    grouping_sets = [
        [*_ROLLUP_COLUMNS[:depth], WORD] for depth in range(1, len(_ROLLUP_COLUMNS) + 1)
    ]
    rolled_up_words = bitmaps.groupingSets(grouping_sets, *_ROLLUP_COLUMNS, WORD).agg(
        F.expr(tier_expr), *word_aggregates
    )
    return rolled_up_words.groupBy("sale_year", "tier", *reversed(TIERS))


def _volume_aggregates() -> list[Column]:
    return [F.sum("row_count").alias("row_count"), total("qty").alias("qty")]
