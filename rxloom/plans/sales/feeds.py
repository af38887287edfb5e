"""Conform each source feed to sales by product and organization.

``outlets`` is always the result of ``organizations.outlets.build_outlet_rollup``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.numbers import rounded_product
from rxloom.functions.parsing import parse_month_end, parse_period
from rxloom.functions.text import clean, cleaned
from rxloom.operators.joins import with_match_flag
from rxloom.operators.ordering import with_row_number
from rxloom.plans.sales import matching
from rxloom.plans.sales.rules import SalesLookups, SalesRules
from rxloom.sources.scratch import materialize

_UNIT_FACTOR = "CAST(coalesce(factor, 1) AS decimal(12,4))"


def with_market(staged_sales: DataFrame, lists: SalesLookups) -> DataFrame:
    """Add a ``market`` column derived from the feed and, for the admin feed, the product."""
    feed_id = F.col("feed_id")
    is_ec_product = F.col("product_id") == lists.rules.admin_ec_product_id
    market = (
        F.when(feed_id == lists.import_id("pack_feed"), "MM")
        .when(feed_id == lists.import_id("indication_feed"), "EC")
        .when(feed_id == lists.import_id("oc_feed"), "OC")
        .when((feed_id == lists.import_id("admin_feed")) & is_ec_product, "EC")
        .when((feed_id == lists.import_id("admin_feed")) & ~is_ec_product, "MM")
    )
    return staged_sales.withColumn("market", market)


def filter_valid_packs(pack_feed: DataFrame, lists: SalesLookups) -> DataFrame:
    """Return the raw pack rows, of any brand, with a period and a known outlet subcategory."""
    validated = matching.with_outcome(
        pack_feed, matching.pack_staging_requirements(lists)
    )
    return validated.filter(F.col("outcome") == matching.LOADED).drop("outcome")


def build_pack_sales(
    pack_feed: DataFrame, lists: SalesLookups, outlets: DataFrame
) -> DataFrame:
    """Convert packs to units, summed across outlets by period, pack and credited organization."""
    sale_cols = (
        "product_id",
        "product_key",
        "product_code",
        "market",
        "subcategory_code",
    )
    buyer_cols = ("entity_id", "org_type")
    return (
        matching.apply_requirements(
            pack_feed, matching.pack_requirements(lists, outlets)
        )
        .withColumns(
            cleaned("time_period", "subcategory_code")
            | {"product_code": F.col("listed_code")}
        )
        .groupBy("time_period", *sale_cols, *buyer_cols, "factor", "equivalence_factor")
        .agg(F.sum("pack_units").alias("packs"))
        .withColumn("transaction_date", parse_period("time_period"))
        .selectExpr(
            "time_period",
            "transaction_date",
            *sale_cols,
            *buyer_cols,
            f"{_UNIT_FACTOR} AS unit_factor",
            "equivalence_factor",
            "CAST(packs * unit_factor AS decimal(38,8)) AS qty",
        )
    )


def build_indication_sales(
    indication_feed: DataFrame, lists: SalesLookups, outlets: DataFrame
) -> DataFrame:
    """Allocate each outlet's monthly units to indications by indication share.

    The result stays at outlet grain within each organization. Sales are dated at month end.
    """
    product_cols = ("product_id", "product_key", "product_code")
    split_cols = ("indication", "indication_share", "subcat", "split_method")
    buyer_cols = ("channel_id", "outlet_entity_id", "entity_id")
    return (
        matching.apply_requirements(
            indication_feed, matching.indication_requirements(lists, outlets)
        )
        .withColumns(
            cleaned("month_id", "indication", "subcat", "split_method")
            | {"product_code": F.col("listed_code")}
        )
        .groupBy(
            "month_id",
            *product_cols,
            *split_cols,
            *buyer_cols,
            "factor",
            "equivalence_factor",
        )
        .agg(F.expr(f"sum(units * indication_share * {_UNIT_FACTOR}) AS allocated"))
        .withColumns(
            {
                "transaction_date": parse_month_end("month_id"),
                "confidence_level": confidence_level("split_method", lists.rules),
                "dose_units": rounded_product(
                    "allocated", F.expr("nvl(equivalence_factor, 1)")
                ),
            }
        )
        .selectExpr(
            "month_id",
            "transaction_date",
            *product_cols,
            *split_cols,
            "confidence_level",
            *buyer_cols,
            f"{_UNIT_FACTOR} AS unit_factor",
            "equivalence_factor",
            "CAST(allocated AS decimal(38,8)) AS qty",
            "dose_units",
        )
    )


def weekly_sales(
    weekly_feed: DataFrame, lists: SalesLookups, outlets: DataFrame
) -> DataFrame:
    """Convert weekly feed rows to units by product and credited organization, unaggregated."""
    return (
        matching.apply_requirements(
            weekly_feed, matching.weekly_requirements(lists, outlets)
        )
        .withColumn("outlet_subcat_code", clean("outlet_subcat_code"))
        .selectExpr(
            "transaction_date",
            "product_id",
            "product_key",
            "market",
            "outlet_subcat_code",
            "entity_id",
            "org_type",
            f"CAST(qty * {_UNIT_FACTOR} AS decimal(38,8)) AS qty",
        )
    )


def build_numbered_pack_sales(
    pack_feed: DataFrame, lists: SalesLookups, outlets: DataFrame
) -> DataFrame:
    """Add a ``row_id`` to :func:`build_pack_sales`, ordered by period string and thus by month."""
    return with_row_number(
        build_pack_sales(pack_feed, lists, outlets), ["time_period"], "row_id"
    )


def build_numbered_weekly_sales(
    weekly_feed: DataFrame, lists: SalesLookups, outlets: DataFrame
) -> DataFrame:
    """Add a ``row_id`` to :func:`weekly_sales`, ordered by transaction date."""
    # Sorting scans its input twice, so materialize the join result first.
    sales = materialize(weekly_sales(weekly_feed, lists, outlets))
    return with_row_number(sales, ["transaction_date"], "row_id")


def with_exclusion_score(
    weekly: DataFrame, lists: SalesLookups, name: str = "is_excluded"
) -> DataFrame:
    """Score weekly sales in column ``name``: one point each for an excluded product and buyer.

    A buyer is included only if its outlet subcategory is included in the sale's market and its
    account type isn't excluded. If rules conflict, exclusion takes precedence.
    """
    included_subcategories = (
        lists.cleaned("subcat_rule")
        .groupBy(F.col("code").alias("outlet_subcat_code"), "market")
        .agg(F.expr("bool_and(flag <=> 'Y') AS is_included"))
        .filter("is_included")
        .drop("is_included")
    )
    excluded_types = (
        lists.cleaned("account_rule")
        .filter("flag <> 'Y'")
        .selectExpr("code AS org_type")
    )
    flagged = with_match_flag(weekly, included_subcategories, "class_included")
    flagged = with_match_flag(flagged, excluded_types, "account_barred")
    product_score = F.when(
        F.col("product_id") != lists.rules.excluded_product_id, 0
    ).otherwise(1)
    buyer_score = F.expr("int(account_barred OR NOT class_included)")
    scored = flagged.withColumn(name, product_score + buyer_score)
    return scored.drop("class_included", "account_barred")


def confidence_level(split_method_col: str, rules: SalesRules) -> Column:
    """Map an uppercase split method to High, Medium or Low, or null if no pattern matches."""
    method = F.col(split_method_col)
    cases = (
        F.when(method.like(pattern), level)
        for pattern, level in rules.confidence_patterns
    )
    return F.coalesce(*cases)
