"""Validation and lookup requirements that outlet feed rows must meet to be loaded.

The rules are defined once, as a list of requirements per feed. The load and the audits of dropped
rows and join fan-out all use the same list, so they can't drift apart.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.text import clean, is_missing, pack_code
from rxloom.operators.joins import broadcast_if_small, lookup_join, with_match_flag
from rxloom.plans.sales.rules import SalesLookups

LOADED = "loaded"

_MATCH_KEY = "match_key"


class Requirement(NamedTuple):
    """A predicate on a raw row or, if ``lookup`` is set, a join key that must exist in it."""

    # The outcome assigned to rows that fail this requirement.
    failure: str
    test: Column
    lookup: DataFrame | None = None


def apply_requirements(
    feed: DataFrame, requirements: Sequence[Requirement]
) -> DataFrame:
    """Return the rows that meet all requirements, once per combination of lookup matches."""
    for _, expr, lookup in requirements:
        if lookup is None:
            feed = feed.filter(expr)
        else:
            feed = lookup_join(
                feed.withColumn(_MATCH_KEY, expr), lookup, _MATCH_KEY, "inner"
            )
    return feed.drop(_MATCH_KEY)


def with_outcome(feed: DataFrame, requirements: Sequence[Requirement]) -> DataFrame:
    """Add each row's first failure, or ``LOADED``, as ``outcome``, without filtering or fan-out."""
    df, failures = feed, []
    for failure, expr, lookup in requirements:
        if lookup is not None:
            df = with_match_flag(
                df.withColumn(_MATCH_KEY, expr),
                lookup.select(_MATCH_KEY),
                f"_{failure}",
            )
            expr = F.col(f"_{failure}")
        failures.append(F.when(expr, None).otherwise(failure))
    return df.select(
        *feed.columns, F.coalesce(*failures, F.lit(LOADED)).alias("outcome")
    )


def with_match_count(feed: DataFrame, requirements: Sequence[Requirement]) -> DataFrame:
    """Return each row that meets all requirements once, with its join fan-out as ``times``."""
    df = feed.withColumn("times", F.lit(1))
    for _, expr, lookup in requirements:
        if lookup is None:
            df = df.filter(expr)
        else:
            match_counts = lookup.groupBy(_MATCH_KEY).count()
            df = lookup_join(
                df.withColumn(_MATCH_KEY, expr), match_counts, _MATCH_KEY, "inner"
            )
            df = df.selectExpr(*feed.columns, "times * count AS times")
    return df


def pack_staging_requirements(lists: SalesLookups) -> list[Requirement]:
    """Require a period and a known outlet subcategory to stage a pack row of any brand."""
    subcategories = lists.cleaned("subcategory").selectExpr(f"code AS {_MATCH_KEY}")
    return [
        Requirement("no_date", ~is_missing("time_period")),
        Requirement("unknown_subcategory", clean("subcategory"), subcategories),
    ]


def pack_requirements(lists: SalesLookups, outlets: DataFrame) -> list[Requirement]:
    """Require a valid staging row, a mapped pack of the feed's brands and a known outlet."""
    pack_mappings = lists.cleaned("pack_map").select(
        pack_code("code", strip_hyphens=True).alias(_MATCH_KEY),
        "label",
        F.col("factor").alias("equivalence_factor"),
    )
    packs = lists.cleaned("pack_ref").select(
        lists.padded("code").alias("padded_code"),
        lists.padded("product_key").alias("product_key"),
        F.col("code").alias("listed_code"),
    )
    brand_products = (
        _get_market_products(lists, "MM")
        .filter(F.col("brand").isin(*lists.rules.pack_brands))
        .select(
            "product_id",
            lists.padded("product_key").alias("product_key"),
            "market",
            "factor",
        )
    )
    products = (
        pack_mappings.distinct()
        .withColumn("padded_code", lists.padded(_MATCH_KEY))
        .join(packs, "padded_code")
        .join(brand_products.distinct(), "product_key")
        .drop("label", "padded_code")
    )
    return [
        *pack_staging_requirements(lists),
        Requirement("no_product", clean("product_code"), broadcast_if_small(products)),
        Requirement(
            "unknown_outlet",
            clean("account_id"),
            _get_feed_outlets(lists, outlets, "pack_feed"),
        ),
    ]


def indication_requirements(
    lists: SalesLookups, outlets: DataFrame
) -> list[Requirement]:
    """Require an included product of the feed's brands, an outlet in any roster and a known channel."""
    brand_products = (
        lists.cleaned("market_product")
        .filter("market = 'EC' AND flag = 'Y'")
        .filter(F.col("brand").isin(*lists.rules.indication_brands))
        .select("product_key", "product_id", "factor")
    )
    equivalence_factors = lists.cleaned("pack_map").select(
        pack_code("code").alias(_MATCH_KEY), F.col("factor").alias("equivalence_factor")
    )
    channel_ids = F.lit(lists.outlet_channel_ids).cast("array<bigint>")
    products = (
        lists.cleaned("pack_ref")
        .selectExpr(f"code AS {_MATCH_KEY}", "code AS listed_code", "product_key")
        .join(brand_products, "product_key")
        .join(equivalence_factors, _MATCH_KEY, "left")
        .withColumn("channel_id", F.explode_outer(channel_ids))
    )
    roster_feeds = (
        lists.cleaned("master_feed")
        .filter(F.col("label").contains(lists.rules.outlet_channel))
        .selectExpr("code_id AS feed_id")
    )
    roster_outlets = (
        lookup_join(outlets, roster_feeds, "feed_id", "left_semi")
        .drop("feed_id")
        .withColumnRenamed("provider_identifier", _MATCH_KEY)
        .distinct()
    )
    return [
        Requirement(
            "no_product", pack_code(clean("product_code")), broadcast_if_small(products)
        ),
        Requirement("unknown_outlet", clean("outlet_id"), roster_outlets),
        Requirement("no_channel", F.lit(bool(lists.outlet_channel_ids))),
    ]


def weekly_requirements(lists: SalesLookups, outlets: DataFrame) -> list[Requirement]:
    """Require the active feed id, a date, a known product and a known outlet or sub-outlet."""
    products = _get_market_products(lists, "OC").select(
        lists.padded("product_key").alias(_MATCH_KEY),
        "product_id",
        "product_key",
        "market",
        "factor",
    )
    outlet = clean("outlet_number")
    sub_outlet = clean("ins_number")
    outlet_key = F.when(
        sub_outlet.startswith("NS"), F.concat(outlet, F.lit("^I"), sub_outlet)
    ).otherwise(outlet)
    return [
        Requirement("other_feed", F.col("feed_id") == lists.import_id("weekly_feed")),
        Requirement("no_date", not_null("transaction_date")),
        Requirement("no_product", lists.padded(clean("product_group")), products),
        Requirement(
            "unknown_outlet",
            outlet_key,
            _get_feed_outlets(lists, outlets, "weekly_feed"),
        ),
    ]


# (table name, requirements builder, units column) for each feed.
FEEDS = (
    ("pack_feed", pack_requirements, "pack_units"),
    ("indication_feed", indication_requirements, "units"),
    ("weekly_feed", weekly_requirements, "qty"),
)


def _get_market_products(lists: SalesLookups, market: str) -> DataFrame:
    """Return the products in a market. Products with a null market belong to every market."""
    return lists.cleaned("market_product").filter(
        F.coalesce("market", F.lit(market)) == market
    )


def _get_feed_outlets(
    lists: SalesLookups, outlets: DataFrame, table_name: str
) -> DataFrame:
    """Return a feed's outlets, keyed by that feed's provider identifiers."""
    feed_outlets = outlets.filter(F.col("feed_id") == lists.master_id(table_name))
    return feed_outlets.drop("feed_id").withColumnRenamed(
        "provider_identifier", _MATCH_KEY
    )
