"""Key uniqueness and referential integrity checks for facts and their lookups."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, as_column, expressions, not_null
from rxloom.functions.numbers import total
from rxloom.functions.text import clean, is_missing, pack_code
from rxloom.operators.joins import with_match_flag
from rxloom.plans.organizations.attribution import get_primary_affiliations
from rxloom.plans.organizations.outlets import get_outlet_edges, get_outlet_identifiers
from rxloom.plans.sales.fact import DIMENSIONS
from rxloom.sources.tables import get_code_list


def find_fanout_keys(
    outlet_xref: DataFrame, org_edges: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Find lookup keys that match more than one row and so duplicate the sales joined to them."""
    parents = get_outlet_edges(org_edges).drop("override_flag").distinct()
    identifiers = get_outlet_identifiers(outlet_xref)
    list_name = F.col("list_name")
    code = clean("code")
    lookup_id = F.coalesce(
        *(
            F.when(list_name == dim.list_name, F.col(dim.listed_id))
            for dim in DIMENSIONS
        )
    )
    lookup_code = F.when(list_name.isin("subcategory", "pack_ref"), code).when(
        list_name == "pack_map", pack_code(code, strip_hyphens=True)
    )
    key_dfs = [
        _keys(
            identifiers,
            F.lit("outlet_identifier"),
            id="feed_id",
            text="provider_identifier",
        ),
        _keys(parents, F.lit("outlet_parent"), id="outlet_entity_id"),
        _keys(
            get_primary_affiliations(org_edges),
            F.lit("primary_affiliation"),
            id="child_id",
        ),
        _keys(lookups, list_name, id=lookup_id),
        _keys(lookups, list_name, text=lookup_code),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), key_dfs)
        .groupBy("check_name", "key_id", "key_text")
        .agg(F.count("*").alias("matches"))
        .filter("matches > 1")
    )


def find_orphan_keys(
    sales: DataFrame, lookups: DataFrame, entity_master: DataFrame
) -> DataFrame:
    """Find foreign keys missing from their dimension, and summarize the affected sales."""
    dim_keys = entity_master.selectExpr(
        "'entity_id' AS column_name", "entity_id AS missing_id"
    )
    for id_column, list_name, lookup_key, _ in DIMENSIONS:
        dim_keys = dim_keys.union(
            get_code_list(lookups, list_name).selectExpr(f"'{id_column}'", lookup_key)
        )
    id_columns = ["entity_id", *(dimension.id_column for dimension in DIMENSIONS)]
    return (
        sales.unpivot(
            ["qty", "transaction_date"], id_columns, "column_name", "missing_id"
        )
        .filter(not_null("missing_id"))
        .groupBy("column_name", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            total("qty").alias("qty"),
            *expressions(
                "min(transaction_date) AS first_date",
                "max(transaction_date) AS last_date",
            ),
        )
        .join(dim_keys, ["column_name", "missing_id"], "left_anti")
    )


def compute_code_coverage(
    sources: Mapping[str, DataFrame], lookups: DataFrame
) -> DataFrame:
    """Return each source's normalized pack codes, flagging those found in the pack mapping."""
    codes = (
        rows.select(
            F.lit(name).alias("source_table"), F.col("product_code").alias("spelling")
        )
        for name, rows in sources.items()
    )
    coverage = (
        reduce(DataFrame.union, codes)
        .groupBy("source_table", "spelling")
        .count()
        .groupBy("source_table", _normalize_product_code("spelling"))
        .agg(*expressions("sum(count) AS row_count", "count(spelling) AS spellings"))
    )
    mapped_codes = get_code_list(lookups, "pack_map").select(
        _normalize_product_code("code")
    )
    return with_match_flag(coverage, mapped_codes, "is_mapped")


def check_market_listing(tagged_sales: DataFrame, lookups: DataFrame) -> DataFrame:
    """Aggregate sales by product and market, and flag whether the product is listed in that market.

    The comparison is null-safe: a sale with no market matches a listing with no market.
    """
    listings = (
        get_code_list(lookups, "market_product")
        .groupBy("product_id")
        .agg(F.collect_set(F.coalesce(clean("market"), F.lit(""))).alias("markets"))
    )
    sales_totals = tagged_sales.groupBy("product_id", "market").agg(
        F.count("*").alias("row_count"), total("qty").alias("qty")
    )
    return sales_totals.join(listings, "product_id", "left").selectExpr(
        *sales_totals.columns,
        "coalesce(array_size(markets), 0) AS listed_markets",
        "coalesce(array_contains(markets, coalesce(market, '')), false) AS is_listed",
    )


def _keys(rows: DataFrame, check_name: Column, **key_parts: ColumnOrName) -> DataFrame:
    """Select ``check_name`` and ``key_id``, ``key_text`` or both, dropping keys with any null."""
    key_cols = {f"key_{suffix}": as_column(part) for suffix, part in key_parts.items()}
    keyed = rows.withColumns({"check_name": check_name, **key_cols})
    return keyed.select("check_name", *key_cols).filter(not_null(*key_cols))


def _normalize_product_code(column: str) -> Column:
    code = F.when(~is_missing(column), pack_code(clean(column), strip_hyphens=True))
    return code.alias("product_code")
