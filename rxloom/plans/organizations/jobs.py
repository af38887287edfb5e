"""Entry points for the organization jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxloom.plans.organizations import attribution, hierarchy, outlets, tiers
from rxloom.settings import AS_OF
from rxloom.sources.tables import read_table, read_tables
from rxloom.sources.warehouse import Warehouse


def outlet_rollup(
    spark: SparkSession, data_dir: str, *, one_parent: bool = False
) -> DataFrame:
    """Map each provider's outlet identifier to the organization credited with its sales."""
    tables = read_tables(spark, data_dir, "outlet_xref", "org_edges", "entity_master")
    return outlets.build_outlet_rollup(*tables, one_parent)


def outlet_single_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each outlet to one parent and add the sales that would be credited to it."""
    resolved_parents = outlets.resolve_single_parents(
        *read_tables(spark, data_dir, "org_edges", "entity_master")
    )
    return outlets.with_outlet_sales(
        resolved_parents, read_table(spark, data_dir, "staged_sales")
    )


def outlet_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlet entities that share identifiers to find merge candidates."""
    return outlets.build_identity_clusters(read_table(spark, data_dir, "outlet_xref"))


def sales_org_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each staged sale to an organization, its parent and its grandparent."""
    sales = read_table(spark, data_dir, "staged_sales")
    buyers = attribution.read_buyers(spark, data_dir)
    attributed_sales = attribution.with_credited_organization(sales, buyers)
    sale_columns = (
        "row_id",
        "feed_id",
        "product_id",
        "transaction_date",
        "qty",
        "entity_id",
    )
    return attributed_sales.select(*sale_columns, *attribution.TIERS)


def org_tier_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate yearly sales and buyer counts by organization, parent and grandparent.

    All tiers are rolled up from the ``buyer_bitmaps`` table, which this job rebuilds.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("org_tier_totals"):
        return tiers.compute_tier_totals(_store_bitmaps(warehouse, data_dir))


def org_buyer_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF
) -> DataFrame:
    """Count each tier's retained, new and churned buyers year over year.

    Compares years through the ``as_of`` year using ``buyer_bitmaps``, which this job rebuilds.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("org_buyer_retention", as_of):
        return tiers.compute_buyer_retention(
            _store_bitmaps(warehouse, data_dir), as_of.year
        )


def org_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy into one row per entity and ancestor."""
    return hierarchy.get_ancestors(read_table(spark, data_dir, "org_edges"))


def org_subtree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales over each parent organization's subtree."""
    return hierarchy.aggregate_subtree_sales(
        *read_tables(spark, data_dir, "org_edges", "staged_sales")
    )


def org_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges that form hierarchy cycles, for data stewards to resolve."""
    return hierarchy.find_cycle_edges(read_table(spark, data_dir, "org_edges"))


def org_tier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts between the tiers used for sales attribution and the hierarchy edges."""
    return hierarchy.find_tier_conflicts(
        *read_tables(spark, data_dir, "org_edges", "entity_master")
    )


def _store_bitmaps(warehouse: Warehouse, data_dir: str) -> DataFrame:
    sales = read_table(warehouse.spark, data_dir, "staged_sales")
    bitmaps = tiers.build_buyer_bitmaps(
        sales, attribution.read_buyers(warehouse.spark, data_dir)
    )
    return warehouse.table("buyer_bitmaps").replace(bitmaps)
