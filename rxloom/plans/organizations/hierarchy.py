"""Traverse the organization hierarchy to any depth, allowing for multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import total
from rxloom.functions.text import clean
from rxloom.operators.graphs import cyclic_core, shortest_paths
from rxloom.operators.joins import lookup_join, with_match_flag
from rxloom.sources.schemas import ORGANIZATION


def get_ancestors(org_edges: DataFrame) -> DataFrame:
    """Return each entity's ancestors with their ``distance`` and an ``is_root`` flag."""
    edges = _get_hierarchy_edges(org_edges)
    children = edges.filter("source <> target").selectExpr("source AS target")
    return with_match_flag(shortest_paths(edges), children, "has_parent").selectExpr(
        "source AS entity_id",
        "target AS ancestor_id",
        "distance",
        "NOT has_parent AS is_root",
    )


def aggregate_subtree_sales(org_edges: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum each parent's own sales and those of its whole subtree, counting each member once."""
    edges = _get_hierarchy_edges(org_edges)
    self_paths = edges.selectExpr(
        "target AS source", "target", "0 AS distance"
    ).distinct()
    entity_sales = sales.groupBy(F.expr("entity_id AS source")).agg(
        *expressions("sum(qty) AS qty", "count(*) AS row_count")
    )
    return (
        lookup_join(
            shortest_paths(edges).unionByName(self_paths), entity_sales, "source"
        )
        .groupBy(F.expr("target AS entity_id"))
        .agg(
            F.count("*").alias("members"),
            total(F.expr("if(distance = 0, qty, NULL)")).alias("own_qty"),
            total("qty").alias("subtree_qty"),
            F.expr("coalesce(sum(row_count), 0) AS subtree_rows"),
        )
    )


def find_cycle_edges(org_edges: DataFrame) -> DataFrame:
    """Return each edge that is part of a cycle, with the length of its shortest cycle."""
    edges = _get_hierarchy_edges(org_edges).distinct()
    self_loops = edges.filter("source = target").withColumn("distance", F.lit(0))
    core_edges = cyclic_core(edges.filter("source <> target"))
    return_paths = shortest_paths(core_edges).selectExpr(
        "target AS source", "source AS target", "distance"
    )
    return (
        core_edges.join(return_paths, ["source", "target"])
        .union(self_loops)
        .selectExpr(
            "source AS child_id", "target AS parent_id", "distance + 1 AS cycle_length"
        )
    )


def find_tier_conflicts(org_edges: DataFrame, entity_master: DataFrame) -> DataFrame:
    """Find parents and grandparents in the entity master that don't match the hierarchy edges.

    Each tier implies an edge: organization to parent, or parent to grandparent. ``conflict`` is
    'other_parent' if the child has edges but not the expected one, 'no_edge' if it has none, and
    'tier_missing' if it has edges but the tier is null.
    """
    edges = _get_hierarchy_edges(org_edges).filter("source <> target").distinct()
    expected_edges = (
        entity_master.filter(F.col("entity_type") == ORGANIZATION)
        .selectExpr(
            "entity_id",
            """stack(2, 'parent', entity_id, parent_id, 'grandparent', parent_id, grandparent_id)
               AS (tier, source, target)""",
        )
        .filter(not_null("source"))
    )
    unmatched_edges = expected_edges.join(edges, ["source", "target"], "left_anti")
    return (
        with_match_flag(unmatched_edges, edges.select("source"), "has_edges")
        .filter("has_edges OR target IS NOT NULL")
        .selectExpr(
            "entity_id",
            "tier",
            "target AS master_id",
            """CASE WHEN target IS NULL THEN 'tier_missing'
                    WHEN has_edges THEN 'other_parent'
                    ELSE 'no_edge' END AS conflict""",
        )
    )


def _get_hierarchy_edges(org_edges: DataFrame) -> DataFrame:
    """Return child-to-parent edges, excluding prescriber edges, which are only affiliations."""
    is_hierarchy_edge = ~clean("child_type").eqNullSafe("PRESCRIBER") & not_null(
        "child_id", "parent_id"
    )
    return org_edges.filter(is_hierarchy_edge).selectExpr(
        "child_id AS source", "parent_id AS target"
    )
