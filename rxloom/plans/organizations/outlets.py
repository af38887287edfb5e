"""Map data providers' outlet identifiers to entities and their parent organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import total
from rxloom.functions.text import clean
from rxloom.operators.graphs import connected_components
from rxloom.operators.joins import lookup_join
from rxloom.sources.schemas import ORGANIZATION

_IDENTIFIER_KEY = ("feed_id", "provider_identifier")


def get_outlet_identifiers(outlet_xref: DataFrame) -> DataFrame:
    """Return ``feed_id``, normalized ``provider_identifier`` and ``outlet_entity_id``."""
    return outlet_xref.withColumn(
        "provider_identifier", clean("provider_identifier")
    ).selectExpr(*_IDENTIFIER_KEY, "entity_id AS outlet_entity_id")


def get_outlet_edges(org_edges: DataFrame) -> DataFrame:
    """Return the outlet-to-parent edges."""
    return org_edges.filter(
        (clean("child_type") == "OUTLET") & not_null("child_id")
    ).selectExpr(
        "child_id AS outlet_entity_id", "parent_id AS edge_parent_id", "override_flag"
    )


def build_outlet_rollup(
    outlet_xref: DataFrame,
    org_edges: DataFrame,
    entity_master: DataFrame,
    one_parent: bool = False,
) -> DataFrame:
    """Map each outlet identifier to the ``entity_id`` credited with its sales.

    Uses the outlet's parent if it is an organization in the entity master, otherwise the outlet.
    An outlet with two parents produces two rows and is double-counted, unless ``one_parent``
    restricts it to the edge selected by :func:`resolve_single_parents`.
    """
    if one_parent:
        resolved_parents = resolve_single_parents(org_edges, entity_master).filter(
            "known_parents > 0"
        )
        edges = resolved_parents.selectExpr(
            "outlet_entity_id", "entity_id AS edge_parent_id"
        )
    else:
        edges = get_outlet_edges(org_edges).drop("override_flag").distinct()
    parents = _with_known_parent(edges, entity_master)
    return lookup_join(
        get_outlet_identifiers(outlet_xref), parents, "outlet_entity_id"
    ).selectExpr(
        *_IDENTIFIER_KEY,
        "outlet_entity_id",
        "edge_parent_id",
        "coalesce(known_parent_id, outlet_entity_id) AS entity_id",
        "org_type",
    )


def resolve_single_parents(org_edges: DataFrame, entity_master: DataFrame) -> DataFrame:
    """Select one ``entity_id`` to credit for each outlet, and count its ``known_parents``.

    Prefers manual overrides, then the lowest id. Falls back to the outlet if no parent is known.
    """
    # Bitwise NOT reverses the id order and, unlike negation, can't overflow.
    preferred_parent = """max_by(known_parent_id, struct(override_flag, ~known_parent_id))
        FILTER (WHERE known_parent_id IS NOT NULL)"""
    return (
        _with_known_parent(get_outlet_edges(org_edges), entity_master)
        .groupBy("outlet_entity_id")
        .agg(
            *expressions(
                f"coalesce({preferred_parent}, outlet_entity_id) AS entity_id",
                "int(count(DISTINCT known_parent_id)) AS known_parents",
            )
        )
    )


def with_outlet_sales(outlets: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the total ``qty`` sold directly to each ``outlet_entity_id``."""
    outlet_sales = sales.groupBy(F.expr("entity_id AS outlet_entity_id")).agg(
        total("qty").alias("qty")
    )
    return outlets.join(outlet_sales, "outlet_entity_id", "left").withColumn(
        "qty", F.zeroifnull("qty")
    )


def build_identity_clusters(outlet_xref: DataFrame) -> DataFrame:
    """Cluster entities linked by a shared identifier within a feed, directly or transitively.

    Each entity is linked only to the lowest entity id with the same identifier. This yields the
    same connected components as linking every pair, with at most one edge per row.
    """
    identifiers = (
        get_outlet_identifiers(outlet_xref)
        .filter(not_null("feed_id", "outlet_entity_id"))
        .filter("provider_identifier <> ''")
        .withColumnRenamed("outlet_entity_id", "source")
    )
    shared_identifiers = (
        identifiers.groupBy(*_IDENTIFIER_KEY)
        .agg(*expressions("min(source) AS target", "max(source) AS highest"))
        .filter("target < highest")
    )
    members = connected_components(
        lookup_join(identifiers, shared_identifiers, _IDENTIFIER_KEY, "inner")
    )
    clusters = members.groupBy("component").agg(
        *expressions("min(node) AS lowest", "count(*) AS size")
    )
    clustered_entities = lookup_join(members, clusters, "component").withColumnRenamed(
        "node", "entity_id"
    )
    entities = outlet_xref.filter(not_null("entity_id")).select("entity_id").distinct()
    return entities.join(clustered_entities, "entity_id", "left").selectExpr(
        "entity_id",
        "coalesce(lowest, entity_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _with_known_parent(edges: DataFrame, entity_master: DataFrame) -> DataFrame:
    organizations = entity_master.filter(F.col("entity_type") == ORGANIZATION).select(
        *expressions("entity_id AS edge_parent_id", "entity_id AS known_parent_id"),
        clean("org_type").alias("org_type"),
    )
    return lookup_join(edges, organizations, "edge_parent_id")
