"""Attribute sales to an organization, its parent and its grandparent.

Buyer attributes are first denormalized into one lookup table by ``entity_id``. The much larger
sales table then needs a single join instead of one each for master, affiliation and tiers.
"""

from pyspark.sql import DataFrame, SparkSession

from rxloom.functions.columns import not_null
from rxloom.functions.text import clean
from rxloom.operators.joins import lookup_join
from rxloom.sources.schemas import ORGANIZATION, PRESCRIBER
from rxloom.sources.tables import read_tables

TIERS = ("organization_id", "parent_id", "grandparent_id")

# A sale with a null entity type is treated as a sale to an organization.
IS_ORGANIZATION_SALE = f"coalesce(entity_type, {ORGANIZATION}) = {ORGANIZATION}"


def get_entities(entity_master: DataFrame) -> DataFrame:
    """Return one row per entity with a prescriber's details or an organization's ``own_tiers``."""
    return entity_master.selectExpr(
        "entity_id",
        f"if(entity_type = {PRESCRIBER}, is_restricted, NULL) AS is_restricted",
        f"if(entity_type = {PRESCRIBER}, customer_id, NULL) AS customer_id",
        f"""if(entity_type = {ORGANIZATION},
               struct(entity_id AS organization_id, parent_id, grandparent_id),
               NULL) AS own_tiers""",
    )


def get_primary_affiliations(org_edges: DataFrame) -> DataFrame:
    """Return the edges that link prescribers to their primary organizations."""
    is_primary = (clean("child_type") == "PRESCRIBER") & (clean("primary_flag") == "Y")
    return org_edges.filter(is_primary & not_null("child_id"))


def buyers(org_edges: DataFrame, entity_master: DataFrame) -> DataFrame:
    """Add ``affiliated_tiers`` to :func:`get_entities`, with one row per primary affiliation.

    Affiliations are included even if the prescriber is missing from the entity master.
    """
    entities = get_entities(entity_master)
    tiers = entities.selectExpr(
        "entity_id AS parent_id", "own_tiers AS affiliated_tiers"
    )
    affiliations = lookup_join(
        get_primary_affiliations(org_edges), tiers, "parent_id"
    ).selectExpr("child_id AS entity_id", "affiliated_tiers")
    # Equivalent to a full outer join, which is avoided because AQE can't split its skewed keys.
    affiliated_ids = (
        get_primary_affiliations(org_edges)
        .selectExpr("child_id AS entity_id")
        .distinct()
    )
    unaffiliated_buyers = entities.join(affiliated_ids, "entity_id", "left_anti")
    affiliated_buyers = lookup_join(affiliations, entities, "entity_id")
    return unaffiliated_buyers.unionByName(affiliated_buyers, allowMissingColumns=True)


def read_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the :func:`buyers` lookup from the tables in ``data_dir``."""
    return buyers(*read_tables(spark, data_dir, "org_edges", "entity_master"))


def with_credited_organization(sales: DataFrame, buyer_lookup: DataFrame) -> DataFrame:
    """Add the buyer's details and the credited :data:`TIERS`.

    A sale to an organization is credited to that organization, and any other sale to the buyer's
    primary affiliation. If the buyer has several, the sale fans out to one row per affiliation.
    """
    return with_tiers(lookup_join(sales, buyer_lookup, "entity_id"))


def with_tiers(enriched_sales: DataFrame) -> DataFrame:
    """Add the tiers as in :func:`with_credited_organization` to sales already joined to buyers."""
    return (
        enriched_sales.selectExpr(
            "*", f"if({IS_ORGANIZATION_SALE}, own_tiers, affiliated_tiers) AS tiers"
        )
        .select("*", "tiers.*")
        .drop("tiers", "own_tiers", "affiliated_tiers")
    )
