"""Union the conformed sources into one fact table and enrich it with dimension labels."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.numbers import total
from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.plans.organizations.attribution import get_entities, with_tiers
from rxloom.plans.sales import feeds
from rxloom.plans.sales.rules import SalesLookups, SalesRules
from rxloom.sources.schemas import ORGANIZATION, PRESCRIBER
from rxloom.sources.scratch import materialize
from rxloom.sources.tables import get_code_list

FACT_COLUMNS = """
    row_id source_transaction_id feed_id feed_name product_id product_name measure_id measure_name
    transaction_date qty is_new_patient is_new_fill prescriber_id outlet_id organization_id
    parent_id grandparent_id entity_id payer_id is_restricted is_excluded channel_id channel_name
    program_id program_code market customer_id product_key product_code unit_factor indication
    equivalence_factor dose_units confidence_level split_method
""".split()

EXTRACT_COLUMNS = """
    row_id source_transaction_id feed_id feed_name product_id product_name measure_id measure_name
    channel_id channel_name program_id program_code transaction_date qty prescriber_id
    is_restricted customer_id
""".split()

# Shuffle compression is row-based, so keep columns determined by the feed or product adjacent.
_SHUFFLE_ORDER = """
    feed_id measure_id channel_id entity_type program_id is_excluded is_new_patient is_new_fill
    row_id transaction_date entity_id payer_id
    product_id unit_factor equivalence_factor market product_key product_code
    indication confidence_level split_method dose_units qty source_transaction_id
""".split()


class Dimension(NamedTuple):
    """A sales foreign key, the code list and key column it references, and its label column."""

    id_column: str
    list_name: str
    listed_id: str
    label_column: str


DIMENSIONS = (
    Dimension("product_id", "product", "product_id", "product_name"),
    Dimension("measure_id", "measure", "code_id", "measure_name"),
    Dimension("channel_id", "channel", "code_id", "channel_name"),
    Dimension("program_id", "program", "code_id", "program_code"),
    Dimension("feed_id", "import_feed", "code_id", "feed_name"),
)
# These IDs are set to null if they have no match in their code list.
_VERIFIED_IDS = ("product_id", "measure_id", "channel_id")

# Defaults for columns the outlet feeds lack: all their rows are units sold to an organization.
_FEED_DEFAULTS = {
    "source_transaction_id": "-1",
    "measure_id": 1,
    "entity_type": ORGANIZATION,
    "is_new_patient": 0,
    "is_new_fill": 0,
}


class FactLoad(NamedTuple):
    """The raw and conformed inputs of a single fact table load."""

    raw: Mapping[str, DataFrame]
    lists: SalesLookups
    outlets: DataFrame
    buyers: DataFrame
    sales: DataFrame


def union_sales(
    staged: DataFrame, lists: SalesLookups, **conformed: DataFrame
) -> DataFrame:
    """Union the staged sales with the conformed feeds, which are passed by table name.

    Columns missing from a source are null. Pack and indication sales cover the manufacturer's own
    brands, which are always flagged as excluded.
    """
    outlet_channel = {"channel_id": lists.rules.outlet_channel_id}
    feed_constants = {
        "pack_feed": outlet_channel | {"is_excluded": 1},
        "indication_feed": {"market": "EC", "is_excluded": 1},
        "weekly_feed": outlet_channel,
    }
    sales = feeds.with_market(staged, lists).withColumn(
        "source_table", F.lit("staged_sales")
    )
    for table, feed in conformed.items():
        if table == "weekly_feed":
            feed = feeds.with_exclusion_score(feed, lists)
        lineage = {"source_table": table, "feed_id": lists.import_id(table)}
        literals = _FEED_DEFAULTS | feed_constants[table] | lineage
        feed = feed.withColumns(
            {name: F.lit(value) for name, value in literals.items()}
        )
        sales = sales.unionByName(feed, allowMissingColumns=True)
    return sales


def sales_fact(sales: DataFrame, buyers: DataFrame, lists: SalesLookups) -> DataFrame:
    """Build the 35-column fact table from :func:`union_sales` and ``attribution.buyers``.

    Sales are shuffled once, by buyer, before labels widen the rows. Adaptive query execution
    balances the partitions, so they can be written without repartitioning. Best run within
    ``session.bounded_tasks``.
    """
    sales = sales.selectExpr(*_SHUFFLE_ORDER)
    # A hash join avoids sorting the sales, leaving task memory for the writer's sort by month.
    enriched = lookup_join(sales, buyers.hint("shuffle_hash"), "entity_id")
    return build_labelled_fact(enriched, lists.lookups, lists.rules)


def build_labelled_fact(
    enriched: DataFrame, lookups: DataFrame, rules: SalesRules
) -> DataFrame:
    """Build the same table as :func:`sales_fact` from sales already joined to their buyers."""
    labelled = with_labels(with_tiers(enriched), lookups, rules)
    return labelled.withColumn("outlet_id", F.lit(None).cast("bigint")).selectExpr(
        *FACT_COLUMNS
    )


def aggregate_with_fanout(
    sales: DataFrame, buyers: DataFrame, lookups: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate ``row_count`` and ``qty`` with fan-out factors, without building the fact table.

    Sales are grouped by ``keys``, their dimension IDs and their buyer's affiliation count, so the
    result doesn't grow with the number of buyers. ``label_copies`` is the fan-out factor of the
    label joins, and ``copies`` is the combined factor of the label and affiliation joins. Only
    keys with multiple matches are joined.
    """

    def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().filter("count > 1")

    match_count = F.coalesce("count", F.lit(1))
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    # Materializing these buyers gives Spark their size, so it shuffles the sales only if the
    # buyers are too large to broadcast.
    joined = lookup_join(
        sales, materialize(find_duplicate_keys(buyers, "entity_id")), "entity_id"
    )
    totals = joined.groupBy(*keys, *id_columns, match_count.alias("affiliations")).agg(
        F.count("*").alias("row_count"),
        F.sum("qty").alias("qty"),
        F.lit(1).alias("label_copies"),
    )
    for id_column, list_name, lookup_key, _ in DIMENSIONS:
        dim_keys = get_code_list(lookups, list_name).selectExpr(
            f"{lookup_key} AS {id_column}"
        )
        totals = lookup_join(
            totals, find_duplicate_keys(dim_keys, id_column), id_column
        )
        totals = totals.withColumn(
            "label_copies", F.col("label_copies") * match_count
        ).drop("count")
    return totals.withColumn("copies", F.expr("label_copies * affiliations")).drop(
        "affiliations"
    )


def total_qty(weight: str) -> Column:
    """Sum ``qty`` multiplied by ``weight``, casting to narrower decimals to preserve its scale."""
    return total(
        F.expr(f"CAST(qty AS decimal(27,8)) * CAST({weight} AS decimal(10,0))"), scale=8
    )


def build_masked_extract(
    sales: DataFrame,
    lookups: DataFrame,
    entity_master: DataFrame,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Build a labelled, masked extract for external consumers, with prescriber restrictions."""
    enriched = lookup_join(sales, get_entities(entity_master), "entity_id")
    return with_labels(enriched, lookups, rules).selectExpr(*EXTRACT_COLUMNS)


def with_labels(sales: DataFrame, lookups: DataFrame, rules: SalesRules) -> DataFrame:
    """Add the labels of all :data:`DIMENSIONS`, and mask and rename the sensitive feeds.

    A duplicate lookup ID duplicates the sale, and sales with unmatched IDs are kept. Masking uses
    the feed's name from the lookup, before it is replaced with the public name.
    """
    dim_rows = lookups.filter(
        F.col("list_name").isin(*(dim.list_name for dim in DIMENSIONS))
    )
    lookups = broadcast_if_small(
        dim_rows.select("list_name", "code_id", "product_id", "label")
    )
    for id_column, list_name, lookup_key, label_column in DIMENSIONS:
        labels = get_code_list(lookups, list_name).selectExpr(
            f"{lookup_key} AS {id_column}",
            f"{lookup_key} AS listed_{id_column}",
            f"label AS {label_column}",
        )
        sales = lookup_join(sales, labels, id_column)
    is_masked = F.col("feed_name").ilike(rules.masked_feed_pattern)
    public_names = (
        F.when(F.col("feed_id") == feed_id, name)
        for feed_id, name in rules.public_feed_names
    )
    return sales.withColumns(
        {
            "source_transaction_id": F.when(is_masked, None).otherwise(
                F.col("source_transaction_id")
            ),
            "feed_name": F.coalesce(*public_names, "feed_name"),
            "prescriber_id": F.expr(f"if(entity_type = {PRESCRIBER}, entity_id, NULL)"),
            **{name: F.col(f"listed_{name}") for name in _VERIFIED_IDS},
        }
    ).drop(*(f"listed_{dimension.id_column}" for dimension in DIMENSIONS))
