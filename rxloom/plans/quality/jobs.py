"""Entry points for the data-quality jobs."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.parsing import parse_date
from rxloom.parallel import run_in_parallel
from rxloom.plans.organizations.jobs import outlet_rollup
from rxloom.plans.organizations.outlets import get_outlet_identifiers
from rxloom.plans.quality import keys, pack_files, rejects, rows
from rxloom.plans.sales import matching
from rxloom.plans.sales.feeds import with_market
from rxloom.plans.sales.rules import SalesLookups, SalesRules
from rxloom.settings import AS_OF
from rxloom.sources.tables import read_table, read_tables
from rxloom.sources.warehouse import Warehouse

_TABLES_WITH_PACK_CODES = (
    "pack_feed",
    "indication_feed",
    "staged_sales",
    "trade_history",
    "site_inventory",
)


def feed_reject_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Count the feed rows that the sales load accepts and rejects, and quarantine the rejects."""
    warehouse = Warehouse(spark, output_dir)

    def audit_feed(table: str, get_requirements: Callable, units_col: str) -> DataFrame:
        feed = read_table(spark, data_dir, table)
        validated = matching.with_outcome(
            feed, get_requirements(sales_lookups, outlets)
        )
        quarantine = warehouse.table(f"{table}_rejects")
        rejected = quarantine.replace(
            validated.filter(F.col("outcome") != matching.LOADED)
        )
        return _with_table_name(
            rejects.compute_outcome_totals(feed, rejected, units_col),
            "feed_table",
            table,
        )

    with warehouse.logged_run("feed_reject_audit"):
        sales_lookups = SalesLookups(read_table(spark, data_dir, "lookups"), rules)
        outlets = get_outlet_identifiers(read_table(spark, data_dir, "outlet_xref"))
        audits = run_in_parallel(
            spark, *(partial(audit_feed, *feed) for feed in matching.FEEDS)
        )
    return reduce(DataFrame.union, audits)


def feed_multiplication_audit(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Measure how many units the sales load overcounts because of join fan-out."""
    sales_lookups = SalesLookups(read_table(spark, data_dir, "lookups"), rules)
    outlets = outlet_rollup(spark, data_dir, one_parent=rules.one_parent)

    def audit_feed(table: str, get_requirements: Callable, units_col: str) -> DataFrame:
        feed = read_table(spark, data_dir, table)
        match_counts = matching.with_match_count(
            feed, get_requirements(sales_lookups, outlets)
        )
        return _with_table_name(
            rejects.compute_fanout_totals(match_counts, units_col), "feed_table", table
        )

    return reduce(DataFrame.union, (audit_feed(*feed) for feed in matching.FEEDS))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's arrival lag, to show how long monthly totals take to stabilize."""
    event_dates = {
        "staged_sales": F.col("transaction_date"),
        "trade_history": parse_date("sale_date"),
        "site_inventory": parse_date("inv_date"),
        "status_log": F.col("status_date"),
    }
    profiles = (
        _with_table_name(
            rows.compute_arrival_lag(read_table(spark, data_dir, table), event_date),
            "source_table",
            table,
        )
        for table, event_date in event_dates.items()
    )
    return reduce(DataFrame.union, profiles)


def pack_file_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest new pack-feed files from ``data_dir`` and summarize everything loaded so far."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("pack_file_load"):
        pack_files.ingest_pack_files(warehouse, data_dir)
    return pack_files.summarize_ingestion(warehouse)


def status_log_validation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """List the status rows that would distort or be dropped from the referral and stint tables."""
    return rows.find_status_violations(
        *read_tables(spark, data_dir, "status_log", "lookups"), as_of
    )


def indication_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlet-months whose indication shares would over- or under-allocate sales."""
    return rows.find_unbalanced_shares(read_table(spark, data_dir, "indication_feed"))


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys, which inflate sales through join fan-out."""
    return keys.find_fanout_keys(
        *read_tables(spark, data_dir, "outlet_xref", "org_edges", "lookups")
    )


def sales_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the staged sales that have no matching dimension row."""
    tables = read_tables(spark, data_dir, "staged_sales", "lookups", "entity_master")
    return keys.find_orphan_keys(*tables)


def product_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's pack codes, their number of raw variants, and which are unmapped."""
    sources = {
        name: read_table(spark, data_dir, name) for name in _TABLES_WITH_PACK_CODES
    }
    return keys.compute_code_coverage(sources, read_table(spark, data_dir, "lookups"))


def product_market_check(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Validate each sale's market against the markets listed for its product."""
    sales, lookups = read_tables(spark, data_dir, "staged_sales", "lookups")
    return keys.check_market_listing(
        with_market(sales, SalesLookups(lookups, rules)), lookups
    )


def _with_table_name(df: DataFrame, column: str, table: str) -> DataFrame:
    return df.select(F.lit(table).alias(column), "*")
