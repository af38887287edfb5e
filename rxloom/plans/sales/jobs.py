"""Entry points for the sales jobs."""

from dataclasses import replace
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.parallel import run_in_parallel
from rxloom.plans.organizations.attribution import read_buyers
from rxloom.plans.organizations.jobs import outlet_rollup
from rxloom.plans.sales import (
    fact,
    feeds,
    overlap,
    reconciliation,
    reload,
    reports,
    valuation,
)
from rxloom.plans.sales.periods import compute_period_growth, build_reporting_periods
from rxloom.plans.sales.rules import SalesLookups, SalesRules, resolve_feeds
from rxloom.plans.trade.sell_through import get_effective_versions
from rxloom.session import bounded_tasks
from rxloom.settings import AS_OF
from rxloom.sources.bucketed import BucketedTable, BucketLayout
from rxloom.sources.scratch import materialize
from rxloom.sources.stored import Writer
from rxloom.sources.tables import read_table, read_tables
from rxloom.sources.updates import update_and_delete
from rxloom.sources.warehouse import Warehouse

# Default database in which bucketed tables are registered.
STAGING_DATABASE = "rxloom_staging"

# Sorting this many labelled sales by month uses a few hundred MB of memory per task.
_SALES_PER_TASK = 750_000


def sales_fact_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
    buckets: int | None = None,
    database: str = STAGING_DATABASE,
) -> DataFrame:
    """Rebuild the sales fact table from the staged sales and the three outlet feeds.

    ``sales_fact`` is partitioned by ``sale_month``. The job also publishes the valid pack rows of
    all brands to the ``pack_staging`` table.

    If ``buckets`` is set, the sales are saved to ``conformed_sales`` in ``database``, bucketed by
    buyer into that many buckets. This avoids shuffling them for the buyer join, both in this load
    and in a later ``sales_fact_relabel``.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("sales_fact_load"), bounded_tasks(spark):
        load = _conform_feeds(warehouse, data_dir, rules, read_twice=bool(buckets))
        if not buckets:
            return _publish(warehouse, "sales_fact", _build_fact(load))
        _store_bucketed_sales(warehouse, database, load.sales, buckets)
        return _publish_bucketed(
            warehouse, database, load.buyers, load.lists.lookups, rules
        )


def sales_fact_relabel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
    database: str = STAGING_DATABASE,
) -> DataFrame:
    """Recompute the fact table's attribution and labels after affiliations, tiers or names change.

    Uses a bucketed join between the buyers and the sales saved by ``sales_fact_load``, without
    rereading the feeds. If the last load saved no bucketed sales, the feeds are first conformed
    and saved with one bucket per shuffle partition.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("sales_fact_relabel"), bounded_tasks(spark):
        if (
            warehouse.table("sales_fact").note()
            != warehouse.table("conformed_sales").version()
        ):
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            load = _conform_feeds(warehouse, data_dir, rules, read_twice=True)
            _store_bucketed_sales(warehouse, database, load.sales, buckets)
        all_buyers = read_buyers(spark, data_dir)
        lookups = read_table(spark, data_dir, "lookups")
        return _publish_bucketed(warehouse, database, all_buyers, lookups, rules)


def sales_fact_single_parent(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Rebuild the sales fact as a separate table, crediting each outlet to a single parent."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("sales_fact_single_parent"), bounded_tasks(spark):
        load = _conform_feeds(warehouse, data_dir, replace(rules, one_parent=True))
        return _publish(warehouse, "sales_fact_single_parent", _build_fact(load))


def sales_fact_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Rebuild the sales fact table and return each feed's control totals, from raw to published.

    If the new data doesn't match the totals, the run fails with the mismatched feeds and leaves the
    previous table in place. Otherwise the table is published, read back and reconciled again.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("sales_fact_reconciliation"), bounded_tasks(spark):
        load = _conform_feeds(warehouse, data_dir, rules, read_twice=True)
        totals = materialize(reconciliation.compute_control_totals(load))
        writer = partial(reconciliation.write_checked, totals)
        published = _publish(warehouse, "sales_fact", _build_fact(load), write=writer)
        reconciliation.check_published(totals, published)
        return warehouse.table("sales_control_totals").replace(totals)


def sales_feed_overlap(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Find staged sales that may be double-counted because a feed also reports their period."""
    table_names = ("staged_sales", "pack_feed", "indication_feed", "weekly_feed")
    staged, packs, indications, weekly = read_tables(spark, data_dir, *table_names)
    lookups = _read_sales_lookups(spark, data_dir, rules)
    outlets = materialize(outlet_rollup(spark, data_dir, one_parent=rules.one_parent))
    periods = overlap.aggregate_feed_periods(
        pack_feed=feeds.build_pack_sales(packs, lookups, outlets),
        indication_feed=feeds.build_indication_sales(indications, lookups, outlets),
        weekly_feed=feeds.weekly_sales(weekly, lookups, outlets),
    )
    return overlap.join_sales_to_periods(staged, periods)


def sales_valuation(
    spark: SparkSession, data_dir: str, *, price_days: int = valuation.PRICE_DAYS
) -> DataFrame:
    """Value staged sales at the list price of the pack's previous (else next) distributor record."""
    records = get_effective_versions(
        *read_tables(spark, data_dir, "trade_history", "trade_overrides")
    )
    staged = read_table(spark, data_dir, "staged_sales")
    return valuation.valued_sales(
        staged, valuation.build_price_quotes(records), price_days
    )


def sales_revaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    known_on: date | None = None,
    price_days: int = valuation.PRICE_DAYS,
) -> DataFrame:
    """Incrementally refresh the stored sales valuation as distributors correct their records.

    ``valued_sales`` is partitioned by month, and only partitions with a changed price or a new sale
    are rewritten. If ``known_on`` is set, prices come from records loaded on or before that date.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("valued_sales", partition_by=reload.MONTH_COLUMN)
    with warehouse.logged_run("sales_revaluation", known_on):
        table_names = ("staged_sales", "trade_history", "trade_overrides")
        staged, history, overrides = read_tables(spark, data_dir, *table_names)
        if known_on:
            history = history.filter(F.to_date("loaded_at") <= known_on)
        quotes = materialize(
            valuation.build_price_quotes(get_effective_versions(history, overrides))
        )
        valuation.refresh_valuation(table, staged, quotes, price_days)
    return table.read().drop(reload.MONTH_COLUMN)


def resolve_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed ids that the sales load will use, with their row counts."""
    tables = read_tables(
        spark, data_dir, "lookups", "outlet_xref", "staged_sales", "weekly_feed"
    )
    return resolve_feeds(*tables)


def staged_market_tagging(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Tag every staged sale with its market."""
    staged = read_table(spark, data_dir, "staged_sales")
    tagged = feeds.with_market(staged, _read_sales_lookups(spark, data_dir, rules))
    return tagged.select(
        "row_id", "feed_id", "product_id", "transaction_date", "qty", "market"
    )


def conform_pack_feed(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Conform the pack feed to numbered sales by period, pack and credited organization."""
    return feeds.build_numbered_pack_sales(
        *_read_feed_inputs(spark, data_dir, "pack_feed", rules)
    )


def conform_indication_feed(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Allocate the monthly feed's units to indications, with dose units and a confidence level."""
    return feeds.build_indication_sales(
        *_read_feed_inputs(spark, data_dir, "indication_feed", rules)
    )


def conform_weekly_feed(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Conform the weekly feed to numbered sales by product and credited organization."""
    return feeds.build_numbered_weekly_sales(
        *_read_feed_inputs(spark, data_dir, "weekly_feed", rules)
    )


def weekly_exclusion_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Rescore the weekly sales table with the current exclusion rules, creating it if needed.

    After a rule change, this rewrites only the month partitions in which a score changes, without
    conforming the feed again.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("weekly_sales", partition_by=reload.MONTH_COLUMN)
    with warehouse.logged_run("weekly_exclusion_update"):
        weekly, lookups, outlets = _read_feed_inputs(
            spark, data_dir, "weekly_feed", rules
        )
        if not table.exists():
            conformed = feeds.weekly_sales(weekly, lookups, outlets)
            table.replace(
                reload.with_month(conformed.withColumn("is_excluded", F.lit(0)))
            )
        with_score = partial(feeds.with_exclusion_score, lists=lookups, name="score")
        update_and_delete(table, {"is_excluded": F.col("score")}, describe=with_score)
    return table.read().drop("product_key", reload.MONTH_COLUMN)


def masked_sales_extract(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Label the staged sales and mask their sensitive source ids for external consumers."""
    tables = read_tables(spark, data_dir, "staged_sales", "lookups", "entity_master")
    return fact.build_masked_extract(*tables, rules)


def sales_month_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    since: date = AS_OF,
) -> DataFrame:
    """Reload the month partitions with sales loaded after ``since``, and return a monthly report.

    An existing table must already contain the sales loaded on or before that date. A missing table
    is first initialized with them.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("sales_by_month", partition_by=reload.MONTH_COLUMN)
    with warehouse.logged_run("sales_month_reload", since):
        sales = reload.with_month(read_table(spark, data_dir, "staged_sales"))
        is_new = F.to_date("loaded_at") > since
        if not table.exists():
            table.replace(sales.filter(~is_new))
        report = reload.reload_months(table, sales, sales.filter(is_new))
        return warehouse.table("sales_reload_report").replace(report)


def market_share_monthly(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Compute each product's monthly market share from the fact table's non-excluded sales."""
    weekly, sales_lookups, outlets = _read_feed_inputs(
        spark, data_dir, "weekly_feed", rules
    )
    staged = read_table(spark, data_dir, "staged_sales")
    # Skip the pack and indication feeds: all of their sales are excluded from market share.
    weekly_sales = feeds.weekly_sales(weekly, sales_lookups, outlets)
    sales = fact.union_sales(staged, sales_lookups, weekly_feed=weekly_sales)
    return reports.compute_market_shares(
        sales, read_buyers(spark, data_dir), sales_lookups.lookups
    )


def indication_mix_quarterly(
    spark: SparkSession, data_dir: str, *, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Break down each product's quarterly dose units by indication."""
    return reports.compute_indication_mix(
        conform_indication_feed(spark, data_dir, rules=rules)
    )


def product_period_growth(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare each product's units and buyers in rolling and to-date periods with prior periods."""
    return compute_period_growth(
        read_table(spark, data_dir, "staged_sales"), build_reporting_periods(as_of)
    )


def top_accounts(
    spark: SparkSession, data_dir: str, *, top: int = reports.TOP_ACCOUNTS
) -> DataFrame:
    """Rank the top buying organizations (ten by default) per product and quarter."""
    return reports.rank_top_accounts(
        *read_tables(spark, data_dir, "staged_sales", "entity_master"), top
    )


def prescriber_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign prescribers to deciles of equal sales volume."""
    tables = read_tables(spark, data_dir, "staged_sales", "entity_master")
    return reports.compute_prescriber_deciles(*tables)


def prescriber_adoption(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report new, continuing, returning and lapsed prescribers per product and quarter."""
    tables = read_tables(spark, data_dir, "staged_sales", "entity_master")
    return reports.compute_prescriber_adoption(*tables, as_of)


def approx_buyer_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each product's monthly buyers, and estimate its reach from the sketches."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("approx_buyer_reach"):
        sketches = reports.build_buyer_sketches(
            read_table(spark, data_dir, "staged_sales")
        )
        return reports.estimate_buyer_reach(
            warehouse.table("buyer_sketches").replace(sketches)
        )


def _conform_feeds(
    warehouse: Warehouse, data_dir: str, rules: SalesRules, read_twice: bool = False
) -> fact.FactLoad:
    """Conform the feeds, materializing pack and weekly sales, plus indication if ``read_twice``."""
    spark = warehouse.spark
    table_names = ("staged_sales", "pack_feed", "indication_feed", "weekly_feed")
    # Materialize the reused inputs: every feed reads the outlets, and both the fact table and its
    # control totals read the buyers.
    raw, lookups, outlets, all_buyers = run_in_parallel(
        spark,
        lambda: dict(zip(table_names, read_tables(spark, data_dir, *table_names))),
        lambda: _read_sales_lookups(spark, data_dir, rules),
        lambda: materialize(
            outlet_rollup(spark, data_dir, one_parent=rules.one_parent)
        ),
        lambda: materialize(read_buyers(spark, data_dir)),
    )

    def conform_packs() -> DataFrame:
        packs = warehouse.table("pack_staging").replace(
            feeds.filter_valid_packs(raw["pack_feed"], lookups)
        )
        return feeds.build_numbered_pack_sales(packs, lookups, outlets)

    def conform_indications() -> DataFrame:
        sales = feeds.build_indication_sales(raw["indication_feed"], lookups, outlets)
        return materialize(sales) if read_twice else sales

    feed_sales = run_in_parallel(
        spark,
        conform_packs,
        conform_indications,
        lambda: feeds.build_numbered_weekly_sales(raw["weekly_feed"], lookups, outlets),
    )
    sales = fact.union_sales(
        raw["staged_sales"], lookups, **dict(zip(table_names[1:], feed_sales))
    )
    return fact.FactLoad(raw, lookups, outlets, all_buyers, sales)


def _build_fact(load: fact.FactLoad) -> DataFrame:
    return fact.sales_fact(load.sales, load.buyers, load.lists)


def _store_bucketed_sales(
    warehouse: Warehouse, database: str, sales: DataFrame, buckets: int
) -> None:
    layout = BucketLayout.fitted_to(sales, "entity_id", buckets)
    BucketedTable(warehouse, database, "conformed_sales").replace(sales, layout)


def _publish_bucketed(
    warehouse: Warehouse,
    database: str,
    buyers: DataFrame,
    lookups: DataFrame,
    rules: SalesRules,
) -> DataFrame:
    """Build and publish the fact table from the bucketed sales, recording the source version."""
    sales_table, buyers_table = (
        BucketedTable(warehouse, database, name)
        for name in ("conformed_sales", "buyers")
    )
    buyers_table.replace(buyers, sales_table.layout())
    fact_df = fact.build_labelled_fact(
        sales_table.lookup_join(buyers_table), lookups, rules
    )
    # Each task writes one file per month, so coalesce small buckets to avoid small files.
    required_tasks = ceil(sales_table.stored.read().count() / _SALES_PER_TASK)
    num_tasks = max(required_tasks, warehouse.spark.sparkContext.defaultParallelism)
    return _publish(
        warehouse,
        "sales_fact",
        fact_df.coalesce(num_tasks),
        note=sales_table.stored.version(),
    )


def _publish(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write: Writer = reload.write_by_month,
    note: object = None,
) -> DataFrame:
    table = warehouse.table(name, partition_by=reload.MONTH_COLUMN)
    return table.replace(reload.with_month(rows), write, note).drop(reload.MONTH_COLUMN)


def _read_sales_lookups(
    spark: SparkSession, data_dir: str, rules: SalesRules
) -> SalesLookups:
    return SalesLookups(read_table(spark, data_dir, "lookups"), rules)


def _read_feed_inputs(
    spark: SparkSession, data_dir: str, table: str, rules: SalesRules
) -> tuple[DataFrame, SalesLookups, DataFrame]:
    outlets = outlet_rollup(spark, data_dir, one_parent=rules.one_parent)
    return (
        read_table(spark, data_dir, table),
        _read_sales_lookups(spark, data_dir, rules),
        outlets,
    )
