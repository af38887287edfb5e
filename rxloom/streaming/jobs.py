"""Job entry points that run each stream over its source table and return the output.

Rerunning a job with the same output directory processes only the files added since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxloom.plans.trade.totals import sum_impact_adjustments
from rxloom.sources.streams import read_folder
from rxloom.sources.tables import read_tables
from rxloom.sources.warehouse import Warehouse
from rxloom.streaming import inventory, patients, sales, trade
from rxloom.streaming.catch_up import IngestOptions, process_new_files


def stream_restatement_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Emit an alert for each correction to a distributor record, ignoring unchanged re-sends."""
    streams = [trade.restatement_alerts]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse,
        "stream_restatement_alerts",
        data_dir,
        "trade_history",
        streams,
        intake,
    )
    return warehouse.table("restatement_alerts").read()


def stream_current_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain the current version of each distributor record using per-key streaming state."""
    streams = [trade.current_versions]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_current_versions", data_dir, "trade_history", streams, intake
    )
    return warehouse.table("streamed_versions").read()


def stream_restatement_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Append each batch's adjustments to a journal and sum them by brand and sale month."""
    streams = [trade.impact_journal]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse,
        "stream_restatement_impact",
        data_dir,
        "trade_history",
        streams,
        intake,
    )
    return sum_impact_adjustments(warehouse.table("impact_journal").read())


def stream_referral_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain each referral's earliest milestone dates and latest status."""
    streams = [patients.referral_milestones]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_referral_milestones", data_dir, "status_log", streams, intake
    )
    return warehouse.table("referral_milestones").read()


def stream_therapy_stints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain therapy stints, recomputing them when shipments or discontinuations arrive late."""
    streams = [patients.running_stints]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_therapy_stints", data_dir, "status_log", streams, intake
    )
    return warehouse.table("running_stints").read()


def stream_denial_appeals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
    salts: int = patients.PAIRING_SALTS,
    delivery_days: int | None = None,
) -> DataFrame:
    """Join each denial to its subsequent appeals."""
    streams = [
        partial(patients.denial_appeals, salts=salts, delivery_days=delivery_days)
    ]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_denial_appeals", data_dir, "status_log", streams, intake
    )
    return read_folder(warehouse, "denial_appeals")


def stream_status_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Deduplicate status events, which pharmacies re-send under new IDs."""
    streams = [patients.distinct_events]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_status_dedup", data_dir, "status_log", streams, intake
    )
    return warehouse.table("status_events").read()


def stream_inventory_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain each site's monthly totals of bottles sold, received and on hand."""
    streams = [inventory.monthly_inventory]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse,
        "stream_inventory_monthly",
        data_dir,
        "site_inventory",
        streams,
        intake,
    )
    return warehouse.table("monthly_inventory").read()


def stream_sales_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Append new sales to a fact directory, enriched with product name and organization tiers."""

    def build_enrichment_writer(
        sales_df: DataFrame, warehouse: Warehouse
    ) -> DataStreamWriter:
        dimensions = read_tables(spark, data_dir, "entity_master", "lookups")
        return sales.enriched_sales(sales_df, warehouse, *dimensions)

    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse,
        "stream_sales_enrichment",
        data_dir,
        "staged_sales",
        [build_enrichment_writer],
        intake,
    )
    return read_folder(warehouse, "enriched_sales")


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    intake: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Aggregate sales by product and week, and quarantine those loaded after their week closed."""
    streams = [sales.weekly_totals, sales.set_aside_sales]
    warehouse = Warehouse(spark, output_dir)
    process_new_files(
        warehouse, "stream_weekly_sales", data_dir, "staged_sales", streams, intake
    )
    return warehouse.table("weekly_totals").read()
