"""Entry points for the patient jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.plans.patients import (
    adherence,
    backlog,
    concurrent,
    incremental,
    progress,
    referrals,
    retention,
    stints,
    transfers,
)
from rxloom.plans.patients.statuses import PharmacyNetwork, read_statuses
from rxloom.settings import AS_OF, SERIES_START
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse


def referral_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the referral dimension: each referral's first milestone dates, flags and months."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("referral_attributes", as_of):
        lookups = read_table(spark, data_dir, "lookups")
        referral_dim = referrals.referral_attributes(
            read_statuses(spark, data_dir), lookups, as_of
        )
        return warehouse.table("referral_attributes").replace(referral_dim)


def incomplete_referrals(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find referrals that were initially pending contact or information, and their wait times."""
    return referrals.find_incomplete_referrals(read_statuses(spark, data_dir), as_of)


def referral_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Score pharmacies by referral month on outcomes and turnaround time, with subtotals."""
    milestones = referrals.referral_milestones(read_statuses(spark, data_dir), as_of)
    return referrals.build_referral_scorecard(milestones)


def referral_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SERIES_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report the count and age of referrals awaiting a first shipment at each month end."""
    return backlog.compute_referral_backlog(
        read_table(spark, data_dir, "status_log"), start, as_of
    )


def denial_appeal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each denied referral through the appeal, approval and shipment funnel."""
    return progress.compute_denial_appeal_outcomes(read_statuses(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and durations for each pharmacy."""
    return progress.status_transitions(read_statuses(spark, data_dir))


def business_days_to_ship(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    due_days: int = progress.DUE_BUSINESS_DAYS,
) -> DataFrame:
    """Check each referral's first shipment against its due date (ten business days by default)."""
    return progress.compute_business_days_to_ship(
        read_statuses(spark, data_dir), as_of, due_days
    )


def approx_days_to_ship_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days to ship, by pharmacy and quarter."""
    return progress.estimate_days_to_ship_quantiles(read_statuses(spark, data_dir))


def therapy_stints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the stint dimension: each patient's periods on therapy at each pharmacy."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("therapy_stints", as_of):
        stint_dim = stints.therapy_stints(read_statuses(spark, data_dir), as_of)
        return warehouse.table("therapy_stints").replace(stint_dim)


def therapy_stints_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Advance the stored stint table to ``as_of``, and report the stints inserted and updated.

    A missing table is first bootstrapped as of the previous month end. Rerunning for the same
    ``as_of`` picks up newly arrived statuses and reports the cumulative changes for that date.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("therapy_stints_incremental", as_of):
        changes = incremental.update_stints(
            warehouse, read_statuses(spark, data_dir), as_of
        )
    return changes.selectExpr(
        *stints.STINT_KEY,
        "if(old IS NULL, 'insert', 'update') AS change_type",
        "old.start_date AS old_start_date",
        "old.end_date AS old_end_date",
        "start_date AS new_start_date",
        "end_date AS new_end_date",
    )


def patient_status_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild the fact table that links each status to its referral and its enclosing stints."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("patient_status_fact", as_of):
        status_fact = stints.build_status_fact(read_statuses(spark, data_dir), as_of)
        return warehouse.table("patient_status_fact").replace(status_fact)


def therapy_adherence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    supply_days: int = adherence.SUPPLY_DAYS,
) -> DataFrame:
    """Compute the proportion of days covered (PDC) for each stint."""
    return adherence.compute_stint_coverage(
        read_statuses(spark, data_dir), as_of, supply_days
    )


def patient_therapy_episodes(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Merge each patient's stints across pharmacies into continuous therapy episodes."""
    return stints.build_therapy_episodes(
        stints.therapy_stints(read_statuses(spark, data_dir), as_of)
    )


def concurrent_therapies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the patients on therapy at two pharmacies at once, and whether both were shipping."""
    return concurrent.find_overlapping_stints(read_statuses(spark, data_dir), as_of)


def patients_on_therapy_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SERIES_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count each pharmacy's patients on therapy, new starts and restarts for every day."""
    all_stints = stints.therapy_stints(read_statuses(spark, data_dir), as_of)
    return stints.compute_daily_census(all_stints, start, as_of)


def retention_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each monthly patient cohort that reached each shipment count."""
    return retention.build_retention_cohorts(read_statuses(spark, data_dir), as_of)


def therapy_duration_curve(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each pharmacy's survival curve: the share of patients still on therapy over time."""
    return retention.compute_survival_curve(read_statuses(spark, data_dir), as_of)


def shipment_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each shipment was followed by a refill or a discontinuation, and when."""
    return retention.compute_shipment_follow_up(read_statuses(spark, data_dir))


def lapsed_therapies(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the open stints without a shipment in 90 days, which inflate time on therapy."""
    return retention.find_lapsed_therapies(read_statuses(spark, data_dir), as_of)


def approx_active_patients(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SERIES_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each pharmacy's daily count of distinct patients shipped to in the last 90 days."""
    return retention.count_active_patients(read_statuses(spark, data_dir), start, as_of)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers between pharmacies by month, and those that led to a shipment."""
    return transfers.compute_transfer_flows(read_statuses(spark, data_dir))


def pharmacy_merger_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    network: PharmacyNetwork = PharmacyNetwork(),
) -> DataFrame:
    """Apply a pharmacy merger to the stored copy of the status log, creating the copy if needed.

    The copy is partitioned by ``load_month``, and only partitions that reference the absorbed
    pharmacy are rewritten.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("status_log", partition_by="load_month")
    with warehouse.logged_run("pharmacy_merger_update"):
        if not table.exists():
            status_log = read_table(spark, data_dir, "status_log")
            table.replace(
                status_log.withColumn(
                    "load_month", F.trunc(F.to_date("loaded_at"), "month")
                )
            )
        transfers.apply_merger(table, network)
    return table.read().drop("loaded_at", "load_month")
