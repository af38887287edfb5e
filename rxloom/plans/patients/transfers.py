"""Patient transfers between pharmacies, and pharmacy mergers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.operators.intervals import next_day_when
from rxloom.plans.patients.statuses import (
    THERAPY_KEY,
    PharmacyNetwork,
    filter_dated_rows,
)
from rxloom.sources.stored import StoredTable
from rxloom.sources.updates import UpdateResult, update_and_delete

# A transfer is successful if the receiving pharmacy ships within this many days.
FOLLOW_UP_DAYS = 60


def compute_transfer_flows(
    statuses: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Count true transfers by route and month, and how many the receiving pharmacy shipped."""
    # Transfers and shipments share one timeline per patient and receiving pharmacy.
    timeline = (
        filter_dated_rows(statuses, THERAPY_KEY)
        .filter("is_true_transfer OR status = 'SHIPPED'")
        .selectExpr(
            "patient_id",
            "status_date",
            "is_true_transfer",
            "if(is_true_transfer, pharmacy, NULL) AS from_pharmacy",
            "if(is_true_transfer, transfer_to, pharmacy) AS to_pharmacy",
        )
        .distinct()
    )
    is_shipment = ~F.col("is_true_transfer")
    next_ship_date = next_day_when(
        is_shipment, "status_date", ["patient_id", "to_pharmacy"]
    )
    return (
        timeline.withColumn(
            "is_shipped", F.datediff(next_ship_date, "status_date") <= follow_up_days
        )
        .filter("is_true_transfer")
        .withColumn("transfer_month", F.trunc("status_date", "month"))
        .groupBy("from_pharmacy", "to_pharmacy", "transfer_month")
        .agg(
            *expressions(
                "count(*) AS transfers",
                "count(DISTINCT patient_id) AS patients",
                "count_if(is_shipped) AS shipped_transfers",
            )
        )
    )


def apply_merger(
    status_log: StoredTable, network: PharmacyNetwork = PharmacyNetwork()
) -> UpdateResult:
    """Delete merger transfers from a stored status log and remap the acquired pharmacy's code.

    All other values are preserved verbatim. Idempotent: a rerun changes and writes nothing.
    """
    updates = {name: network.merged(name) for name in ("pharmacy", "transfer_to")}
    return update_and_delete(
        status_log, updates, delete_if=network.is_merger_transfer()
    )
