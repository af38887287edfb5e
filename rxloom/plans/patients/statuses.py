"""Normalize the status log into the canonical form used by all patient jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.text import clean, cleaned
from rxloom.sources.tables import read_table

# Natural keys for a referral, and for a patient's therapy at one pharmacy across referrals.
REFERRAL_KEY = ("patient_id", "referral_date", "pharmacy")
THERAPY_KEY = ("patient_id", "pharmacy")
REFERRAL_ID_EXPR = (
    "patient_id || date_format(referral_date, '_yyyyMMdd_') || pharmacy AS referral_id"
)

STATUSES = (
    "PENDING",
    "APPROVED",
    "DENIED",
    "CANCELLED",
    "TRANSFERRED",
    "SHIPPED",
    "DISCONTINUED",
)
IS_APPEAL = "status = 'PENDING' AND sub_status = 'APPEAL'"

# The columns a pharmacy reports. Rows that match on all of them are duplicates of one event.
EVENT_KEY = (
    "patient_id",
    "pharmacy",
    "referral_date",
    "status_date",
    "status",
    "sub_status",
    "record_type",
    "transfer_to",
)
_TEXT_COLUMNS = ("pharmacy", "status", "sub_status", "record_type", "transfer_to")


@dataclass(frozen=True)
class PharmacyNetwork:
    """Pharmacy codes that need special handling. Codes must be uppercase."""

    absorbed: str = "DIP"
    absorbed_by: str = "OPT"
    # The manufacturer's hub routes every patient onward, so its handoffs don't count as transfers.
    hub: str = "TWT"

    def merged(self, column: str) -> Column:
        """Return the pharmacy code, with the absorbed pharmacy mapped to its successor."""
        return F.when(clean(column) == self.absorbed, self.absorbed_by).otherwise(
            F.col(column)
        )

    def is_merger_transfer(self) -> Column:
        """Return whether a raw row is a transfer from the absorbed pharmacy to its successor."""
        return (
            clean("status").eqNullSafe("TRANSFERRED")
            & clean("pharmacy").eqNullSafe(self.absorbed)
            & clean("transfer_to").eqNullSafe(self.absorbed_by)
        )


def clean_events(status_log: DataFrame) -> DataFrame:
    """Normalize the status log's text columns, leaving everything else unchanged."""
    return status_log.withColumns(cleaned(*_TEXT_COLUMNS))


def clean_statuses(
    status_log: DataFrame, network: PharmacyNetwork = PharmacyNetwork()
) -> DataFrame:
    """Clean the status log, apply the current pharmacy codes and add ``is_true_transfer``.

    The flag must be computed here, because merger transfers can't be identified after remapping.
    """
    is_transfer = (F.col("status") == "TRANSFERRED") & (
        F.col("pharmacy") != network.hub
    )
    return clean_events(status_log).withColumns(
        {
            "is_true_transfer": is_transfer & ~network.is_merger_transfer(),
            "pharmacy": network.merged("pharmacy"),
            "transfer_to": network.merged("transfer_to"),
        }
    )


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status log from ``data_dir`` and apply :func:`clean_statuses`."""
    return clean_statuses(read_table(spark, data_dir, "status_log"))


def filter_dated_rows(
    statuses: DataFrame, keys: tuple[str, ...], until: date | None = None
) -> DataFrame:
    """Return rows with non-null keys and status date, dated on or before ``until`` if given."""
    dated_rows = statuses.filter(not_null(*keys, "status_date"))
    return dated_rows.filter(F.col("status_date") <= until) if until else dated_rows
