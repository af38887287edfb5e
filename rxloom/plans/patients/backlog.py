"""Month-end snapshots of the referrals still waiting for their first shipment."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.dates import count_month_ends, month_end_at, month_index
from rxloom.plans.patients.statuses import REFERRAL_KEY, PharmacyNetwork, clean_statuses

# A referral is out of the backlog while its latest status is one of these, but may reopen later.
CLOSING_STATUSES = ("CANCELLED", "DENIED", "TRANSFERRED", "DISCONTINUED")


def compute_referral_backlog(
    status_log: DataFrame,
    start_date: date,
    end_date: date,
    network: PharmacyNetwork = PharmacyNetwork(),
) -> DataFrame:
    """Compute open referral counts and ages by month end, pharmacy and latest status.

    Referrals are pre-aggregated by referral date, so each median runs on a histogram with at most
    one row per calendar day.
    """
    group_keys = ("month_end", "pharmacy", "status", "sub_status")
    is_closed = F.col("has_shipped") | F.col("status").isin(
        *CLOSING_STATUSES
    ).eqNullSafe(True)
    open_referrals = (
        _build_status_intervals(
            status_log, start_date, count_month_ends(start_date, end_date), network
        )
        .withColumn(
            "from_month",
            F.greatest("from_month", month_index("referral_date", start_date)),
        )
        .filter(~is_closed & (F.col("from_month") < F.col("to_month")))
        .selectExpr("*", "explode(sequence(from_month, to_month - 1)) AS month")
        .withColumn("month_end", month_end_at("month", start_date))
    )
    age_histogram = open_referrals.groupBy(
        *group_keys, F.datediff("month_end", "referral_date").alias("age")
    ).count()
    return age_histogram.groupBy(*group_keys).agg(
        *expressions(
            "sum(count) AS referrals",
            "percentile(age, 0.5, count) AS median_age_days",
            "max(age) AS oldest_days",
            "sum(if(age > 90, count, 0)) AS over_90_days",
        )
    )


def _build_status_intervals(
    status_log: DataFrame, start_date: date, num_months: int, network: PharmacyNetwork
) -> DataFrame:
    """Build each referral's month-end states as half-open ``[from_month, to_month)`` intervals.

    Rows are aggregated to one per referral and month before windowing, to avoid hot-key skew.
    """
    status_month = month_index("status_date", start_date)
    is_in_scope = (
        (status_month < num_months) & ~network.is_merger_transfer()
    ).eqNullSafe(True)
    statuses = clean_statuses(status_log.withColumn("counts", is_in_scope), network)
    # Keep out-of-scope rows, because they still show that the referral exists.
    from_month = F.when(F.col("counts"), F.greatest(status_month, F.lit(0))).otherwise(
        0
    )
    month_end_states = (
        statuses.filter(not_null(*REFERRAL_KEY))
        .groupBy(*REFERRAL_KEY, from_month.alias("month"))
        .agg(
            *expressions(
                """max(struct(status_date, status_id, status, sub_status)) FILTER (WHERE counts)
                    AS latest""",
                "bool_or(counts AND status <=> 'SHIPPED') AS shipped",
            )
        )
    )
    referral_window = Window.partitionBy(*REFERRAL_KEY).orderBy("month")
    return month_end_states.withColumns(
        {
            "next_month": F.lead("month", default=num_months).over(referral_window),
            "is_first": F.row_number().over(referral_window) == 1,
            "shipped": F.bool_or("shipped").over(referral_window),
        }
    ).selectExpr(
        *REFERRAL_KEY,
        # Before its first status, a referral is open with a null status.
        """stack(2,
            month, next_month, latest.status, latest.sub_status, shipped,
            0, if(is_first, month, 0), NULL, NULL, false
        ) AS (from_month, to_month, status, sub_status, has_shipped)""",
    )
