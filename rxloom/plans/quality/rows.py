"""Row-level and group-level data-quality checks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import total
from rxloom.functions.text import clean, cleaned, pack_code
from rxloom.operators.joins import with_match_flag
from rxloom.plans.patients.statuses import EVENT_KEY, STATUSES, clean_events
from rxloom.sources.tables import get_code_list

# Shares have four decimal places, so a month's sum may differ slightly from 1.
SHARE_TOLERANCE = "0.001"

# Sources are expected to deliver a row within this many days of its event date.
LATE_AFTER_DAYS = 3


def find_status_violations(
    status_log: DataFrame, lookups: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per status record and violated validation rule."""
    events = clean_events(status_log)
    pharmacies = get_code_list(lookups, "pharmacy").select(
        clean("code").alias("pharmacy")
    )
    rules = {
        "no_patient": F.isnull("patient_id"),
        "no_pharmacy": F.isnull("pharmacy"),
        "unknown_pharmacy": F.expr("pharmacy IS NOT NULL AND NOT is_listed"),
        "no_referral_date": F.isnull("referral_date"),
        "no_status_date": F.isnull("status_date"),
        "before_referral": F.expr("status_date < referral_date"),
        "after_as_of": F.col("status_date") > as_of,
        "unknown_status": F.isnull("status") | ~F.col("status").isin(*STATUSES),
    }
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = (
        with_match_flag(events, pharmacies, "is_listed")
        .select("status_id", F.explode(violated_rules).alias("rule_name"))
        .filter(not_null("rule_name"))
    )
    # Joining on the unique ID avoids skew, even if one event was sent a billion times.
    originals = events.groupBy(*EVENT_KEY).agg(F.min("status_id").alias("status_id"))
    duplicates = status_log.join(
        originals.select("status_id"), "status_id", "left_anti"
    )
    return violations.union(duplicates.selectExpr("status_id", "'resent'"))


def find_unbalanced_shares(indication_feed: DataFrame) -> DataFrame:
    """Find (outlet, month, pack) groups whose shares are null, out of range or don't sum to 1."""
    group_keys = ("outlet_id", "month_id", "product_code")
    return (
        indication_feed.filter(not_null(*group_keys))
        .withColumns(
            cleaned(*group_keys) | {"product_code": pack_code(clean("product_code"))}
        )
        .groupBy(*group_keys)
        .agg(
            *expressions(
                "count(*) AS row_count",
                "count(*) - count_if(indication_share BETWEEN 0 AND 1) AS bad_shares",
            ),
            total("indication_share").alias("share_sum"),
        )
        .filter(f"bad_shares > 0 OR abs(share_sum - 1) > {SHARE_TOLERANCE}")
    )


def compute_arrival_lag(rows: DataFrame, event_date: Column) -> DataFrame:
    """Summarize the lag in days between event date and load date, by event month.

    Rows are pre-aggregated by lag, so exact percentiles are computed over just a histogram.
    """
    return (
        rows.select(event_date.alias("day"), "loaded_at")
        .filter(not_null("day"))
        .groupBy(
            *expressions(
                "trunc(day, 'month') AS event_month", "datediff(loaded_at, day) AS days"
            )
        )
        .count()
        .groupBy("event_month")
        .agg(
            *expressions(
                "sum(count) AS row_count",
                f"sum(if(days > {LATE_AFTER_DAYS}, count, 0)) AS late_rows",
                "percentile(days, 0.5, count) AS median_days",
                "percentile(days, 0.99, count) AS p99_days",
                "max(days) AS max_days",
            )
        )
    )
