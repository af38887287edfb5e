"""Referral status transitions and turnaround times."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.dates import first_on_or_after
from rxloom.functions.holidays import add_business_days, business_days_between
from rxloom.operators.sequences import Windows, apply_ordered_windows, lag_struct
from rxloom.plans.patients.statuses import IS_APPEAL, REFERRAL_KEY, filter_dated_rows

DUE_BUSINESS_DAYS = 10


def compute_denial_appeal_outcomes(statuses: DataFrame) -> DataFrame:
    """Track each denied referral through appeal, approval and shipment, in that order.

    A step counts only if it occurs on or after the previous one, so a missing step ends the funnel.
    """
    funnel_steps = {
        "denials": "status = 'DENIED'",
        "appeals": IS_APPEAL,
        "approvals": "status = 'APPROVED'",
        "shipments": "status = 'SHIPPED'",
    }
    # Sets of distinct dates stay small regardless of the referral's row count.
    date_set_exprs = [
        f"collect_set(status_date) FILTER (WHERE {condition}) AS {step}"
        for step, condition in funnel_steps.items()
    ]
    return (
        filter_dated_rows(statuses, REFERRAL_KEY)
        .filter(" OR ".join(funnel_steps.values()))
        .groupBy(*REFERRAL_KEY)
        .agg(*expressions(*date_set_exprs))
        .filter("size(denials) > 0")
        .withColumns(
            {"denied_date": F.array_min("denials"), "denial_days": F.size("denials")}
        )
        .withColumn("appeal_date", first_on_or_after("appeals", "denied_date"))
        .withColumn("approval_date", first_on_or_after("approvals", "appeal_date"))
        .withColumn("ship_date", first_on_or_after("shipments", "approval_date"))
        .drop(*funnel_steps)
    )


def status_transitions(statuses: DataFrame) -> DataFrame:
    """Compute status transition counts and durations for each pharmacy.

    Consecutive repeats are not transitions; time in a status is measured from its first report.
    """

    def find_transitions(df: DataFrame, apply_windows: Windows) -> DataFrame:
        df = apply_windows(df, before=lag_struct("status"))
        status_changes = df.filter("status IS DISTINCT FROM before.status")
        return apply_windows(status_changes, origin=lag_struct("status", "status_date"))

    sort_keys = ("status_date", "status_id")
    events = filter_dated_rows(statuses, REFERRAL_KEY).filter("status <> ''")
    transitions = apply_ordered_windows(
        events.select(*REFERRAL_KEY, *sort_keys, "status"),
        REFERRAL_KEY,
        sort_keys,
        find_transitions,
    )
    from_status_window = Window.partitionBy("pharmacy", "from_status")
    return (
        transitions.filter(not_null("origin"))
        .selectExpr(
            "pharmacy",
            "origin.status AS from_status",
            "status AS to_status",
            "datediff(status_date, origin.status_date) AS days",
        )
        .groupBy("pharmacy", "from_status", "to_status")
        .agg(
            *expressions(
                "count(*) AS moves", "avg(days) AS mean_days", "max(days) AS max_days"
            )
        )
        .withColumn("share", F.col("moves") / F.sum("moves").over(from_status_window))
    )


def compute_business_days_to_ship(
    statuses: DataFrame, as_of: date, due_days: int = DUE_BUSINESS_DAYS
) -> DataFrame:
    """Compute each referral's business days to first shipment, and whether it met the due date."""
    is_shipment = F.expr("status = 'SHIPPED' AND status_date >= referral_date")
    ship_date = F.when(
        is_shipment & (F.col("status_date") <= as_of), F.col("status_date")
    )
    outcome = (
        F.when(F.expr("first_ship_date <= due_date"), "on_time")
        .when(not_null("first_ship_date"), "late")
        .when(F.col("due_date") < as_of, "overdue")
        .otherwise("waiting")
    )
    return (
        statuses.filter(not_null(*REFERRAL_KEY) & (F.col("referral_date") <= as_of))
        .groupBy(*REFERRAL_KEY)
        .agg(F.min(ship_date).alias("first_ship_date"))
        .select(
            *REFERRAL_KEY,
            add_business_days("referral_date", due_days).alias("due_date"),
            "first_ship_date",
            business_days_between("referral_date", "first_ship_date").alias(
                "business_days"
            ),
        )
        .withColumn("outcome", outcome)
    )


def estimate_days_to_ship_quantiles(
    statuses: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 of days from referral to shipment, by pharmacy and quarter.

    The estimates come from mergeable sketches with a rank error of at most ``1 / accuracy``.
    """
    return (
        filter_dated_rows(statuses, REFERRAL_KEY)
        .filter("status = 'SHIPPED' AND status_date >= referral_date")
        .groupBy(*REFERRAL_KEY)
        .agg(F.expr("min(datediff(status_date, referral_date)) AS days"))
        .groupBy(
            "pharmacy", F.expr("trunc(referral_date, 'quarter') AS referral_quarter")
        )
        .agg(
            F.count("*").alias("referrals"),
            F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy).alias("days"),
        )
        .selectExpr(
            "*", "days[0] AS p50_days", "days[1] AS p90_days", "days[2] AS p99_days"
        )
        .drop("days")
    )
