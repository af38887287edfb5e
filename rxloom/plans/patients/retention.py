"""Patient retention: how long patients continue to receive shipments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.operators.intervals import next_day_when, sum_by_period
from rxloom.operators.joins import lookup_join
from rxloom.plans.patients.statuses import THERAPY_KEY, filter_dated_rows
from rxloom.plans.patients.stints import get_first_stints, therapy_days

# A patient counts as active for this many days from a shipment.
ACTIVE_DAYS = 90


def build_retention_cohorts(statuses: DataFrame, as_of: date) -> DataFrame:
    """Count the patients who reached each shipment count, by pharmacy and first shipment month."""
    cohort_window = Window.partitionBy("pharmacy", "retention_month")
    cumulative_window = cohort_window.orderBy(F.desc("shipment_count"))
    return (
        filter_dated_rows(statuses, THERAPY_KEY, until=as_of)
        .filter("status = 'SHIPPED'")
        .groupBy(*THERAPY_KEY)
        .agg(
            *expressions(
                "trunc(min(status_date), 'month') AS retention_month",
                "count(*) AS shipment_count",
            )
        )
        .groupBy("pharmacy", "retention_month", "shipment_count")
        .agg(F.count("*").alias("patients"))
        .withColumns(
            {
                "retained_patients": F.sum("patients").over(cumulative_window),
                "cohort_patients": F.sum("patients").over(cohort_window),
            }
        )
        .selectExpr("*", "retained_patients / cohort_patients AS retention_rate")
    )


def compute_survival_curve(statuses: DataFrame, as_of: date) -> DataFrame:
    """Compute each pharmacy's Kaplan-Meier curve for the duration of its patients' first stints.

    A stint that is open on ``as_of`` is censored: it is at risk only for the time observed.
    """
    events = filter_dated_rows(statuses, THERAPY_KEY, until=as_of)
    duration = F.datediff(F.coalesce("stop_date", F.lit(as_of)), "start_date") + 1
    pharmacy_window = Window.partitionBy("pharmacy")
    at_risk = F.sum(F.expr("stopped + censored")).over(
        pharmacy_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(F.expr("1 - stopped / at_risk")).over(
        pharmacy_window.orderBy("duration_days")
    )
    return (
        get_first_stints(events.filter("status IN ('SHIPPED', 'DISCONTINUED')"))
        .groupBy("pharmacy", duration.alias("duration_days"))
        .agg(
            *expressions(
                "count(stop_date) AS stopped", "count_if(stop_date IS NULL) AS censored"
            )
        )
        .select(
            "pharmacy", "duration_days", at_risk.alias("at_risk"), "stopped", "censored"
        )
        .withColumn("still_on_therapy", survival)
    )


def compute_shipment_follow_up(statuses: DataFrame) -> DataFrame:
    """Return each shipment's next refill and next discontinuation, and which came first."""
    events = filter_dated_rows(statuses, THERAPY_KEY)
    shipping_days = (
        therapy_days(events)
        .withColumn(
            "next_stop_date", next_day_when(F.col("stops") > 0, "day", THERAPY_KEY)
        )
        .filter("shipments > 0")
        .withColumn(
            "next_ship_date",
            F.lag("day").over(Window.partitionBy(*THERAPY_KEY).orderBy(F.desc("day"))),
        )
        .selectExpr(
            *THERAPY_KEY, "day AS ship_date", "next_ship_date", "next_stop_date"
        )
    )
    shipments = events.filter("status = 'SHIPPED'").selectExpr(
        "status_id", *THERAPY_KEY, "status_date AS ship_date"
    )
    return lookup_join(
        shipments, shipping_days, [*THERAPY_KEY, "ship_date"]
    ).selectExpr(
        "*",
        """CASE WHEN next_ship_date <= coalesce(next_stop_date, next_ship_date) THEN 'refilled'
                WHEN next_stop_date IS NOT NULL THEN 'stopped'
                ELSE 'open' END AS outcome""",
        "if(outcome = 'refilled', datediff(next_ship_date, ship_date), NULL) AS refill_days",
    )


def find_lapsed_therapies(
    statuses: DataFrame, as_of: date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return therapies that are still open but have had no shipment in the last ``active_days``.

    Only a discontinuation ends a stint, so these keep accruing days on therapy.
    ``lapsed_days`` counts the days accrued since the patient became inactive.
    """
    is_shipment = (F.col("status") == "SHIPPED") & (F.col("status_date") <= as_of)
    return (
        filter_dated_rows(statuses, THERAPY_KEY)
        .filter(is_shipment | (F.col("status") == "DISCONTINUED"))
        .groupBy(*THERAPY_KEY)
        .agg(
            *expressions(
                "max(status_date) FILTER (WHERE status = 'SHIPPED') AS last_ship_date",
                "max(status_date) FILTER (WHERE status = 'DISCONTINUED') AS last_stop_date",
            )
        )
        .filter("last_stop_date IS NULL OR last_stop_date < last_ship_date")
        .withColumn(
            "lapsed_days", F.datediff(F.lit(as_of), "last_ship_date") + 1 - active_days
        )
        .filter("lapsed_days > 0")
        .drop("last_stop_date")
    )


def count_active_patients(
    statuses: DataFrame,
    start_date: date,
    end_date: date,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Count distinct patients with a shipment in the last ``active_days``, by pharmacy and day.

    Each shipment opens an interval that ends after ``active_days`` or at the next shipment. These
    intervals never overlap, so summing them counts each patient once. This is exact, and cheaper
    than merging ``active_days`` sketches for every day.
    """
    # Clamp shipments too early or too late to affect the result to one date at either end.
    min_date = start_date - timedelta(days=active_days)
    max_date = end_date + timedelta(days=1)
    clamped_date = F.least(F.greatest("status_date", F.lit(min_date)), F.lit(max_date))
    next_shipment = F.lead("from_period").over(
        Window.partitionBy(*THERAPY_KEY).orderBy("from_period")
    )
    intervals = (
        filter_dated_rows(statuses, THERAPY_KEY)
        .filter("status = 'SHIPPED'")
        .select(
            *THERAPY_KEY,
            F.datediff(clamped_date, F.lit(start_date)).alias("from_period")
        )
        .distinct()
        .withColumns(
            {
                "to_period": F.least(F.col("from_period") + active_days, next_shipment),
                "active_patients": F.lit(1),
            }
        )
    )
    census = sum_by_period(
        intervals, ["pharmacy"], ["active_patients"], (end_date - start_date).days + 1
    )
    return census.select(
        "pharmacy",
        F.date_add(F.lit(start_date), "period").alias("census_date"),
        "active_patients",
    )
