"""Stints: a patient's periods on therapy at a pharmacy, from a shipment to a discontinuation.

Two shipments belong to the same stint if and only if they share the same next discontinuation.
All stints can therefore be derived with one window and one aggregation, however many there are.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.dates import first_on_or_after
from rxloom.operators.intervals import next_day_when, sum_by_period, with_run_number
from rxloom.operators.range_join import range_join
from rxloom.plans.patients.statuses import REFERRAL_ID_EXPR, THERAPY_KEY

STINT_KEY = (*THERAPY_KEY, "stint")

IS_STINT_EVENT = "status IN ('SHIPPED', 'DISCONTINUED') OR is_true_transfer"


def therapy_days(statuses: DataFrame) -> DataFrame:
    """Count ``shipments``, ``stops`` and ``transfers`` per patient, pharmacy and ``day``.

    Pre-aggregating protects windows partitioned by patient from skew: a placeholder patient with
    a billion statuses still has only one row per pharmacy and day.
    """
    return (
        statuses.filter(not_null(*THERAPY_KEY))
        .filter(IS_STINT_EVENT)
        .groupBy(*THERAPY_KEY, F.expr("status_date AS day"))
        .agg(
            *expressions(
                "count_if(status = 'SHIPPED') AS shipments",
                "count_if(status = 'DISCONTINUED') AS stops",
                "count_if(is_true_transfer) AS transfers",
            )
        )
    )


def get_shipping_days(days: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the shipment days up to ``as_of``, each with the ``stop_date`` of its stint."""
    shipped = days.withColumn(
        "stop_date", next_day_when(F.col("stops") > 0, "day", THERAPY_KEY)
    )
    shipped = shipped.filter("shipments > 0 AND day IS NOT NULL")
    return shipped.filter(F.col("day") <= as_of) if as_of else shipped


def split_into_stints(
    days: DataFrame, *extra_cols: str, as_of: date | None = None
) -> DataFrame:
    """Return numbered stints with ``start_date``, ``stop_date`` (null if open) and ``shipments``.

    Shipments after ``as_of`` are excluded, but a later stop still ends its stint. ``extra_cols``
    are columns of ``days`` to pass through, and must be constant within a therapy.
    """
    stint_window = Window.partitionBy(*THERAPY_KEY).orderBy("start_date")
    return (
        get_shipping_days(days, as_of)
        .groupBy(*THERAPY_KEY, "stop_date", *extra_cols)
        .agg(*expressions("min(day) AS start_date", "sum(shipments) AS shipments"))
        .withColumn("stint", F.row_number().over(stint_window))
    )


def therapy_stints(statuses: DataFrame, as_of: date) -> DataFrame:
    """Build the stint dimension, using ``as_of`` as the end date of open stints.

    ``is_latest_stint`` flags the open stints or, if a patient has none, those with the patient's
    highest stint number. ``is_transferred`` is computed per patient; ``shipment_count`` and
    ``retention_month`` are computed per patient and pharmacy.
    """
    by_patient = Window.partitionBy("patient_id")
    by_therapy = Window.partitionBy(*THERAPY_KEY)
    # All downstream window and grouping keys include patient_id, so they reuse this shuffle.
    days = therapy_days(statuses).repartition("patient_id")
    days = days.withColumn(
        "is_transferred", F.max(F.expr("int(transfers > 0)")).over(by_patient)
    )
    is_open = F.isnull("stop_date")
    return (
        split_into_stints(days, "is_transferred", as_of=as_of)
        .withColumns(
            {
                "end_date": F.coalesce("stop_date", F.lit(as_of)),
                "shipment_count": F.sum("shipments").over(by_therapy),
                "first_ship_date": F.min("start_date").over(by_therapy),
                "has_open_stint": F.bool_or(is_open).over(by_patient),
                "highest_stint": F.max("stint").over(by_patient),
            }
        )
        .selectExpr(
            *STINT_KEY,
            "start_date",
            "end_date",
            "int(if(has_open_stint, stop_date IS NULL, stint = highest_stint)) AS is_latest_stint",
            "datediff(end_date, start_date) + 1 AS on_therapy_days",
            "trunc(start_date, 'month') AS anchor_month",
            "is_transferred",
            "shipment_count",
            "trunc(first_ship_date, 'month') AS retention_month",
        )
    )


def get_first_stints(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each therapy's first ``start_date``, its ``stop_date``, and any ``extra_aggs``.

    ``rows`` are dated statuses. Finding only the first stint needs one aggregation and no window.
    """
    return (
        rows.groupBy(*THERAPY_KEY)
        .agg(
            F.expr("min(status_date) FILTER (WHERE status = 'SHIPPED') AS start_date"),
            # The set of distinct dates stays small regardless of the patient's row count.
            F.expr(
                "collect_set(status_date) FILTER (WHERE status = 'DISCONTINUED') AS stops"
            ),
            *extra_aggs,
        )
        .filter(not_null("start_date"))
        .withColumn("stop_date", first_on_or_after("stops", "start_date"))
        .drop("stops")
    )


def build_status_fact(statuses: DataFrame, as_of: date) -> DataFrame:
    """Join each status, with its referral ID, to all of the patient's stints that cover its date.

    A matching stint may be at another pharmacy. Open stints also cover dates after ``as_of``. An
    unmatched status appears once, with null stint columns.
    """
    stint_ranges = split_into_stints(therapy_days(statuses), as_of=as_of).selectExpr(
        "patient_id",
        "pharmacy AS stint_pharmacy",
        "stint",
        "stop_date IS NULL AS is_open",
        "start_date",
        "stop_date",
    )
    joined = range_join(
        statuses.selectExpr(
            "status_id", *THERAPY_KEY, REFERRAL_ID_EXPR, "status", "status_date"
        ),
        stint_ranges,
        at="status_date",
        start="start_date",
        end="stop_date",
        keys=["patient_id"],
        how="left",
        bin_width=256,
    )
    therapy_day = F.datediff("status_date", "start_date") + 1
    return joined.withColumn("therapy_day", therapy_day).drop("start_date", "stop_date")


def build_therapy_episodes(stints: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or adjacent stints, across pharmacies, into episodes."""
    return (
        with_run_number(stints, ["patient_id"], "start_date", "end_date", "episode")
        .groupBy("patient_id", "episode")
        .agg(
            *expressions(
                "min(start_date) AS start_date",
                "max(end_date) AS end_date",
                "datediff(max(end_date), min(start_date)) + 1 AS on_therapy_days",
                "int(count(*)) AS stints",
                "int(count(DISTINCT pharmacy)) AS pharmacies",
            )
        )
    )


def compute_daily_census(
    stints: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count patients on therapy, new starts and restarts per pharmacy and day."""
    start = F.datediff("start_date", F.lit(from_date))
    end = F.datediff("end_date", F.lit(from_date))
    intervals = stints.withColumns(
        {"from_period": start, "last_period": end}
    ).selectExpr(
        "pharmacy",
        "from_period",
        # Emit two intervals per stint: its full duration, and a one-day interval for its start.
        """stack(2,
            last_period + 1, 1, 0, 0,
            from_period + 1, 0, int(stint = 1), int(stint > 1)
        ) AS (to_period, on_therapy, new_starts, restarts)""",
    )
    measures = ("on_therapy", "new_starts", "restarts")
    census = sum_by_period(
        intervals, ["pharmacy"], measures, (to_date - from_date).days + 1
    )
    return census.select(
        "pharmacy",
        F.date_add(F.lit(from_date), "period").alias("census_date"),
        *measures,
    )
