"""The referral dimension and the scorecard derived from it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.dates import first_on_or_after
from rxloom.functions.text import clean
from rxloom.operators.joins import lookup_join
from rxloom.plans.patients.statuses import (
    IS_APPEAL,
    REFERRAL_KEY,
    REFERRAL_ID_EXPR,
    THERAPY_KEY,
)
from rxloom.sources.tables import get_code_list

# A referral still waiting after more days than this is treated as abandoned; its wait time is null.
MAX_OPEN_DAYS = 90

# Sub-statuses that mark a referral as incomplete.
_IS_WAITING = (
    "sub_status IN ('PATIENT CONTACT', 'PHYSICIAN CONTACT', 'MISSING INFORMATION')"
)

# (flag column, first-date column, SQL condition) for each milestone.
_MILESTONES = (
    ("is_shipped", "first_ship_date", "status = 'SHIPPED'"),
    ("is_approved", "first_approval_date", "status = 'APPROVED'"),
    ("is_cancelled", "first_cancelled_date", "status = 'CANCELLED'"),
    ("is_transferred", "first_transfer_date", "is_true_transfer"),
    ("is_denied", "first_denied_date", "status = 'DENIED'"),
    ("is_pending", "first_pending_date", "status = 'PENDING'"),
    ("is_discontinued", "first_discontinued_date", "status = 'DISCONTINUED'"),
)

_ATTRIBUTE_COLUMNS = """
    referral_id pharmacy pharmacy_name referral_date anchor_month
    is_shipped first_ship_date ship_month
    is_approved first_approval_date
    is_cancelled first_cancelled_date cancellation_month
    is_transferred first_transfer_date
    is_denied first_denied_date denial_month
    is_appealed first_appeal_date
    is_pending first_pending_date
    is_incomplete incomplete_start_date incomplete_end_date incomplete_days
    is_discontinued first_discontinued_date discontinued_month
""".split()

_SCORECARD_OUTCOMES = (
    "approved",
    "denied",
    "appealed",
    "cancelled",
    "transferred",
    "incomplete",
    "shipped",
)


def find_incomplete_referrals(statuses: DataFrame, as_of: date) -> DataFrame:
    """Return referrals whose first status record was pending contact or missing information.

    The wait ends at the first status record with a non-waiting sub-status. If there is none, or
    it is dated exactly ``as_of``, the wait is still open and has no end date.
    """
    status_records = statuses.filter(not_null(*REFERRAL_KEY)).filter(
        "record_type = 'STATUS'"
    )
    initial_waits = _with_initial_wait(
        status_records.groupBy(*REFERRAL_KEY).agg(*_wait_aggregates()), as_of
    )
    return initial_waits.filter("is_incomplete = 1").select(
        *REFERRAL_KEY, "incomplete_start_date", "incomplete_end_date", "incomplete_days"
    )


def referral_milestones(statuses: DataFrame, as_of: date) -> DataFrame:
    """Build one row per referral with each milestone's flag and first date, in one aggregation.

    Rows with a null patient or pharmacy belong to no referral. They collapse into one row per
    pharmacy with a null ``patient_id`` and no milestones, so the missing data stays visible.
    """
    has_therapy_key = not_null(*THERAPY_KEY)
    columns_to_null = ("patient_id", "status", "record_type", "is_true_transfer")
    events = statuses.filter(not_null("referral_date")).withColumns(
        {name: F.when(has_therapy_key, F.col(name)) for name in columns_to_null}
        | {"own_date": F.when(has_therapy_key, F.col("referral_date"))}
    )
    aggregates = [
        "min(referral_date) AS referral_date",
        # A set of distinct dates stays small regardless of the referral's row count.
        f"collect_set(status_date) FILTER (WHERE {IS_APPEAL}) AS appeal_dates",
    ]
    for flag_column, date_column, condition in _MILESTONES:
        aggregates.append(f"max(if({condition}, 1, 0)) AS {flag_column}")
        aggregates.append(
            f"min(status_date) FILTER (WHERE {condition}) AS {date_column}"
        )
    referrals = events.groupBy("patient_id", "own_date", "pharmacy").agg(
        *expressions(*aggregates), *_wait_aggregates()
    )
    return (
        _with_initial_wait(referrals, as_of)
        .withColumn(
            "first_appeal_date", first_on_or_after("appeal_dates", "first_denied_date")
        )
        .selectExpr("*", "int(first_appeal_date IS NOT NULL) AS is_appealed")
        .drop("own_date", "appeal_dates")
    )


def referral_attributes(
    statuses: DataFrame, lookups: DataFrame, as_of: date
) -> DataFrame:
    """Build the referral dimension: milestones plus an id, the pharmacy name and anchor months."""
    pharmacy_names = (
        get_code_list(lookups, "pharmacy")
        .groupBy(clean("code").alias("pharmacy"))
        .agg(F.min("label").alias("label"))
    )
    return (
        lookup_join(referral_milestones(statuses, as_of), pharmacy_names, "pharmacy")
        .selectExpr(
            "*",
            REFERRAL_ID_EXPR,
            "coalesce(label, 'Other') AS pharmacy_name",
            "trunc(referral_date, 'month') AS anchor_month",
            "trunc(first_ship_date, 'month') AS ship_month",
            "trunc(first_cancelled_date, 'month') AS cancellation_month",
            "trunc(first_denied_date, 'month') AS denial_month",
            "trunc(first_discontinued_date, 'month') AS discontinued_month",
        )
        .selectExpr(*_ATTRIBUTE_COLUMNS)
    )


def build_referral_scorecard(milestones: DataFrame) -> DataFrame:
    """Summarize outcomes and turnaround by pharmacy and referral month, with subtotals and a total.

    Referrals are pre-aggregated by days to ship, so the medians are exact while even the overall
    median only has to process a histogram.
    """
    histogram = (
        milestones.filter(not_null("patient_id"))
        .selectExpr("*", "datediff(first_ship_date, referral_date) AS days")
        .groupBy(
            "pharmacy",
            *expressions(
                "trunc(referral_date, 'month') AS anchor_month",
                "if(days >= 0, days, NULL) AS days",
            ),
        )
        .agg(
            *expressions(
                "count(*) AS referrals",
                *(f"sum(is_{name}) AS {name}" for name in _SCORECARD_OUTCOMES),
                "sum(incomplete_days) AS days_waited",
                "count(incomplete_days) AS waits",
            )
        )
    )
    # A cube over empty input has no grand total row, so always add a row of zero counts.
    count_columns = ("referrals", *_SCORECARD_OUTCOMES)
    zero_row = milestones.sparkSession.range(1).selectExpr(
        *(f"0L AS {name}" for name in count_columns)
    )
    cube = histogram.unionByName(zero_row, allowMissingColumns=True).cube(
        "pharmacy", "anchor_month"
    )
    scorecard = cube.agg(
        *expressions(
            *(f"sum({name}) AS {name}" for name in count_columns),
            "try_divide(sum(shipped), sum(referrals)) AS ship_rate",
            "percentile(days, 0.5, referrals) AS median_days_to_ship",
            "try_divide(sum(days_waited), sum(waits)) AS mean_incomplete_days",
            "grouping(pharmacy) + grouping(anchor_month) = 2 AS is_overall",
        )
    )
    return scorecard.filter("referrals > 0 OR is_overall").drop("is_overall")


def _wait_aggregates() -> list[Column]:
    ends_wait = f"record_type = 'STATUS' AND NOT ({_IS_WAITING})"
    return expressions(
        f"""min(struct(status_date, status_id, status = 'PENDING' AND {_IS_WAITING} AS is_wait))
            FILTER (WHERE record_type = 'STATUS') AS opening""",
        f"bool_or({ends_wait}) AS is_resolved",
        f"min(status_date) FILTER (WHERE {ends_wait}) AS wait_end",
    )


def _with_initial_wait(referrals: DataFrame, as_of: date) -> DataFrame:
    """Derive the incomplete flag, start and end dates and duration from :func:`_wait_aggregates`."""
    wait_end = F.when(F.col("is_resolved"), F.col("wait_end")).otherwise(as_of)
    return (
        referrals.withColumns(
            {
                "incomplete_start_date": F.expr(
                    "if(opening.is_wait, opening.status_date, NULL)"
                ),
                "wait_end": F.when(F.col("opening.is_wait"), wait_end),
                "is_open": wait_end == as_of,
            }
        )
        .selectExpr("*", "datediff(wait_end, incomplete_start_date) AS waited")
        .selectExpr(
            "*",
            "if(opening.is_wait, 1, 0) AS is_incomplete",
            "if(is_open, NULL, wait_end) AS incomplete_end_date",
            f"""CASE WHEN is_open AND waited > {MAX_OPEN_DAYS} THEN NULL
                     WHEN waited < 0 THEN 0
                     ELSE waited + 1 END AS incomplete_days""",
        )
        .drop("opening", "is_resolved", "wait_end", "is_open", "waited")
    )
