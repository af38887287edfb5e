"""Predict the probability that a patient discontinues therapy within a given horizon."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.plans.models.rates import RateModel
from rxloom.plans.patients.statuses import IS_APPEAL, THERAPY_KEY, filter_dated_rows
from rxloom.plans.patients.stints import get_first_stints

HORIZON_DAYS = (30, 90, 180)


def predict_discontinuation(
    statuses: DataFrame,
    score_start: date,
    score_end: date,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Score therapy starts in the scoring period at each horizon, training on earlier rows only.

    This is a discrete-time survival model. It estimates the hazard between consecutive horizons
    from patients who were still at risk and were observed for the entire interval. Compounding
    the hazards gives a cumulative probability that never decreases with the horizon.
    """
    dated_statuses = filter_dated_rows(statuses, THERAPY_KEY)
    at_risk_df = (
        _label_starts_by_horizon(
            dated_statuses.filter(F.col("status_date") < score_start), horizons
        )
        .filter("coalesce(days_to_stop > previous_horizon, true)")
        .filter(F.date_add("start_date", "horizon_days") < score_start)
    )
    model = RateModel.fit(
        at_risk_df, ["horizon_days", "pharmacy", "was_contested"], "stopped"
    )

    starts = _label_starts_by_horizon(dated_statuses, horizons).filter(
        F.col("start_date").between(score_start, score_end)
    )
    horizon_window = Window.partitionBy(*THERAPY_KEY).orderBy("horizon_days")
    stop_probability = 1 - F.product(1 - F.col("hazard")).over(horizon_window)
    predictions = model.predict(starts, "hazard").withColumn(
        "stop_probability", stop_probability
    )
    return predictions.select(
        *THERAPY_KEY, "horizon_days", "start_date", "stopped", "stop_probability"
    )


def _label_starts_by_horizon(rows: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return start-date features and a ``stopped`` label for each therapy and horizon."""
    interval_ends = sorted(set(horizons))
    stack_args = ", ".join(
        f"{lower}, {upper}" for lower, upper in zip([-1, *interval_ends], interval_ends)
    )
    contested_on = f"min(status_date) FILTER (WHERE status = 'DENIED' OR {IS_APPEAL})"
    return (
        get_first_stints(rows, F.expr(contested_on).alias("contested_on"))
        .selectExpr(
            *THERAPY_KEY,
            "start_date",
            "datediff(stop_date, start_date) AS days_to_stop",
            "coalesce(contested_on <= start_date, false) AS was_contested",
            f"stack({len(interval_ends)}, {stack_args}) AS (previous_horizon, horizon_days)",
        )
        .selectExpr("*", "if(days_to_stop <= horizon_days, 1, 0) AS stopped")
    )
