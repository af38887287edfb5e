"""Predict the probability that a new referral ships within the conversion window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.plans.models.rates import RateModel
from rxloom.plans.patients.statuses import REFERRAL_KEY

CONVERSION_DAYS = 60


def predict_conversion(
    statuses: DataFrame, train_before: date, score_start: date, score_end: date
) -> DataFrame:
    """Train on referrals before ``train_before`` and score those in the scoring period.

    The features are the pharmacy and the referral's state at the end of its first day.
    ``shipped`` is the observed label, for comparison with ``ship_probability``.
    """
    if (score_start - train_before).days < CONVERSION_DAYS:
        raise ValueError(
            "the outcomes to learn from aren't all known yet when scoring begins"
        )
    referral_date = F.col("referral_date")
    training_df = _build_referral_features(
        statuses.filter(referral_date < train_before)
    )
    model = RateModel.fit(training_df, ["pharmacy", "opening_state"], "shipped")
    scoring_df = _build_referral_features(
        statuses.filter(referral_date.between(score_start, score_end))
    )
    return model.predict(scoring_df, "ship_probability").drop("opening_state")


def _build_referral_features(statuses: DataFrame) -> DataFrame:
    # Sub-status is only a useful predictor while the referral is pending.
    state_expr = "if(status = 'PENDING', concat_ws(': ', status, sub_status), status)"
    in_conversion_window = (
        f"datediff(status_date, referral_date) BETWEEN 0 AND {CONVERSION_DAYS}"
    )
    return (
        statuses.filter(not_null(*REFERRAL_KEY))
        .groupBy(*REFERRAL_KEY)
        .agg(
            *expressions(
                f"""coalesce(max_by({state_expr}, struct(status_date, status_id))
                    FILTER (WHERE status_date <= referral_date), 'NONE') AS opening_state""",
                f"max(if(status = 'SHIPPED' AND {in_conversion_window}, 1, 0)) AS shipped",
            )
        )
    )
