"""Medication adherence: the proportion of days covered (PDC) in each therapy stint."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.plans.patients.statuses import THERAPY_KEY
from rxloom.plans.patients.stints import STINT_KEY, get_shipping_days, therapy_days

SUPPLY_DAYS = 30


def compute_stint_coverage(
    statuses: DataFrame, as_of: date, supply_days: int = SUPPLY_DAYS
) -> DataFrame:
    """Compute each stint's observed days, covered days and longest supply gap up to ``as_of``.

    Each day with shipments counts as one fill, which lasts ``supply_days`` once earlier fills are
    used up. The run-out date is therefore the maximum, over all fills so far, of the fill date plus
    the supply of that fill and those after it. A running maximum computes this without a loop.
    """
    if supply_days < 1:
        raise ValueError(f"a fill must supply a day at least, not {supply_days}")
    fill_window = Window.partitionBy(*THERAPY_KEY, "stop_date").orderBy("day")
    therapy_window = Window.partitionBy(*THERAPY_KEY).orderBy("start_date")
    prior_supply_days = (F.row_number().over(fill_window) - 1) * supply_days
    run_out_date = F.max(F.date_sub("day", "supplied_before")).over(fill_window)
    run_out_date = F.date_add(run_out_date, F.col("supplied_before") + supply_days)
    next_fill_date = F.coalesce(F.lead("day").over(fill_window), "day_after")
    return (
        get_shipping_days(therapy_days(statuses), as_of)
        .withColumn("day_after", F.date_add(F.least("stop_date", F.lit(as_of)), 1))
        .withColumn("supplied_before", prior_supply_days)
        .withColumn(
            "gap", F.greatest(F.datediff(next_fill_date, run_out_date), F.lit(0))
        )
        .groupBy(*THERAPY_KEY, "stop_date", "day_after")
        .agg(
            *expressions(
                "min(day) AS start_date",
                "int(count(*)) AS fills",
                "int(sum(gap)) AS days_without",
                "max(gap) AS longest_gap_days",
            )
        )
        .withColumn("stint", F.row_number().over(therapy_window))
        .selectExpr(
            *STINT_KEY,
            "start_date",
            "datediff(day_after, start_date) AS observed_days",
            "fills",
            "observed_days - days_without AS covered_days",
            "longest_gap_days",
            "covered_days / observed_days AS covered_share",
        )
    )
