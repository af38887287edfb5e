"""Detect patients who are on therapy at two pharmacies at once.

An overlap is either a transfer that the old pharmacy never closed, or a double supply. Shipments
distinguish the two cases: after a transfer, only one of the pharmacies still ships.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions
from rxloom.operators.range_join import overlap_join
from rxloom.plans.patients.statuses import THERAPY_KEY
from rxloom.plans.patients.stints import STINT_KEY, get_shipping_days, therapy_days
from rxloom.sources.scratch import materialize


def find_overlapping_stints(statuses: DataFrame, as_of: date) -> DataFrame:
    """Return each pair of a patient's overlapping stints, with the lower pharmacy code first.

    The overlap is clipped at ``as_of``; ``is_ongoing`` is true if neither stint had stopped by
    then. Each side's ``ship_days`` counts its shipping days within the overlap, and
    ``is_double_supply`` is true if both are nonzero. Stints at the same pharmacy never overlap, so
    any two pharmacies produce fewer pairs than they have stints.
    """
    stints = materialize(_get_multi_pharmacy_stints(statuses, as_of))
    rename_map = {
        name: f"other_{name}" for name in stints.columns if name != "patient_id"
    }
    pairs = overlap_join(
        stints,
        stints.withColumnsRenamed(rename_map),
        span=("start_date", "stop_date"),
        other_span=("other_start_date", "other_stop_date"),
        keys=["patient_id"],
        bin_width=256,
    )
    earliest_stop = F.least("stop_date", "other_stop_date")
    start = F.greatest("start_date", "other_start_date")
    end = F.least(earliest_stop, F.lit(as_of))

    def count_days_in_overlap(column: str) -> Column:
        return F.size(F.filter(column, lambda day: day.between(start, end))).alias(
            column
        )

    overlaps = pairs.filter("pharmacy < other_pharmacy").select(
        *STINT_KEY,
        "other_pharmacy",
        "other_stint",
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, start) + 1).alias("overlap_days"),
        F.coalesce(earliest_stop > as_of, F.lit(True)).alias("is_ongoing"),
        count_days_in_overlap("ship_days"),
        count_days_in_overlap("other_ship_days"),
    )
    return overlaps.withColumn(
        "is_double_supply", F.least("ship_days", "other_ship_days") > 0
    )


def _get_multi_pharmacy_stints(statuses: DataFrame, as_of: date) -> DataFrame:
    """Return the stints of patients with more than one pharmacy.

    The collected ``ship_days`` arrays are bounded at one element per calendar day.
    """
    patient_window = Window.partitionBy("patient_id")
    therapy_window = Window.partitionBy(*THERAPY_KEY).orderBy("start_date")
    is_multi_pharmacy = F.min("pharmacy").over(patient_window) < F.max("pharmacy").over(
        patient_window
    )
    return (
        get_shipping_days(therapy_days(statuses).repartition("patient_id"), as_of)
        .groupBy(*THERAPY_KEY, "stop_date")
        .agg(*expressions("min(day) AS start_date", "collect_list(day) AS ship_days"))
        .withColumns(
            {
                "stint": F.row_number().over(therapy_window),
                "is_shared": is_multi_pharmacy,
            }
        )
        .filter("is_shared")
        .drop("is_shared")
    )
