"""Row and unit reconciliation for the raw outlet feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.numbers import total
from rxloom.plans.sales import matching


def compute_outcome_totals(
    feed: DataFrame, rejected: DataFrame, units_col: str
) -> DataFrame:
    """Total a feed's rows and units by outcome, given its ``rejected`` rows and their outcomes.

    Loaded totals are derived by subtracting rejects from the feed, to avoid rerunning the matching.
    """
    loaded_literal = f"'{matching.LOADED}'"
    adjustments = f"stack(2, outcome, 1, {units_col}, {loaded_literal}, -1, -{units_col}) AS (outcome, rows, units)"
    return (
        rejected.selectExpr(adjustments)
        .union(feed.selectExpr(loaded_literal, "1", units_col))
        .groupBy("outcome")
        .agg(F.sum("rows").alias("row_count"), total("units").alias("raw_units"))
        .filter("row_count > 0")
    )


def compute_fanout_totals(match_counts: DataFrame, units_col: str) -> DataFrame:
    """Total a feed's loaded rows, units and overcounted units by fan-out factor (``times``)."""
    return (
        match_counts.groupBy("times")
        .agg(F.count("*").alias("row_count"), total(units_col).alias("raw_units"))
        .selectExpr("*", "raw_units * (times - 1) AS surplus_units")
    )
