"""Restatement impact and point-in-time totals for reported sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.dates import count_month_ends, month_end_at, month_index
from rxloom.functions.numbers import total
from rxloom.functions.parsing import parse_date, parse_number
from rxloom.functions.text import clean
from rxloom.operators.intervals import sum_by_period

_IMPACT_METRICS = """
    first_records latest_records first_units latest_units units_change first_amount latest_amount
""".split()


def restatement_impact(history: DataFrame) -> DataFrame:
    """Aggregate the first and latest version of each record by brand and sale month.

    Each version counts under its own brand and month, so a correction can move a record to
    another group.
    """
    return _aggregate_impact(record_ends(history))


def record_ends(history: DataFrame) -> DataFrame:
    """Return each record's ``first`` and ``latest`` version as structs."""
    sales = history.filter(not_null("src_id")).select(
        "src_id", _sale_struct().alias("sale")
    )
    return merge_first_and_latest_versions(
        sales.selectExpr("src_id", "sale AS first", "sale AS latest")
    )


def merge_first_and_latest_versions(versions: DataFrame) -> DataFrame:
    """Merge partial results of :func:`record_ends`, which may overlap."""
    return versions.groupBy("src_id").agg(
        *expressions("min(first) AS first", "max(latest) AS latest")
    )


def compute_impact_adjustments(
    old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the deltas to :func:`restatement_impact` for changed first or latest versions.

    Subtracts the old totals from the new ones and omits groups with no net change.
    """
    reversals = _aggregate_impact(old_versions).withColumns(
        {name: -F.col(name) for name in _IMPACT_METRICS}
    )
    deltas = _sum_impacts(_aggregate_impact(new_versions).unionByName(reversals))
    return deltas.filter(" OR ".join(f"{name} <> 0" for name in _IMPACT_METRICS))


def sum_impact_adjustments(adjustments: DataFrame) -> DataFrame:
    """Sum all adjustments to date to reproduce the result of :func:`restatement_impact`."""
    return _sum_impacts(adjustments).filter("first_records > 0 OR latest_records > 0")


def compute_point_in_time_totals(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return record counts and units by brand and sale month, as of each month end in the range.

    A record's latest known version is valid from its load month until the next month in which the
    record was loaded. Summing over these intervals avoids rescanning the history per month end.
    """
    num_months = count_month_ends(start_date, end_date)
    record_window = Window.partitionBy("src_id").orderBy("from_period")
    intervals = (
        history.withColumn(
            "from_period", F.greatest(month_index("loaded_at", start_date), F.lit(0))
        )
        .filter(not_null("src_id") & (F.col("from_period") < num_months))
        .groupBy("src_id", "from_period")
        .agg(F.max(_sale_struct()).alias("sale"))
        .withColumns(
            {
                "sale": F.max("sale").over(record_window),
                "to_period": F.lead("from_period").over(record_window),
            }
        )
        .selectExpr("sale.*", "1 AS records", "from_period", "to_period")
    )
    return (
        sum_by_period(
            intervals, ["brand", "sale_month"], ["records", "units"], num_months
        )
        .filter("records > 0")
        .select(
            month_end_at("period", start_date).alias("known_on"),
            "brand",
            "sale_month",
            "records",
            F.col("units").cast("decimal(38,4)"),
        )
    )


def _sum_impacts(impacts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _IMPACT_METRICS)
    return impacts.groupBy("brand", "sale_month").agg(*sums)


def _aggregate_impact(versions: DataFrame) -> DataFrame:
    unpivoted = versions.selectExpr(
        "stack(2, true, first, false, latest) AS (is_first, sale)"
    )
    unpivoted = unpivoted.select("is_first", "sale.*")
    first_units = total(F.expr("if(is_first, units, NULL)"))
    latest_units = total(F.expr("if(is_first, NULL, units)"))
    return unpivoted.groupBy("brand", "sale_month").agg(
        *expressions(
            "count_if(is_first) AS first_records",
            "count_if(NOT is_first) AS latest_records",
        ),
        first_units.alias("first_units"),
        latest_units.alias("latest_units"),
        (latest_units - first_units).alias("units_change"),
        total(F.expr("if(is_first, amount, NULL)")).alias("first_amount"),
        total(F.expr("if(is_first, NULL, amount)")).alias("latest_amount"),
    )


def _sale_struct() -> Column:
    """Build a sale version struct. ``history_id`` comes first so structs sort oldest to newest."""
    return F.struct(
        "history_id",
        clean("brand").alias("brand"),
        F.trunc(parse_date("sale_date"), "month").alias("sale_month"),
        parse_number("qty_units").alias("units"),
        parse_number("amount_current").alias("amount"),
    )
