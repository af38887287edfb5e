"""Forecast each site's demand by exponential smoothing of its weekly sales."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.numbers import total
from rxloom.sources.scratch import materialize

FORECAST_WEEKS = 4

# Candidate decay factors: the fraction of its weight an observation retains per week of age.
DECAY_FACTORS = (0.7, 0.8, 0.85, 0.9, 0.95, 0.98)


def forecast_demand(rows: DataFrame, as_of: date) -> DataFrame:
    """Forecast each active site's sales for the four weeks ending on ``as_of`` from prior data.

    ``rows`` holds the valid stock reports. The decay factor minimizes total absolute error across
    sites in a backtest on the preceding four weeks. ``last_sold`` is the sales in those preceding
    weeks, used as a naive baseline, and ``actual_sold`` is the observed outcome.
    """
    origin = as_of - timedelta(weeks=FORECAST_WEEKS)
    # Week 0 ends on the forecast origin. Age is positive for earlier weeks, negative for later ones.
    weekly_sales = materialize(
        rows.filter(F.col("inv_date") <= as_of)
        .groupBy(
            "site", F.floor(F.datediff(F.lit(origin), "inv_date") / 7).alias("age")
        )
        .agg(F.sum("qty_sold").alias("sold"))
    )
    backtest_sales = weekly_sales.filter("age >= 0").withColumn(
        "age", F.col("age") - FORECAST_WEEKS
    )
    candidates = {
        f"forecast_{index}": decay for index, decay in enumerate(DECAY_FACTORS)
    }
    errors = (
        _build_forecasts(backtest_sales, candidates)
        .agg(
            *(
                F.expr(f"coalesce(sum(abs({name} - actual_sold)), 0)")
                for name in candidates
            )
        )
        .first()
    )
    _, best_decay = min(zip(errors, DECAY_FACTORS))
    return _build_forecasts(weekly_sales, {"forecast_sold": best_decay})


def _build_forecasts(weekly_sales: DataFrame, decays: dict[str, float]) -> DataFrame:
    """Build one forecast column per entry in ``decays`` for sites that reported last period."""
    in_last_period = f"age BETWEEN 0 AND {FORECAST_WEEKS - 1}"
    return (
        weekly_sales.groupBy("site")
        .agg(
            F.expr(f"bool_or({in_last_period}) AS is_active"),
            total(F.expr(f"if({in_last_period}, sold, NULL)")).alias("last_sold"),
            total(F.expr("if(age < 0, sold, NULL)")).alias("actual_sold"),
            *(
                _exponentially_weighted_mean(decay).alias(name)
                for name, decay in decays.items()
            ),
        )
        .filter("is_active")
        .drop("is_active")
    )


def _exponentially_weighted_mean(decay: float) -> Column:
    """Aggregate weighted mean weekly sales since the site's first report, scaled to one period.

    Weeks without a report count as 0, as they do in the actuals.
    """
    weighted_sum = f"sum(sold * pow({decay}, age)) FILTER (WHERE age >= 0)"
    total_weight = f"(1 - pow({decay}, max(age) + 1)) / (1 - {decay})"
    return F.expr(
        f"round(greatest({FORECAST_WEEKS} * try_divide({weighted_sum}, {total_weight}), 0), 4)"
    )
