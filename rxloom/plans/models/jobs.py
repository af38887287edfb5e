"""Entry points for the model jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxloom.plans.inventory.typed import read_valid_rows
from rxloom.plans.models import conversion, demand, discontinuation, segments
from rxloom.plans.patients.statuses import read_statuses
from rxloom.settings import AS_OF
from rxloom.sources.tables import read_table


def referral_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: date = date(2020, 11, 1),
    first: date = date(2021, 1, 1),
    last: date = date(2021, 4, 30),
) -> DataFrame:
    """Predict the probability that each referral in the period ships within 60 days."""
    statuses = read_statuses(spark, data_dir)
    return conversion.predict_conversion(statuses, train_before, first, last)


def therapy_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = date(2020, 7, 1),
    last: date = date(2020, 12, 31),
) -> DataFrame:
    """Predict 30-, 90- and 180-day discontinuation risk for therapies started in the period."""
    statuses = read_statuses(spark, data_dir)
    return discontinuation.predict_discontinuation(statuses, first, last)


def site_demand_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Forecast each site's bottles sold over four weeks, with actual sales for comparison."""
    return demand.forecast_demand(read_valid_rows(spark, data_dir), as_of)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers and prescribers into six segments by product mix."""
    return segments.segment_buyers(read_table(spark, data_dir, "staged_sales"))
