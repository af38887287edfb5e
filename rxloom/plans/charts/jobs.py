"""Entry points for the chart jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxloom.plans.charts import rings
from rxloom.plans.patients.statuses import (
    REFERRAL_KEY,
    filter_dated_rows,
    read_statuses,
)
from rxloom.settings import AS_OF
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse


def ring_chart_points(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build each product's confidence-level ring chart, writing it to ``output_dir`` if set."""
    if not output_dir:
        return rings.build_confidence_rings(read_table(spark, data_dir, "staged_sales"))
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("ring_chart_points"):
        return warehouse.table("ring_chart_points").replace(
            ring_chart_points(spark, data_dir)
        )


def referral_outcome_bands(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Build each pharmacy's scorecard ring bands from its referrals' status at ``as_of``."""
    statuses = read_statuses(spark, data_dir)
    return rings.build_outcome_bands(
        filter_dated_rows(statuses, REFERRAL_KEY, until=as_of)
    )


def referral_outcome_points(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Generate the points of each pharmacy's scorecard ring, coloured by outcome band."""
    return rings.generate_band_points(
        referral_outcome_bands(spark, data_dir, as_of=as_of), "pharmacy"
    )
