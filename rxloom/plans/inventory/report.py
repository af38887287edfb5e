"""The inventory report: five measures by site and month, each with a total.

The calculations match what the report's users expect, including these quirks:

* Bottles on hand is the sum of all snapshots in a month.
* Weeks on hand is computed per site and day, and those ratios are then summed.
* Sites that send an account number instead of a name count in the totals but have no detail row.
* Only the total for 'Total Week On Hand' is a ratio of sums, computed over the named sites.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.parsing import looks_numeric, parse_date
from rxloom.operators.ordering import with_row_number
from rxloom.plans.inventory.typed import parse_inventory_rows

WEEKS_PER_MONTH = Decimal("4.4")
TOTAL = "Total"
EXTRACT_MAX_LINES = 250_000

# Maps each report section to its measure column, in display order.
CONCEPTS = {
    "Bottles Received": "received",
    "Week On Hand": "weeks",
    "Bottles Sold": "sold",
    "Bottles On Hand": "on_hand",
    "Total Week On Hand": "overall_weeks",
}
_BOTTLE_MEASURES = ("received", "sold", "on_hand")


def get_report_months(site_inventory: DataFrame, as_of: date) -> dict[date, str]:
    """Map each month with data in the ``as_of`` year or the prior year to its column header.

    Returns at most 24 months. Headers look like ``'Jan-21``: the apostrophe prevents spreadsheets
    from converting them to dates.
    """
    # ISO dates sort lexicographically, and a filter on the raw string is pushed down to the scan.
    in_report_years = F.col("inv_date").between(
        f"{as_of.year - 1:04d}-01-01", f"{as_of.year:04d}-12-31"
    )
    months = (
        site_inventory.filter(in_report_years)
        .select(F.trunc(parse_date("inv_date"), "month").alias("month"))
        .distinct()
        .select("month", F.date_format("month", "MMM-yy"))
    )
    return dict(
        sorted((month, f"'{label}") for month, label in months.collect() if month)
    )


def build_wide_report(
    site_inventory: DataFrame,
    months: Mapping[date, str],
    concepts: Sequence[str] = tuple(CONCEPTS),
    weeks_per_month: Decimal = WEEKS_PER_MONTH,
) -> DataFrame:
    """Build the report with one row per site and selected concept, and one column per month.

    Sites with no data in ``months`` are retained with null values.
    """
    if not concepts or not set(concepts) <= set(CONCEPTS):
        raise ValueError(f"choose concepts from {list(CONCEPTS)}, not {list(concepts)}")
    stack_args = [
        f"'{name}', CAST({measure} AS decimal(38,6))"
        for name, measure in CONCEPTS.items()
        if name in concepts
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (concept, value)"
    )
    # Each site now has one row per month. Repartitioning by site avoids the pivot's two shuffles.
    monthly_df = _aggregate_monthly_measures(
        site_inventory, list(months), weeks_per_month
    ).repartition("site")
    long_df = monthly_df.selectExpr("site", "month", stack_expr)
    if not months:
        return long_df.select("site", "concept")
    wide_df = (
        long_df.groupBy("site", "concept")
        .pivot("month", list(months))
        .agg(F.sum("value"))
    )
    return wide_df.toDF("site", "concept", *months.values())


def unpivot_report(wide_df: DataFrame, months: Mapping[date, str]) -> DataFrame:
    """Unpivot :func:`build_wide_report` output into ``site, concept, report_month, value``."""
    map_args = ", ".join(
        f"DATE '{month}', `{header}`" for month, header in months.items()
    )
    month_map = f"CAST(map({map_args}) AS map<date, decimal(38,6)>)"
    return wide_df.selectExpr(
        "site", "concept", f"explode({month_map}) AS (report_month, value)"
    )


def build_report_extract(
    site_inventory: DataFrame, as_of: date, max_lines: int = EXTRACT_MAX_LINES
) -> DataFrame:
    """Return the first ``max_lines`` rows, by display order, for the latest month up to ``as_of``.

    Each section ends with its total, which includes sites cut off by the limit.
    """
    months_to_date = [
        item
        for item in get_report_months(site_inventory, as_of).items()
        if item[0] <= as_of
    ]
    latest_month = dict(months_to_date[-1:])
    long_df = unpivot_report(
        build_wide_report(site_inventory, latest_month), latest_month
    )
    section_index = F.array_position(F.lit(list(CONCEPTS)), F.col("concept"))
    sort_keys = [section_index, F.col("site").eqNullSafe(TOTAL), "site"]
    return (
        with_row_number(long_df, sort_keys, "line_number")
        .filter(F.col("line_number") <= max_lines)
        .select("line_number", "concept", "site", "report_month", "value")
    )


def summarize_hidden_sites(
    site_inventory: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Sum monthly bottle counts for each site that counts in the totals but has no detail row."""
    return (
        parse_inventory_rows(site_inventory)
        .withColumn("report_month", F.trunc("inv_date", "month"))
        .filter(looks_numeric("site") & F.col("report_month").isin(*months))
        .groupBy("site", "report_month")
        .agg(
            *(
                F.expr(f"sum(bigint(qty_{name})) AS bottles_{name}")
                for name in _BOTTLE_MEASURES
            )
        )
    )


def build_year_pivot(rows: DataFrame) -> DataFrame:
    """Pivot whole bottles sold by year and site into 12 month columns, with a total row per year."""
    months = range(1, 13)
    monthly_sales = rows.groupBy(
        *expressions("year(inv_date) AS report_year", "month(inv_date) AS month"),
        "site",
    ).agg(F.expr("sum(bigint(qty_sold)) AS sold"))
    return (
        monthly_sales.withColumn("site", _explode_site_and_total())
        .groupBy("report_year", "site")
        .pivot("month", list(months))
        .agg(F.sum("sold"))
        .toDF("report_year", "site", *(f"m{month:02d}" for month in months))
    )


def _aggregate_monthly_measures(
    site_inventory: DataFrame, months: Sequence[date], weeks_per_month: Decimal
) -> DataFrame:
    """Aggregate measures by site and month, with totals. Rows outside ``months`` get a null month."""
    weeks_on_hand = partial(_weeks_on_hand, weeks_per_month)
    in_report_months = F.trunc("inv_date", "month").isin(*months)
    daily_df = (
        parse_inventory_rows(site_inventory)
        .groupBy("site", F.when(in_report_months, F.col("inv_date")).alias("day"))
        .agg(
            # Quantities are truncated for bottle counts but rounded for the ratio.
            *(
                F.expr(f"sum(bigint(qty_{name})) AS {name}")
                for name in _BOTTLE_MEASURES
            ),
            weeks_on_hand(
                "bigint(round(qty_on_hand))", "bigint(round(qty_sold))"
            ).alias("weeks"),
        )
    )
    named_sites_ratio = weeks_on_hand(
        "if(is_named, on_hand, NULL)", "if(is_named, sold, NULL)"
    )
    return (
        daily_df.withColumn("is_named", not_null("site") & ~looks_numeric("site"))
        .withColumn("site", _explode_site_and_total())
        .groupBy("site", F.trunc("day", "month").alias("month"))
        .agg(
            *(F.sum(name).alias(name) for name in (*_BOTTLE_MEASURES, "weeks")),
            F.when(F.col("site") == TOTAL, named_sites_ratio)
            .otherwise(F.sum("weeks"))
            .alias("overall_weeks"),
        )
        .filter(~looks_numeric("site"))
    )


def _explode_site_and_total() -> Column:
    """Emit each row for its site and the total label, which can't collide with uppercase sites."""
    return F.explode(F.array("site", F.lit(TOTAL)))


def _weeks_on_hand(weeks_per_month: Decimal, on_hand: str, sold: str) -> Column:
    """Aggregate stock / sales, in weeks. The decimal(38,6) numerator fixes the result scale at 6."""
    numerator = f"CAST({weeks_per_month} * sum({on_hand}) AS decimal(38,6))"
    return F.expr(f"CAST(try_divide({numerator}, sum({sold})) AS decimal(38,6))")
