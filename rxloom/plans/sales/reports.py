"""Market share, indication mix and buyer ranking reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.numbers import safe_divide, total
from rxloom.functions.text import clean
from rxloom.operators.joins import lookup_join
from rxloom.operators.ordering import with_running_total
from rxloom.plans.organizations.attribution import IS_ORGANIZATION_SALE
from rxloom.plans.sales.fact import aggregate_with_fanout, total_qty
from rxloom.sources.schemas import PRESCRIBER
from rxloom.sources.scratch import materialize
from rxloom.sources.tables import get_code_list

TOP_ACCOUNTS = 10

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def compute_market_shares(
    sales: DataFrame, buyers: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute each product's monthly and prior-month market share of non-excluded sales.

    ``sales`` must be unioned but not yet labelled. Each sale is weighted by its join fan-out, so
    that the totals match the fact table.
    """
    known_product_sales = lookup_join(
        sales, get_code_list(lookups, "product"), "product_id", "left_semi"
    )
    included = known_product_sales.filter(
        not_null("market", "transaction_date")
    ).filter("is_excluded = 0")
    included = included.withColumn("sale_month", F.trunc("transaction_date", "month"))
    month_window = Window.partitionBy("market", "product_id").orderBy("sale_month")
    is_consecutive = F.lag("sale_month").over(month_window) == F.add_months(
        "sale_month", -1
    )
    return (
        aggregate_with_fanout(included, buyers, lookups, "market", "sale_month")
        .groupBy("market", "sale_month", "product_id")
        .agg(total_qty("copies").alias("qty"))
        .withColumn(
            "market_qty", F.sum("qty").over(Window.partitionBy("market", "sale_month"))
        )
        .withColumn("share", safe_divide("qty", "market_qty"))
        .withColumn(
            "previous_share", F.when(is_consecutive, F.lag("share").over(month_window))
        )
    )


def compute_indication_mix(indication_sales: DataFrame) -> DataFrame:
    """Compute each product's total and high-confidence dose units by quarter and indication."""
    quarter_total = F.sum("dose_units").over(
        Window.partitionBy("product_id", "sale_quarter")
    )
    return (
        indication_sales.filter(not_null("transaction_date"))
        .withColumn("sale_quarter", F.trunc("transaction_date", "quarter"))
        .groupBy("product_id", "sale_quarter", "indication")
        .agg(
            total("dose_units").alias("dose_units"),
            total(F.expr("if(confidence_level = 'High', dose_units, NULL)")).alias(
                "high_confidence_units"
            ),
            F.count_distinct("entity_id").alias("organizations"),
        )
        .withColumn("share", safe_divide("dose_units", quarter_total))
    )


def rank_top_accounts(
    sales: DataFrame, entity_master: DataFrame, top_n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Rank the top organizations by quantity per product and quarter; ties go to the lower id.

    Spark applies the rank limit within each partition before the window shuffle.
    """
    rank_window = Window.partitionBy("product_id", "sale_quarter").orderBy(
        F.desc("qty"), "entity_id"
    )
    top_accounts = (
        sales.filter(not_null("entity_id", "product_id", "transaction_date", "qty"))
        .filter(f"is_excluded = 0 AND {IS_ORGANIZATION_SALE}")
        .withColumn("sale_quarter", F.trunc("transaction_date", "quarter"))
        .groupBy("product_id", "sale_quarter", "entity_id")
        .agg(total("qty").alias("qty"))
        .withColumn("account_rank", F.row_number().over(rank_window))
        .filter(F.col("account_rank") <= top_n)
    )
    return top_accounts.join(entity_master, "entity_id", "left").select(
        "product_id", "sale_quarter", "account_rank", "entity_id", "entity_name", "qty"
    )


def compute_prescriber_deciles(sales: DataFrame, entity_master: DataFrame) -> DataFrame:
    """Assign unrestricted prescribers to deciles that each hold a tenth of their total volume.

    The highest-volume prescribers are in decile 10, and equal volumes share a decile.
    """
    prescribers = materialize(
        sales.filter((F.col("entity_type") == PRESCRIBER) & not_null("entity_id"))
        .groupBy("entity_id")
        .agg(total("qty").alias("qty"))
        .filter("qty > 0")
        .join(_get_restricted_entities(entity_master), "entity_id", "left_anti")
    )
    volume_by_qty = prescribers.groupBy("qty").agg(F.sum("qty").alias("volume"))
    volume_by_qty = with_running_total(
        volume_by_qty, ["qty"], "volume", before="qty_below", overall="overall"
    )
    return lookup_join(prescribers, volume_by_qty, "qty").selectExpr(
        "entity_id AS prescriber_id",
        "qty",
        "qty_below",
        "int(1 + (10 * qty_below) div overall) AS decile",
    )


def compute_prescriber_adoption(
    sales: DataFrame, entity_master: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate unrestricted prescribers by product, quarter and adoption ``stage``.

    A prescriber is 'new' in the first quarter with a prescription, 'continuing' in consecutive
    active quarters, 'returning' after a gap, and 'lapsed' in the first quarter of a gap.
    """
    # The window sees one row per prescriber, product and quarter, regardless of the sales count.
    quarter_window = Window.partitionBy("product_id", "entity_id").orderBy("quarter")
    active_quarters = (
        sales.filter(
            (F.col("entity_type") == PRESCRIBER) & not_null("entity_id", "product_id")
        )
        .filter(
            F.expr("is_excluded = 0 AND qty > 0") & (F.col("transaction_date") <= as_of)
        )
        .groupBy(
            "product_id",
            "entity_id",
            F.trunc("transaction_date", "quarter").alias("quarter"),
        )
        .agg(
            *expressions(
                "sum(qty) AS qty",
                "count_if(is_new_patient = 1) AS new_patients",
                "count_if(is_new_fill = 1) AS new_fills",
            )
        )
        .join(_get_restricted_entities(entity_master), "entity_id", "left_anti")
        .withColumn("before", F.lag(F.struct("quarter", "qty")).over(quarter_window))
        .withColumn("next_active", F.lead("quarter").over(quarter_window))
    )
    stages = active_quarters.selectExpr(
        "*",
        "add_months(quarter, 3) AS next_quarter",
        """CASE WHEN before IS NULL THEN 'new'
                WHEN add_months(before.quarter, 3) = quarter THEN 'continuing'
                ELSE 'returning' END AS stage""",
        "if(stage = 'continuing', before.qty, NULL) AS continued_qty",
    ).selectExpr(
        "product_id",
        """stack(2,
            quarter, stage, qty, continued_qty, new_patients, new_fills,
            nullif(next_quarter, next_active), 'lapsed', NULL, qty, 0L, 0L
        ) AS (sale_quarter, stage, qty, previous_qty, new_patients, new_fills)""",
    )
    return (
        stages.filter(F.col("sale_quarter") <= as_of)
        .groupBy("product_id", "sale_quarter", "stage")
        .agg(
            F.count("*").alias("prescribers"),
            *(total(name).alias(name) for name in ("qty", "previous_qty")),
            *(F.sum(name).alias(name) for name in ("new_patients", "new_fills")),
        )
    )


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the buyers for each product and month."""
    return (
        sales.filter(not_null("product_id", "entity_id", "transaction_date"))
        .groupBy("product_id", F.trunc("transaction_date", "month").alias("sale_month"))
        .agg(F.hll_sketch_agg("entity_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_buyer_reach(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct buyers per product by month, year and overall."""
    periods_expr = """stack(3, 'month', sale_month, 'year', trunc(sale_month, 'year'), 'all', NULL)
        AS (grain, period_start)"""
    return (
        sketches.selectExpr("product_id", "sketch", periods_expr)
        .groupBy("product_id", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
    )


def _get_restricted_entities(entity_master: DataFrame) -> DataFrame:
    return entity_master.filter(clean("is_restricted") == "Y")
