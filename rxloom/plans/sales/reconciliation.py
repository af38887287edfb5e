"""Control totals for the sales fact: where each feed's rows are dropped, aggregated and fanned out."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rxloom.functions.numbers import total
from rxloom.plans.sales import matching
from rxloom.plans.sales.fact import FactLoad, aggregate_with_fanout, total_qty
from rxloom.plans.sales.reload import write_by_month
from rxloom.sources.files import SharedPath

# Fan-out multiplier (a SQL expression) applied to a conformed row at each stage.
_STAGES = {
    "conformed": "1",
    "label_extra": "label_copies - 1",
    "affiliation_extra": "copies - label_copies",
    "fact": "copies",
}

_MAX_FEEDS_IN_ERROR = 20


class ReconciliationError(RuntimeError):
    """Raised when the published fact's row counts or quantities don't match its control totals."""


def compute_control_totals(load: FactLoad) -> DataFrame:
    """Compute row counts and quantities by ``source_table`` and ``feed_id`` for each load stage.

    The final stages are derived from match counts, independently of the joins that build the fact.
    """
    feed_keys = ("source_table", "feed_id")
    raw = _union_raw_rows(load).groupBy(*feed_keys)
    raw = raw.agg(
        F.count("*").alias("raw_rows"),
        total("units").alias("raw_units"),
        F.count_if("is_dropped").alias("dropped_rows"),
        total(F.expr("if(is_dropped, units, NULL)")).alias("dropped_units"),
    )
    stage_aggs = {}
    for stage, multiplier in _STAGES.items():
        stage_aggs[f"{stage}_rows"] = F.expr(f"sum(row_count * ({multiplier}))")
        stage_aggs[f"{stage}_qty"] = total_qty(multiplier)
    fanout = aggregate_with_fanout(
        load.sales, load.buyers, load.lists.lookups, "source_table"
    )
    # Wrap the join keys in a struct so the join is null-safe on feed_id.
    loaded = fanout.groupBy(F.struct(*feed_keys).alias("feed"))
    loaded = loaded.agg(*(column.alias(name) for name, column in stage_aggs.items()))
    joined = raw.withColumn("feed", F.struct(*feed_keys)).join(loaded, "feed", "left")
    return joined.select(
        *raw.columns, *(F.zeroifnull(name).alias(name) for name in stage_aggs)
    )


def write_checked(totals: DataFrame, rows: DataFrame, draft: SharedPath) -> None:
    """Write the fact by month and raise :class:`ReconciliationError` on a control total mismatch.

    Checksums are collected during the write to avoid rereading a valid fact. The draft is read
    back only on a checksum mismatch, to identify the affected feeds.
    """
    observation = Observation()
    # No shuffle follows, so each row is counted once even if tasks are retried after executor loss.
    write_by_month(rows.observe(observation, *_checksum_aggregates("1")), draft)
    expected = (
        totals.withColumnRenamed("fact_qty", "qty")
        .agg(*_checksum_aggregates("fact_rows"))
        .first()
    )
    if observation.get != expected.asDict():
        check_published(
            totals, draft.spark.read.schema(rows.schema).parquet(str(draft))
        )


def check_published(totals: DataFrame, published_df: DataFrame) -> None:
    """Raise :class:`ReconciliationError` if the fact differs from any feed's control totals."""
    differences = (
        published_df.selectExpr("feed_id", "1 AS rows", "qty")
        .union(totals.selectExpr("feed_id", "-fact_rows", "-fact_qty"))
        .groupBy("feed_id")
        .agg(F.sum("rows").alias("rows"), total("qty", scale=8).alias("qty"))
        .filter("rows <> 0 OR qty <> 0")
    )
    if mismatches := differences.orderBy("feed_id").take(_MAX_FEEDS_IN_ERROR):
        details = (
            f"feed_id {feed_id} by {row_diff:+} rows and {qty_diff:+f} units"
            for feed_id, row_diff, qty_diff in mismatches
        )
        raise ReconciliationError(
            f"the fact differs from its control totals: {'; '.join(details)}"
        )


def _checksum_aggregates(rows: str) -> list[Column]:
    """Return row count and quantity checksums, weighted by a hash of ``feed_id``.

    The weighting exposes per-feed differences, since observations don't support grouping.
    """
    weight = "CAST(1 + pmod(xxhash64(feed_id), 1000000007) AS decimal(10,0))"
    return [
        total(F.expr(f"{rows} * {weight}"), 0).alias("rows"),
        total_qty(weight).alias("qty"),
    ]


def _union_raw_rows(load: FactLoad) -> DataFrame:
    source_dfs = [
        load.raw["staged_sales"].selectExpr(
            "'staged_sales' AS source_table",
            "feed_id",
            "qty AS units",
            "false AS is_dropped",
        )
    ]
    for table, requirements, units in matching.FEEDS:
        outcome_df = matching.with_outcome(
            load.raw[table], requirements(load.lists, load.outlets)
        )
        feed_id = (
            "feed_id"
            if "feed_id" in outcome_df.columns
            else load.lists.import_id(table)
        )
        is_dropped = F.col("outcome") != matching.LOADED
        source_dfs.append(outcome_df.select(F.lit(table), feed_id, units, is_dropped))
    return reduce(DataFrame.union, source_dfs)
