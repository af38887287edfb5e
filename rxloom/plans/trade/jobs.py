"""Entry points for the distributor-record jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxloom.functions.dates import month_end_before
from rxloom.plans.trade import changes, current, mart, sell_through, totals
from rxloom.settings import AS_OF, SERIES_START
from rxloom.sources.tables import read_table, read_tables
from rxloom.sources.warehouse import Warehouse


def restated_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish each record's current version and the manual overrides as a temporary view.

    The ``restated_history`` view is session-scoped. If ``output_dir`` is set, the rows are also
    written to a table there, and the view reads that table.
    """
    if output_dir:
        warehouse = Warehouse(spark, output_dir)
        with warehouse.logged_run("restated_history"):
            df = warehouse.table("restated_history").replace(
                _read_current_rows(spark, data_dir)
            )
    else:
        df = _read_current_rows(spark, data_dir)
    df.createOrReplaceTempView("restated_history")
    return df


def restated_history_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restated history with per-record deduplication and delimited fingerprints.

    Unlike in ``restated_history``, a record is kept even if another had the same content first,
    and text that only moved to an adjacent field counts as a change.
    """
    return _read_current_rows(
        spark, data_dir, scope="record", separator=current.FIELD_SEPARATOR
    )


def current_versions_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF
) -> DataFrame:
    """Incrementally merge the history into the ``current_versions`` table.

    Rows are batched by load date: before the month of ``as_of``, from then through ``as_of``, and
    after it. A batch id is the count and checksum of all versions up to the end of that batch, so a
    rerun on the same ``output_dir`` resumes from the first batch that is new or has new rows.
    """
    warehouse = Warehouse(spark, output_dir)
    load_date = F.to_date("loaded_at")
    batch_index = (
        F.when(load_date <= month_end_before(as_of), 0)
        .when(load_date <= as_of, 1)
        .otherwise(2)
    )
    with warehouse.logged_run("current_versions_merge", as_of):
        history = _read_history(spark, data_dir)
        hashes = (F.when(batch_index <= i, F.xxhash64("history_id")) for i in range(3))
        batch_ids = history.agg(
            *(F.concat_ws(" ", F.count(h), F.bit_xor(h)) for h in hashes)
        ).first()
        for i, batch_id in enumerate(batch_ids):
            current.merge_arrivals(
                warehouse, history.filter(batch_index == i), batch_id
            )
    return warehouse.table("current_versions").read()


def cross_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records excluded from the current view as duplicates of another record."""
    return current.find_cross_key_duplicates(_read_history(spark, data_dir))


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the version that each manual override references."""
    return current.audit_overrides(
        *read_tables(spark, data_dir, "trade_overrides", "trade_history")
    )


def history_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every version and rank its re-sends, so other systems can detect changes."""
    return changes.history_fingerprints(_read_history(spark, data_dir))


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse re-sends into a timeline of each record's content changes."""
    return changes.version_timeline(_read_history(spark, data_dir))


def restated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each correction changed, with their old and new values."""
    return changes.restated_columns(_read_history(spark, data_dir))


def restatement_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distributor's new, re-sent, corrected and reverted records by load date."""
    return changes.count_daily_arrivals(_read_history(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of corrections on units and amounts, by brand and sale month."""
    return totals.restatement_impact(_read_history(spark, data_dir))


def trade_totals_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = SERIES_START,
    as_of: date = AS_OF
) -> DataFrame:
    """Compute point-in-time monthly sales totals as of each past month end."""
    return totals.compute_point_in_time_totals(
        _read_history(spark, data_dir), start, as_of
    )


def distributor_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly distributor sales of each pack with outlet and pharmacy receipts."""
    receipt_tables = read_tables(
        spark, data_dir, "site_inventory", "pack_feed", "indication_feed"
    )
    history, overrides = read_tables(
        spark, data_dir, "trade_history", "trade_overrides"
    )
    return sell_through.compute_sell_through(
        sell_through.get_effective_versions(history, overrides), *receipt_tables
    )


def distributor_sales_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = AS_OF
) -> DataFrame:
    """Load the current sales into a star schema and return them joined to its three dimensions.

    A new mart is first backfilled with the rows loaded by the month end before ``as_of``. Every run
    then loads the full history, and each new ``as_of`` increments the load number.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.logged_run("distributor_sales_mart", as_of):
        history, overrides = read_tables(
            spark, data_dir, "trade_history", "trade_overrides"
        )
        if not warehouse.table(mart.FACT).exists():
            cutoff = month_end_before(as_of)
            backfill = history.filter(F.to_date("loaded_at") <= cutoff)
            mart.load_mart(
                warehouse,
                sell_through.get_effective_versions(backfill, overrides),
                str(cutoff),
            )
        mart.load_mart(
            warehouse,
            sell_through.get_effective_versions(history, overrides),
            str(as_of),
        )
    return mart.read_denormalized_sales(warehouse)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_history")


def _read_current_rows(
    spark: SparkSession, data_dir: str, **comparison: str
) -> DataFrame:
    history, overrides = read_tables(
        spark, data_dir, "trade_history", "trade_overrides"
    )
    current_versions = current.current_versions(history, **comparison)
    return current.restated_history(history, current_versions, overrides)
