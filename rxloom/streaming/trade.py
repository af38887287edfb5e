"""Streaming queries over the version history of distributor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rxloom.functions.columns import expressions, not_null
from rxloom.operators.sequences import (
    Windows,
    lead_struct,
    apply_ordered_windows,
    lag_struct,
    sum_before,
)
from rxloom.plans.trade.current import (
    MERGED_COLUMNS,
    MERGED_FIELDS,
    fingerprint_versions,
)
from rxloom.plans.trade.totals import (
    compute_impact_adjustments,
    merge_first_and_latest_versions,
    record_ends,
)
from rxloom.sources.scratch import materialize
from rxloom.sources.streams import for_each_batch, build_table_writer
from rxloom.sources.warehouse import Warehouse


def current_versions(history: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each record's current version into ``streamed_versions``; input may be out of order.

    Spark's state store holds one entry per record, plus one per distinct content to detect
    reverts. Each batch looks up only its own keys, and re-sends are combined before the shuffle,
    so the cost of a batch is independent of history length, both overall and per record.
    """
    versions_table = warehouse.table("streamed_versions")
    version_struct = F.struct("history_id", *MERGED_FIELDS)
    state_df = (
        fingerprint_versions(history.filter(not_null("src_id")), *MERGED_FIELDS)
        .selectExpr("*", "stack(2, content, NULL, NULL, content) AS (entry, sent)")
        .groupBy("src_id", "entry")
        .agg(
            F.min(F.when(not_null("entry"), version_struct)).alias("first"),
            *expressions(
                "max_by(sent, history_id) AS latest_content",
                "max(history_id) AS latest_history_id",
                "count(*) AS versions",
                "if(min(sent) <> max(sent), 'Y', 'N') AS is_restatement",
            ),
        )
    )

    def resolve_current_versions(updates_df: DataFrame) -> DataFrame:
        updates_df = materialize(updates_df)
        contents_df = updates_df.selectExpr(
            "src_id", "entry AS latest_content", "first"
        )
        records_df = updates_df.filter("entry IS NULL").drop("first")
        records_df = records_df.join(contents_df, ["src_id", "latest_content"], "left")
        # Keep the stored version if the batch has only older versions with different content.
        stored_df = records_df.select("src_id", "first").limit(0)
        if versions_table.exists():
            fallback_df = versions_table.read_matching(
                records_df.filter("first IS NULL").select("src_id")
            )
            stored_df = fallback_df.select("src_id", version_struct)
        return (
            records_df.join(stored_df.toDF("src_id", "stored"), "src_id", "left")
            .withColumn("first", F.coalesce("first", "stored"))
            .select(*MERGED_COLUMNS)
        )

    return build_table_writer(
        state_df, warehouse, "streamed_versions", ["src_id"], resolve_current_versions
    )


def restatement_alerts(history: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append an alert to ``restatement_alerts`` for each version that changes its record.

    The stream fails if a record's versions arrive out of order across batches. Each record's
    latest version is stored in a table rather than in per-key streaming state, so a hot key can
    still be spread across many tasks. Each batch reads only the key ranges that contain its
    records.
    """
    alerts_table = warehouse.table("restatement_alerts")
    state_table = warehouse.table("last_versions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_applied(batch_id):
            return
        versions_df = materialize(
            fingerprint_versions(
                batch_df, "qty_units", F.expr("int(NULL) AS alerts_so_far")
            )
        )
        if state_table.exists():
            versions_df = versions_df.unionByName(
                state_table.read_matching(versions_df.select("src_id"))
            )
        flagged_df = materialize(
            apply_ordered_windows(
                versions_df, ["src_id"], ["history_id"], _number_corrections
            )
        )
        # Write the alerts first: they can't be recomputed once the state table is updated.
        alerts_table.append(_select_alerts(flagged_df), batch_id)
        state_table.upsert(_select_latest_versions(flagged_df), ["src_id"], batch_id)

    return for_each_batch(
        history.filter(not_null("src_id")),
        warehouse,
        "restatement_alerts",
        process_batch,
    )


def impact_journal(history: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each batch's adjustments by brand and sale month to ``impact_journal``.

    A correction reverses the record's previous values and adds the new ones, so totals are never
    recomputed, and an unchanged re-send adds no entry. Versions may be duplicated or out of order.
    Only the first and latest versions of a record are stored, and each batch reads only the key
    ranges that contain its records.
    """
    journal_table = warehouse.table("impact_journal")
    state_table = warehouse.table("record_ends")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_applied(batch_id):
            return
        new_state_df = materialize(record_ends(batch_df))
        old_state_df = new_state_df.limit(0)
        if state_table.exists():
            old_state_df = materialize(
                state_table.read_matching(new_state_df.select("src_id"))
            )
            new_state_df = materialize(
                merge_first_and_latest_versions(new_state_df.unionByName(old_state_df))
            )
        adjustments_df = compute_impact_adjustments(old_state_df, new_state_df)
        # Write the adjustments first: they can't be recomputed once the state table is updated.
        journal_table.append(
            adjustments_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            batch_id,
        )
        state_table.upsert(new_state_df, ["src_id"], batch_id)

    return for_each_batch(history, warehouse, "impact_journal", process_batch)


def _number_corrections(rows: DataFrame, windows: Windows) -> DataFrame:
    """Flag and number the corrections. Rows from earlier batches have ``alerts_so_far`` set."""
    rows = windows(
        rows,
        before=lag_struct("history_id", "content", "qty_units"),
        after=lead_struct("history_id"),
    ).selectExpr(
        "*",
        """CASE WHEN before IS NULL THEN false
                WHEN alerts_so_far IS NULL THEN content <> before.content
                ELSE raise_error('version ' || before.history_id || ' arrived out of order')
           END AS is_alert""",
    )
    alert_count = F.expr("coalesce(alerts_so_far, int(is_alert))")
    rows = windows(rows, raised_before=sum_before(alert_count))
    return rows.withColumn(
        "alert_number", (F.col("raised_before") + alert_count).cast("int")
    )


def _select_alerts(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("is_alert").selectExpr(
        "history_id",
        "src_id",
        "before.history_id AS previous_history_id",
        "alert_number",
        "before.qty_units AS old_qty_units",
        "qty_units AS new_qty_units",
    )


def _select_latest_versions(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("after IS NULL").selectExpr(
        "history_id", "src_id", "content", "qty_units", "alert_number AS alerts_so_far"
    )
