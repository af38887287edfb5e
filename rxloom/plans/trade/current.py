"""Resolution of each record's current version."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName, expressions, not_null
from rxloom.functions.text import fingerprint
from rxloom.operators.bloom import selective_join
from rxloom.operators.joins import lookup_join
from rxloom.sources.schemas import TRADE_PAYLOAD
from rxloom.sources.scratch import materialize
from rxloom.sources.warehouse import Warehouse

# The ASCII unit separator. Delimiting fields lets a fingerprint detect text moving between them.
FIELD_SEPARATOR = "\x1f"

# Fields stored in ``current_versions``, from the ``first`` version with a record's latest content.
MERGED_FIELDS = ("invoice_number", "sale_date", "qty_units")
MERGED_COLUMNS = (
    "src_id",
    "first.history_id",
    "latest_history_id",
    "versions",
    "is_restatement",
    *(f"first.{name}" for name in MERGED_FIELDS),
)


def fingerprint_versions(
    history: DataFrame, *extra_columns: ColumnOrName, separator: str = ""
) -> DataFrame:
    """Select each version's ids, its 32-byte ``content`` fingerprint and any extra columns."""
    content_hash = F.unhex(fingerprint(TRADE_PAYLOAD, separator))
    return history.select(
        "history_id", "src_id", content_hash.alias("content"), *extra_columns
    )


def current_versions(
    history: DataFrame, scope: Literal["table", "record"] = "table", separator: str = ""
) -> DataFrame:
    """Return the earliest version with each record's latest content, and ``is_restatement``.

    Using the earliest version prevents an unchanged re-send from appearing new. ``scope="table"``
    deduplicates across all records, dropping any whose latest content first appeared in another
    record. ``scope="record"`` deduplicates within each record, so every record is kept.
    """
    if scope not in ("table", "record"):
        raise ValueError(f"scope must be 'table' or 'record', not {scope!r}")
    content_groups = _aggregate_versions_by_content(history, separator)
    if scope == "table":
        content_groups = materialize(content_groups)
    current = (
        content_groups.filter(not_null("src_id"))
        .groupBy("src_id")
        .agg(
            *expressions(
                "max_by(first_id, last_id) AS history_id",
                "if(count(*) > 1, 'Y', 'N') AS is_restatement",
            )
        )
    )
    if scope == "record":
        return current
    first_occurrences = content_groups.groupBy("content").agg(
        F.min("first_id").alias("history_id")
    )
    return lookup_join(
        current, first_occurrences.select("history_id"), "history_id", "left_semi"
    )


def restated_history(
    history: DataFrame, current: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Return the full history rows for the current versions and the manual overrides.

    Overrides add rows with ``is_restatement = 'N'`` and never replace any, so a version can appear
    with both flags. Superseded versions are filtered out at the scan, before any shuffle.
    """
    override_versions = overrides.selectExpr(
        "src_id", "ref_history_id AS history_id", "'N' AS is_restatement"
    )
    return selective_join(
        history,
        current.unionByName(override_versions).distinct(),
        ["history_id", "src_id"],
    )


def build_restated_history_sql(history_table: str, overrides_table: str) -> str:
    """Build the Spark SQL equivalent of :func:`restated_history` for all current versions.

    A persistent view must be defined as SQL text.
    """
    payload = ", ".join(TRADE_PAYLOAD)
    return f"""
        WITH contents AS (
            SELECT src_id, unhex(sha2(upper(concat_ws('', {payload})), 256)) AS content,
                   min(history_id) AS first_id, max(history_id) AS last_id
            FROM {history_table}
            GROUP BY ALL
        ), latest AS (
            SELECT src_id, max_by(first_id, last_id) AS history_id,
                   if(count(*) > 1, 'Y', 'N') AS is_restatement
            FROM contents
            WHERE src_id IS NOT NULL
            GROUP BY src_id
        ), originals AS (
            SELECT min(first_id) AS first_id FROM contents GROUP BY content
        ), chosen AS (
            SELECT latest.* FROM latest LEFT SEMI JOIN originals ON first_id = history_id
            UNION
            SELECT src_id, ref_history_id, 'N' FROM {overrides_table}
        )
        SELECT history_id, src_id, {payload}, loaded_at, is_restatement
        FROM {history_table} JOIN chosen USING (history_id, src_id)"""


def find_cross_key_duplicates(history: DataFrame) -> DataFrame:
    """Find records with no current version because another key had their latest content first."""
    content_groups = materialize(_aggregate_versions_by_content(history))
    latest = (
        content_groups.filter(not_null("src_id"))
        .groupBy("src_id")
        .agg(
            *expressions(
                "max(last_id) AS latest_history_id",
                "max_by(content, last_id) AS content",
            )
        )
    )
    first_occurrences = (
        content_groups.groupBy("content")
        .agg(
            *expressions(
                "min_by(src_id, first_id) AS owner_src_id",
                "min(first_id) AS owner_history_id",
                "count(src_id) AS sharing_records",
                "count(*) > 1 AS is_shared",
            )
        )
        .filter("is_shared")
    )
    matched = lookup_join(latest, first_occurrences, "content", "inner")
    return matched.filter("owner_src_id IS DISTINCT FROM src_id").drop(
        "content", "is_shared"
    )


def audit_overrides(overrides: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each distinct override's target as invalid, the latest version or an older one."""
    override_counts = overrides.groupBy("src_id", "ref_history_id").agg(
        F.count("*").alias("copies")
    )
    targets = history.selectExpr(
        "history_id AS ref_history_id", "struct(src_id) AS target"
    )
    latest = history.groupBy("src_id").agg(
        F.max("history_id").alias("latest_history_id")
    )
    enriched = lookup_join(
        lookup_join(override_counts, targets, "ref_history_id"), latest, "src_id"
    )
    return enriched.selectExpr(
        "src_id",
        "ref_history_id",
        "copies",
        """CASE WHEN src_id IS NULL OR ref_history_id IS NULL THEN 'incomplete'
                WHEN target IS NULL THEN 'unknown_version'
                WHEN target.src_id IS DISTINCT FROM src_id THEN 'wrong_record'
                WHEN ref_history_id = latest_history_id THEN 'latest_version'
                ELSE 'older_version' END AS verdict""",
        "latest_history_id",
    )


def merge_arrivals(warehouse: Warehouse, incoming: DataFrame, batch_id: str) -> None:
    """Upsert a batch of history rows into the ``current_versions`` table.

    The narrow ``known_versions`` table tracks every version to detect reverts to content from an
    earlier batch. Batches may overlap or arrive out of order. An already applied batch is skipped,
    and one interrupted between the two upserts is resumed. A batch reads and rewrites only the key
    ranges of its own records.
    """
    known_table = warehouse.table("known_versions")
    current_table = warehouse.table("current_versions")
    if current_table.has_applied(batch_id):
        return
    incoming = materialize(
        fingerprint_versions(incoming.filter(not_null("src_id")), *MERGED_FIELDS)
    )
    known_table.upsert(incoming, ["src_id", "history_id"], batch_id)

    updates = (
        known_table.read_matching(incoming.select("src_id"))
        .groupBy("src_id", "content")
        .agg(
            F.min(F.struct("history_id", *MERGED_FIELDS)).alias("first"),
            *expressions("max(history_id) AS last_id", "count(*) AS versions"),
        )
        .groupBy("src_id")
        .agg(
            *expressions(
                "max_by(first, last_id) AS first",
                "max(last_id) AS latest_history_id",
                "sum(versions) AS versions",
                "if(count(*) > 1, 'Y', 'N') AS is_restatement",
            )
        )
        .select(*MERGED_COLUMNS)
    )
    current_table.upsert(updates, ["src_id"], batch_id)


def _aggregate_versions_by_content(
    history: DataFrame, separator: str = ""
) -> DataFrame:
    """Return the first and last ``history_id`` for each record and content fingerprint."""
    return (
        fingerprint_versions(history, separator=separator)
        .groupBy("src_id", "content")
        .agg(*expressions("min(history_id) AS first_id", "max(history_id) AS last_id"))
    )
