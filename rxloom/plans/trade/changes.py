"""Change detection between consecutive versions of each record."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import expressions, not_null
from rxloom.functions.text import clean
from rxloom.operators.sequences import (
    Windows,
    count_all,
    count_before,
    lead_struct,
    apply_ordered_windows,
    lag_struct,
    sum_all,
)
from rxloom.plans.trade.current import fingerprint_versions
from rxloom.sources.schemas import TRADE_PAYLOAD

_ARRIVAL_KINDS = ("new", "resent", "corrected", "reverted", "unkeyed")


def history_fingerprints(history: DataFrame) -> DataFrame:
    """Fingerprint each version and rank it among its record's identical versions, newest first.

    ``distinct_contents`` counts the record's distinct fingerprints. The rank and the count are
    null for versions without a ``src_id``.
    """

    def add_version_counts(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows(df, "content", sends=count_all(), earlier=count_before())
        return windows(df, contents=sum_all(F.expr("int(earlier = 0)")))

    return _apply_record_windows(
        fingerprint_versions(history), add_version_counts
    ).selectExpr(
        "history_id",
        "src_id",
        "lower(hex(content)) AS fingerprint",
        "if(is_keyed, int(sends - earlier), NULL) AS resend_rank",
        "if(is_keyed, int(contents), NULL) AS distinct_contents",
    )


def version_timeline(history: DataFrame) -> DataFrame:
    """Collapse a record's consecutive identical versions into one row with a validity interval."""

    def collapse_runs(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows(
            df,
            before=lag_struct("content"),
            after=lead_struct("content"),
            position=count_before(),
        ).selectExpr(
            "*",
            "content IS DISTINCT FROM before.content AS opens_run",
            "content IS DISTINCT FROM after.content AS closes_run",
        )
        # Dropping the interior rows makes each run's first and last rows adjacent.
        boundaries = df.filter("opens_run OR closes_run")
        runs = windows(boundaries, last=lead_struct("history_id", "position")).filter(
            "opens_run"
        )
        runs = windows(
            runs, runs_before=count_before(), next_run=lead_struct("loaded_at")
        )
        return windows(runs, "content", alike_before=count_before())

    keyed_versions = fingerprint_versions(
        history.filter(not_null("src_id")), "loaded_at"
    )
    return _apply_record_windows(keyed_versions, collapse_runs).selectExpr(
        "src_id",
        "int(runs_before + 1) AS version_number",
        "history_id AS first_history_id",
        "if(closes_run, history_id, last.history_id) AS last_history_id",
        "if(closes_run, 1, last.position - position + 1) AS sends",
        "loaded_at AS valid_from",
        "next_run.loaded_at AS valid_to",
        "alike_before > 0 AS is_revert",
    )


def restated_columns(history: DataFrame) -> DataFrame:
    """Return one row per version and changed field, with the previous and new values."""

    def add_previous_version(df: DataFrame, windows: Windows) -> DataFrame:
        return windows(df, before=lag_struct("history_id", "fields"))

    fields = F.array(*TRADE_PAYLOAD).alias("fields")
    keyed_versions = history.filter(not_null("src_id")).select(
        "src_id", "history_id", fields
    )
    field_names = ", ".join(f"'{name}'" for name in TRADE_PAYLOAD)
    return (
        _apply_record_windows(keyed_versions, add_previous_version)
        .filter("fields <> before.fields")
        .selectExpr("*", "posexplode(fields) AS (field, new_value)")
        .selectExpr(
            "history_id",
            f"array({field_names})[field] AS column_name",
            "src_id",
            "before.history_id AS previous_history_id",
            "before.fields[field] AS old_value",
            "new_value",
        )
        # The cheap exact comparison filters out most fields before the case-insensitive one.
        .filter("old_value IS DISTINCT FROM new_value")
        .filter("upper(coalesce(old_value, '')) <> upper(coalesce(new_value, ''))")
    )


def count_daily_arrivals(history: DataFrame) -> DataFrame:
    """Count new, re-sent, corrected, reverted and unkeyed rows by load date and distributor."""

    def add_prior_content(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows(df, before=lag_struct("content"))
        return windows(df, "content", alike_before=count_before())

    load_date = F.to_date("loaded_at").alias("load_date")
    versions = fingerprint_versions(
        history, load_date, clean("distributor").alias("distributor")
    )
    return (
        _apply_record_windows(versions, add_prior_content)
        .selectExpr(
            "load_date",
            "distributor",
            """CASE WHEN src_id IS NULL THEN 'unkeyed'
                    WHEN before IS NULL THEN 'new'
                    WHEN before.content = content THEN 'resent'
                    WHEN alike_before > 0 THEN 'reverted'
                    ELSE 'corrected' END AS kind""",
        )
        .groupBy("load_date", "distributor")
        .agg(
            *expressions(
                *(f"count_if(kind = '{k}') AS {k}_rows" for k in _ARRIVAL_KINDS)
            )
        )
    )


def _apply_record_windows(
    rows: DataFrame, transform: Callable[[DataFrame, Windows], DataFrame]
) -> DataFrame:
    """Apply window functions per record, treating each null ``src_id`` row as its own record."""
    key_exprs = (
        "coalesce(src_id, history_id) AS record",
        "src_id IS NOT NULL AS is_keyed",
    )
    return apply_ordered_windows(
        rows.selectExpr("*", *key_exprs),
        ["record", "is_keyed"],
        ["history_id"],
        transform,
    )
