"""Incremental stint table updates that match a full rebuild but recompute only affected patients.

Each update checkpoints the as-of date and a checksum of the processed statuses per load date, so
late-arriving rows are picked up regardless of their ``loaded_at`` value.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.dates import month_end_before
from rxloom.operators.joins import lookup_join
from rxloom.plans.patients.stints import IS_STINT_EVENT, STINT_KEY, therapy_stints
from rxloom.sources.warehouse import Warehouse


def update_stints(warehouse: Warehouse, statuses: DataFrame, as_of: date) -> DataFrame:
    """Update ``monthly_therapy_stints`` to ``as_of`` and return the changed stints.

    ``statuses`` is the full log, which must be append-only. A missing table is first bootstrapped
    as of the previous month end. Rerunning for the same ``as_of`` merges the effect of newly
    arrived statuses into that date's changes. See :func:`get_changed_stints` for the output.
    """
    stints_table = warehouse.table("monthly_therapy_stints")
    changes_table = warehouse.table(f"therapy_stint_changes/{as_of}")
    checksums = _compute_checksums_by_load_date(statuses)
    if not stints_table.exists():
        initial_as_of = month_end_before(as_of)
        initial_stints = therapy_stints(
            statuses.filter(F.to_date("loaded_at") <= initial_as_of), initial_as_of
        )
        initial_checksums = {
            day: stats for day, stats in checksums.items() if day <= str(initial_as_of)
        }
        stints_table.upsert(
            initial_stints,
            STINT_KEY,
            note={"as_of": str(initial_as_of), "loads": initial_checksums},
        )

    checkpoint = stints_table.note()
    new_checkpoint = {"as_of": str(as_of), "loads": checksums}
    days_missing_rows = [
        day
        for day, (row_count, _) in checkpoint["loads"].items()
        if checksums.get(day, [0])[0] < row_count
    ]
    if days_missing_rows:
        raise ValueError(
            f"statuses loaded on {min(days_missing_rows)} are gone; rebuild in a new folder"
        )
    if checkpoint != new_checkpoint or not changes_table.exists():
        changed_load_dates = [
            date.fromisoformat(day)
            for day in checksums
            if checksums[day] != checkpoint["loads"].get(day)
        ]
        stored_as_of = date.fromisoformat(checkpoint["as_of"])
        changes = get_changed_stints(
            stints_table.read(), stored_as_of, statuses, as_of, changed_load_dates
        )
        if changes_table.exists():
            changes = _merge_changes(changes_table.read(), changes)
        stints_table.upsert(
            changes_table.replace(changes).drop("old"), STINT_KEY, note=new_checkpoint
        )
    return _filter_changed_rows(changes_table.read())


def get_changed_stints(
    stored_stints: DataFrame,
    stored_as_of: date,
    statuses: DataFrame,
    as_of: date,
    changed_load_dates: Collection[date],
) -> DataFrame:
    """Return the stints to upsert to advance a stored stint table to ``as_of``.

    ``stored_stints`` must reflect all ``statuses`` except some loaded on ``changed_load_dates``.
    Only patients whose stints may have changed are recomputed. Each row also has the stint's
    stored values in the struct ``old``, which is null for a new stint. Deletes are never needed:
    additional statuses can only add stints or split them.
    """
    if as_of < stored_as_of:
        raise ValueError(
            f"a stint table as of {stored_as_of} can't be taken back to {as_of}"
        )
    status_date = F.col("status_date")
    is_shipment_in_period = (
        (F.col("status") == "SHIPPED")
        & (status_date > stored_as_of)
        & (status_date <= as_of)
    )
    is_in_changed_load = F.expr(IS_STINT_EVENT) & F.to_date("loaded_at").isin(
        *changed_load_dates
    )
    may_extend = (F.col("end_date") >= stored_as_of) & F.lit(as_of > stored_as_of)
    affected_patients = (
        statuses.filter(is_shipment_in_period | is_in_changed_load)
        .select("patient_id")
        .union(stored_stints.filter(may_extend).select("patient_id"))
        .distinct()
    )
    recomputed_stints = therapy_stints(
        lookup_join(statuses, affected_patients, "patient_id", "left_semi"), as_of
    )
    old_values = stored_stints.select(
        *STINT_KEY, _value_struct(stored_stints).alias("old")
    )
    return _filter_changed_rows(
        recomputed_stints.join(old_values, list(STINT_KEY), "left")
    )


def _compute_checksums_by_load_date(statuses: DataFrame) -> dict[str, list[int]]:
    """Return the row count and checksum of the stint events for each load date."""
    by_load_date = statuses.filter(IS_STINT_EVENT).groupBy(F.to_date("loaded_at"))
    checksum_rows = by_load_date.agg(
        F.count("*"), F.bit_xor(F.xxhash64("status_id"))
    ).collect()
    return {str(day): stats for day, *stats in checksum_rows}


def _merge_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two change sets, keeping each stint's latest values and its earliest ``old`` struct."""
    combined = earlier.withColumn("run", F.lit(1)).unionByName(
        later.withColumn("run", F.lit(2))
    )
    aggregates = F.max_by(_value_struct(later), "run").alias("new"), F.min_by(
        "old", "run"
    ).alias("old")
    return (
        combined.groupBy(*STINT_KEY).agg(*aggregates).select(*STINT_KEY, "new.*", "old")
    )


def _filter_changed_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~_value_struct(changes).eqNullSafe(F.col("old")))


def _value_struct(stints: DataFrame) -> Column:
    return F.struct(
        *(name for name in stints.columns if name not in (*STINT_KEY, "old"))
    )
