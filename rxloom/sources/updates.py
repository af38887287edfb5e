"""Update and delete stored rows, rewriting only the partitions that contain changed rows.

The first pass reads only the columns the change depends on and counts the affected rows per
partition. The second pass rewrites those partitions in a single commit. Reapplying a change
therefore writes nothing, and an interrupted change is safe to retry.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.operators.joins import lookup_join
from rxloom.sources.key_ranges import KEY_RANGE
from rxloom.sources.scratch import dropping_work_tables, materialize
from rxloom.sources.stored import StoredTable

Assignments = Mapping[str, Column]


class UpdateResult(NamedTuple):
    """Counts of updated rows, deleted rows and rewritten partitions."""

    updated: int = 0
    deleted: int = 0
    partitions: int = 0


@dropping_work_tables()
def update_from(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    derive: Callable[[Column], Assignments] = lambda match: {},
    where: Column | None = None,
) -> UpdateResult:
    """Update stored rows from the source rows that match on ``keys``. No rows are inserted.

    Every shared non-key column is overwritten, even with null. ``derive`` receives the source row
    as a struct and returns additional or overriding assignments. Duplicate source keys resolve to
    the greatest row, compared in column order. Unmatched rows are unchanged, and null keys never
    match. See :func:`update_and_delete` for ``where``.
    """
    value_columns = [name for name in source.columns if name not in keys]
    max_row = F.max(F.struct(*value_columns, *keys)).alias("_match")
    lookup_df = materialize(source.filter(not_null(*keys)).groupBy(*keys).agg(max_row))
    match = F.col("_match")
    target_columns = table.read().columns
    assignments = {
        **{name: match[name] for name in value_columns if name in target_columns},
        **derive(match),
    }
    return update_and_delete(
        table,
        assignments,
        describe=lambda df: lookup_join(df, lookup_df, keys),
        update_if=match.isNotNull(),
        where=where,
    )


def update_and_delete(
    table: StoredTable,
    assignments: Assignments,
    *,
    describe: Callable[[DataFrame], DataFrame] = lambda df: df,
    update_if: Column | bool = True,
    delete_if: Column | bool = False,
    where: Column | None = None,
) -> UpdateResult:
    """Delete rows matching ``delete_if`` and apply ``assignments`` to rows matching ``update_if``.

    Conditions and assignments are evaluated against the original row plus any columns added by
    ``describe``, whose joins must not drop or duplicate rows. Null conditions count as false, and
    values are cast to the target column's type. ``where`` limits the scope and may only reference
    stored columns; filtering on the partition column enables partition pruning. An unpartitioned
    table counts as one partition.
    """
    target_df, partition_col = table.read(), table.partition_column()
    if partition_col == KEY_RANGE:
        raise ValueError(f"{table.path} is stored by key; upsert its rows instead")
    if invalid_columns := sorted(
        name
        for name in assignments
        if name == partition_col or name not in target_df.columns
    ):
        raise ValueError(
            f"{invalid_columns} can't be set: they are unknown or partition the table"
        )

    in_scope = F.lit(True) if where is None else where
    is_deleted = (in_scope & delete_if).eqNullSafe(True)
    cast_values = {
        name: value.cast(target_df.schema[name].dataType)
        for name, value in assignments.items()
    }
    new_values = {
        name: F.when(in_scope & update_if, cast_values[name]).otherwise(F.col(name))
        for name in cast_values
    }
    is_unchanged = reduce(
        and_,
        (new_values[name].eqNullSafe(F.col(name)) for name in new_values),
        ~is_deleted,
    )
    partition_value = (F.col(partition_col) if partition_col else F.lit(None)).cast(
        "string"
    )

    with_folder_df = target_df.select(
        "*", F.expr("split_part(_metadata.file_path, '/', -2) AS _folder")
    )
    change_counts = (
        describe(with_folder_df.filter(in_scope))
        .filter(~is_unchanged)
        .groupBy("_folder", partition_value)
        .agg(F.count_if(~is_deleted), F.count_if(is_deleted))
        .collect()
    )
    if not change_counts:
        return UpdateResult()
    partition_dirs, affected_partitions, update_counts, delete_counts = zip(
        *change_counts
    )

    is_partial_rewrite = partition_col is not None and len(partition_dirs) < len(
        table.path.names()
    )
    if is_partial_rewrite:
        is_affected = partition_value.isin(
            [value for value in affected_partitions if value is not None]
        )
        target_df = target_df.filter(
            is_affected | (partition_value.isNull() & (None in affected_partitions))
        )
    result_df = describe(target_df).filter(~is_deleted)
    result_df = result_df.select(
        *(new_values.get(name, F.col(name)).alias(name) for name in target_df.columns)
    )
    table.rewrite(
        result_df, list(map(unquote, partition_dirs)) if is_partial_rewrite else None
    )
    return UpdateResult(sum(update_counts), sum(delete_counts), len(partition_dirs))
