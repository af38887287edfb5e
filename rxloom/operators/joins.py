"""Helpers for joining large, possibly skewed tables to lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 * 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` so that AQE can always split the hot keys in ``rows``.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows``. Splitting requires both sides to be shuffled solely
    for this join, which is not the case next to an aggregation or window on the same key. Joining
    on an identity expression of the key gives the join its own partitioning. This can add a
    shuffle and ignores bucketing, so use a regular join when ``rows`` cannot have hot keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = lookup.filter(not_null(*keys)).withColumnsRenamed(key_aliases)
    identity = "greatest(`{0}`, `{0}`)".format
    condition = " AND ".join(
        f"{identity(key)} = {identity(alias)}" for key, alias in key_aliases.items()
    )
    return rows.join(aliased_lookup, F.expr(condition), how).drop(*key_aliases.values())


def validate_join_columns(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` if the DataFrames share any column names other than the join keys."""
    if duplicate_cols := set(rows.columns) & set(others.columns) - set(keys):
        raise ValueError(
            f"both tables have the columns {sorted(duplicate_cols)}; rename one side's"
        )


def with_match_flag(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Flag whether each row matches ``keys`` on all of its columns, without duplicating rows."""
    flags = keys.distinct().withColumn(name, F.lit(True))
    return lookup_join(rows, flags, keys.columns).withColumn(name, not_null(name))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Eagerly evaluate ``lookup`` and add a broadcast hint if small; otherwise return it unchanged.

    Spark estimates a join of two code lists as the product of their sizes, so it would shuffle the
    entire fact table before discovering that the lookup has only a hundred rows.
    """
    collected = lookup.limit(BROADCAST_MAX_ROWS + 1).toArrow()
    if (
        collected.num_rows > BROADCAST_MAX_ROWS
        or collected.nbytes > BROADCAST_MAX_BYTES
    ):
        return lookup
    return F.broadcast(lookup.sparkSession.createDataFrame(collected, lookup.schema))
