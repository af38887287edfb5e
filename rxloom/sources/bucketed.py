"""Tables bucketed by a join key for shuffle-free joins.

Each bucket is read by a single task, which adaptive query execution can't split. To avoid skew,
the few hot keys are stored separately, spread across many files, and joined by broadcast::

    <warehouse>/<table>/is_hot=false/    bucketed rows, registered as <database>.<table>_bucketed
    <warehouse>/<table>/is_hot=true/     hot-key rows, registered as <database>.<table>_hot

Reading ``<warehouse>/<table>`` as a plain Parquet folder returns all rows.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxloom.operators.joins import broadcast_if_small, lookup_join
from rxloom.sources.files import SharedPath
from rxloom.sources.named import ensure_database, register_bucketed, register_table
from rxloom.sources.warehouse import Warehouse

_IS_HOT = "is_hot"


class BucketLayout(NamedTuple):
    """Bucketing spec for an integer or string ``key``. Joined tables must share the same layout."""

    key: str
    buckets: int
    hot_keys: list

    @classmethod
    def fitted_to(cls, rows: DataFrame, key: str, num_buckets: int) -> "BucketLayout":
        """Build a layout that marks a key as hot if its rows exceed half the average bucket size.

        Fewer than ``2 * num_buckets`` keys can exceed this threshold.
        """
        counts = rows.groupBy(key).count()
        hot_counts = counts.filter(
            F.col("count") * 2 * num_buckets > counts.agg(F.sum("count")).scalar()
        )
        return cls(key, num_buckets, [value for value, _ in hot_counts.collect()])

    def is_hot(self) -> Column:
        key = F.col(self.key)
        values = [value for value in self.hot_keys if value is not None]
        return F.when(key.isNull(), None in self.hot_keys).otherwise(key.isin(values))


class BucketedTable:
    """A warehouse table registered in ``database`` so that Spark can use bucketed scans."""

    def __init__(self, warehouse: Warehouse, database: str, name: str):
        ensure_database(database, warehouse.root)
        self.stored = warehouse.table(name)
        self._spark = warehouse.spark
        self._name = f"{database}.{name}"

    def layout(self) -> BucketLayout:
        return BucketLayout(*self.stored.note())

    def replace(self, rows: DataFrame, layout: BucketLayout) -> None:
        """Overwrite the table with ``rows``, shuffling once so that later joins don't have to."""
        key_field = rows.schema[layout.key]

        def write_buckets(rows: DataFrame, staging_dir: SharedPath) -> None:
            # Repartitioning and bucketing use the same hash, so non-hot rows get one file per bucket.
            salt = F.hash(*rows.columns, F.spark_partition_id()).cast(
                key_field.dataType
            )
            shuffle_key = F.when(F.col(_IS_HOT), salt).otherwise(F.col(key_field.name))
            salted = rows.withColumn(_IS_HOT, layout.is_hot()).withColumn(
                "_dealt", shuffle_key
            )
            writer = salted.repartition(layout.buckets, "_dealt").drop("_dealt").write
            writer = (
                writer.partitionBy(_IS_HOT)
                .bucketBy(layout.buckets, key_field.name)
                .sortBy(key_field.name)
            )
            # Spark supports bucketed writes only to catalog tables.
            temp_table = f"{self._name}_{uuid4().hex}"
            writer.saveAsTable(temp_table, "parquet", path=staging_dir.qualified())
            self._spark.sql(f"DROP TABLE {temp_table}")
            for value in ("false", "true"):
                (staging_dir / f"{_IS_HOT}={value}").make_folder()

        self.stored.replace(rows, write_buckets, note=list(layout))

    def lookup_join(self, lookup: "BucketedTable", how: str = "left") -> DataFrame:
        """Run an inner, left, semi or anti join on the bucket key without shuffling this table.

        Hot-key rows fall back to a shuffle only if their lookup rows are too large to broadcast.
        """
        if (layout := self.layout()) != lookup.layout():
            raise ValueError(
                f"{lookup._name} is not stored in the layout of {self._name}"
            )
        (bucketed, hot), (bucketed_lookup, hot_lookup) = self._parts(), lookup._parts()
        hot_joined = lookup_join(hot, broadcast_if_small(hot_lookup), layout.key, how)
        return hot_joined.unionByName(bucketed.join(bucketed_lookup, layout.key, how))

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """Return the bucketed and hot-key rows, re-registering both in case the catalog is new."""
        key, num_buckets, _ = self.layout()
        folder = self.stored.path
        schema = self.stored.read().schema
        bucketed_name = f"{self._name}_bucketed"
        hot_name = f"{self._name}_hot"
        register_bucketed(
            bucketed_name, folder / f"{_IS_HOT}=false", schema, key, num_buckets
        )
        register_table(hot_name, folder / f"{_IS_HOT}=true", schema)
        return self._spark.table(bucketed_name), self._spark.table(hot_name)
