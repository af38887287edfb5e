"""Register external tables and views in the session catalog so they can be queried with SQL.

Existing entries are replaced atomically where the catalog allows it, so readers still see the old
or the new object if a job fails. Spark's ``CREATE OR REPLACE`` and ``saveAsTable`` drop it first.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rxloom.sources.files import SharedPath

# A replacement is first validated by creating it under a staging name with this suffix.
_STAGING_SUFFIX = "__next"


def ensure_database(name: str, root: SharedPath) -> None:
    """Create a database if it doesn't exist. Its location under ``root`` holds no table data."""
    location = (root / f"_databases/{name}").qualified()
    root.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{folder}}", folder=location
    )


def register_table(
    name: str, folder: SharedPath, schema: StructType | None = None
) -> None:
    """Register ``folder`` as the external table ``name``, replacing any existing table or view.

    With ``schema``, the table has only those columns, even if the folder is partitioned by another.
    """
    options = {"schema": schema, "recursiveFileLookup": "true"} if schema else {}
    create_table = folder.spark.catalog.createTable
    _create_or_replace(
        folder.spark,
        name,
        lambda target: create_table(target, folder.qualified(), "parquet", **options),
    )


def register_bucketed(
    name: str, folder: SharedPath, schema: StructType, key: str, num_buckets: int
) -> None:
    """Like :func:`register_table`, for files Spark bucketed by ``key`` into ``num_buckets``."""
    bucket_clause = (
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
    )
    ddl = f"({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {{folder}}"
    spark, location = folder.spark, folder.qualified()
    _create_or_replace(
        spark,
        name,
        lambda target: spark.sql(f"CREATE TABLE {target} {ddl}", folder=location),
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register ``query`` as the persistent view ``name``, replacing any existing table or view."""
    _create_or_replace(
        spark, name, lambda target: spark.sql(f"CREATE VIEW {target} AS {query}")
    )


def _create_or_replace(
    spark: SparkSession, name: str, create: Callable[[str], object]
) -> None:
    staging_name = name + _STAGING_SUFFIX
    _drop_if_exists(spark, staging_name)
    if not _get_object_type(spark, name):
        create(name)
        return
    create(staging_name)
    if not _copy_definition(spark, name, staging_name):
        # A Hive metastore retains the old schema and bucket spec, so drop and recreate the table.
        _drop_if_exists(spark, name)
        create(name)
    spark.catalog.refreshTable(name)
    _drop_if_exists(spark, staging_name)


def _copy_definition(spark: SparkSession, name: str, source_name: str) -> bool:
    """Copy the catalog metadata of ``source_name`` to ``name`` in a single call.

    Returns whether the schema and bucket spec were applied. SQL can alter a location or a view's
    query, but can't change the schema or object type in the same statement.
    """
    state = spark._jsparkSession.sessionState()

    def get_metadata(table_name: str):
        return state.catalog().getTableRawMetadata(
            state.sqlParser().parseTableIdentifier(table_name)
        )

    expected = get_metadata(source_name)
    fields = (
        expected.productElement(index) for index in range(1, expected.productArity())
    )
    state.catalog().alterTable(expected.copy(get_metadata(name).identifier(), *fields))
    actual = get_metadata(name)
    return actual.schema().equals(expected.schema()) and actual.bucketSpec().equals(
        expected.bucketSpec()
    )


def _drop_if_exists(spark: SparkSession, name: str) -> None:
    if object_type := _get_object_type(spark, name):
        spark.sql(f"DROP {object_type} {name}")


def _get_object_type(spark: SparkSession, name: str) -> str | None:
    """Return VIEW, TABLE or None. Raise for a managed table, as replacing it would lose data."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; drop it or choose another database"
        )
    return "VIEW" if table_type == "VIEW" else "TABLE"
