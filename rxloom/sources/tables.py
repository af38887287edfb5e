"""Read source tables from a data folder or the session catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxloom.sources.schemas import SCHEMAS

# Accepted forms of a job's ``data_dir``: a folder with one ``<table>.parquet`` file or folder per
# table, ``catalog:<database>``, or a mapping from table names to qualified catalog names.
Source = str | Mapping[str, str]

CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def get_catalog_name(source: Source, name: str) -> str | None:
    """Return the qualified name of a source table or view, or None if the source is a folder."""
    if isinstance(source, Mapping):
        return source[name]
    if str(source).startswith(CATALOG_PREFIX):
        return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
    return None


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table, validate its schema and drop any undeclared columns.

    A missing or mistyped column raises :class:`SchemaMismatchError`. Otherwise Spark would fill a
    missing column with nulls, and a load would then overwrite a valid table with an empty one.
    """
    if qualified_name := get_catalog_name(source, name):
        table = spark.table(qualified_name)
    else:
        table = spark.read.parquet(f"{source}/{name}.parquet")
    actual_types = dict(table.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected} but is {actual_types.get(column, 'missing')}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return (
        table
        if list(actual_types) == list(expected_types)
        else table.selectExpr(*expected_types)
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def get_code_list(lookups: DataFrame, name: str) -> DataFrame:
    """Return the code list called ``name`` from the combined ``lookups`` table."""
    return lookups.filter(F.col("list_name") == name)
