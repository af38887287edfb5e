"""Temporary work tables, stored in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxloom.sources.files import TemporaryFolder

P = ParamSpec("P")

_work_tables: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "work_tables", default=None
)
_work_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, shared_dir, label)


def create_work_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a scratch folder, cleaned up by the enclosing :func:`dropping_work_tables`, if any."""
    folder = scratch_folder(spark, "work")
    if (tracked_folders := _work_tables.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a work table and read it back, optionally with a compatible schema.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    table supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = create_work_folder(spark)
    rows.write.parquet(str(folder), mode="append")
    table = spark.read.schema(read_as or rows.schema).parquet(str(folder))
    _work_table_folders[table] = folder
    return table


def drop_work_table(table: DataFrame) -> None:
    """Delete the files of a table returned by :func:`materialize`. It must no longer be in use."""
    _work_table_folders.pop(table).remove()


@contextmanager
def dropping_work_tables() -> Iterator[None]:
    """Track the work tables materialized in this context and delete them on exit."""
    tracked_folders: list[TemporaryFolder] = []
    token = _work_tables.set(tracked_folders)
    try:
        yield
    finally:
        _work_tables.reset(token)
        for folder in tracked_folders:
            folder.remove()


def keeping_only_result(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate work tables."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with dropping_work_tables():
            return caller_context.run(materialize, compute(*args, **kwargs))

    return wrapper
