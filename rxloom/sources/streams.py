"""Streaming file sources and exactly-once sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rxloom.sources.scratch import dropping_work_tables
from rxloom.sources.warehouse import Warehouse

# By default Spark silently skips a file that is a week older than the newest one it has seen.
FILE_RETENTION_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        **(FILE_RETENTION_OPTIONS | options)
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def build_file_writer(
    rows: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Build a writer that appends to a plain Parquet folder using Spark's file sink."""
    paths = {
        "path": f"{warehouse.root}/{name}",
        "checkpointLocation": warehouse.checkpoint(name),
    }
    return rows.writeStream.format("parquet").options(**paths)


def read_folder(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the committed rows from a folder written by :func:`build_file_writer`."""
    return warehouse.spark.read.parquet(f"{warehouse.root}/{name}")


def build_table_writer(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    key_cols: Sequence[str] | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build a writer that upserts each micro-batch into a table, or appends if no key is given.

    ``transform`` maps each batch to the table's rows, and may use operations that streaming
    DataFrames don't support.
    """
    table = warehouse.table(name)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Force evaluation: Spark commits a batch's state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
        elif key_cols:
            table.upsert(transform(batch), key_cols, batch_id)
        else:
            table.append(transform(batch), batch_id)

    return for_each_batch(changes, warehouse, name, write_batch).outputMode("update")


def for_each_batch(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent, since a batch may be replayed.
    """
    writer = rows.writeStream.foreachBatch(dropping_work_tables()(process_batch))
    return writer.option("checkpointLocation", warehouse.checkpoint(name))
