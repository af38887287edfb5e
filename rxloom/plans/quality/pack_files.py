"""Ingest the pack feed from pipe-delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.functions.columns import not_null
from rxloom.functions.numbers import total
from rxloom.functions.parsing import parse_period
from rxloom.functions.text import is_missing
from rxloom.sources.schemas import SCHEMAS
from rxloom.sources.streams import FILE_RETENTION_OPTIONS
from rxloom.sources.warehouse import Warehouse

# Quoted values may contain pipes and newlines, quotes are escaped by doubling, and whitespace is
# significant.
CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LANDING = "pack_landing"
QUARANTINE = "pack_quarantine"


def ingest_pack_files(warehouse: Warehouse, input_dir: str) -> None:
    """Append rows from new files in ``input_dir`` to the landing or quarantine table.

    Each file is loaded exactly once, even across reruns and interruptions. A file whose header
    doesn't match the schema's columns in order fails the load before any of its rows are published.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = with_validation_result(batch).persist()
        try:
            accepted = validated.filter("verdict = 'accepted'").drop(
                "verdict", "unreadable_line"
            )
            warehouse.table(LANDING).append(accepted, batch_id)
            warehouse.table(QUARANTINE).append(
                validated.filter("verdict <> 'accepted'"), batch_id
            )
        finally:
            validated.unpersist()

    file_stream = (
        warehouse.spark.readStream.schema(
            f"{SCHEMAS['pack_feed']}, unreadable_line string"
        )
        .options(**CSV_OPTIONS, **FILE_RETENTION_OPTIONS)
        .csv(
            input_dir, enforceSchema=False, columnNameOfCorruptRecord="unreadable_line"
        )
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    writer = file_stream.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=warehouse.checkpoint(LANDING)).awaitTermination()


def with_validation_result(rows: DataFrame) -> DataFrame:
    """Add the parsed ``transaction_date`` and a ``verdict``: first failed check, or 'accepted'."""
    validation_result = (
        F.when(is_missing("time_period"), "no_period")
        .when(F.isnull("transaction_date"), "bad_period")
        .when(is_missing("account_id"), "no_account")
        .when(is_missing("product_code"), "no_product")
        .when(F.isnull("pack_units"), "no_units")
        .when(not_null("unreadable_line"), "wrong_field_count")
        .otherwise("accepted")
    )
    parsed = rows.withColumn("transaction_date", parse_period(F.rtrim("time_period")))
    return parsed.withColumn("verdict", validation_result)


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Total the rows and units ingested so far by period month and validation result."""
    accepted = warehouse.table(LANDING).read().withColumn("verdict", F.lit("accepted"))
    return (
        accepted.unionByName(
            warehouse.table(QUARANTINE).read(), allowMissingColumns=True
        )
        .groupBy(F.trunc("transaction_date", "month").alias("period_month"), "verdict")
        .agg(F.count("*").alias("row_count"), total("pack_units").alias("pack_units"))
    )
