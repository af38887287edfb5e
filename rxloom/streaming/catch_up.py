"""Run streams incrementally over the files added since their last run."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rxloom.parallel import run_in_parallel
from rxloom.session import using_settings
from rxloom.sources.schemas import SCHEMAS
from rxloom.sources.scratch import materialize
from rxloom.sources.streams import read_stream
from rxloom.sources.tables import get_catalog_name, read_table
from rxloom.sources.warehouse import Warehouse

StreamBuilder = Callable[[DataFrame, Warehouse], DataStreamWriter]

_settings_lock = Lock()


class SourceRewrittenError(RuntimeError):
    """Source files were modified or deleted after a stream processed them."""


class LateDataError(RuntimeError):
    """Rows arrived behind the watermark, after the related state was evicted."""


@dataclass(frozen=True)
class IngestOptions:
    """Ingestion options for a stream.

    By default, all new files of the source table are read in one batch. ``inbox`` sets an
    alternative input directory, whose files may be deleted once processed. ``state_partitions`` is
    fixed for the stream's lifetime and defaults to the session's shuffle partition count.
    """

    inbox: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


def process_new_files(
    warehouse: Warehouse,
    name: str,
    data_dir: str,
    table_name: str,
    stream_builders: Sequence[StreamBuilder],
    options: IngestOptions = IngestOptions(),
) -> None:
    """Run the streams over a table's new files, read in place, and log the run under ``name``.

    An interrupted run resumes from its checkpoint. The source must be append-only: if a processed
    file has changed, :class:`SourceRewrittenError` is raised and nothing is ingested. Once a
    watermark has dropped rows, that run and all later runs raise :class:`LateDataError`.
    """
    spark = warehouse.spark
    with warehouse.logged_run(name), _guard_against_data_loss(warehouse, name):
        source_path = options.inbox or _validate_source_table(
            warehouse, name, data_dir, table_name
        )
        reader_options = (
            {"maxFilesPerTrigger": options.files_per_batch}
            if options.files_per_batch
            else {}
        )
        # State eviction can wait until the next batch with data.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)

        def run_stream(builder: StreamBuilder) -> None:
            writer = builder(
                read_stream(spark, source_path, SCHEMAS[table_name], **reader_options),
                warehouse,
            )
            # A streaming query captures the session settings when it starts.
            with _settings_lock, using_settings(spark, settings):
                query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            check_no_late_rows(query)

        run_in_parallel(
            spark, *(partial(run_stream, builder) for builder in stream_builders)
        )


def check_no_late_rows(query: StreamingQuery) -> None:
    """Raise :class:`LateDataError` if a watermark dropped rows in the query's recent batches."""
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        raise LateDataError(
            "rows came later than allowed; rebuild the output with a longer delay"
        )


@contextmanager
def _guard_against_data_loss(warehouse: Warehouse, name: str) -> Iterator[None]:
    """Fail every run after a late-data error, since the checkpoint is past the dropped rows."""
    marker_path = warehouse.root / f"_state/{name}/lost_rows.json"
    if marker_path.exists():
        raise LateDataError(marker_path.read_json())
    try:
        yield
    except LateDataError as error:
        marker_path.create_json(str(error))
        raise


def _validate_source_table(
    warehouse: Warehouse, name: str, data_dir: str, table_name: str
) -> str:
    """Check the table's schema and that files were only added, then return the path to stream."""
    if get_catalog_name(data_dir, table_name):
        raise ValueError(
            f"a stream reads files; give it a data folder or an inbox for {table_name}"
        )
    read_table(warehouse.spark, data_dir, table_name)
    # A glob pattern lets the path be either a single file or a directory.
    path = f"{data_dir}/{{{table_name}}}.parquet"
    listing_df = warehouse.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    files_df = materialize(listing_df.select("path", "length", "modificationTime"))
    manifest_table = warehouse.table(f"streamed_files/{name}")
    if manifest_table.exists() and (
        changed_file := manifest_table.read().subtract(files_df).first()
    ):
        raise SourceRewrittenError(
            f"{changed_file.path} has changed; run {name} into a new output folder"
        )
    manifest_table.replace(files_df)
    return path
