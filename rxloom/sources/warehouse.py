"""An output directory containing tables, a run log and streaming checkpoints."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rxloom.sources.files import SharedPath
from rxloom.sources.scratch import dropping_work_tables, scratch_folder
from rxloom.sources.stored import StoredTable

RUN_LOG_SCHEMA = """
    run_id string, job_name string, status string, as_of date, logged_at timestamp,
    error_type string, error_message string
"""


class Warehouse:
    """Job output location. Without ``output_dir``, results last only until the application exits."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = SharedPath(
            spark, output_dir or str(scratch_folder(spark, "output"))
        )

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.root, name, partition_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    @contextmanager
    def logged_run(self, job_name: str, as_of: date | None = None) -> Iterator[None]:
        """Log the start of the block and its success or failure, re-raising any exception.

        A killed run has only a start entry. Work tables created in the block are dropped on exit.
        """
        run_id = uuid4().hex

        def log_status(status: str, **details: str) -> None:
            entry = {
                "run_id": run_id,
                "job_name": job_name,
                "status": status,
                "as_of": as_of,
            }
            entry |= {"logged_at": datetime.now(timezone.utc).isoformat(), **details}
            (self.root / f"run_log/{run_id}-{status}.json").create_json(entry)

        log_status("started")
        try:
            with dropping_work_tables():
                yield
        except BaseException as error:
            log_status(
                "failed", error_type=type(error).__name__, error_message=str(error)
            )
            raise
        log_status("succeeded")

    def run_log(self) -> DataFrame:
        """Return all entries that :meth:`logged_run` has written to this warehouse."""
        return self.spark.read.schema(RUN_LOG_SCHEMA).json(f"{self.root}/run_log")
