"""Output tables stored as plain Parquet folders, with crash-safe, retryable writes.

``<warehouse>/<table>`` holds only the current rows, so any Parquet reader can read it. Spark's
overwrite mode deletes the old data before writing the new, so each write is instead staged,
committed to a version log, and then published by renaming::

    <warehouse>/_state/<table>/drafts/<unique>/    staged data that is not yet published
    <warehouse>/_state/<table>/versions/<n>.json   commit metadata and the batches applied so far
    <warehouse>/_state/<table>/retired/<n>/        data from earlier runs that the commit replaced

Uncommitted data is never visible. A committed but unpublished write is completed by the next job
that opens the table. Only one job may use a table at a time.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxloom.operators.joins import lookup_join
from rxloom.parallel import run_in_parallel
from rxloom.sources.files import SharedPath
from rxloom.sources.key_ranges import (
    FIRST_RANGE,
    KEY_RANGE,
    find_affected_ranges,
    with_key_range,
)
from rxloom.sources.scratch import dropping_work_tables, materialize

# A batch is identified by a name or an increasing number, such as a streaming micro-batch ID.
BatchId = str | int | None
WriteMode = Literal["table", "partitions", "append"]
# Writes rows as Parquet to a new folder. If it raises, the table is left unchanged.
Writer = Callable[[DataFrame, SharedPath], None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Version(NamedTuple):
    number: int = 0
    change: WriteMode = "table"
    draft: str = ""
    schema: dict | None = None
    partition_by: str | None = None
    range_starts: Sequence[int] = (FIRST_RANGE,)
    emptied: Sequence[str] = ()
    note: Any = None
    batch_names: Sequence[str] = ()
    last_batch_number: int = -1

    def includes(self, batch_id: BatchId) -> bool:
        if not isinstance(batch_id, int):
            return batch_id in self.batch_names
        # Only the last batch is ever retried. A lower ID means that a stream lost its checkpoint
        # and restarted its numbering, so skipping its batches would silently lose data.
        if batch_id < self.last_batch_number:
            raise ValueError(
                f"batch {batch_id} comes after batch {self.last_batch_number}"
            )
        return batch_id == self.last_batch_number

    def including(self, batch_id: BatchId) -> "_Version":
        if isinstance(batch_id, int):
            return self._replace(last_batch_number=batch_id)
        return (
            self._replace(batch_names=[*self.batch_names, batch_id])
            if batch_id
            else self
        )


class StoredTable:
    """A Parquet table stored at ``root/name``, optionally partitioned by one column."""

    def __init__(self, root: SharedPath, name: str, partition_by: str | None = None):
        self.path = root / name
        self._state = root / f"_state/{name}"
        self._partition_by = partition_by
        self._last_seen: _Version | None = None

    def version(self) -> int:
        """Return the number of commits, or 0 if the table has never been written."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._current().includes(batch_id)

    def note(self) -> Any:
        """Return the latest commit's user metadata, such as the input that produced its rows."""
        return self._current().note

    def partition_column(self) -> str | None:
        """Return the stored partition column, regardless of this instance's ``partition_by``."""
        return self._current().partition_by

    def read(self) -> DataFrame:
        """Read the current version of the table. Call this again after each write."""
        return self._scan([self.path])

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Look up an upserted table's rows by leading key columns, scanning only their ranges."""
        affected_ranges, _ = find_affected_ranges(
            keys, keys.columns, self._current().range_starts
        )
        return lookup_join(
            self._scan_ranges(affected_ranges),
            keys.distinct(),
            keys.columns,
            "left_semi",
        )

    def replace(
        self, rows: DataFrame, writer: Writer | None = None, note: Any = None
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``rows``, and read the result back."""
        layout = {"partition_by": self._partition_by, "range_starts": [FIRST_RANGE]}
        self._commit(
            self._current()._replace(note=note, **layout), "table", rows, writer
        )
        return self.read()

    def replace_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``rows``, leaving the others untouched."""
        if not self._partition_by:
            raise ValueError(f"{self.path} was not opened as a partitioned table")
        self._commit(self._to_extend(rows, self._partition_by), "partitions", rows)
        return self.read()

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partition folders, or the whole table, preserving the layout."""
        current = self._to_extend(rows, self.partition_column())
        mode = "table" if partitions is None else "partitions"
        self._commit(current, mode, rows, replacing=partitions or ())

    def append(self, rows: DataFrame, batch_id: BatchId = None) -> None:
        """Append ``rows`` to an unpartitioned table, unless the batch was already applied."""
        current = self._to_extend(rows, None)
        if not current.includes(batch_id):
            self._commit(current.including(batch_id), "append", rows)

    @dropping_work_tables()
    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        batch_id: BatchId = None,
        note: Any = None,
    ) -> None:
        """Upsert ``rows`` on ``key_cols``, unless the batch was already applied.

        The table is range-partitioned on the first key column. Only the affected ranges are
        listed, read and rewritten, so the cost is independent of the rest of the table.
        """
        current = self._to_extend(rows, KEY_RANGE)
        if current.includes(batch_id):
            return
        rows = materialize(rows)
        affected_ranges, split_points = find_affected_ranges(
            rows, key_cols, current.range_starts
        )
        if current.number:
            existing = self._scan_ranges(affected_ranges)
            unchanged = existing.join(
                rows, [existing[k].eqNullSafe(rows[k]) for k in key_cols], "left_anti"
            )
            rows = rows.unionByName(unchanged)
        rows = with_key_range(
            rows, key_cols, sorted({FIRST_RANGE, *affected_ranges, *split_points})
        )
        range_starts = sorted({*current.range_starts, *split_points})
        metadata = current.including(batch_id)._replace(
            range_starts=range_starts, note=note
        )
        self._commit(
            metadata,
            "partitions",
            rows,
            replacing=[f"{KEY_RANGE}={start}" for start in affected_ranges],
        )

    def _scan_ranges(self, range_starts: Collection[int]) -> DataFrame:
        # Every range but the first begins with a stored key, so only the first can be empty.
        folders = {start: self.path / f"{KEY_RANGE}={start}" for start in range_starts}
        return self._scan(
            [
                path
                for start, path in folders.items()
                if start > FIRST_RANGE or path.exists()
            ]
        )

    def _scan(self, folders: Sequence[SharedPath]) -> DataFrame:
        current, spark = self._current(), self.path.spark
        if not current.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(current.schema)
        if not folders:
            null_row = spark.range(1).select(F.lit(None).cast(schema).alias("row"))
            return null_row.select("row.*").limit(0)
        rows = spark.read.schema(schema).parquet(*map(str, folders))
        return rows.selectExpr(*(f"`{name}`" for name in schema.names))

    def _current(self) -> _Version:
        # Listing many version files is slow, so list only if the cached version is missing or stale.
        if (
            not self._last_seen
            or self._version_file(self._last_seen.number + 1).exists()
        ):
            versions_dir = self._state / "versions"
            filenames = versions_dir.names()
            metadata = (versions_dir / filenames[-1]).read_json() if filenames else {}
            known_fields = {
                name: value
                for name, value in metadata.items()
                if name in _Version._fields
            }
            self._put_in_place(_Version(**known_fields))
        return self._last_seen

    def _to_extend(self, rows: DataFrame, partition_by: str | None) -> _Version:
        """Validate that the schema and partitioning match the table; return its current version."""
        current = self._current()
        if current.number:
            stored_schema = StructType.fromJson(current.schema)
            if stored_schema.simpleString() != rows.schema.simpleString():
                raise ValueError(
                    f"{self.path} has other columns: {stored_schema.simpleString()}"
                )
            if current.partition_by != partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {current.partition_by}"
                )
        return current._replace(partition_by=partition_by)

    def _version_file(self, number: int) -> SharedPath:
        return self._state / f"versions/{number:08d}.json"

    def _commit(
        self,
        metadata: _Version,
        mode: WriteMode,
        rows: DataFrame,
        writer: Writer | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Stage, commit and publish a write. Drop partitions in ``replacing`` that get no rows."""
        version = metadata._replace(
            number=metadata.number + 1,
            change=mode if metadata.number else "table",
            draft=uuid4().hex,
            schema=rows.drop(KEY_RANGE).schema.jsonValue(),
        )
        staging_dir = self._state / f"drafts/{version.draft}"
        partition_col = version.partition_by
        if writer:
            writer(rows, staging_dir)
        elif partition_col:
            # Rebalancing splits large partitions across tasks and writes one file per small one.
            rows.hint("rebalance", partition_col).write.parquet(
                str(staging_dir), partitionBy=partition_col
            )
        else:
            rows.write.parquet(str(staging_dir))
        partitions = staging_dir.names() if partition_col else []
        if partition_col and version.change == "table" and not partitions:
            # Readers need at least one file to infer the schema.
            partitions = [f"{partition_col}={_NULL_PARTITION}"]
            rows.drop(partition_col).limit(0).write.parquet(
                f"{staging_dir}/{partitions[0]}"
            )
        for folder in (
            *(staging_dir / partition for partition in partitions),
            staging_dir,
        ):
            folder.mark_as_own()
        version = version._replace(emptied=sorted(set(replacing) - set(partitions)))
        self._version_file(version.number).create_json(version._asdict())
        self._put_in_place(version)

    def _put_in_place(self, version: _Version) -> None:
        """Publish a committed version by moving any remaining staged data into the table."""
        staging_dir = self._state / f"drafts/{version.draft}"
        retired_dir = self._state / f"retired/{version.number:08d}"

        def publish_path(subpath: str) -> None:
            target = self.path / subpath
            if target.exists():
                target.move_to(retired_dir / subpath)
            if subpath not in version.emptied:
                (staging_dir / subpath).move_to(target)
            (retired_dir / subpath).remove_if_own()

        if version.number and staging_dir.exists():
            subpaths = (
                [""]
                if version.change == "table"
                else [*version.emptied, *staging_dir.names()]
            )
            run_in_parallel(
                self.path.spark,
                *(partial(publish_path, subpath) for subpath in subpaths),
            )
            staging_dir.remove_if_own()
        self._last_seen = version
