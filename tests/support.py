"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxloom.definitions import build_definition_sql
from rxloom.sources.schemas import SCHEMAS

Row = Mapping[str, object]

_DEFAULT_LOAD_TIME = datetime(2021, 1, 1)
_AUTO_INCREMENT_COLUMNS = ("row_id", "history_id", "status_id")


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` or ``MM-dd`` date. The year defaults to 2021."""
    return date.fromisoformat(text if len(text) > 5 else f"2021-{text}")


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def source_table(name: str, rows: Sequence[Row]) -> pa.Table:
    """Create a source table from partial rows.

    Missing ids auto-increment from 1, ``loaded_at`` has a default and other missing values are null.
    """
    schema = _arrow_schema(name)
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(schema.names), f"unknown columns in {row}"
        values = dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number) | {
            "loaded_at": _DEFAULT_LOAD_TIME,
            **row,
        }
        records.append(
            {f.name: _cast_value(values.get(f.name), f.type) for f in schema}
        )
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, files: int = 1, **tables: Sequence[Row]) -> str:
    """Write each source table to ``folder`` as ``files`` Parquet files. Omitted tables are empty."""
    for name in SCHEMAS:
        table, path = (
            source_table(name, tables.pop(name, [])),
            folder / f"{name}.parquet",
        )
        part_paths = (
            [path / f"{i}.parquet" for i in range(files)] if files > 1 else [path]
        )
        rows_per_file = table.num_rows // files + 1
        for i, part_path in enumerate(part_paths):
            part_path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(table.slice(i * rows_per_file, rows_per_file), part_path)
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(build_definition_sql(name), data_dir)


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def plan_metrics(df: DataFrame, name: str) -> list[int]:
    """Return a metric (e.g. ``numOutputRows``) from each plan node that has it. Call after ``collect``."""
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
            if node.metrics().contains(name):
                values.append(node.metrics().apply(name).value())
    return values


def local_files(df: DataFrame) -> list[Path]:
    """Return the sorted local paths of a DataFrame's input files."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


@contextmanager
def only_partitions_with(column: str, value: object, *tables: str) -> Iterator[None]:
    """Temporarily corrupt partitions without ``value`` in ``column`` and assert they aren't rewritten."""
    original_contents = {
        path: path.read_bytes()
        for table in tables
        for path in Path(table).glob("*/*.parquet")
        if value not in pq.read_table(path.parent)[column].to_pylist()
    }
    assert len(original_contents) > len(tables)
    for path in original_contents:
        path.write_bytes(b"corrupted on purpose")
    yield
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for got, wanted in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"
    assert actual.num_rows == expected.num_rows


@cache
def _arrow_schema(name: str) -> pa.Schema:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE TABLE t ({SCHEMAS[name].replace('timestamp_ntz', 'timestamp')})"
        )
        return connection.sql("FROM t").to_arrow_table().schema


def _cast_value(value: object, column_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(column_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(column_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(column_type):
        return datetime.fromisoformat(value)
    return value


def _sort_key(row: tuple) -> list:
    return [
        () if v is None else (round(v, 7) if isinstance(v, float) else v,) for v in row
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
