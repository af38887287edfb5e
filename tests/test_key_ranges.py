"""Tests that the cost of a batch scales with its size, not with the size of the stored history."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxloom.plans.trade.current import merge_arrivals
from rxloom.sources.key_ranges import KEYS_PER_RANGE_SETTING
from rxloom.sources.schemas import SCHEMAS
from rxloom.sources.streams import read_stream
from rxloom.sources.warehouse import Warehouse
from rxloom.streaming import patients, trade
from tests.support import create_df, to_sorted_tuples

KEYS_PER_BATCH = 1_000
KEYS_PER_RANGE = 1_000


def create_source_df(
    spark, table_name: str, first: int, stop: int, sent: int
) -> DataFrame:
    """Create one record version or patient shipment for each id in ``range(first, stop)``."""
    column_exprs = {
        **dict.fromkeys(["src_id", "patient_id"], "id"),
        **dict.fromkeys(["history_id", "status_id"], f"id + {sent} * 1000000"),
        "qty_units": str(sent),
        "status": "'Shipped'",
        "pharmacy": "'KRN'",
        "referral_date": "'2021-01-01'",
        "status_date": f"'2021-01-0{sent}'",
    }
    schema = StructType.fromDDL(SCHEMAS[table_name])
    columns = (
        F.expr(column_exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
        for f in schema
    )
    return spark.range(first, stop).select(*columns)


def merged(spark, warehouse: Warehouse, first: int, stop: int, sent: int) -> None:
    merge_arrivals(
        warehouse,
        create_source_df(spark, "trade_history", first, stop, sent),
        str(sent),
    )


def make_stream_runner(build_writer, table_name: str):
    def run_batch(spark, warehouse: Warehouse, *batch_args: int) -> None:
        input_dir = f"{warehouse.root}/_inbox/rows"
        create_source_df(spark, table_name, *batch_args).write.parquet(
            input_dir, mode="append"
        )
        writer = build_writer(
            read_stream(spark, input_dir, SCHEMAS[table_name]), warehouse
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    return run_batch


@pytest.mark.parametrize(
    ("apply", "table"),
    [
        (merged, "current_versions"),
        (
            make_stream_runner(trade.current_versions, "trade_history"),
            "streamed_versions",
        ),
        (
            make_stream_runner(trade.restatement_alerts, "trade_history"),
            "last_versions",
        ),
        (make_stream_runner(trade.impact_journal, "trade_history"), "record_ends"),
        (
            make_stream_runner(patients.referral_milestones, "status_log"),
            "referral_milestones",
        ),
        (make_stream_runner(patients.running_stints, "status_log"), "running_stints"),
    ],
)
def test_batch_of_recent_keys_does_not_read_or_rewrite_older_files(
    spark, configure, output_dir, apply, table
):
    configure({KEYS_PER_RANGE_SETTING: KEYS_PER_RANGE})
    warehouse = Warehouse(spark, output_dir)
    history_size = 30_000
    first_key = history_size - KEYS_PER_BATCH // 2
    apply(spark, warehouse, 0, history_size, 1)
    files = list(Path(output_dir).glob("*/key_range=*/*.parquet"))
    original_contents = {}
    for path in files:
        columns = pq.ParquetFile(path).read().to_pydict()
        if max(columns.get("src_id") or columns["patient_id"]) < first_key:
            original_contents[path] = path.read_bytes()
            path.write_bytes(b"corrupted on purpose")
    assert len(original_contents) > 0.8 * len(files)

    apply(spark, warehouse, first_key, first_key + KEYS_PER_BATCH, 2)
    for path, content in original_contents.items():
        assert path.exists()
        path.write_bytes(content)
    assert warehouse.table(table).read().count() == first_key + KEYS_PER_BATCH


def test_rewritten_row_count_is_independent_of_history_size(spark, configure, tmp_path):
    configure({KEYS_PER_RANGE_SETTING: KEYS_PER_RANGE})
    rewritten_counts = []
    for history_size in (10_000, 100_000):
        warehouse_dir = tmp_path / str(history_size)
        merged(
            spark,
            Warehouse(spark, str(warehouse_dir)),
            100_000 - history_size,
            100_000,
            1,
        )
        existing_files = set(warehouse_dir.glob("*/key_range=*/*.parquet"))
        merged(
            spark,
            Warehouse(spark, str(warehouse_dir)),
            99_500,
            99_500 + KEYS_PER_BATCH,
            2,
        )
        new_files = set(warehouse_dir.glob("*/key_range=*/*.parquet")) - existing_files
        rewritten_counts.append(
            sum(pq.read_metadata(path).num_rows for path in new_files)
        )
    assert rewritten_counts[0] == rewritten_counts[1] < 10 * KEYS_PER_BATCH


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("long", lambda n: max(min(n * 2**58, 2**63 - 1), -(2**63))),
        ("date", lambda n: date(1970, 1, 1) + timedelta(n)),
        ("string", str),
    ],
)
def test_upsert_handles_split_and_empty_ranges_without_losing_or_duplicating_rows(
    spark, configure, output_dir, kind, value
):
    table, rng, expected = (
        Warehouse(spark, output_dir).table("pairs"),
        random.Random(3),
        {},
    )
    # The second batch creates a range below all stored keys, which leaves the first range empty.
    batches = [
        (1000, [5, 6]),
        (1, [2]),
        *((3, rng.sample(range(-40, 40), 25)) for _ in "abc"),
    ]
    for batch_id, (keys_per_range, keys) in enumerate(batches):
        configure({KEYS_PER_RANGE_SETTING: keys_per_range})
        updates = dict.fromkeys(
            [*map(value, keys), *[None] * (batch_id == 3)], batch_id
        )
        table.upsert(create_df(spark, f"k {kind}, v int", list(updates.items())), ["k"])
        expected |= updates
        stored_rows = to_sorted_tuples(spark.read.parquet(str(table.path)), "k", "v")
        assert (dict(stored_rows), len(stored_rows)) == (expected, len(expected))
    lookup_keys_df = create_df(spark, f"k {kind}", [(value(n),) for n in (2, 6, 6)])
    assert to_sorted_tuples(table.read_matching(lookup_keys_df)) == [
        (value(n), expected[value(n)]) for n in (2, 6)
    ]
    assert len(table.path.names()) > 8
