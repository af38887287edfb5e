from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from rxloom.catalog import JOBS
from rxloom.plans.trade.totals import sum_impact_adjustments
from rxloom.sources.key_ranges import KEYS_PER_RANGE_SETTING
from rxloom.sources.schemas import SCHEMAS
from rxloom.sources.streams import read_folder, read_stream
from rxloom.sources.warehouse import Warehouse
from rxloom.streaming import jobs, patients, trade
from rxloom.streaming.catch_up import (
    IngestOptions,
    LateDataError,
    SourceRewrittenError,
    check_no_late_rows,
)
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    only_partitions_with,
    source_table,
    to_sorted_tuples,
)


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new input file and runs the stream to completion."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(build_stream, table_name: str, *rows: dict) -> StreamingQuery:
        pq.write_table(
            source_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        writer = build_stream(
            read_stream(spark, str(input_dir), SCHEMAS[table_name]), warehouse
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    return run_batch


@pytest.fixture
def growing(tables):
    """Return a data directory with each streamed table's first half and a callback to append the rest."""
    source_tables = EdgeCaseTables(seed=7, size=40).tables()
    data_dir = tables(**source_tables)
    sort_keys = dict.fromkeys(
        ["status_log", "staged_sales", "site_inventory"], "loaded_at"
    )
    pending_files = {}
    for name, sort_key in (sort_keys | {"trade_history": "history_id"}).items():
        rows = source_table(name, source_tables[name]).sort_by(sort_key)
        path = Path(data_dir, f"{name}.parquet")
        path.unlink()
        path.mkdir()
        pq.write_table(rows[: len(rows) // 2], path / "first.parquet")
        pending_files[path / "second.parquet"] = rows[len(rows) // 2 :]
    return data_dir, lambda: [
        pq.write_table(rows, path) for path, rows in pending_files.items()
    ]


def status(status_id, name, status_date, **overrides):
    referral = {"patient_id": 1, "pharmacy": "KRN", "referral_date": "01-01"}
    return {
        "status_id": status_id,
        "status": name,
        "status_date": status_date,
        **referral,
        **overrides,
    }


@pytest.mark.parametrize(
    ("job", "table", "after_publishing"),
    [
        ("stream_restatement_alerts", "last_versions", False),
        ("stream_restatement_alerts", "last_versions", True),
        ("stream_current_versions", "streamed_versions", False),
        ("stream_current_versions", "streamed_versions", True),
        ("stream_restatement_impact", "impact_journal", True),
        ("stream_restatement_impact", "record_ends", True),
        ("stream_therapy_stints", "running_stints", False),
        ("stream_referral_milestones", "referral_milestones", True),
        ("stream_inventory_monthly", "monthly_inventory", False),
        ("stream_status_dedup", "status_events", False),
        ("stream_status_dedup", "status_events", True),
        ("stream_weekly_sales", "weekly_totals", True),
    ],
)
def test_stream_is_exactly_once_after_mid_batch_crash(
    spark, growing, output_dir, stop_at, job, table, after_publishing
):
    data_dir, append_remaining = growing
    JOBS[job](spark, data_dir, output_dir=output_dir)
    append_remaining()
    stop_at(f"/{table}/versions/00000002.json", after=after_publishing)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        JOBS[job](spark, data_dir, output_dir=output_dir)
    result_df = JOBS[job](spark, data_dir, output_dir=output_dir)
    assert_same_rows(result_df, run_sql_definition(job, data_dir))


@pytest.mark.parametrize("job", ["stream_denial_appeals", "stream_sales_enrichment"])
def test_file_sink_writes_no_duplicates_when_uncommitted_batch_is_replayed(
    spark, growing, output_dir, job
):
    data_dir, append_remaining = growing
    JOBS[job](spark, data_dir, output_dir=output_dir)
    append_remaining()
    JOBS[job](spark, data_dir, output_dir=output_dir)
    (commit_file,) = Path(output_dir).glob("checkpoints/*/commits/1")
    for path in commit_file.parent.glob("*1*"):
        path.unlink()
    result_df = JOBS[job](spark, data_dir, output_dir=output_dir)
    assert_same_rows(result_df, run_sql_definition(job, data_dir))


def test_rewritten_source_is_rejected(spark, tables, output_dir):
    reports = [
        {"site": "A", "inv_date": "2021-01-05", "qty_sold": qty_sold}
        for qty_sold in "15"
    ]
    data_dir = tables(site_inventory=reports[:1])
    for _ in range(2):
        monthly_df = jobs.stream_inventory_monthly(
            spark, data_dir, output_dir=output_dir
        )
        assert to_sorted_tuples(monthly_df, "bottles_sold") == [(1,)]
    pq.write_table(
        source_table("site_inventory", reports), f"{data_dir}/site_inventory.parquet"
    )
    with pytest.raises(SourceRewrittenError):
        jobs.stream_inventory_monthly(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize(("asked", "partitions"), [(None, 8), (3, 3)])
def test_state_partition_count_is_independent_of_initial_load(
    spark, tables, output_dir, asked, partitions
):
    data_dir = tables(status_log=[{}])
    ingest_options = IngestOptions(state_partitions=asked)
    jobs.stream_status_dedup(
        spark, data_dir, output_dir=output_dir, intake=ingest_options
    )
    assert (
        len(list(Path(output_dir).glob("checkpoints/*/state/0/[0-9]*"))) == partitions
    )


def test_batch_reads_only_stint_partitions_for_affected_patients(
    warehouse, deliver, configure
):
    configure({KEYS_PER_RANGE_SETTING: 5})
    shipments = (status(n, "Shipped", "01-05", patient_id=n) for n in range(40))
    deliver(patients.running_stints, "status_log", *shipments)
    state_paths = (
        f"{warehouse.root}/{name}" for name in ("therapy_days", "running_stints")
    )
    with only_partitions_with("patient_id", 1, *state_paths):
        deliver(
            patients.running_stints, "status_log", status(99, "Discontinued", "02-01")
        )
    end_dates = dict(
        to_sorted_tuples(
            warehouse.table("running_stints").read(), "patient_id", "end_date"
        )
    )
    assert end_dates == dict.fromkeys(range(40)) | {1: day("02-01")}


def test_batch_reads_only_version_partitions_for_affected_records(
    warehouse, deliver, configure
):
    configure({KEYS_PER_RANGE_SETTING: 5})
    deliver(
        trade.restatement_alerts, "trade_history", *({"src_id": n} for n in range(40))
    )
    with only_partitions_with("src_id", 1, f"{warehouse.root}/last_versions"):
        correction = {"history_id": 99, "src_id": 1, "qty_units": "5"}
        deliver(trade.restatement_alerts, "trade_history", correction)
    assert to_sorted_tuples(warehouse.table("restatement_alerts").read()) == [
        (99, 1, 2, 1, None, "5")
    ]


def test_late_discontinuation_splits_existing_stint(warehouse, deliver):
    def read_stints():
        return [
            row[2:]
            for row in to_sorted_tuples(warehouse.table("running_stints").read())
        ]

    shipments = status(1, "Shipped", "01-05"), status(2, "Shipped", "03-05")
    deliver(patients.running_stints, "status_log", *shipments)
    assert read_stints() == [(1, day("01-05"), None, 2)]
    deliver(patients.running_stints, "status_log", status(3, "Discontinued", "02-01"))
    assert read_stints() == [
        (1, day("01-05"), day("02-01"), 1),
        (2, day("03-05"), None, 1),
    ]


def test_appeal_joins_to_denial_loaded_up_to_180_days_later(warehouse, deliver):
    appeal = status(1, "Pending", "01-10", sub_status="Appeal", loaded_at="2018-07-01")
    deliver(patients.denial_appeals, "status_log", appeal)
    deliver(
        patients.denial_appeals,
        "status_log",
        status(2, "Denied", "01-08", loaded_at="2018-12-28"),
        status(3, "Denied", "01-08", loaded_at="2018-12-28 00:00:01"),
        status(4, "Denied", "01-11", loaded_at="2018-07-02"),
    )
    pairs_df = read_folder(warehouse, "denial_appeals")
    assert to_sorted_tuples(pairs_df, "denial_id", "appeal_id", "days_to_appeal") == [
        (2, 1, 2)
    ]


def test_expired_rows_are_evicted_from_join_state(deliver):
    old_rows = [
        status(1, "Denied", "01-08"),
        status(2, "Pending", "01-10", sub_status="Appeal"),
    ]
    # The watermark advances only when event time has advanced on both sides of the join.
    new_rows = [
        row | {"status_id": row["status_id"] + 2, "loaded_at": "2022-01-01"}
        for row in old_rows
    ]
    query = deliver(
        partial(patients.denial_appeals, delivery_days=30),
        "status_log",
        *old_rows,
        *new_rows,
    )
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal == 1 + patients.PAIRING_SALTS
    )


@pytest.mark.parametrize("delivery_days", [None, 30])
def test_late_row_is_joined_or_raises_late_data_error(
    warehouse, deliver, delivery_days
):
    build_stream = partial(
        patients.denial_appeals, salts=2, delivery_days=delivery_days
    )
    denial = status(1, "Denied", "01-08")
    appeal = status(2, "Pending", "01-10", sub_status="Appeal")
    later_load = {"loaded_at": "2021-06-01"}
    newer_rows = [
        denial | later_load | {"patient_id": 8},
        appeal | later_load | {"patient_id": 9},
    ]
    deliver(build_stream, "status_log", denial, *newer_rows)
    query = deliver(build_stream, "status_log", appeal)
    if delivery_days:
        with pytest.raises(LateDataError):
            check_no_late_rows(query)
    else:
        pairs_df = read_folder(warehouse, "denial_appeals")
        assert to_sorted_tuples(pairs_df, "denial_id", "appeal_id") == [(1, 2)]
    with pytest.raises(ValueError, match="started with 2 salts"):
        deliver(partial(build_stream, salts=3), "status_log")


def test_reruns_keep_failing_after_late_row_is_dropped(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    options = {
        "intake": IngestOptions(str(input_dir), state_partitions=2),
        "salts": 1,
        "delivery_days": 30,
    }
    run_job = partial(
        jobs.stream_denial_appeals, spark, "", output_dir=str(warehouse.root), **options
    )
    denial = status(1, "Denied", "01-08")
    appeal = status(2, "Pending", "01-10", sub_status="Appeal")
    newer_rows = [
        row | {"loaded_at": "2021-06-01", "patient_id": 8} for row in (denial, appeal)
    ]
    # Late rows are filtered by the previous batch's watermark, so advancing it takes two batches.
    for batch_index, rows in enumerate([[denial, *newer_rows], newer_rows]):
        pq.write_table(
            source_table("status_log", rows), input_dir / f"{batch_index}.parquet"
        )
        run_job()
    pq.write_table(source_table("status_log", [appeal]), input_dir / "late.parquet")
    for _ in range(2):
        with pytest.raises(LateDataError):
            run_job()
    outcomes_df = warehouse.run_log().filter("status <> 'started'")
    assert (
        to_sorted_tuples(outcomes_df, "status")
        == [("failed",)] * 2 + [("succeeded",)] * 2
    )


def test_alerts_are_numbered_across_batches_and_out_of_order_versions_are_rejected(
    warehouse, deliver
):
    def ingest_versions(**versions):
        rows = (
            {"history_id": int(name[1:]), "src_id": 1, "qty_units": qty}
            for name, qty in versions.items()
        )
        deliver(trade.restatement_alerts, "trade_history", *rows)

    ingest_versions(v1="1", v2="1", v4="2")
    ingest_versions(v5="1")
    alerts_df = warehouse.table("restatement_alerts").read()
    assert to_sorted_tuples(alerts_df) == [
        (4, 1, 2, 1, "1", "2"),
        (5, 1, 4, 2, "2", "1"),
    ]
    with pytest.raises(StreamingQueryException, match="version 3 arrived out of order"):
        ingest_versions(v3="9")


def test_state_detects_reverts_and_accepts_out_of_order_versions(warehouse, deliver):
    def ingest_version(history_id: int, qty: str, num_other_records: int = 0) -> tuple:
        rows = [
            {"history_id": 100 + n, "src_id": 100 + n} for n in range(num_other_records)
        ]
        rows.append({"history_id": history_id, "src_id": 1, "qty_units": qty})
        query = deliver(trade.current_versions, "trade_history", *rows)
        assert query.lastProgress.stateOperators[0].numRowsUpdated == 2 * len(rows)
        return to_sorted_tuples(warehouse.table("streamed_versions").read())[0][1:5]

    assert ingest_version(3, "1", num_other_records=50) == (3, 3, 1, "N")
    assert ingest_version(5, "2") == (5, 5, 2, "Y")
    assert ingest_version(7, "1") == (3, 7, 3, "Y")
    assert ingest_version(4, "9") == (3, 7, 4, "Y")
    assert ingest_version(2, "1") == (2, 7, 5, "Y")


def test_correction_is_journaled_as_a_delta(warehouse, deliver):
    def ingest_version(history_id: int, month: str, qty: str) -> list[tuple]:
        sale = {
            "history_id": history_id,
            "sale_date": f"2021-{month}-09",
            "qty_units": qty,
        }
        query = deliver(trade.impact_journal, "trade_history", {"src_id": 1, **sale})
        journal_df = warehouse.table("impact_journal").read()
        entries_df = journal_df.filter(
            journal_df["batch_id"] == query.lastProgress.batchId
        )
        return to_sorted_tuples(entries_df, "sale_month", "first_units", "latest_units")

    january, february = day("01-01"), day("02-01")
    assert ingest_version(3, "01", "5") == [(january, 5, 5)]
    assert ingest_version(4, "01", "5") == []
    assert ingest_version(6, "02", "7") == [(january, 0, -5), (february, 0, 7)]
    assert ingest_version(2, "02", "1") == [(january, -5, 0), (february, 1, 0)]
    impact_df = sum_impact_adjustments(warehouse.table("impact_journal").read())
    assert to_sorted_tuples(impact_df) == [(None, february, 1, 1, 1, 7, 6, 0, 0)]


def test_journal_totals_are_correct_with_out_of_order_and_duplicate_rows(
    warehouse, deliver, tables
):
    history = EdgeCaseTables(seed=5).tables()["trade_history"]
    rows = source_table("trade_history", history).to_pylist()
    for batch in (rows[2::3], rows[::3] + rows[2::6], rows[1::3] * 2):
        deliver(trade.impact_journal, "trade_history", *batch)
    impact_df = sum_impact_adjustments(warehouse.table("impact_journal").read())
    assert_same_rows(
        impact_df,
        run_sql_definition("restatement_impact", tables(trade_history=history)),
    )


def test_sales_loaded_after_weekly_cutoff_are_quarantined(spark, tables, warehouse):
    arrivals = [
        ("01-10", "2021-01-17 23:59:59"),
        ("01-04", "2021-01-18"),
        (None, "2021-01-01"),
    ]
    sales = [
        {"transaction_date": sale_date, "loaded_at": loaded_at, "qty": 2}
        for sale_date, loaded_at in arrivals
    ]
    totals_df = jobs.stream_weekly_sales(
        spark, tables(staged_sales=sales), output_dir=str(warehouse.root)
    )
    assert to_sorted_tuples(totals_df) == [(day("01-04"), None, 1, 2, 1, 2)]
    quarantined_df = read_folder(warehouse, "set_aside_sales")
    assert to_sorted_tuples(quarantined_df, "row_id", "reason") == [
        (2, "late"),
        (3, "undated"),
    ]
