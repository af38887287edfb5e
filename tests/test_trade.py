from hashlib import sha256

import pytest

from rxloom.catalog import JOBS
from rxloom.operators.sequences import HOT_KEY_ROWS_SETTING
from rxloom.plans.trade import current, jobs
from rxloom.sources.key_ranges import KEYS_PER_RANGE_SETTING
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    run_sql_definition,
    only_partitions_with,
    to_sorted_tuples,
)


def history_rows(*records: tuple[int, str]) -> list[dict]:
    """Build one version per brand letter. When written, history IDs run from 1 across all records."""
    return [
        {"src_id": src_id, "brand": brand}
        for src_id, brands in records
        for brand in brands
    ]


RECORDS = [
    *history_rows((1, "aa"), (2, "bcc"), (3, "ded"), (4, "a")),
    {"src_id": 5, "brand": "xy", "strength": "z"},
    {"src_id": 5, "brand": "X", "strength": "YZ"},
]


def test_current_version_is_earliest_version_with_latest_content(spark, tables):
    overrides = [
        {"src_id": src_id, "ref_history_id": history_id}
        for src_id, history_id in [(2, 4), (2, 4), (1, 1), (1, 7)]
    ]
    restated_df = jobs.restated_history(
        spark, tables(trade_history=RECORDS, trade_overrides=overrides)
    )
    assert to_sorted_tuples(restated_df, "src_id", "history_id", "is_restatement") == [
        (1, 1, "N"),
        (2, 4, "N"),
        (2, 4, "Y"),
        (3, 6, "Y"),
        (5, 10, "N"),
    ]


def test_record_scope_and_separator_preserve_versions_deduplicated_by_default(
    spark, tables
):
    history_df = read_table(spark, tables(trade_history=RECORDS), "trade_history")
    current_rows = to_sorted_tuples(
        current.current_versions(history_df, scope="record", separator="|")
    )
    assert current_rows[3:] == [(4, 9, "N"), (5, 11, "Y")]


def test_view_is_replaced_on_every_run(spark, tables):
    session = spark.newSession()
    for src_id in (1, 2):
        jobs.restated_history(
            session, tables(trade_history=history_rows((src_id, "a")))
        )
        assert to_sorted_tuples(session.sql("SELECT src_id FROM restated_history")) == [
            (src_id,)
        ]


def test_timeline_collapses_resends_and_flags_reverts(spark, tables):
    timeline_df = jobs.version_timeline(
        spark, tables(trade_history=history_rows((1, "aAaba")))
    )
    assert to_sorted_tuples(timeline_df.drop("src_id", "valid_from", "valid_to")) == [
        (1, 1, 3, 3, False),
        (2, 4, 4, 1, False),
        (3, 5, 5, 1, True),
    ]


def test_late_arriving_older_version_does_not_change_totals(spark, tables):
    arrivals = [
        (1, "2021-03-31 23:59:59"),
        (3, "2021-04-01"),
        (2, "2021-05-15"),
        (4, "2021-07-01"),
    ]
    rows = [
        {
            "src_id": 1,
            "history_id": history_id,
            "qty_units": str(history_id),
            "loaded_at": loaded_at,
        }
        for history_id, loaded_at in arrivals
    ]
    totals_df = jobs.trade_totals_as_known(spark, tables(trade_history=rows))
    assert to_sorted_tuples(totals_df, "known_on", "units") == [
        (day("03-31"), 1),
        (day("04-30"), 3),
        (day("05-31"), 3),
        (day("06-30"), 3),
    ]


@pytest.mark.parametrize(
    "job",
    [
        "history_fingerprints",
        "version_timeline",
        "restated_columns",
        "restatement_daily_report",
        "stream_restatement_alerts",
    ],
)
def test_hot_key_splitting_does_not_change_results(spark, tables, configure, job):
    configure({HOT_KEY_ROWS_SETTING: 5})
    data_dir = tables(**EdgeCaseTables(seed=3).tables())
    assert_same_rows(JOBS[job](spark, data_dir), run_sql_definition(job, data_dir))


@pytest.mark.parametrize("order", [(1, 2, 3), (2, 3, 1)])
def test_batch_merge_is_order_independent_and_idempotent(
    spark, tables, output_dir, order
):
    history_df = read_table(
        spark, tables(trade_history=history_rows((1, "aba"))), "trade_history"
    )
    warehouse = Warehouse(spark, output_dir)
    for history_id in (*order, order[0]):
        current.merge_arrivals(
            warehouse,
            history_df.filter(history_df.history_id == history_id),
            f"batch {history_id}",
        )
    assert to_sorted_tuples(warehouse.table("current_versions").read())[0][:5] == (
        1,
        1,
        3,
        3,
        "Y",
    )


def test_merge_recovers_from_crash_and_continues_next_month(
    spark, tables, output_dir, stop_at
):
    data_dir = tables(**EdgeCaseTables(seed=4).tables())
    stop_at("current_versions/versions/00000002.json")
    with pytest.raises(SimulatedCrash):
        jobs.current_versions_merge(spark, data_dir, output_dir=output_dir)
    # July's batch overlaps rows already ingested by the June run.
    for as_of in (day("06-30"), day("07-31")):
        merged_df = jobs.current_versions_merge(
            spark, data_dir, output_dir=output_dir, as_of=as_of
        )
        assert_same_rows(
            merged_df, run_sql_definition("current_versions_merge", data_dir)
        )


def test_rerun_upserts_new_rows_into_affected_key_ranges(
    spark, tables, output_dir, configure
):
    configure({KEYS_PER_RANGE_SETTING: 5})
    july_load = {"loaded_at": "2021-07-05"}
    initial_rows = [
        *history_rows(*((n, "a") for n in range(40))),
        {"src_id": 1, "brand": "a", **july_load},
    ]
    jobs.current_versions_merge(
        spark, tables(trade_history=initial_rows), output_dir=output_dir
    )
    corrected_rows = [*initial_rows, {"src_id": 1, "brand": "b", **july_load}]
    state_paths = (
        f"{output_dir}/{name}" for name in ("known_versions", "current_versions")
    )
    with only_partitions_with("src_id", 1, *state_paths):
        jobs.current_versions_merge(
            spark, tables(trade_history=corrected_rows), output_dir=output_dir
        )
    extended_data_dir = tables(
        trade_history=[*corrected_rows, {"src_id": 50, **july_load}, {"src_id": 51}]
    )
    merged_df = jobs.current_versions_merge(
        spark, extended_data_dir, output_dir=output_dir
    )
    rows = [row[:5] for row in to_sorted_tuples(merged_df)]
    assert len(rows) == 42 and rows[1] == (1, 42, 42, 3, "Y")
    assert rows[40:] == [(50, 43, 43, 1, "N"), (51, 44, 44, 1, "N")]


def test_cross_key_duplicates_are_reported_with_owner_record(spark, tables):
    rows = history_rows((None, "x"), (1, "ab"), (2, "A"), (3, "yx"))
    duplicates_df = jobs.cross_key_duplicates(spark, tables(trade_history=rows))
    columns = (
        "src_id",
        "latest_history_id",
        "owner_src_id",
        "owner_history_id",
        "sharing_records",
    )
    assert to_sorted_tuples(duplicates_df, *columns) == [
        (2, 4, 1, 2, 2),
        (3, 6, None, 1, 1),
    ]


def test_override_audit_assigns_first_matching_status(spark, tables):
    id_pairs = [(1, None), (1, 1), (1, 2), (1, 2), (1, 3), (7, 9)]
    overrides = [
        {"src_id": src_id, "ref_history_id": history_id}
        for src_id, history_id in id_pairs
    ]
    data_dir = tables(
        trade_history=history_rows((1, "ab"), (None, "c")), trade_overrides=overrides
    )
    assert to_sorted_tuples(jobs.override_audit(spark, data_dir)) == [
        (1, None, 1, "incomplete", 2),
        (1, 1, 1, "older_version", 2),
        (1, 2, 2, "latest_version", 2),
        (1, 3, 1, "wrong_record", 2),
        (7, 9, 1, "unknown_version", None),
    ]


def test_correction_can_move_record_to_another_month(spark, tables):
    versions = [
        (1, "2021-01-31", "5", "50"),
        (1, "2021-02-01", "4", "x"),
        (2, "2021-01-02", "1", "10"),
    ]
    columns = ("src_id", "sale_date", "qty_units", "amount_current")
    rows = [dict(zip(columns, values), brand="b ") for values in versions]
    assert to_sorted_tuples(
        jobs.restatement_impact(spark, tables(trade_history=rows))
    ) == [
        ("B", day("01-01"), 2, 1, 6, 1, -5, 60, 10),
        ("B", day("02-01"), 0, 1, 0, 4, 4, 0, 0),
    ]


def test_resends_share_a_fingerprint_and_are_ranked_latest_first(spark, tables):
    fingerprints_df = jobs.history_fingerprints(
        spark, tables(trade_history=history_rows((1, "abA"), (None, "a")))
    )
    hash_a, hash_b = (sha256(brand).hexdigest() for brand in (b"A", b"B"))
    columns = ("history_id", "fingerprint", "resend_rank", "distinct_contents")
    assert to_sorted_tuples(fingerprints_df, *columns) == [
        (1, hash_a, 2, 2),
        (2, hash_b, 1, 2),
        (3, hash_a, 1, 2),
        (4, hash_a, None, None),
    ]


def test_text_shifted_between_columns_marks_both_as_restated(spark, tables):
    resent_row = {"src_id": 5, "brand": "x", "strength": "yz", "dosage": ""}
    changes_df = jobs.restated_columns(
        spark, tables(trade_history=[*RECORDS[-2:], resent_row])
    )
    assert to_sorted_tuples(changes_df) == [
        (2, "brand", 5, 1, "xy", "X"),
        (2, "strength", 5, 1, "z", "YZ"),
    ]


def test_daily_report_counts_each_row_in_exactly_one_category(spark, tables):
    rows = history_rows((1, "aabbba"), (2, "cde"), (None, "a"))
    report_df = jobs.restatement_daily_report(spark, tables(trade_history=rows))
    assert to_sorted_tuples(report_df) == [(day("01-01"), None, 2, 3, 3, 1, 1)]


def test_sell_through_gap_is_units_sold_minus_units_reported_downstream(spark, tables):
    sale = {"src_id": 1, "product_code": "0-77", "sale_date": "2021-01-31"}
    data_dir = tables(
        trade_history=[sale | {"qty_units": units} for units in ("99", "10", "10")],
        trade_overrides=[{"src_id": 1, "ref_history_id": 2}],
        site_inventory=[
            {"product_code": "77 ", "inv_date": "2021-01-02", "qty_received": " 3"}
        ],
        pack_feed=[
            {"product_code": code, "time_period": period, "pack_units": 4}
            for code, period in [
                ("77", "02012021 "),
                ("77", "02302021"),
                (" ", "02012021"),
            ]
        ],
        indication_feed=[
            {
                "product_code": "077",
                "month_id": "202101",
                "units": 8,
                "indication_share": "0.25",
            }
        ],
    )
    assert to_sorted_tuples(jobs.distributor_sell_through(spark, data_dir)) == [
        ("00000000077", day("01-01"), 10, 3, 2, 5, 5, 0.5),
        ("00000000077", day("02-01"), 0, 0, 4, -4, 1, None),
    ]
