"""Test patient journeys against hand-computed results. All patients are synthetic."""

import pytest

from rxloom.operators.sequences import HOT_KEY_ROWS_SETTING
from rxloom.plans.charts.jobs import referral_outcome_bands
from rxloom.plans.patients import jobs
from rxloom.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    run_sql_definition,
    to_sorted_tuples,
)


def status(patient_id, name, status_date, sub_status=None, pharmacy="KRN", **overrides):
    return {
        "patient_id": patient_id,
        "pharmacy": pharmacy,
        "referral_date": "01-01",
        "status_date": status_date,
        "status": name,
        "sub_status": sub_status,
        "record_type": "Status",
        **overrides,
    }


def test_stints_run_from_shipment_to_next_discontinuation(spark, tables):
    log = [
        *(status(1, "Shipped", date) for date in ("01-05", "01-20", "02-09", "02-19")),
        *(status(1, "Discontinued", date) for date in ("01-01", "01-20", "01-25")),
        status(2, "shipped ", "03-01", pharmacy="dip"),
        status(2, "Discontinued", "03-10", pharmacy="OPT"),
        *(status(3, "Shipped", date) for date in ("06-01", "07-01")),
        status(3, "Discontinued", "07-15"),
        status(4, "Discontinued", "01-10"),
        status(None, "Shipped", "01-10"),
    ]
    stints = jobs.therapy_stints(spark, tables(status_log=log))
    assert to_sorted_tuples(
        stints.drop("anchor_month", "is_transferred", "retention_month")
    ) == [
        (1, "KRN", 1, day("01-05"), day("01-20"), 0, 16, 4),
        (1, "KRN", 2, day("02-09"), day("06-30"), 1, 142, 4),
        (2, "OPT", 1, day("03-01"), day("03-10"), 1, 10, 1),
        (3, "KRN", 1, day("06-01"), day("07-15"), 1, 45, 1),
    ]


def test_open_stints_end_on_as_of_date(spark, tables):
    log = [status(1, "Shipped", "01-05"), status(1, "Shipped", "02-05")]
    stints = jobs.therapy_stints(spark, tables(status_log=log), as_of=day("01-31"))
    assert to_sorted_tuples(stints, "end_date", "shipment_count") == [(day("01-31"), 1)]


def test_initial_incomplete_period_ends_when_sub_status_changes(spark, tables):
    def pending_contact_row(patient_id, status_date):
        return status(patient_id, "Pending", status_date, "Patient Contact")

    log = [
        *[
            pending_contact_row(1, "01-01"),
            status(1, "Pending", "01-03"),
            status(1, "Approved", "01-05", "x"),
        ],
        *[
            pending_contact_row(2, "04-01"),
            pending_contact_row(3, "03-31"),
            pending_contact_row(4, "07-05"),
        ],
        *[pending_contact_row(5, "06-21"), status(5, "Approved", "06-30", "x")],
        *[status(6, "Pending", "01-01", "x"), pending_contact_row(6, "01-01")],
        *[pending_contact_row(7, None), status(7, "Approved", None, "x")],
        # Null dates sort first, so this referral didn't start as pending patient contact.
        *[pending_contact_row(8, "01-01"), status(8, "Approved", None, "x")],
    ]
    incomplete = jobs.incomplete_referrals(spark, tables(status_log=log))
    assert to_sorted_tuples(
        incomplete, "patient_id", "incomplete_end_date", "incomplete_days"
    ) == [
        (1, day("01-05"), 5),
        (2, None, 91),
        (3, None, None),
        (4, None, 0),
        (5, None, 10),
        (7, None, None),
    ]


def test_referral_attributes_handle_appeals_transfers_and_null_patient_ids(
    spark, tables
):
    log = [
        status(1, "Pending", "02-01", "Appeal"),
        status(1, "Pending", "02-05", "Appeal"),
        status(1, "Denied", "02-05"),
        status(2, "Transferred", "02-01", pharmacy="TWT"),
        status(3, "Transferred", "02-01", pharmacy="DIP", transfer_to="opt"),
        status(4, "Transferred", None, pharmacy="DIP"),
        status(None, "Transferred", "02-01"),
        status(None, "Denied", "02-01", referral_date="01-09"),
    ]
    referrals = jobs.referral_attributes(spark, tables(status_log=log))
    assert to_sorted_tuples(
        referrals, "referral_id", "is_transferred", "is_denied", "first_appeal_date"
    ) == [
        (None, 0, 0, None),
        ("1_20210101_KRN", 0, 1, day("02-05")),
        ("2_20210101_TWT", 0, 0, None),
        ("3_20210101_OPT", 0, 0, None),
        ("4_20210101_OPT", 1, 0, None),
    ]


def test_repeated_status_is_not_a_transition(spark, tables):
    events = [
        ("Pending", "01-01"),
        ("Pending", "01-03"),
        ("", "01-04"),
        ("Approved", "01-06"),
    ]
    transitions = jobs.status_transitions(
        spark, tables(status_log=[status(1, *event) for event in events])
    )
    assert to_sorted_tuples(transitions) == [
        ("KRN", "PENDING", "APPROVED", 1, 5.0, 5, 1.0)
    ]


def test_transitions_are_unchanged_by_hot_key_slicing(spark, tables, configure):
    configure({HOT_KEY_ROWS_SETTING: 5})
    data_dir = tables(**EdgeCaseTables(seed=3).tables())
    transitions = jobs.status_transitions(spark, data_dir)
    assert_same_rows(transitions, run_sql_definition("status_transitions", data_dir))


def test_incremental_stints_recover_from_crash_and_match_full_rebuild(
    spark, tables, output_dir, stop_at
):
    data_dir = tables(**EdgeCaseTables(seed=4).tables())
    stop_at("monthly_therapy_stints/versions/00000002.json")
    with pytest.raises(SimulatedCrash):
        jobs.therapy_stints_incremental(spark, data_dir, output_dir=output_dir)
    for _ in range(2):
        changes = jobs.therapy_stints_incremental(
            spark, data_dir, output_dir=output_dir
        )
        assert_same_rows(
            changes, run_sql_definition("therapy_stints_incremental", data_dir)
        )
        stored = Warehouse(spark, output_dir).table("monthly_therapy_stints").read()
        assert_same_rows(stored, run_sql_definition("therapy_stints", data_dir))

    with pytest.raises(ValueError, match="can't be taken back"):
        jobs.therapy_stints_incremental(
            spark, data_dir, output_dir=output_dir, as_of=day("06-15")
        )
    jobs.therapy_stints_incremental(
        spark, data_dir, output_dir=output_dir, as_of=day("08-31")
    )
    stored = Warehouse(spark, output_dir).table("monthly_therapy_stints").read()
    assert_same_rows(stored, jobs.therapy_stints(spark, data_dir, as_of=day("08-31")))


@pytest.mark.parametrize("next_day", ["06-30", "07-31"])
def test_late_arriving_rows_are_ingested_regardless_of_load_time(
    spark, tables, output_dir, next_day
):
    log = [
        status(1, "Shipped", "05-20"),
        status(3, "Shipped", "06-20", loaded_at="2021-06-30"),
    ]
    initial_dir = tables(status_log=log)
    jobs.therapy_stints_incremental(spark, initial_dir, output_dir=output_dir)
    late_row = status(2, "Shipped", "06-30", loaded_at="2021-06-30 22:00")
    updated_dir = tables(
        status_log=[*log, late_row, status(1, "Discontinued", "05-25")]
    )
    options = {"as_of": day(next_day)}
    changes = jobs.therapy_stints_incremental(
        spark, updated_dir, output_dir=output_dir, **options
    )
    stored = Warehouse(spark, output_dir).table("monthly_therapy_stints").read()
    assert_same_rows(stored, jobs.therapy_stints(spark, updated_dir, **options))
    # A rerun reports changes against the previous month, as the original run did.
    old_end_dates = {
        "06-30": [day("05-31"), None, None],
        "07-31": [day("06-30"), None, day("06-30")],
    }
    assert [
        end for _, end in to_sorted_tuples(changes, "patient_id", "old_end_date")
    ] == old_end_dates[next_day]
    with pytest.raises(ValueError, match="loaded on 2021-01-01 are gone"):
        jobs.therapy_stints_incremental(
            spark, initial_dir, output_dir=output_dir, **options
        )


def test_status_joins_to_every_stint_covering_its_date(spark, tables, output_dir):
    log = [
        status(1, "Approved", "01-04"),
        status(1, "Shipped", "01-05"),
        status(1, "Shipped", "01-20", pharmacy="dip"),
        status(1, "Discontinued", "01-20", referral_date=None),
        status(1, "Pending", "12-31"),
        status(1, "Pending", None),
    ]
    data_dir = tables(status_log=log)
    for _ in range(2):
        fact = jobs.patient_status_fact(spark, data_dir, output_dir=output_dir)
    assert to_sorted_tuples(
        fact, "status_id", "referral_id", "stint_pharmacy", "is_open", "therapy_day"
    ) == [
        (1, "1_20210101_KRN", None, None, None),
        (2, "1_20210101_KRN", "KRN", False, 1),
        (3, "1_20210101_OPT", "KRN", False, 16),
        (3, "1_20210101_OPT", "OPT", True, 1),
        (4, None, "KRN", False, 16),
        (4, None, "OPT", True, 1),
        (5, "1_20210101_KRN", "OPT", True, 346),
        (6, "1_20210101_KRN", None, None, None),
    ]


def test_referral_can_reenter_backlog_after_denial_but_not_after_shipment(
    spark, tables
):
    log = [
        status(1, "Denied", "02-10"),
        status(1, "Pending", "03-31", "Appeal"),
        status(1, "Shipped", "05-01"),
        status(1, "Pending", "06-01"),
        status(
            2,
            "Transferred",
            "01-20",
            pharmacy="DIP",
            transfer_to="OPT",
            referral_date="05-31",
        ),
        status(3, "Cancelled", "02-01", referral_date="01-30"),
    ]
    assert to_sorted_tuples(jobs.referral_backlog(spark, tables(status_log=log))) == [
        (day("01-31"), "KRN", None, None, 2, 15.5, 30, 0),
        (day("03-31"), "KRN", "PENDING", "APPEAL", 1, 89, 89, 0),
        (day("04-30"), "KRN", "PENDING", "APPEAL", 1, 119, 119, 1),
        (day("05-31"), "OPT", None, None, 1, 0, 0, 0),
        (day("06-30"), "OPT", None, None, 1, 30, 30, 0),
    ]


def test_merger_update_recovers_from_crash_and_is_idempotent(
    spark, tables, output_dir, stop_at
):
    data_dir = tables(
        status_log=[
            status(1, "transferred", "01-02", pharmacy="dip ", transfer_to="Opt"),
            status(1, None, "01-02", pharmacy="DIP", transfer_to="opt"),
            status(1, "Transferred", "01-02", pharmacy="krn ", transfer_to="dip"),
        ]
    )
    stop_at("00000002.json")
    with pytest.raises(SimulatedCrash):
        jobs.pharmacy_merger_update(spark, data_dir, output_dir=output_dir)
    assert Warehouse(spark, output_dir).table("status_log").read().count() == 3
    for _ in range(2):
        log = jobs.pharmacy_merger_update(spark, data_dir, output_dir=output_dir)
        assert to_sorted_tuples(log, "status_id", "pharmacy", "transfer_to") == [
            (2, "OPT", "opt"),
            (3, "krn ", "OPT"),
        ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    days_by_group = {}
    for pharmacy, quarter, days in to_sorted_tuples(
        run_sql_definition("days_to_ship", data_dir)
    ):
        days_by_group.setdefault((pharmacy, quarter), []).append(days)
    estimates = to_sorted_tuples(jobs.approx_days_to_ship_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == list(days_by_group)
    for pharmacy, quarter, n, *quantiles in estimates:
        group = days_by_group[pharmacy, quarter]
        assert n == len(group) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            rank = group.index(estimate)
            assert rank <= (q + 0.01) * n + 1
            assert rank + group.count(estimate) >= (q - 0.01) * n - 1


def test_therapy_lapses_90_days_after_last_shipment(spark, tables):
    log = [
        status(1, "Shipped", "04-02"),
        status(2, "Shipped", "04-01"),
        *[status(3, "Shipped", "01-01"), status(3, "Discontinued", "01-01")],
    ]
    lapsed = jobs.lapsed_therapies(spark, tables(status_log=log))
    assert to_sorted_tuples(lapsed) == [(2, "KRN", day("04-01"), 1)]


def test_due_date_skips_holidays_and_is_configurable(spark, tables):
    data_dir = tables(status_log=[status(1, "Shipped", "01-21", referral_date="01-15")])
    for due_days, due_date, outcome in [(1, "01-19", "late"), (2, "01-21", "on_time")]:
        result = jobs.business_days_to_ship(spark, data_dir, due_days=due_days)
        assert to_sorted_tuples(result)[0][3:] == (
            day(due_date),
            day("01-21"),
            2,
            outcome,
        )


def status_period_rows(patient_id, start_date, end_date, pharmacy="KRN"):
    events = [("Shipped", start_date), ("Discontinued", end_date)]
    return [status(patient_id, name, date, pharmacy=pharmacy) for name, date in events]


def test_scorecard_has_grand_total_row_without_referrals(spark, tables):
    scorecard = jobs.referral_scorecard(
        spark, tables(status_log=[status(None, "Denied", "01-02")])
    )
    assert to_sorted_tuples(scorecard) == [(None, None, *[0] * 8, None, None, None)]


def test_subtotal_medians_are_computed_from_individual_referrals(spark, tables):
    log = [status(1, "Shipped", "01-02"), status(2, "Shipped", "01-03")]
    log += [status(3, "Denied", "01-03"), status(4, "Shipped", "01-31", pharmacy="OPT")]
    scorecard = jobs.referral_scorecard(spark, tables(status_log=log)).filter(
        "anchor_month IS NULL"
    )
    assert to_sorted_tuples(
        scorecard, "pharmacy", "referrals", "ship_rate", "median_days_to_ship"
    ) == [
        (None, 4, 0.75, 2),
        ("KRN", 3, 2 / 3, 1.5),
        ("OPT", 1, 1, 30),
    ]


def test_post_denial_events_count_only_in_sequence(spark, tables):
    log = [
        *(status(1, "Denied", date) for date in ("01-05", "01-05", "01-09")),
        *(status(1, "Pending", date, "Appeal") for date in ("01-04", "01-05")),
        *(
            status(1, name, date)
            for name, date in [("Shipped", "01-06"), ("Approved", "01-07")]
        ),
        *(status(2, name, "01-05") for name in ("Denied", "Approved", "Shipped")),
    ]
    outcomes = to_sorted_tuples(
        jobs.denial_appeal_outcomes(spark, tables(status_log=log))
    )
    assert [row[3:] for row in outcomes] == [
        (day("01-05"), 2, day("01-05"), day("01-07"), None),
        (day("01-05"), 1, None, None, None),
    ]


def test_episode_ends_only_at_gap_between_stints(spark, tables):
    log = [
        *status_period_rows(1, "01-01", "01-10"),
        *status_period_rows(1, "01-03", "01-04", "OPT"),
    ]
    log += [
        *status_period_rows(1, "01-11", "01-12", "OPT"),
        *status_period_rows(1, "01-14", "01-14"),
    ]
    assert to_sorted_tuples(
        jobs.patient_therapy_episodes(spark, tables(status_log=log))
    ) == [
        (1, 1, day("01-01"), day("01-12"), 12, 3, 2),
        (1, 2, day("01-14"), day("01-14"), 1, 1, 1),
    ]


def test_daily_census_includes_stint_start_and_end_dates(spark, tables):
    log = [
        *status_period_rows(1, "01-01", "01-03"),
        *status_period_rows(1, "01-05", "01-09"),
        *status_period_rows(2, "01-03", "01-03"),
    ]
    date_range = {"start": day("01-02"), "as_of": day("01-05")}
    census = to_sorted_tuples(
        jobs.patients_on_therapy_daily(spark, tables(status_log=log), **date_range)
    )
    assert [row[2:] for row in census] == [(1, 0, 0), (2, 1, 0), (0, 0, 0), (1, 0, 1)]


def test_cohort_retention_counts_patients_with_at_least_n_shipments(spark, tables):
    ship_dates = {
        1: ["01-05"],
        2: ["01-06", "07-01"],
        3: ["01-07"] * 2,
        4: ["01-08", *["03-01"] * 3],
    }
    log = [
        status(patient_id, "Shipped", date)
        for patient_id, dates in ship_dates.items()
        for date in dates
    ]
    cohorts = to_sorted_tuples(jobs.retention_cohorts(spark, tables(status_log=log)))
    assert [row[2:] for row in cohorts] == [
        (1, 2, 4, 4, 1),
        (2, 1, 2, 4, 0.5),
        (4, 1, 1, 4, 0.25),
    ]


def test_censored_patients_leave_risk_set_without_lowering_survival(spark, tables):
    log = [
        *status_period_rows(1, "01-01", "01-01"),
        *status_period_rows(2, "06-29", "07-05"),
    ]
    log += [
        *status_period_rows(3, "01-01", "01-03"),
        *status_period_rows(4, "01-01", "01-04"),
    ]
    curve = to_sorted_tuples(jobs.therapy_duration_curve(spark, tables(status_log=log)))
    assert [row[1:5] for row in curve] == [
        (1, 4, 1, 0),
        (2, 3, 0, 1),
        (3, 2, 1, 0),
        (4, 1, 1, 0),
    ]
    assert [row[5] for row in curve] == pytest.approx([0.75, 0.75, 0.375, 0])


def test_refill_on_discontinuation_date_is_counted(spark, tables):
    log = [status(1, "Shipped", "01-01"), *status_period_rows(1, "01-31", "01-31")]
    log.append(status(1, "Shipped", "03-01"))
    follow_up = jobs.shipment_follow_up(spark, tables(status_log=log))
    assert to_sorted_tuples(follow_up, "status_id", "outcome", "refill_days") == [
        (1, "refilled", 30),
        (2, "stopped", None),
        (4, "open", None),
    ]


def test_active_patients_are_counted_once_per_90_day_window(spark, tables):
    log = [
        status(patient_id, "Shipped", date)
        for patient_id, date in [(1, "01-01"), (1, "01-02"), (2, "01-01")]
    ]
    date_range = {"start": day("03-31"), "as_of": day("04-02")}
    active = to_sorted_tuples(
        jobs.approx_active_patients(spark, tables(status_log=log), **date_range)
    )
    assert [row[2] for row in active] == [2, 1, 0]


def test_flows_count_only_valid_transfers_and_shipments_within_60_days(spark, tables):
    transfers = [(1, "KRN", "DIP"), (1, "KRN", "OPT"), (2, "KRN", "OPT")]
    transfers += [(3, "DIP", "OPT"), (3, "TWT", "KRN")]
    log = [
        status(patient_id, "Transferred", "01-01", None, src, transfer_to=dst)
        for patient_id, src, dst in transfers
    ]
    log += [
        status(patient_id, "Shipped", date, pharmacy="DIP")
        for patient_id, date in [(1, "03-02"), (2, "03-03")]
    ]
    flows = jobs.transfer_flows(spark, tables(status_log=log))
    assert to_sorted_tuples(flows) == [("KRN", "OPT", day("01-01"), 2, 2, 1)]


def test_current_status_bands_cover_full_ring(spark, tables):
    log = [
        *status_period_rows(1, "01-05", "01-05"),
        *status_period_rows(2, "01-05", "07-01"),
        status(3, "Shipped", "01-05"),
    ]
    bands = referral_outcome_bands(
        spark, tables(status_log=[*log, status(4, None, "01-05")])
    )
    assert to_sorted_tuples(
        bands, "start_degrees", "end_degrees", "color", "referrals"
    ) == [
        (0, 90, "Gray", 1),
        (90, 180, "Red", 1),
        (180, 360, "Green", 2),
    ]


def test_early_refill_supply_only_carries_forward_within_a_stint(spark, tables):
    fill_dates = ("01-01", "01-15", "01-15", "01-16", "01-30", "06-01")
    log = [
        *(status(1, "Shipped", date) for date in fill_dates),
        status(1, "Discontinued", "02-10"),
    ]
    coverage = jobs.therapy_adherence(spark, tables(status_log=log), supply_days=10)
    assert [row[2:] for row in to_sorted_tuples(coverage)] == [
        (1, day("01-01"), 41, 4, 37, 4, 37 / 41),
        (2, day("06-01"), 30, 1, 10, 20, 1 / 3),
    ]
