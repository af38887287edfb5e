from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rxloom.plans.inventory import jobs, report
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse
from tests.support import day, run_sql_definition, local_files, to_sorted_tuples


def inventory_row(site, inv_date, sold="0", on_hand="0", received="0", product="P"):
    return {
        "site": site,
        "inv_date": str(day(inv_date)),
        "product_code": product,
        "qty_sold": sold,
        "qty_on_hand": on_hand,
        "qty_received": received,
    }


JANUARY_ROWS = [
    inventory_row("A", "01-01", "10", "20"),
    inventory_row("a ", "01-15", "5", "20"),
    inventory_row("B", "01-01", "0", "5"),
    inventory_row("123", "01-01", "10", "10"),
    inventory_row("Z", "2019-01-01", "1", "1"),
]


def test_hidden_sites_count_in_totals_except_total_week_on_hand(
    spark, tables, output_dir
):
    jobs.inventory_report(
        spark, tables(site_inventory=JANUARY_ROWS), output_dir=output_dir
    )
    pivot_df = Warehouse(spark, output_dir).table("inventory_report").read()
    assert pivot_df.columns == ["site", "concept", "'Jan-21"]
    sections = {}
    for site, concept, value in to_sorted_tuples(pivot_df):
        sections.setdefault(concept, {})[site] = value and float(value)
    assert sections == {
        "Bottles Received": {"A": 0, "B": 0, "Z": None, "Total": 0},
        "Bottles Sold": {"A": 15, "B": 0, "Z": None, "Total": 25},
        "Bottles On Hand": {"A": 40, "B": 5, "Z": None, "Total": 55},
        "Week On Hand": {"A": 26.4, "B": None, "Z": None, "Total": 30.8},
        "Total Week On Hand": {"A": 26.4, "B": None, "Z": None, "Total": 13.2},
    }


def test_bottle_counts_truncate_and_ratio_rounds_half_away_from_zero(spark, tables):
    rows = [
        inventory_row("A", "01-01", "8799999.5", "-0.5"),
        inventory_row("B", "01-01", "1.5", "2.5"),
    ]
    report_df = jobs.inventory_report(spark, tables(site_inventory=rows))
    values = {
        (site, concept): value
        for site, concept, _, value in to_sorted_tuples(report_df)
    }
    assert values["A", "Week On Hand"] == Decimal("-0.000001")
    assert (values["B", "Bottles On Hand"], values["B", "Week On Hand"]) == (
        2,
        Decimal("6.6"),
    )


def test_later_report_replaces_month_columns(spark, tables, output_dir):
    data_dir = tables(site_inventory=JANUARY_ROWS)
    table = Warehouse(spark, output_dir).table("inventory_report")
    for as_of, month_columns in [("2019-06-30", ["'Jan-19"]), ("2030-01-01", [])]:
        jobs.inventory_report(spark, data_dir, output_dir=output_dir, as_of=day(as_of))
        assert (table.read().columns[2:], table.read().count()) == (month_columns, 20)


def test_extract_is_truncated_to_max_lines_in_report_order(spark, tables):
    data_dir = tables(site_inventory=[*JANUARY_ROWS, inventory_row(None, "07-01")])
    inventory_df = read_table(spark, data_dir, "site_inventory")
    lines = to_sorted_tuples(
        report.build_report_extract(inventory_df, day("06-30"), max_lines=6)
    )
    assert [line[:4] for line in lines] == [
        (1, "Bottles Received", None, day("01-01")),
        (2, "Bottles Received", "A", day("01-01")),
        (3, "Bottles Received", "B", day("01-01")),
        (4, "Bottles Received", "Z", day("01-01")),
        (5, "Bottles Received", "Total", day("01-01")),
        (6, "Week On Hand", None, day("01-01")),
    ]


def test_extract_preserves_line_order_across_files(spark, tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = local_files(
        jobs.inventory_report_extract(spark, tables(site_inventory=JANUARY_ROWS))
    )
    line_numbers = [
        n for path in files for n in pq.read_table(path)["line_number"].to_pylist()
    ]
    assert len(files) > 1 and line_numbers == list(range(1, 21))


def test_measure_pivot_matches_report_for_selected_measures(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    measures = ["Total Week On Hand", "Bottles Sold"]
    pivot_df = jobs.inventory_measure_pivot(spark, data_dir, measures=measures)
    assert {
        (site, concept, month_column): value
        for site, concept, *values in to_sorted_tuples(pivot_df)
        for month_column, value in zip(pivot_df.columns[2:], values)
    } == {
        (site, concept, f"'{month:%b-%y}"): value
        for site, concept, month, value in to_sorted_tuples(
            run_sql_definition("inventory_report", data_dir)
        )
        if concept in measures
    }
    with pytest.raises(ValueError, match="Bottles Lost"):
        jobs.inventory_measure_pivot(spark, data_dir, measures=["Bottles Lost"])


def test_invalid_rows_are_quarantined_with_raw_values(spark, tables, output_dir):
    # The second row is intentionally malformed.
    rows = [
        inventory_row("a", "01-01", " ", "-1.5"),
        inventory_row(" ", "01-01", "#REF") | {"inv_date": "soon"},
    ]
    jobs.inventory_typed_load(spark, tables(site_inventory=rows), output_dir=output_dir)
    warehouse = Warehouse(spark, output_dir)
    columns = ("site", "inv_date", "qty_sold", "faults")
    assert to_sorted_tuples(warehouse.table("typed_inventory").read(), *columns) == [
        ("A", day("01-01"), 0, "")
    ]
    assert to_sorted_tuples(
        warehouse.table("inventory_quarantine").read(), *columns
    ) == [(" ", "soon", "#REF", "site,inv_date,qty_sold")]


def test_closing_stock_is_forward_filled_for_months_without_reports(spark, tables):
    rows = [
        inventory_row("A", "04-10", on_hand="9"),
        inventory_row("A", "04-20", on_hand="5"),
        inventory_row("A", "06-30", on_hand="2", product="Q"),
        inventory_row("A", "07-01", on_hand="100"),
    ]
    assert to_sorted_tuples(
        jobs.month_end_stock(spark, tables(site_inventory=rows))
    ) == [
        ("A", day("04-30"), 5, 1, 0, day("04-20")),
        ("A", day("05-31"), 5, 1, 1, day("04-20")),
        ("A", day("06-30"), 7, 2, 1, day("06-30")),
    ]


def test_reporting_gap_length_excludes_holidays(spark, tables):
    rows = [
        inventory_row("A", inv_date)
        for inv_date in ("05-21", "05-28", "06-07", "06-15", "06-23")
    ]
    assert to_sorted_tuples(
        jobs.inventory_reporting_gaps(spark, tables(site_inventory=rows))
    ) == [
        ("A", day("06-07"), day("06-15"), 5),
        ("A", day("06-15"), day("06-23"), 5),
        ("A", day("06-23"), None, 5),
    ]


def test_hidden_site_sales_equal_total_minus_visible_site_sales(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sold_df = jobs.inventory_report(spark, data_dir).filter("concept = 'Bottles Sold'")
    difference_df = sold_df.selectExpr("sum(if(site = 'Total', value, -value))")
    hidden_df = jobs.inventory_hidden_sites(spark, data_dir).selectExpr(
        "sum(bottles_sold)"
    )
    assert to_sorted_tuples(hidden_df) == to_sorted_tuples(difference_df) != [(0,)]


def test_row_with_null_product_counts_as_site_report(spark, tables):
    rows = [
        inventory_row("A", "01-10", on_hand="9", product=None),
        inventory_row("A", "02-10", on_hand="4"),
        inventory_row("A", "03-20", on_hand="9", product=None),
        inventory_row("B", "03-01", on_hand="9", product=None),
    ]
    month_end_df = jobs.month_end_stock(
        spark, tables(site_inventory=rows), as_of=day("03-31")
    )
    assert to_sorted_tuples(month_end_df) == [
        ("A", day("01-31"), 0, 0, 0, day("01-10")),
        ("A", day("02-28"), 4, 1, 0, day("02-10")),
        ("A", day("03-31"), 4, 1, 1, day("03-20")),
        ("B", day("03-31"), 0, 0, 0, day("03-01")),
    ]


def test_year_pivot_truncates_values_and_separates_total_row_from_sites(spark, tables):
    rows = [
        *[inventory_row("A", "01-01", "1.9")] * 2,
        inventory_row("total", "01-02", "5"),
        inventory_row("7", "03-01"),
    ]
    pivot_df = jobs.inventory_year_pivot(spark, tables(site_inventory=rows))
    assert to_sorted_tuples(pivot_df, "site", "m01", "m02", "m03") == [
        ("7", None, None, 0),
        ("A", 2, None, None),
        ("TOTAL", 5, None, None),
        ("Total", 7, None, 0),
    ]


def test_weeks_on_hand_uses_28_day_trailing_window(spark, tables):
    rows = [
        inventory_row("A", "01-01", "8", "4"),
        inventory_row("A", "01-28", "2", "5"),
        inventory_row("A", "01-29", "-2"),
    ]
    assert to_sorted_tuples(
        jobs.trailing_weeks_on_hand(spark, tables(site_inventory=rows))
    ) == [
        ("A", day("01-01"), 4, 8, 2),
        ("A", day("01-28"), 5, 10, 2),
        ("A", day("01-29"), 0, 0, None),
    ]


def test_rollforward_breaks_include_only_mismatched_balances(spark, tables):
    lots = [inventory_row("A", "01-01", on_hand="5")] * 2
    rows = [
        *lots,
        inventory_row("A", "01-08", "3", "8", "1"),
        inventory_row("A", "03-01", "2", "5"),
    ]
    breaks_df = jobs.inventory_rollforward_breaks(spark, tables(site_inventory=rows))
    assert to_sorted_tuples(breaks_df) == [
        ("A", "P", day("03-01"), day("01-08"), 6, 5, -1)
    ]


def test_stockout_ends_when_positive_stock_is_reported(spark, tables):
    stock_levels = {
        "01-01": "0",
        "01-20": "-1",
        "01-22": "3",
        "06-20": "",
        "07-01": "5",
    }
    rows = [
        inventory_row("A", inv_date, on_hand=level)
        for inv_date, level in stock_levels.items()
    ]
    assert to_sorted_tuples(
        jobs.stockout_spells(spark, tables(site_inventory=rows))
    ) == [
        ("A", "P", day("01-01"), day("01-22"), 2, 21),
        ("A", "P", day("06-20"), None, 1, 10),
    ]


def test_inventory_and_shipments_join_on_merged_pharmacy_code(spark, tables):
    rows = [inventory_row(site, "01-05", "3.9") for site in ("dip-1", "OPT-a-b", "OPT")]
    shipments = [("OPT", "01-02"), ("DIP", "01-02"), ("KRN", "02-02")]
    status_log = [
        {"pharmacy": code, "status": "Shipped", "status_date": ship_date}
        for code, ship_date in shipments
    ]
    comparison_df = jobs.inventory_vs_shipments(
        spark, tables(site_inventory=rows, status_log=status_log)
    )
    assert to_sorted_tuples(comparison_df) == [
        ("KRN", day("02-01"), None, 1, None),
        ("OPT", day("01-01"), 6, 2, 3),
    ]


def test_shelf_time_uses_fifo_and_does_not_reopen_depleted_receipts(spark, tables):
    reports = [
        ("01", "0", "-50"),
        ("02", "10", "10"),
        ("03", "5", "12"),
        ("04", "-3", "5"),
    ]
    reports += [("05", "4", "30"), ("06", "", "6.5")]
    rows = [
        {"site": "A", "product_code": "1", "inv_date": f"2021-06-{day_of_month}"}
        | {"qty_received": received, "qty_on_hand": on_hand}
        for day_of_month, received, on_hand in reports
    ]
    receipts_df = jobs.stock_shelf_time(spark, tables(site_inventory=rows))
    assert [row[2:] for row in to_sorted_tuples(receipts_df)] == [
        (day("06-02"), 10, day("06-04"), 0, 2),
        (day("06-03"), 5, None, 2.5, 27),
        (day("06-05"), 4, None, 4, 25),
    ]
