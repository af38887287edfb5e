from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rxloom.plans.quality.jobs import feed_multiplication_audit, feed_reject_audit
from rxloom.plans.sales import fact, jobs, overlap, reconciliation
from rxloom.plans.sales.reconciliation import ReconciliationError, check_published
from rxloom.plans.sales.rules import SalesRules
from rxloom.sources import scratch
from rxloom.sources.tables import read_table
from rxloom.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    day,
    run_sql_definition,
    create_df,
    local_files,
    to_sorted_tuples,
)

PRODUCT_CODE = "00123456789"


def lookup_row(list_name, **columns):
    return {"list_name": list_name, **columns}


def market_product_row(product_id, product_key, brand, market, factor=None):
    columns = {
        "product_id": product_id,
        "product_key": product_key,
        "brand": brand,
        "market": market,
    }
    return lookup_row("market_product", **columns, flag="Y", factor=factor)


# Outlets 1 and 2 belong to organization 10, outlet 3 to both 10 and 11, and outlet 4 to none.
DIMENSIONS = {
    "lookups": [
        lookup_row(
            "import_feed", code_id=43, code="[landing].[pack_feed]", label="Packs"
        ),
        lookup_row("import_feed", code_id=30, code="weekly_feed"),
        lookup_row("import_feed", code_id=209, label="Load bio-disp daily"),
        lookup_row("import_feed", code_id=212, label="Load BIO_DISP"),
        lookup_row("master_feed", code_id=5, code="dbo.pack_feed", label="ddd outlets"),
        lookup_row("master_feed", code_id=5, code="dbo.weekly_feed"),
        lookup_row("channel", code_id=3, label="DDD"),
        lookup_row("subcategory", code="C1"),
        lookup_row("subcat_rule", code="C1", market="OC", flag="y"),
        lookup_row("subcat_rule", code="C2", market="OC", flag="Y"),
        lookup_row("subcat_rule", code="C2", market="OC", flag="N"),
        lookup_row("account_rule", code="Prison", flag="N"),
        lookup_row("pack_ref", code=PRODUCT_CODE, product_key="42"),
        lookup_row("pack_map", code="123-4567-89", factor="3"),
        lookup_row("pack_ref", code="00000000077", product_key="77"),
        lookup_row("pack_map", code="77", factor="0.5"),
        lookup_row("product", product_id=1, label="Pack product"),
        market_product_row(1, "042", "Marnovex", "MM", "2"),
        market_product_row(1, "042", "Marnovex", "EC", "2"),
        market_product_row(2, "77", "Quillara", "EC", "2"),
        market_product_row(3, "5", "Other", "OC"),
        market_product_row(1840, "700000000001", "Other", "OC"),
    ],
    "outlet_xref": [
        {"entity_id": entity_id, "provider_identifier": identifier, "feed_id": 5}
        for entity_id, identifier in [
            (1, "A"),
            (2, "B"),
            (3, "C"),
            (4, "D"),
            (4, "A^INS1"),
        ]
    ],
    "org_edges": [
        {"child_id": child, "parent_id": parent, "child_type": "Outlet"}
        for child, parent in [(1, 10), (1, 10), (2, 10), (3, 10), (3, 11), (4, 99)]
    ],
    "entity_master": [
        {"entity_id": 10, "entity_type": 2, "org_type": "Clinic"},
        {"entity_id": 11, "entity_type": 2, "org_type": "prison"},
    ],
}


def packs(outlet, period="01152021", **others):
    row = {"account_id": outlet, "subcategory": "C1", "time_period": period}
    return row | {"product_code": PRODUCT_CODE, "pack_units": "1.5", **others}


def weekly_sales_row(outlet, product_group="5", subcategory="C1", **others):
    row = {
        "feed_id": 30,
        "transaction_date": "01-08",
        "qty": "1",
        "product_group": product_group,
    }
    return row | {"outlet_number": outlet, "outlet_subcat_code": subcategory, **others}


def test_pack_sales_are_aggregated_once_per_parent_organization(spark, tables):
    feed = [
        *map(packs, "abcd"),
        packs("D", "02302021"),
        packs("D", " "),
        packs("unknown"),
    ]
    sales_df = jobs.conform_pack_feed(spark, tables(pack_feed=feed, **DIMENSIONS))
    assert to_sorted_tuples(
        sales_df, "row_id", "transaction_date", "entity_id", "qty"
    ) == [
        (1, day("01-15"), 4, 3),
        (2, day("01-15"), 10, 9),
        (3, day("01-15"), 11, 3),
        (4, None, 4, 3),
    ]


def test_multi_parent_fan_out_is_audited_and_can_be_disabled(spark, tables):
    data_dir = tables(pack_feed=[packs("A"), packs("C")], **DIMENSIONS)
    packs_sold = Decimal("1.5")
    assert to_sorted_tuples(feed_multiplication_audit(spark, data_dir)) == [
        ("pack_feed", 1, 1, packs_sold, 0),
        ("pack_feed", 2, 1, packs_sold, packs_sold),
    ]
    fact_df = jobs.sales_fact_load(spark, data_dir, rules=SalesRules(one_parent=True))
    assert to_sorted_tuples(fact_df, "entity_id", "qty") == [(10, 6)]


def test_units_are_allocated_by_share_without_merging_sibling_outlets(spark, tables):
    base_row = {
        "month_id": "202002",
        "product_code": "77",
        "units": 10,
        "indication_share": "0.25",
    }
    feed = [
        base_row | {"outlet_id": "A", "split_method": "1 - rx match at outlet"},
        base_row | {"outlet_id": "B", "split_method": "outlet match, no rx"},
    ]
    sales_df = jobs.conform_indication_feed(
        spark, tables(indication_feed=feed, **DIMENSIONS)
    )
    columns = ("confidence_level", "transaction_date", "entity_id", "qty", "dose_units")
    assert to_sorted_tuples(sales_df, *columns) == [
        (None, day("2020-02-29"), 10, 5, Decimal("2.5")),
        ("High", day("2020-02-29"), 10, 5, Decimal("2.5")),
    ]


def test_sub_outlets_use_own_join_key_and_overlong_product_keys_are_unmatched(
    spark, tables
):
    overlong_key = "5".zfill(13)
    feed = [
        weekly_sales_row("A", ins_number="ns1"),
        weekly_sales_row("A", ins_number="XX1"),
        weekly_sales_row("A", overlong_key),
    ]
    sales_df = jobs.conform_weekly_feed(spark, tables(weekly_feed=feed, **DIMENSIONS))
    assert to_sorted_tuples(sales_df, "entity_id") == [(4,), (10,)]


def test_exclusion_update_sums_flags_and_is_idempotent(spark, tables, output_dir):
    feed = [
        weekly_sales_row("C"),
        weekly_sales_row("D", subcategory="C2"),
        weekly_sales_row("D", "700000000001", None),
    ]
    data_dir = tables(weekly_feed=feed, **DIMENSIONS)
    for _ in range(2):
        sales_df = jobs.weekly_exclusion_update(spark, data_dir, output_dir=output_dir)
        assert to_sorted_tuples(sales_df, "product_id", "entity_id", "is_excluded") == [
            (3, 4, 1),
            (3, 10, 0),
            (3, 11, 1),
            (1840, 4, 2),
        ]


def test_source_ids_are_masked_based_on_registered_feed_name(spark, tables):
    sales = [
        {"feed_id": feed_id, "source_transaction_id": "T1"}
        for feed_id in (209, 210, 212)
    ]
    extract_df = jobs.masked_sales_extract(
        spark, tables(staged_sales=sales, **DIMENSIONS)
    )
    assert to_sorted_tuples(
        extract_df, "feed_id", "feed_name", "source_transaction_id"
    ) == [
        (209, "Import SP2 Dispense File", None),
        (210, "Import SP2 Status File", "T1"),
        (212, "Load BIO_DISP", "T1"),
    ]


def test_fact_load_overwrites_tables_and_cleans_up_scratch_dirs(
    spark, tables, output_dir, monkeypatch
):
    scratch_dirs = []
    create_scratch_dir = scratch.scratch_folder
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda *args: scratch_dirs.append(create_scratch_dir(*args))
        or scratch_dirs[-1],
    )
    data_dir = tables(
        staged_sales=[{"feed_id": 43, "product_id": 1, "qty": "0.25"}],
        pack_feed=[
            packs("A"),
            packs("unknown"),
            packs("A", ""),
            packs("A", subcategory="?"),
        ],
        weekly_feed=[weekly_sales_row("A")],
        **DIMENSIONS,
    )
    columns = ("feed_id", "product_id", "market", "qty")
    fact_df = jobs.sales_fact_load(spark, data_dir, output_dir=output_dir)
    staged_row = (43, 1, "MM", Decimal("0.25"))
    pack_row = (43, 1, "MM", 3)
    weekly_row = (30, None, "OC", 1)
    assert to_sorted_tuples(fact_df, *columns) == [weekly_row, staged_row, pack_row]

    other_brand_rules = SalesRules(pack_brands=("UNSOLD",))
    fact_df = jobs.sales_fact_load(
        spark, data_dir, output_dir=output_dir, rules=other_brand_rules
    )
    assert to_sorted_tuples(fact_df, *columns) == [weekly_row, staged_row]
    staging_df = Warehouse(spark, output_dir).table("pack_staging").read()
    assert to_sorted_tuples(staging_df, "account_id") == [("A",), ("unknown",)]
    assert scratch_dirs and not any(
        Path(urlparse(str(scratch_dir)).path).exists() for scratch_dir in scratch_dirs
    )


def test_reload_overwrites_only_affected_month_partitions_and_is_idempotent(
    spark, tables, output_dir, stop_at
):
    early, late = "2021-06-30 23:59:59", "2021-07-01"
    arrivals = [
        ("01-05", early),
        ("02-05", early),
        (None, early),
        ("02-05", late),
        (None, late),
    ]
    data_dir = tables(
        staged_sales=[
            {
                "row_id": 1,
                "transaction_date": sale_date,
                "loaded_at": loaded_at,
                "qty": 1,
            }
            for sale_date, loaded_at in arrivals
        ]
    )
    table = Warehouse(spark, output_dir).table("sales_by_month")
    stop_at("00000002.json")
    with pytest.raises(SimulatedCrash):
        jobs.sales_month_reload(spark, data_dir, output_dir=output_dir)
    initial_files = set(local_files(table.read()))

    assert to_sorted_tuples(
        jobs.sales_month_reload(spark, data_dir, output_dir=output_dir)
    ) == [
        (None, 1, 2, 2, True),
        (day("01-01"), 1, 1, 1, False),
        (day("02-01"), 1, 2, 2, True),
    ]
    jobs.sales_month_reload(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        table.read().drop("sale_month"), read_table(spark, data_dir, "staged_sales")
    )
    unchanged_files = initial_files & set(local_files(table.read()))
    assert {path.parent.name for path in unchanged_files} == {"sale_month=2021-01-01"}


def test_equal_volumes_share_a_decile(spark, tables):
    volumes = {1: 1, 2: 2, 3: 2, 4: 5, 5: -3, 6: 100}
    data_dir = tables(
        staged_sales=[
            {"entity_id": entity_id, "entity_type": 1, "qty": qty}
            for entity_id, qty in volumes.items()
        ],
        entity_master=[{"entity_id": 6, "entity_type": 1, "is_restricted": "y "}],
    )
    assert to_sorted_tuples(jobs.prescriber_deciles(spark, data_dir)) == [
        (1, 1, 0, 1),
        (2, 2, 1, 2),
        (3, 2, 1, 2),
        (4, 5, 5, 6),
    ]


def test_estimated_reach_is_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    approx_rows = to_sorted_tuples(jobs.approx_buyer_reach(spark, data_dir))
    exact_rows = to_sorted_tuples(run_sql_definition("exact_buyer_reach", data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_count), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


# Prescriber 7 has three primary affiliations, and product 8 has a duplicate lookup row.
FAN_OUT_DIMENSIONS = DIMENSIONS | {
    "lookups": [*DIMENSIONS["lookups"], *[lookup_row("product", product_id=8)] * 2],
    "org_edges": [
        *DIMENSIONS["org_edges"],
        *[
            {
                "child_id": 7,
                "parent_id": 10,
                "child_type": "Prescriber",
                "primary_flag": "Y",
            }
        ]
        * 3,
    ],
}


def staged_sale_row(product_id, sale_date, qty, **others):
    sale = {
        "feed_id": 43,
        "product_id": product_id,
        "transaction_date": sale_date,
        "qty": qty,
    }
    return sale | {"is_excluded": 0, **others}


def test_custom_rules_apply_to_individual_steps_and_audits(spark, tables):
    data_dir = tables(pack_feed=[packs("C")], **DIMENSIONS)
    one_parent_rules = SalesRules(one_parent=True)
    other_brand_rules = SalesRules(pack_brands=("UNSOLD",))
    assert to_sorted_tuples(
        jobs.conform_pack_feed(spark, data_dir, rules=one_parent_rules), "entity_id"
    ) == [(10,)]
    assert to_sorted_tuples(
        feed_multiplication_audit(spark, data_dir, rules=one_parent_rules), "times"
    ) == [(1,)]
    rejected_df = feed_reject_audit(spark, data_dir, rules=other_brand_rules)
    assert to_sorted_tuples(rejected_df, "outcome") == [("no_product",)]


def test_feed_name_resolves_to_smallest_matching_id(spark, tables):
    registry = [
        *DIMENSIONS["lookups"],
        lookup_row("import_feed", code_id=44, code="a.b.PACK_FEED "),
    ]
    sales = [{"feed_id": feed_id} for feed_id in (43, 43, 44, None)]
    data_dir = tables(
        lookups=registry, staged_sales=sales, weekly_feed=[{"feed_id": 43}]
    )
    resolved = {
        row[1]: row[2:]
        for row in to_sorted_tuples(jobs.resolve_feed_ids(spark, data_dir))
    }
    assert (len(resolved), resolved["pack_feed"], resolved["oc_feed"]) == (
        8,
        (43, 2, 3),
        (None, 0, 0),
    )


def test_market_is_derived_from_feed_or_from_product_for_admin_feed(spark, tables):
    feed_names = [
        "pack_feed",
        "indication_feed",
        "oc_feed",
        "admin_feed",
        "weekly_feed",
    ]
    registry = [
        lookup_row("import_feed", code_id=feed_id, code=name)
        for feed_id, name in enumerate(feed_names)
    ]
    id_pairs = [
        (0, None),
        (1, 1),
        (2, 1),
        (3, 6300),
        (3, 1),
        (3, None),
        (4, 1),
        (None, 1),
    ]
    sales = [
        {"feed_id": feed_id, "product_id": product_id}
        for feed_id, product_id in id_pairs
    ]
    tagged_df = jobs.staged_market_tagging(
        spark, tables(lookups=registry, staged_sales=sales)
    )
    assert [row[-1] for row in to_sorted_tuples(tagged_df)] == [
        "MM",
        "EC",
        "OC",
        "EC",
        "MM",
        None,
        None,
        None,
    ]


def test_market_share_includes_fact_join_fan_out(spark, tables):
    sales = [
        staged_sale_row(8, "01-05", 1, entity_id=7),
        staged_sale_row(1, "01-06", 2),
        staged_sale_row(1, "02-01", 5),
    ]
    sales += [
        staged_sale_row(1, "04-01", 0),
        staged_sale_row(99, "01-05", 1),
        staged_sale_row(1, "01-05", 1, is_excluded=1),
    ]
    assert to_sorted_tuples(
        jobs.market_share_monthly(
            spark, tables(staged_sales=sales, **FAN_OUT_DIMENSIONS)
        )
    ) == [
        ("MM", day("01-01"), 1, 2, 8, 0.25, None),
        ("MM", day("01-01"), 8, 6, 8, 0.75, None),
        ("MM", day("02-01"), 1, 5, 5, 1, 0.25),
        ("MM", day("04-01"), 1, 0, 0, None, None),
    ]


def test_control_totals_reconcile_with_published_rows(spark, tables, output_dir):
    data_dir = tables(
        staged_sales=[staged_sale_row(8, "01-05", 2, entity_id=7), {}],
        pack_feed=[packs("C", pack_units=1), packs("unknown", pack_units=5)],
        **FAN_OUT_DIMENSIONS,
    )
    totals_df = jobs.sales_fact_reconciliation(spark, data_dir, output_dir=output_dir)
    assert to_sorted_tuples(totals_df) == [
        ("pack_feed", 43, 2, 6, 1, 5, 2, 4, 0, 0, 0, 0, 2, 4),
        ("staged_sales", None, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0),
        ("staged_sales", 43, 1, 2, 0, 0, 1, 2, 1, 2, 4, 8, 6, 12),
    ]
    published_df = spark.read.parquet(f"{output_dir}/sales_fact")
    with pytest.raises(ReconciliationError, match="feed_id 43 by -8 rows"):
        check_published(totals_df, published_df.filter("sale_month IS NULL"))


@pytest.mark.parametrize(
    ("fault", "told"),
    [
        (lambda df: df.union(df.filter("qty IS NULL")), r"feed_id None by \+1 rows"),
        (lambda df: df.withColumn("qty", -df.qty), r"feed_id 43 by \+0 rows and -4"),
        (
            lambda df: df.withColumn("feed_id", df.feed_id + 1),
            "43 by -1 rows .* feed_id 44",
        ),
    ],
)
def test_failed_reconciliation_preserves_previous_fact_table(
    spark, tables, output_dir, monkeypatch, fault, told
):
    table = Warehouse(spark, output_dir).table("sales_fact")
    previous_files = local_files(table.replace(spark.range(3)))
    build_fact = fact.sales_fact
    monkeypatch.setattr(fact, "sales_fact", lambda *inputs: fault(build_fact(*inputs)))
    data_dir = tables(staged_sales=[staged_sale_row(8, "01-05", 2), {}])
    with pytest.raises(ReconciliationError, match=told):
        jobs.sales_fact_reconciliation(spark, data_dir, output_dir=output_dir)
    assert local_files(table.read()) == previous_files and table.read().count() == 3


def test_valid_fact_is_reconciled_during_write(spark, tables, output_dir, monkeypatch):
    checked_dfs = []
    monkeypatch.setattr(
        reconciliation, "check_published", lambda _, df: checked_dfs.append(df)
    )
    data_dir = tables(
        staged_sales=[staged_sale_row(8, "01-05", 2, entity_id=7), {}],
        **FAN_OUT_DIMENSIONS,
    )
    jobs.sales_fact_reconciliation(spark, data_dir, output_dir=output_dir)
    (published_df,) = checked_dfs
    assert {path.parent.parent.name for path in local_files(published_df)} == {
        "sales_fact"
    }


def test_valuation_uses_latest_price_within_thirty_days_or_falls_back_to_next(
    spark, tables
):
    quotes = [
        ("03-01", "3", "1"),
        ("03-01", "32", "1"),
        ("04-01", "1", "7"),
        ("03-30", "0", "9"),
    ]
    records = [
        {
            "src_id": src_id,
            "product_code": "1234-567-89",
            "sale_date": f"2021-{sale_date}",
        }
        | {"qty_units": units, "amount_historic": amount}
        for src_id, (sale_date, units, amount) in enumerate(quotes)
    ]
    sale_dates = ("01-29", "01-30", "03-31", "04-01", "05-02", None)
    sales = [
        {"product_code": PRODUCT_CODE, "transaction_date": sale_date, "qty": -10_000}
        for sale_date in sale_dates
    ]
    valuation_df = jobs.sales_valuation(
        spark, tables(staged_sales=sales, trade_history=records)
    )
    assert to_sorted_tuples(valuation_df, "row_id", "price_history_id", "amount") == [
        (1, None, None),
        (2, 2, -313),
        (3, 2, -313),
        (4, 3, -70_000),
        (5, None, None),
        (6, None, None),
    ]


def test_sales_join_to_week_and_month_containing_transaction_date(spark):
    schema = "entity_id long, product_id long, transaction_date date, qty int"
    feed_df = create_df(
        spark, schema, [(1, 1, day("03-31"), 2), (1, 1, day("03-31"), None)]
    )
    sale_dates = ("02-28", "03-01", "03-24", "03-25", "03-31", "04-01")
    sales_df = create_df(
        spark,
        schema,
        [
            (1, product_id, day(sale_date), 5)
            for sale_date in sale_dates
            for product_id in (1, 2)
        ],
    )
    periods_df = overlap.aggregate_feed_periods(
        indication_feed=feed_df, weekly_feed=feed_df
    )
    joined_df = overlap.join_sales_to_periods(
        sales_df.selectExpr("*", "1 row_id", "1 feed_id"), periods_df
    )
    assert to_sorted_tuples(
        joined_df, "source_table", "transaction_date", "feed_rows", "feed_qty"
    ) == [
        *(("indication_feed", day(sale_date), 2, 2) for sale_date in sale_dates[1:5]),
        *(("weekly_feed", day(sale_date), 2, 2) for sale_date in sale_dates[3:5]),
    ]


def test_indication_mix_reports_high_confidence_volume(spark, tables):
    splits = [("A", "x", "0.5", "match org"), ("B", "X", "0.25", "geographic")]
    splits.append(("D", None, "0.25", ""))
    columns = ("outlet_id", "indication", "indication_share", "split_method")
    feed = [
        dict(zip(columns, row), month_id="202105", product_code="77", units=8)
        for row in splits
    ]
    mix_df = jobs.indication_mix_quarterly(
        spark, tables(indication_feed=feed, **DIMENSIONS)
    )
    assert to_sorted_tuples(mix_df) == [
        (2, day("04-01"), None, 2, 0, 1, 0.25),
        (2, day("04-01"), "X", 6, 4, 1, 0.75),
    ]


def test_accounts_rank_by_net_quantity_and_then_by_id(spark, tables):
    sales = [
        staged_sale_row(1, "01-05", qty, entity_id=entity_id)
        for entity_id, qty in [(5, 9), (5, -8), (4, 2), (3, 2)]
    ]
    sales.append(staged_sale_row(1, "01-05", 50, entity_id=6, entity_type=1))
    ranked_df = jobs.top_accounts(spark, tables(staged_sales=sales), top=2)
    assert to_sorted_tuples(ranked_df, "account_rank", "entity_id", "qty") == [
        (1, 3, 2),
        (2, 4, 2),
    ]


def test_adoption_classifies_new_continuing_lapsed_and_returning_prescribers(
    spark, tables
):
    prescriptions = [
        ("2020-07-01", 1),
        ("2020-12-31", 2),
        ("01-05", -1),
        ("06-30", 4),
        ("07-01", 8),
    ]
    sales = [
        staged_sale_row(1, sale_date, qty, entity_id=7, entity_type=1, is_new_fill=1)
        for sale_date, qty in prescriptions
    ]
    assert to_sorted_tuples(
        jobs.prescriber_adoption(spark, tables(staged_sales=sales))
    ) == [
        (1, day("2020-07-01"), "new", 1, 1, 0, 0, 1),
        (1, day("2020-10-01"), "continuing", 1, 2, 1, 0, 1),
        (1, day("01-01"), "lapsed", 1, 0, 2, 0, 0),
        (1, day("04-01"), "returning", 1, 4, 0, 0, 1),
    ]
