import random

from pyspark.sql import functions as F

from rxloom.operators.bitmaps import (
    WORD,
    count_ids,
    bitmap_intersection,
    bitmap_difference,
    bitmap_union_agg,
    with_id_bit,
)
from rxloom.plans.organizations import jobs, tiers
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    create_df,
    to_sorted_tuples,
)


def test_bitmap_counts_match_set_cardinalities(spark):
    rng = random.Random(1)
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    left, right = (
        {*rng.sample(range(-300, 300), 200), *boundary_ids[n:]} for n in (0, 3)
    )
    rows = [(n, True) for n in left] * 2 + [(n, False) for n in right] + [(None, True)]
    grouped_by_word = with_id_bit(
        create_df(spark, "id long, is_left boolean", rows), "id"
    ).groupBy(WORD)
    bitmaps_df = grouped_by_word.agg(
        bitmap_union_agg().alias("either"),
        bitmap_union_agg(F.expr("if(is_left, bits, NULL)")).alias("left"),
        bitmap_union_agg(F.expr("if(is_left, NULL, bits)")).alias("right"),
    )
    bitmap_columns = (
        "left",
        "either",
        bitmap_intersection("left", "right"),
        bitmap_difference("left", "right"),
    )
    expected_sets = left, left | right, left & right, left - right
    assert to_sorted_tuples(bitmaps_df.agg(*map(count_ids, bitmap_columns))) == [
        tuple(map(len, expected_sets))
    ]


def test_stored_bitmaps_reproduce_tier_totals_and_retention(spark, tables, output_dir):
    data_dir = tables(**EdgeCaseTables(seed=8).tables())
    jobs.org_tier_totals(spark, data_dir, output_dir=output_dir)
    bitmaps_df = spark.read.parquet(f"{output_dir}/buyer_bitmaps")
    assert_same_rows(
        tiers.compute_tier_totals(bitmaps_df),
        run_sql_definition("org_tier_totals", data_dir),
    )
    retention_df = tiers.compute_buyer_retention(bitmaps_df, 2021)
    assert_same_rows(retention_df, run_sql_definition("org_buyer_retention", data_dir))
    # Merging bitmaps from overlapping loads must not double-count buyers.
    assert_same_rows(
        tiers.compute_buyer_retention(bitmaps_df.union(bitmaps_df), 2021), retention_df
    )


def test_counts_retained_gained_and_lost_buyers_per_year(spark, tables):
    years_by_buyer = {1: (2019, 2020), 2: (2019, 2021), 70: (2020, 2020), None: (2018,)}
    sales = [
        {"entity_id": buyer, "transaction_date": f"{year}-03-01"}
        for buyer in years_by_buyer
        for year in years_by_buyer[buyer]
    ]
    total_df = jobs.org_buyer_retention(spark, tables(staged_sales=sales)).filter(
        "tier = 'total'"
    )
    assert to_sorted_tuples(
        total_df, "sale_year", "buyers", "retained", "gained", "lost"
    ) == [
        (2019, 2, 0, 2, 0),
        (2020, 2, 1, 1, 1),
        (2021, 1, 0, 1, 2),
    ]
