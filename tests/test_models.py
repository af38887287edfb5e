from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rxloom.plans.inventory.typed import get_valid_rows
from rxloom.plans.models import conversion, demand, discontinuation, jobs, segments
from rxloom.plans.models.rates import PRIOR_WEIGHT, RateModel
from rxloom.plans.patients.statuses import clean_statuses
from rxloom.sources.tables import read_table
from tests.awkward import EdgeCaseTables
from tests.support import (
    assert_same_rows,
    day,
    run_sql_definition,
    create_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["awkward", "empty"])
def odd_data(request, tables) -> str:
    return tables(
        **(EdgeCaseTables(seed=6).tables() if request.param == "awkward" else {})
    )


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


def test_rates_shrink_towards_the_coarser_group(spark):
    train_df = create_df(spark, "g string, y int", [("a", 1)] * 75 + [("b", 0)] * 23)
    model = RateModel.fit(train_df, ["g"], "y")
    rates = dict(
        to_sorted_tuples(
            model.predict(
                create_df(spark, "g string", [("a",), ("new",), (None,)]), "p"
            )
        )
    )
    assert rates["new"] == rates[None] == 0.76
    assert rates["a"] == pytest.approx((75 + PRIOR_WEIGHT * 0.76) / (75 + PRIOR_WEIGHT))


def test_conversion_beats_training_rate_baseline_on_holdout(spark, sample):
    scored = jobs.referral_conversion_model(spark, sample).toPandas()
    outcomes = run_sql_definition("referral_conversions", sample).to_pandas()
    baseline_rate = outcomes.shipped[outcomes.referral_date < date(2020, 11, 1)].mean()
    assert len(scored) >= 1000
    error = mean_squared_error(scored.ship_probability, scored.shipped)
    assert error < 0.9 * mean_squared_error(baseline_rate, scored.shipped)


def test_conversion_scores_every_referral_in_period(spark, odd_data):
    scored = jobs.referral_conversion_model(spark, odd_data).toArrow()
    outcomes = to_sorted_tuples(run_sql_definition("referral_conversions", odd_data))
    assert [row[:4] for row in to_sorted_tuples(scored)] == [
        row for row in outcomes if day("01-01") <= row[1] <= day("04-30")
    ]
    assert all(0 <= p <= 1 for p in scored["ship_probability"].to_pylist())


def test_conversion_does_not_leak_data_after_referral_date(spark, data_root):
    statuses = clean_statuses(
        read_table(spark, str(data_root / "sf0.01"), "status_log")
    )
    is_future = F.expr("referral_date >= '2021-01-01' AND status_date > referral_date")
    masked_statuses = statuses.withColumn(
        "status", F.when(is_future, "LOST").otherwise(F.col("status"))
    )
    period = (date(2020, 11, 1), day("01-01"), day("04-30"))
    full_scores, masked_scores = (
        conversion.predict_conversion(log, *period)
        for log in (statuses, masked_statuses)
    )
    assert to_sorted_tuples(full_scores.drop("shipped")) == to_sorted_tuples(
        masked_scores.drop("shipped")
    )


def test_discontinuation_beats_constant_baseline_at_every_horizon(spark, sample):
    scored = jobs.therapy_duration_model(spark, sample).toPandas()
    assert len(scored) >= 3000
    for _, group in scored.groupby("horizon_days"):
        error = mean_squared_error(group.stop_probability, group.stopped)
        assert error < 0.95 * mean_squared_error(group.stopped.mean(), group.stopped)


def test_discontinuation_scores_every_start_with_nondecreasing_probabilities(
    spark, odd_data
):
    scored = jobs.therapy_duration_model(spark, odd_data).toArrow()
    assert_same_rows(
        scored.drop(["stop_probability"]), run_sql_definition("stop_outcomes", odd_data)
    )
    curves = np.array([row[-1] for row in to_sorted_tuples(scored)]).reshape(-1, 3)
    assert (curves >= 0).all() and (curves <= 1).all() and (np.diff(curves) >= 0).all()


def test_discontinuation_does_not_leak_data_after_start_date(spark, data_root):
    statuses = clean_statuses(read_table(spark, str(data_root / "sf0.1"), "status_log"))
    start = date(2020, 7, 1)
    scores = [
        to_sorted_tuples(
            discontinuation.predict_discontinuation(log, start, start).drop("stopped")
        )
        for log in (statuses, statuses.where(F.col("status_date") <= start))
    ]
    assert scores[0] and scores[0] == scores[1]


def test_forecast_beats_last_period_baseline(spark, sample):
    forecasts = (
        jobs.site_demand_forecast(spark, sample).drop("site").toPandas().astype(float)
    )
    assert len(forecasts) >= 200
    error = (forecasts.forecast_sold - forecasts.actual_sold).abs().sum()
    assert error < 0.9 * (forecasts.last_sold - forecasts.actual_sold).abs().sum()


def test_forecast_covers_every_active_site_without_data_leakage(spark, odd_data):
    inventory = get_valid_rows(read_table(spark, odd_data, "site_inventory"))
    forecasts = demand.forecast_demand(inventory, day("06-30")).toArrow()
    assert_same_rows(
        forecasts.drop(["forecast_sold"]),
        run_sql_definition("recent_site_sales", odd_data),
    )
    assert all(
        0 <= value < float("inf") for value in forecasts["forecast_sold"].to_pylist()
    )
    history_only_forecasts = demand.forecast_demand(
        inventory.where("inv_date <= '2021-06-02'"), day("06-30")
    )
    assert_same_rows(
        history_only_forecasts.drop("actual_sold"), forecasts.drop(["actual_sold"])
    )


def check_segments(result: pd.DataFrame, data_dir: str) -> float:
    """Verify totals and centroid distances, and return the single-cluster sum of squares."""
    purchases = (
        run_sql_definition("buyer_purchases", data_dir)
        .to_pandas()
        .astype({"qty": float})
    )
    quantities = purchases.pivot(
        index="entity_id", columns="product_id", values="qty"
    ).fillna(0)
    profiles = quantities.div(quantities.sum(axis=1), axis=0)
    result = result.set_index("entity_id").sort_index()
    assert list(result.index) == list(profiles.index)
    assert np.allclose(result.qty.astype(float), quantities.sum(axis=1))
    centroids = profiles.groupby(result.segment).transform("mean")
    assert np.allclose(
        result.squared_distance, ((profiles - centroids) ** 2).sum(axis=1)
    )
    return ((profiles - profiles.mean()) ** 2).to_numpy().sum()


def test_segments_explain_part_of_the_variance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = jobs.buyer_segments(spark, data_dir).toPandas()
    assert set(result.segment) == set(range(6))
    assert result.squared_distance.sum() < 0.9 * check_segments(result, data_dir)


@pytest.mark.parametrize("products", [1, 2, 3, 6])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, tables, products):
    sales = [
        {"entity_id": n, "product_id": n % products, "qty": n + 1} for n in range(18)
    ]
    excluded_sales = [{"entity_id": 99, "product_id": 0, "qty": -1}, {"qty": 1}]
    data_dir = tables(staged_sales=sales + excluded_sales)
    result = jobs.buyer_segments(spark, data_dir).toPandas()
    assert result.segment.nunique() == products
    check_segments(result, data_dir)
    assert result.squared_distance.sum() == 0


def test_hash_collisions_do_not_merge_products(spark, tables):
    colliding_products = (
        spark.range(50_000).where("pmod(hash(id), 4096) = 0").orderBy("id").take(2)
    )
    sales = [
        {"entity_id": n, "product_id": colliding_products[n % 2].id, "qty": 100}
        for n in range(8)
    ]
    sales += [{"entity_id": n, "product_id": -1, "qty": 1 + n} for n in range(8)]
    sales_df = read_table(spark, tables(staged_sales=sales), "staged_sales")
    result = segments.segment_buyers(sales_df, segments=2)
    assert (
        len(
            {
                (n % 2, segment)
                for n, segment in to_sorted_tuples(result, "entity_id", "segment")
            }
        )
        == 2
    )


def test_fewer_than_k_mixed_profiles_get_separate_segments(spark, tables):
    data_dir = tables(**EdgeCaseTables(seed=6, size=4).tables())
    result = jobs.buyer_segments(spark, data_dir).toPandas()
    assert result.squared_distance.sum() < 1e-12 * check_segments(result, data_dir)


def test_empty_sales_produce_no_segments(spark, tables):
    assert jobs.buyer_segments(spark, tables()).isEmpty()
