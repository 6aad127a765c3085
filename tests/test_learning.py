"""Tests for model quality on held-out data and for well-formed output on edge-case and empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import database, create_df, collect_rows, collect_values
from tillhouse.learning import forecast, recommendations, returns, segments
from tillhouse.model import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, Period
from tillhouse.queries import learning
from tillhouse.queries.dataset import Dataset
from tillhouse.queries.learning_sql import (
    CUSTOMER_FEATURES,
    FORECAST_ACTUALS,
    PURCHASES,
    SCORED_ORDERS,
)


def run_reference_sql(data_dir, sql: str) -> list[tuple]:
    return sorted(database(data_dir).sql(sql).fetchall())


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_segments_are_compact_and_use_every_cluster(spark, shop, sample_shop):
    segment_rows = collect_rows(learning.customer_segments(spark, str(shop)))
    assert [row[:-1] for row in segment_rows] == run_reference_sql(
        shop, CUSTOMER_FEATURES
    )
    if shop == sample_shop:
        features, labels = np.log1p(
            np.array([row[1:4] for row in segment_rows], float)
        ), np.array([row[4] for row in segment_rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(labels) == set(range(5))
        squared_distances = np.array(
            [
                ((features - features[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
                for cluster in range(5)
            ]
        )
        assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
        assert np.choose(labels, squared_distances).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, kinds):
    schema = "customer_id bigint, order_id bigint, order_date date, quantity bigint, gross_revenue decimal(14,2)"
    rows = [(key, key, date(2025, 1, 1), 1, Decimal(key % kinds)) for key in range(12)]
    segments_df = segments.customer_segments(
        create_df(spark, schema, rows), learning.SALES
    )
    assert len(set(collect_values(segments_df, "segment"))) == kinds


def _sum_absolute_errors(forecasts: list[tuple]) -> np.ndarray:
    """Return the sum of absolute errors for the baseline and for the forecast."""
    revenues = np.array([row[2:] for row in forecasts], float)
    return np.abs(revenues[:, 1:] - revenues[:, :1]).sum(axis=0)


def test_forecasts_cover_every_category_and_day(spark, shop):
    forecasts = collect_rows(learning.revenue_forecast(spark, str(shop)))
    assert [row[:4] for row in forecasts] == [
        (*row[:3], pytest.approx(row[3]))
        for row in run_reference_sql(shop, FORECAST_ACTUALS)
    ]
    assert all(0 <= row[4] < float("inf") for row in forecasts)


def test_forecasts_outperform_four_week_mean_baseline(spark, data_root):
    baseline_error, model_error = _sum_absolute_errors(
        collect_rows(learning.revenue_forecast(spark, str(data_root / "sf0.1")))
    )
    assert model_error < baseline_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    training_range = Period(date(2025, 1, 1), date(2025, 12, 31))
    days = [
        training_range.first + timedelta(offset)
        for offset in range(training_range.days + 28)
    ]
    rows = [("Toys", day, Decimal(300 if day.weekday() == 5 else 100)) for day in days]
    sales_df = create_df(
        spark, "category string, order_date date, gross_revenue decimal(14,2)", rows
    )
    forecasts = collect_rows(forecast.forecast_revenue(sales_df, training_range))
    baseline_error, model_error = _sum_absolute_errors(forecasts)
    assert model_error < 0.1 * baseline_error
    forecasts_without_holdout = collect_rows(
        forecast.forecast_revenue(
            sales_df.filter(F.col("order_date") <= training_range.last), training_range
        )
    )
    assert [row[4] for row in forecasts_without_holdout] == pytest.approx(
        [row[4] for row in forecasts]
    )


def test_return_risk_ranks_held_out_orders_and_is_calibrated(spark, shop, sample_shop):
    predictions = collect_rows(learning.order_return_risk(spark, str(shop)))
    assert [row[:2] for row in predictions] == run_reference_sql(shop, SCORED_ORDERS)
    is_returned = np.array([row[1] for row in predictions], bool)
    risk = np.array([row[2] for row in predictions])
    assert ((0 <= risk) & (risk <= 1)).all()
    if shop == sample_shop:
        assert (
            np.sign(risk[is_returned, None] - risk[~is_returned]).mean() + 1
        ) / 2 >= 0.65
        assert abs(risk.mean() - is_returned.mean()) <= 0.03


def test_return_risk_has_no_label_leakage(spark, odd_shop):
    orders_df, *related_dfs = map(
        Dataset(spark, str(odd_shop)).silver, (ORDERS, ORDER_ITEMS, PRODUCTS, PAYMENTS)
    )
    is_scored = (F.col("order_date") >= learning.HELD_OUT_FROM) & F.col("status").isin(
        "Delivered", "Returned"
    )
    opposite_status = F.when(F.col("status") == "Returned", "Delivered").otherwise(
        "Returned"
    )
    flipped_status = F.when(is_scored, opposite_status).otherwise(F.col("status"))
    original_risk, flipped_risk = (
        dict(
            collect_rows(
                returns.predict_return_risk(df, *related_dfs, learning.HELD_OUT_FROM),
                "order_id",
                "risk",
            )
        )
        for df in (orders_df, orders_df.withColumn("status", flipped_status))
    )
    assert original_risk
    assert flipped_risk == pytest.approx(original_risk, abs=1e-4)


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, shop, sample_shop
):
    training_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(list)
    for customer, product, is_holdout in run_reference_sql(shop, PURCHASES):
        (holdout_purchases if is_holdout else training_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in training_purchases.values() for product in products
    )
    for customer, rank, product, score in collect_rows(
        learning.product_recommendations(spark, str(shop))
    ):
        recommended[customer].append((-score, product))
        assert rank == len(recommended[customer])

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = Counter()
    assert recommended.keys() <= training_purchases.keys()
    for customer, purchased in training_purchases.items():
        baseline_products = set(
            islice(
                (product for product in best_sellers if product not in purchased), 10
            )
        )
        products = {product for _, product in recommended[customer]}
        assert len(products) == len(recommended[customer]) == len(baseline_products)
        assert products <= buyer_counts.keys() - purchased
        assert recommended[customer] == sorted(recommended[customer])
        hits.update(
            model=bool(products & holdout_purchases[customer]),
            popular=bool(baseline_products & holdout_purchases[customer]),
        )
    if shop == sample_shop:
        assert hits["model"] > hits["popular"]


def test_recommends_remaining_products_when_customer_purchased_nearly_all(spark):
    rows = [(1, product) for product in range(2500)] + [(2, 0), (2, 2500), (2, 2501)]
    recommendations_df = recommendations.recommend_products(
        create_df(spark, "customer_id bigint, product_id bigint", rows), iterations=1
    )
    assert collect_values(
        recommendations_df.filter(F.col("customer_id") == 1), "product_id"
    ) == [2500, 2501]
