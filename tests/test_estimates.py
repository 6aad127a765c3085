"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import database, collect_rows
from tillhouse.plans.orders import QUANTILES
from tillhouse.queries import reports, streams
from tillhouse.queries.reports_sql import EXACT_ACTIVE_CUSTOMERS, MONTHLY_ORDER_AMOUNTS
from tillhouse.queries.streams_sql import PLACEMENTS_BY_PRODUCT


@pytest.fixture(params=["sf0.1", "odd_shop"])
def shop(request, data_root, odd_shop):
    return odd_shop if request.param == "odd_shop" else data_root / request.param


def test_approx_active_customers_are_within_five_percent(spark, shop):
    exact_rows = sorted(database(shop).sql(EXACT_ACTIVE_CUSTOMERS).fetchall())
    expected = [
        (day, order_count, pytest.approx(customer_count, rel=0.05, abs=2))
        for day, order_count, customer_count in exact_rows
    ]
    assert collect_rows(reports.approx_active_customers(spark, str(shop))) == expected


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, shop):
    amounts_by_month = dict(database(shop).sql(MONTHLY_ORDER_AMOUNTS).fetchall())
    for month, order_count, max_amount, *estimates in collect_rows(
        reports.approx_order_value_quantiles(spark, str(shop))
    ):
        amounts = amounts_by_month.pop(month)
        assert (order_count, max_amount, estimates) == (
            len(amounts),
            amounts[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * order_count
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * order_count
    assert not amounts_by_month


def test_approx_top_products_finds_heavy_hitters_within_count_tolerance(spark, shop):
    exact_counts = dict(database(shop).sql(PLACEMENTS_BY_PRODUCT).fetchall())
    expected_total = sum(exact_counts.values())
    actual = collect_rows(streams.approx_stream_top_products(spark, str(shop)))
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.005 * expected_total
    } <= {row[0] for row in actual}
    for product_id, estimate, total in actual:
        assert total == expected_total
        assert exact_counts[product_id] >= 0.004 * expected_total
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * expected_total
