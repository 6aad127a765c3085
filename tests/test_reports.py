"""Tests for reports against hand-computed results on small synthetic inputs, focusing on nulls, ties and zeros."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, make_event_json, create_df, messages, collect_rows
from tillhouse.functions.times import HOUR, utc
from tillhouse.model import (
    CUSTOMERS,
    ENTITIES,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    Period,
)
from tillhouse.operators.frames import from_values
from tillhouse.plans import (
    customers,
    gold,
    history,
    marketing,
    orders,
    reconciliation,
    sales,
)
from tillhouse.plans.constraints import count_constraint_violations
from tillhouse.streaming import monitoring
from tillhouse.streaming.windows import REVENUE_COLUMNS, detect_revenue_anomalies

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
LATER = date(2027, 1, 5)
MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))

LINE_COLUMNS = {
    **dict.fromkeys(("order_id", "customer_id", "product_id", "quantity"), "bigint"),
    **dict.fromkeys(
        ("gross_revenue", "supplier_cost", "gross_profit"), "decimal(14,2)"
    ),
    **{"order_date": "date", "status": "string", "supplier_name": "string"},
}


def table(spark, schema, *rows: tuple):
    """Create a DataFrame from literals cast to the schema, filling omitted trailing columns with nulls."""
    return from_values(
        spark, schema, [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    )


@pytest.fixture(scope="module")
def lines(spark):
    """Products 1 and 2 tie at 30 in revenue. Product 3 and customer 9 are orphan keys; the last row has null revenue and date."""
    return table(
        spark,
        LINE_COLUMNS,
        (1, 1, 1, 2, 20, 4, 12, JANUARY, "Delivered", "Acme"),
        (1, 1, 2, 1, 10, None, None, JANUARY, "Delivered", None),
        (2, 2, 2, 2, 20, None, None, FEBRUARY, "Returned", None),
        (3, 2, 1, 1, 10, 4, 6, LATER, "Delivered", "Acme"),
        (4, 9, 3, 5, 0, 1, -5, FEBRUARY, None, "Zeta"),
        (5, None, 3, 1, None, 1, None, None, None, "Zeta"),
    )


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "Kite", "Toys"), (2, "Map", "Books")]
    return create_df(
        spark, "product_id long, product_name string, category string", rows
    )


@pytest.fixture(scope="module")
def buyers(spark):
    return create_df(
        spark,
        "customer_id long, customer_name string, city string",
        [(1, "Ana", "Porto"), (2, "Bo", "Faro")],
    )


def test_kpis_and_revenue_by_status(lines):
    assert collect_rows(sales.kpis(lines)) == [(6, 5, 3, 12, 60, 18, 13)]
    assert collect_rows(sales.kpis(lines.limit(0))) == [(0,) * 7]
    expected_by_status = [
        (None, 2, 2, 6, 0),
        ("Delivered", 2, 3, 4, 40),
        ("Returned", 1, 1, 2, 20),
    ]
    assert collect_rows(sales.revenue_by_status(lines)) == expected_by_status


def test_trends_without_date_range_include_all_dated_sales(lines):
    expected_quarters = [(2025, 1, 3, 50, None, None), (2027, 1, 1, 10, None, None)]
    assert (
        collect_rows(sales.revenue_trend(lines, "quarter", None)) == expected_quarters
    )
    assert (
        collect_rows(sales.revenue_trend(lines, "quarter", Period(LATER, LATER)))
        == expected_quarters[1:]
    )
    expected_months = [
        (JANUARY, 1, 0, 30, 0),
        (FEBRUARY, 2, 0, 20, 0),
        (date(2027, 1, 1), 0, 1, 0, 10),
    ]
    assert collect_rows(customers.new_vs_returning_customers(lines)) == expected_months


def test_daily_revenue_zero_fills_missing_days_and_resets_ytd(lines):
    daily_rows = collect_rows(
        sales.daily_revenue(lines, Period(JANUARY, date(2026, 1, 1)))
    )
    expected = {
        0: (30, 30, 30),
        6: (0, 30, 30),
        7: (0, 0, 30),
        31: (20, 20, 50),
        365: (0, 0, 0),
    }
    assert {
        day_offset: daily_rows[day_offset][-3:] for day_offset in expected
    } == expected


def test_unknown_products_are_grouped_under_null_category(lines, products):
    expected = [(None, 1, 6, 0, 0.0), ("Books", 1, 3, 30, 0.5), ("Toys", 1, 3, 30, 0.5)]
    assert collect_rows(sales.revenue_by_category(lines, products)) == expected
    assert collect_rows(
        sales.revenue_by_category(lines.filter("product_id = 3"), products)
    ) == [(None, 1, 6, 0, None)]
    assert collect_rows(sales.return_rates(lines, products)) == [
        ("Books", 3, 2, 30, 20, 2 / 3),
        ("Toys", 3, 0, 30, 0, 0.0),
    ]


def test_customer_performance_keeps_orphan_keys_and_drops_null_keys(lines, buyers):
    assert collect_rows(sales.customer_performance(lines, buyers)) == [
        (1, "Ana", "Porto", 1, 3, 30, JANUARY, JANUARY, 30.0),
        (2, "Bo", "Faro", 2, 3, 30, FEBRUARY, LATER, 15.0),
        (9, None, None, 1, 5, 0, FEBRUARY, FEBRUARY, 0.0),
    ]


def test_supplier_margin_is_null_without_costed_revenue(lines):
    assert collect_rows(sales.supplier_profitability(lines)) == [
        (None, 1, 30, 0, 0, 0, None),
        ("Acme", 1, 30, 30, 12, 18, 60.0),
        ("Zeta", 1, 0, 0, 6, -6, None),
    ]


def test_rankings_break_ties_by_ascending_id_or_name(lines, products, buyers):
    expected_top_products = [
        (1, 1, "Kite", "Toys", 3, 30),
        (2, 2, "Map", "Books", 3, 30),
        (3, 3, None, None, 6, 0),
    ]
    assert collect_rows(sales.top_products(lines, products)) == expected_top_products
    assert collect_rows(sales.top_cities(lines, buyers, 1)) == [(1, "Faro", 1, 2, 30)]
    expected_per_city = [
        ("Faro", 1, 2, "Map", 20, 2 / 3),
        ("Porto", 1, 1, "Kite", 20, 2 / 3),
    ]
    assert (
        collect_rows(sales.top_products_per_city(lines, products, buyers, 1))
        == expected_per_city
    )
    assert collect_rows(sales.revenue_concentration(lines)) == [
        (1, 1, 30, 30, 0.5),
        (2, 2, 30, 60, 1.0),
        (3, 3, 0, 60, 1.0),
    ]


def test_sales_cube_counts_multi_category_orders_once(lines, products, buyers):
    cube_df = sales.sales_cube(lines, products, buyers).filter("rolled_up IN (5, 7)")
    assert collect_rows(
        cube_df, "rolled_up", "category", "orders", "revenue", "profit"
    ) == [
        (5, None, 2, 0, -5),
        (5, "Books", 2, 30, 0),
        (5, "Toys", 2, 30, 18),
        (7, None, 5, 60, 13),
    ]


def test_marketing_metrics(spark, lines):
    spend_df = table(
        spark,
        MARKETING_SPEND.columns,
        *[(JANUARY, "Search", "a", 6, 4)] * 2,
        (JANUARY, "Search", "b", 3, None),
        (JANUARY, "Search", None, None, 100),
        (MAY, "Mail", "c", -2, 0),
        (None, None),
    )
    assert collect_rows(marketing.channel_efficiency(spend_df)) == [
        (None, None, 0, 0, 0, None),
        (JANUARY, "Search", 2, 15, 108, 1.5),
        (MAY, "Mail", 1, -2, 0, None),
    ]
    expected_daily = [
        (JANUARY, 1, 30, 15, 2.0),
        (FEBRUARY, 2, 20, 0, None),
        (MAY, 0, 0, -2, None),
    ]
    assert (
        collect_rows(marketing.daily_spend_vs_revenue(lines, spend_df))
        == expected_daily
    )


def test_profit_reconciles_only_when_every_line_has_a_cost(lines):
    assert collect_rows(reconciliation.reconcile_profit(lines)) == [
        (6, 4, False, 60, 18, 13, 29)
    ]
    assert collect_rows(
        reconciliation.reconcile_profit(lines.filter("product_id = 1"))
    ) == [(2, 2, True, 30, 12, 18, 0)]


def test_compare_runs_flags_mismatched_metrics(lines):
    assert collect_rows(
        reconciliation.compare_runs(lines, lines.filter("order_id <> 2"))
    ) == [
        ("gross_revenue", 60, 40, False),
        ("row_count", 6, 5, False),
        ("supplier_cost", 18, 18, True),
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    """Return orders and payments covering a split payment, cancellation, null amount, underpayment and overpayment."""
    orders_df = table(
        spark,
        ORDERS.columns,
        (1, 1, JUNE, "Delivered", 30),
        (2, 1, JULY, "Cancelled", 10),
        (3, 2, None, None, None),
        (4, 1, JUNE, "Placed", 10),
        (5, 2, MAY, "Returned", 0),
    )
    paid_at = utc(2026, 6, 30, 23, 59)
    payment_rows = [
        (1, 1, 10, "UPI", paid_at),
        (2, 1, 20, "COD", paid_at),
        (3, 4, 4, "UPI", paid_at),
        (4, 5, 6, "UPI", paid_at),
    ]
    return orders_df, table(spark, PAYMENTS.columns, *payment_rows, (5, 99, 0, "UPI"))


def test_order_reconciliation_receivables_and_payment_mix(spark, ledger):
    orders_df, payments_df = ledger
    items_df = table(
        spark, ORDER_ITEMS.columns, (1, 1, 1, 2, 10), (2, 1, 2, 1, 10), (3, 2, 1, 1, 9)
    )
    assert [
        row[3:]
        for row in collect_rows(
            reconciliation.reconcile_orders(orders_df, items_df, payments_df)
        )
    ] == [
        (30, 30, True, True),
        (9, 0, False, True),
        (0, 0, False, False),
        (0, 4, False, False),
        (0, 6, True, False),
    ]
    assert collect_rows(orders.receivables(orders_df, payments_df, JULY)) == [
        ("Placed", "8-30 days", 1, 1, 6)
    ]
    assert collect_rows(orders.receivables(orders_df, payments_df, MAY)) == [
        ("Placed", None, 1, 1, 6)
    ]
    expected_mix = [
        (None, "UPI", 1, 0, 0, None),
        (JUNE, "COD", 1, 20, 0, 0.5),
        (JUNE, "UPI", 3, 20, 6, 0.5),
    ]
    assert (
        collect_rows(orders.payment_method_mix(payments_df, orders_df)) == expected_mix
    )


def test_retention_excludes_cancelled_and_pre_signup_orders(spark, ledger):
    rows = [(1, MAY), (3, date(2026, 5, 31)), (2, JUNE), (4, None)]
    signups_df = create_df(spark, "customer_id long, signup_date date", rows)
    assert collect_rows(customers.cohort_retention(signups_df, ledger[0])) == [
        (MAY, 1, 2, 1, 2, 0.5)
    ]


def test_counts_violations_per_source_constraint(spark):
    now = utc(2026, 5, 1)
    rows_by_table = {
        "customers": [
            (1, "Ana", "A@x ", "Porto", MAY, now),
            (2, "Bo", "a@x", "Faro", MAY, now),
        ],
        "products": [(1, "Kite", "Toys", 0, now), (1, "Kite", "Toys", -1, now)],
        "orders": [
            (1, 7, MAY, "placed", 5, now, now),
            (None, None, MAY, None, 5, now, now),
        ],
        "order_items": [(1, 1, 1, 0, 5, now), (2, 8, 9, 1, 5, now)],
        "payments": [(1, 1, 5, "UPI", now, now)],
    }
    landed_tables = {
        name: table(
            spark,
            entity.landed_columns,
            *((*row, None, MAY) for row in rows_by_table[name]),
        )
        for name, entity in ENTITIES.items()
    }
    assert collect_rows(
        count_constraint_violations(landed_tables).filter("violations > 0")
    ) == [
        ("customers", "unique_email", 2),
        ("order_items", "order_exists", 1),
        ("order_items", "product_exists", 1),
        ("order_items", "quantity_range", 1),
        ("orders", "customer_exists", 1),
        ("orders", "listed_value", 1),
        ("orders", "not_null", 1),
        ("orders", "primary_key", 1),
        ("products", "price_range", 1),
        ("products", "primary_key", 2),
    ]


@pytest.fixture(scope="module")
def versions(spark):
    april, mid_may = utc(2026, 4, 2), utc(2026, 5, 15)
    snapshots = {
        1: [("Porto", april, MAY), ("Faro", april, JUNE), ("faro ", mid_may, JULY)],
        2: [("Porto", april, MAY), ("Braga", mid_may, JUNE)],
        3: [(None, None, MAY), (None, None, JULY)],
    }
    rows = [
        (key, "Ana", None, city, None, updated_at, None, load_date)
        for key in snapshots
        for city, updated_at, load_date in snapshots[key]
    ]
    return history.build_customer_history(
        create_df(spark, CUSTOMERS.landed_columns, rows)
    )


def test_customer_history_opens_version_on_change_and_closes_on_delete(versions):
    april, mid_may, may, june, july = (
        utc(2026, *month_day) for month_day in ((4, 2), (5, 15), (5, 1), (6, 1), (7, 1))
    )
    assert collect_rows(
        versions,
        "customer_id",
        "version",
        "city",
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (1, 1, "Porto", april, june, False),
        (1, 2, "Faro", june, None, True),
        (2, 1, "Porto", april, mid_may, False),
        (2, 2, "Braga", mid_may, july, False),
        (3, 1, None, may, june, False),
        (3, 2, None, july, None, True),
    ]


def test_sales_join_to_latest_customer_version_as_of_order_time(spark, versions):
    cases = [
        ((2, JANUARY, None), (1, "Porto", False)),
        ((2, JULY, utc(2026, 5, 14, 23, 59)), (1, "Porto", True)),
        ((2, None, utc(2026, 5, 15)), (2, "Braga", True)),
        ((2, JULY, None), (2, "Braga", False)),
        ((2, None, None), (None, None, False)),
        ((7, MAY, None), (None, None, False)),
        ((None, MAY, None), (None, None, False)),
    ]
    order_rows = [
        (key, customer_id, order_date, None, None, created_at)
        for key, ((customer_id, order_date, created_at), _) in enumerate(cases)
    ]
    items_df = create_df(
        spark,
        ORDER_ITEMS.columns,
        [(key, key, 1, 1, Decimal(1)) for key in range(len(cases) + 1)],
    )
    joined_df = history.join_sales_to_customer_versions(
        items_df, create_df(spark, ORDERS.columns, order_rows), versions
    )
    assert [row[-3:] for row in collect_rows(joined_df)] == [
        expected for _, expected in cases
    ]


def test_fulfilment_times_count_orders_with_null_updated_at(spark):
    created_at = utc(2026, 5, 1)
    rows = [
        (1, 1, MAY, "Shipped", None, created_at, created_at + 2 * HOUR),
        (2, 1, MAY, "Shipped", None, created_at, None),
    ]
    assert collect_rows(
        history.compute_fulfilment_times(create_df(spark, ORDERS.landed_columns, rows))
    ) == [(MAY, 2, 1, 2.0, 0, None)]


def test_delivery_audit_and_freshness_use_only_received_messages(spark):
    sent_df = messages(
        spark,
        make_event_json("a", "11:50"),
        "lost",
        make_event_json("b", "11:00"),
        make_event_json("b", "11:00"),
        "ping",
    )
    received_df = sent_df.filter("msg_offset <> 1")
    assert collect_rows(monitoring.audit_delivery(received_df)) == [
        ("orders", 0, 4, 0, 4, 1, 1, 1, 2, 3_600_000)
    ]
    freshness_df = monitoring.compute_freshness_history(
        received_df, at("11:00"), at("14:00")
    )
    assert [row[1:] for row in collect_rows(freshness_df)] == [
        (0, False),
        (2, True),
        (2, True),
        (0, False),
    ]


def test_revenue_anomaly_requires_more_than_double_or_less_than_half(spark):
    revenue_by_hour = {
        "08:00": 10.0,
        "09:00": 20.0,
        "10:00": 10.0,
        "11:00": 20.5,
        "13:00": 99.0,
        "14:00": None,
    }
    windows_df = create_df(
        spark,
        REVENUE_COLUMNS,
        [
            (at(start_time), None, 1, amount)
            for start_time, amount in revenue_by_hour.items()
        ],
    )
    assert collect_rows(detect_revenue_anomalies(windows_df, HOUR)) == [
        (at("11:00"), "spike", 20.5, 10),
        (at("12:00"), "drop", 0, 20.5),
        (at("14:00"), "drop", 0, 99),
    ]
