"""DuckDB SQL for the deterministic parts of the ML queries: model inputs and ground truth for evaluation."""

from tillhouse.queries.gold_sql import total
from tillhouse.queries.reports_sql import BOOKED, REVENUE

CUSTOMER_FEATURES = f"""{BOOKED}
    SELECT customer_id, DATE '2026-07-01' - max(order_date) AS recency_days, count(DISTINCT order_id) AS orders,
           {REVENUE} AS revenue
    FROM booked WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30'
    GROUP BY customer_id"""

FORECAST_ACTUALS = f"""{BOOKED},
    categories AS (
        SELECT category, {total("gross_revenue", "order_date >= DATE '2026-05-06'")}::DOUBLE / 28 AS baseline_revenue,
               DATE '2026-06-03' + unnest(range(28))::INTEGER AS order_date
        FROM booked WHERE category IS NOT NULL AND booked.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-02'
        GROUP BY category)
    SELECT category, order_date AS forecast_date, {REVENUE} AS actual_revenue, baseline_revenue
    FROM categories LEFT JOIN booked USING (category, order_date) GROUP BY category, order_date, baseline_revenue"""

SCORED_ORDERS = f"""{BOOKED}
    SELECT order_id, status = 'Returned' AS returned FROM stg_orders
    WHERE status IN ('Delivered', 'Returned') AND order_date >= DATE '2026-01-01'"""

PURCHASES = f"""{BOOKED}
    SELECT DISTINCT customer_id, product_id, order_date >= DATE '2026-01-01' AS held_out
    FROM booked WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""
