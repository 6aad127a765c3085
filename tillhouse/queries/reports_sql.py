"""DuckDB SQL for the report queries, run against views named after the dataset's tables."""

from tillhouse.queries.gold_sql import COST, STAR, total
from tillhouse.queries.silver_sql import RECOVERED_TABLES

REVENUE = total("gross_revenue")
_IN_CALENDAR = "BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'"

BOOKED = f"""{STAR},
    booked_orders AS (SELECT * FROM stg_orders WHERE status IS DISTINCT FROM 'Cancelled'),
    booked AS (
        SELECT f.*, product_name, category, customer_name, city
        FROM fact_sales f LEFT JOIN stg_products USING (product_id) LEFT JOIN stg_customers USING (customer_id)
        WHERE status IS DISTINCT FROM 'Cancelled')"""

SALES_KPIS = f"""{BOOKED}
    SELECT count(*) AS fact_rows, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
           COALESCE(sum(quantity), 0)::BIGINT AS units, {REVENUE} AS revenue, {COST} AS cost,
           {total("gross_profit")} AS profit
    FROM booked"""


def _revenue_trend_sql(grain: str, months_per_period: int, date_filter: str) -> str:
    return f"""{BOOKED},
    periods AS (
        SELECT date_trunc('{grain}', order_date) AS start, count(DISTINCT order_id) AS orders, {REVENUE} AS revenue
        FROM booked WHERE order_date {date_filter} GROUP BY 1)
    SELECT year(n.start)::INTEGER AS year, {grain}(n.start)::INTEGER AS {grain}, n.orders, n.revenue,
           o.revenue AS previous_revenue, 100 * (n.revenue - o.revenue)::DOUBLE / NULLIF(o.revenue, 0) AS change_pct
    FROM periods n LEFT JOIN periods o ON o.start + INTERVAL {months_per_period} MONTH = n.start"""


REVENUE_TREND = _revenue_trend_sql("month", 1, _IN_CALENDAR)
QUARTERLY_REVENUE_TREND = _revenue_trend_sql("quarter", 3, "IS NOT NULL")

CALENDAR_DAILY_REVENUE = f"""{BOOKED},
    days AS (SELECT d.*, {REVENUE} AS revenue FROM dim_date d LEFT JOIN booked ON order_date = date_day GROUP BY ALL)
    SELECT *, sum(revenue) OVER (ORDER BY date_day ROWS 6 PRECEDING) AS revenue_7d,
           sum(revenue) OVER (PARTITION BY year ORDER BY date_day) AS revenue_ytd
    FROM days"""

REVENUE_BY_CATEGORY = f"""{BOOKED}
    SELECT category, count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units, {REVENUE} AS revenue,
           revenue::DOUBLE / NULLIF((SELECT {REVENUE} FROM booked), 0) AS revenue_share
    FROM booked GROUP BY category"""

REVENUE_BY_STATUS = f"""{STAR}
    SELECT status, count(DISTINCT order_id) AS orders, count(*) AS fact_rows, sum(quantity)::BIGINT AS units,
           {REVENUE} AS revenue
    FROM fact_sales GROUP BY status"""

RETURN_RATE_BY_CATEGORY = f"""{BOOKED}
    SELECT category, sum(quantity)::BIGINT AS units,
           COALESCE(sum(quantity) FILTER (WHERE status = 'Returned'), 0)::BIGINT AS returned_units,
           {REVENUE} AS revenue, {total("gross_revenue", "status = 'Returned'")} AS returned_revenue,
           returned_units / units AS return_rate
    FROM (SELECT DISTINCT ON (order_item_id) * FROM booked)
    WHERE status IN ('Delivered', 'Returned') GROUP BY category"""

NEW_VS_RETURNING_REVENUE = f"""{BOOKED},
    dated AS (
        SELECT *, date_trunc('month', order_date)::DATE AS order_month,
               order_month <= min(order_date) OVER (PARTITION BY customer_id) AS is_new
        FROM booked WHERE customer_id IS NOT NULL)
    SELECT order_month, count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
           count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
           {total("gross_revenue", "is_new")} AS new_revenue,
           {total("gross_revenue", "NOT is_new")} AS returning_revenue
    FROM dated WHERE order_date IS NOT NULL GROUP BY order_month"""

CUSTOMER_PERFORMANCE = f"""{BOOKED}
    SELECT customer_id, customer_name, city, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           {REVENUE} AS revenue, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           revenue::DOUBLE / count(DISTINCT order_id) AS average_order_value
    FROM booked WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_name, city"""

SUPPLIER_PROFITABILITY = f"""{STAR}
    SELECT supplier_name, count(DISTINCT product_id) AS products, {REVENUE} AS revenue,
           {total("gross_revenue", "supplier_cost IS NOT NULL")} AS costed_revenue, {COST} AS cost,
           costed_revenue - cost AS profit, 100 * profit::DOUBLE / NULLIF(costed_revenue, 0) AS margin_pct
    FROM sales_enriched WHERE status IS DISTINCT FROM 'Cancelled' GROUP BY supplier_name"""

_TOP_PRODUCTS = f"""
    SELECT (row_number() OVER (ORDER BY {REVENUE} DESC, product_id))::INTEGER AS place, product_id, product_name,
           category, sum(quantity)::BIGINT AS units, {REVENUE} AS revenue
    FROM booked GROUP BY product_id, product_name, category QUALIFY place <= 10"""

_TOP_CITIES = f"""
    SELECT (row_number() OVER (ORDER BY {REVENUE} DESC, city))::INTEGER AS place, city,
           count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders, {REVENUE} AS revenue
    FROM booked WHERE city IS NOT NULL GROUP BY city QUALIFY place <= 10"""

TOP_PRODUCTS = BOOKED + _TOP_PRODUCTS
TOP_CITIES = BOOKED + _TOP_CITIES

DASHBOARD_REFRESH = f"""{BOOKED}
    SELECT 'total' AS panel, 'all' AS label, {REVENUE} AS revenue, NULL::INTEGER AS place FROM booked
    UNION ALL
    SELECT 'month', strftime(order_date, '%Y-%m'), {REVENUE}, NULL
    FROM booked WHERE order_date {_IN_CALENDAR} GROUP BY 2
    UNION ALL SELECT 'category', category, {REVENUE}, NULL FROM booked GROUP BY category
    UNION ALL SELECT 'product', product_id::VARCHAR, revenue, place FROM ({_TOP_PRODUCTS})
    UNION ALL SELECT 'city', city, revenue, place FROM ({_TOP_CITIES})"""

TOP_PRODUCTS_PER_CITY = f"""{BOOKED}
    SELECT city, (row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_id))::INTEGER AS place,
           product_id, product_name, revenue,
           revenue::DOUBLE / NULLIF(sum(revenue) OVER (PARTITION BY city), 0) AS city_share
    FROM (SELECT city, product_id, product_name, {REVENUE} AS revenue FROM booked WHERE city IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 10"""

PRODUCT_REVENUE_CONCENTRATION = f"""{BOOKED}
    SELECT product_id, row_number() OVER ranked AS place, revenue, sum(revenue) OVER ranked AS running_revenue,
           running_revenue::DOUBLE / NULLIF(sum(revenue) OVER (), 0) AS running_share
    FROM (SELECT product_id, {REVENUE} AS revenue FROM booked GROUP BY product_id)
    WINDOW ranked AS (ORDER BY revenue DESC, product_id)"""

SALES_CUBE = f"""{BOOKED}
    SELECT grouping(order_month, category, city)::INTEGER AS rolled_up, order_month, category, city,
           count(DISTINCT order_id) AS orders, {REVENUE} AS revenue, {total("gross_profit")} AS profit
    FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM booked)
    GROUP BY CUBE (order_month, category, city) HAVING count(*) > 0"""

MARKETING_CHANNEL_EFFICIENCY = f"""{STAR}
    SELECT date_trunc('month', spend_date)::DATE AS spend_month, channel, count(DISTINCT campaign) AS campaigns,
           {total("spend_amount")} AS spend, COALESCE(sum(clicks), 0)::BIGINT AS total_clicks,
           (sum(spend_amount) FILTER (WHERE clicks IS NOT NULL))::DOUBLE
               / NULLIF(sum(clicks) FILTER (WHERE spend_amount IS NOT NULL), 0) AS cost_per_click
    FROM stg_marketing_spend GROUP BY 1, 2"""

MARKETING_SPEND_VS_REVENUE = f"""{BOOKED}
    SELECT date_day, count(DISTINCT order_id) AS orders, {REVENUE} AS revenue, {total("spend_amount")} AS spend,
           CASE WHEN spend > 0 THEN revenue::DOUBLE / spend END AS revenue_per_spend
    FROM (
        SELECT order_date AS date_day, order_id, gross_revenue FROM booked
        UNION ALL BY NAME SELECT spend_date AS date_day, spend_amount FROM stg_marketing_spend)
    WHERE date_day {_IN_CALENDAR} GROUP BY date_day"""

PAYMENT_METHOD_MIX = f"""{STAR}
    SELECT *, amount::DOUBLE / NULLIF(sum(amount) OVER (PARTITION BY paid_month), 0) AS month_share
    FROM (
        SELECT date_trunc('month', paid_at)::DATE AS paid_month, method, count(*) AS payments,
               {total("p.amount")} AS amount,
               {total("p.amount", "status IN ('Cancelled', 'Returned')")} AS reversed_amount
        FROM stg_payments p LEFT JOIN stg_orders USING (order_id) GROUP BY 1, 2)"""

RECEIVABLES_AGING = f"""{STAR}
    SELECT status,
           CASE WHEN age > 90 THEN 'older' WHEN age > 30 THEN '31-90 days' WHEN age > 7 THEN '8-30 days'
                WHEN age >= 0 THEN '0-7 days' END AS age_band,
           count(*) AS orders, count(*) FILTER (WHERE paid > 0) AS partly_paid,
           {total("order_amount - paid")} AS outstanding
    FROM (
        SELECT *, DATE '2026-07-01' - order_date AS age,
               (SELECT {total("amount")} FROM stg_payments p WHERE p.order_id = o.order_id) AS paid
        FROM stg_orders o WHERE COALESCE(status NOT IN ('Cancelled', 'Returned'), true))
    WHERE order_amount > paid GROUP BY status, age_band"""

CUSTOMER_COHORT_RETENTION = f"""{BOOKED},
    members AS (
        SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
        FROM stg_customers WHERE signup_date IS NOT NULL)
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
           active_customers / cohort_size AS retention
    FROM members JOIN booked_orders USING (customer_id)
    WHERE order_date {_IN_CALENDAR} AND order_date >= cohort_month GROUP BY 1, 2, 3"""

_BASKETS = f"""{BOOKED},
    baskets AS (SELECT DISTINCT order_id, product_id FROM stg_order_items JOIN booked_orders USING (order_id)),
    pairs AS MATERIALIZED (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared
        FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_BASKETS},
    supports AS (SELECT product_id, count(*) AS support FROM baskets GROUP BY product_id)
    SELECT product_a, product_b, shared AS baskets_both, a.support AS baskets_a, b.support AS baskets_b,
           (SELECT count(DISTINCT order_id) FROM baskets) * shared / (a.support * b.support) AS lift
    FROM pairs JOIN supports a ON a.product_id = product_a JOIN supports b ON b.product_id = product_b
    WHERE product_a < product_b AND shared >= 3"""

_RANK_ITERATIONS = ",".join(
    f"""
    scores_{iteration + 1} AS MATERIALIZED (
        SELECT product_a AS product_id, count(*) AS partners, sum(shared)::BIGINT AS total_weight,
               0.15 + 0.85 * sum(s.score * shared / s.total_weight) AS score
        FROM pairs JOIN scores_{iteration} s ON s.product_id = product_b GROUP BY product_a)"""
    for iteration in range(20)
)

PRODUCT_COPURCHASE_RANK = f"""{_BASKETS},
    scores_0 AS (
        SELECT product_a AS product_id, sum(shared) AS total_weight, 1::DOUBLE AS score FROM pairs GROUP BY product_a),
    {_RANK_ITERATIONS}
    SELECT * FROM scores_20"""

DUPLICATE_CUSTOMER_CLUSTERS = f"""
    WITH RECURSIVE held AS (
        {RECOVERED_TABLES}
        SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM r_customers WHERE customer_id IS NOT NULL),
    links AS (
        SELECT a.customer_id AS one, b.customer_id AS other FROM held a JOIN held b USING (email) WHERE email <> ''),
    reached (customer_id, other) AS (
        SELECT customer_id, customer_id FROM held
        UNION SELECT customer_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id"""

# Exact counts for validating the sketch-based estimates from ``approx_active_customers``.
EXACT_ACTIVE_CUSTOMERS = f"""{BOOKED}
    SELECT date_day, count(*) AS orders_30d, count(DISTINCT customer_id) AS customers_30d
    FROM dim_date JOIN booked_orders ON order_date BETWEEN date_day - 29 AND date_day
    WHERE customer_id IS NOT NULL AND order_date {_IN_CALENDAR} GROUP BY date_day"""

# Sorted order amounts per month for validating the estimates from ``approx_order_value_quantiles``.
MONTHLY_ORDER_AMOUNTS = f"""{BOOKED}
    SELECT date_trunc('month', order_date)::DATE AS order_month, list(order_amount ORDER BY order_amount) AS amounts
    FROM booked_orders WHERE order_date IS NOT NULL AND order_amount >= 0 GROUP BY 1"""
