"""DuckDB SQL for the star schema and its quality checks, run against views named after the dataset's tables."""

from tillhouse.queries import silver_sql


def total(amount: str, condition: str = "true") -> str:
    """Return a SQL expression that sums the non-null amounts matching ``condition``, defaulting to 0."""
    return f"COALESCE(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(38, 2)"


def star_schema_ctes(
    items: str = silver_sql.SILVER_ORDER_ITEMS,
    orders: str = silver_sql.SILVER_ORDERS,
    payments: str = silver_sql.SILVER_PAYMENTS,
) -> str:
    """Return a WITH clause defining the 13 models. Margin is computed in integer cents to keep it exact."""
    return f"""
    WITH stg_customers AS ({silver_sql.SILVER_CUSTOMERS}),
    stg_products AS ({silver_sql.SILVER_PRODUCTS}),
    stg_orders AS ({orders}),
    stg_order_items AS ({items}),
    stg_payments AS ({payments}),
    stg_marketing_spend AS ({silver_sql.SILVER_MARKETING_SPEND}),
    stg_supplier_price_list AS ({silver_sql.SILVER_SUPPLIER_PRICES}),
    sales_enriched AS (
        SELECT order_item_id, order_id, customer_id, i.product_id, order_date, status, quantity, item_price,
               TRY_CAST(quantity::DECIMAL(20, 0) * item_price AS DECIMAL(14, 2)) AS gross_revenue,
               p.product_name, category, unit_price, supplier_name, supplier_cost
        FROM stg_order_items i
        JOIN stg_orders USING (order_id)
        LEFT JOIN stg_products p ON p.product_id = i.product_id
        LEFT JOIN stg_supplier_price_list s ON s.product_id = i.product_id),
    fact_sales AS (
        SELECT order_item_id, order_id, customer_id, product_id, order_date, status, quantity, item_price,
               gross_revenue, supplier_cost, TRY_CAST(profit AS DECIMAL(14, 2)) AS gross_profit,
               TRY_CAST((sign(p) * (((2 * abs(p) * 100000000 + r) // (2 * r) + 5000) // 10000))::DECIMAL(35, 0) * 0.01
                        AS DECIMAL(10, 2)) AS gross_margin_pct
        FROM (
            SELECT *, gross_revenue - quantity::DECIMAL(20, 0) * supplier_cost AS profit,
                   (TRY_CAST(profit AS DECIMAL(24, 2)) * 100)::HUGEINT AS p,
                   NULLIF((gross_revenue * 100)::HUGEINT, 0) AS r
            FROM sales_enriched)),
    fact_marketing_spend AS (
        SELECT * REPLACE (TRY_CAST(spend_amount AS DECIMAL(14, 2)) AS spend_amount) FROM stg_marketing_spend),
    dim_customer AS (SELECT * FROM stg_customers),
    dim_product AS (
        SELECT product_id, p.product_name, category, unit_price, supplier_cost,
               (unit_price::DECIMAL(19, 2) - supplier_cost)::DECIMAL(19, 2) AS unit_margin
        FROM stg_products p LEFT JOIN stg_supplier_price_list USING (product_id)),
    dim_date AS (
        SELECT d::DATE AS date_day, year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
               quarter(d)::INTEGER AS quarter, dayofweek(d)::INTEGER + 1 AS day_of_week,
               dayname(d) AS day_name, monthname(d) AS month_name
        FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) days(d))"""


STAR = star_schema_ctes()

SALES_ENRICHED = f"{STAR} SELECT * FROM sales_enriched"
FACT_SALES = f"{STAR} SELECT * FROM fact_sales"
FACT_MARKETING_SPEND = f"{STAR} SELECT * FROM fact_marketing_spend"
DIM_CUSTOMER = f"{STAR} SELECT * FROM dim_customer"
DIM_PRODUCT = f"{STAR} SELECT * FROM dim_product"

FACT_SALES_EFFECTIVE_COST = f"""{STAR}
    SELECT order_item_id, i.product_id, order_date, supplier_name, supplier_cost, effective_date,
           TRY_CAST(quantity::DECIMAL(20, 0) * item_price AS DECIMAL(14, 2)) AS gross_revenue,
           TRY_CAST(gross_revenue - quantity::DECIMAL(20, 0) * supplier_cost AS DECIMAL(14, 2)) AS gross_profit
    FROM stg_order_items i
    JOIN stg_orders USING (order_id)
    LEFT JOIN stg_supplier_price_list s
        ON s.product_id = i.product_id AND supplier_cost IS NOT NULL AND effective_date <= order_date
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY effective_date DESC, supplier_cost DESC, supplier_name DESC NULLS LAST) = 1"""

SUPPLIER_PRICE_HISTORY = f"""{STAR}
    SELECT *, lead(effective_date) OVER w AS replaced_on, lag(supplier_cost) OVER w AS previous_cost,
           100 * (supplier_cost::DECIMAL(19, 2) - previous_cost)::DOUBLE / NULLIF(previous_cost, 0) AS change_pct
    FROM (
        SELECT DISTINCT ON (product_id, effective_date) product_id, effective_date, supplier_cost, supplier_name
        FROM stg_supplier_price_list
        WHERE product_id IS NOT NULL AND effective_date IS NOT NULL AND supplier_cost IS NOT NULL
        ORDER BY supplier_cost DESC, supplier_name DESC NULLS LAST)
    WINDOW w AS (PARTITION BY product_id ORDER BY effective_date)"""

_EARLIER = f"NOT ({silver_sql.LAST_MONTH})"
_BY_ITEM = "SELECT order_item_id, max(status) AS status, sum(gross_revenue) AS revenue"

FACT_SALES_INCREMENTAL_REFRESH = f"""
    WITH before AS ({star_schema_ctes(silver_sql.order_items(_EARLIER), silver_sql.orders(_EARLIER))} SELECT * FROM fact_sales),
    after AS ({FACT_SALES}),
    differing AS ((FROM before EXCEPT ALL FROM after) UNION ALL (FROM after EXCEPT ALL FROM before))
    SELECT order_item_id,
           CASE WHEN o.order_item_id IS NULL THEN 'inserted' WHEN n.order_item_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           o.status AS old_status, n.status AS new_status, o.revenue AS old_revenue, n.revenue AS new_revenue
    FROM ({_BY_ITEM} FROM before GROUP BY 1) o FULL JOIN ({_BY_ITEM} FROM after GROUP BY 1) n USING (order_item_id)
    WHERE order_item_id IN (SELECT order_item_id FROM differing)"""


def _model_totals_sql(
    name: str, materialization: str, amount: str | None = None
) -> str:
    amount_total = total(amount) if amount else "NULL::DECIMAL(38, 2)"
    return f"""
        SELECT '{name}' AS model_name, '{materialization}' AS kind, count(*) AS row_count, {amount_total} AS amount_total
        FROM {name}"""


_STAGED = "customers products orders order_items payments marketing_spend supplier_price_list".split()

MODEL_TOTALS = " UNION ALL ".join(
    [
        *(_model_totals_sql(f"stg_{table}", "view") for table in _STAGED),
        _model_totals_sql("sales_enriched", "view", "gross_revenue"),
        _model_totals_sql("dim_customer", "table"),
        _model_totals_sql("dim_product", "table", "unit_margin"),
        _model_totals_sql("dim_date", "table"),
        _model_totals_sql("fact_sales", "table", "gross_revenue"),
        _model_totals_sql("fact_marketing_spend", "table", "spend_amount"),
    ]
)
GOLD_STAR_BUILD = STAR + MODEL_TOTALS

_IDS = (
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("fact_sales", "order_item_id"),
)
_UNIQUE = (*_IDS, ("dim_date", "date_day"))
# Each entry is (fact table, foreign key, amount column, dimension table, dimension key).
_RELATIONSHIPS = (
    ("fact_sales", "customer_id", "gross_revenue", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "gross_revenue", "dim_product", "product_id"),
    ("fact_sales", "order_date", "gross_revenue", "dim_date", "date_day"),
    ("fact_marketing_spend", "spend_date", "spend_amount", "dim_date", "date_day"),
)
_NOT_NULL = (
    *_UNIQUE,
    *(relationship[:2] for relationship in _RELATIONSHIPS),
    ("fact_sales", "order_id"),
    ("fact_marketing_spend", "spend_amount"),
)


def _check_sql(model: str, column: str, check_name: str, violations_sql: str) -> str:
    return f"""
        SELECT '{model}' AS model_name, '{column}' AS column_name, '{check_name}' AS check_name,
               count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT {column} FROM {violations_sql})"""


def _duplicates_sql(model: str, column: str) -> str:
    return f"{model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"


def _orphans_sql(model: str, column: str, dimension: str, key: str) -> str:
    return f"{model} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {dimension})"


_CHECK_RESULTS = " UNION ALL ".join(
    [
        *(
            _check_sql(model, column, "not_null", f"{model} WHERE {column} IS NULL")
            for model, column in _NOT_NULL
        ),
        *(
            _check_sql(model, column, "unique", _duplicates_sql(model, column))
            for model, column in _UNIQUE
        ),
        *(
            _check_sql(
                model,
                column,
                "relationships",
                _orphans_sql(model, column, dimension, key),
            )
            for model, column, _, dimension, key in _RELATIONSHIPS
        ),
    ]
)

GOLD_QUALITY_SUITE = STAR + _CHECK_RESULTS

_MART_SIZES = " UNION ALL ".join(
    _model_totals_sql(name, "table")
    for name in (
        "dim_customer",
        "dim_product",
        "dim_date",
        "fact_sales",
        "fact_marketing_spend",
    )
)

CI_BUILD_GATE = f"""{STAR}, results AS ({_CHECK_RESULTS})
    SELECT model_name, row_count, count(*)::INTEGER AS checks,
           (count(*) FILTER (WHERE NOT passed))::INTEGER AS failed_checks, sum(failures)::BIGINT AS failures,
           (SELECT bool_and(passed) FROM results) AS gate_passed
    FROM results JOIN ({_MART_SIZES}) USING (model_name) GROUP BY model_name, row_count"""

GOLD_NULL_VIOLATIONS = STAR + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, order_item_id, order_id, customer_id, product_id, order_date, gross_revenue
    FROM fact_sales WHERE {column} IS NULL"""
    for model, column in _NOT_NULL
    if model == "fact_sales"
)

GOLD_UNIQUE_VIOLATIONS = STAR + " UNION ALL ".join(f"""
    SELECT '{model}' AS model_name, '{column}' AS column_name, {column} AS key_value, count(*) AS occurrences
    FROM {_duplicates_sql(model, column)}""" for model, column in _IDS)

GOLD_ORPHAN_KEYS = STAR + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
           count(*) AS fact_rows, {total(amount)} AS amount
    FROM {_orphans_sql(model, column, dimension, key)} GROUP BY {column}"""
    for model, column, amount, dimension, key in _RELATIONSHIPS
)

COST = total("quantity::DECIMAL(20, 0) * supplier_cost")

PROFIT_RECONCILIATION = f"""{STAR}
    SELECT count(*) AS fact_rows, count(supplier_cost) AS costed_rows, fact_rows = costed_rows AS cost_complete,
           {total("gross_revenue")} AS revenue, {COST} AS cost, {total("gross_profit")} AS profit,
           revenue - cost - profit AS difference
    FROM fact_sales"""

ORDER_PAYMENT_RECONCILIATION = f"""{STAR},
    totalled AS (
        SELECT order_id, status, order_amount,
               (SELECT {total("quantity::DECIMAL(20, 0) * item_price")} FROM stg_order_items i
                WHERE i.order_id = o.order_id) AS line_total,
               (SELECT {total("amount")} FROM stg_payments p WHERE p.order_id = o.order_id) AS paid_total
        FROM stg_orders o)
    SELECT *, COALESCE(order_amount = line_total, false) AS lines_match,
           COALESCE(status = 'Cancelled' OR order_amount = paid_total, false) AS payment_match
    FROM totalled"""
