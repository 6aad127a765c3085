"""DuckDB SQL for the Silver queries, run against views named after the dataset's tables."""

from collections.abc import Callable


def recover_bigint_sql(column: str) -> str:
    """Build SQL that recovers a bigint from ``_rescued_data``, falling back to the column's own value."""
    text = f"CASE WHEN json_valid(_rescued_data) THEN json_extract_string(_rescued_data, '$.{column}') END"
    rescued_value = f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"
    return f"COALESCE({rescued_value}, {column}) AS {column}"


def utc_timestamp_sql(column: str) -> str:
    """Build SQL that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def _title_case_sql(column: str) -> str:
    words = f"string_split(lower(trim({column}, ' ')), ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS {column}"


def _clean_text_sql(column: str) -> str:
    return f"trim(NULLIF({column}, ''), ' ') AS {column}"


def _try_cast_sql(column: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {data_type}) END"


def parse_date_sql(column: str) -> str:
    """Build SQL that parses a CSV field as a date, or null if invalid."""
    return _try_cast_sql(column, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")


def parse_amount_sql(column: str) -> str:
    """Build SQL that parses a CSV field as a decimal amount, or null if invalid."""
    return _try_cast_sql(column, "[+-]?[0-9]+([.][0-9]+)?", "DECIMAL(18, 2)")


def parse_count_sql(column: str) -> str:
    """Build SQL that parses a CSV field as a 32-bit integer, or null if invalid."""
    return _try_cast_sql(column, "[+-]?[0-9]+", "INTEGER")


def _latest_per_key_sql(rows: str, predicate: str, keys: str, sort_columns: str) -> str:
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in sort_columns.split())
    return f"SELECT * FROM ({rows}) WHERE {predicate} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def customers(keys: str = "customer_id", extra: str = "") -> str:
    """Build SQL that cleans Bronze customers and deduplicates them by ``keys``."""
    rows = f"""
        SELECT {recover_bigint_sql("customer_id")}, trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email,
               {_title_case_sql("city")}, signup_date, {utc_timestamp_sql("updated_at")}{extra}
        FROM raw_customers"""
    sort_columns = "updated_at customer_name email city signup_date"
    return _latest_per_key_sql(rows, "customer_id IS NOT NULL", keys, sort_columns)


def orders(where: str = "true", keys: str = "order_id", extra: str = "") -> str:
    """Build SQL that cleans and deduplicates the Bronze orders matching ``where``."""
    rows = f"""
        SELECT {recover_bigint_sql("order_id")}, {recover_bigint_sql("customer_id")}, order_date, {_title_case_sql("status")}, order_amount,
               {utc_timestamp_sql("created_at")}, {utc_timestamp_sql("updated_at")}{extra}
        FROM (SELECT * FROM raw_orders WHERE {where})"""
    sort_columns = "updated_at customer_id order_date status order_amount created_at"
    return _latest_per_key_sql(rows, "order_id IS NOT NULL", keys, sort_columns)


def order_items(where: str = "true") -> str:
    """Build SQL that cleans and deduplicates the Bronze order items matching ``where``."""
    rows = f"""
        SELECT {recover_bigint_sql("order_item_id")}, {recover_bigint_sql("order_id")}, {recover_bigint_sql("product_id")},
               {recover_bigint_sql("quantity")}, item_price, {utc_timestamp_sql("created_at")}
        FROM (SELECT * FROM raw_order_items WHERE {where})"""
    is_valid = """order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
               AND quantity > 0 AND item_price >= 0"""
    return _latest_per_key_sql(
        rows,
        is_valid,
        "order_item_id",
        "created_at order_id product_id quantity item_price",
    )


def payments(where: str = "true") -> str:
    """Build SQL that cleans and deduplicates the Bronze payments matching ``where``."""
    rows = f"""
        SELECT {recover_bigint_sql("payment_id")}, {recover_bigint_sql("order_id")}, amount, trim(method, ' ') AS method,
               {utc_timestamp_sql("paid_at")}, {utc_timestamp_sql("updated_at")}
        FROM (SELECT * FROM raw_payments WHERE {where})"""
    is_valid = "payment_id IS NOT NULL AND order_id IS NOT NULL AND method IS NOT NULL AND amount >= 0"
    return _latest_per_key_sql(
        rows, is_valid, "payment_id", "updated_at order_id amount method paid_at"
    )


def merge_two_loads_sql(
    clean_sql: Callable[[str], str],
    key: str,
    second_load_filter: str,
    replaces: str = "n.updated_at > o.updated_at",
) -> str:
    """Build SQL that splits the Bronze rows into two loads and merges the second into the first."""
    return upsert_sql(
        clean_sql(f"NOT ({second_load_filter})"),
        clean_sql(second_load_filter),
        key,
        replaces,
    )


def upsert_sql(
    target: str, load: str, key: str, replaces: str = "n.updated_at > o.updated_at"
) -> str:
    """Build SQL that selects the result of upserting ``load`` (alias ``n``) into ``target`` (alias ``o``)."""
    return f"""
        WITH o AS ({target}), n AS ({load})
        SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.{key} = o.{key} AND {replaces})
        UNION ALL
        SELECT n.* FROM n LEFT JOIN o ON n.{key} = o.{key} WHERE o.{key} IS NULL OR {replaces}"""


SILVER_CUSTOMERS = customers()
SILVER_ORDERS = orders()
SILVER_ORDER_ITEMS = order_items()
SILVER_PAYMENTS = payments()

SILVER_PRODUCTS = _latest_per_key_sql(
    f"""SELECT {recover_bigint_sql("product_id")}, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
               unit_price, {utc_timestamp_sql("updated_at")}
        FROM raw_products""",
    "product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND unit_price >= 0",
    "product_id",
    "updated_at product_name category unit_price",
)

SILVER_MARKETING_SPEND = f"""
    SELECT {parse_date_sql("spend_date")} AS spend_date, {_clean_text_sql("channel")}, {_clean_text_sql("campaign")},
           {parse_amount_sql("spend_amount")} AS spend_amount, {parse_count_sql("clicks")} AS clicks
    FROM marketing_spend"""

SILVER_SUPPLIER_PRICES = f"""
    SELECT product_id, {_clean_text_sql("product_name")}, {_clean_text_sql("supplier_name")},
           {parse_amount_sql("supplier_cost")} AS supplier_cost, {parse_date_sql("effective_date")} AS effective_date
    FROM supplier_price_list"""

LAST_MONTH = "ingest_date >= DATE '2026-06-01'"
MERGE_ORDERS_NEWER = merge_two_loads_sql(orders, "order_id", LAST_MONTH)
MERGE_PAYMENTS_NEWER = merge_two_loads_sql(payments, "payment_id", LAST_MONTH)
MERGE_ITEMS_INSERT_ONLY = merge_two_loads_sql(
    order_items, "order_item_id", LAST_MONTH, replaces="false"
)

FIRST_ROWS_BY_KEY = (
    f"SELECT * FROM ({SILVER_ORDER_ITEMS}) ORDER BY order_item_id LIMIT 10"
)


def _validation_sql(table: str, rows: str, key: str | None) -> str:
    duplicate_count = f"count(*) - count(DISTINCT {key})" if key else "NULL::BIGINT"
    return f"""
        SELECT '{table}' AS table_name, column_name, total_rows, total_rows - filled AS null_rows, duplicate_keys
        FROM (SELECT count(*) AS total_rows, {duplicate_count} AS duplicate_keys, count(COLUMNS(*)) FROM ({rows}))
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows, duplicate_keys))))"""


BRONZE_TO_SILVER_RUN = " UNION ALL ".join(
    [
        _validation_sql("customers", SILVER_CUSTOMERS, "customer_id"),
        _validation_sql("products", SILVER_PRODUCTS, "product_id"),
        _validation_sql("orders", SILVER_ORDERS, "order_id"),
        _validation_sql("order_items", SILVER_ORDER_ITEMS, "order_item_id"),
        _validation_sql("payments", SILVER_PAYMENTS, "payment_id"),
        _validation_sql("marketing_spend", SILVER_MARKETING_SPEND, None),
        _validation_sql("supplier_price_list", SILVER_SUPPLIER_PRICES, None),
    ]
)

# CTEs over the Bronze tables that recover rescued bigint values and leave all other columns unchanged.
RECOVERED_TABLES = f"""
    WITH r_customers AS (SELECT * REPLACE ({recover_bigint_sql("customer_id")}) FROM raw_customers),
    r_products AS (SELECT * REPLACE ({recover_bigint_sql("product_id")}) FROM raw_products),
    r_orders AS (SELECT * REPLACE ({recover_bigint_sql("order_id")}, {recover_bigint_sql("customer_id")}) FROM raw_orders),
    r_order_items AS (
        SELECT * REPLACE (
            {recover_bigint_sql("order_item_id")}, {recover_bigint_sql("order_id")}, {recover_bigint_sql("product_id")}, {recover_bigint_sql("quantity")})
        FROM raw_order_items),
    r_payments AS (SELECT * REPLACE ({recover_bigint_sql("payment_id")}, {recover_bigint_sql("order_id")}) FROM raw_payments)"""


def _rejected_rows_sql(table: str, required: str, **out_of_range: str) -> str:
    columns = required.split()
    when_clauses = " ".join(
        f"""WHEN {column} IS NULL THEN ['{column}', 'missing']
            WHEN {out_of_range.get(column, "false")} THEN ['{column}', 'out_of_range']"""
        for column in columns
    )
    return f"SELECT '{table}', {columns[0]}, ingest_date, CASE {when_clauses} END FROM r_{table}"


_ITEM_REJECTS = _rejected_rows_sql(
    "order_items",
    "order_item_id order_id product_id quantity item_price",
    quantity="quantity <= 0",
    item_price="item_price < 0",
)

QUARANTINE_REJECTED_ROWS = f"""{RECOVERED_TABLES},
    judged (table_name, record_id, ingest_date, verdict) AS (
        {_rejected_rows_sql("customers", "customer_id")}
        UNION ALL {_rejected_rows_sql("products", "product_id product_name category unit_price", unit_price="unit_price < 0")}
        UNION ALL {_rejected_rows_sql("orders", "order_id")}
        UNION ALL {_ITEM_REJECTS}
        UNION ALL {_rejected_rows_sql("payments", "payment_id order_id amount method", amount="amount < 0")})
    SELECT table_name, record_id, ingest_date, verdict[1] AS failed_column, verdict[2] AS reason
    FROM judged WHERE verdict IS NOT NULL"""

_CLEANED = {
    "customers": SILVER_CUSTOMERS,
    "products": SILVER_PRODUCTS,
    "orders": SILVER_ORDERS,
    "order_items": SILVER_ORDER_ITEMS,
    "payments": SILVER_PAYMENTS,
}
_SIZES = " UNION ALL ".join(
    f"SELECT '{table}', (SELECT count(*) FROM raw_{table}), count(*) FROM ({rows})"
    for table, rows in _CLEANED.items()
)

SILVER_ROW_ACCOUNTING = f"""
    SELECT table_name, landed_rows, count(reason) AS rejected_rows,
           landed_rows - rejected_rows - kept_rows AS superseded_rows, kept_rows
    FROM ({_SIZES}) sizes(table_name, landed_rows, kept_rows) LEFT JOIN ({QUARANTINE_REJECTED_ROWS}) USING (table_name)
    GROUP BY table_name, landed_rows, kept_rows"""

BACKFILL_ORDERS_REPLAY = f"""
    WITH loads AS ({orders(keys="order_id, ingest_date", extra=", ingest_date")}),
    opening AS (SELECT order_id, min(ingest_date) AS inserted_on FROM loads GROUP BY order_id),
    writes AS (
        SELECT n.* FROM loads n JOIN opening USING (order_id)
        WHERE NOT EXISTS (
            SELECT 1 FROM loads o
            WHERE o.order_id = n.order_id AND o.ingest_date < n.ingest_date
              AND (n.updated_at IS NULL OR o.updated_at >= n.updated_at
                   OR (o.updated_at IS NULL AND o.ingest_date = inserted_on))))
    SELECT * EXCLUDE (ingest_date), ingest_date AS applied_on, count(*) OVER (PARTITION BY order_id) - 1 AS updates
    FROM writes QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY order_id)"""

CUSTOMER_SNAPSHOT_CHANGES = f"""
    WITH snapshots AS ({customers(keys="customer_id, ingest_date", extra=", ingest_date")}),
    steps AS (
        SELECT ingest_date AS snapshot_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS earlier
        FROM (SELECT DISTINCT ingest_date FROM raw_customers) QUALIFY earlier IS NOT NULL),
    o AS (SELECT snapshot_date, s.* FROM steps JOIN snapshots s ON ingest_date = earlier),
    n AS (SELECT snapshot_date, s.* FROM steps JOIN snapshots s ON ingest_date = snapshot_date),
    compared AS (
        SELECT snapshot_date, customer_id,
               CASE WHEN o.ingest_date IS NULL THEN 'inserted' WHEN n.ingest_date IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change_type,
               concat_ws(',',
                   CASE WHEN o.customer_name IS DISTINCT FROM n.customer_name THEN 'customer_name' END,
                   CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
                   CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
                   CASE WHEN o.signup_date IS DISTINCT FROM n.signup_date THEN 'signup_date' END) AS differing
        FROM o FULL JOIN n USING (snapshot_date, customer_id))
    SELECT snapshot_date, customer_id, change_type,
           CASE WHEN change_type = 'updated' THEN differing END AS changed_columns
    FROM compared WHERE change_type <> 'updated' OR differing <> ''"""

ORDER_STATUS_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM ({orders("updated_at IS NOT NULL", keys="order_id, updated_at")})
        WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
        QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)
    SELECT order_id, (row_number() OVER w)::INTEGER AS step, status, updated_at AS valid_from,
           lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)"""

ORDER_FULFILMENT_TIMES = f"""
    WITH waits AS (
        SELECT min(created_at) AS created,
               epoch(min(updated_at) FILTER (WHERE status = 'Shipped') - created) / 3600 AS to_ship,
               epoch(min(updated_at) FILTER (WHERE status = 'Delivered') - created) / 3600 AS to_deliver
        FROM ({orders(keys="order_id, updated_at")}) GROUP BY order_id)
    SELECT date_trunc('month', created)::DATE AS created_month, count(*) AS orders, count(to_ship) AS seen_shipped,
           avg(to_ship) AS mean_hours_to_ship, count(to_deliver) AS seen_delivered,
           avg(to_deliver) AS mean_hours_to_deliver
    FROM waits GROUP BY 1"""

DIM_CUSTOMER_HISTORY = f"""
    WITH snapshots AS ({customers(keys="customer_id, ingest_date", extra=", ingest_date")}),
    changes AS ({CUSTOMER_SNAPSHOT_CHANGES}),
    days AS (
        SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS day_before
        FROM (SELECT DISTINCT ingest_date FROM raw_customers)),
    dated AS (
        SELECT *, CASE WHEN updated_at <= ingest_date AND (row_number() OVER w = 1
                            OR (updated_at > day_before AND updated_at IS DISTINCT FROM lag(updated_at) OVER w))
                       THEN updated_at ELSE ingest_date::TIMESTAMP END AS valid_from
        FROM snapshots JOIN days USING (ingest_date) WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date)),
    starts AS (
        SELECT *, (SELECT min(snapshot_date)::TIMESTAMP FROM changes c WHERE c.customer_id = d.customer_id
                   AND change_type = 'deleted' AND snapshot_date > ingest_date) AS deleted_at
        FROM dated d
        WHERE day_before IS NULL OR (customer_id, ingest_date) IN (SELECT (customer_id, snapshot_date) FROM changes))
    SELECT customer_id, (row_number() OVER w)::INTEGER AS version, customer_name, email, city, signup_date, valid_from,
           least(deleted_at, lead(valid_from) OVER w) AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY ingest_date)"""

SALES_BY_CUSTOMER_VERSION = f"""
    WITH versions AS ({DIM_CUSTOMER_HISTORY}),
    sales AS (
        SELECT order_item_id, order_id, customer_id, status,
               COALESCE(o.created_at, order_date::TIMESTAMP) AS ordered_at,
               TRY_CAST(quantity::DECIMAL(20, 0) * item_price AS DECIMAL(14, 2)) AS gross_revenue
        FROM ({SILVER_ORDER_ITEMS}) i JOIN ({SILVER_ORDERS}) o USING (order_id))
    SELECT s.*, version AS customer_version, city,
           COALESCE(valid_from <= ordered_at AND (valid_to IS NULL OR valid_to > ordered_at), false) AS in_force
    FROM sales s
    LEFT JOIN versions v
        ON v.customer_id = s.customer_id AND ordered_at IS NOT NULL AND (valid_from <= ordered_at OR version = 1)
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY valid_from DESC) = 1"""
