"""DuckDB SQL for the ingest queries, run against views named after the dataset's tables."""

from tillhouse.queries.silver_sql import (
    RECOVERED_TABLES,
    parse_count_sql,
    parse_date_sql,
    utc_timestamp_sql,
    parse_amount_sql,
)

# Each entry is (source table, primary key, change timestamp column).
SOURCE_TABLES = (
    ("customers", "customer_id", "updated_at"),
    ("products", "product_id", "updated_at"),
    ("orders", "order_id", "updated_at"),
    ("order_items", "order_item_id", "created_at"),
    ("payments", "payment_id", "updated_at"),
)

CHANGE_TIMES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {version_col} AS changed_at FROM raw_{table}"
    for table, _, version_col in SOURCE_TABLES
)

CONTROL_DRIVEN_INGEST = f"""
    SELECT table_name, load_type, 'Succeeded' AS status,
           (SELECT count(*) FROM ({CHANGE_TIMES}) r
            WHERE r.table_name = c.table_name AND (load_type <> 'incremental' OR changed_at > c.last_loaded_at)
           ) AS rows_landed,
           CASE WHEN load_type = 'incremental' THEN TIMESTAMP '2026-07-01 02:00:00'
                ELSE make_timestamp(epoch_us(c.last_loaded_at)) END AS last_loaded_at
    FROM etl_control c"""

SNAPSHOT_SOURCE_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, DATE '2026-07-01' AS ingest_date, count(*) AS rows_landed,
               count(*) - count({key}) AS null_key_rows, make_timestamp(epoch_us(max({version_col}))) AS newest_change
        FROM raw_{table}"""
    for table, key, version_col in SOURCE_TABLES
)

FULL_EXTRACT_MAPPED = f"""
    SELECT product_id, product_name, category, unit_price, {utc_timestamp_sql("updated_at")} FROM raw_products"""

INCREMENTAL_EXTRACT = f"""
    SELECT * EXCLUDE (ingest_date) REPLACE ({utc_timestamp_sql("created_at")}, {utc_timestamp_sql("updated_at")})
    FROM raw_orders o
    WHERE o.updated_at > COALESCE(
        (SELECT last_loaded_at FROM etl_control WHERE table_name = 'orders'), TIMESTAMPTZ '1900-01-01 00:00:00+00')"""

READ_WITH_RESCUE = f"""
    WITH typed AS (
        SELECT {parse_date_sql("spend_date")} AS day, channel, campaign, {parse_amount_sql("spend_amount")} AS amount,
               {parse_count_sql("clicks")} AS clicked,
               list_filter([
                   {{'key': 'spend_date', 'value': CASE WHEN day IS NULL THEN spend_date END}},
                   {{'key': 'spend_amount', 'value': CASE WHEN amount IS NULL THEN spend_amount END}},
                   {{'key': 'clicks', 'value': CASE WHEN clicked IS NULL THEN clicks END}}
               ], lambda cell: cell.value <> '') AS lost
        FROM marketing_spend)
    SELECT day AS spend_date, channel, campaign, amount AS spend_amount, clicked AS clicks,
           CASE WHEN len(lost) > 0 THEN array_to_string([cell.key FOR cell IN lost], ',') END AS rescued_columns,
           CASE WHEN len(lost) > 0 THEN to_json(map_from_entries(lost))::VARCHAR END AS _rescued_data
    FROM typed"""

RECOVER_RESCUED_IDS = f"""{RECOVERED_TABLES}
    SELECT * EXCLUDE (_rescued_data) REPLACE ({utc_timestamp_sql("created_at")}) FROM r_order_items"""

BRONZE_NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, total_rows, total_rows - filled AS null_rows
        FROM (SELECT count(*) AS total_rows, count(COLUMNS(* EXCLUDE (_rescued_data, ingest_date))) FROM raw_{table})
        UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))"""
    for table, _, _ in SOURCE_TABLES
)

BRONZE_DUPLICATE_KEYS = RECOVERED_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count({key}) AS null_keys,
           count(DISTINCT {key}) AS distinct_keys, count(*) - count(DISTINCT {key}) AS duplicate_keys,
           COALESCE(max(versions), 0) AS most_versions
    FROM (SELECT {key}, count({key}) OVER (PARTITION BY {key}) AS versions FROM r_{table})"""
    for table, key, _ in SOURCE_TABLES
)


def _violations_sql(
    table: str, rule: str, condition: str, clause: str = "WHERE"
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS violations
        FROM (SELECT * FROM r_{table} {clause} {condition})"""


def _orphan_key_predicate(key: str, parent: str) -> str:
    return f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM r_{parent} WHERE {key} IS NOT NULL)"


def _primary_key_violations_sql(table: str, key: str) -> str:
    is_null_or_duplicate = (
        f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}, ingest_date) > 1"
    )
    return _violations_sql(table, "primary_key", is_null_or_duplicate, "QUALIFY")


_CELLS = "[UNPACK(COLUMNS(* EXCLUDE (_rescued_data))::VARCHAR)]"
_ANY_NULL = f"list_count({_CELLS}) < len({_CELLS})"
_SHARED_EMAIL = """email IS NOT NULL
    AND count(DISTINCT customer_id) OVER (PARTITION BY lower(trim(email, ' ')), ingest_date) > 1"""
_UNLISTED_STATUS = (
    "status NOT IN ('Placed', 'Shipped', 'Delivered', 'Cancelled', 'Returned')"
)
_UNLISTED_METHOD = (
    "method NOT IN ('UPI', 'Credit Card', 'Debit Card', 'Net Banking', 'Wallet', 'COD')"
)

SOURCE_CONSTRAINT_CHECKS = RECOVERED_TABLES + " UNION ALL ".join(
    [
        *(_primary_key_violations_sql(table, key) for table, key, _ in SOURCE_TABLES),
        *(
            _violations_sql(table, "not_null", _ANY_NULL)
            for table, _, _ in SOURCE_TABLES
        ),
        _violations_sql("customers", "unique_email", _SHARED_EMAIL, "QUALIFY"),
        _violations_sql("products", "price_range", "unit_price < 0"),
        _violations_sql(
            "orders",
            "customer_exists",
            _orphan_key_predicate("customer_id", "customers"),
        ),
        _violations_sql("orders", "listed_value", _UNLISTED_STATUS),
        _violations_sql("order_items", "quantity_range", "quantity < 1"),
        _violations_sql(
            "order_items",
            "product_exists",
            _orphan_key_predicate("product_id", "products"),
        ),
        _violations_sql(
            "order_items", "order_exists", _orphan_key_predicate("order_id", "orders")
        ),
        _violations_sql(
            "payments", "order_exists", _orphan_key_predicate("order_id", "orders")
        ),
        _violations_sql("payments", "listed_value", _UNLISTED_METHOD),
    ]
)

AUDIT_RUN_HISTORY = """
    SELECT run_id, job_name, table_name, CASE status WHEN 'Started' THEN 'Unfinished' ELSE status END AS outcome,
           make_timestamp(epoch_us(min(run_start_at) OVER run)) AS started_at,
           (epoch_us(run_end_at) - epoch_us(min(run_start_at) OVER run)) // 1000000 AS duration_seconds,
           row_count, count(*) OVER run AS records
    FROM run_audit
    WINDOW run AS (PARTITION BY run_id, job_name, table_name)
    QUALIFY audit_id = max(audit_id) OVER run"""

_LOADS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, ingest_date, count(*) AS row_count FROM raw_{table} GROUP BY ingest_date"
    for table, _, _ in SOURCE_TABLES
)

BRONZE_LOAD_VOLUMES = f"""
    SELECT table_name, ingest_date, (ingest_date - lag(ingest_date) OVER loads)::INTEGER AS days_since_previous,
           row_count, median(row_count) OVER (loads ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
           CASE WHEN row_count > 3 * usual_rows THEN 'high' WHEN 3 * row_count < usual_rows THEN 'low' END AS alert
    FROM ({_LOADS}) WINDOW loads AS (PARTITION BY table_name ORDER BY ingest_date)"""

LAND_CSV_INPUTS = " UNION ALL BY NAME ".join(f"""
    SELECT '{table}' AS table_name, DATE '2026-07-01' AS ingest_date, NULLIF(COLUMNS(*)::VARCHAR, '') AS '\\0'
    FROM {table}""" for table in ("marketing_spend", "supplier_price_list"))
