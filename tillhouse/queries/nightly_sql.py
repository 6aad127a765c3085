"""DuckDB SQL for the nightly job's expected output, run against views named after the dataset's tables."""

from tillhouse.queries import silver_sql
from tillhouse.queries.gold_sql import COST, star_schema_ctes, total
from tillhouse.queries.silver_sql import (
    merge_two_loads_sql,
    order_items,
    orders,
    payments,
)


def _watermark_predicate(table: str, column: str) -> str:
    return f"{column} > (SELECT last_loaded_at FROM etl_control WHERE table_name = '{table}')"


NIGHTLY_STAR = star_schema_ctes(
    merge_two_loads_sql(
        order_items,
        "order_item_id",
        _watermark_predicate("order_items", "created_at"),
        replaces="false",
    ),
    merge_two_loads_sql(
        orders, "order_id", _watermark_predicate("orders", "updated_at")
    ),
    merge_two_loads_sql(
        payments, "payment_id", _watermark_predicate("payments", "updated_at")
    ),
)

NIGHTLY_BATCH_RUN = f"{NIGHTLY_STAR} SELECT * FROM fact_sales"
NIGHTLY_INCREMENTAL_RUN = NIGHTLY_BATCH_RUN

RERUN_IDEMPOTENCY_CHECK = f"""{NIGHTLY_STAR}
    SELECT metric, figure AS first_run, figure AS second_run, true AS matches
    FROM (
        SELECT count(*)::DECIMAL(38, 2) AS row_count, {total("gross_revenue")} AS gross_revenue, {COST} AS supplier_cost
        FROM fact_sales)
    UNPIVOT (figure FOR metric IN (row_count, gross_revenue, supplier_cost))"""


def _drift_sql(table: str, key: str, full_reload_sql: str) -> str:
    def except_count_sql(columns: str, left: str, right: str) -> str:
        return f"(SELECT count(*) FROM (SELECT {columns} FROM {left} EXCEPT SELECT {columns} FROM {right}))"

    stored = f"stg_{table}"
    reloaded = f"({full_reload_sql})"
    return f"""
        SELECT '{table}' AS table_name, count(*) AS stored_rows, {except_count_sql(key, reloaded, stored)} AS missing_rows,
               {except_count_sql(key, stored, reloaded)} AS deleted_rows,
               {except_count_sql("*", stored, reloaded)} - {except_count_sql(key, stored, reloaded)} AS outdated_rows
        FROM {stored}"""


SILVER_DRIFT_CHECK = NIGHTLY_STAR + " UNION ALL ".join(
    [
        _drift_sql("customers", "customer_id", silver_sql.SILVER_CUSTOMERS),
        _drift_sql("products", "product_id", silver_sql.SILVER_PRODUCTS),
        _drift_sql("orders", "order_id", silver_sql.SILVER_ORDERS),
        _drift_sql("order_items", "order_item_id", silver_sql.SILVER_ORDER_ITEMS),
        _drift_sql("payments", "payment_id", silver_sql.SILVER_PAYMENTS),
    ]
)
