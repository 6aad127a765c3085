"""Queries that clean and merge data into Silver and derive change history from Bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    CUSTOMERS,
    INGEST_DATE,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SUPPLIER_PRICES,
    Entity,
    FlatFile,
)
from tillhouse.operators.profile import first_by_key
from tillhouse.plans import history, silver
from tillhouse.queries.dataset import (
    LAST_MONTH,
    RUN_DATE,
    Dataset,
    create_temp_lakehouse,
)
from tillhouse.queries.inputs import open_shop_tables


def _run_full_load(data: Dataset, entity: Entity) -> DataFrame:
    lakehouse = create_temp_lakehouse(data.spark)
    silver.load_entity(lakehouse, entity, data.landed(entity))
    return lakehouse.silver(entity.name).read()


def _load_from_csv(data: Dataset, flat_file: FlatFile) -> DataFrame:
    lakehouse = create_temp_lakehouse(data.spark)
    silver.load_flat_file(lakehouse, flat_file, data.csv_folder(flat_file), RUN_DATE)
    return lakehouse.silver(flat_file.name).read()


def _load_then_merge(data: Dataset, entity: Entity, second_load: date) -> DataFrame:
    lakehouse = create_temp_lakehouse(data.spark)
    bronze_df = data.landed(entity)
    silver.load_entity(
        lakehouse, entity, bronze_df.filter(F.col(INGEST_DATE) < second_load)
    )
    silver.load_entity(
        lakehouse, entity, bronze_df.filter(F.col(INGEST_DATE) >= second_load)
    )
    return lakehouse.silver(entity.name).read()


def bronze_to_silver_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Silver job and return its validation report: row, null and duplicate key counts per column."""
    data = Dataset(spark, data_dir)
    return silver.run_silver(
        create_temp_lakehouse(spark), data.all_landed(), data.csv_folder(), RUN_DATE
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest cleaned record for each customer across all snapshots."""
    return _run_full_load(Dataset(spark, data_dir), CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid record for each product across all snapshots."""
    return _run_full_load(Dataset(spark, data_dir), PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each order."""
    return Dataset(spark, data_dir).silver(ORDERS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each order item."""
    return Dataset(spark, data_dir).silver(ORDER_ITEMS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each payment."""
    return Dataset(spark, data_dir).silver(PAYMENTS)


def silver_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marketing spend CSV into Silver and return its typed rows."""
    return _load_from_csv(Dataset(spark, data_dir), MARKETING_SPEND)


def silver_supplier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier price list CSV into Silver and return its typed rows."""
    return _load_from_csv(Dataset(spark, data_dir), SUPPLIER_PRICES)


def merge_orders_newer(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Load orders ingested before ``second_load``, then upsert the rest, updating only if strictly newer."""
    return _load_then_merge(Dataset(spark, data_dir), ORDERS, second_load)


def merge_payments_newer(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Load payments ingested before ``second_load``, then upsert the rest, skipping invalid or stale rows."""
    return _load_then_merge(Dataset(spark, data_dir), PAYMENTS, second_load)


def merge_items_insert_only(
    spark: SparkSession, data_dir: str, second_load: date = LAST_MONTH
) -> DataFrame:
    """Load order items ingested before ``second_load``, then apply the rest with an insert-only merge."""
    return _load_then_merge(Dataset(spark, data_dir), ORDER_ITEMS, second_load)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze rows and return each with its first failed validation rule."""
    return silver.quarantine_rejects(
        create_temp_lakehouse(spark), Dataset(spark, data_dir).all_landed()
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's Bronze row count with its rejected, superseded and retained rows."""
    return silver.reconcile_row_counts(open_shop_tables(spark, data_dir).all_landed())


def first_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten Silver order items with the lowest IDs as a post-load spot check."""
    return first_by_key(
        open_shop_tables(spark, data_dir).silver(ORDER_ITEMS), ORDER_ITEMS.key
    )


def backfill_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver orders from Bronze, exactly reproducing the result of the nightly merges."""
    return history.rebuild_orders(
        create_temp_lakehouse(spark), Dataset(spark, data_dir).landed(ORDERS)
    )


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted, updated or deleted between consecutive snapshots."""
    return history.diff_customer_snapshots(
        open_shop_tables(spark, data_dir).landed(CUSTOMERS)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return history.build_status_history(
        open_shop_tables(spark, data_dir).landed(ORDERS)
    )


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hours to shipment and to delivery by order creation month."""
    return history.compute_fulfilment_times(
        open_shop_tables(spark, data_dir).landed(ORDERS)
    )


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's name, email, city and signup date."""
    return history.build_customer_history(
        open_shop_tables(spark, data_dir).landed(CUSTOMERS)
    )


def sales_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the customer version and city as of order time, so later changes do not affect past sales."""
    data = open_shop_tables(spark, data_dir)
    versions_df = history.build_customer_history(data.landed(CUSTOMERS))
    return history.join_sales_to_customer_versions(
        data.silver(ORDER_ITEMS), data.silver(ORDERS), versions_df
    )
