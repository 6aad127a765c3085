"""Queries that build, refresh and validate the Gold star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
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
)
from tillhouse.operators.versions import merge_latest
from tillhouse.plans import gold, quality, reconciliation
from tillhouse.plans.fact_refresh import refresh_fact_sales
from tillhouse.plans.silver import clean_entity
from tillhouse.queries.dataset import LAST_MONTH, Dataset, create_temp_lakehouse
from tillhouse.queries.inputs import open_shop_tables
from tillhouse.sources.scratch import materialize


def _write_and_read_mart(name: str, rows: DataFrame) -> DataFrame:
    mart = create_temp_lakehouse(rows.sparkSession).mart(name)
    mart.replace(rows)
    return mart.read()


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines joined to their order, product and every matching supplier price."""
    return open_shop_tables(spark, data_dir).sales_enriched()


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact table, with revenue, profit and margin for every order line."""
    return _write_and_read_mart("fact_sales", Dataset(spark, data_dir).fact_sales())


def fact_marketing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the marketing spend fact table."""
    return _write_and_read_mart(
        "fact_marketing_spend",
        gold.fact_marketing_spend(Dataset(spark, data_dir).silver(MARKETING_SPEND)),
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension."""
    return _write_and_read_mart(
        "dim_customer", gold.dim_customer(Dataset(spark, data_dir).silver(CUSTOMERS))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension, with supplier cost and unit margin."""
    data = Dataset(spark, data_dir)
    return _write_and_read_mart(
        "dim_product",
        gold.dim_product(data.silver(PRODUCTS), data.silver(SUPPLIER_PRICES)),
    )


def fact_sales_effective_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, costed at the supplier price effective on its order date."""
    data = open_shop_tables(spark, data_dir)
    return gold.fact_sales_effective_cost(
        *map(data.silver, (ORDER_ITEMS, ORDERS, SUPPLIER_PRICES))
    )


def supplier_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier price's effective date range and its change from the product's previous cost."""
    return gold.build_price_history(
        open_shop_tables(spark, data_dir).silver(SUPPLIER_PRICES)
    )


def fact_sales_incremental_refresh(
    spark: SparkSession, data_dir: str, new_from: date = LAST_MONTH
) -> DataFrame:
    """Build ``fact_sales`` from batches before ``new_from``, refresh it with the rest, and return the changes."""
    data = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(spark)
    entities = (ORDER_ITEMS, ORDERS)
    is_new = F.col(INGEST_DATE) >= new_from
    prices_df = data.silver(SUPPLIER_PRICES)

    def write_initial_load(entity: Entity) -> DataFrame:
        lake.silver(entity.name).replace(
            clean_entity(entity, data.landed(entity).filter(~is_new))
        )
        return lake.silver(entity.name).read()

    def upsert_incremental_load(entity: Entity) -> DataFrame:
        updates_df = materialize(
            clean_entity(entity, data.landed(entity).filter(is_new))
        )
        merge_fn = partial(merge_latest, key=entity.key, version=entity.version)
        lake.silver(entity.name).merge(updates_df, merge_fn, per_key=True)
        return updates_df

    lake.mart("fact_sales").replace(
        gold.fact_sales(
            *map_concurrently(spark, write_initial_load, entities), prices_df
        )
    )
    return refresh_fact_sales(
        lake, *map_concurrently(spark, upsert_incremental_load, entities), prices_df
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all 13 models, and return the row count and total amount of each."""
    gold.build_star(
        create_temp_lakehouse(spark), Dataset(spark, data_dir).stored_silver()
    )
    return gold.summarize_session_models(spark)


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return the results of their 18 data quality checks."""
    lake = create_temp_lakehouse(spark)
    return quality.check_star(
        lake, gold.write_marts(lake, Dataset(spark, data_dir).all_silver())
    )


def ci_build_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release gate and return its report, whether or not it blocked the release."""
    try:
        return quality.run_release_gate(
            create_temp_lakehouse(spark), Dataset(spark, data_dir).all_silver()
        )
    except quality.ReleaseBlockedError as exc:
        return exc.report


def gold_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact rows that fail a not-null check."""
    return quality.find_null_fact_rows(open_shop_tables(spark, data_dir).fact_sales())


def gold_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs in the dimensions and the sales fact table."""
    return quality.find_duplicate_ids(open_shop_tables(spark, data_dir).marts())


def gold_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer, product and date foreign keys with no matching dimension row, and the affected amounts."""
    return quality.find_orphan_keys(open_shop_tables(spark, data_dir).stored_marts())


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every sales line has a cost and that revenue minus cost equals profit."""
    return reconciliation.reconcile_profit(
        open_shop_tables(spark, data_dir).fact_sales()
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount against its line total and payment total."""
    data = open_shop_tables(spark, data_dir)
    return reconciliation.reconcile_orders(
        *map(data.silver, (ORDERS, ORDER_ITEMS, PAYMENTS))
    )
