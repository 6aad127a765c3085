"""Queries that extract the source tables, ingest them into Bronze and profile the results."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.times import DAY
from tillhouse.model import (
    FLAT_FILES,
    INGEST_DATE,
    MARKETING_SPEND,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RESCUED_DATA,
    FlatFile,
)
from tillhouse.operators.frames import ColumnMapping, labelled
from tillhouse.operators.profile import preview
from tillhouse.operators.rescue import apply_schema
from tillhouse.plans import ingest, silver
from tillhouse.plans.constraints import count_constraint_violations
from tillhouse.queries.dataset import (
    RUN_DATE,
    RUN_START,
    Dataset,
    create_temp_lakehouse,
)
from tillhouse.queries.inputs import open_shop_tables
from tillhouse.sources.audit import get_run_history
from tillhouse.sources.control import get_watermark

PRODUCT_MAPPING = tuple(
    ColumnMapping(name, name, data_type) for name, data_type in PRODUCTS.columns.items()
)


def control_driven_ingest(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Run the full or incremental loads configured in the control table, and return row counts and new watermarks."""
    data = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(spark)
    lake.control.replace(data.control())
    return ingest.run_ingest(data.source(), lake, run_start)


def snapshot_source_tables(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Ingest a full, dated snapshot of all five tables for an initial load or backfill, and return a summary."""
    return ingest.take_snapshot(
        Dataset(spark, data_dir).source(), create_temp_lakehouse(spark), day
    )


def full_extract_mapped(
    spark: SparkSession,
    data_dir: str,
    mapping: Sequence[ColumnMapping] = PRODUCT_MAPPING,
) -> DataFrame:
    """Ingest the full products table with the mapped column names and types, and return the Bronze rows."""
    lake = create_temp_lakehouse(spark)
    ingest.copy_table(
        Dataset(spark, data_dir).source(),
        lake,
        PRODUCTS.name,
        RUN_DATE,
        mapping=mapping,
    )
    return lake.bronze(PRODUCTS.name).read().drop(RESCUED_DATA, INGEST_DATE)


def land_csv_inputs(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Ingest both CSV files for the previous day, ``day`` and a retry, and return the latest batch's raw values."""
    lake = create_temp_lakehouse(spark)
    csv_folder = Dataset(spark, data_dir).csv_folder()

    def ingest_file(flat_file: FlatFile) -> DataFrame:
        for ingest_date in (day - DAY, day, day):
            bronze_df = silver.land_flat_file(lake, flat_file, csv_folder, ingest_date)
        return labelled(
            bronze_df.select(INGEST_DATE, *flat_file.columns), table_name=flat_file.name
        )

    spend_df, prices_df = map_concurrently(spark, ingest_file, FLAT_FILES.values())
    return spend_df.unionByName(prices_df, allowMissingColumns=True)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows that changed since the last successful load."""
    data = Dataset(spark, data_dir)
    return data.source().read_changes(
        ORDERS.name, ORDERS.version, get_watermark(data.control(), ORDERS.name)
    )


def read_with_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast marketing spend to its declared schema, keeping unparseable values in the rescued data column."""
    return apply_schema(
        Dataset(spark, data_dir).cells(MARKETING_SPEND), MARKETING_SPEND.columns
    )


def recover_rescued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Bronze order lines with IDs and quantities recovered from the rescued data column."""
    return silver.recover_rescued_columns(
        ORDER_ITEMS, open_shop_tables(spark, data_dir).landed(ORDER_ITEMS)
    ).drop(RESCUED_DATA)


def audit_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and duration of every logged run and table copy, including unfinished ones."""
    return get_run_history(open_shop_tables(spark, data_dir).audit_records())


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary rows from the Bronze orders table."""
    return preview(open_shop_tables(spark, data_dir).landed(ORDERS), ORDERS.name)


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for every business column in the Bronze tables, before cleaning."""
    return silver.profile_bronze_nulls(open_shop_tables(spark, data_dir).all_landed())


def bronze_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate or null keys in each Bronze table."""
    return silver.count_bronze_duplicates(
        open_shop_tables(spark, data_dir).all_landed()
    )


def source_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows violating each key, not-null, range and accepted-values constraint of the source database."""
    return count_constraint_violations(open_shop_tables(spark, data_dir).all_landed())


def bronze_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every Bronze load, flagging volume anomalies relative to earlier loads."""
    return ingest.check_load_volumes(open_shop_tables(spark, data_dir).all_landed())
