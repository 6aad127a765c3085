"""Queries that run the nightly job end to end."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import DAY, HOUR
from tillhouse.model import SUPPLIER_PRICES
from tillhouse.plans.fact_refresh import maintain_fact_sales
from tillhouse.plans.ingest import get_load_date
from tillhouse.plans.nightly import (
    bootstrap_from_control_table,
    run_nightly,
    sync_silver,
)
from tillhouse.plans.reconciliation import compare_runs, detect_silver_drift
from tillhouse.plans.silver import load_flat_file
from tillhouse.queries.dataset import RUN_START, Dataset, create_temp_lakehouse


def _run_and_capture_facts(data: Dataset, *run_starts: datetime) -> list[DataFrame]:
    """Run the job once per start time on the same lakehouse, and return the ``fact_sales`` snapshot from each run."""
    lake = create_temp_lakehouse(data.spark)
    csv_folder = data.csv_folder()
    bootstrap_from_control_table(data.source(), lake, data.control())
    fact_snapshots = []
    for run_start in run_starts:
        run_nightly(data.source(), csv_folder, lake, run_start)
        fact_snapshots.append(lake.mart("fact_sales").read())
    return fact_snapshots


def nightly_batch_run(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Run the nightly job from the state recorded in the control table, and return the persisted sales fact table."""
    (fact_df,) = _run_and_capture_facts(Dataset(spark, data_dir), run_start)
    return fact_df


def nightly_incremental_run(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Run the nightly job, incrementally refreshing the previous night's sales fact table instead of rebuilding it."""
    data = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(spark)
    csv_folder = data.csv_folder()
    bootstrap_from_control_table(data.source(), lake, data.control())
    load_flat_file(lake, SUPPLIER_PRICES, csv_folder, get_load_date(run_start - DAY))
    maintain_fact_sales(lake, get_load_date(run_start - DAY))
    run_nightly(data.source(), csv_folder, lake, run_start, refresh_fact=True)
    return lake.mart("fact_sales").read()


def rerun_idempotency_check(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Run the nightly job twice, an hour apart, and compare the sales fact table's row count and monetary totals."""
    return compare_runs(
        *_run_and_capture_facts(Dataset(spark, data_dir), run_start, run_start + HOUR)
    )


def silver_drift_check(
    spark: SparkSession, data_dir: str, run_start: datetime = RUN_START
) -> DataFrame:
    """Load Silver by watermark, and count the rows that a full reload of the source would insert, delete or update."""
    data = Dataset(spark, data_dir)
    lake = create_temp_lakehouse(spark)
    bootstrap_from_control_table(data.source(), lake, data.control())
    sync_silver(data.source(), data.csv_folder(), lake, run_start)
    return detect_silver_drift(data.source(), lake)
