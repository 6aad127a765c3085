"""Verify that reports run against a lakehouse or event store read its stored tables and match the reference SQL."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql
from tillhouse.model import ORDERS, RESCUED_DATA
from tillhouse.plans import gold, silver
from tillhouse.queries.catalogue import discover_queries
from tillhouse.queries.dataset import (
    RUN_DATE,
    Dataset,
    create_temp_event_store,
    create_temp_lakehouse,
)
from tillhouse.queries.inputs import StoredShopTables
from tillhouse.streaming.hops import run_medallion_pipeline


@pytest.fixture(scope="module")
def lake_root(spark, odd_shop) -> str:
    dataset = Dataset(spark, str(odd_shop))
    lake = create_temp_lakehouse(spark)
    lake.control.replace(dataset.control())
    lake.audit.extend(dataset.audit_records())
    lake.bronze(ORDERS.name).land_history(dataset.landed(ORDERS))
    silver.load_silver(lake, dataset.all_landed(), dataset.csv_folder(), RUN_DATE)
    gold.write_marts(lake, lake.read_silver())
    return lake.root.path


@pytest.fixture(scope="module")
def events_root(spark, odd_shop) -> str:
    store = create_temp_event_store(spark)
    run_medallion_pipeline(Dataset(spark, str(odd_shop)).feed(), store)
    return store.root.path


@pytest.mark.parametrize(
    "name",
    ["top_cities", "gold_orphan_keys", "order_status_history", "audit_run_history"],
)
def test_batch_report_on_lakehouse_matches_reference_sql(
    spark, odd_shop, lake_root, name
):
    assert_matches_sql(
        discover_queries()[name](spark, lake_root), get_reference_sql(name), odd_shop
    )


@pytest.mark.parametrize(
    "name", ["event_time_span", "topic_delivery_audit", "revenue_window_reconciliation"]
)
def test_stream_report_on_event_store_matches_reference_sql(
    spark, odd_shop, events_root, name
):
    assert_matches_sql(
        discover_queries()[name](spark, events_root), get_reference_sql(name), odd_shop
    )


def test_revenue_trend_scans_four_fact_columns_without_joins(spark, lake_root):
    plan = get_physical_plan(discover_queries()["revenue_trend"](spark, lake_root))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "order_id",
        "order_date",
        "status",
        "gross_revenue",
    ]
    assert "Join" not in plan


def test_missing_rescued_data_column_is_added_on_read(spark, odd_shop, lake):
    lake.bronze(ORDERS.name).land(
        Dataset(spark, str(odd_shop)).landed(ORDERS).drop(RESCUED_DATA), RUN_DATE
    )
    assert dict(StoredShopTables(lake).landed(ORDERS).dtypes) == ORDERS.landed_columns
