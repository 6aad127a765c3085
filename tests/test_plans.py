"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import get_physical_plan
from tillhouse.queries.catalogue import discover_queries

BATCH_QUERIES = [
    "source_constraint_checks",
    "order_status_history",
    "customer_snapshot_changes",
    "sales_enriched",
    "fact_sales_effective_cost",
    "gold_unique_violations",
    "order_payment_reconciliation",
    "calendar_daily_revenue",
    "top_products_per_city",
    "sales_cube",
    "marketing_spend_vs_revenue",
    "approx_active_customers",
    "freshness_gate",
    "event_time_span",
]


@pytest.fixture
def plan_of(spark, odd_shop):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(
        discover_queries()[name](session, str(odd_shop))
    )


def get_scanned_columns(plan: str, table: str) -> set[str]:
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*/{table}\.parquet", plan)
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan_of(name)
    )


def test_watermark_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(updated_at", plan_of("incremental_extract")
    )


def test_silver_order_items_parses_once_and_deduplicates_before_single_shuffle(plan_of):
    plan = plan_of("silver_order_items")
    assert (plan.count("json_tuple"), plan.count("Exchange")) == (1, 1)
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "GreaterThanOrEqual(item_price" in plan


def test_profiles_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of("bronze_duplicate_keys"), "raw_orders") == {
        "order_id",
        "_rescued_data",
    }
    assert get_scanned_columns(plan_of("events_by_type"), "order_messages") == {
        "msg_value"
    }


def test_top_n_limits_are_applied_per_partition(plan_of):
    assert "TakeOrderedAndProject" in plan_of("first_rows_by_key")
    assert "TakeOrderedAndProject" in plan_of("top_products")
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_products_per_city"))
    assert "CollectLimit" in plan_of("bronze_preview")


def test_status_history_scans_landed_orders_once(spark, odd_shop):
    history_df = discover_queries()["order_status_history"](spark, str(odd_shop))
    history_df.collect()
    final_plan = get_physical_plan(history_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


def test_recommendation_candidates_are_never_broadcast(plan_of):
    (join,) = re.findall(r"\w+Join \[_left_taste.*", plan_of("product_recommendations"))
    assert "LeftOuter" in join


def test_sales_cube_rebalances_by_order_id_to_avoid_product_skew(plan_of):
    aggregate_input_plan = plan_of("sales_cube").rpartition("Expand ")[2]
    first_exchange_or_join = re.search(r"Exchange .*|\w+Join .*", aggregate_input_plan)[
        0
    ]
    assert re.match(
        r"Exchange hashpartitioning\(order_id.*REBALANCE", first_exchange_or_join
    )
