"""Tests that queries avoid skewed tasks and return correct results when one key accounts for a third of a table.

The session is scaled down so that a few thousand rows behave like a large table: automatic broadcast joins are
disabled, and the skewed partition threshold is only kilobytes. Per-task shuffle reads come from Spark's event log.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.hot_shop import ROW_COUNT, write_skewed_dataset
from tests.support import (
    assert_matches_sql,
    read_event_log,
    logged_session,
    get_selected_names,
    get_reference_sql,
)
from tillhouse.queries.catalogue import discover_queries

SCALED_DOWN_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "16",
    "spark.shuffle.compress": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
QUERY_PROPERTY = "test.query"
HOT_KEY_ROW_COUNT = ROW_COUNT // 3

QUERY_NAMES = [
    "silver_order_items",
    "merge_orders_newer",
    "merge_items_insert_only",
    "fact_sales_incremental_refresh",
    "source_constraint_checks",
    "order_status_history",
    "backfill_orders_replay",
    "sales_enriched",
    "dim_product",
    "fact_sales_effective_cost",
    "gold_quality_suite",
    "order_payment_reconciliation",
    "payment_method_mix",
    "receivables_aging",
    "sales_kpis",
    "top_products_per_city",
    "product_revenue_concentration",
    "sales_cube",
    "duplicate_customer_clusters",
    "products_bought_together",
    "customer_segments",
    "order_return_risk",
    "product_recommendations",
    "stream_order_state",
    "stream_payment_matching",
]
# The reference SQL for these queries enumerates every pair for the hot key, which the Spark jobs avoid.
TOO_SLOW_IN_SQL = {"duplicate_customer_clusters", "product_copurchase_rank"}


def _get_shuffle_read_counts(log_dir) -> dict[str, list[list[int]]]:
    """Return the number of shuffle records read by each task, grouped by query and stage."""
    query_by_stage = {}
    counts_by_stage = defaultdict(list)
    for event in read_event_log(log_dir):
        if event["Event"] == "SparkListenerJobStart":
            query_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"].get(QUERY_PROPERTY)
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            counts_by_stage[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    counts_by_query = defaultdict(list)
    for stage_id, read_counts in counts_by_stage.items():
        counts_by_query[query_by_stage[stage_id]].append(read_counts)
    return counts_by_query


@pytest.fixture(scope="module")
def hot_runs(request, tmp_path_factory):
    """Run the selected queries in a dedicated session and return their futures and shuffle read counts."""
    data_dir = write_skewed_dataset(tmp_path_factory.mktemp("hot_shop"))
    log_dir = tmp_path_factory.mktemp("event_log")

    def run_query(spark, name: str) -> None:
        spark.sparkContext.setLocalProperty(QUERY_PROPERTY, name)
        result_df = discover_queries()[name](spark.newSession(), str(data_dir))
        if get_reference_sql(name) and name not in TOO_SLOW_IN_SQL:
            assert_matches_sql(result_df, get_reference_sql(name), data_dir)
        else:
            result_df.toArrow()

    with logged_session(log_dir, SCALED_DOWN_SETTINGS) as spark, ThreadPoolExecutor(
        4
    ) as pool:
        futures = {
            name: pool.submit(run_query, spark, name)
            for name in get_selected_names(request)
        }
    return futures, _get_shuffle_read_counts(log_dir)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_hot_key_does_not_cause_task_skew(hot_runs, name):
    futures, counts_by_query = hot_runs
    futures[name].result()
    skewed_stages = [
        read_counts
        for read_counts in counts_by_query[name]
        if max(read_counts) > 0.8 * HOT_KEY_ROW_COUNT
        and max(read_counts) > 0.2 * sum(read_counts)
    ]
    assert not skewed_stages
