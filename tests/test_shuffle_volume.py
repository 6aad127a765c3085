"""Tests for the shuffle volume of expensive steps when every table exceeds the auto-broadcast threshold."""

import pytest

from tests.support import (
    read_event_log,
    logged_session,
    collect_rows,
    settings,
    collect_values,
)
from tillhouse.learning.recommendations import recommend_products
from tillhouse.model import ORDER_ITEMS, ORDERS, SUPPLIER_PRICES
from tillhouse.operators import joins
from tillhouse.operators.baskets import Baskets
from tillhouse.plans.fact_refresh import refresh_fact_sales
from tillhouse.plans.gold import build_star, fact_sales
from tillhouse.plans.silver import load_entity

ROW_COUNT = 20_000
# Use every 400th key to spread a small number of changes across the whole table.
SPARSE_KEYS = range(0, ROW_COUNT, 400)


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    return tmp_path_factory.mktemp("event_log")


@pytest.fixture(scope="module")
def spark(logs):
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    }
    with logged_session(
        logs, thresholds | {"spark.shuffle.compress": "true"}
    ) as session:
        yield session


@pytest.fixture
def shuffled(spark, logs):
    """Return a function that runs an action and measures its shuffle write in ``Records`` or ``Bytes``."""

    def get_total_shuffle_write(unit: str) -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        task_metrics = (
            event["Task Metrics"]
            for event in read_event_log(logs)
            if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for metrics in task_metrics
        )

    def measure_shuffle_write(action, unit: str = "Records") -> int:
        baseline = get_total_shuffle_write(unit)
        action()
        return get_total_shuffle_write(unit) - baseline

    return measure_shuffle_write


def make_orders(spark, keys: range, status: str = "Placed", version: int = 1):
    row_sql = f"id, id % 7, DATE '2026-01-01', '{status}', 10, timestamp_seconds(0), timestamp_seconds({version})"
    return make_typed_df(spark, keys, ORDERS, row_sql)


def items(spark, keys: range, order_id_sql: str = "id", quantity: int = 1):
    return make_typed_df(
        spark,
        keys,
        ORDER_ITEMS,
        f"id, {order_id_sql}, id % 10, {quantity}, 10, timestamp_seconds(0)",
    )


def make_prices(spark):
    """Create two prices each for products 1 to 3, one each for 4 to 7, and two with a null product ID."""
    return make_typed_df(
        spark,
        range(12),
        SUPPLIER_PRICES,
        "nullif(id % 8, 0), 'Kite', 'Acme', id, DATE '2026-01-01'",
    )


def build_fact_from_rows(lake, items_df, orders_df):
    """Write items and orders to Silver and return the sales fact table built from them."""
    lake.silver(ORDER_ITEMS.name).replace(items_df)
    lake.silver(ORDERS.name).replace(orders_df)
    return fact_sales(items_df, orders_df, make_prices(lake.spark))


def make_typed_df(spark, keys: range, table, row_sql: str):
    struct_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in table.columns.items()
    )
    ids_df = spark.range(keys.start, keys.stop, keys.step, 2)
    return ids_df.selectExpr(
        f"cast(struct({row_sql}) AS struct<{struct_fields}>) AS typed"
    ).select("typed.*")


def test_sparse_upsert_does_not_shuffle_target_table(spark, lake, shuffled):
    load_entity(lake, ORDERS, make_orders(spark, range(ROW_COUNT)))
    assert (
        shuffled(
            lambda: load_entity(
                lake, ORDERS, make_orders(spark, SPARSE_KEYS, "Shipped", 2)
            )
        )
        < ROW_COUNT / 10
    )
    stored_df = lake.silver(ORDERS.name).read()
    assert collect_values(stored_df, "order_id") == list(range(ROW_COUNT))
    assert collect_values(stored_df.filter("status = 'Shipped'"), "order_id") == list(
        SPARSE_KEYS
    )


def test_recommender_training_does_not_shuffle_latent_factors_per_purchase(
    spark, shuffled
):
    num_purchases = 3 * ROW_COUNT
    num_factors = 16
    iterations = 2
    purchases_df = spark.range(num_purchases).selectExpr(
        "id % 3000 AS customer_id", "pmod(xxhash64(id), 200) AS product_id"
    )
    shuffle_bytes = shuffled(
        lambda: recommend_products(
            purchases_df.distinct(), tastes=num_factors, iterations=iterations
        ),
        "Bytes",
    )
    assert shuffle_bytes < num_purchases * num_factors * 8 / 2


def test_sparse_refresh_does_not_shuffle_full_items_or_fact_table(
    spark, lake, shuffled
):
    existing_df = items(spark, range(ROW_COUNT), "id % 99")
    updates_df = items(spark, SPARSE_KEYS, "id % 99", quantity=2)
    lake.mart("fact_sales").replace(
        build_fact_from_rows(lake, existing_df, make_orders(spark, range(99)))
    )
    expected_df = build_fact_from_rows(
        lake,
        existing_df.join(updates_df, "order_item_id", "left_anti").union(updates_df),
        make_orders(spark, range(99)),
    )
    assert (
        shuffled(
            lambda: refresh_fact_sales(
                lake, updates_df, make_orders(spark, range(0)), make_prices(spark)
            )
        )
        < ROW_COUNT / 10
    )
    assert collect_rows(lake.mart("fact_sales").read()) == collect_rows(expected_df)


def test_fact_sales_shuffles_lines_once_unless_prices_exceed_broadcast_limit(
    spark, shuffled, monkeypatch
):
    results = []

    def build_fact() -> None:
        results.append(
            collect_rows(
                fact_sales(
                    items(spark, range(ROW_COUNT), "id % 99"),
                    make_orders(spark, range(99)),
                    make_prices(spark),
                )
            )
        )

    assert shuffled(build_fact) < 1.1 * ROW_COUNT
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 11)
    assert shuffled(build_fact) > 2 * ROW_COUNT
    assert results[0] == results[1]


def test_aggregating_published_sales_view_shuffles_lines_once(spark, lake, shuffled):
    build_fact_from_rows(
        lake, items(spark, range(ROW_COUNT), "id % 99"), make_orders(spark, range(99))
    )
    lake.silver(SUPPLIER_PRICES.name).replace(
        make_prices(spark).union(make_prices(spark).filter("product_id IN (1, 4)"))
    )
    build_star(lake, lake.read_silver(), "volume")
    published_df = spark.table("volume.sales_enriched")
    assert (
        shuffled(published_df.groupBy("status").sum("gross_revenue").collect)
        < 1.1 * ROW_COUNT
    )
    assert collect_rows(published_df) == collect_rows(
        spark.table("volume_sales_enriched")
    )


@pytest.mark.parametrize("cores, moved", [(12, 0), (500, ROW_COUNT)])
def test_table_write_shuffles_only_on_large_clusters(
    spark, lake, shuffled, monkeypatch, cores, moved
):
    table = lake.silver(ORDERS.name)
    df = spark.range(0, ROW_COUNT, 1, 100).toDF("order_id")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        assert shuffled(lambda: table.replace(df)) == moved
    assert len(table.read().inputFiles()) <= table.FEW_TASKS
    assert collect_values(table.read(), "order_id") == list(range(ROW_COUNT))


def test_refresh_shuffles_only_orders_of_recomputed_lines(spark, lake, shuffled):
    lake.mart("fact_sales").replace(
        build_fact_from_rows(
            lake, items(spark, SPARSE_KEYS), make_orders(spark, range(ROW_COUNT))
        )
    )
    updates_df = items(spark, SPARSE_KEYS, quantity=2)
    expected_df = build_fact_from_rows(
        lake, updates_df, make_orders(spark, range(ROW_COUNT))
    )
    assert (
        shuffled(
            lambda: refresh_fact_sales(
                lake, updates_df, make_orders(spark, SPARSE_KEYS), make_prices(spark)
            )
        )
        < ROW_COUNT / 10
    )
    assert collect_rows(lake.mart("fact_sales").read()) == collect_rows(expected_df)


def test_centrality_shuffles_basket_items_once_across_iterations(spark, shuffled):
    baskets = Baskets(
        spark.range(ROW_COUNT).selectExpr("id div 4", "pmod(xxhash64(id), 1000)")
    )
    assert (
        shuffled(lambda: baskets.centrality(iterations=6).collect()) < 1.2 * ROW_COUNT
    )


def test_insert_does_not_shuffle_existing_keys(spark, lake, shuffled):
    load_entity(lake, ORDER_ITEMS, items(spark, range(ROW_COUNT)))
    batch_df = items(spark, range(0, ROW_COUNT + 1, SPARSE_KEYS.step), quantity=2)
    assert shuffled(lambda: load_entity(lake, ORDER_ITEMS, batch_df)) < ROW_COUNT / 10
    stored_rows = collect_rows(
        lake.silver(ORDER_ITEMS.name).read(), "order_item_id", "quantity"
    )
    assert stored_rows == [*((key, 1) for key in range(ROW_COUNT)), (ROW_COUNT, 2)]
