"""Tests for the nightly job and its steps on a small dataset, covering stored output and state after failures."""

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, settings, collect_values
from tillhouse.functions.times import DAY, HOUR, utc
from tillhouse.model import (
    ENTITIES,
    FLAT_FILES,
    ORDER_ITEMS,
    ORDERS,
    SILVER_TABLES,
    Period,
)
from tillhouse.operators.frames import from_values
from tillhouse.plans import gold, ingest, nightly, quality, sales, silver
from tillhouse.plans.fact_refresh import maintain_fact_sales, refresh_fact_sales
from tillhouse.plans.selection import filter_booked
from tillhouse.sources.control import (
    CONTROL_COLUMNS,
    INITIAL_WATERMARK,
    collect_control_entries,
    create_control_table,
    upsert_control_entry,
)
from tillhouse.sources.databases import Source
from tillhouse.sources.lakehouse import RANGE_WIDTH_SETTING
from tillhouse.sources.stored import KeyedTable

NIGHTLY_RUN_TIME = utc(2026, 7, 1, 2)
BEFORE = NIGHTLY_RUN_TIME - HOUR
AFTER = NIGHTLY_RUN_TIME + HOUR
SALE_DAY = date(2026, 6, 30)


def make_order(key: int, status: str, updated_at=BEFORE) -> tuple:
    return key, 1, SALE_DAY, status, Decimal(30), BEFORE, updated_at


def make_item(key: int, order_id: int, quantity: int = 3, created_at=BEFORE) -> tuple:
    return key, order_id, 1, quantity, Decimal(10), created_at


@dataclass
class InMemorySource(Source):
    """A source backed by in-memory tables. Tables listed in ``down`` fail when their rows are evaluated."""

    spark: SparkSession
    down: set[str] = field(default_factory=set)

    def __post_init__(self):
        self.tables = {
            "customers": [
                (1, "Ana", "ana@example.org", "porto", SALE_DAY, BEFORE),
                (2, "Bo"),
            ],
            "products": [(1, "Kite", "Toys", Decimal(10), BEFORE)],
            "orders": [make_order(1, "Placed")],
            "order_items": [make_item(1, 1)],
            "payments": [(1, 1, Decimal(30), "UPI", BEFORE, BEFORE)],
        }

    def read(self, table: str, schema: str | None = None):
        df = create_df(self.spark, ENTITIES[table].columns, self.tables[table])
        return (
            df.filter(F.assert_true(F.col("order_id") < 0).isNull())
            if table in self.down
            else df
        )

    def silver(self) -> dict:
        flat_file_dfs = {
            name: create_df(self.spark, table.columns, [])
            for name, table in FLAT_FILES.items()
        }
        return flat_file_dfs | {name: self.read(name) for name in ENTITIES}


@pytest.fixture
def shop(spark, lake) -> InMemorySource:
    lake.control.replace(create_control_table(spark, "shop"))
    return InMemorySource(spark)


@pytest.fixture
def csv_folder(tmp_path) -> str:
    lines = {
        "marketing_spend": "2026-06-30,Search,Summer,12.5,40",
        "supplier_price_list": "1,Kite,Acme,4,2024-01-01",
    }
    for name, line in lines.items():
        (tmp_path / f"{name}.csv").write_text(
            f"{','.join(FLAT_FILES[name].columns)}\n{line}\n"
        )
    return str(tmp_path)


def get_watermarks(lake) -> set:
    return {
        entry.last_loaded_at
        for entry in collect_control_entries(lake.control.read()).values()
        if entry.incremental
    }


def test_consecutive_nightly_runs(shop, csv_folder, lake):
    checks_df = nightly.run_nightly(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    assert collect_values(checks_df, "passed") == [True] * 18
    metric_columns = ("gross_revenue", "gross_profit", "gross_margin_pct")
    assert collect_rows(lake.mart("fact_sales").read(), *metric_columns) == [
        (30, 18, 60)
    ]

    shop.tables["customers"].pop()
    shop.tables["orders"] = [
        make_order(1, " SHIPPED ", AFTER),
        make_order(2, "Placed", AFTER),
        make_order(3, "Placed", None),
    ]
    shop.tables["order_items"] = [make_item(1, 1, 9, AFTER), make_item(2, 2, 1, AFTER)]
    nightly.run_nightly(shop, csv_folder, lake, NIGHTLY_RUN_TIME + DAY)
    fact_df = lake.spark.sql(
        "SELECT order_item_id, status, quantity FROM gold_fact_sales"
    )
    assert collect_rows(fact_df) == [(1, "Shipped", 3), (2, "Placed", 1)]
    assert collect_values(lake.mart("dim_customer").read(), "customer_id") == [1]
    client_session = lake.spark.newSession()
    for name in (*gold.VIEWS, *gold.MARTS):
        published_df = client_session.table(f"gold.{name}")
        built_df = lake.spark.table(f"gold_{name}")
        assert (published_df.dtypes, collect_rows(published_df)) == (
            built_df.dtypes,
            collect_rows(built_df),
        )
    assert collect_values(lake.bronze("payments").read(), "ingest_date") == [
        NIGHTLY_RUN_TIME.date()
    ]
    assert get_watermarks(lake) == {NIGHTLY_RUN_TIME + DAY}
    assert collect_rows(lake.audit.read(), "audit_id", "status", "row_count") == [
        (1, "Started", None),
        (2, "Succeeded", 6),
        (3, "Started", None),
        (4, "Succeeded", 6),
    ]


def test_retry_completes_run_that_failed_between_merges(
    shop, csv_folder, lake, monkeypatch
):
    def fail_insert(*args, **kwargs):
        raise OSError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "insert", fail_insert)
        lake.silver(ORDER_ITEMS.name).replace(
            create_df(lake.spark, ORDER_ITEMS.columns, [make_item(7, 1)])
        )
        nightly.run_nightly(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    assert collect_values(lake.read_silver()["orders"], "order_id") == [1]
    assert collect_values(lake.read_silver()["order_items"], "order_item_id") == [7]
    assert get_watermarks(lake) == {INITIAL_WATERMARK}

    nightly.run_nightly(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    assert collect_values(lake.mart("fact_sales").read(), "order_item_id") == [1, 7]
    assert lake.bronze("order_items").read().count() == 1
    assert get_watermarks(lake) == {NIGHTLY_RUN_TIME}
    assert collect_rows(lake.audit.read(), "audit_id", "status", "error_message") == [
        (1, "Started", None),
        (2, "Failed", "OSError: made to stop"),
        (3, "Started", None),
        (4, "Succeeded", None),
    ]


def test_nightly_fact_refresh_matches_full_rebuild(shop, csv_folder, lake):
    fact_table = lake.mart("fact_sales")

    def run_and_verify(day_offset: int) -> int:
        nightly.run_nightly(
            shop,
            csv_folder,
            lake,
            NIGHTLY_RUN_TIME + day_offset * DAY,
            refresh_fact=True,
        )
        assert collect_rows(lake.spark.table("gold_fact_sales")) == collect_rows(
            gold.mart("fact_sales", lake.read_silver())
        )
        return fact_table.last_replaced()

    initial_version = run_and_verify(0)
    # Simulate a run that advances the watermarks but stops before updating the star schema.
    shop.tables["orders"] = [
        make_order(1, "Shipped", AFTER),
        make_order(2, "Placed", AFTER),
    ]
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME + DAY)
    shop.tables["order_items"] = [make_item(2, 2, 1, AFTER + DAY)]
    assert run_and_verify(3) == initial_version
    assert collect_rows(fact_table.read(), "order_item_id", "status") == [
        (1, "Shipped"),
        (2, "Placed"),
    ]


def test_price_change_recomputes_one_product_and_silver_overwrite_recomputes_all(
    spark, shop, csv_folder, lake
):
    fact_table = lake.mart("fact_sales")

    def refresh_and_collect() -> list[tuple]:
        maintain_fact_sales(lake, NIGHTLY_RUN_TIME.date() + DAY)
        return collect_rows(fact_table.read(), "product_id", "status", "supplier_cost")

    shop.tables["order_items"].append((2**30, 1, 2, 1, Decimal(10), BEFORE))
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    assert refresh_and_collect() == [(1, "Placed", 4), (2, "Placed", None)]
    files_before = set(fact_table.read().inputFiles())
    price_list_path = Path(csv_folder, "supplier_price_list.csv")
    price_list_path.write_text(price_list_path.read_text().replace("Acme,4", "Acme,5"))
    silver.load_flat_file(
        lake, FLAT_FILES["supplier_price_list"], csv_folder, NIGHTLY_RUN_TIME.date()
    )
    assert refresh_and_collect() == [(1, "Placed", 5), (2, "Placed", None)]
    assert collect_values(
        spark.read.parquet(*set(fact_table.read().inputFiles()) - files_before),
        "product_id",
    ) == [1]

    lake.silver(ORDERS.name).replace(
        create_df(spark, ORDERS.columns, [make_order(1, "Returned")])
    )
    assert refresh_and_collect() == [(1, "Returned", 5), (2, "Returned", None)]


def test_load_rewrites_only_affected_key_ranges(spark, lake):
    def load_orders(*rows: tuple) -> set[str]:
        silver.load_entity(lake, ORDERS, create_df(spark, ORDERS.columns, rows))
        return set(lake.silver(ORDERS.name).read().inputFiles())

    with settings(spark, {RANGE_WIDTH_SETTING: "10"}):
        files_before = load_orders(
            *(make_order(key, "Placed") for key in (1, 2, 11, 21, 22))
        )
    files_after = load_orders(
        make_order(22, "Shipped", AFTER), make_order(31, "Placed")
    )
    assert collect_values(
        spark.read.parquet(*files_after & files_before), "order_id"
    ) == [1, 2, 11]
    assert collect_values(
        spark.read.parquet(*files_after - files_before), "order_id"
    ) == [21, 22, 31]


def test_bronze_rescues_schema_mismatches_and_preserves_raw_csv_values(
    shop, csv_folder, lake, monkeypatch
):
    def read_with_schema_drift(table: str, schema=None):
        drifted_columns = {"order_amount": F.lit("1,234.50"), "channel": F.lit("app")}
        return InMemorySource.read(shop, table).withColumns(
            drifted_columns if table == "orders" else {}
        )

    monkeypatch.setattr(shop, "read", read_with_schema_drift)
    with Path(csv_folder, "marketing_spend.csv").open("a") as spend_file:
        spend_file.write('n/a, Mail ,"a\nb","1,234.50",\n')
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    rescued_data = '{"order_amount":"1,234.50","channel":"app"}'
    assert collect_rows(
        lake.bronze("orders").read(), "order_amount", "_rescued_data"
    ) == [(None, rescued_data)]
    raw_values = ("n/a", " Mail ", "a\nb", "1,234.50", None)
    assert (*raw_values, None, NIGHTLY_RUN_TIME.date()) in collect_rows(
        lake.bronze("marketing_spend").read()
    )
    assert collect_values(lake.read_silver()["marketing_spend"], "spend_amount") == [
        None,
        Decimal("12.5"),
    ]


def test_incremental_load_overwrites_same_day_snapshot(shop, lake):
    entry = collect_control_entries(lake.control.read())["orders"]._replace(
        last_loaded_at=NIGHTLY_RUN_TIME
    )
    shop.tables["orders"].append(make_order(2, "Placed", AFTER))
    ingest.copy_table(shop, lake, "orders", SALE_DAY)
    ingest.copy_incremental(shop, lake, entry, SALE_DAY)
    assert collect_values(lake.bronze("orders").read(), "order_id") == [2]


def test_snapshot_backfills_rows_missed_by_watermarks(shop, csv_folder, lake):
    shop.tables["orders"].append(make_order(2, "Placed", None))
    shop.tables["order_items"].append(make_item(2, 2))
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    maintain_fact_sales(lake, NIGHTLY_RUN_TIME.date() + DAY)
    ingest.copy_table(shop, lake, ORDERS.name, SALE_DAY)
    nightly.reload_day(lake, csv_folder, SALE_DAY)
    assert collect_values(lake.read_silver()["orders"], "order_id") == [1, 2]
    assert collect_values(lake.read_silver()["customers"], "customer_id") == [1, 2]
    maintain_fact_sales(lake, NIGHTLY_RUN_TIME.date() + DAY)
    assert collect_values(lake.mart("fact_sales").read(), "order_id") == [1, 2]


def test_dimension_switched_to_incremental_keeps_unchanged_rows(shop, csv_folder, lake):
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    lake.control.replace(
        upsert_control_entry(lake.control.read(), "customers", "shop", "updated_at")
    )
    shop.tables["customers"][0] = (1, "Ana", "ana@example.org", "faro", SALE_DAY, AFTER)
    nightly.sync_silver(shop, csv_folder, lake, NIGHTLY_RUN_TIME + DAY)
    assert collect_rows(lake.read_silver()["customers"], "customer_id", "city") == [
        (1, "Faro"),
        (2, None),
    ]


def test_failed_copy_aborts_nightly_run_before_silver(shop, csv_folder, lake):
    shop.down = {"payments"}
    with pytest.raises(nightly.CopyFailedError, match="payments"):
        nightly.run_nightly(shop, csv_folder, lake, NIGHTLY_RUN_TIME)
    assert not any(lake.silver(name).exists() for name in SILVER_TABLES)


def test_ingest_continues_after_failed_copy_and_catches_up_on_next_run(shop, lake):
    def ingest_and_collect(run_start) -> list[tuple]:
        report_df = ingest.run_ingest(shop, lake, run_start).filter(
            F.col("table_name").isin("orders", "payments")
        )
        return collect_rows(
            report_df, "table_name", "status", "rows_landed", "last_loaded_at"
        )

    shop.down = {"payments"}
    assert ingest_and_collect(NIGHTLY_RUN_TIME) == [
        ("orders", "Succeeded", 1, NIGHTLY_RUN_TIME),
        ("payments", "Failed", 0, INITIAL_WATERMARK),
    ]
    assert not lake.bronze("payments").exists()

    shop.down = set()
    shop.tables["orders"] += [
        make_order(2, "Placed", NIGHTLY_RUN_TIME),
        make_order(3, "Placed", AFTER),
    ]
    assert ingest_and_collect(AFTER) == [
        ("orders", "Succeeded", 1, AFTER),
        ("payments", "Succeeded", 1, AFTER),
    ]
    assert collect_values(
        lake.bronze("orders").read([NIGHTLY_RUN_TIME.date()]), "order_id"
    ) == [1, 3]


def test_control_entries_with_missing_table_or_column_fail_independently(shop, lake):
    entries = [
        ("customers", "shop", "Incremental", "updated_at", AFTER),
        ("orders", "shop", "incremental", None, BEFORE),
        ("payments", "shop", "incremental", "changed_on", BEFORE),
        ("refunds", "shop", "full", None, BEFORE),
    ]
    lake.control.replace(from_values(lake.spark, CONTROL_COLUMNS, entries))
    assert collect_rows(
        ingest.run_ingest(shop, lake, NIGHTLY_RUN_TIME),
        "table_name",
        "status",
        "rows_landed",
        "last_loaded_at",
    ) == [
        ("customers", "Succeeded", 2, AFTER),
        *((name, "Failed", 0, BEFORE) for name in ("orders", "payments", "refunds")),
    ]


def test_snapshot_is_idempotent_and_does_not_advance_watermarks(shop, lake):
    first_report, second_report = (
        collect_rows(ingest.take_snapshot(shop, lake, SALE_DAY)) for _ in range(2)
    )
    assert first_report == second_report
    assert first_report[0] == ("customers", SALE_DAY, 2, 0, BEFORE)
    assert get_watermarks(lake) == {INITIAL_WATERMARK}


def test_invalid_latest_version_is_quarantined_intact_and_valid_version_is_kept(
    spark, lake
):
    versions = [
        (*make_item(1, 1), None, SALE_DAY),
        (*make_item(1, 1, 0, AFTER), None, SALE_DAY),
    ]
    bronze_df = create_df(spark, ORDER_ITEMS.landed_columns, versions)
    assert collect_rows(silver.clean_entity(ORDER_ITEMS, bronze_df)) == [
        make_item(1, 1)
    ]
    silver.quarantine_rejects(lake, {ORDER_ITEMS.name: bronze_df})
    assert collect_rows(lake.quarantine(ORDER_ITEMS.name).read()) == [
        (*versions[1], "quantity", "out_of_range")
    ]


def test_release_gate_reports_failed_checks_without_modifying_gold(shop, lake):
    assert (
        collect_values(quality.run_release_gate(lake, shop.silver()), "gate_passed")
        == [True] * 5
    )
    shop.tables["customers"] = []
    with pytest.raises(
        quality.ReleaseBlockedError, match=r"fact_sales.customer_id relationships \(1\)"
    ) as exc_info:
        quality.run_release_gate(lake, shop.silver())
    assert collect_values(exc_info.value.report, "failed_checks") == [0, 0, 0, 0, 1]
    assert collect_values(exc_info.value.report, "gate_passed") == [False] * 5
    assert not any(lake.mart(name).exists() for name in gold.MARTS)


def test_incremental_fact_refresh_matches_full_rebuild(spark, shop, lake):
    prices_df = create_df(
        spark,
        FLAT_FILES["supplier_price_list"].columns,
        [(1, "Kite", "Acme", Decimal(4))] * 2,
    )

    def write_silver_and_build_fact(items: list[tuple], orders: list[tuple]):
        lake.silver(ORDER_ITEMS.name).replace(
            create_df(spark, ORDER_ITEMS.columns, items)
        )
        lake.silver(ORDERS.name).replace(create_df(spark, ORDERS.columns, orders))
        return gold.fact_sales(
            lake.silver(ORDER_ITEMS.name).read(),
            lake.silver(ORDERS.name).read(),
            prices_df,
        )

    items = [make_item(1, 1), make_item(2, 2), make_item(3, 3), make_item(4, 3)]
    orders = [make_order(1, "Placed"), make_order(3, "Placed")]
    lake.mart("fact_sales").replace(write_silver_and_build_fact(items, orders))
    new_items = [make_item(4, 99)]
    new_orders = [make_order(1, "Shipped"), make_order(2, "Placed")]
    rebuilt_df = write_silver_and_build_fact(
        items[:3] + new_items, new_orders + orders[1:]
    )
    incremental_dfs = create_df(spark, ORDER_ITEMS.columns, new_items), create_df(
        spark, ORDERS.columns, new_orders
    )

    assert collect_rows(refresh_fact_sales(lake, *incremental_dfs, prices_df)) == [
        (1, "updated", "Placed", "Shipped", 60, 60),
        (2, "inserted", None, "Placed", None, 60),
        (4, "deleted", "Placed", None, 60, None),
    ]
    assert collect_rows(lake.mart("fact_sales").read()) == collect_rows(rebuilt_df)
    assert refresh_fact_sales(lake, *incremental_dfs, prices_df).isEmpty()


def test_dim_date_includes_start_and_end_dates(spark):
    assert collect_rows(
        gold.dim_date(spark, Period(date(2024, 2, 29), date(2024, 3, 1)))
    ) == [
        (date(2024, 2, 29), 2024, 2, 29, 1, 5, "Thursday", "February"),
        (date(2024, 3, 1), 2024, 3, 1, 1, 6, "Friday", "March"),
    ]


def test_statuses_excluded_from_revenue_are_configurable(spark):
    fact_df = create_df(
        spark, "status string", [("Cancelled",), ("Returned",), (None,)]
    )
    assert collect_values(filter_booked(fact_df), "status") == [None, "Returned"]
    assert collect_values(
        filter_booked(fact_df, ["Cancelled", "Returned"]), "status"
    ) == [None]
    assert filter_booked(fact_df, []).count() == 3


def test_revenue_trend_compares_only_consecutive_months(spark):
    order_dates = [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 3, 1),
        date(2023, 12, 31),
        None,
    ]
    rows = [
        (order_id, order_date, Decimal(10 * order_id))
        for order_id, order_date in enumerate(order_dates, 1)
    ]
    sales_df = create_df(
        spark, "order_id bigint, order_date date, gross_revenue decimal(14,2)", rows
    )
    assert collect_rows(sales.revenue_trend(sales_df)) == [
        (2024, 12, 1, 10, None, None),
        (2025, 1, 1, 20, 10, 100.0),
        (2025, 3, 1, 30, None, None),
    ]
