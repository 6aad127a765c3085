"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from tests.support import make_event_json, create_df, messages, collect_values
from tillhouse.cli import main
from tillhouse.model import PRODUCTS
from tillhouse.queries.dataset import Dataset
from tillhouse.streaming.events import PLACED


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_batch_commands(spark, run, lake, odd_shop):
    lake_args = ("--lake", lake.root.path)
    csv_folder = Dataset(spark, str(odd_shop)).csv_folder()
    assert "incremental" in run("init", *lake_args)
    input_args = ("--exports", odd_shop, "--csv", csv_folder)
    assert "relationships" in run(
        "nightly", *lake_args, *input_args, "--at", "2026-07-01T02:00"
    )
    assert "1900-01-01" in run("init", *lake_args)
    assert "Succeeded" in run("runs", *lake_args)
    assert "|1096 " in run(
        "sql", "SELECT count(*) AS calendar_days FROM gold_dim_date", *lake_args
    )
    assert "category" in run("dashboard", *lake_args)
    assert "gate_passed" in run("gate", *lake_args, status=1)
    assert "out_of_range" in run("quarantine", *lake_args)
    assert "outdated_rows" in run("drift", *lake_args, "--exports", odd_shop)
    assert "2026-07-02" in run(
        "snapshot", *lake_args, "--exports", odd_shop, "--at", "2026-07-02T05:30+05:30"
    )
    run("rebuild-orders", *lake_args)
    orders_path = lake.silver("orders").folder.path
    assert run("superseded", orders_path) == ""
    for target in ("gold", "ci"):
        run("register", *lake_args, "--target", target)
    assert run("superseded", orders_path) == f"{orders_path}/table_version=1\n"
    assert "duplicate_keys" in run(
        "silver", *lake_args, "--csv", csv_folder, "--at", "2026-07-02"
    )
    assert "stg_orders" in run("build", *lake_args, "--target", "trial")
    assert "relationships" in run("check", *lake_args, "--target", "trial")
    assert (
        spark.table("trial.fact_sales").count()
        == lake.mart("fact_sales", "trial").read().count()
    )
    assert "refunded_at" in run(
        "onboard", "refunds", *lake_args, "--watermark-column", "refunded_at"
    )


def test_streaming_commands(spark, run, folder, store):
    events_args = ("--events", store.root.path)
    inbox = (folder / "inbox").path
    messages(
        spark,
        make_event_json("a", "10:00", order_amount=12.5),
        make_event_json("b", "10:30"),
    ).write.parquet(inbox)
    assert "12.5" in run("stream", *events_args, "--inbox", inbox)
    assert "13.5" in run("hourly", *events_args, "--at", "2026-06-29T11:00Z")
    assert run("hourly", *events_args, "--at", "2026-06-29T13:00Z", status=1) == ""
    assert "recovered_orders" in run("repair", *events_args)
    assert run("superseded-events", *events_args) == ""


def test_live_table_commands(spark, run, folder, lake, store):
    events_args = ("--events", store.root.path)
    inbox = (folder / "inbox").path
    outbox = (folder / "outbox").path
    lake.silver(PRODUCTS.name).replace(
        create_df(spark, PRODUCTS.columns, [(77, "Kite", "Toys")])
    )
    assert "stage" in run("order-states", *events_args)
    unpaid_event = make_event_json(
        "unpaid", "10:00", PLACED, order_id=2, product_id=77, city="Porto"
    )
    later_events = [
        make_event_json("placed", "11:00", PLACED),
        make_event_json("paid", "11:00", product_id=77),
    ]
    messages(spark, unpaid_event, *later_events, "ping").write.parquet(inbox)
    run("stream", *events_args, "--inbox", inbox)

    assert "no_event_id" in run("validate", *events_args)
    assert "Porto" in run("arrivals", *events_args)
    assert "|unpaid " in run("match-payments", *events_args)
    assert "payment_received" in run("order-states", *events_args)
    assert "Toys" in run("category-revenue", *events_args, "--lake", lake.root.path)
    assert "|77 " in run("most-ordered", *events_args)
    for _ in range(2):
        run(
            "publish",
            *events_args,
            "--outbox",
            outbox,
            "--checkpoint",
            (folder / "sent").path,
        )
    assert spark.read.parquet(outbox).count() == 3


def test_lists_named_queries_and_writes_results(spark, run, odd_shop, tmp_path):
    assert "top_products: The ten products with the most revenue." in run("list")
    run("--output", tmp_path / "result", "query", "bronze_preview", "--data", odd_shop)
    assert (
        collect_values(spark.read.parquet(str(tmp_path / "result")), "table_name")
        == ["orders"] * 5
    )


def test_named_query_accepts_date_parameters(run, odd_shop):
    query_args = ("query", "calendar_daily_revenue", "--data", odd_shop)
    assert (
        run(*query_args, "--set", "calendar=2030-01-01/2030-01-03").count("January")
        == 3
    )
    with pytest.raises(ValueError, match="calendar"):
        run(*query_args, "--set", "today=2030-01-01")
