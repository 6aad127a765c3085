"""Tests for the JDBC, CSV and Kafka sources and the control and audit tables. All credentials are fake."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    collect_values,
)
from tillhouse.functions.times import utc
from tillhouse.sources.audit import FAILED, STARTED, SUCCEEDED, JobRun, get_run_history
from tillhouse.sources.broker import KafkaFeed
from tillhouse.sources.control import (
    INITIAL_WATERMARK,
    advance_watermarks,
    collect_control_entries,
    create_control_table,
    get_watermark,
)
from tillhouse.sources.csv_files import read_raw_csv, write_raw_csv
from tillhouse.sources.databases import JdbcSource

START_TIME = utc(2026, 7, 1, 2)


@pytest.fixture(scope="module")
def database_url(spark):
    """Create an orders table in Spark's embedded Derby database (in-memory, no open port) and return its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    rows = [(key, utc(2026, 6, key or 1)) for key in (None, None, 1, 1, 2, 9, 20, 30)]
    create_df(spark, "ORDER_ID bigint, UPDATED_AT timestamp", rows).write.jdbc(
        url, "shop.orders"
    )
    return url


def test_partitioned_jdbc_read_preserves_null_and_duplicate_keys(spark, database_url):
    jdbc_conf = {
        "spark.tillhouse.database.url": database_url,
        "spark.tillhouse.database.connections": "4",
    }
    with settings(spark, jdbc_conf):
        orders_df = JdbcSource.from_settings(spark).read("orders", "shop")
    assert "numPartitions=4" in get_physical_plan(orders_df)
    assert collect_values(orders_df, "order_id") == [None, None, 1, 1, 2, 9, 20, 30]


def test_incremental_read_pushes_down_watermark_filter(spark, database_url):
    changes_df = JdbcSource(spark, database_url).read_changes(
        "orders", "updated_at", utc(2026, 6, 9), "shop"
    )
    assert "*GreaterThan(UPDATED_AT" in get_physical_plan(changes_df)
    assert collect_values(changes_df, "order_id") == [20, 30]


def test_incremental_read_partitions_time_range_across_connections(spark, database_url):
    def collect_changes(watermark) -> list[tuple]:
        changes_df = JdbcSource(spark, database_url, connections=2).read_changes(
            "orders", "updated_at", watermark, "shop"
        )
        return collect_rows(changes_df, "order_id", F.spark_partition_id())

    assert collect_changes(utc(2026, 6, 18)) == [(20, 0), (30, 1)]
    assert collect_changes(START_TIME) == []
    assert [partition_id for _, partition_id in collect_changes(INITIAL_WATERMARK)] == [
        0
    ] * 6 + [1] * 2


def test_jdbc_read_rejects_sql_injection_in_table_name(spark, database_url):
    with pytest.raises(ValueError, match="identifier"):
        JdbcSource(spark, database_url).read("orders; DROP TABLE orders")


def test_csv_round_trip_preserves_values(spark, folder):
    values = [" padded ", 'a, "b"', "two\nlines", "#\\", "ゼル", None]
    df = create_df(
        spark,
        "name string, note string",
        [(value, "x") for value in values] + [(None, None)],
    )
    write_raw_csv(df, (folder / "cells").path)
    assert collect_rows(
        read_raw_csv(spark, (folder / "cells").path, df.columns)
    ) == collect_rows(df)
    with pytest.raises(Exception, match="header does not conform"):
        read_raw_csv(spark, (folder / "cells").path, ["note", "name"]).collect()


def test_kafka_feed_loads_settings_and_hides_password_in_repr(spark):
    broker_conf = dict(
        servers="broker.invalid:9092",
        topic="orders",
        username="me",
        password='p"w',
        minPartitions="64",
    )
    with settings(
        spark,
        {f"spark.tillhouse.broker.{key}": value for key, value in broker_conf.items()},
    ):
        feed = KafkaFeed.from_settings(spark)
    options = feed.connection()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert options["kafka.sasl.jaas.config"].endswith(r'username="me" password="p\"w";')
    assert (feed.connector, options["minPartitions"]) == ("kafka", "64")
    assert 'p"w' not in repr(feed)


def test_kafka_feed_rejects_incomplete_settings(spark):
    with pytest.raises(ValueError, match="spark.tillhouse.broker.servers"):
        KafkaFeed.from_settings(spark)
    with pytest.raises(ValueError, match="both"):
        KafkaFeed(spark, "broker.invalid:9092", "orders", username="me")


def test_watermark_advances_only_for_loaded_incremental_tables(spark):
    control_df = advance_watermarks(
        create_control_table(spark, "shop"), ["customers", "orders"], START_TIME
    )
    assert [
        name
        for name, entry in collect_control_entries(control_df).items()
        if entry.last_loaded_at == START_TIME
    ] == ["orders"]
    assert (
        get_watermark(control_df, "payments")
        == get_watermark(control_df, "unknown")
        == INITIAL_WATERMARK
    )


def test_audit_logs_start_before_task_and_outcome_after(lake):
    def successful_task() -> int:
        assert collect_values(lake.audit.read(), "status") == [STARTED]
        return 7

    def failing_task() -> int:
        raise OSError("x" * 5000)

    run = JobRun("copy", START_TIME)
    lake.audit.track(run, successful_task, "orders")
    with pytest.raises(OSError):
        lake.audit.track(run, failing_task, "payments")
    lake.audit.append(run, STARTED)
    assert collect_rows(
        lake.audit.read(), "audit_id", "status", "row_count", F.length("error_message")
    ) == [
        (1, STARTED, None, None),
        (2, SUCCEEDED, 7, None),
        (3, STARTED, None, None),
        (4, FAILED, None, 4000),
        (5, STARTED, None, None),
    ]
    outcomes = collect_rows(get_run_history(lake.audit.read()), "table_name", "outcome")
    assert outcomes == [
        (None, "Unfinished"),
        ("orders", SUCCEEDED),
        ("payments", FAILED),
    ]


def test_audit_rejects_invalid_status(lake):
    with pytest.raises(ValueError, match="status"):
        lake.audit.append(JobRun("copy", START_TIME), "Running")
    assert lake.audit.read().isEmpty()
