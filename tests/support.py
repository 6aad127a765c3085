"""Helpers for building test inputs, comparing results and inspecting query plans."""

import json
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.times import utc
from tillhouse.model import to_ddl
from tillhouse.queries import (
    gold_sql,
    ingest_sql,
    nightly_sql,
    reports_sql,
    silver_sql,
    streams_sql,
)
from tillhouse.session import build_session
from tillhouse.sources.broker import MESSAGE_COLUMNS

SESSION_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Tests run many short jobs, which need little memory but compile a lot of generated code.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=768m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.log.level": "OFF",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

EXECUTOR_LOSS_INTERVAL_SECONDS = 1
MAX_EXECUTOR_LOSSES = 30


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a query, or None if it is not defined."""
    modules = (ingest_sql, silver_sql, gold_sql, nightly_sql, reports_sql, streams_sql)
    return next(
        (
            vars(module)[query_name.upper()]
            for module in modules
            if query_name.upper() in vars(module)
        ),
        None,
    )


def get_selected_names(request, **param_filters) -> list[str]:
    """Return the ``name`` parameter of each selected test in the requesting module that matches ``param_filters``."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    return [
        params["name"]
        for params in selected_params
        if param_filters.items() <= params.items()
    ]


def create_df(spark, schema: str | Mapping[str, str], rows):
    """Create a DataFrame from tuples or dicts. Missing columns default to null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def at(time_of_day: str) -> datetime:
    """Convert a time of day, such as ``10:05``, to a UTC timestamp on the date used by the streaming tests."""
    hour, minute = map(int, time_of_day.split(":"))
    return utc(2026, 6, 29) + timedelta(hours=hour, minutes=minute)


def make_event_json(
    event_id, time_of_day: str | None, event_type: str = "payment_received", **fields
) -> str:
    """Build the JSON payload for an order event."""
    event_ts = time_of_day and at(time_of_day).isoformat(
        timespec="milliseconds"
    ).replace("+00:00", "Z")
    defaults = {
        "event_id": event_id,
        "event_type": event_type,
        "event_ts": event_ts,
        "order_id": 1,
        "order_amount": 1,
    }
    return json.dumps(defaults | fields)


def messages(spark, *values: str | None):
    """Create a DataFrame of broker messages with the given values at consecutive offsets in one partition."""
    rows = [
        (
            None,
            None if value is None else value.encode(),
            "orders",
            0,
            offset,
            at("12:00"),
        )
        for offset, value in enumerate(values)
    ]
    return create_df(spark, MESSAGE_COLUMNS, rows)


@cache
def database(data_dir: Path):
    """Return a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _to_utc(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Compare float columns last so that rounding errors do not affect the order."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        return [
            (row[i] is not None, row[i])
            for i in sorted(range(len(row)), key=float_indices.__contains__)
        ]

    return sorted(rows, key=sort_key)


def _arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        tuple(map(_to_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def collect_rows(df, *columns) -> list[tuple]:
    """Collect DataFrame rows as sorted tuples, with timestamps in UTC."""
    return _arrow_to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_values(df, column: str) -> list:
    """Collect one DataFrame column as a sorted list."""
    return [value for (value,) in collect_rows(df, column)]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.schema.names, type_names))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_matches_sql(df, sql: str, data_dir: Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = database(data_dir).cursor().sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _arrow_to_sorted_rows(actual), _arrow_to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_values.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def logged_session(logs: Path, values: Mapping[str, str]) -> Iterator[SparkSession]:
    """Stop any active session and yield a temporary one that writes its event log to ``logs``."""
    if active_session := SparkSession.getActiveSession():
        active_session.stop()
    log_options = {
        "enabled": "true",
        "dir": logs.as_uri(),
        "compress": "false",
        "rolling.enabled": "false",
    }
    event_log_settings = {
        f"spark.eventLog.{key}": value for key, value in log_options.items()
    }
    with build_session(
        "tillhouse-logged", {**SESSION_SETTINGS, **event_log_settings, **values}
    ) as spark:
        yield spark


def read_event_log(logs: Path) -> Iterator[dict]:
    """Yield the event log entries of a completed ``logged_session``."""
    with next(logs.glob("local-*")).open() as log_file:
        yield from map(json.loads, log_file)


def _simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


def run_with_executor_losses(
    run: Callable, names: list[str], logs: Path
) -> tuple[dict[str, Future], set[str]]:
    """Call ``run(session, name)`` concurrently under simulated executor loss. Return futures and task end reasons."""
    retry_settings = {
        "spark.master": "local[*,4]",
        "spark.stage.maxConsecutiveAttempts": str(MAX_EXECUTOR_LOSSES + 1),
    }
    with logged_session(logs, retry_settings) as spark, ThreadPoolExecutor(
        len(names)
    ) as pool:
        futures = {name: pool.submit(run, spark.newSession(), name) for name in names}
        for _ in range(MAX_EXECUTOR_LOSSES):
            if wait(futures.values(), EXECUTOR_LOSS_INTERVAL_SECONDS).not_done:
                _simulate_executor_loss(spark)
    return futures, {
        event["Task End Reason"]["Reason"]
        for event in read_event_log(logs)
        if "Task End Reason" in event
    }
