"""Ingest the source tables into Bronze, either as configured in the control table or as a full snapshot."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import total
from tillhouse.model import ENTITIES, INGEST_DATE, RESCUED_DATA
from tillhouse.operators.frames import (
    ColumnMapping,
    from_values,
    labelled,
    map_columns,
    stack,
)
from tillhouse.sources.audit import FAILED, SUCCEEDED, JobRun
from tillhouse.sources.control import (
    ControlEntry,
    advance_watermarks,
    collect_control_entries,
)
from tillhouse.sources.databases import Source
from tillhouse.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)


class Copy(NamedTuple):
    """The result of copying one table."""

    entry: ControlEntry
    rows_landed: int
    error: Exception | None = None


def get_load_date(run_start: datetime) -> date:
    """Return a run's ingest date, which is the UTC date of its start time."""
    return run_start.astimezone(timezone.utc).date()


def copy_table(
    source: Source,
    lake: Lakehouse,
    table: str,
    day: date,
    schema: str | None = None,
    mapping: Sequence[ColumnMapping] | None = None,
) -> int:
    """Load a full table into the ``day`` partition, applying an optional column mapping, and return the row count."""
    df = source.read(table, schema)
    if not mapping:
        return lake.bronze(table).land(df, day)
    column_types = {column.target: column.data_type for column in mapping}
    return lake.bronze(table, column_types).land(map_columns(df, mapping), day)


def copy_incremental(
    source: Source, lake: Lakehouse, entry: ControlEntry, day: date
) -> int:
    """Load the rows changed since the entry's watermark into the ``day`` partition and return their count.

    If an earlier run on the same day advanced the watermark, the rows it loaded up to that watermark are not read
    again. They are preserved, and the rest of the partition is overwritten.
    """
    if entry.watermark_column is None:
        raise ValueError(
            f"{entry.table_name} loads incrementally but names no watermark column"
        )
    changes = source.read_changes(
        entry.table_name,
        entry.watermark_column,
        entry.last_loaded_at,
        entry.source_schema,
    )
    already_loaded = F.col(entry.watermark_column) <= F.lit(entry.last_loaded_at)
    return lake.bronze(entry.table_name).land(changes, day, keep=already_loaded)


def land_configured_tables(
    source: Source, lake: Lakehouse, run_start: datetime
) -> list[Copy]:
    """Copy every table listed in the control table. A failed copy writes no rows and does not stop the others."""
    day = get_load_date(run_start)

    def try_copy_table(entry: ControlEntry) -> Copy:
        try:
            if entry.incremental:
                return Copy(entry, copy_incremental(source, lake, entry, day))
            return Copy(
                entry,
                copy_table(source, lake, entry.table_name, day, entry.source_schema),
            )
        except Exception as error:
            logger.warning("the copy of %s failed: %s", entry.table_name, error)
            return Copy(entry, 0, error)

    return map_concurrently(
        lake.spark,
        try_copy_table,
        collect_control_entries(lake.control.read()).values(),
    )


def commit_watermarks(
    lake: Lakehouse, results: Iterable[Copy], run_start: datetime
) -> None:
    """Advance the watermark of each successfully copied incremental table to ``run_start``."""
    loaded_tables = [result.entry.table_name for result in results if not result.error]
    lake.control.replace(
        advance_watermarks(lake.control.read(), loaded_tables, run_start)
    )


def run_ingest(source: Source, lake: Lakehouse, run_start: datetime) -> DataFrame:
    """Ingest every table in the control table, advance the watermarks, and return one status row per table."""
    results = land_configured_tables(source, lake, run_start)
    commit_watermarks(lake, results, run_start)
    status_df = from_values(
        lake.spark,
        {"table_name": "string", "status": "string", "rows_landed": "bigint"},
        [
            (
                result.entry.table_name,
                FAILED if result.error else SUCCEEDED,
                result.rows_landed,
            )
            for result in results
        ],
    )
    report = lake.control.read().join(status_df, "table_name")
    return report.select(
        "table_name", "load_type", "status", "rows_landed", "last_loaded_at"
    )


def take_snapshot(
    source: Source, lake: Lakehouse, day: date, schema: str | None = None
) -> DataFrame:
    """Load all five tables in full into the ``day`` partition and return a summary. Watermarks are not updated."""
    map_concurrently(
        lake.spark, lambda table: copy_table(source, lake, table, day, schema), ENTITIES
    )
    return stack(
        lake.bronze(name)
        .read([day])
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(day).alias(INGEST_DATE),
            F.count("*").alias("rows_landed"),
            F.count_if(F.col(entity.key).isNull()).alias("null_key_rows"),
            F.max(entity.version).alias("newest_change"),
        )
        for name, entity in ENTITIES.items()
    )


def copy_with_audit(
    source: Source,
    lake: Lakehouse,
    run: JobRun,
    tables: Iterable[str] = tuple(ENTITIES),
    schema: str | None = None,
) -> None:
    """Copy full tables sequentially, logging each start and end to the audit log. The first failure aborts the run."""
    for table in tables:
        lake.audit.track(
            run,
            partial(copy_table, source, lake, table, get_load_date(run.start), schema),
            table,
        )


def summarize_loads(bronze_df: DataFrame, price_column: str) -> DataFrame:
    """Return the row count, rescued row count and control total of ``price_column`` for each load of a Bronze table."""
    return bronze_df.groupBy(INGEST_DATE).agg(
        F.count("*").alias("row_count"),
        F.count(RESCUED_DATA).alias("rescued_rows"),
        total(price_column).alias("price_total"),
    )


def check_load_volumes(
    bronze: Mapping[str, DataFrame], lookback_loads: int = 7, factor: int = 3
) -> DataFrame:
    """Detect volume anomalies by comparing each load's row count with the rolling median of the preceding loads.

    ``alert`` is ``high`` or ``low`` when one exceeds ``factor`` times the other, such as after a backfill or a
    truncated extract. A missed nightly load shows up in the next load's ``days_since_previous``.
    """
    loads = stack(
        labelled(df.groupBy(INGEST_DATE).count(), table_name=name)
        for name, df in bronze.items()
    )
    window = Window.partitionBy("table_name").orderBy(INGEST_DATE)
    row_count = F.col("count")
    median = F.percentile("count", 0.5).over(window.rowsBetween(-lookback_loads, -1))
    return loads.select(
        "table_name",
        INGEST_DATE,
        F.datediff(INGEST_DATE, F.lag(INGEST_DATE).over(window)).alias(
            "days_since_previous"
        ),
        row_count.alias("row_count"),
        median.alias("usual_rows"),
        F.when(row_count > median * factor, "high")
        .when(row_count * factor < median, "low")
        .alias("alert"),
    )
