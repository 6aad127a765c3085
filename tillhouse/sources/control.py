"""The control table, which lists the source tables to load with their load types and watermarks."""

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import EPOCH, MICROSECOND, utc
from tillhouse.model import ENTITIES, RefreshMode
from tillhouse.operators.frames import from_values

FULL = "full"
INCREMENTAL = "incremental"
INITIAL_WATERMARK = utc(1900, 1, 1)

CONTROL_COLUMNS = {
    "table_name": "string",
    "source_schema": "string",
    "load_type": "string",
    "watermark_column": "string",
    "last_loaded_at": "timestamp",
}


class ControlEntry(NamedTuple):
    """One row of the control table."""

    table_name: str
    source_schema: str
    load_type: str
    watermark_column: str | None
    last_loaded_at: datetime

    @property
    def incremental(self) -> bool:
        return self.load_type == INCREMENTAL


def create_control_table(spark: SparkSession, source_schema: str) -> DataFrame:
    """Build the initial control table: dimensions load in full, other tables incrementally by version timestamp."""
    entries = [
        (
            ControlEntry(entity.name, source_schema, FULL, None, INITIAL_WATERMARK)
            if entity.refresh is RefreshMode.REPLACE
            else ControlEntry(
                entity.name,
                source_schema,
                INCREMENTAL,
                entity.version,
                INITIAL_WATERMARK,
            )
        )
        for entity in ENTITIES.values()
    ]
    return from_values(spark, CONTROL_COLUMNS, entries)


def upsert_control_entry(
    control_df: DataFrame,
    table: str,
    source_schema: str,
    watermark_column: str | None = None,
) -> DataFrame:
    """Upsert a source table's entry and reset its watermark. It loads in full unless it has a watermark column."""
    load_type = INCREMENTAL if watermark_column else FULL
    entry = ControlEntry(
        table, source_schema, load_type, watermark_column, INITIAL_WATERMARK
    )
    other_entries_df = control_df.filter(F.col("table_name") != table)
    return other_entries_df.unionByName(
        from_values(control_df.sparkSession, CONTROL_COLUMNS, [entry])
    )


def collect_control_entries(control_df: DataFrame) -> dict[str, ControlEntry]:
    """Return the control entries keyed by table name. Safe to collect, as there is only one row per source table."""
    # Timestamps would be collected in the driver's local time zone; epoch microseconds are unambiguous.
    rows = (
        control_df.select(*CONTROL_COLUMNS)
        .withColumn("last_loaded_at", F.unix_micros("last_loaded_at"))
        .collect()
    )
    return {
        row.table_name: ControlEntry(
            *row[:-1], EPOCH + row.last_loaded_at * MICROSECOND
        )
        for row in rows
    }


def get_watermark(control_df: DataFrame, table: str) -> datetime:
    """Return the start time of the table's last successful load, or ``INITIAL_WATERMARK`` if none is recorded."""
    entry = collect_control_entries(control_df).get(table)
    return entry.last_loaded_at if entry else INITIAL_WATERMARK


def advance_watermarks(
    control_df: DataFrame, loaded_tables: Collection[str], run_start: datetime
) -> DataFrame:
    """Advance the watermark of each incrementally loaded table to the run's start time.

    Using the start time rather than the maximum value read lets the next run pick up rows changed during this one.
    """
    should_advance = F.col("table_name").isin(*loaded_tables) & (
        F.col("load_type") == INCREMENTAL
    )
    return control_df.withColumn(
        "last_loaded_at",
        F.when(should_advance, F.lit(run_start)).otherwise(F.col("last_loaded_at")),
    )
