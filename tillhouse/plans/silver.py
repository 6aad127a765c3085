"""Build the seven Silver tables from Bronze tables and CSV inputs."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.text import normal_email, parse_csv_cell, title_case
from tillhouse.model import (
    ENTITIES,
    FLAT_FILES,
    INGEST_DATE,
    Entity,
    FlatFile,
    RefreshMode,
)
from tillhouse.operators.frames import labelled, stack
from tillhouse.operators.profile import duplicate_key_count, profile_key, profile_nulls
from tillhouse.operators.rescue import recover_integers
from tillhouse.operators.validity import is_valid, get_rejected_rows, filter_valid_rows
from tillhouse.operators.versions import get_latest_per_key, merge_newer
from tillhouse.sources.csv_files import read_raw_csv
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize

# String columns that need normalisation beyond trimming.
_COLUMN_NORMALISERS: dict[str, Callable[[Column], Column]] = {
    "email": normal_email,
    "city": title_case,
    "status": title_case,
}


def recover_rescued_columns(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Restore id and quantity columns from rescued data, leaving everything else unchanged."""
    return recover_integers(bronze_df, entity.integer_columns)


def clean_entity(
    entity: Entity, bronze_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid row per key, with ids recovered, strings normalised and columns cast to declared types.

    Invalid rows are dropped before deduplication, so if the latest version is invalid the previous valid one is kept.
    ``per`` adds columns to the deduplication key, e.g. to keep one row per key and load.
    """

    def clean_column(name: str, data_type: str) -> Column:
        typed_col = F.col(name).try_cast(data_type)
        return (
            _COLUMN_NORMALISERS.get(name, F.trim)(typed_col)
            if data_type == "string"
            else typed_col
        ).alias(name)

    typed_df = recover_rescued_columns(entity, bronze_df).select(
        *(clean_column(name, data_type) for name, data_type in entity.columns.items()),
        *(name for name in per if name not in entity.columns),
    )
    return get_latest_per_key(
        filter_valid_rows(typed_df, entity.required, entity.minimum),
        [entity.key, *per],
        entity.version,
    )


def clean_flat_file(flat_file: FlatFile, raw_df: DataFrame) -> DataFrame:
    """Trim and cast the columns of a CSV input. Unparseable values become null, and no rows are dropped."""
    raw_types = dict(raw_df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        return (
            parse_csv_cell(F.col(name), data_type)
            if raw_types[name] == "string"
            else F.col(name).try_cast(data_type)
        )

    return raw_df.select(
        *(
            cast_column(name, data_type).alias(name)
            for name, data_type in flat_file.columns.items()
        )
    )


def load_entity(
    lake: Lakehouse, entity: Entity, bronze_df: DataFrame, changes_only: bool = False
) -> None:
    """Clean one batch and load it idempotently into the entity's Silver table.

    ``changes_only`` marks the batch as incremental, so it is merged even if the table is normally overwritten.
    """
    table = lake.silver(entity.name)
    cleaned_df = clean_entity(entity, bronze_df)
    if not table.exists() or (
        entity.refresh is RefreshMode.REPLACE and not changes_only
    ):
        table.replace(cleaned_df)
    elif entity.refresh is RefreshMode.INSERT_ONLY:
        table.insert(materialize(cleaned_df))
    else:
        table.merge(
            materialize(cleaned_df),
            partial(merge_newer, key=entity.key, version=entity.version),
            per_key=True,
        )


def land_flat_file(
    lake: Lakehouse, flat_file: FlatFile, csv_folder: str, day: date
) -> DataFrame:
    """Land ``<csv_folder>/<name>.csv`` (a file or directory) in the Bronze partition for ``day`` and return its rows.

    Values are stored as received, except that empty ones become null.
    """
    raw_df = read_raw_csv(
        lake.spark, f"{csv_folder}/{flat_file.name}.csv", flat_file.columns
    )
    # Each file is read by a single task, so rebalance to write in parallel.
    lake.bronze(flat_file.name).land(raw_df.hint("rebalance"), day)
    return lake.bronze(flat_file.name).read([day])


def load_flat_file(
    lake: Lakehouse, flat_file: FlatFile, csv_folder: str, day: date
) -> None:
    """Land a CSV input in the Bronze partition for ``day`` and overwrite its Silver table with the cleaned rows."""
    lake.silver(flat_file.name).replace(
        clean_flat_file(flat_file, land_flat_file(lake, flat_file, csv_folder, day))
    )


def load_silver(
    lake: Lakehouse,
    bronze_tables: Mapping[str, DataFrame],
    csv_folder: str,
    day: date,
    changes_only: Collection[str] = (),
) -> None:
    """Load the Bronze tables and CSV inputs for ``day`` concurrently. ``changes_only`` lists the incremental tables."""

    def load_table(name: str) -> None:
        if name in FLAT_FILES:
            load_flat_file(lake, FLAT_FILES[name], csv_folder, day)
        else:
            load_entity(lake, ENTITIES[name], bronze_tables[name], name in changes_only)

    map_concurrently(lake.spark, load_table, [*bronze_tables, *FLAT_FILES])


def run_silver(
    lake: Lakehouse,
    bronze_tables: Mapping[str, DataFrame],
    csv_folder: str,
    day: date,
    changes_only: Collection[str] = (),
) -> DataFrame:
    """Profile Bronze, then load and validate Silver. Write both profiles and return the Silver profile."""
    lake.profile("bronze").replace(profile_bronze_nulls(bronze_tables))
    load_silver(lake, bronze_tables, csv_folder, day, changes_only)
    lake.profile("silver").replace(validate_silver(lake.read_silver()))
    return lake.profile("silver").read()


def profile_bronze_nulls(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls for each Bronze business column. Runs before recovery, so rescued ids count as null."""
    return stack(
        labelled(profile_nulls(df, ENTITIES[name].columns), table_name=name)
        for name, df in bronze_tables.items()
    )


def count_bronze_duplicates(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with duplicate or null keys in each Bronze table, after recovering rescued columns."""
    return stack(
        labelled(
            profile_key(
                recover_rescued_columns(ENTITIES[name], df), ENTITIES[name].key
            ),
            table_name=name,
        )
        for name, df in bronze_tables.items()
    )


def reconcile_row_counts(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Break down each Bronze table's row count into rows rejected, superseded and kept during cleaning."""

    def count_outcomes(entity: Entity, df: DataFrame) -> DataFrame:
        valid_key = F.when(is_valid(entity.required, entity.minimum), F.col(entity.key))
        return profile_key(
            recover_rescued_columns(entity, df).select(valid_key.alias("valid_key")),
            "valid_key",
        ).select(
            F.lit(entity.name).alias("table_name"),
            F.col("total_rows").alias("landed_rows"),
            F.col("null_keys").alias("rejected_rows"),
            (F.col("duplicate_keys") - F.col("null_keys")).alias("superseded_rows"),
            F.col("distinct_keys").alias("kept_rows"),
        )

    return stack(
        count_outcomes(ENTITIES[name], df) for name, df in bronze_tables.items()
    )


def validate_silver(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls for each Silver column, plus duplicate keys for tables that have a key."""

    def count_duplicate_keys(name: str) -> Column:
        return (
            duplicate_key_count(ENTITIES[name].key)
            if name in ENTITIES
            else F.lit(None).cast("bigint")
        )

    return stack(
        labelled(
            profile_nulls(df, df.columns, duplicate_keys=count_duplicate_keys(name)),
            table_name=name,
        )
        for name, df in silver_tables.items()
    )


def quarantine_rejects(
    lake: Lakehouse, bronze_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Quarantine the full rows that ``clean_entity`` rejects, with the reason, and return a listing across all tables."""

    def quarantine_entity(name: str) -> DataFrame:
        entity = ENTITIES[name]
        table = lake.quarantine(name)
        table.replace(
            get_rejected_rows(
                recover_rescued_columns(entity, bronze_tables[name]),
                entity.required,
                entity.minimum,
            )
        )
        rejects_df = table.read().select(
            F.col(entity.key).alias("record_id"), INGEST_DATE, "failed_column", "reason"
        )
        return labelled(rejects_df, table_name=name)

    return stack(map_concurrently(lake.spark, quarantine_entity, bronze_tables))
