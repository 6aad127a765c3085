"""Batch commands: the full nightly pipeline, its individual stages, and related checks and repairs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.commands.options import (
    RUN_TIME_OPTION,
    CALENDAR_OPTION,
    CSV_OPTION,
    EXPORTS_OPTION,
    LAKE_OPTION,
    SOURCE_SCHEMA_OPTION,
    TARGET_OPTION,
    Command,
    Option,
    open_lake,
    open_source,
)
from tillhouse.model import ENTITIES, ORDERS, Period
from tillhouse.plans import (
    dashboard,
    gold,
    history,
    ingest,
    nightly,
    quality,
    reconciliation,
    silver,
)
from tillhouse.sources.audit import get_run_history
from tillhouse.sources.catalog import list_expirable_folders
from tillhouse.sources.control import create_control_table, upsert_control_entry
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import StoredTable


def _init_lakehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the lakehouse control table if it does not exist."""
    control_table = open_lake(spark, options).control
    if not control_table.exists():
        control_table.replace(create_control_table(spark, options.source_schema))
    return control_table.read()


def _onboard_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a source table's entry in the control table. Its next load is a full load."""
    control_table = open_lake(spark, options).control
    control_table.replace(
        upsert_control_entry(
            control_table.read(),
            options.table,
            options.source_schema,
            options.watermark_column,
        )
    )
    return control_table.read()


def _run_nightly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, clean and merge the nightly load, then rebuild and validate the star schema."""
    source = open_source(spark, options)
    lake = open_lake(spark, options)
    return nightly.run_nightly(
        source,
        options.csv,
        lake,
        options.at,
        Period(*options.calendar),
        options.refresh_fact,
    )


def _ingest_snapshot(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest a full snapshot of all five tables without updating the watermarks."""
    source = open_source(spark, options)
    lake = open_lake(spark, options)
    return ingest.take_snapshot(
        source, lake, ingest.get_load_date(options.at), options.source_schema
    )


def _load_silver(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one day's Bronze data (e.g. a snapshot) and both CSV inputs into Silver, then validate the tables."""
    return nightly.reload_day(
        open_lake(spark, options), options.csv, ingest.get_load_date(options.at)
    )


def _build_star_schema(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the star schema from Silver, and show the size of each model."""
    lake = open_lake(spark, options)
    gold.build_star(lake, lake.read_silver(), options.target, Period(*options.calendar))
    return gold.summarize_session_models(spark, options.target)


def _run_quality_checks(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the 18 data quality checks on the persisted star schema."""
    lake = open_lake(spark, options)
    return quality.check_star(
        lake, gold.read_marts(lake, options.target), options.target
    )


def _run_ci_checks(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the star schema under the ci target, and fail if any data quality check fails."""
    lake = open_lake(spark, options)
    return quality.run_release_gate(lake, lake.read_silver(), Period(*options.calendar))


def _refresh_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the executive dashboard metrics."""
    return dashboard.refresh_dashboard(
        open_lake(spark, options), calendar=Period(*options.calendar)
    )


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query against the models, using names such as gold_fact_sales."""
    gold.open_star(open_lake(spark, options), options.target)
    return spark.sql(options.statement)


def _register_views(spark: SparkSession, options: Namespace) -> None:
    """Register persisted models as views (e.g. gold.fact_sales) in a catalog other than the one used to build them."""
    gold.register_star(open_lake(spark, options), options.target)


def _list_runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the status of each run in the audit log, newest first."""
    return get_run_history(open_lake(spark, options).audit.read()).orderBy(
        "started_at", ascending=False
    )


def _quarantine_rejected_rows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Quarantine Bronze rows rejected during cleaning, and count them by reason."""
    lake = open_lake(spark, options)
    rejected_df = silver.quarantine_rejects(
        lake, {name: lake.bronze(name).read() for name in ENTITIES}
    )
    return rejected_df.groupBy("table_name", "failed_column", "reason").count()


def _measure_drift(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the Silver rows that a full reload of the source would insert, delete or update."""
    return reconciliation.detect_silver_drift(
        open_source(spark, options), open_lake(spark, options)
    )


def _rebuild_orders(spark: SparkSession, options: Namespace) -> None:
    """Rebuild Silver orders by replaying every Bronze load."""
    lake = open_lake(spark, options)
    history.rebuild_orders(lake, lake.bronze(ORDERS.name).read())


def _list_superseded_folders(spark: SparkSession, options: Namespace) -> None:
    """List table folders that no reader or catalog view references, so retention tooling can expire them."""
    for folder in list_expirable_folders(StoredTable(Folder(spark, options.folder))):
        print(folder.path)


_TABLE_OPTION = Option("table", help="name of the table in the database")
_WATERMARK_OPTION = Option(
    "--watermark-column",
    help="load only the rows in which this time has advanced (default: all rows)",
)
_REFRESH_FACT_OPTION = Option(
    "--refresh-fact",
    action="store_true",
    help="recompute only the sales lines that changed",
)

COMMANDS = {
    "init": Command(_init_lakehouse, [LAKE_OPTION, SOURCE_SCHEMA_OPTION]),
    "onboard": Command(
        _onboard_table,
        [_TABLE_OPTION, LAKE_OPTION, SOURCE_SCHEMA_OPTION, _WATERMARK_OPTION],
    ),
    "nightly": Command(
        _run_nightly,
        [
            LAKE_OPTION,
            EXPORTS_OPTION,
            CSV_OPTION,
            RUN_TIME_OPTION,
            CALENDAR_OPTION,
            _REFRESH_FACT_OPTION,
        ],
    ),
    "snapshot": Command(
        _ingest_snapshot,
        [LAKE_OPTION, EXPORTS_OPTION, SOURCE_SCHEMA_OPTION, RUN_TIME_OPTION],
    ),
    "silver": Command(_load_silver, [LAKE_OPTION, CSV_OPTION, RUN_TIME_OPTION]),
    "build": Command(_build_star_schema, [LAKE_OPTION, TARGET_OPTION, CALENDAR_OPTION]),
    "check": Command(_run_quality_checks, [LAKE_OPTION, TARGET_OPTION]),
    "gate": Command(_run_ci_checks, [LAKE_OPTION, CALENDAR_OPTION]),
    "dashboard": Command(_refresh_dashboard, [LAKE_OPTION, CALENDAR_OPTION]),
    "sql": Command(
        _run_sql,
        [Option("statement", help="a Spark SQL query"), LAKE_OPTION, TARGET_OPTION],
    ),
    "register": Command(_register_views, [LAKE_OPTION, TARGET_OPTION]),
    "runs": Command(_list_runs, [LAKE_OPTION]),
    "quarantine": Command(_quarantine_rejected_rows, [LAKE_OPTION]),
    "drift": Command(_measure_drift, [LAKE_OPTION, EXPORTS_OPTION]),
    "rebuild-orders": Command(_rebuild_orders, [LAKE_OPTION]),
    "superseded": Command(
        _list_superseded_folders, [Option("folder", help="folder of a stored table")]
    ),
}
