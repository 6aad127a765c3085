"""Nightly batch pipeline from the source database to a validated star schema."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.model import CALENDAR, ENTITIES, Period
from tillhouse.operators.frames import labelled, stack
from tillhouse.operators.profile import compute_table_totals
from tillhouse.plans.fact_refresh import maintain_fact_sales
from tillhouse.plans.gold import (
    MARTS,
    build_star,
    open_star,
    read_marts,
    register_star,
    write_marts,
)
from tillhouse.plans.ingest import (
    Copy,
    land_configured_tables,
    get_load_date,
    commit_watermarks,
)
from tillhouse.plans.quality import check_star, failed_checks
from tillhouse.plans.silver import load_entity, load_silver, run_silver
from tillhouse.sources.audit import JobRun
from tillhouse.sources.control import ControlEntry, collect_control_entries
from tillhouse.sources.databases import Source
from tillhouse.sources.lakehouse import Lakehouse

logger = logging.getLogger(__name__)

JOB_NAME = "nightly_batch"


class CopyFailedError(Exception):
    """Raised when a source table fails to land, since continuing would leave the tables inconsistent."""


def bootstrap_from_control_table(
    source: Source, lake: Lakehouse, control_df: DataFrame
) -> None:
    """Initialize a lakehouse from a control table whose watermarks may already have advanced.

    Nightly runs only extract rows after the watermark, so this does a one-time backfill of Silver up to it.
    """

    def backfill_table(entry: ControlEntry) -> None:
        source_df = source.read(entry.table_name, entry.source_schema)
        backfill_df = source_df.filter(
            F.col(entry.watermark_column) <= F.lit(entry.last_loaded_at)
        )
        load_entity(lake, ENTITIES[entry.table_name], backfill_df, changes_only=True)

    entries = [
        entry
        for name, entry in collect_control_entries(control_df).items()
        if entry.incremental and name in ENTITIES
    ]
    map_concurrently(lake.spark, backfill_table, entries)
    lake.control.replace(control_df)


def sync_silver(
    source: Source, csv_folder: str, lake: Lakehouse, run_start: datetime
) -> int:
    """Land the source tables, load them and both CSV inputs into Silver, and return the landed row count.

    Watermarks are committed only after the Silver load succeeds, so a retry of an interrupted run extracts the same
    rows. Retries are safe because landing overwrites the day's partition and the merge is idempotent.
    """
    copies = land_configured_tables(source, lake, run_start)
    _raise_on_copy_failure(copies)
    entries = [copy.entry for copy in copies if copy.entry.table_name in ENTITIES]
    load_date = get_load_date(run_start)
    incremental_tables = {entry.table_name for entry in entries if entry.incremental}
    bronze_tables = {
        entry.table_name: lake.bronze(entry.table_name).read([load_date])
        for entry in entries
    }
    load_silver(
        lake, bronze_tables, csv_folder, load_date, changes_only=incremental_tables
    )
    commit_watermarks(lake, copies, run_start)
    return sum(copy.rows_landed for copy in copies)


def reload_day(lake: Lakehouse, csv_folder: str, day: date) -> DataFrame:
    """Load the Bronze partitions for ``day`` and both CSV inputs into Silver, and return the validation results.

    Tables with no Bronze data for that day are left unchanged.
    """
    bronze_tables = {
        name: lake.bronze(name).read([day])
        for name in ENTITIES
        if lake.bronze(name).live_folders([day])
    }
    incremental_tables = {
        name
        for name, entry in collect_control_entries(lake.control.read()).items()
        if entry.incremental
    }
    return run_silver(
        lake, bronze_tables, csv_folder, day, changes_only=incremental_tables
    )


def refresh_star(
    lake: Lakehouse, load_date: date, calendar: Period = CALENDAR
) -> dict[str, DataFrame]:
    """Like ``build_star``, but recompute only the sales lines that loads up to ``load_date`` may have changed."""
    maintain_fact_sales(lake, load_date)
    full_refresh_marts = [name for name in MARTS if name != "fact_sales"]
    write_marts(lake, lake.read_silver(), calendar=calendar, names=full_refresh_marts)
    open_star(lake)
    register_star(lake)
    return read_marts(lake)


def run_nightly(
    source: Source,
    csv_folder: str,
    lake: Lakehouse,
    run_start: datetime,
    calendar: Period = CALENDAR,
    refresh_fact: bool = False,
) -> DataFrame:
    """Load Bronze and Silver, rebuild and validate the star schema, and return the check results.

    The thirteen models are published to the catalog only after all are built, so a failed run leaves the previous
    versions in place. The audit log records Started, then Succeeded or Failed. Failed checks are reported but do not
    fail the run, and an interrupted run is safe to retry. ``refresh_fact`` produces the same tables by refreshing the
    sales fact incrementally.
    """

    def run_pipeline() -> int:
        rows_landed = sync_silver(source, csv_folder, lake, run_start)
        if refresh_fact:
            marts = refresh_star(lake, get_load_date(run_start), calendar)
        else:
            marts = build_star(lake, lake.read_silver(), calendar=calendar)
        if failures := failed_checks(check_star(lake, marts)):
            logger.warning("failed checks: %s", ", ".join(failures))
        return rows_landed

    lake.audit.track(JobRun(JOB_NAME, run_start), run_pipeline)
    return lake.mart("check_results").read()


def summarize_stored_tables(lake: Lakehouse) -> DataFrame:
    """Return row counts for all Silver and Gold tables, with control totals for the order, payment and sales tables."""
    amount_columns = {
        "orders": "order_amount",
        "order_items": F.col("quantity") * F.col("item_price"),
        "payments": "amount",
        "fact_sales": "gross_revenue",
    }
    layers = {"silver": lake.read_silver(), "gold": read_marts(lake)}
    return stack(
        labelled(compute_table_totals(tables, amount_columns), layer=layer)
        for layer, tables in layers.items()
    )


def build_nightly_report(lake: Lakehouse, day: date) -> DataFrame:
    """Return ``summarize_stored_tables`` plus each source table's watermark and landed row count for ``day``."""
    control_df = lake.control.read()
    counts_df = compute_table_totals(
        {
            name: lake.bronze(name).read([day])
            for name in collect_control_entries(control_df)
        },
        {},
    )
    loads_df = labelled(
        counts_df.join(control_df.select("table_name", "last_loaded_at"), "table_name"),
        layer="bronze",
    )
    return labelled(
        summarize_stored_tables(lake).unionByName(loads_df, allowMissingColumns=True),
        run_date=day,
    )


def _raise_on_copy_failure(copies: Sequence[Copy]) -> None:
    failed = [copy for copy in copies if copy.error]
    if failed:
        raise CopyFailedError(
            "; ".join(f"{copy.entry.table_name}: {copy.error}" for copy in failed)
        ) from failed[0].error
