"""Data quality checks, failure diagnostics and the release gate for the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.model import CALENDAR, Period
from tillhouse.operators.checks import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
    find_null_violations,
    find_orphan_values,
    find_duplicate_values,
    run_checks,
)
from tillhouse.operators.frames import labelled, stack
from tillhouse.operators.profile import compute_table_totals
from tillhouse.plans.gold import AMOUNT_COLUMNS, build_star
from tillhouse.sources.lakehouse import GOLD, Lakehouse

CI_TARGET = "ci"

STAR_CHECKS = (
    Check("dim_customer", "customer_id", NOT_NULL),
    Check("dim_customer", "customer_id", UNIQUE),
    Check("dim_product", "product_id", NOT_NULL),
    Check("dim_product", "product_id", UNIQUE),
    Check("dim_date", "date_day", NOT_NULL),
    Check("dim_date", "date_day", UNIQUE),
    Check("fact_sales", "order_item_id", NOT_NULL),
    Check("fact_sales", "order_item_id", UNIQUE),
    Check("fact_sales", "order_id", NOT_NULL),
    Check("fact_sales", "customer_id", NOT_NULL),
    Check("fact_sales", "customer_id", RELATIONSHIPS, ("dim_customer", "customer_id")),
    Check("fact_sales", "product_id", NOT_NULL),
    Check("fact_sales", "product_id", RELATIONSHIPS, ("dim_product", "product_id")),
    Check("fact_sales", "order_date", NOT_NULL),
    Check("fact_sales", "order_date", RELATIONSHIPS, ("dim_date", "date_day")),
    Check("fact_marketing_spend", "spend_date", NOT_NULL),
    Check(
        "fact_marketing_spend", "spend_date", RELATIONSHIPS, ("dim_date", "date_day")
    ),
    Check("fact_marketing_spend", "spend_amount", NOT_NULL),
)


class ReleaseBlockedError(Exception):
    """Raised when release gate checks fail. ``report`` holds the per-mart report that the gate returns on success."""

    def __init__(self, failed_checks: list[str], report: DataFrame):
        super().__init__(f"failed checks: {', '.join(failed_checks)}")
        self.failed_checks = failed_checks
        self.report = report


def check_star(
    lake: Lakehouse, marts: Mapping[str, DataFrame], target: str = GOLD
) -> DataFrame:
    """Run all checks, write the results alongside the marts and return them. Failed checks do not raise."""
    results_table = lake.mart("check_results", target)
    results_table.replace(run_checks(marts, STAR_CHECKS))
    return results_table.read()


def failed_checks(results_df: DataFrame) -> list[str]:
    """Return sorted descriptions of the failed checks, e.g. ``fact_sales.customer_id not_null (3)``."""
    failed_rows = results_df.filter(~F.col("passed")).collect()
    return sorted(
        f"{row.model_name}.{row.column_name} {row.check_name} ({row.failures})"
        for row in failed_rows
    )


def run_release_gate(
    lake: Lakehouse, silver_tables: Mapping[str, DataFrame], calendar: Period = CALENDAR
) -> DataFrame:
    """Build and validate the star schema under the ``ci`` target, and return a report with one row per mart.

    Raises:
        ReleaseBlockedError: If any check fails. Raised only after all checks have run.
    """
    marts = build_star(lake, silver_tables, CI_TARGET, calendar)
    results_df = check_star(lake, marts, CI_TARGET)
    failures = failed_checks(results_df)
    row_counts_df = compute_table_totals(marts, {}).select(
        F.col("table_name").alias("model_name"), "row_count"
    )
    check_summary_df = results_df.groupBy("model_name").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.sum("failures").alias("failures"),
    )
    report_df = row_counts_df.join(check_summary_df, "model_name").withColumn(
        "gate_passed", F.lit(not failures)
    )
    if failures:
        raise ReleaseBlockedError(failures, report_df)
    return report_df


def find_null_fact_rows(fact: DataFrame) -> DataFrame:
    """Return one row per not-null violation in the sales fact, with enough detail to trace the order."""
    required_columns = [
        check.column
        for check in STAR_CHECKS
        if (check.model, check.kind) == ("fact_sales", NOT_NULL)
    ]
    return find_null_violations(
        fact.select(*required_columns, "gross_revenue"), required_columns
    )


def find_duplicate_ids(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids that fail a uniqueness check. Skips ``dim_date``, which is generated without duplicates."""
    return stack(
        labelled(
            find_duplicate_values(marts[model], column).withColumnRenamed(
                column, "key_value"
            ),
            model_name=model,
            column_name=column,
        )
        for model, column, kind, _ in STAR_CHECKS
        if kind == UNIQUE and model != "dim_date"
    )


def find_orphan_keys(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the customer, product and date foreign keys missing from their dimensions, with the amount affected."""

    def summarize_orphans(check: Check) -> DataFrame:
        dimension, key = check.parent
        amount = total(AMOUNT_COLUMNS[check.model]).alias("amount")
        orphans_df = find_orphan_values(
            marts[check.model], check.column, marts[dimension], key, amount
        ).select(
            F.col(check.column).cast("string").alias("missing_value"),
            F.col("occurrences").alias("fact_rows"),
            "amount",
        )
        return labelled(orphans_df, model_name=check.model, column_name=check.column)

    return stack(
        summarize_orphans(check) for check in STAR_CHECKS if check.kind == RELATIONSHIPS
    )
