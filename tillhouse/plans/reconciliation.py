"""Reconciliation checks for the sales fact, order totals, repeated runs and drift from the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, amount_or_zero, total
from tillhouse.model import ENTITIES
from tillhouse.operators.frames import stack
from tillhouse.plans.gold import line_cost
from tillhouse.plans.silver import clean_entity
from tillhouse.sources.control import ControlEntry, collect_control_entries
from tillhouse.sources.databases import Source
from tillhouse.sources.lakehouse import Lakehouse


def reconcile_profit(fact: DataFrame) -> DataFrame:
    """Report whether every line has a cost and how far profit differs from revenue minus cost, across all statuses."""
    revenue = total("gross_revenue")
    cost = total(line_cost())
    profit = total("gross_profit")
    return fact.agg(
        F.count("*").alias("fact_rows"),
        F.count("supplier_cost").alias("costed_rows"),
        (F.count("*") == F.count("supplier_cost")).alias("cost_complete"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        profit.alias("profit"),
        (revenue - cost - profit).cast(TOTAL_TYPE).alias("difference"),
    )


def reconcile_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare each order's amount with its line total and, unless it is cancelled, its payment total.

    Lines and payments are pre-aggregated by order to avoid join fan-out.
    """
    line_totals_df = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("item_price")).alias("lines")
    )
    payment_totals_df = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    amount = F.col("order_amount")
    is_cancelled = F.col("status").eqNullSafe("Cancelled")
    return (
        orders.join(line_totals_df, "order_id", "left")
        .join(payment_totals_df, "order_id", "left")
        .select(
            "order_id",
            "status",
            "order_amount",
            amount_or_zero("lines").alias("line_total"),
            amount_or_zero("paid").alias("paid_total"),
            amount.eqNullSafe(amount_or_zero("lines")).alias("lines_match"),
            (is_cancelled | amount.eqNullSafe(amount_or_zero("paid"))).alias(
                "payment_match"
            ),
        )
    )


def compare_runs(first_fact: DataFrame, second_fact: DataFrame) -> DataFrame:
    """Compare the row count, revenue and cost of the sales fact between two runs."""

    def compute_metrics(fact: DataFrame, run_label: str) -> DataFrame:
        metrics_df = fact.agg(
            F.count("*").cast(TOTAL_TYPE).alias("row_count"),
            total("gross_revenue").alias("gross_revenue"),
            total(line_cost()).alias("supplier_cost"),
        )
        return metrics_df.unpivot([], metrics_df.columns, "metric", run_label)

    comparison_df = compute_metrics(first_fact, "first_run").join(
        compute_metrics(second_fact, "second_run"), "metric"
    )
    return comparison_df.withColumn(
        "matches", F.col("first_run") == F.col("second_run")
    )


def detect_silver_drift(source: Source, lake: Lakehouse) -> DataFrame:
    """Count the rows in each Silver table that a full reload from the source would insert, delete or update.

    Watermark-based loads miss rows with a null version timestamp, backdated changes and deletes, and insert-only
    tables ignore corrections. The accumulated drift indicates when a backfill is needed.
    """
    silver_tables = lake.read_silver()

    def compute_drift(entry: ControlEntry) -> DataFrame:
        entity = ENTITIES[entry.table_name]
        key, row = entity.key, F.struct(*entity.columns)
        stored_df = silver_tables[entity.name].select(key, row.alias("stored"))
        reloaded_df = clean_entity(
            entity, source.read(entity.name, entry.source_schema)
        ).select(key, row.alias("reloaded"))
        return stored_df.join(reloaded_df, key, "full").agg(
            F.lit(entity.name).alias("table_name"),
            F.count("stored").alias("stored_rows"),
            F.count_if(F.col("stored").isNull()).alias("missing_rows"),
            F.count_if(F.col("reloaded").isNull()).alias("deleted_rows"),
            F.count_if(F.col("stored") != F.col("reloaded")).alias("outdated_rows"),
        )

    return stack(
        compute_drift(entry)
        for name, entry in collect_control_entries(lake.control.read()).items()
        if name in ENTITIES
    )
