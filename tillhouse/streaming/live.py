"""Tables updated incrementally by each micro-batch, regardless of how late its events are.

Each batch is reduced to partial aggregates, which are merged with the stored ones. Streaming state holds only
event ids, and hot order or product keys are pre-aggregated to a single row before being shuffled or joined.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import sum_counts
from tillhouse.functions.times import HOUR, time_bucket_index, time_bucket_start
from tillhouse.operators.frames import from_values
from tillhouse.operators.heavy_hitters import merge_frequency_summaries
from tillhouse.sources.stored import KeyedTable, StoredTable
from tillhouse.streaming.events import EVENT_TYPES, PAID, PLACED, deduplicate, is_type
from tillhouse.streaming.tables import start_incremental_aggregation

_MILESTONES = dict(
    zip(("placed_at", "paid_at", "shipped_at", "cancelled_at"), EVENT_TYPES)
)
_STATE_COLUMNS = {
    "order_id": "bigint",
    "progress": "bigint",
    **dict.fromkeys(_MILESTONES, "timestamp"),
    "events": "bigint",
    "paid_amount": "double",
}
_REVENUE_COLUMNS = {
    "hour_start": "timestamp",
    "category": "string",
    "orders_paid": "bigint",
    "revenue": "double",
}
_COUNT_COLUMNS = {"product_id": "bigint", "estimated_events": "bigint"}


def _merge_order_summaries(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_id").agg(
        F.max("progress").alias("progress"),
        *(F.min(name).alias(name) for name in _MILESTONES),
        F.sum("events").alias("events"),
        F.sum("paid_amount").alias("paid_amount"),
    )


def _summarise_orders(events: DataFrame) -> DataFrame:
    """Aggregate events by order. ``progress`` is a single sort key that orders events by time, then by type."""
    type_index = F.array_position(F.lit(list(EVENT_TYPES)), F.col("event_type")) - 1
    partials = events.select(
        "order_id",
        (F.unix_micros("event_ts") * len(EVENT_TYPES) + type_index).alias("progress"),
        *(
            F.when(is_type(event_type), F.col("event_ts")).alias(name)
            for name, event_type in _MILESTONES.items()
        ),
        F.lit(1).alias("events"),
        F.coalesce(F.when(is_type(PAID), F.col("order_amount")), F.lit(0.0)).alias(
            "paid_amount"
        ),
    )
    return _merge_order_summaries(partials)


def start_order_states(
    events: DataFrame, table: KeyedTable, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert the orders affected by each micro-batch of parsed events. Read the table with ``order_states``."""
    valid_events = events.select(
        "event_id", "event_type", "event_ts", "order_id", "order_amount"
    ).dropna(subset=["event_id", "event_ts", "order_id"])
    deduplicated = deduplicate(
        valid_events.filter(F.col("event_type").isin(*EVENT_TYPES)), lateness=None
    )

    def write_batch(summary: DataFrame, batch_id: int) -> None:
        table.merge(
            summary,
            lambda existing, incoming: _merge_order_summaries(
                existing.unionByName(incoming)
            ),
            batch_id=batch_id,
        )

    return start_incremental_aggregation(
        deduplicated, table, _summarise_orders, write_batch, every
    )


def order_states(table: KeyedTable) -> DataFrame:
    """Return each order's current stage, earliest timestamp per milestone, event count and amount paid."""
    stage = F.get(
        F.lit(list(EVENT_TYPES)),
        F.pmod("progress", F.lit(len(EVENT_TYPES))).cast("int"),
    )
    return (
        _read_or_empty(table, _STATE_COLUMNS)
        .withColumn("progress", stage)
        .withColumnRenamed("progress", "stage")
    )


def _merge_revenue_summaries(partials: DataFrame, group_col: str) -> DataFrame:
    return partials.groupBy("hour_start", group_col).agg(
        *(F.sum(name).alias(name) for name in ("orders_paid", "revenue"))
    )


def start_category_revenue(
    events: DataFrame,
    products: DataFrame,
    table: KeyedTable,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain payment counts and revenue per UTC hour and category. Unknown products get a null category."""
    payments = events.filter(is_type(PAID)).select(
        "event_id", "event_ts", "product_id", "order_amount"
    )
    deduplicated = deduplicate(
        payments.dropna(subset=["event_id", "event_ts"]), lateness=None
    )

    def summarise_batch(batch: DataFrame) -> DataFrame:
        partials = batch.select(
            time_bucket_start(time_bucket_index("event_ts", HOUR), HOUR).alias(
                "hour_start"
            ),
            "product_id",
            F.lit(1).alias("orders_paid"),
            F.coalesce("order_amount", F.lit(0.0)).alias("revenue"),
        )
        by_product = _merge_revenue_summaries(partials, "product_id")
        categorised = by_product.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        return _merge_revenue_summaries(categorised, "category")

    def merge_revenue(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _merge_revenue_summaries(existing.unionByName(incoming), "category")

    def write_batch(summary: DataFrame, batch_id: int) -> None:
        table.merge(summary, merge_revenue, batch_id=batch_id)

    return start_incremental_aggregation(
        deduplicated, table, summarise_batch, write_batch, every
    )


def category_revenue(table: KeyedTable) -> DataFrame:
    """Return the current payment count and revenue per hour and category."""
    return _read_or_empty(table, _REVENUE_COLUMNS)


def start_product_counts(
    unique_events: DataFrame,
    table: StoredTable,
    capacity: int = 2000,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Estimate placed orders per product from a deduplicated stream, in a summary of at most ``capacity`` rows.

    Estimates never overcount, and undercount by at most 1 / ``capacity`` of all placed orders.
    """
    placed_orders = (
        unique_events.filter(is_type(PLACED))
        .dropna(subset=["event_id", "product_id"])
        .select("product_id")
    )

    def summarise_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("product_id").agg(F.count("*").alias("estimated_events"))

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        total_events = (
            table.notes().get("total_events", 0)
            + counts.agg(sum_counts("estimated_events")).first()[0]
        )
        summary = merge_frequency_summaries(
            _read_or_empty(table, _COUNT_COLUMNS).unionByName(counts),
            *_COUNT_COLUMNS,
            capacity,
        )
        table.replace(summary, batch_id=batch_id, total_events=total_events)

    return start_incremental_aggregation(
        placed_orders, table, summarise_batch, write_batch, every
    )


def get_frequent_products(table: StoredTable, min_share: float = 0.0045) -> DataFrame:
    """Return products whose estimated count is at least ``min_share`` of all placed orders.

    With the defaults, this includes every product with a share of at least 0.5% and none below 0.45%.
    """
    total_events = table.notes().get("total_events", 0)
    frequent = _read_or_empty(table, _COUNT_COLUMNS).filter(
        F.col("estimated_events") >= min_share * total_events
    )
    return frequent.withColumn("total_events", F.lit(total_events).cast("bigint"))


def _read_or_empty(
    table: KeyedTable | StoredTable, columns: Mapping[str, str]
) -> DataFrame:
    """Read the table, or return an empty DataFrame if no micro-batch has been committed yet."""
    return table.read() if table.exists() else from_values(table.folder.spark, columns)
