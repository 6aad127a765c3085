"""Batch jobs for the streaming tables: hourly maintenance and repair of windows affected by late data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import from_values
from tillhouse.operators.profile import compute_table_totals
from tillhouse.operators.versions import merge_overwrite
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.events import (
    CANCELLED,
    PAID,
    PLACED,
    deduplicate,
    is_type,
    parse_events,
)
from tillhouse.streaming.monitoring import check_freshness
from tillhouse.streaming.store import EventStore
from tillhouse.streaming.tables import TARGET_FILE_BYTES
from tillhouse.streaming.windows import (
    REVENUE_COLUMNS,
    aggregate_all_revenue_windows,
    filter_closed_windows,
    filter_revenue_payments,
)


def count_rows_by_layer(store: EventStore) -> DataFrame:
    """Count the rows in Bronze, Silver and Gold as a quick check that a run reached every layer."""
    tables = {
        "bronze": store.bronze.read(),
        "silver": store.silver.read(),
        "gold": store.gold.read(),
    }
    return compute_table_totals(tables, {}).select("table_name", "row_count")


def daily_summary(events_df: DataFrame) -> DataFrame:
    """Aggregate revenue and orders placed, paid and cancelled by UTC date. Null timestamps group under a null date."""
    return events_df.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count_if(is_type(PLACED)).alias("orders_placed"),
        F.count_if(is_type(PAID)).alias("orders_paid"),
        F.count_if(is_type(CANCELLED)).alias("orders_cancelled"),
        F.sum(F.when(is_type(PAID), F.col("order_amount")).otherwise(0.0)).alias(
            "revenue"
        ),
    )


def run_hourly_maintenance(
    store: EventStore, now: datetime, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Check event freshness, compact Silver and Gold, then overwrite and return the daily summary.

    The summary is built from Silver, so it includes payments whose window is still open. It is updated incrementally:
    only events appended since the last run are read, and their aggregates are added to the stored totals.

    Raises:
        StaleStream: If there are no recent events. Raised before any table is modified.
    """
    summary_table = store.daily_summary
    metadata = store.daily_summary.notes()
    events_df, high_water_mark = store.silver.read_after(metadata.get("mark", 0))
    # Events from earlier runs are not reread, so include their stored maximum event time.
    max_event_time = F.greatest(
        F.unix_micros(F.max("event_ts")), F.lit(metadata.get("newest")).cast("bigint")
    )
    max_event_micros = events_df.agg(max_event_time).first()[0]
    max_event_time_df = from_values(
        store.root.spark, {"micros": "bigint"}, [[max_event_micros]]
    )
    check_freshness(
        max_event_time_df.select(F.timestamp_micros("micros").alias("event_ts")), now
    )

    map_concurrently(
        store.root.spark,
        lambda table: table.compact(target_bytes),
        [store.silver, store.gold],
    )
    daily_df = (
        daily_summary(events_df).unionByName(summary_table.read())
        if summary_table.exists()
        else daily_summary(events_df)
    )
    totals_df = daily_df.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in daily_df.columns[1:])
    )
    summary_table.replace(totals_df, mark=high_water_mark, newest=max_event_micros)
    return summary_table.read()


def repair_late_windows(store: EventStore) -> DataFrame:
    """Recompute closed windows from Bronze and return those that the stream undercounted or missed.

    Gold is append-only, so corrections are upserted into its copy, ``store.corrected_revenue``, along with the windows
    streamed since the last repair. The repair is idempotent and incremental: only messages that arrived since the last
    repair are parsed, and only the days for which they contain payments are recomputed.
    """
    # Read Gold first so that every payment it counts is also in the Bronze snapshot, even while the stream is running.
    gold_df = store.gold.read()
    recomputed_df = filter_closed_windows(_refresh_recounted_revenue(store))
    streamed_counts_df = gold_df.select(
        "window_start", F.col("orders_paid").alias("streamed_orders")
    )
    corrections_df = materialize(
        recomputed_df.join(streamed_counts_df, "window_start", "left")
        .fillna(0, "streamed_orders")
        .withColumn("recovered_orders", F.col("orders_paid") - F.col("streamed_orders"))
        .filter(F.col("recovered_orders") > 0)
    )

    corrected_table = store.corrected_revenue
    upsert = partial(merge_overwrite, keys=["window_start"])
    updates_df = upsert(gold_df, corrections_df.select(*REVENUE_COLUMNS))
    if corrected_table.exists():
        updates_df = updates_df.join(
            corrected_table.read(), ["window_start", "orders_paid"], "left_anti"
        )
    corrected_table.merge(updates_df, upsert)
    return corrections_df


def _refresh_recounted_revenue(store: EventStore) -> DataFrame:
    """Refresh ``store.recounted_revenue`` from Bronze. The high-water mark commits last, so retries lose no data."""
    payments_table = store.all_payments
    revenue_table = store.recounted_revenue
    messages_df, high_water_mark = store.bronze.read_after(
        revenue_table.notes().get("mark", 0)
    )
    payments_df = filter_revenue_payments(parse_events(messages_df)).select(
        "event_id", "event_ts", "order_amount"
    )
    new_payments_df = materialize(deduplicate(payments_df))
    payments_table.merge(
        new_payments_df,
        lambda target_df, source_df: deduplicate(target_df.unionByName(source_df)),
    )
    recomputed_df = materialize(
        aggregate_all_revenue_windows(payments_table.read_near(new_payments_df))
    )
    revenue_table.merge(
        recomputed_df,
        partial(merge_overwrite, keys=["window_start"]),
        mark=high_water_mark,
    )
    return revenue_table.read()
