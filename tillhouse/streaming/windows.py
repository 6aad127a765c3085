"""Event-time window aggregations over order events, and queries on the closed windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.times import (
    MICROSECOND,
    format_interval,
    time_bucket_index,
    time_bucket_start,
)
from tillhouse.sources.scratch import materialize_measured
from tillhouse.streaming.events import (
    WATERMARK_COLUMN,
    MAX_LATENESS,
    PAID,
    PLACED,
    deduplicate,
    is_type,
    parse_events,
    with_watermark_column,
)

Measures = Sequence[Column]

REVENUE_WINDOW = timedelta(minutes=5)

_WINDOW_BOUND_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}
REVENUE_COLUMNS = {
    **_WINDOW_BOUND_COLUMNS,
    "orders_paid": "bigint",
    "revenue": "double",
}
ARRIVAL_COLUMNS = {
    **_WINDOW_BOUND_COLUMNS,
    "city": "string",
    "orders_placed": "bigint",
    "order_value": "double",
}


def aggregate_closed_windows(
    events_df: DataFrame,
    length: timedelta,
    step: timedelta,
    lateness: timedelta,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into windows, keeping those that end at least ``lateness`` before the latest event.

    Streaming input closes windows by watermark. Batch input gives the same result as streaming all rows in a single
    micro-batch. ``length`` must be a multiple of ``step``, and each event falls into ``length / step`` windows.
    """
    aggregate = (
        _aggregate_closed_stream_windows
        if events_df.isStreaming
        else _aggregate_closed_batch_windows
    )
    return aggregate(
        events_df.filter(F.col("event_ts").isNotNull()),
        length,
        step,
        lateness,
        measures,
        by,
    )


def _aggregate_closed_batch_windows(
    table: DataFrame,
    length: timedelta,
    step: timedelta,
    lateness: timedelta,
    measures: Measures,
    by: Sequence[str],
) -> DataFrame:
    return filter_closed_windows(
        _aggregate_all_windows(table, length, step, measures, by), lateness
    )


def _aggregate_all_windows(
    table: DataFrame,
    length: timedelta,
    step: timedelta,
    measures: Measures,
    by: Sequence[str] = (),
) -> DataFrame:
    window = F.window("event_ts", format_interval(length), format_interval(step))
    aggregated_df = table.groupBy(window, *by).agg(
        *measures, F.max("event_ts").alias("newest")
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return aggregated_df.select(*bounds, "*").drop("window")


def filter_closed_windows(
    windows_df: DataFrame, lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Keep windows that end at least ``lateness`` before the maximum event time in the ``newest`` column."""
    materialized_df, watermark = materialize_measured(
        windows_df, F.unix_micros(F.max("newest")) - lateness // MICROSECOND
    )
    return materialized_df.filter(F.unix_micros("window_end") <= F.lit(watermark)).drop(
        "newest"
    )


def _aggregate_closed_stream_windows(
    stream: DataFrame,
    length: timedelta,
    step: timedelta,
    lateness: timedelta,
    measures: Measures,
    by: Sequence[str],
) -> DataFrame:
    """Explode each event into the last step of every window containing it, and emit a window when that step closes.

    Bounds derive from the event time, so they stay correct even if ``with_watermark_column`` adjusts the timestamp
    used for watermarking.
    """
    num_steps = length // step
    exploded_df = stream.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1)))
    )
    shifted_ts = F.timestamp_micros(
        F.unix_micros("event_ts")
        + F.col("ahead").cast("bigint") * (step // MICROSECOND)
    )
    watermarked_df = with_watermark_column(
        exploded_df.withColumn("reach", shifted_ts),
        lateness + length - step,
        time="reach",
    )
    end_bucket = time_bucket_index("reach", step) + 1
    bounds = time_bucket_start(end_bucket - num_steps, step).alias(
        "window_start"
    ), time_bucket_start(end_bucket, step).alias("window_end")
    return (
        watermarked_df.groupBy(
            *bounds, *by, F.window(WATERMARK_COLUMN, format_interval(step))
        )
        .agg(*measures)
        .drop("window")
    )


def filter_revenue_payments(events_df: DataFrame) -> DataFrame:
    """Return the payments that count as revenue: those with an event id and a timestamp.

    A payment without an id cannot be distinguished from its redeliveries, and whether it survives deduplication
    depends on which other messages without an id arrived first.
    """
    return events_df.filter(is_type(PAID)).dropna(subset=["event_id", "event_ts"])


def _revenue_measures() -> Measures:
    return [F.count("*").alias("orders_paid"), F.sum("order_amount").alias("revenue")]


def revenue_windows(
    events_df: DataFrame,
    length: timedelta = REVENUE_WINDOW,
    lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Aggregate payment count and revenue per closed window. Only payments advance the watermark."""
    return aggregate_closed_windows(
        filter_revenue_payments(events_df),
        length,
        length,
        lateness,
        _revenue_measures(),
    )


def aggregate_all_revenue_windows(
    payments_df: DataFrame, length: timedelta = REVENUE_WINDOW
) -> DataFrame:
    """Aggregate a batch of payments into windows, open or closed, each with its latest payment time in ``newest``."""
    return _aggregate_all_windows(payments_df, length, length, _revenue_measures())


def aggregate_complete_revenue_windows(messages_df: DataFrame) -> DataFrame:
    """Compute closed revenue windows from a batch of messages, counting each payment once however late it arrived."""
    return revenue_windows(
        deduplicate(filter_revenue_payments(parse_events(messages_df)))
    )


def compute_arrival_rate(
    events_df: DataFrame,
    length: timedelta = timedelta(minutes=15),
    step: timedelta = timedelta(minutes=5),
    lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Compute the count and value of orders placed per city over sliding windows."""
    order_value = F.coalesce(F.sum("order_amount"), F.lit(0.0))
    measures = [F.count("*").alias("orders_placed"), order_value.alias("order_value")]
    return aggregate_closed_windows(
        events_df.filter(is_type(PLACED)), length, step, lateness, measures, by=["city"]
    )


def get_latest_windows(windows_df: DataFrame, limit: int = 12) -> DataFrame:
    """Return the latest ``limit`` windows, newest first."""
    return windows_df.orderBy(F.desc("window_start")).limit(limit)


def detect_revenue_anomalies(
    windows_df: DataFrame, length: timedelta = REVENUE_WINDOW, factor: int = 2
) -> DataFrame:
    """Return time buckets with revenue above ``factor`` times, or below 1 / ``factor`` of, the preceding hour's mean.

    A bucket with no window counts as zero revenue and can be flagged as a drop. Each window is exploded into the
    following hour's buckets, which avoids a global sort and adds no cost for long gaps in the data.
    """
    buckets_per_hour = timedelta(hours=1) // length
    buckets_df = windows_df.select(
        time_bucket_index("window_start", length).alias("slot"),
        F.col("revenue").try_cast(TOTAL_TYPE),
    )
    min_bucket, max_bucket = (
        buckets_df.agg(agg_fn("slot")).scalar() for agg_fn in (F.min, F.max)
    )
    candidates_df = (
        buckets_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(buckets_per_hour)))
        )
        .groupBy((F.col("slot") + F.col("ahead")).alias("judged_slot"))
        .agg(
            total(F.when(F.col("ahead") == 0, F.col("revenue"))).alias("revenue"),
            total(F.when(F.col("ahead") > 0, F.col("revenue"))).alias(
                "previous_hour_revenue"
            ),
        )
        .filter(
            F.col("judged_slot").between(min_bucket + buckets_per_hour, max_bucket)
            & (F.col("previous_hour_revenue") > 0)
        )
    )
    hourly_rate = F.col("revenue") * buckets_per_hour
    baseline = F.col("previous_hour_revenue")
    direction = F.when(hourly_rate > baseline * factor, "spike").when(
        hourly_rate * factor < baseline, "drop"
    )
    return candidates_df.select(
        time_bucket_start(F.col("judged_slot"), length).alias("window_start"),
        direction.alias("direction"),
        "revenue",
        "previous_hour_revenue",
    ).dropna(subset="direction")
