"""Stream health and completeness monitoring: freshness checks, event counts and per-partition delivery audits."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_counts, safe_divide
from tillhouse.functions.times import (
    HOUR,
    MICROSECOND,
    MILLISECOND,
    SECOND,
    floor_to_units,
    micros_between,
    time_bucket_index,
    utc_date,
)
from tillhouse.streaming.events import (
    CANCELLED,
    MAX_LATENESS,
    PAID,
    PLACED,
    SHIPPED,
    is_type,
    parse_events,
)
from tillhouse.streaming.windows import filter_revenue_payments

MAX_AGE = timedelta(hours=2)
LATENESS_THRESHOLDS_MINUTES = (1, 2, 5, 10, 30, 60, 180)


class StaleStreamError(Exception):
    """Raised when the stream has no recent events."""


def check_freshness(
    events: DataFrame, now: datetime, max_age: timedelta = MAX_AGE
) -> None:
    """Raise ``StaleStreamError`` unless an event is at most ``max_age`` old. The scan stops at the first match."""
    if events.filter(F.col("event_ts") >= F.lit(now - max_age)).isEmpty():
        raise StaleStreamError(f"no event since {(now - max_age).isoformat()}")


def compute_freshness_history(
    messages: DataFrame,
    start_time: datetime,
    end_time: datetime,
    step: timedelta = HOUR,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Compute point-in-time freshness check results at each ``step`` from ``start_time`` to ``end_time``.

    An event is fresh for a contiguous range of checks, from its first arrival until it exceeds ``max_age``. Events
    are counted per range before the ranges are exploded into individual checks.
    """
    max_check_index = (end_time - start_time) // step
    events = parse_events(messages, keep=["msg_timestamp"]).dropna(
        subset=["event_id", "event_ts"]
    )
    arrivals = events.groupBy("event_id").agg(
        F.min("msg_timestamp").alias("arrived"), F.max("event_ts").alias("sent")
    )
    first_visible_check = -floor_to_units(
        micros_between("arrived", F.lit(start_time)), step
    )
    last_fresh_check = floor_to_units(
        micros_between(F.lit(start_time), "sent") + max_age // MICROSECOND, step
    )
    start = F.greatest(first_visible_check, F.lit(0))
    end = F.least(last_fresh_check, F.lit(max_check_index))
    fresh_counts = (
        arrivals.groupBy(start.alias("start"), end.alias("end"))
        .count()
        .filter(F.col("start") <= F.col("end"))
        .select(F.explode(F.sequence("start", "end")).alias("check"), "count")
    )
    all_checks = messages.sparkSession.range(
        0, max_check_index + 1, numPartitions=1
    ).toDF("check")
    check_time = F.timestamp_micros(
        F.unix_micros(F.lit(start_time)) + F.col("check") * (step // MICROSECOND)
    )
    return (
        all_checks.unionByName(fresh_counts, allowMissingColumns=True)
        .groupBy(check_time.alias("check_time"))
        .agg(sum_counts("count").alias("fresh_events"))
        .withColumn("passed", F.col("fresh_events") > 0)
    )


def events_by_type(events: DataFrame) -> DataFrame:
    """Count events per type, sorted by type with nulls first."""
    return (
        events.groupBy("event_type")
        .agg(F.count("*").alias("events"))
        .orderBy("event_type")
    )


def compute_order_funnel(events: DataFrame) -> DataFrame:
    """Count the orders placed in each city, and how many of them were paid, shipped and cancelled."""
    stages = {
        "placed": PLACED,
        "paid": PAID,
        "shipped": SHIPPED,
        "cancelled": CANCELLED,
    }
    orders = (
        events.dropna(subset=["event_id", "order_id"])
        .groupBy("order_id")
        .agg(
            F.max(F.when(is_type(PLACED), F.col("city"))).alias("city"),
            *(
                F.bool_or(is_type(event_type)).alias(stage)
                for stage, event_type in stages.items()
            ),
        )
    )
    funnel = (
        orders.filter("placed")
        .groupBy("city")
        .agg(*(F.count_if(stage).alias(stage) for stage in stages))
    )
    return funnel.withColumn("paid_share", safe_divide(F.col("paid"), F.col("placed")))


def summarise_time_span(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the earliest and latest event times, with total event and message counts."""
    span = events.agg(
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("latest_event"),
        F.count("*").alias("total_events"),
    )
    return span.withColumn("total_messages", messages.agg(F.count("*")).scalar())


def audit_delivery(
    messages: DataFrame, lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Report offset gaps, missing event ids, duplicates and late arrivals for each broker partition."""
    delay = micros_between("event_ts", "msg_timestamp")
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return (
        parse_events(
            messages, keep=["topic", "msg_partition", "msg_offset", "msg_timestamp"]
        )
        .withColumn("delay", delay)
        .groupBy("topic", "msg_partition")
        .agg(
            F.count("*").alias("messages"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (F.count("*") - 1)).alias("missing_offsets"),
            F.count_if(F.col("event_id").isNull()).alias("without_id"),
            (F.count("event_id") - F.count_distinct("event_id")).alias("resent"),
            F.count_if(F.col("delay") > lateness // MICROSECOND).alias("late"),
            floor_to_units(F.max("delay"), MILLISECOND).alias("max_delay_ms"),
        )
    )


def profile_lateness(
    messages: DataFrame, thresholds_minutes: Sequence[int] = LATENESS_THRESHOLDS_MINUTES
) -> DataFrame:
    """Report the count and revenue of events whose first arrival exceeded each lateness threshold.

    This shows what a stream with that watermark delay could drop in exchange for emitting windows sooner.
    """
    events = parse_events(messages, keep=["msg_timestamp"]).dropna(
        subset=["event_id", "event_ts"]
    )
    first_arrivals = events.groupBy("event_id").agg(
        F.min(micros_between("event_ts", "msg_timestamp")).alias("delay"),
        F.max(F.when(is_type(PAID), F.col("order_amount"))).alias("paid"),
    )

    def build_late_metrics(minutes: int) -> Column:
        is_late = F.col("delay") > timedelta(minutes=minutes) // MICROSECOND
        return F.struct(
            F.lit(minutes).alias("lateness_minutes"),
            F.count_if(is_late).alias("late_events"),
            safe_divide(F.count_if(is_late), F.count("*")).alias("late_share"),
            F.coalesce(F.sum(F.when(is_late, F.col("paid"))), F.lit(0.0)).alias(
                "late_revenue"
            ),
        )

    return first_arrivals.agg(
        F.array(*map(build_late_metrics, thresholds_minutes)).alias("bounds")
    ).select(F.inline("bounds"))


def detect_outages(
    messages: DataFrame, gap_threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive messages in each topic.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last arrivals are compared.
    """
    buckets = messages.groupBy(
        "topic", time_bucket_index("msg_timestamp", gap_threshold)
    ).agg(
        F.min("msg_timestamp").alias("silent_until"),
        F.max("msg_timestamp").alias("last_arrival"),
    )
    previous_arrival = F.lag("last_arrival").over(
        Window.partitionBy("topic").orderBy("silent_until")
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        buckets.select("topic", previous_arrival.alias("silent_from"), "silent_until")
        .filter(gap_micros > gap_threshold // MICROSECOND)
        .withColumn("silent_seconds", floor_to_units(gap_micros, SECOND))
    )


def reconcile_windows(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Reconcile Silver payment counts against the revenue windows for each UTC day.

    Payments at or after the latest window end are pending. ``unexplained`` counts those neither pending nor in a window.
    """
    latest_window_end = windows.agg(F.max("window_end")).scalar()
    payments = filter_revenue_payments(events).select(
        utc_date("event_ts").alias("event_date"),
        F.lit(1).alias("payments"),
        F.when(F.col("event_ts") < latest_window_end, 0).otherwise(1).alias("waiting"),
    )
    window_counts = windows.select(
        utc_date("window_start").alias("event_date"),
        F.col("orders_paid").alias("in_windows"),
    )
    return (
        payments.unionByName(window_counts, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *(
                sum_counts(name).alias(name)
                for name in ("payments", "in_windows", "waiting")
            )
        )
        .withColumn(
            "unexplained", F.col("payments") - F.col("in_windows") - F.col("waiting")
        )
    )
