"""Order events and their wire format. All transformations accept both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_text import parse_json_object
from tillhouse.functions.times import EPOCH, MILLISECOND, format_interval, parse_instant
from tillhouse.sources.broker import MESSAGE_COLUMNS

# Event types, listed in lifecycle order.
PLACED, PAID, SHIPPED, CANCELLED = EVENT_TYPES = (
    "order_placed",
    "payment_received",
    "order_shipped",
    "order_cancelled",
)

EVENT_COLUMNS = {
    "event_id": "string",
    "event_type": "string",
    "event_ts": "timestamp",
    "order_id": "bigint",
    "customer_id": "bigint",
    "city": "string",
    "product_id": "bigint",
    "quantity": "int",
    "order_amount": "double",
    "payment_method": "string",
}
DECODED_COLUMNS = {**MESSAGE_COLUMNS, "msg_key": "string", "msg_value": "string"}

MAX_LATENESS = timedelta(minutes=10)
WATERMARK_COLUMN = "clock"

_WIRE_FORMAT = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def is_type(event_type: str) -> Column:
    """Return a predicate that matches events of exactly this type."""
    return F.col("event_type") == event_type


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8 strings, without parsing or dropping any message."""
    return messages.select(
        *(F.col(name).cast(data_type) for name, data_type in DECODED_COLUMNS.items())
    )


def parse_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into typed event columns, preceded by the message columns listed in ``keep``.

    A missing or mistyped field becomes null without affecting the others. A malformed message yields all-null fields.
    """
    json_schema = {**EVENT_COLUMNS, "event_ts": "string"}
    parsed = messages.select(
        *keep,
        parse_json_object(F.col("msg_value").cast("string"), json_schema).alias(
            "parsed"
        ),
    )
    fields = {name: F.col(f"parsed.{name}") for name in json_schema}
    fields["event_ts"] = F.timestamp_millis(
        F.unix_millis(parse_instant(fields["event_ts"]))
    )
    fields["order_amount"] = F.when(
        F.abs(fields["order_amount"]) < float("inf"), fields["order_amount"]
    )
    return parsed.select(*keep, *(value.alias(name) for name, value in fields.items()))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialise events that have an id into messages, keyed by order so an order's events share a partition."""
    events_with_id = events.filter(F.col("event_id").isNotNull())
    return events_with_id.withColumn(
        "payment_method", F.when(is_type(PAID), F.col("payment_method"))
    ).select(
        F.col("order_id").cast("string").alias("msg_key"),
        F.to_json(F.struct(*EVENT_COLUMNS), _WIRE_FORMAT).alias("msg_value"),
    )


def rejection_reason() -> Column:
    """Return the first validation rule that an event fails, or null if it is valid."""
    return (
        F.when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("event_ts").isNull(), "bad_time")
        .when(
            F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
            "unknown_type",
        )
        .when(F.col("order_id").isNull(), "no_order_id")
        .when(
            is_type(PAID)
            & (F.col("order_amount").isNull() | (F.col("order_amount") < 0)),
            "bad_amount",
        )
    )


def with_watermark_column(
    events: DataFrame,
    lateness: timedelta,
    watermark_col: str = WATERMARK_COLUMN,
    time: str = "event_ts",
) -> DataFrame:
    """Copy the event time to ``watermark_col`` and set a watermark on it for stateful operators.

    Spark's watermark starts at the epoch, so events from a producer with an unset clock would be late immediately.
    Their ``watermark_col`` is therefore clamped to just after the epoch; the ``time`` column is unchanged.
    """
    is_clock_unset = F.col(time) <= F.lit(EPOCH)
    clamped = events.withColumn(
        watermark_col,
        F.when(is_clock_unset, F.lit(EPOCH + MILLISECOND)).otherwise(F.col(time)),
    )
    return clamped.withWatermark(watermark_col, format_interval(lateness))


def deduplicate(
    events: DataFrame, lateness: timedelta | None = MAX_LATENESS
) -> DataFrame:
    """Deduplicate events by ``event_id``, treating all null ids as equal.

    A stream keeps every id in state indefinitely. Unless ``lateness`` is ``None``, it also drops events behind the
    watermark, which trails the latest event time of previous micro-batches by ``lateness``.
    """
    if not events.isStreaming:
        return events.dropDuplicates(["event_id"])
    if lateness is None:
        return _deduplicate_within_batches(events).dropDuplicates(["event_id"])
    deduplicated = with_watermark_column(
        _deduplicate_within_batches(events), lateness
    ).dropDuplicates(["event_id"])
    # Reference the watermark column, or Spark prunes it and keeps late events. It is >= event_ts, so least is a no-op.
    return deduplicated.withColumn(
        "event_ts", F.least("event_ts", WATERMARK_COLUMN)
    ).drop(WATERMARK_COLUMN)


def deduplicate_bounded(
    events: DataFrame, lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Deduplicate events by ``event_id`` with bounded streaming state.

    An id is evicted once any duplicate would be dropped as late. Events without an id or timestamp are filtered out.
    """
    valid_events = events.dropna(subset=["event_id", "event_ts"])
    if not valid_events.isStreaming:
        return deduplicate(valid_events)
    return (
        with_watermark_column(_deduplicate_within_batches(valid_events), lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop(WATERMARK_COLUMN)
    )


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate event ids within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, so a burst of duplicates, or of malformed messages with null ids,
    would otherwise skew a single task. Each id keeps its latest row and one row with a null timestamp, if any, so
    neither the watermark nor late-event detection is affected. Only the id and timestamp columns leave the JVM.
    """

    def build_keep_mask(event_ids: pa.Array, timestamps: pa.Array) -> pa.Array:
        encoded_ids = pc.dictionary_encode(
            event_ids, null_encoding="encode"
        ).indices.to_numpy()
        group_keys = 2 * encoded_ids.astype(np.int64) + timestamps.is_null().to_numpy(
            zero_copy_only=False
        )
        sort_indices = pc.array_sort_indices(timestamps, order="descending").to_numpy()
        keep_mask = np.zeros(len(timestamps), bool)
        keep_mask[
            sort_indices[np.unique(group_keys[sort_indices], return_index=True)[1]]
        ] = True
        return pa.array(keep_mask)

    return events.filter(
        F.arrow_udf(build_keep_mask, "boolean").asNondeterministic()(
            "event_id", F.unix_micros("event_ts")
        )
    )
