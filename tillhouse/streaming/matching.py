"""Match placed orders to their payments with a stream-stream join."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    MILLISECOND,
    micros_between,
    time_bucket_index,
    truncate_to_units,
)
from tillhouse.streaming.events import (
    MAX_LATENESS,
    PAID,
    PLACED,
    is_type,
    with_watermark_column,
)

MATCH_COLUMNS = {
    "placed_event_id": "string",
    "payment_event_id": "string",
    "order_id": "bigint",
    "placed_at": "timestamp",
    "paid_at": "timestamp",
    "wait_ms": "bigint",
}


def match_payments(
    events: DataFrame,
    payment_timeout: timedelta = timedelta(minutes=15),
    lateness: timedelta = MAX_LATENESS,
) -> DataFrame:
    """Left join each placed order in a deduplicated stream to its payments that follow within ``payment_timeout``.

    An unmatched order is emitted with null payment columns once the watermark rules out a match. Rows on both sides
    are evicted from state as soon as they can no longer match.
    """

    def build_join_side(
        event_type: str, watermark_col: str, *column_names: str
    ) -> DataFrame:
        rows = (
            events.filter(is_type(event_type))
            .select("event_id", "order_id", "event_ts")
            .dropna()
            .toDF(*column_names)
        )
        return with_watermark_column(
            rows, lateness, watermark_col, time=column_names[-1]
        )

    def is_within_timeout(placed_col: str, paid_col: str) -> Column:
        return F.col(paid_col).between(
            F.col(placed_col), F.col(placed_col) + F.lit(payment_timeout)
        )

    placed_orders = build_join_side(
        PLACED, "placed_clock", "placed_event_id", "order_id", "placed_at"
    )
    payments = build_join_side(
        PAID, "paid_clock", "payment_event_id", "paid_order_id", "paid_at"
    )

    # Adding a time bucket to the join key spreads a hot order's state across tasks and limits comparisons to events
    # that are close in time. A matching order was placed in the payment's bucket or the previous one.
    paid_bucket = time_bucket_index("paid_at", payment_timeout)
    join_condition = (
        (F.col("order_id") == F.col("paid_order_id"))
        & (F.col("placed_slot") == F.col("sought_slot"))
        & is_within_timeout("placed_at", "paid_at")
        # Implied by the previous condition, but Spark needs a range on the watermark columns to evict state.
        & is_within_timeout("placed_clock", "paid_clock")
    )
    return (
        placed_orders.withColumn(
            "placed_slot", time_bucket_index("placed_at", payment_timeout)
        )
        .join(
            payments.withColumn(
                "sought_slot", F.explode(F.array(paid_bucket, paid_bucket - 1))
            ),
            join_condition,
            "left",
        )
        .withColumn(
            "wait_ms",
            truncate_to_units(micros_between("placed_at", "paid_at"), MILLISECOND),
        )
        .select(*MATCH_COLUMNS)
    )
