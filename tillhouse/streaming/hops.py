"""Append-mode streaming jobs: the Bronze, Silver and Gold stages, and the jobs that branch from them.

Each ``start_`` function returns a running query. By default it processes all available input and stops; with
``every`` it triggers a micro-batch at that interval until stopped. In both modes it resumes from its checkpoint.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.broker import Feed
from tillhouse.streaming.events import (
    decode_messages,
    deduplicate,
    deduplicate_bounded,
    parse_events,
    rejection_reason,
)
from tillhouse.streaming.matching import match_payments
from tillhouse.streaming.store import EventStore
from tillhouse.streaming.windows import compute_arrival_rate, revenue_windows


def start_bronze(
    feed: Feed, store: EventStore, every: timedelta | None = None
) -> StreamingQuery:
    """Ingest each message into Bronze exactly once, with its partition, offset and arrival time."""
    return store.bronze.append(decode_messages(feed.read()), every)


def start_silver(
    messages: DataFrame,
    store: EventStore,
    every: timedelta | None = None,
    forget_ids: bool = False,
) -> StreamingQuery:
    """Parse and deduplicate messages into Silver. Set ``forget_ids`` to bound the state of a long-running stream."""
    events = parse_events(messages)
    return store.silver.append(
        deduplicate_bounded(events) if forget_ids else deduplicate(events), every
    )


def start_gold(store: EventStore, every: timedelta | None = None) -> StreamingQuery:
    """Aggregate Silver events into five-minute revenue windows, appending each to Gold once it closes."""
    return store.gold.append(revenue_windows(store.silver.read_stream()), every)


def start_arrival_rate(
    store: EventStore, every: timedelta | None = None
) -> StreamingQuery:
    """Count Silver orders per city over sliding windows, appending each window once it closes."""
    return store.arrivals.append(
        compute_arrival_rate(store.silver.read_stream()), every
    )


def start_payment_matching(
    store: EventStore, every: timedelta | None = None
) -> StreamingQuery:
    """Join placed orders in Silver to their payments and append the results, including unpaid orders."""
    return store.payment_matches.append(
        match_payments(store.silver.read_stream()), every
    )


def start_validation(
    messages: DataFrame, store: EventStore, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Route each message to either the valid events table or the quarantine table, with its rejection reason."""
    decoded = decode_messages(messages)
    validated = parse_events(decoded, keep=decoded.columns).withColumn(
        "reason", rejection_reason()
    )
    return [
        store.valid_events.append(validated.filter(F.col("reason").isNull()), every),
        store.quarantine.append(validated.filter(F.col("reason").isNotNull()), every),
    ]


def run_medallion_pipeline(
    feed: Feed, store: EventStore, forget_ids: bool = False
) -> None:
    """Process all available messages through Bronze, Silver and Gold in sequence, then stop."""
    start_bronze(feed, store).awaitTermination()
    start_silver(
        store.bronze.read_stream(), store, forget_ids=forget_ids
    ).awaitTermination()
    start_gold(store).awaitTermination()


@contextmanager
def running_hops(
    feed: Feed,
    store: EventStore,
    every: timedelta = timedelta(seconds=30),
    forget_ids: bool = True,
) -> Iterator[list[StreamingQuery]]:
    """Run the Bronze, Silver and Gold queries concurrently, and stop them when the context exits.

    A window is emitted once a payment is ten minutes past the window's end. These queries run indefinitely, so old ids
    are evicted from state by default. A store must keep its initial ``forget_ids`` setting, because the two state
    formats are incompatible.
    """
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        yield [
            stop_on_exit(start_bronze(feed, store, every)),
            stop_on_exit(
                start_silver(store.bronze.read_stream(), store, every, forget_ids)
            ),
            stop_on_exit(start_gold(store, every)),
        ]
