"""CLI commands for the order stream: the medallion pipeline, derived live tables and table maintenance."""

from argparse import BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.commands.options import (
    RUN_TIME_OPTION,
    EVENTS_OPTION,
    TRIGGER_INTERVAL_OPTION,
    LAKE_OPTION,
    Command,
    Option,
    open_feed,
    open_lake,
    open_event_store,
)
from tillhouse.model import PRODUCTS
from tillhouse.sources.files import Folder
from tillhouse.streaming import hops, live, upkeep, windows
from tillhouse.streaming.events import encode_events, parse_events
from tillhouse.streaming.tables import await_all


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Process order messages through Bronze, Silver and Gold, and show the latest revenue windows."""
    feed = open_feed(spark, options.inbox)
    store = open_event_store(spark, options)
    if options.every:
        with hops.running_hops(
            feed, store, options.every, options.forget_ids
        ) as queries:
            await_all(queries)
    else:
        hops.run_medallion_pipeline(feed, store, options.forget_ids)
    return windows.get_latest_windows(store.gold.read())


def _validate_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate Bronze messages, quarantine the invalid ones, and count them by reason."""
    store = open_event_store(spark, options)
    await_all(hops.start_validation(store.bronze.read_stream(), store, options.every))
    return store.quarantine.read().groupBy("reason").count()


def _count_order_arrivals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count orders per city over sliding windows, and show the latest windows first."""
    store = open_event_store(spark, options)
    hops.start_arrival_rate(store, options.every).awaitTermination()
    return store.arrivals.read().orderBy(
        F.desc("window_start"), F.desc("orders_placed")
    )


def _match_payments(spark: SparkSession, options: Namespace) -> DataFrame:
    """Match placed orders to their payments, and show unpaid orders, newest first."""
    store = open_event_store(spark, options)
    hops.start_payment_matching(store, options.every).awaitTermination()
    return (
        store.payment_matches.read()
        .filter(F.col("payment_event_id").isNull())
        .orderBy(F.desc("placed_at"))
    )


def _update_order_states(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update each order's stage, milestone timestamps and amount paid."""
    store = open_event_store(spark, options)
    events = parse_events(store.bronze.read_stream())
    live.start_order_states(
        events, store.order_states, options.every
    ).awaitTermination()
    return live.order_states(store.order_states)


def _update_category_revenue(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update hourly revenue for each category in the Silver products table."""
    store = open_event_store(spark, options)
    products = open_lake(spark, options).silver(PRODUCTS.name).read()
    events = parse_events(store.bronze.read_stream())
    live.start_category_revenue(
        events, products, store.category_revenue, options.every
    ).awaitTermination()
    return live.category_revenue(store.category_revenue).orderBy(
        F.desc("hour_start"), F.desc("revenue")
    )


def _track_top_products(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep a fixed-size summary of the most-ordered products, and show them."""
    store = open_event_store(spark, options)
    live.start_product_counts(
        store.silver.read_stream(), store.product_counts, every=options.every
    ).awaitTermination()
    return live.get_frequent_products(store.product_counts).orderBy(
        F.desc("estimated_events")
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the Silver events added since the checkpoint as keyed JSON messages."""
    events = open_event_store(spark, options).silver.read_stream()
    open_feed(spark, options.outbox).publish(encode_events(events), options.checkpoint)


def _run_hourly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fail if events are stale; otherwise compact the event tables and rebuild the daily summary."""
    return upkeep.run_hourly_maintenance(open_event_store(spark, options), options.at)


def _repair_revenue_windows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Correct the revenue windows from which the stream dropped late payments."""
    return upkeep.repair_late_windows(open_event_store(spark, options))


def _list_compacted_folders(spark: SparkSession, options: Namespace) -> None:
    """List folders that can be expired because compaction has replaced them and no stream still needs them."""
    for folder in open_event_store(spark, options).superseded_folders(
        Folder(spark, path) for path in options.checkpoint
    ):
        print(folder.path)


_INBOX_OPTION = Option(
    "--inbox", help="folder of message files to read instead of the broker"
)
_OUTBOX_OPTION = Option(
    "--outbox", help="folder to write message files to instead of the broker"
)
_CHECKPOINT_OPTION = Option(
    "--checkpoint", required=True, help="folder that records what has been sent"
)
_READER_CHECKPOINTS_OPTION = Option(
    "--checkpoint",
    action="append",
    default=[],
    help="checkpoint of a reader outside the event store",
)
_FORGET_IDS_OPTION = Option(
    "--forget-ids",
    action=BooleanOptionalAction,
    default=True,
    help="bound the state by forgetting old event ids",
)

COMMANDS = {
    "stream": Command(
        _run_stream,
        [EVENTS_OPTION, _INBOX_OPTION, TRIGGER_INTERVAL_OPTION, _FORGET_IDS_OPTION],
    ),
    "validate": Command(_validate_messages, [EVENTS_OPTION, TRIGGER_INTERVAL_OPTION]),
    "arrivals": Command(
        _count_order_arrivals, [EVENTS_OPTION, TRIGGER_INTERVAL_OPTION]
    ),
    "match-payments": Command(
        _match_payments, [EVENTS_OPTION, TRIGGER_INTERVAL_OPTION]
    ),
    "order-states": Command(
        _update_order_states, [EVENTS_OPTION, TRIGGER_INTERVAL_OPTION]
    ),
    "category-revenue": Command(
        _update_category_revenue, [EVENTS_OPTION, LAKE_OPTION, TRIGGER_INTERVAL_OPTION]
    ),
    "most-ordered": Command(
        _track_top_products, [EVENTS_OPTION, TRIGGER_INTERVAL_OPTION]
    ),
    "publish": Command(_publish, [EVENTS_OPTION, _OUTBOX_OPTION, _CHECKPOINT_OPTION]),
    "hourly": Command(_run_hourly, [EVENTS_OPTION, RUN_TIME_OPTION]),
    "repair": Command(_repair_revenue_windows, [EVENTS_OPTION]),
    "superseded-events": Command(
        _list_compacted_folders, [EVENTS_OPTION, _READER_CHECKPOINTS_OPTION]
    ),
}
