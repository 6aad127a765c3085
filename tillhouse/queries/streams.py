"""Queries that run the order event stream over archived messages.

Queries with a ``restart_at`` parameter process the messages that arrived before that time, stop, and then resume
from their checkpoints to process the rest.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import SECOND, utc
from tillhouse.model import PRODUCTS
from tillhouse.queries.dataset import Dataset, create_temp_event_store
from tillhouse.queries.inputs import StoredEventTables, open_event_tables
from tillhouse.sources.broker import FolderFeed
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.streaming import hops, live, monitoring, upkeep, windows
from tillhouse.streaming.events import decode_messages, encode_events, parse_events
from tillhouse.streaming.replay import replay_archive
from tillhouse.streaming.store import EventStore
from tillhouse.streaming.tables import await_all

# Default query timestamps: the archive's start and end, the stream restart, and the last hourly freshness check.
ARCHIVE_START = utc(2026, 6, 27)
ARCHIVE_END = utc(2026, 7, 1)
RESTART_AT = utc(2026, 6, 29, 12)
LAST_CHECK = utc(2026, 7, 1, 6)


def _iter_run_feeds(data: Dataset, restart_at: datetime) -> Iterator[FolderFeed]:
    for input_dir in replay_archive(
        data.messages(),
        "msg_timestamp",
        [restart_at],
        create_scratch_folder(data.spark, "inbox"),
    ):
        yield FolderFeed(data.spark, input_dir)


def _run_pipeline(data: Dataset) -> EventStore:
    store = create_temp_event_store(data.spark)
    hops.run_medallion_pipeline(data.feed(), store)
    return store


def _run_pipeline_with_restart(data: Dataset, restart_at: datetime) -> EventStore:
    store = create_temp_event_store(data.spark)
    for feed in _iter_run_feeds(data, restart_at):
        hops.run_medallion_pipeline(feed, store)
    return store


def _create_store_with_silver(data: Dataset) -> EventStore:
    store = create_temp_event_store(data.spark)
    hops.start_silver(data.feed().read(), store).awaitTermination()
    return store


def stream_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all messages through Bronze, Silver and Gold, and return the finalized five-minute revenue windows."""
    return _run_pipeline(Dataset(spark, data_dir)).gold.read()


def stream_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all messages through Bronze, Silver and Gold, and return each table's row count."""
    return upkeep.count_rows_by_layer(_run_pipeline(Dataset(spark, data_dir)))


def stream_restart_resume(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the revenue windows of a restarted stream, which drops late events behind the restored watermark."""
    return _run_pipeline_with_restart(Dataset(spark, data_dir), restart_at).gold.read()


def stream_continuous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Bronze, Silver and Gold queries concurrently until caught up, and return the revenue windows."""
    store = create_temp_event_store(spark)
    with hops.running_hops(
        Dataset(spark, data_dir).feed(), store, SECOND / 4
    ) as queries:
        for query in queries:
            query.processAllAvailable()
    return store.gold.read()


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Ingest raw messages into Bronze exactly once across a restart, and return the table."""
    store = create_temp_event_store(spark)
    for feed in _iter_run_feeds(Dataset(spark, data_dir), restart_at):
        hops.start_bronze(feed, store).awaitTermination()
    return store.bronze.read()


def stream_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Bronze stream into typed events, deduplicate by event ID, and return the Silver table."""
    store = create_temp_event_store(spark)
    hops.start_bronze(Dataset(spark, data_dir).feed(), store).awaitTermination()
    hops.start_silver(store.bronze.read_stream(), store).awaitTermination()
    return store.silver.read()


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Deduplicate events across a restart, evicting expired IDs to bound state, and return the Silver table."""
    store = create_temp_event_store(spark)
    for feed in _iter_run_feeds(Dataset(spark, data_dir), restart_at):
        hops.start_silver(feed.read(), store, forget_ids=True).awaitTermination()
    return store.silver.read()


def stream_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into valid events and quarantined messages, and return the latter with rejection reasons."""
    store = create_temp_event_store(spark)
    await_all(hops.start_validation(Dataset(spark, data_dir).feed().read(), store))
    return store.quarantine.read()


def stream_order_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed per city in fifteen-minute windows that slide every five minutes."""
    store = _create_store_with_silver(Dataset(spark, data_dir))
    hops.start_arrival_rate(store).awaitTermination()
    return store.arrivals.read()


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of placed orders to their payments, including orders still unpaid after fifteen minutes."""
    store = _create_store_with_silver(Dataset(spark, data_dir))
    hops.start_payment_matching(store).awaitTermination()
    return store.payment_matches.read()


def stream_order_state(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the live table of each order's stage, milestone timestamps and amount paid."""
    table = create_temp_event_store(spark).order_states
    for feed in _iter_run_feeds(Dataset(spark, data_dir), restart_at):
        live.start_order_states(parse_events(feed.read()), table).awaitTermination()
    return live.order_states(table)


def stream_category_revenue(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Return the live table of hourly payments and revenue per product category."""
    data = Dataset(spark, data_dir)
    table = create_temp_event_store(spark).category_revenue
    products_df = materialize(data.silver(PRODUCTS).select("product_id", "category"))
    for feed in _iter_run_feeds(data, restart_at):
        live.start_category_revenue(
            parse_events(feed.read()), products_df, table
        ).awaitTermination()
    return table.read()


def approx_stream_top_products(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """The most-ordered products of the event stream, from a running summary of fixed size."""
    events_df = materialize(Dataset(spark, data_dir).events())
    table = create_temp_event_store(spark).product_counts
    for input_dir in replay_archive(
        events_df, "event_ts", [restart_at], create_scratch_folder(spark, "inbox")
    ):
        live.start_product_counts(
            spark.readStream.schema(events_df.schema).parquet(input_dir), table
        ).awaitTermination()
    return live.get_frequent_products(table)


def hourly_stream_ops(
    spark: SparkSession, data_dir: str, now: datetime = ARCHIVE_END
) -> DataFrame:
    """Run the pipeline, then hourly maintenance (freshness check and compaction), and return the daily summary."""
    return upkeep.run_hourly_maintenance(_run_pipeline(Dataset(spark, data_dir)), now)


def late_window_repair(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Repair and return the windows that a restarted stream undercounted or omitted by dropping late payments."""
    return upkeep.repair_late_windows(
        _run_pipeline_with_restart(Dataset(spark, data_dir), restart_at)
    )


def parse_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message, including duplicate and malformed ones, into the ten typed event fields."""
    return parse_events(open_event_tables(spark, data_dir).messages())


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Silver events to a directory as keyed JSON, and return the messages with three fields extracted."""
    sink = FolderFeed(spark, create_scratch_folder(spark, "outbox").path)
    sink.publish(encode_events(Dataset(spark, data_dir).events()))
    published_df = decode_messages(sink.read_all()).select("msg_key", "msg_value")
    json_fields = F.json_tuple("msg_value", "event_id", "event_ts", "payment_method")
    return published_df.select(
        "*", json_fields.alias("event_id", "event_ts_text", "payment_method")
    ).select("event_id", "msg_key", "msg_value", "event_ts_text", "payment_method")


def freshness_gate(
    spark: SparkSession,
    data_dir: str,
    first: datetime = ARCHIVE_START,
    last: datetime = LAST_CHECK,
) -> DataFrame:
    """Report, for each hourly freshness check, whether any event from the previous two hours had arrived."""
    return monitoring.compute_freshness_history(
        open_event_tables(spark, data_dir).messages(), first, last
    )


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events by type."""
    return monitoring.events_by_type(open_event_tables(spark, data_dir).events())


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and counts of placed, paid and cancelled orders."""
    return upkeep.daily_summary(open_event_tables(spark, data_dir).events())


def order_funnel_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed in each city that were subsequently paid, shipped or cancelled."""
    return monitoring.compute_order_funnel(open_event_tables(spark, data_dir).events())


def event_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest event times, and the number of events produced from the messages."""
    data = open_event_tables(spark, data_dir)
    return monitoring.summarise_time_span(data.events(), data.messages())


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, malformed messages, duplicates and late arrivals per broker partition."""
    return monitoring.audit_delivery(open_event_tables(spark, data_dir).messages())


def stream_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of late events for each candidate lateness threshold."""
    return monitoring.profile_lateness(open_event_tables(spark, data_dir).messages())


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a topic delivered no messages for more than 30 minutes."""
    return monitoring.detect_outages(open_event_tables(spark, data_dir).messages())


def revenue_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per day, that every payment is counted in a finalized revenue window or pending in an open one.

    An exported dataset is first run through the medallion pipeline, so the comparison always uses tables written
    by the stream.
    """
    data = open_event_tables(spark, data_dir)
    if isinstance(data, Dataset):
        data = StoredEventTables(_run_pipeline(data))
    # Read the windows first so that every payment they count is present in the events, even if the stream is running.
    windows_df = data.revenue_windows()
    return monitoring.reconcile_windows(data.events(), windows_df)


def latest_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve most recent finalized revenue windows."""
    return windows.get_latest_windows(
        open_event_tables(spark, data_dir).revenue_windows()
    )


def revenue_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which revenue spiked or dropped relative to the preceding hour."""
    return windows.detect_revenue_anomalies(
        open_event_tables(spark, data_dir).revenue_windows()
    )
