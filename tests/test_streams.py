"""Streaming integration tests on small inputs. Each run adds a file and resumes from the previous checkpoints."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_event_json,
    create_df,
    messages,
    collect_rows,
    settings,
    collect_values,
)
from tillhouse.functions.times import HOUR, SECOND, utc
from tillhouse.queries import streams
from tillhouse.queries.dataset import Dataset
from tillhouse.sources.broker import FolderFeed
from tillhouse.sources.stored import KeyedTable
from tillhouse.streaming import hops, live, monitoring, upkeep
from tillhouse.streaming.events import (
    EVENT_COLUMNS,
    PAID,
    PLACED,
    SHIPPED,
    decode_messages,
    encode_events,
    parse_events,
)
from tillhouse.streaming.tables import STAMPS, await_all, with_append_timestamp
from tillhouse.streaming.windows import (
    REVENUE_COLUMNS,
    aggregate_complete_revenue_windows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, folder) -> FolderFeed:
    (folder / "inbox").create()
    return FolderFeed(spark, (folder / "inbox").path)


@pytest.fixture
def send(spark, feed):
    return (
        lambda *payloads: messages(spark, *payloads)
        .coalesce(1)
        .write.mode("append")
        .parquet(feed.path)
    )


def make_payment_events(*event_times: str) -> list[str]:
    return [
        make_event_json(f"paid at {event_time}", event_time)
        for event_time in event_times
    ]


def append_files(df, table, hours_ago: int = 0) -> None:
    """Append one file per DataFrame partition to simulate a streaming micro-batch."""
    backdated_columns = {
        name: F.col(name) - hours_ago * units_per_hour
        for name, units_per_hour in zip(STAMPS, (1, 3_600_000))
    }
    with_append_timestamp(df).withColumns(backdated_columns).write.parquet(
        table.appended.path, "append", STAMPS
    )


def corrupt_data_files(*folders) -> None:
    """Corrupt the Parquet files so the test fails if they are read again."""
    for folder in folders:
        for path in Path(folder.path).rglob("*.parquet"):
            path.write_bytes(b"spoilt for the test")


def test_invalid_fields_and_malformed_messages_parse_to_null(spark):
    # The malformed messages are synthetic test data.
    mistyped_json = make_event_json(
        "a",
        "10:00",
        order_id="7",
        quantity=2**31,
        order_amount="NaN",
        city="é",
        extra=[1],
    )
    parsed_df = parse_events(
        messages(
            spark,
            mistyped_json,
            mistyped_json[:-1],
            mistyped_json + "}",
            mistyped_json + ',"x":1',
            "",
            None,
        )
    )
    assert collect_rows(parsed_df) == [(None,) * 10] * 5 + [
        ("a", PAID, at("10:00"), None, None, "é", None, None, None, None)
    ]


def test_published_events_round_trip(spark, odd_shop):
    published_df = streams.publish_order_events(spark, str(odd_shop))
    events_df = Dataset(spark, str(odd_shop)).events().dropna(subset="event_id")
    expected_payment_method = F.when(
        F.col("event_type") == PAID, F.col("payment_method")
    )
    assert collect_rows(parse_events(published_df)) == collect_rows(
        events_df.withColumn("payment_method", expected_payment_method)
    )
    for event_id, key, value, event_ts, payment_method in collect_rows(published_df):
        payload = json.loads(value)
        assert list(payload) == list(EVENT_COLUMNS)
        assert (event_id, event_ts, payment_method) == (
            payload["event_id"],
            payload["event_ts"],
            payload["payment_method"],
        )
        assert key == (
            None if payload["order_id"] is None else str(payload["order_id"])
        )
        assert event_ts is None or (len(event_ts), event_ts[-1]) == (24, "Z")


def test_export_without_messages_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_messages"):
        streams.stream_medallion_run(spark, str(tmp_path))


def test_events_are_published_once_across_restarts(spark, folder, feed, send):
    output_feed = FolderFeed(spark, (folder / "outbox").path)
    for event_id in ("a", "b"):
        send(make_event_json(event_id, "10:00"))
        output_feed.publish(
            encode_events(parse_events(feed.read())), (folder / "checkpoint").path
        )
    assert collect_values(parse_events(output_feed.read_all()), "event_id") == [
        "a",
        "b",
    ]


def test_silver_deduplicates_and_drops_late_events_across_restarts(feed, send, store):
    send(
        make_event_json("a", "10:00"),
        make_event_json("a", "10:00"),
        make_event_json("b", "11:00"),
        make_event_json("timeless", None),
        "ping",
        None,
    )
    hops.start_silver(feed.read(), store).awaitTermination()
    send(
        make_event_json("late", "10:10"),
        make_event_json("edge", "10:50"),
        make_event_json("ok", "10:51"),
        make_event_json("b", "11:00"),
        "pong",
    )
    send(make_event_json("timeless", None), make_event_json("also timeless", None))
    hops.start_silver(feed.read(), store).awaitTermination()
    assert collect_values(store.silver.read(), "event_id") == [
        None,
        "a",
        "also timeless",
        "b",
        "ok",
        "timeless",
    ]


@pytest.mark.parametrize("forget_ids", [False, True])
def test_events_near_unix_epoch_are_not_late_on_first_run(
    feed, send, store, forget_ids
):
    timestamps = ["1969-12-31T23:52:00.000Z", "1970-01-01T00:00:00.000Z"]
    send(
        *(
            make_event_json(timestamp, None, event_ts=timestamp)
            for timestamp in timestamps
        ),
        *make_payment_events("10:00"),
    )
    hops.run_medallion_pipeline(feed, store, forget_ids)
    assert collect_values(store.silver.read(), "event_id") == [
        *timestamps,
        "paid at 10:00",
    ]
    assert collect_values(store.gold.read(), "window_start") == [
        utc(1969, 12, 31, 23, 50),
        utc(1970, 1, 1),
    ]


def test_bounded_state_retains_only_recent_ids(feed, send, store):
    send(
        *make_payment_events("08:00", "09:00", "10:00", "11:00"),
        make_event_json(None, "11:00"),
        make_event_json("timeless", None),
    )
    query = hops.start_silver(feed.read(), store, forget_ids=True)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    send(*make_payment_events("08:00", "11:00", "11:01"))
    hops.start_silver(feed.read(), store, forget_ids=True).awaitTermination()
    assert store.silver.read().count() == 5


def test_windows_are_emitted_once_and_late_payments_are_backfilled_from_bronze(
    feed, send, store
):
    def collect_windows(table) -> list[tuple]:
        return collect_rows(table.read(), "window_start", "orders_paid")

    send(*make_payment_events("10:00", "10:04", "10:05", "10:15"))
    hops.run_medallion_pipeline(feed, store)
    assert collect_windows(store.gold) == [(at("10:00"), 2)]
    send(
        *make_payment_events("09:00", "10:00", "10:01", "10:06", "10:30"),
        make_event_json("parcel", "12:00", SHIPPED),
    )
    for _ in range(2):
        hops.run_medallion_pipeline(feed, store)
        assert collect_windows(store.gold) == [
            (at("10:00"), 2),
            (at("10:05"), 2),
            (at("10:15"), 1),
        ]
    assert store.bronze.read().count() == 10

    for _ in range(2):
        repairs = collect_rows(
            upkeep.repair_late_windows(store),
            "window_start",
            "streamed_orders",
            "recovered_orders",
        )
        assert repairs == [(at("09:00"), 0, 1), (at("10:00"), 2, 1)]
        assert collect_windows(store.corrected_revenue) == [
            (at("09:00"), 1),
            (at("10:00"), 3),
            *collect_windows(store.gold)[1:],
        ]


def test_running_queries_process_messages_as_they_arrive(feed, send, store):
    with hops.running_hops(feed, store, every=SECOND / 5) as queries:
        for event_times, closed_windows in (
            (["10:00"], []),
            (["10:20"], [at("10:00")]),
        ):
            send(*make_payment_events(*event_times))
            for query in queries:
                query.processAllAvailable()
            assert collect_values(store.gold.read(), "window_start") == closed_windows
    assert not any(query.isActive for query in queries)


def test_query_failure_stops_concurrent_queries(feed, send, store):
    send(*make_payment_events("10:00"))
    healthy_query = hops.start_bronze(feed, store, every=SECOND)
    failing_query = store.valid_events.append(
        parse_events(feed.read()).filter(F.raise_error("made to fail").isNull()), SECOND
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_reconciliation_reports_uncounted_payment_as_unexplained(spark):
    events_df = parse_events(
        messages(spark, *make_payment_events("10:00", "10:01", "10:05"))
    )
    windows_df = create_df(spark, REVENUE_COLUMNS, [(at("10:00"), at("10:05"), 1, 1.0)])
    assert collect_rows(monitoring.reconcile_windows(events_df, windows_df)) == [
        (at("10:00").date(), 3, 1, 1, 1)
    ]
    assert collect_rows(
        monitoring.reconcile_windows(events_df, windows_df.limit(0))
    ) == [(at("10:00").date(), 3, 0, 3, 0)]


def test_validation_routes_each_message_to_either_valid_or_quarantine(
    feed, send, store
):
    first_batch = [
        "ping",
        make_event_json("a", None),
        make_event_json("b", "10:00", "refund"),
        make_event_json("ok", "10:00"),
    ]
    second_batch = [
        make_event_json("c", "10:00", order_id=None),
        make_event_json("d", "10:00", order_amount=-1),
        make_event_json("ok", "10:00"),
        "ping",
    ]
    for payloads in (first_batch, second_batch):
        send(*payloads)
        for query in hops.start_validation(feed.read(), store):
            query.awaitTermination()
    assert collect_values(store.valid_events.read(), "event_id") == ["ok", "ok"]
    expected_reasons = [
        "bad_amount",
        "bad_time",
        "no_event_id",
        "no_event_id",
        "no_order_id",
        "unknown_type",
    ]
    assert collect_values(store.quarantine.read(), "reason") == expected_reasons


def test_payment_join_matches_across_batches_and_evicts_state(feed, send, store):
    def run_and_count_state_rows(*payloads: str):
        send(*payloads)
        hops.start_silver(feed.read(), store).awaitTermination()
        query = hops.start_payment_matching(store)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    run_and_count_state_rows(
        make_event_json("o1", "10:00", PLACED),
        make_event_json("o2", "10:00", PLACED, order_id=2),
        make_event_json("early", "09:59"),
    )
    state_row_count = run_and_count_state_rows(
        make_event_json("just in time", "10:15"),
        make_event_json("too slow", "10:16", order_id=2),
        make_event_json("o3", "12:00", PLACED, order_id=3),
        make_event_json("stray", "12:00", order_id=4),
    )
    matches = collect_rows(
        store.payment_matches.read(), "placed_event_id", "payment_event_id", "wait_ms"
    )
    assert matches == [("o1", "just in time", 900_000), ("o2", None, None)]
    assert state_row_count <= 3


def test_batch_replay_after_crash_is_idempotent(feed, send, store, monkeypatch):
    def run_stream() -> None:
        live.start_order_states(
            parse_events(feed.read()), store.order_states
        ).awaitTermination()

    def merge_and_crash(*args, original_merge=KeyedTable.merge, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("made to crash")

    send(
        make_event_json("shipped", "11:00", SHIPPED),
        make_event_json("paid", "11:00", order_amount=5),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to crash"
    ):
        patch.setattr(KeyedTable, "merge", merge_and_crash)
        run_stream()
    run_stream()
    send(
        make_event_json("placed", "02:00", PLACED),
        make_event_json("paid", "11:00", order_amount=5),
    )
    run_stream()
    expected_state = (1, SHIPPED, at("02:00"), at("11:00"), at("11:00"), None, 3, 5.0)
    assert collect_rows(live.order_states(store.order_states)) == [expected_state]


def test_stream_continues_appending_after_compaction(feed, send, store):
    def ingest_payments(*event_times: str) -> None:
        for event_time in event_times:
            send(*make_payment_events(event_time))
            hops.start_bronze(feed, store).awaitTermination()

    ingest_payments("10:00", "10:01", "10:02")
    original_rows = collect_rows(store.bronze.read())
    assert store.bronze.compact(target_bytes=1) == 0
    assert store.bronze.compact() == 3
    assert store.bronze.compact() == 0
    assert (
        collect_rows(store.bronze.read()),
        len(store.bronze.read().inputFiles()),
    ) == (original_rows, 1)

    ingest_payments("10:03")
    assert store.bronze.read().count() == 4
    assert store.bronze.compact() == 2
    hops.start_silver(store.bronze.read_stream(), store).awaitTermination()
    assert store.silver.read().count() == store.bronze.read().count() == 4


def test_compaction_respects_target_file_size_and_recovers_from_failure(
    spark, store, monkeypatch
):
    events_df = create_df(spark, EVENT_COLUMNS, [(f"e{i}",) for i in range(400)])
    append_files(events_df.repartition(20), store.silver)
    total_bytes = sum(
        path.stat().st_size
        for path in Path(store.silver.appended.path).rglob("*.parquet")
    )

    def fail_write(*args):
        raise OSError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(type(store.root), "write_text", fail_write)
        store.silver.compact()
    assert collect_rows(store.silver.read()) == collect_rows(events_df)
    store.silver.compact(target_bytes=total_bytes // 4 + 1)
    assert (
        collect_rows(store.silver.read()),
        len(store.silver.read().inputFiles()),
    ) == (collect_rows(events_df), 4)


def test_hourly_maintenance_makes_no_changes_when_stream_is_stale(spark, store):
    with pytest.raises(monitoring.StaleStreamError):
        upkeep.run_hourly_maintenance(store, at("12:00"))
    for payload in (
        make_event_json("parcel", "10:00", SHIPPED),
        make_event_json("paid", None, order_amount=None),
    ):
        append_files(parse_events(messages(spark, payload)), store.silver)
    with pytest.raises(monitoring.StaleStreamError):
        upkeep.run_hourly_maintenance(store, at("12:00") + timedelta(milliseconds=1))
    assert not store.daily_summary.exists()
    assert len(store.silver.read().inputFiles()) == 2

    summary_df = upkeep.run_hourly_maintenance(store, at("10:00") + 2 * HOUR)
    assert collect_rows(summary_df) == [
        (None, 0, 1, 0, None),
        (at("10:00").date(), 0, 0, 0, 0.0),
    ]
    assert len(store.silver.read().inputFiles()) == 1


def test_hourly_maintenance_reads_incrementally_and_matches_full_recompute(
    spark, store
):
    first_batch = [
        *make_payment_events("10:00", "10:01"),
        make_event_json("timeless", None),
    ]
    second_batch = [
        make_event_json("late", "09:00", order_amount=5),
        make_event_json("old", None, PLACED, event_ts="2026-06-01T00:00:00Z"),
    ]
    append_files(
        parse_events(messages(spark, *first_batch)).repartition(3),
        store.silver,
        hours_ago=2,
    )
    upkeep.run_hourly_maintenance(store, at("11:00"), target_bytes=5000)
    corrupt_data_files(store.silver.folder / "compacted")

    append_files(parse_events(messages(spark, *second_batch)), store.silver)
    expected = collect_rows(
        upkeep.daily_summary(parse_events(messages(spark, *first_batch, *second_batch)))
    )
    for _ in range(2):
        assert (
            collect_rows(
                upkeep.run_hourly_maintenance(store, at("12:00"), target_bytes=5000)
            )
            == expected
        )
    with pytest.raises(monitoring.StaleStreamError):
        upkeep.run_hourly_maintenance(store, at("12:02"))


def test_incremental_repair_parses_only_new_messages(spark, store):
    def append_and_repair(hours_ago: int, *event_times: str) -> list[tuple]:
        append_files(
            decode_messages(messages(spark, *make_payment_events(*event_times))),
            store.bronze,
            hours_ago,
        )
        return collect_rows(
            upkeep.repair_late_windows(store), "window_start", "orders_paid"
        )

    append_files(
        decode_messages(messages(spark, *make_payment_events("10:00"))),
        store.bronze,
        hours_ago=5,
    )
    oldest_partitions = [
        store.bronze.appended / name for name in store.bronze.appended.names()
    ]
    assert append_and_repair(3, "10:20") == [(at("10:00"), 1)]
    corrupt_data_files(*oldest_partitions)
    assert append_and_repair(0, "10:00", "10:01", "11:00") == [
        (at("10:00"), 2),
        (at("10:20"), 1),
    ]


def test_compacted_partitions_are_superseded_once_all_streams_consume_them(
    spark, store
):
    def append_payment(hours_ago: int, event_time: str) -> None:
        append_files(
            parse_events(messages(spark, *make_payment_events(event_time))),
            store.silver,
            hours_ago,
        )

    append_payment(6, "10:00")
    hops.start_gold(store).awaitTermination()
    append_payment(4, "11:00")
    assert store.silver.compact() == 2
    assert store.superseded_folders() == []

    hops.start_gold(store).awaitTermination()
    (superseded_folder,) = store.superseded_folders()
    corrupt_data_files(superseded_folder)
    append_payment(0, "12:00")
    hops.start_gold(store).awaitTermination()
    assert (store.silver.read().count(), store.gold.read().count()) == (3, 2)


def test_payment_without_event_id_is_excluded_from_streaming_and_batch_revenue(
    feed, send, store
):
    send(
        make_event_json(None, "10:01", order_amount=100),
        *make_payment_events("10:00", "11:00"),
    )
    hops.run_medallion_pipeline(feed, store)
    assert collect_values(store.silver.read(), "order_amount") == [1, 1, 100]
    assert collect_rows(store.gold.read()) == [(at("10:00"), at("10:05"), 1, 1)]
    assert collect_rows(
        aggregate_complete_revenue_windows(feed.read_all())
    ) == collect_rows(store.gold.read())
    assert upkeep.repair_late_windows(store).isEmpty()
    assert collect_values(
        monitoring.reconcile_windows(store.silver.read(), store.gold.read()),
        "unexplained",
    ) == [0]
