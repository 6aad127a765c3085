"""Tests for the Kafka feed, using a fake data source with the options and schema of Spark's Kafka connector.

The broker address, credentials and messages are dummy values.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import at, make_event_json, messages, collect_rows
from tillhouse.functions.times import SECOND
from tillhouse.sources.broker import KafkaFeed
from tillhouse.sources.files import Folder
from tillhouse.streaming import hops
from tillhouse.streaming.events import encode_events, parse_events
from tillhouse.streaming.store import EventStore

MESSAGE_VALUES = [
    make_event_json("a", "10:00", order_amount=5),
    make_event_json("b", "10:20"),
]


@pytest.fixture
def feed(spark, tmp_path) -> KafkaFeed:
    """Return a feed that reads ``MESSAGE_VALUES`` and writes published messages to ``<tmp_path>/<topic>``."""
    payloads = MESSAGE_VALUES
    arrival_time = at("12:00")
    output_dir = str(tmp_path)

    # Define the classes locally so they are pickled by value and workers don't need to import the tests.
    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, topic: str):
            self.records = [
                (b"1", payload.encode(), topic, 3, offset, arrival_time, 0)
                for offset, payload in enumerate(payloads)
            ]

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(self.records[start["offset"] :]), {"offset": len(self.records)}

        def readBetweenOffsets(self, start, end):
            return iter(self.records[start["offset"] : end["offset"]])

    class Writer(DataSourceWriter):
        def __init__(self, topic: str):
            self.path = Path(output_dir, topic)

        def write(self, records):
            self.path.write_text(json.dumps([record.asDict() for record in records]))
            return WriterCommitMessage()

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_broker"

        def schema(self):
            position_fields = "topic string, partition int, offset bigint"
            return f"key binary, value binary, {position_fields}, timestamp timestamp, timestampType int"

        def simpleStreamReader(self, schema):
            assert self.options["startingOffsets"] == "earliest"
            return Reader(self._topic("subscribe"))

        def writer(self, schema, overwrite):
            return Writer(self._topic("topic"))

        def _topic(self, option: str) -> str:
            assert self.options["kafka.bootstrap.servers"] == "broker.invalid:9092"
            assert 'password="secret"' in self.options["kafka.sasl.jaas.config"]
            return self.options[option]

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.dataSource.register(Connector)
    return KafkaFeed(
        session,
        "broker.invalid:9092",
        "orders",
        "me",
        "secret",
        connector=Connector.name(),
    )


def test_streaming_pipeline_aggregates_topic_into_revenue_windows(feed, tmp_path):
    store = EventStore(Folder(feed.spark, str(tmp_path / "events")))
    with hops.running_hops(feed, store, every=SECOND / 2) as queries:
        for query in queries:
            query.processAllAvailable()
    assert collect_rows(store.bronze.read()) == [
        ("1", payload, "orders", 3, offset, at("12:00"))
        for offset, payload in enumerate(MESSAGE_VALUES)
    ]
    assert collect_rows(store.gold.read()) == [(at("10:00"), at("10:05"), 1, 5.0)]


def test_published_messages_are_keyed_by_order_id(feed, tmp_path):
    feed.publish(
        encode_events(parse_events(messages(feed.spark, *MESSAGE_VALUES))).coalesce(1)
    )
    published_records = json.loads((tmp_path / "orders").read_text())
    assert {
        json.loads(record["value"])["event_id"]: record["key"]
        for record in published_records
    } == {"a": "1", "b": "1"}
