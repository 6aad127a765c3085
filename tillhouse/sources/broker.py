"""Sources and sinks for keyed messages: a Kafka topic, or a folder of Parquet files with the same schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import to_ddl
from tillhouse.session import get_settings_by_prefix

MESSAGE_COLUMNS = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
}
# The corresponding column names in Spark's Kafka source, in the same order.
_KAFKA_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")

SETTING_PREFIX = "spark.tillhouse.broker."


class Feed(Protocol):
    """Interface for reading messages as a stream and publishing them."""

    def read(self) -> DataFrame:
        """Return a stream of ``MESSAGE_COLUMNS``, starting at the earliest message."""

    def publish(self, messages_df: DataFrame, checkpoint: str | None = None) -> None:
        """Write ``msg_key`` and ``msg_value``. A stream needs a checkpoint and stops once available data is written."""


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic, accessed over SASL_SSL with PLAIN when credentials are set. Requires Spark's Kafka connector.

    Attributes:
        options: Additional connector options, such as ``minPartitions`` or ``maxOffsetsPerTrigger``.
        connector: The connector's data source format name.
    """

    spark: SparkSession
    servers: str
    topic: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    @classmethod
    def from_settings(cls, spark: SparkSession) -> KafkaFeed:
        """Take ``servers``, ``topic``, ``username`` and ``password`` from the ``spark.tillhouse.broker.`` settings.

        Any other setting under that prefix is passed on to the connector.
        """
        settings = get_settings_by_prefix(
            spark, SETTING_PREFIX, required=("servers", "topic")
        )
        connection_args = [
            settings.pop(name, None)
            for name in ("servers", "topic", "username", "password")
        ]
        return cls(spark, *connection_args, options=settings)

    def __post_init__(self) -> None:
        if bool(self.username) != bool(self.password):
            raise ValueError("give both a username and a password, or neither")

    def connection(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username:
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote_string(self.username)} password={_quote_string(self.password)};"
            )
        return {**options, **self.options}

    def read(self) -> DataFrame:
        """Return a stream of ``MESSAGE_COLUMNS``, starting at the earliest offset."""
        options = {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.connection(),
        }
        records_df = (
            self.spark.readStream.format(self.connector).options(**options).load()
        )
        return records_df.select(*_KAFKA_COLUMNS).toDF(*MESSAGE_COLUMNS)

    def publish(self, messages_df: DataFrame, checkpoint: str | None = None) -> None:
        """Publish with at-least-once delivery. Task retries may resend messages; consumers deduplicate by event ID."""
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        _write(
            records_df,
            self.connector,
            {"topic": self.topic, **self.connection()},
            checkpoint,
        )


@dataclass(frozen=True)
class FolderFeed:
    """A feed backed by Parquet files in a folder or matching a glob pattern."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return a stream of ``MESSAGE_COLUMNS``, starting with the oldest file."""
        return self.spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def read_all(self) -> DataFrame:
        """Read all available messages as a batch DataFrame."""
        return self.spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(self.path)

    def publish(self, messages_df: DataFrame, checkpoint: str | None = None) -> None:
        """Append keys and values as Parquet. No broker assigns metadata, so the other columns read as null."""
        records_df = messages_df.select(
            *(F.col(name).cast("binary") for name in ("msg_key", "msg_value"))
        )
        _write(records_df, "parquet", {"path": self.path}, checkpoint)


def _quote_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


def _write(
    df: DataFrame, sink_format: str, options: Mapping[str, str], checkpoint: str | None
) -> None:
    if not df.isStreaming:
        df.write.format(sink_format).options(**options).mode("append").save()
        return
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint")
    writer = df.writeStream.format(sink_format).options(
        **options, checkpointLocation=checkpoint
    )
    writer.trigger(availableNow=True).start().awaitTermination()
