"""Shared CLI options, and helpers that open the tables and sources they specify.

Credentials are never passed as arguments: database and broker connections are set in the Spark configuration.
"""

from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import CALENDAR
from tillhouse.sources.broker import Feed, FolderFeed, KafkaFeed
from tillhouse.sources.databases import FolderSource, JdbcSource, Source
from tillhouse.sources.files import Folder
from tillhouse.sources.lakehouse import GOLD, Lakehouse
from tillhouse.streaming.store import EventStore


class Option:
    """A command-line argument's name and the keyword arguments passed to ``add_argument``."""

    def __init__(self, name: str, **kwargs: Any):
        self.name = name
        self.details = kwargs


class Command(NamedTuple):
    """A job and its CLI options. The job's docstring is the help text, and any returned DataFrame is displayed."""

    run: Callable[[SparkSession, Namespace], DataFrame | None]
    options: list[Option]


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``, defaulting to UTC if no time zone is given."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


LAKE_OPTION = Option("--lake", required=True, help="root folder of the batch tables")
EVENTS_OPTION = Option(
    "--events", required=True, help="root folder of the streaming tables"
)
EXPORTS_OPTION = Option(
    "--exports",
    help="folder of raw_<table>.parquet exports to read instead of the database",
)
CSV_OPTION = Option(
    "--csv",
    required=True,
    help="folder that holds marketing_spend.csv and supplier_price_list.csv",
)
SOURCE_SCHEMA_OPTION = Option(
    "--source-schema",
    default="dbo",
    help="database schema of the source tables (default: dbo)",
)
RUN_TIME_OPTION = Option(
    "--at", type=parse_instant, default="now", help="ISO time of the run (default: now)"
)
TARGET_OPTION = Option(
    "--target",
    default=GOLD,
    help="the build of the star schema, such as gold or ci (default: gold)",
)
TRIGGER_INTERVAL_OPTION = Option(
    "--every",
    type=_parse_seconds,
    metavar="SECONDS",
    help="keep running, with a batch at this interval",
)
CALENDAR_OPTION = Option(
    "--calendar",
    nargs=2,
    type=date.fromisoformat,
    default=(CALENDAR.first, CALENDAR.last),
    metavar=("FIRST", "LAST"),
    help=f"days of the date dimension (default: {CALENDAR.first} {CALENDAR.last})",
)


def open_lake(spark: SparkSession, options: Namespace) -> Lakehouse:
    """Open the lakehouse at the ``--lake`` path."""
    return Lakehouse(Folder(spark, options.lake))


def open_event_store(spark: SparkSession, options: Namespace) -> EventStore:
    """Open the event store at the ``--events`` path."""
    return EventStore(Folder(spark, options.events))


def open_source(spark: SparkSession, options: Namespace) -> Source:
    """Return a file source if ``--exports`` is set, otherwise the JDBC source from the Spark configuration."""
    return (
        FolderSource(spark, options.exports)
        if options.exports
        else JdbcSource.from_settings(spark)
    )


def open_feed(spark: SparkSession, path: str | None) -> Feed:
    """Return a file-based feed if ``path`` is set, otherwise the Kafka feed from the Spark configuration."""
    return FolderFeed(spark, path) if path else KafkaFeed.from_settings(spark)
