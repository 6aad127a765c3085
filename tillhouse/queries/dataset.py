"""Access to an export of the shop's raw inputs and the base tables used by most queries."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.times import utc
from tillhouse.model import (
    ENTITIES,
    FLAT_FILES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SILVER_TABLES,
    SUPPLIER_PRICES,
    Entity,
    FlatFile,
    to_ddl,
)
from tillhouse.plans import gold
from tillhouse.plans.selection import filter_booked
from tillhouse.plans.silver import clean_entity, clean_flat_file
from tillhouse.sources.audit import AUDIT_COLUMNS
from tillhouse.sources.broker import MESSAGE_COLUMNS, FolderFeed
from tillhouse.sources.control import CONTROL_COLUMNS
from tillhouse.sources.csv_files import write_raw_csv
from tillhouse.sources.databases import FolderSource
from tillhouse.sources.files import Folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.streaming.events import deduplicate, parse_events
from tillhouse.streaming.store import EventStore
from tillhouse.streaming.windows import aggregate_complete_revenue_windows

# Query defaults: the nightly run at the end of the export, and the first load date of its final month.
RUN_START = utc(2026, 7, 1, 2)
RUN_DATE = RUN_START.date()
LAST_MONTH = date(2026, 6, 1)


class ShopTables(ABC):
    """Storage-independent interface to the tables read by batch reports."""

    @abstractmethod
    def landed(self, entity: Entity) -> DataFrame:
        """Return an entity's Bronze rows, including all versions."""

    @abstractmethod
    def silver(self, table: Entity | FlatFile) -> DataFrame:
        """Return a cleaned Silver table."""

    @abstractmethod
    def fact_sales(self) -> DataFrame:
        """Return the sales fact, including all order statuses."""

    @abstractmethod
    def marts(self) -> dict[str, DataFrame]:
        """Return the five star schema tables, keyed by name."""

    @abstractmethod
    def audit_records(self) -> DataFrame:
        """Return the audit log."""

    def all_landed(self) -> dict[str, DataFrame]:
        """Return the five Bronze entity tables, keyed by name."""
        return {name: self.landed(entity) for name, entity in ENTITIES.items()}

    def all_silver(self) -> dict[str, DataFrame]:
        """Return the seven Silver tables, keyed by name."""
        return {name: self.silver(table) for name, table in SILVER_TABLES.items()}

    def stored_marts(self) -> dict[str, DataFrame]:
        """Return materialized marts, so reports that read them repeatedly avoid recomputation."""
        return self.marts()

    def sales_enriched(self) -> DataFrame:
        """Return order lines enriched with order, product and supplier details."""
        return gold.sales_enriched(
            *map(self.silver, (ORDER_ITEMS, ORDERS, PRODUCTS, SUPPLIER_PRICES))
        )

    def booked_sales(self) -> DataFrame:
        """Return the sales fact rows that count as revenue."""
        return filter_booked(self.fact_sales())


@dataclass(frozen=True)
class Dataset(ShopTables):
    """An export folder with one ``<name>.parquet`` file or directory per input.

    The names are ``raw_<table>`` for the five Bronze entity tables, ``marketing_spend`` and ``supplier_price_list``
    for the raw CSV inputs, ``order_messages``, ``etl_control`` and ``run_audit``. All other tables are derived from
    these on demand.
    """

    spark: SparkSession
    path: str

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.path}/{name}.parquet"
        )

    def source(self) -> FolderSource:
        """Return a source that reads the exported tables in place of the shop's database."""
        return FolderSource(self.spark, self.path)

    def control(self) -> DataFrame:
        """Return the control table snapshot taken at export time."""
        return self._read("etl_control", CONTROL_COLUMNS)

    def audit_records(self) -> DataFrame:
        return self._read("run_audit", AUDIT_COLUMNS)

    def landed(self, entity: Entity) -> DataFrame:
        return self._read(f"raw_{entity.name}", entity.landed_columns)

    def cells(self, flat_file: FlatFile) -> DataFrame:
        """Read the raw values of a CSV input, with ids as bigint and all other columns as strings."""
        raw_schema = {
            name: dtype if dtype == "bigint" else "string"
            for name, dtype in flat_file.columns.items()
        }
        return self._read(flat_file.name, raw_schema)

    def csv_folder(self, *flat_files: FlatFile) -> str:
        """Write the given inputs (both by default) as CSV files to a new scratch folder and return its path."""
        folder = create_scratch_folder(self.spark, "csv").path

        def export_csv(flat_file: FlatFile) -> None:
            write_raw_csv(self.cells(flat_file), f"{folder}/{flat_file.name}.csv")

        map_concurrently(self.spark, export_csv, flat_files or FLAT_FILES.values())
        return folder

    def silver(self, table: Entity | FlatFile) -> DataFrame:
        return (
            clean_entity(table, self.landed(table))
            if isinstance(table, Entity)
            else clean_flat_file(table, self.cells(table))
        )

    def stored_silver(self) -> dict[str, DataFrame]:
        """Materialize and return the seven Silver tables, for jobs that read them repeatedly."""
        silver_dfs = map_concurrently(
            self.spark,
            lambda table: materialize(self.silver(table)),
            SILVER_TABLES.values(),
        )
        return dict(zip(SILVER_TABLES, silver_dfs))

    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            *map(self.silver, (ORDER_ITEMS, ORDERS, SUPPLIER_PRICES))
        )

    def marts(self) -> dict[str, DataFrame]:
        silver_tables = self.all_silver()
        return {name: gold.mart(name, silver_tables) for name in gold.MARTS}

    def stored_marts(self) -> dict[str, DataFrame]:
        return gold.write_marts(create_temp_lakehouse(self.spark), self.all_silver())

    def messages(self) -> DataFrame:
        """Return all messages with their broker offsets."""
        return self._read("order_messages", MESSAGE_COLUMNS)

    def feed(self) -> FolderFeed:
        """Return the messages as a streaming source."""
        # A file stream needs a glob to read a single file, and an unmatched glob does not raise, so check first.
        if not Folder(self.spark, self.path).has("order_messages.parquet"):
            raise FileNotFoundError(f"{self.path} holds no order_messages.parquet")
        return FolderFeed(self.spark, f"{self.path}/{{order_messages.parquet}}")

    def events(self) -> DataFrame:
        """Return the deduplicated events that the streaming Silver stage produces, assuming no late data."""
        return deduplicate(parse_events(self.messages()))

    def revenue_windows(self) -> DataFrame:
        """Return the closed revenue windows that the streaming Gold stage emits, assuming no late data."""
        return aggregate_complete_revenue_windows(self.messages())


def create_temp_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse that lasts until the application ends and is not registered in the catalog."""
    return Lakehouse(create_scratch_folder(spark, "lakehouse"), in_catalog=False)


def create_temp_event_store(spark: SparkSession) -> EventStore:
    """Create an empty event store that lasts until the application ends."""
    return EventStore(create_scratch_folder(spark, "events"))
