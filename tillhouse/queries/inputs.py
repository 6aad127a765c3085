"""Report inputs: tables persisted in a lakehouse or event store, or the same tables derived from an export.

With persisted tables, a report scans only the columns it needs and avoids recomputing the cleaning and joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import Entity, FlatFile
from tillhouse.plans import gold
from tillhouse.queries.dataset import Dataset, ShopTables
from tillhouse.sources.files import Folder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.streaming.store import EventStore


@dataclass(frozen=True)
class StoredShopTables(ShopTables):
    """Batch tables persisted by the nightly job."""

    lake: Lakehouse

    def landed(self, entity: Entity) -> DataFrame:
        return self.lake.bronze(entity.name).read()

    def silver(self, table: Entity | FlatFile) -> DataFrame:
        return self.lake.silver(table.name).read()

    def audit_records(self) -> DataFrame:
        return self.lake.audit.read()

    def fact_sales(self) -> DataFrame:
        return self.lake.mart("fact_sales").read()

    def marts(self) -> dict[str, DataFrame]:
        return gold.read_marts(self.lake)


@dataclass(frozen=True)
class StoredEventTables:
    """Bronze, Silver and Gold tables persisted by the streaming pipeline."""

    store: EventStore

    def messages(self) -> DataFrame:
        return self.store.bronze.read()

    def events(self) -> DataFrame:
        return self.store.silver.read()

    def revenue_windows(self) -> DataFrame:
        return self.store.gold.read()


def open_shop_tables(spark: SparkSession, path: str) -> ShopTables:
    """Open the batch tables under ``path``, the root of a lakehouse or an export."""
    lake = Lakehouse(Folder(spark, path))
    return StoredShopTables(lake) if lake.control.exists() else Dataset(spark, path)


def open_event_tables(spark: SparkSession, path: str) -> StoredEventTables | Dataset:
    """Open the event tables under ``path``, the root of an event store or an export."""
    store = EventStore(Folder(spark, path))
    return StoredEventTables(store) if store.bronze.exists() else Dataset(spark, path)
