"""Storage layout of the batch jobs' tables under a single root folder."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import ENTITIES, FLAT_FILES, ORDER_ITEMS, SILVER_TABLES
from tillhouse.operators.frames import from_values
from tillhouse.sources.audit import AuditLog
from tillhouse.sources.bronze import BronzeTable
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import RANGE_WIDTH, KeyedTable, StoredTable

GOLD = "gold"
RANGE_WIDTH_SETTING = "spark.tillhouse.table.rangeWidth"


@dataclass(frozen=True)
class Lakehouse:
    """Provides access to the tables under ``root``. It is stateless, so any application can open the same root.

    Attributes:
        in_catalog: Whether builds publish their models to the catalog for other sessions. Must be disabled for a
            temporary lakehouse, which would otherwise overwrite the production views.
    """

    root: Folder
    in_catalog: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def control(self) -> StoredTable:
        """The control table, with the load type and watermark of each source table."""
        return StoredTable(self.root / "etl" / "control")

    @property
    def audit(self) -> AuditLog:
        """The audit log of job runs and their outcomes."""
        return AuditLog(self.root / "etl" / "audit")

    def bronze(
        self, name: str, columns: Mapping[str, str] | None = None
    ) -> BronzeTable:
        """Return the Bronze table for a source table or CSV input. ``columns`` defaults to its model schema, if any."""
        if columns is None and name in SILVER_TABLES:
            columns = (
                FLAT_FILES[name].cell_columns
                if name in FLAT_FILES
                else ENTITIES[name].columns
            )
        return BronzeTable(self.root / "bronze" / name, columns)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for a source table's Bronze rows that were rejected during cleaning."""
        return StoredTable(self.root / "quarantine" / name)

    def profile(self, layer: str) -> StoredTable:
        """Return the profile table with a layer's latest row and null counts."""
        return StoredTable(self.root / "profiles" / layer)

    def silver(self, name: str) -> KeyedTable | StoredTable:
        """Return a cleaned Silver table. Keyed tables support merges."""
        folder = self.root / "silver" / name
        return (
            self._keyed(folder, ENTITIES[name].key)
            if name in ENTITIES
            else StoredTable(folder)
        )

    def mart(self, name: str, target: str = GOLD) -> KeyedTable | StoredTable:
        """Return a star schema table or report table under a target such as ``gold`` or ``ci``."""
        folder = self.root / "marts" / target / name
        return (
            self._keyed(folder, ORDER_ITEMS.key)
            if name == "fact_sales"
            else StoredTable(folder)
        )

    def read_silver(self) -> dict[str, DataFrame]:
        """Read all Silver tables, keyed by name. Tables that were never loaded are returned as empty DataFrames."""
        return {
            name: (
                self.silver(name).read()
                if self.silver(name).exists()
                else from_values(self.spark, table.columns)
            )
            for name, table in SILVER_TABLES.items()
        }

    def _keyed(self, folder: Folder, key: str) -> KeyedTable:
        return KeyedTable(
            folder, key, int(self.spark.conf.get(RANGE_WIDTH_SETTING, str(RANGE_WIDTH)))
        )
