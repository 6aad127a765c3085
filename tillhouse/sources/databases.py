"""The shop's operational tables, read from a relational database or from a folder of exports."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import ENTITIES, INGEST_DATE
from tillhouse.session import get_settings_by_prefix

SETTING_PREFIX = "spark.tillhouse.database."
_IDENTIFIER = re.compile(r"[A-Za-z_]\w*")


class Source(ABC):
    """Base class for sources that read tables by name."""

    @abstractmethod
    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read all rows of ``table`` in the database schema ``schema``."""

    def read_changes(
        self,
        table: str,
        watermark_column: str,
        watermark: datetime,
        schema: str | None = None,
    ) -> DataFrame:
        """Read the rows of ``table`` whose ``watermark_column`` is strictly after ``watermark``."""
        df = self.read(table, schema)
        if watermark_column not in df.columns:
            raise ValueError(f"{table} has no watermark column {watermark_column!r}")
        return filter_changed_since(df, watermark_column, watermark)


def _validate_identifier(name: str) -> str:
    """Require a plain identifier, since names from the control table are interpolated into SQL and paths."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


@dataclass(frozen=True)
class FolderSource(Source):
    """Tables exported as ``<path>/<prefix><table>.parquet``. Spark splits the read by file and row group."""

    spark: SparkSession
    path: str
    prefix: str = "raw_"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read all rows of ``table``, dropping the export's ingest date. Exports are not grouped by database schema."""
        return self.spark.read.parquet(
            f"{self.path}/{self.prefix}{_validate_identifier(table)}.parquet"
        ).drop(INGEST_DATE)


@dataclass(frozen=True)
class JdbcSource(Source):
    """A relational database read over JDBC.

    Attributes:
        options: Additional options for Spark's JDBC reader, such as ``user`` and ``password``.
        split_by: The numeric or date column used to partition a full read of each large table.
        connections: The number of parallel connections per table read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcSource:
        """Create a source from ``url`` and ``connections`` under ``spark.tillhouse.database.``, partitioning by key.

        Any other setting under that prefix, such as ``user`` or ``password``, is passed through to the JDBC reader.
        """
        settings = get_settings_by_prefix(spark, SETTING_PREFIX, required=("url",))
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(
            spark,
            url,
            settings,
            {name: entity.key for name, entity in ENTITIES.items()},
            connections,
        )

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read all rows of ``table``, including those whose partition column is null or outside the queried bounds."""
        return self._read_split(table, schema, self.split_by.get(table))

    def read_changes(
        self,
        table: str,
        watermark_column: str,
        watermark: datetime,
        schema: str | None = None,
    ) -> DataFrame:
        """Read the rows changed after ``watermark``, partitioned by ``watermark_column``.

        Partitioning by key would skew the read, sending all recent IDs to one task.
        """
        return filter_changed_since(
            self._read_split(table, schema, watermark_column, start=watermark),
            watermark_column,
            watermark,
        )

    def _read_split(
        self,
        table: str,
        schema: str | None,
        partition_column: str | None,
        start: datetime | None = None,
    ) -> DataFrame:
        """Read a whole table, splitting the ``partition_column`` range from ``start`` evenly across connections."""
        qualified_name = ".".join(
            _validate_identifier(part) for part in (schema, table) if part
        )
        if partition_column is None:
            return self._load(dbtable=qualified_name)
        bounds_df = self._load(
            query=f"SELECT MIN({_validate_identifier(partition_column)}) AS lowest, MAX({partition_column}) AS highest FROM {qualified_name}"
        )
        lower, upper = bounds_df.select(
            [
                F.greatest(bound, F.lit(start)).cast("string")
                for bound in bounds_df.columns
            ]
        ).first()
        if lower is None:
            return self._load(dbtable=qualified_name)
        num_partitions = str(self.connections)
        return self._load(
            dbtable=qualified_name,
            partitionColumn=partition_column,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )

    def _load(self, **options: str) -> DataFrame:
        reader_options = {
            "url": self.url,
            "fetchsize": "10000",
            **self.options,
            **options,
        }
        return self.spark.read.format("jdbc").options(**reader_options).load()


def filter_changed_since(
    df: DataFrame, watermark_column: str, watermark: datetime
) -> DataFrame:
    """Return rows changed strictly after ``watermark``. The filter is pushed down to the database or Parquet scan."""
    return df.filter(F.col(watermark_column) > F.lit(watermark))
