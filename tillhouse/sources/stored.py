"""Versioned Parquet tables that support full and partition overwrites during concurrent reads.

Overwriting Parquet in place deletes the old files first, so a failed job loses the table and a merge cannot read
the data it overwrites. Instead, each write goes to a new version folder and commits by writing a marker file that
lists the table's current folders. Readers use the latest commit marker. Each table supports one writer at a time,
and no files are ever deleted.
"""

import json
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import split_by_key_bitmap
from tillhouse.operators.versions import merge_insert_only, filter_new_rows
from tillhouse.sources.files import Folder

# About four million consecutive ids per range, enough to fill a few files.
RANGE_WIDTH = 2**22

_COMPRESSION = "zstd"
_VERSION = "table_version="
_MARKER = "_PUBLISHED"


class StoredTable:
    """A versioned Parquet table, optionally partitioned by one non-null date or integer column."""

    def __init__(self, folder: Folder, partition_by: str | None = None):
        self.folder = folder
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_published() > 0

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return self._marker().get("notes", {})

    def last_replaced(self) -> int:
        """Return the version number of the last full overwrite, or 0 if there has been none."""
        return self._marker().get("last_replaced", 0)

    def live_folders(self, partitions: Iterable[object] | None = None) -> list[Folder]:
        """Return the folders in the current snapshot, optionally limited to ``partitions``."""
        return [
            self.folder / name
            for name in self._holding(self._marker().get("folders", []), partitions)
        ]

    def superseded_folders(self) -> list[Folder]:
        """Return folders left by overwrites and failed writes. They can be deleted once earlier readers finish."""
        latest_version = self._newest_published()
        live_paths = set(self._read_marker(latest_version).get("folders", []))
        live_versions = {name.partition("/")[0] for name in live_paths}
        superseded = []
        for version in (
            f"{_VERSION}{number}"
            for number in sorted(self._version_numbers())
            if number < latest_version
        ):
            if version not in live_versions:
                superseded.append(version)
            else:
                superseded += [
                    name
                    for name in self._partitions_in(version)
                    if name not in live_paths
                ]
        return [self.folder / name for name in superseded]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later writes do not affect the result."""
        marker = self._marker()
        if not marker:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        folder_names = self._holding(marker["folders"], partitions)
        schema = StructType.fromJson(marker["schema"])
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *((self.folder / name).path for name in folder_names)
        ).select(*schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        version, new_folders = self._write(rows)
        self._publish(version, rows.schema, new_folders, notes, last_replaced=version)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object] = (), **notes: Any
    ) -> None:
        """Overwrite only the partitions present in ``rows``, and clear any others listed in ``partitions``."""
        current = self._marker().get("folders", [])
        version, new_folders = self._write(rows)
        replaced = self._holding(
            current, [*partitions, *(name.rpartition("=")[2] for name in new_folders)]
        )
        self._publish(
            version,
            rows.schema,
            sorted(set(current) - set(replaced)) + new_folders,
            notes,
            self.last_replaced(),
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` without reading or rewriting existing data."""
        version, new_folders = self._write(rows)
        self._publish(
            version,
            rows.schema,
            self._marker().get("folders", []) + new_folders,
            notes,
            self.last_replaced(),
        )

    def _write(self, rows: DataFrame) -> tuple[int, list[str]]:
        """Write ``rows`` as an uncommitted version, and return its version number and data folders."""
        version_number = max(self._version_numbers(), default=0) + 1
        version = f"{_VERSION}{version_number}"
        # Disable dictionary encoding for high-cardinality ids: bit-packed indexes compress worse than the raw values.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": False
            for name, dtype in rows.dtypes
            if dtype == "bigint"
        }
        writer = rows.write.options(compression=_COMPRESSION, **encoding_options)
        writer.parquet((self.folder / version).path, partitionBy=self.partition_by)
        return version_number, (
            self._partitions_in(version) if self.partition_by else [version]
        )

    def _publish(
        self,
        version_number: int,
        schema: StructType,
        folders: list[str],
        notes: dict[str, Any],
        last_replaced: int,
    ) -> None:
        marker = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": notes,
            "last_replaced": last_replaced,
        }
        (self.folder / f"{_VERSION}{version_number}").write_text(
            _MARKER, json.dumps(marker)
        )

    def _partitions_in(self, version: str) -> list[str]:
        return [
            f"{version}/{name}"
            for name in (self.folder / version).names()
            if "=" in name
        ]

    def _holding(
        self, folders: list[str], partitions: Iterable[object] | None
    ) -> list[str]:
        if partitions is None:
            return folders
        partition_names = {f"{self.partition_by}={value}" for value in partitions}
        return [name for name in folders if name.partition("/")[2] in partition_names]

    def _version_numbers(self) -> list[int]:
        return [
            int(name.removeprefix(_VERSION))
            for name in self.folder.names()
            if name.startswith(_VERSION)
        ]

    def _newest_published(self) -> int:
        versions_desc = sorted(self._version_numbers(), reverse=True)
        return next(
            (
                number
                for number in versions_desc
                if (self.folder / f"{_VERSION}{number}").has(_MARKER)
            ),
            0,
        )

    def _read_marker(self, version_number: int) -> dict[str, Any]:
        return (
            json.loads((self.folder / f"{_VERSION}{version_number}").read_text(_MARKER))
            if version_number
            else {}
        )

    def _marker(self) -> dict[str, Any]:
        return self._read_marker(self._newest_published())


class KeyedTable:
    """A stored table that is range-partitioned by key, so a merge rewrites only the affected ranges.

    Ids increase monotonically and updates target recent ones, so a load affects few ranges. Range indexes wrap
    around, which bounds the number of partitions even if the keys are sparse.

    Args:
        key: A non-null integer or timestamp column.
        range_width: The number of ids, or seconds, per range. A new width takes effect only on a full overwrite.
    """

    MAX_RANGES = 2**16
    WRITERS_PER_RANGE = 4
    FEW_TASKS = 64
    # Up to this many ranges, each task can write one file per range without producing small files.
    FEW_RANGES = 4
    # Once a range accumulates this many folders, the next insert compacts it into a single folder.
    MAX_FOLDERS_PER_RANGE = 30
    # Once a range accumulates this many files, the next merge repartitions all of its rows.
    MAX_FILES_PER_RANGE = 128
    _RANGE = "key_range"

    def __init__(self, folder: Folder, key: str, range_width: int = RANGE_WIDTH):
        self.folder = folder
        self.key = key
        self.range_width = range_width
        self._table = StoredTable(folder, self._RANGE)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._table.exists()

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        return self._table.notes()

    def last_replaced(self) -> int:
        """Return the version number of the last full overwrite, or 0 if there has been none."""
        return self._table.last_replaced()

    def live_folders(self) -> list[Folder]:
        """Return the folders in the current snapshot."""
        return self._table.live_folders()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._table.read().drop(self._RANGE)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the range partitions that cover ``keys``."""
        return self._read_ranges(self._ranges_of(keys))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``.

        On a small cluster, coalescing avoids a full shuffle without reducing parallelism.
        """
        partitioned = rows.withColumn(self._RANGE, self._range(self.range_width))
        is_small_cluster = (
            self.folder.spark.sparkContext.defaultParallelism <= self.FEW_TASKS
        )
        partitioned = (
            partitioned.coalesce(self.FEW_TASKS)
            if is_small_cluster
            else self._gathered(partitioned)
        )
        self._table.replace(partitioned, range_width=self.range_width, **notes)

    def merge(
        self,
        incoming: DataFrame,
        rule: Callable[[DataFrame, DataFrame], DataFrame],
        per_key: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the ranges that cover the incoming keys with ``rule(existing, incoming)``.

        Set ``per_key`` if the rule only changes rows whose key is in ``incoming``. Unmatched rows are then copied
        directly, so a few late updates do not shuffle entire ranges.
        If the table does not exist, it is created from ``incoming`` without applying the rule.
        """
        if not self.exists():
            self.replace(incoming, **notes)
        elif affected_ranges := self._ranges_of(incoming):
            existing = self._read_ranges(affected_ranges)
            if (
                per_key
                and len(existing.inputFiles())
                < len(affected_ranges) * self.MAX_FILES_PER_RANGE
            ):
                candidates, unmatched = split_by_key_bitmap(
                    existing, incoming, self.key
                )
                unchanged = unmatched.withColumn(
                    self._RANGE, self._range(self._stored_width())
                )
                merged = self._placed(
                    rule(candidates, incoming), affected_ranges
                ).unionByName(unchanged)
            else:
                merged = self._placed(rule(existing, incoming), affected_ranges)
            self._table.replace_partitions(
                merged, affected_ranges, range_width=self._stored_width(), **notes
            )

    def insert(self, incoming: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Existing rows are rewritten only when compaction is due."""
        if not self.exists():
            self.replace(incoming)
        elif affected_ranges := self._ranges_of(incoming):
            if (
                len(self._table.live_folders(affected_ranges))
                < len(affected_ranges) * self.MAX_FOLDERS_PER_RANGE
            ):
                candidates, _ = split_by_key_bitmap(
                    self._read_ranges(affected_ranges), incoming, self.key
                )
                new_rows = self._placed(
                    filter_new_rows(candidates, incoming, self.key), affected_ranges
                )
                self._table.append(new_rows, range_width=self._stored_width())
            else:
                self.merge(incoming, partial(merge_insert_only, key=self.key))

    def _stored_width(self) -> int:
        return self._table.notes().get("range_width", self.range_width)

    def _range(self, width: int) -> Column:
        range_index = F.call_function(
            "div", F.col(self.key).cast("bigint"), F.lit(width)
        )
        return F.pmod(range_index, F.lit(self.MAX_RANGES))

    def _ranges_of(self, rows: DataFrame) -> list[int]:
        return rows.agg(F.collect_set(self._range(self._stored_width()))).first()[0]

    def _read_ranges(self, ranges: list[int]) -> DataFrame:
        return self._table.read(ranges).drop(self._RANGE)

    def _placed(self, rows: DataFrame, ranges: list[int]) -> DataFrame:
        partitioned = rows.withColumn(self._RANGE, self._range(self._stored_width()))
        return (
            partitioned
            if len(ranges) <= self.FEW_RANGES
            else self._gathered(partitioned)
        )

    def _gathered(self, partitioned: DataFrame) -> DataFrame:
        """Rebalance each range across a few writer tasks to avoid producing thousands of small files.

        Spark splits any oversized shuffle partition. Jobs with few tasks skip the shuffle.
        """
        if (
            int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
            <= self.FEW_TASKS
        ):
            return partitioned
        salt = F.pmod(F.xxhash64(self.key), F.lit(self.WRITERS_PER_RANGE))
        return (
            partitioned.withColumn("_writer", salt)
            .hint("rebalance", self._RANGE, "_writer")
            .drop("_writer")
        )
