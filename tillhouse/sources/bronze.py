"""Bronze tables: raw copies of source tables, partitioned by ingest date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.model import INGEST_DATE, RESCUED_DATA
from tillhouse.operators.rescue import apply_schema
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import StoredTable


class BronzeTable(StoredTable):
    """Raw rows partitioned by ``ingest_date``. Reloading a date overwrites only that partition.

    Every load is conformed to the declared ``columns``, or to the schema of the first load if none are declared.
    Data that does not match goes into ``_rescued_data``. A column's type is fixed once stored, so later loads cannot
    change how earlier partitions are read.
    """

    def __init__(self, folder: Folder, columns: Mapping[str, str] | None = None):
        super().__init__(folder, INGEST_DATE)
        self.columns = columns or {}

    def land(self, df: DataFrame, ingest_date: date, keep: Column | None = None) -> int:
        """Overwrite the ``ingest_date`` partition with ``df``, even if it is empty, and return the input row count.

        Existing rows in the partition are dropped. An incremental load retains those matching its ``keep`` predicate,
        provided that they also came from incremental loads.
        """
        observation = Observation()
        load_df = self._conformed(
            df.observe(observation, F.count("*").alias("rows")).withColumn(
                INGEST_DATE, F.lit(ingest_date)
            )
        )
        incremental_date = self.notes().get("changes_on")
        is_incremental_partition = incremental_date == ingest_date.isoformat()
        if keep is not None and is_incremental_partition:
            load_df = load_df.unionByName(
                self.read([ingest_date]).filter(keep), allowMissingColumns=True
            )
        if keep is not None or is_incremental_partition:
            incremental_date = None if keep is None else ingest_date.isoformat()
        self.replace_partitions(load_df, [ingest_date], changes_on=incremental_date)
        return observation.get["rows"]

    def land_history(self, df: DataFrame) -> None:
        """Backfill rows that already have an ``ingest_date`` in a single job. Spark splits oversized partitions."""
        self.replace_partitions(
            self._conformed(df).hint("rebalance", INGEST_DATE), **self.notes()
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        stored_schema = dict(self.read([]).dtypes) if self.exists() else {}
        target_schema = {**self.columns, **stored_schema} or dict(df.dtypes)
        columns = {
            name: dtype
            for name, dtype in target_schema.items()
            if name not in (RESCUED_DATA, INGEST_DATE)
        }
        typed_df = apply_schema(df, {**columns, INGEST_DATE: "date"})
        return typed_df.select(
            *(f"`{name}`" for name in columns), RESCUED_DATA, INGEST_DATE
        )
