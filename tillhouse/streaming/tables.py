"""Streaming sinks: append-only tables and incrementally aggregated tables."""

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.times import (
    HOUR,
    MILLISECOND,
    format_interval,
    time_bucket_index,
)
from tillhouse.model import to_ddl
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import KeyedTable, StoredTable

# Matches Spark's default input partition size.
TARGET_FILE_BYTES = 128 * 2**20
CHECKPOINT = "checkpoint"
_APPEND_HOUR, _APPENDED_AT = STAMPS = ("append_hour", "appended_at")
_CHUNK = "chunk"


def _start_query(
    writer: DataStreamWriter, table_folder: Folder, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside the table folder, so both are always retained or moved together."""
    trigger = (
        {"processingTime": format_interval(trigger_interval)}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", (table_folder / CHECKPOINT).path)
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def with_append_timestamp(df: DataFrame) -> DataFrame:
    """Add the append timestamp and append hour columns. In a stream, both use the micro-batch start time."""
    now = F.current_timestamp()
    return df.withColumns(
        {_APPEND_HOUR: time_bucket_index(now, HOUR), _APPENDED_AT: F.unix_millis(now)}
    )


@dataclass(frozen=True)
class StreamTable:
    """An append-only table with a single exactly-once streaming writer, also usable as a streaming source.

    Files are partitioned by append hour, then by micro-batch timestamp. A job can therefore track its progress with
    one timestamp, its high-water mark, and incremental reads prune older partitions. This assumes the writer's clock
    never moves backwards between batches.

    Streaming readers track the appended files, so those are never modified. Compaction copies their rows into separate,
    larger files. Batch readers combine these with any rows appended after the compaction high-water mark.
    """

    folder: Folder
    columns: Mapping[str, str]

    def exists(self) -> bool:
        """Return whether a stream has started writing to the table."""
        return self.folder.has(CHECKPOINT)

    def append(
        self, df: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start appending a batch every ``trigger_interval``. If it is unset, append all available data and stop."""
        writer = (
            with_append_timestamp(df.select(*self.columns))
            .writeStream.format("parquet")
            .partitionBy(*STAMPS)
        )
        return _start_query(
            writer.option("path", self.appended.path), self.folder, trigger_interval
        )

    def read_stream(self) -> DataFrame:
        """Read all committed rows as a stream."""
        self.appended.create()
        return (
            self.folder.spark.readStream.schema(self._schema)
            .parquet(self.appended.path)
            .select(*self.columns)
        )

    def read(self) -> DataFrame:
        """Read all committed rows, using compacted files where available."""
        return self._stamped_after(0).select(*self.columns)

    def read_after(self, high_water_mark: int) -> tuple[DataFrame, int]:
        """Return the rows appended after ``high_water_mark`` (0 for the first read) and the new high-water mark."""
        df = self._stamped_after(high_water_mark)
        return (
            df.select(*self.columns),
            df.agg(F.max(_APPENDED_AT)).first()[0] or high_water_mark,
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact small files into files of about ``target_bytes`` and return the number of files replaced.

        Only rows appended since the last compaction are rewritten, along with the last chunk if it is smaller than
        the target. The stream may keep running, and an interrupted compaction leaves the table unchanged.
        """
        metadata = self._compacted.notes()
        chunk_id, (file_count, total_bytes) = metadata.get("chunk", 0), metadata.get(
            "chunk_size", (0, target_bytes)
        )
        new_df = self._appended_after(metadata.get("mark", 0))
        files_df = new_df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
            F.max(_APPENDED_AT).alias("mark")
        )
        new_file_count, new_bytes, high_water_mark = files_df.agg(
            F.count("*"), F.sum("file_size"), F.max("mark")
        ).first()
        if not new_file_count:
            return 0

        df = new_df
        if total_bytes < target_bytes:
            df = df.unionByName(self._compacted.read([chunk_id]).drop(_CHUNK))
        else:
            chunk_id = chunk_id + 1
            file_count = 0
            total_bytes = 0
        file_count = file_count + new_file_count
        total_bytes = total_bytes + new_bytes
        num_partitions = math.ceil(total_bytes / target_bytes)
        if num_partitions >= file_count:
            return 0
        chunk_df = df.repartition(num_partitions).withColumn(_CHUNK, F.lit(chunk_id))
        self._compacted.replace_partitions(
            chunk_df,
            mark=high_water_mark,
            chunk=chunk_id,
            chunk_size=(num_partitions, total_bytes),
        )
        return file_count

    def superseded_folders(self, checkpoints: Iterable[Folder]) -> list[Folder]:
        """Return the folders no longer needed by batch readers or by the streams with these ``checkpoints``.

        A new stream starts from the first appended file, so add streams before expiring any of these folders.
        """
        compacted_hour = _to_epoch_hour(self._compacted.notes().get("mark", 0))
        checkpoint_hours = (
            self._hour_reached(checkpoint) for checkpoint in checkpoints
        )
        cutoff_hour = min(
            [compacted_hour, *(hour for hour in checkpoint_hours if hour is not None)]
        )
        obsolete_folders = [
            folder
            for hour, folder in _list_partitions(self.appended).items()
            if hour < cutoff_hour
        ]
        return obsolete_folders + self._compacted.superseded_folders()

    @property
    def appended(self) -> Folder:
        """The folder that the stream writes to."""
        return self.folder / "appended"

    @property
    def _compacted(self) -> StoredTable:
        return StoredTable(self.folder / "compacted", _CHUNK)

    @property
    def _schema(self) -> str:
        return to_ddl({**self.columns, **dict.fromkeys(STAMPS, "bigint")})

    def _appended_after(self, high_water_mark: int) -> DataFrame:
        self.appended.create()
        df = self.folder.spark.read.schema(self._schema).parquet(self.appended.path)
        return df.filter(F.col(_APPENDED_AT) > high_water_mark).select(
            *self.columns, _APPENDED_AT
        )

    def _stamped_after(self, high_water_mark: int) -> DataFrame:
        compacted_until = self._compacted.notes().get("mark", 0)
        if high_water_mark >= compacted_until:
            return self._appended_after(high_water_mark)
        # The upper bound excludes rows added by a concurrent compaction after compacted_until was read.
        compacted_df = (
            self._compacted.read()
            .filter(F.col(_APPENDED_AT).between(high_water_mark + 1, compacted_until))
            .drop(_CHUNK)
        )
        recent_folders = (
            folder
            for hour, folder in _list_partitions(self.appended).items()
            if hour >= _to_epoch_hour(compacted_until)
        )
        if all(
            appended_at <= compacted_until
            for folder in recent_folders
            for appended_at in _list_partitions(folder)
        ):
            return compacted_df
        return compacted_df.unionByName(self._appended_after(compacted_until))

    def _hour_reached(self, checkpoint: Folder) -> int | None:
        """Return the earliest append hour in a stream's latest batch, or ``None`` if it has not read this table."""
        source_log = checkpoint / "sources" / "0"
        batch_logs = {
            int(name.partition(".")[0]): name
            for name in source_log.names()
            if name[0].isdigit()
        }
        if not batch_logs:
            return None
        pattern = f"/{re.escape(self.folder.path.rpartition('/')[2])}/appended/{_APPEND_HOUR}=([0-9]+)/"
        log_df = self.folder.spark.read.text(
            (source_log / batch_logs[max(batch_logs)]).path
        )
        return log_df.agg(
            F.min(F.regexp_extract("value", pattern, 1).try_cast("bigint"))
        ).first()[0]


def _to_epoch_hour(epoch_millis: int) -> int:
    return epoch_millis // (HOUR // MILLISECOND)


def _list_partitions(folder: Folder) -> dict[int, Folder]:
    """Return the partition subfolders of ``folder``, keyed by partition value."""
    return {
        int(name.partition("=")[2]): folder / name
        for name in folder.names()
        if "=" in name
    }


def start_incremental_aggregation(
    df: DataFrame,
    table: KeyedTable | StoredTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start aggregating a stream into ``table``, applying each micro-batch exactly once.

    ``write_batch`` receives the aggregated batch and its id. It must write the table once, storing that id as
    ``batch_id`` in the table metadata. Rows and metadata commit atomically, so a replay after a crash is detected.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.notes().get("batch_id", -1):
            # A replayed batch must still be fully consumed so that upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        aggregated_df = aggregate_batch(batch_df).persist()
        try:
            write_batch(aggregated_df, batch_id)
        finally:
            aggregated_df.unpersist()

    return _start_query(
        df.writeStream.foreachBatch(process_batch), table.folder, trigger_interval
    )
