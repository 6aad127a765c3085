"""Replay an archive as a stream, using cutoff times to reproduce the original stream's batch boundaries."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.files import Folder


def replay_archive(
    archive: DataFrame, time_col: str, cutoffs: Sequence[datetime], landing_dir: Folder
) -> Iterator[str]:
    """Append the archive to ``landing_dir`` in batches, yielding the directory path after each write.

    Each cutoff is a batch's exclusive end, and a final batch holds the rest. Null timestamps go in the first batch.
    """
    row_batch_index = sum(
        (
            F.when(F.col(time_col) >= F.lit(cutoff), 1).otherwise(0)
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    for batch_index in range(len(cutoffs) + 1):
        archive.filter(row_batch_index == batch_index).write.mode("append").parquet(
            landing_dir.path
        )
        yield landing_dir.path
