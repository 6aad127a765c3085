"""An append-only audit log of job runs and their outcomes."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECOND, micros_between, truncate_to_units
from tillhouse.model import to_ddl
from tillhouse.sources.files import Folder

STARTED, SUCCEEDED, FAILED = STATUSES = ("Started", "Succeeded", "Failed")
MAX_ERROR_LENGTH = 4000

AUDIT_COLUMNS = {
    "audit_id": "bigint",
    "run_id": "string",
    "job_name": "string",
    "table_name": "string",
    "run_start_at": "timestamp",
    "run_end_at": "timestamp",
    "row_count": "bigint",
    "status": "string",
    "error_message": "string",
}


@dataclass(frozen=True)
class JobRun:
    """A single job attempt. A retry has the same start time and a new run ID."""

    job_name: str
    start: datetime
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))


@dataclass(frozen=True)
class AuditLog:
    """An append-only log stored as Parquet files. Supports only one writer at a time."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read all audit records."""
        self.folder.create()
        return self.folder.spark.read.schema(to_ddl(AUDIT_COLUMNS)).parquet(
            self.folder.path
        )

    def extend(self, records_df: DataFrame) -> None:
        """Append records that already have audit IDs, such as the log of a previous deployment."""
        records_df.select(*AUDIT_COLUMNS).write.mode("append").parquet(self.folder.path)

    def append(
        self,
        run: JobRun,
        status: str,
        table: str | None = None,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Append one record with the next audit ID. ``table`` is ``None`` for a run-level record."""
        if status not in STATUSES:
            raise ValueError(
                f"status must be one of {', '.join(STATUSES)}, not {status!r}"
            )
        values = {
            "audit_id": F.coalesce(F.max("audit_id"), F.lit(0)) + 1,
            "run_id": run.run_id,
            "job_name": run.job_name,
            "table_name": table,
            "run_start_at": run.start,
            "run_end_at": (
                None
                if status == STARTED
                else max(run.start, datetime.now(timezone.utc))
            ),
            "row_count": row_count,
            "status": status,
            "error_message": error and error[:MAX_ERROR_LENGTH],
        }
        record_exprs = (
            F.lit(value).cast(AUDIT_COLUMNS[name]).alias(name)
            for name, value in values.items()
        )
        self.extend(self.read().agg(*record_exprs))

    def track(
        self, run: JobRun, task: Callable[[], int], table: str | None = None
    ) -> int:
        """Log Started, run ``task``, then log Succeeded with its row count, or log Failed and re-raise its error."""
        self.append(run, STARTED, table)
        try:
            row_count = task()
        except Exception as error:
            self.append(run, FAILED, table, error=f"{type(error).__name__}: {error}")
            raise
        self.append(run, SUCCEEDED, table, row_count)
        return row_count


def get_run_history(audit_df: DataFrame) -> DataFrame:
    """Return the outcome per run and table from its latest record. A run with no final status is ``Unfinished``."""
    group_keys = ["run_id", "job_name", "table_name"]
    runs_df = audit_df.groupBy(*group_keys).agg(
        F.max_by(F.struct("status", "run_end_at", "row_count"), "audit_id").alias(
            "last"
        ),
        F.min("run_start_at").alias("started_at"),
        F.count("*").alias("records"),
    )
    status = F.col("last.status")
    return runs_df.select(
        *group_keys,
        F.when(status == STARTED, "Unfinished").otherwise(status).alias("outcome"),
        "started_at",
        truncate_to_units(
            micros_between("started_at", "last.run_end_at"), SECOND
        ).alias("duration_seconds"),
        "last.row_count",
        "records",
    )
