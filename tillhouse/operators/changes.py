"""Derive change history from row versions and snapshots."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import empty_as_null
from tillhouse.functions.times import HOUR, day_start, time_bucket_index

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def collapse_unchanged_versions(
    versions: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    slice_length: timedelta = HOUR,
) -> DataFrame:
    """Collapse each run of consecutive versions of a key with the same ``value_col`` (null-safe) into one row.

    ``versions`` must have one row per key and timestamp, both non-null. ``step`` numbers each key's runs from 1. A run
    is valid from ``valid_from`` to ``valid_to``, which is null for the latest run.

    Runs are first detected within time slices, then one summary row per slice is compared with the adjacent slices.
    This spreads the versions of a frequently changing key over many tasks.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(time_col)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_run_start = (F.row_number().over(slice_window) == 1) | ~F.col(
        value_col
    ).eqNullSafe(F.lag(value_col).over(slice_window))
    # A nullable slice would add a null filter to only one side of the join below and prevent shuffle reuse.
    slice_index = F.coalesce(time_bucket_index(time_col, slice_length), F.lit(0))
    run_starts = (
        versions.select(key, time_col, value_col, slice_index.alias("slice"))
        .withColumn("differs", is_run_start)
        .filter("differs")
        .withColumns(
            {
                "position": F.row_number().over(slice_window),
                "next_start": F.lead(time_col).over(slice_window),
            }
        )
    )

    key_window = Window.partitionBy(key).orderBy("slice")
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (F.row_number().over(key_window) > 1) & F.col(value_col).eqNullSafe(
        F.lag("closing").over(key_window)
    )
    new_run_count = F.col("runs") - F.col("carries_on").cast("int")
    first_new_start = F.when(F.col("carries_on"), F.col("next_start")).otherwise(
        F.col(time_col)
    )
    slice_summaries = (
        run_starts.withColumns(
            {
                "runs": F.count("*").over(full_slice_window),
                "closing": F.last(value_col).over(full_slice_window),
            }
        )
        .filter(F.col("position") == 1)
        .withColumn("carries_on", continues_run)
        .select(
            key,
            "slice",
            "carries_on",
            (F.sum(new_run_count).over(key_window) - F.col("runs")).alias("offset"),
            F.min(first_new_start).over(later_slices_window).alias("later_start"),
        )
    )

    return (
        run_starts.join(slice_summaries, [key, "slice"])
        .filter((F.col("position") > 1) | ~F.col("carries_on"))
        .select(
            key,
            (F.col("offset") + F.col("position")).cast("int").alias("step"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("next_start", "later_start").alias("valid_to"),
        )
    )


def diff_snapshots(
    snapshots: DataFrame,
    snapshot_dates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the keys inserted, updated or deleted between consecutive snapshots.

    Args:
        snapshots: One row per key and snapshot date.
        snapshot_dates: A single date column, named as in ``snapshots``, listing every snapshot date. It is passed
            separately because a snapshot may be empty.
        tracked_cols: The columns compared to detect an update; ``changed_columns`` lists those that differ.
    """
    (date_col,) = snapshot_dates.columns
    key_window = Window.partitionBy(key).orderBy(date_col)
    changed_names = (
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(key_window)), name)
        for name in tracked_cols
    )
    diffs = snapshots.select(
        key,
        date_col,
        F.lag(date_col).over(key_window).alias("seen_before"),
        F.lead(date_col).over(key_window).alias("seen_after"),
        empty_as_null(F.concat_ws(",", *changed_names)).alias("differing"),
    )

    is_inserted = ~F.col("seen_before").eqNullSafe(F.col("day_before"))
    is_updated = (F.col("seen_before") == F.col("day_before")) & F.col(
        "differing"
    ).isNotNull()
    is_deleted = ~F.col("seen_after").eqNullSafe(F.col("day_after"))
    upsert_event = F.struct(
        F.col(date_col).alias("snapshot_date"),
        F.when(is_inserted, INSERTED).when(is_updated, UPDATED).alias("change_type"),
    )
    delete_event = F.struct(
        F.col("day_after").alias("snapshot_date"),
        F.when(is_deleted, DELETED).alias("change_type"),
    )
    return (
        _with_adjacent_snapshot_dates(diffs, snapshot_dates)
        .select(key, "differing", F.inline(F.array(upsert_event, delete_event)))
        .dropna(subset="change_type")
        .select(
            "snapshot_date",
            key,
            "change_type",
            F.when(F.col("change_type") == UPDATED, F.col("differing")).alias(
                "changed_columns"
            ),
        )
    )


def build_snapshot_history(
    snapshots: DataFrame,
    snapshot_dates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of consecutive snapshots with the same ``tracked_cols``.

    See ``diff_snapshots`` for ``snapshots`` and ``snapshot_dates``. ``version`` numbers each key's runs from 1.
    ``valid_from`` is the row's ``time_col`` if that is new and falls between the previous snapshot and its own, and
    otherwise the start of its snapshot date. ``valid_to`` marks the next version or the first snapshot without the key.
    """
    (date_col,) = snapshot_dates.columns
    key_window = Window.partitionBy(key).orderBy(date_col)
    in_previous_snapshot = F.lag(date_col).over(key_window) == F.col("day_before")
    is_unchanged = in_previous_snapshot & (
        F.struct(*tracked_cols) == F.lag(F.struct(*tracked_cols)).over(key_window)
    )
    has_new_timestamp = (F.col(time_col) > day_start("day_before")) & ~F.col(
        time_col
    ).eqNullSafe(F.lag(time_col).over(key_window))
    change_time = F.when(
        (F.row_number().over(key_window) == 1) | has_new_timestamp, F.col(time_col)
    )
    with_boundaries = _with_adjacent_snapshot_dates(
        snapshots, snapshot_dates
    ).withColumns(
        {
            "valid_from": F.when(
                ~is_unchanged.eqNullSafe(True),
                F.least(change_time, day_start(date_col)),
            ),
            "gone_at": F.when(
                ~F.lead(date_col).over(key_window).eqNullSafe(F.col("day_after")),
                day_start("day_after"),
            ),
        }
    )
    versioned = with_boundaries.withColumn(
        "version", F.count("valid_from").over(key_window).cast("int")
    )
    versions = versioned.groupBy(key, "version", *tracked_cols).agg(
        *(F.max(c).alias(c) for c in ("valid_from", "gone_at"))
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("version")
    )
    return versions.withColumn("valid_to", F.coalesce("gone_at", next_valid_from)).drop(
        "gone_at"
    )


def _with_adjacent_snapshot_dates(
    df: DataFrame, snapshot_dates: DataFrame
) -> DataFrame:
    """Add each row's previous and next snapshot dates as ``day_before`` and ``day_after``."""
    (date_col,) = snapshot_dates.columns
    date_window = Window.orderBy(date_col)
    adjacent_dates = snapshot_dates.distinct().select(
        date_col,
        F.lag(date_col).over(date_window).alias("day_before"),
        F.lead(date_col).over(date_window).alias("day_after"),
    )
    # Safe to broadcast: there is at most one snapshot per calendar day.
    return df.join(F.broadcast(adjacent_dates), date_col)
