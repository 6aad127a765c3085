"""Rankings and running totals that never move a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank prepended as ``place``. The limit is applied before the window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank as ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows of even the largest group.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_running_total(df: DataFrame, order_by: SortOrder, value_col: str) -> DataFrame:
    """Add each row's rank as ``place``, plus the ``running_total`` and ``grand_total`` of ``value_col``.

    Rows are range-partitioned. The partitions are ranked and summed in parallel, then offset by the totals of the
    preceding partitions. ``order_by`` must have no ties.
    """
    # Range boundaries are sampled, so materialize to make both reads below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("total")
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "_slice",
        F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias(
            "_rows_before"
        ),
        F.coalesce(F.sum("total").over(preceding_window), F.lit(0)).alias(
            "_total_before"
        ),
        F.sum("total").over(full_window).alias("grand_total"),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of table size.
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("place"),
        (F.col("_total_before") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
        "grand_total",
    )
